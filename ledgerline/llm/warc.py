"""Web pages as WARC archives: writing them in shards and reading them back.

Records are dealt into shards by ranges of their id, sorted, and written one gzip
member a record, so any WARC tool can read or cut the files. Headers and digests
are made anew from the payload. A payload that occurs more than once is stored
with the largest id, and the other records revisit that one.

Nothing in the files depends on how Spark ran the job: shard limits come from a
sample chosen by hashing ids, record ids from ids and payloads, and the date is an
argument. A task that runs again therefore replaces its files by equal ones. Each
file is written under a temporary name and then renamed, and the manifest, which
lists the finished files, is written last. Readers go by the manifest alone.

Files are reached through ``pyarrow.fs``, so the folder may be a path that all
executors share or a URI that pyarrow knows (``file:``, ``hdfs:``, ``s3:``, ``gs:``).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored

FILE_SCHEMA = "file string, records long, bytes long"
RECORD_SCHEMA = (
    "id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long"
)
# The profile of revisits whose payload is identical to the one they refer to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SAMPLES_A_SHARD = 16


def _record_name(record_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{record_id}:{digest}')}>"


def _member(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def page_record(record_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """One compressed record: a response, or a revisit of record ``original``.

    The URL is written as a URI: white space, control characters and everything
    outside ASCII are percent-encoded. Ids are kept in headers of their own.
    """
    sha1 = hashlib.sha1(payload)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += payload if original is None else b""
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _record_name(record_id, sha1.hexdigest()),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%!#$&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1.digest()).decode()}",
        "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Source-ID": record_id,
    }
    if original is not None:
        headers |= {
            "WARC-Profile": SAME_PAYLOAD,
            "WARC-Refers-To": _record_name(original, sha1.hexdigest()),
            "Refers-To-Source-ID": original,
        }
    return _member(headers, block)


class ArchiveFiles:
    """The files of one shard: a new one begins once the last has reached ``file_bytes``."""

    def __init__(self, folder: str, pending: str, shard: int, file_bytes: int):
        self.fs, self.folder = FileSystem.from_uri(folder)
        self.pending = f"{self.folder}/{pending}"
        self.fs.create_dir(self.pending)
        self.shard, self.file_bytes = shard, file_bytes
        self.out, self.finished = None, []

    def add(self, member: bytes) -> None:
        if self.out is None:
            self.at = f"{self.pending}/{uuid.uuid4().hex}"
            self.out, self.records, self.size = self.fs.open_output_stream(self.at, compression=None), 0, 0
        self.out.write(member)
        self.records += 1
        self.size += len(member)
        if self.size >= self.file_bytes:
            self.finish()

    def finish(self) -> None:
        """Give the open file its final name."""
        if self.out is not None:
            self.out.close()
            name = f"shard-{self.shard:06d}-{len(self.finished):05d}.warc.gz"
            self.fs.move(self.at, f"{self.folder}/{name}")
            self.finished.append((name, self.records, self.size))
            self.out = None


def _shard_limits(sizes: DataFrame, shard_bytes: int) -> np.ndarray:
    """The first id of every shard but the first, so that shards hold about
    ``shard_bytes`` of payload. The driver gets some 16 ids a shard."""
    total, n = sizes.agg(F.sum("bytes"), F.count("*")).first()
    shards = -(-(total or 0) // shard_bytes)
    if shards < 2:
        return np.zeros(0, np.int64)
    one_of = max(1, n // (shards * SAMPLES_A_SHARD))
    chosen = sizes.where(F.col("id").isNotNull() & (F.pmod(F.xxhash64("id"), F.lit(one_of)) == 0))
    sample = sorted(map(tuple, chosen.groupBy("id").agg(F.sum("bytes")).collect()))
    if not sample:
        return np.zeros(0, np.int64)
    ids, running = np.array([s[0] for s in sample], np.int64), np.cumsum([s[1] for s in sample])
    return np.unique(ids[np.searchsorted(running, running[-1] * np.arange(1, shards) / shards)])


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str,
    min_revisit_bytes: int = 1000,
    shard_bytes: int = 64 << 20,
    file_bytes: int = 16 << 20,
) -> None:
    """Write one record for each row of ``pages`` (``id`` long, ``url`` string and
    ``payload`` binary) to a new archive in ``folder``.

    Of equal payloads of at least ``min_revisit_bytes`` the record with the largest
    id holds the payload; rows that share that id hold it each. A null payload is
    empty, a null URL has no URI header, and a null id sorts first and is never the
    one that others refer to unless all are null. An empty table gives an archive
    without files. ``shard_bytes`` of payload go to one task and ``file_bytes``, compressed,
    to one file; raise both for large crawls. An existing archive is not replaced.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("payload"), F.lit(b""))
    pages = pages.select("id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    sizes = stored(pages.select("id", "digest", F.octet_length("payload").cast("long").alias("bytes")), "payload-digests")
    repeated = stored(
        sizes.where(F.col("bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("id").alias("original"), F.count("*").alias("n"))
        .where("n > 1 and original is not null")
        .select("digest", "original"),
        "repeated-payloads",
    )
    revisits = sizes.join(repeated, "digest").where("not (id <=> original)").select("id", "digest", "original").distinct()

    limits = _shard_limits(sizes, shard_bytes)

    @F.pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits, ids.to_numpy(), "right"))

    # What is known of a record travels as a row of its own that sorts just before
    # it, so the pages themselves are shuffled once and joined with nothing.
    rows = pages.withColumn("original", F.lit(None).cast("long")).withColumn("is_page", F.lit(True)).unionByName(
        revisits.withColumn("is_page", F.lit(False)), allowMissingColumns=True
    )
    shards = (
        rows.withColumn("shard", shard_of(F.coalesce(F.col("id"), F.lit(-(1 << 63)))))
        .repartitionById(len(limits) + 1, "shard")
        .sortWithinPartitions("id", "digest", "is_page", "url")
        .select("shard", "id", "digest", "is_page", "url", "payload", "original")
    )
    pending = f"pending-{uuid.uuid4().hex}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, known = None, (None, None, None)
        for batch in batches:
            for shard, record_id, digest, is_page, url, data, original in zip(*batch.columns):
                key = (record_id.as_py(), digest.as_py())
                if not is_page.as_py():
                    known = (*key, original.as_py())
                    continue
                files = files or ArchiveFiles(folder, pending, shard.as_py(), file_bytes)
                files.add(page_record(key[0], url.as_py(), data.as_py(), known[2] if known[:2] == key else None, date))
        if files:
            files.finish()
            names, records, sizes = zip(*files.finished)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(records), pa.array(sizes)], ["file", "records", "bytes"])

    shards.mapInArrow(write, FILE_SCHEMA).write.json(f"{folder}/manifest")
    # Files that lost or repeated tasks left unfinished.
    unfinished = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{pending}")
    unfinished.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(unfinished, True)


def _headers(stream) -> dict[str, str]:
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def records_of(stream) -> Iterator[tuple]:
    """The page records of one archive file, as ``RECORD_SCHEMA`` has them. Every
    payload is checked against its digest. Other kinds of records are passed over."""
    with gzip.GzipFile(fileobj=stream) as text:
        while (line := text.readline()):
            if not re.fullmatch(rb"WARC/1\.[01]\r\n", line):
                raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
            about = _headers(text)
            block = text.read(int(about["content-length"]))
            text.read(4)
            if about["warc-type"] not in ("response", "revisit"):
                continue
            head, _, payload = block.partition(b"\r\n\r\n")
            length = int(re.search(rb"(?im)^content-length: *(\d+)", head)[1])
            digest = base64.b32decode(about["warc-payload-digest"].removeprefix("sha1:"))
            if about["warc-type"] == "revisit":
                payload = None
            elif len(payload) != length or hashlib.sha1(payload).digest() != digest:
                raise ValueError(f"record {about['warc-record-id']} does not match its digest")
            numbers = (about.get(name) for name in ("source-id", "refers-to-source-id"))
            own, original = (None if x is None else int(x) for x in numbers)
            yield own, about.get("warc-target-uri"), about["warc-type"], payload, length, digest.hex(), original


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archive in ``folder``: ``id``, ``url``, ``record_type``,
    ``payload`` (null for revisits, or without ``with_payload``), the size and SHA-1 of
    the full payload, and for revisits the id of the record that holds it."""
    files = spark.read.schema(FILE_SCHEMA).json(f"{folder}/manifest").select("file")
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder)
        schema = pa.schema(list(zip(names, [pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int64()])))

        def packed(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

        for name in (name.as_py() for batch in batches for name in batch.column(0)):
            rows, size = [], 0
            with fs.open_input_stream(f"{root}/{name}", compression=None) as stream:
                for row in records_of(stream):
                    rows.append(row if with_payload else (*row[:3], None, *row[4:]))
                    size += 200 + len(rows[-1][3] or b"")
                    if size > 8 << 20:
                        yield packed(rows)
                        rows, size = [], 0
            if rows:
                yield packed(rows)

    return files.repartition(max(1, files.count())).mapInArrow(read, RECORD_SCHEMA)
