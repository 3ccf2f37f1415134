"""Exact duplicates by a persistent index of text digests.

Two texts are equal when they are identical after all white space is deleted.
The index is a Parquet table with one row per distinct text, bucketed and
sorted by the SHA-256 digest of the text without white space. A delivery of new
documents is hashed, reduced to one row per digest, and compared with the index
in a sort-merge anti-join that reads the index without shuffling it; what is
new is appended. The index can therefore be kept for years of deliveries.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import SPACE_PATTERN, stored


class DigestIndex:
    """The digests of all texts seen so far, in ``folder`` (a shared path).

    A folder with an index from an earlier run is continued; ``buckets`` must
    then be the number that it was made with.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        self.spark, self.folder, self.buckets = spark, folder, buckets
        self.table = f"digest_index_{uuid.uuid4().hex[:12]}"
        location = re.sub(r"(['\\])", r"\\\1", folder)
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
        )

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def append(self, leaders: DataFrame) -> None:
        """Add the leaders whose digest the index does not hold yet."""
        known = self.read().select("digest").hint("merge")
        new = leaders.select("digest", "keep_id").join(known, "digest", "left_anti")
        # Dealt like the buckets, each task writes one bucket, already sorted.
        new.repartition(self.buckets, "digest").sortWithinPartitions("digest").write.insertInto(self.table)


def deduplicate(documents: DataFrame, index: DigestIndex) -> DataFrame:
    """Decide for every document whether it stays, and record the new texts.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored and a
    null text counts as empty. Of equal texts in one delivery the longest
    original stays (in characters), then the one with the smallest id; a text
    that the index holds from an earlier delivery is dropped. Rows that repeat
    a doc_id are judged alike. An empty input gives an empty result.

    Returns one row per document: ``doc_id``, ``keep_id`` (the document that
    holds the text), ``group_size`` (rows of this delivery with that text),
    ``kept`` and ``text_sha256``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digests = stored(
        documents.select(
            "doc_id",
            F.char_length(text).cast("long").alias("length"),
            F.unhex(F.sha2(F.regexp_replace(text, SPACE_PATTERN, ""), 256)).alias("digest"),
        ),
        "text-digests",
    )
    leaders = stored(
        digests.groupBy("digest").agg(
            F.min_by("doc_id", F.struct(-F.col("length"), "doc_id")).alias("keep_id"),
            F.count("*").alias("group_size"),
        ),
        "digest-leaders",
    )
    index.append(leaders)
    groups = leaders.select("digest", "group_size").join(index.read(), "digest")
    return digests.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
