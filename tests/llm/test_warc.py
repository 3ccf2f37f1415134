"""WARC archives written and read back. All pages here are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import os

from ledgerline.llm.warc import read_archives, write_archives

DATE = "2024-02-29T00:00:00Z"
SCHEMA = "id long, url string, payload binary, digest string"


def pages(spark, rows):
    return spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)


def contents(folder):
    return {n: open(os.path.join(folder, n), "rb").read() for n in os.listdir(folder) if n.endswith(".gz")}


def test_round_trip(spark, scratch):
    long, short = b"<p>" + b"abc " * 300, b"tiny"
    rows = [
        (3, "http://a.example/ 1?q=%20é\r\nX: y", long), (9, None, long), (5, "http://b.example/", short), (6, "http://c.example/", short),
        (-4, "http://d.example/", None), (7, "", b""), (None, "http://e.example/", long), (1, "http://f.example/", b"\r\n\r\nWARC/1.1\r\n" * 200),
    ]
    write_archives(pages(spark, rows), scratch, DATE)
    got = {r["id"]: r for r in read_archives(spark, scratch).collect()}
    assert len(got) == len(rows)
    for own, url, payload in rows:
        r, payload = got[own], payload or b""
        revisit = payload == long and own != 9
        assert r["record_type"] == ("revisit" if revisit else "response")
        assert r["refers_to"] == (9 if revisit else None)
        assert r["payload"] == (None if revisit else payload)
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert got[3]["url"] == "http://a.example/%201?q=%20%C3%A9%0D%0AX:%20y"
    assert got[9]["url"] is None


def test_same_files_however_the_input_is_dealt(spark, tmp_path):
    rows = [(i * i % 1009, f"http://x.example/{i}", os.urandom(20).hex().encode() * (20 + i % 50)) for i in range(300)]
    rows += rows[:5]
    folders = [str(tmp_path / n) for n in ("one", "two")]
    for folder, parts in zip(folders, (1, 7)):
        write_archives(pages(spark, rows).repartition(parts), folder, DATE, shard_bytes=60_000, file_bytes=8_000)
    one, two = map(contents, folders)
    assert one == two and len({n[:12] for n in one}) > 3 and len(one) > len({n[:12] for n in one})
    assert all(gzip.decompress(data).startswith(b"WARC/1.1\r\n") for data in one.values())
    assert not [n for n in os.listdir(folders[0]) if n.startswith("pending")]
    assert read_archives(spark, folders[0]).count() == len(rows)


def test_empty_table(spark, scratch):
    write_archives(pages(spark, []), scratch, DATE)
    assert read_archives(spark, scratch).count() == 0
