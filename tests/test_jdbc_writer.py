"""The database upsert writer run through Spark: executors reduce each key to
its last version and send bounded flushes to the connection."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import sys
import uuid

from pyspark import cloudpickle

from ledgerline.sources.tables import DatabaseTable, upsert_jdbc

# The recording connection below runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RecordingConnection:
    """A made-up DB-API connection that appends each committed flush to a
    file, standing in for a database in this test."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"flushes-{uuid.uuid4().hex}.jsonl")
        self.pending = None

    def cursor(self):
        return self

    def execute(self, statement):
        self.pending = {"statement": statement, "rows": []}

    def executemany(self, statement, rows):
        self.pending = {"statement": statement, "rows": [list(r) for r in rows]}

    def commit(self):
        with open(self.path, "a") as out:
            out.write(json.dumps(self.pending, default=str) + "\n")

    def rollback(self):
        self.pending = None

    def close(self):
        pass


def test_upsert_jdbc_sends_last_version_per_key(spark, scratch):
    rows = [
        (f"t{i % 50}", float(i), dt.datetime(2024, 1, 1) + dt.timedelta(seconds=i), 0, i)
        for i in range(300)
    ]
    df = spark.createDataFrame(
        rows, "transaction_id string, total_amount double, arrival_ts timestamp, partition int, offset long"
    )
    folder = scratch

    def connect():
        return RecordingConnection(folder)

    upsert_jdbc(
        df, connect, "transactions", ["transaction_id"], dialect="postgres", batch_size=7,
        flush_interval=60, order=["arrival_ts", "partition", "offset"], partitions=3,
    )
    flushes = [json.loads(line) for f in glob.glob(os.path.join(folder, "flushes-*.jsonl")) for line in open(f)]
    assert all(len(f["rows"]) <= 7 for f in flushes)
    assert all("ON CONFLICT (transaction_id)" in f["statement"] for f in flushes)
    sent = {r[0]: r[1] for f in flushes for r in f["rows"]}
    assert len([r for f in flushes for r in f["rows"]]) == 50
    assert sent == {f"t{k}": float(250 + k) for k in range(50)}


def test_mysql_table_keeps_newer_rows(spark, scratch):
    rows = spark.createDataFrame(
        [("a", 1.0, dt.datetime(2024, 1, 1), 7), ("a", 2.0, dt.datetime(2024, 1, 1), 8), ("b", 3.0, None, None)],
        "id string, amount double, arrived timestamp, place long",
    )

    def connect():
        return RecordingConnection(scratch)

    table = DatabaseTable(connect, "sales", rows.schema, ["id"], "mysql", order=["arrived", "place"])
    table.create(rows)
    flushes = [json.loads(line) for f in glob.glob(os.path.join(scratch, "flushes-*.jsonl")) for line in open(f)]
    assert [f["statement"] for f in flushes if not f["rows"]] == [
        "CREATE TABLE IF NOT EXISTS sales (id VARCHAR(255), amount DOUBLE, version VARCHAR(255), PRIMARY KEY (id))"
    ]
    newer = "IF(version IS NULL OR version <= VALUES(version), "
    assert {f["statement"] for f in flushes if f["rows"]} == {
        "INSERT INTO sales (id, amount, version) VALUES (%s, %s, %s) ON DUPLICATE KEY UPDATE "
        f"amount = {newer}VALUES(amount), amount), version = {newer}VALUES(version), version)"
    }
    assert sorted(r for f in flushes for r in f["rows"]) == [
        ["a", 2.0, "00001704067200000000-00000000000000000008"], ["b", 3.0, None]
    ]
