"""Tables written by batches, and the database upsert writer."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.tables import (
    BatchTable,
    create_table_statement,
    upsert_statement,
    write_partition_in_flushes,
)

SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("v", T.DoubleType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("p", T.IntegerType()),
        T.StructField("o", T.LongType()),
    ]
)


def _t(h):
    return dt.datetime(2024, 1, 1, h)


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _as_dict(df):
    return {r["id"]: r["v"] for r in df.collect()}


def test_last_arrival_wins_across_out_of_order_batches(spark, scratch):
    table = BatchTable(spark, scratch + "/t", SCHEMA, ["id"], ["ts", "p", "o"])
    table.create(_rows(spark, [("a", 1.0, None, None, None), ("b", 2.0, None, None, None)]))
    table.write(_rows(spark, [("a", 10.0, _t(5), 0, 5), ("a", 11.0, _t(6), 0, 6)]), 0)
    # An older version of "a" arrives in a later batch: it must not win.
    late = _rows(spark, [("a", 9.0, _t(4), 0, 4), ("c", 3.0, _t(1), 1, 1)])
    table.write(late, 1)
    assert _as_dict(table.read()) == {"a": 11.0, "b": 2.0, "c": 3.0}
    # Delivering a batch again changes nothing.
    table.write(late, 1)
    assert _as_dict(table.read(["id", "v"])) == {"a": 11.0, "b": 2.0, "c": 3.0}
    assert table.read().count() == 3
    assert sorted(map(tuple, table.copy_to(scratch + "/copy").read().collect())) == sorted(map(tuple, table.read().collect()))
    with pytest.raises(FileExistsError):
        table.copy_to(scratch + "/copy")


def test_unordered_rows_of_later_batches_win(spark, scratch):
    table = BatchTable(spark, scratch + "/t", SCHEMA, ["id"])
    table.create()
    assert table.read().count() == 0
    table.write(_rows(spark, [("a", 1.0, None, None, None)]), 0)
    table.write(_rows(spark, [("a", 5.0, None, None, None)]), 10)
    table.write(_rows(spark, [("a", 4.0, None, None, None)]), 9)
    assert _as_dict(table.read()) == {"a": 5.0}


def test_create_runs_once(spark, scratch):
    table = BatchTable(spark, scratch + "/t", SCHEMA, ["id"])
    assert table.create(_rows(spark, [("a", 1.0, None, None, None)]))
    assert not table.create(_rows(spark, [("z", 1.0, None, None, None)]))
    assert _as_dict(table.read()) == {"a": 1.0}


def test_half_written_batch_is_replaced(spark, scratch):
    """A write that fails in a task leaves the table as it was, and the batch can come again."""
    table = BatchTable(spark, scratch + "/t", SCHEMA)
    table.create()
    batch = _rows(spark, [(str(i), 1.0, None, None, None) for i in range(100)])
    fails = F.when(F.col("id") == "77", F.raise_error(F.lit("made-up loss of a disk"))).otherwise(F.col("v"))
    with pytest.raises(Exception, match="made-up loss"):
        table.write(batch.withColumn("v", fails), 0)
    assert table.read().count() == 0
    table.write(batch, 0)
    table.write(batch, 0)
    assert table.read().count() == 100


def test_statements():
    pg = upsert_statement("transactions", ["transaction_id", "total_amount"], ["transaction_id"])
    assert pg.endswith("ON CONFLICT (transaction_id) DO UPDATE SET total_amount = EXCLUDED.total_amount")
    my = upsert_statement("transactions", ["transaction_id", "total_amount"], ["transaction_id"], "mysql")
    assert my.endswith("ON DUPLICATE KEY UPDATE total_amount = VALUES(total_amount)")
    ddl = create_table_statement("t", SCHEMA, ["id"], "mysql")
    assert "ts DATETIME(3)" in ddl and "PRIMARY KEY (id)" in ddl


class _Connection:
    """A stand-in DB-API connection that records batches and fails on demand."""

    def __init__(self, failures):
        self.failures = failures
        self.batches = []
        self.pending = None

    def cursor(self):
        return self

    def executemany(self, statement, rows):
        if self.failures:
            self.failures -= 1
            raise RuntimeError("flush failed")
        self.pending = list(rows)

    def commit(self):
        self.batches.append(self.pending)

    def rollback(self):
        self.pending = None

    def close(self):
        pass


def test_flushes_are_bounded_and_retried():
    conn = _Connection(failures=1)
    rows = [{"id": str(i), "v": float(i)} for i in range(2500)]
    written = write_partition_in_flushes(
        iter(rows), lambda: conn, "INSERT", ["id", "v"], batch_size=1000,
        flush_interval=60, sleep=lambda s: None,
    )
    assert written == 2500
    assert [len(b) for b in conn.batches] == [1000, 1000, 500]


def test_flush_fails_after_three_retries():
    conn = _Connection(failures=4)
    with pytest.raises(RuntimeError):
        write_partition_in_flushes(
            iter([{"id": "a", "v": 1.0}]), lambda: conn, "INSERT", ["id", "v"], sleep=lambda s: None
        )
