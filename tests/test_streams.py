"""Streams over a topic that grows file by file must end where the batch
jobs end, however the input is cut into micro-batches."""

from __future__ import annotations

import glob
import os
import sqlite3
import sys

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import diff
from ledgerline.operators import running, totals
from ledgerline.functions.encode import document_fields, to_relational
from ledgerline.operators.breakdowns import terms_breakdown
from ledgerline.operators.latest import latest_transactions
from ledgerline.plans import documents, sales, store
from ledgerline.plans.common import accepted, messages, stored_transactions
from ledgerline.schemas import RELATIONAL_COLUMNS
from ledgerline.sources.tables import BatchTable
from ledgerline.sources.topic import TopicStream
from ledgerline.streaming import jobs

# The connection classes below run in Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FormatCursor(sqlite3.Cursor):
    """Takes the ``%s`` parameters of the PostgreSQL and MySQL drivers."""

    def executemany(self, statement, rows):
        return super().executemany(statement.replace("%s", "?"), rows)


class FormatConnection(sqlite3.Connection):
    def cursor(self):
        return super().cursor(FormatCursor)


@pytest.fixture(scope="module")
def topic(spark, small, tmp_path_factory):
    """The small topic staged as several files, its records shuffled, so early
    records come in late batches."""
    folder = str(tmp_path_factory.mktemp("topic"))
    ordered = messages(spark, small).withColumn(
        "_n", F.row_number().over(Window.orderBy(F.xxhash64("partition", "offset")))
    )
    total = ordered.count()
    step = 150
    for start in range(0, total, step):
        chunk = ordered.where((F.col("_n") > start) & (F.col("_n") <= start + step)).drop("_n")
        chunk.coalesce(1).write.mode("append").parquet(folder)
    assert len([n for n in os.listdir(folder) if n.endswith(".parquet")]) > 2
    return TopicStream(folder, files_per_batch=1)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_category_totals_stream_equals_batch(spark, small, topic, scratch):
    table = BatchTable(spark, scratch + "/t", jobs.CATEGORY_TOTALS_SCHEMA, ["category"])
    q = jobs.totals_job(spark, topic, table, totals.category_totals, scratch + "/cp")
    q.awaitTermination()
    assert len(q.recentProgress) > 2
    assert not diff(_rows(table.read()), _rows(sales.category_totals(spark, small)))


def test_running_sales_stream_equals_batch(spark, small, topic, scratch):
    rows = BatchTable(spark, scratch + "/rows", jobs.RUNNING_ROWS_SCHEMA)
    closings = BatchTable(spark, scratch + "/closings", jobs.CLOSINGS_SCHEMA)
    rows.create()
    closings.create()
    q = jobs.running_rows_job(spark, topic, rows, scratch + "/cp")
    q.awaitTermination()
    assert len(q.recentProgress) > 2
    expected = running.running_sales(accepted(spark, small))
    # Period after period, the middle one closed twice, gives what one run gives.
    found = []
    for until in ("2024-06-01 00:00:00", "2024-10-01 00:00:00", "2024-10-01 00:00:00", jobs.END_OF_TOPIC):
        found.append(_rows(jobs.running_totals(rows, closings, until)))
    assert all(found) and not diff(found[1], found[2])
    assert not diff(found[0] + found[1] + found[3], _rows(expected))


def test_relational_job_into_a_database_equals_batch(spark, small, topic, scratch):
    file = scratch + "/sales.db"

    def connect():
        return sqlite3.connect(file, timeout=120, factory=FormatConnection)

    def table(columns, name):
        return connect().execute(f"SELECT {', '.join(columns)} FROM {name}").fetchall()

    def as_text(df):
        dates = [n for n, t in df.dtypes if t == "date"]
        times = [n for n, t in df.dtypes if t == "timestamp"]
        return _rows(df.select(*[
            F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSS").alias(c) if c in times
            else F.col(c).cast("string").alias(c) if c in dates else F.col(c)
            for c in df.columns
        ]))

    jobs.run_relational(spark, small, scratch, source=topic, connect=connect)
    kept = accepted(spark, small).where(F.col("productCategory").isNotNull())
    latest = to_relational(latest_transactions(kept)).select(*RELATIONAL_COLUMNS)
    stored = stored_transactions(spark, small).select(*RELATIONAL_COLUMNS)
    merged = latest.union(stored.join(latest, "transaction_id", "left_anti").select(*RELATIONAL_COLUMNS))
    assert not diff(table(RELATIONAL_COLUMNS, "transactions"), as_text(merged))
    for name, expected in [
        ("sales_per_category", totals.sales_per_category(kept)),
        ("sales_per_day", totals.sales_per_day(kept)),
        ("sales_per_month", totals.sales_per_month(kept)),
    ]:
        assert not diff(table(expected.columns, name), as_text(expected))


def test_flush_that_keeps_failing_ends_the_query(spark, topic, scratch):
    attempts = []

    def fail(batch_id):
        attempts.append(batch_id)
        raise OSError("made-up outage of the table")

    table = jobs.transactions_table(spark, scratch + "/table")
    query = jobs.buffered_upsert_job(spark, topic, table, scratch + "/cp", before_flush=fail, available_now=True)
    with pytest.raises(StreamingQueryException, match="failed after 3 retries"):
        query.awaitTermination()
    assert attempts == [0] * 4


def test_one_batch_is_written_in_many_flushes(spark, small, scratch):
    def fail_at_first(partition, flush, attempt):
        if flush == 1 and attempt < 3:
            raise OSError("made-up outage of the table")

    table = jobs.transactions_table(spark, scratch + "/table", stored_transactions(spark, small))
    query = jobs.buffered_upsert_job(
        spark, jobs._topic_source(small), table, scratch + "/cp", max_rows=50, available_now=True, before_write=fail_at_first
    )
    query.awaitTermination()
    assert len(query.recentProgress) == 1
    flushes = [pq.ParquetFile(f).metadata.num_rows for f in glob.glob(scratch + "/table/_batch=0/*.parquet")]
    assert len(flushes) > 2 and max(flushes) <= 50 and sum(flushes) == accepted(spark, small).count()
    assert not diff(_rows(table.read(RELATIONAL_COLUMNS)), _rows(store.merge_transactions_table(spark, small)))


def test_flush_without_retries_left_ends_the_query(spark, small, scratch):
    def fail(partition, flush, attempt):
        with open(scratch + "/attempts", "a") as file:
            file.write(f"{attempt}\n")
        raise OSError("made-up outage of the table")

    table = jobs.transactions_table(spark, scratch + "/table")
    query = jobs.buffered_upsert_job(
        spark, jobs._topic_source(small), table, scratch + "/cp", available_now=True, before_write=fail
    )
    with pytest.raises(StreamingQueryException, match="failed after 3 retries"):
        query.awaitTermination()
    assert open(scratch + "/attempts").read().split() == ["0", "1", "2", "3"]


def test_daily_sums_add_each_batch_once(spark, small, scratch):
    tables = jobs.SalesTables(spark, scratch + "/totals")
    tables.create()
    kept = accepted(spark, small).where(F.col("productCategory").isNotNull())
    first, second = kept.randomSplit([0.5, 0.5], seed=1)
    tables.add_batch(first, 0)
    tables.add_batch(second, 1)
    tables.add_batch(second, 1)  # delivered again after a restart
    assert not diff(_rows(tables.per_day.read()), _rows(totals.sales_per_day(kept)))
    assert not diff(_rows(tables.per_category.read()), _rows(totals.sales_per_category(kept)))


def test_totals_of_a_batch_take_few_tasks(spark, small, scratch):
    tables = jobs.SalesTables(spark, scratch + "/totals")
    tables.create()
    kept = accepted(spark, small).where(F.col("productCategory").isNotNull())
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    spark.sparkContext.setJobGroup(scratch, "totals of one batch")
    try:
        tables.add_batch(kept, 0)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = {s for job in status.getJobIdsForGroup(scratch) for s in status.getJobInfo(job).stageIds}
    tasks = sum(info.numCompletedTasks for info in map(status.getStageInfo, stages) if info)
    assert 0 < tasks < 200


def _collection(spark, data_dir):
    return document_fields(accepted(spark, data_dir)).select(*jobs.DOCUMENT_COLUMNS)


def _dashboard(spark, data_dir):
    return terms_breakdown(documents.index_latest_documents(spark, data_dir), "productCategory")
