"""Structured Streaming jobs over the transaction topic.

Every job reads the topic from the earliest offset, decodes it with the strict
rules (rejected records are set aside, never fatal) and writes through
``foreachBatch`` into tables partitioned by batch. A batch that is delivered again
replaces its own partition, so nothing is lost or counted twice:

* keyed tables order rows by arrival, so a late batch cannot replace a later version;
* totals come from Spark's streaming aggregation in ``update`` mode, which emits only
  changed keys with their absolute values; state and offsets live in the query
  checkpoint. The relational job instead keeps each batch's own daily sums, so it
  reads the topic once for all of its outputs.

No watermark is set: the totals accept records however late they arrive.
The streaming aggregations' state is bounded by the keys (categories, dates,
months), not by the number of sales.

Each ``*_job`` function starts a query and returns it; the functions named
like the outputs run the job over what is on the topic now (``availableNow``)
and return the resulting table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.decode import accepted_rows, decode_messages, rejected_rows
from ledgerline.functions.encode import document_fields, to_relational
from ledgerline.operators import totals
from ledgerline.operators.breakdowns import terms_breakdown
from ledgerline.operators.latest import keep_last
from ledgerline.operators.running import running_total
from ledgerline.plans.common import stored_transactions, table_path
from ledgerline.sources.console import print_records
from ledgerline.plans.documents import index_documents
from ledgerline.schemas import (
    ARRIVAL_ORDER,
    DECODED_OUTPUT,
    DOCUMENT_COLUMNS,
    DOCUMENT_SCHEMA,
    QUARANTINE_SCHEMA,
    RELATIONAL_COLUMNS,
    RELATIONAL_SCHEMA,
    SALES_PER_CATEGORY_SCHEMA,
    SALES_PER_DAY_SCHEMA,
    SALES_PER_MONTH_SCHEMA,
    TABLE_KEYS,
    TRANSACTION_SCHEMA,
)
from ledgerline.session import prepare_session, work_folder
from ledgerline.sources.documents import STORE_SCHEMA
from ledgerline.sources.tables import (
    BatchTable,
    DatabaseTable,
    FlushFailed,
    create_table_statement,
    upsert_statement,
    write_once,
)
from ledgerline.sources.topic import TopicStream, read_topic_stream

log = logging.getLogger(__name__)

# Hidden columns that keep the arrival order of the row a keyed table holds.
ORDER_FIELDS = [
    T.StructField("_arrival_ts", T.TimestampType()),
    T.StructField("_partition", T.IntegerType()),
    T.StructField("_offset", T.LongType()),
]
ORDER_COLUMNS = [f.name for f in ORDER_FIELDS]

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        *[TRANSACTION_SCHEMA[f] for f in DECODED_OUTPUT[3:]],
    ]
)
CATEGORY_TOTALS_SCHEMA = T.StructType(
    [T.StructField("category", T.StringType()), T.StructField("total_sales", T.DoubleType())]
)
RUNNING_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("transactionId", T.StringType()),
        T.StructField("productCategory", T.StringType()),
        T.StructField("totalCost", T.DoubleType()),
    ]
)
# Each category's running total at the end of a period.
CLOSINGS_SCHEMA = T.StructType(
    [
        T.StructField("productCategory", T.StringType()),
        T.StructField("total_sales", T.DoubleType()),
        T.StructField("closed_before", T.TimestampType()),
    ]
)
CATEGORY_COUNTS_SCHEMA = T.StructType(
    [T.StructField("productCategory", T.StringType()), T.StructField("doc_count", T.LongType())]
)

# A record time after all records, for a topic that has ended.
END_OF_TOPIC = "9999-01-01 00:00:00"
# How often the dashboard numbers refresh.
DASHBOARD_REFRESH = "20 seconds"


def _with_order(df: DataFrame) -> DataFrame:
    return df.withColumn("_arrival_ts", F.col("arrival_ts")).withColumn(
        "_partition", F.col("partition")
    ).withColumn("_offset", F.col("offset"))


def _null_order(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("_arrival_ts", F.lit(None).cast("timestamp"))
        .withColumn("_partition", F.lit(None).cast("int"))
        .withColumn("_offset", F.lit(None).cast("long"))
    )


# -- sources ----------------------------------------------------------------

def decoded_stream(spark: SparkSession, source: TopicStream) -> DataFrame:
    """The topic as a stream of decoded records with a rejection reason."""
    prepare_session(spark)
    return decode_messages(read_topic_stream(spark, source))


def _topic_source(data_dir: str) -> TopicStream:
    return TopicStream(table_path(data_dir, "txn_messages"))


def _run(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


# -- console ----------------------------------------------------------------

def console_stream(spark: SparkSession, source: TopicStream, checkpoint: str | None = None) -> int:
    """Print every accepted record as it arrives; returns how many."""
    printed = []
    stream = accepted_rows(decoded_stream(spark, source))
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: printed.append(print_records(batch)))
    _finish(_run(writer, checkpoint or work_folder(spark, "console") + "/checkpoint"))
    return sum(printed)


# -- totals -----------------------------------------------------------------

def totals_job(
    spark: SparkSession,
    source: TopicStream,
    target: BatchTable,
    aggregate: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Streaming aggregation in update mode; each batch's changed keys are
    upserted with their absolute totals."""
    target.create()
    changed = aggregate(accepted_rows(decoded_stream(spark, source)))

    writer = changed.writeStream.outputMode("update").foreachBatch(target.write)
    return _run(writer, checkpoint, available_now)


def _stream_totals(spark, data_dir, name, schema, keys, aggregate) -> DataFrame:
    root = work_folder(spark, name)
    table = BatchTable(spark, f"{root}/table", schema, keys)
    _finish(totals_job(spark, _topic_source(data_dir), table, aggregate, f"{root}/checkpoint"))
    return table.read()


def stream_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-category totals kept up to date over the stream."""
    return _stream_totals(
        spark, data_dir, "stream-category-totals", CATEGORY_TOTALS_SCHEMA, ["category"],
        totals.category_totals,
    )


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per event date kept up to date over the stream, late records included."""
    return _stream_totals(
        spark, data_dir, "stream-daily-totals", SALES_PER_DAY_SCHEMA, ["transaction_date"],
        totals.sales_per_day,
    )


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per event year and month kept up to date over the stream."""
    return _stream_totals(
        spark, data_dir, "stream-monthly-totals", SALES_PER_MONTH_SCHEMA, ["year", "month"],
        totals.sales_per_month,
    )


# -- cumulative per-category table ------------------------------------------

class SalesTables:
    """The three totals tables plus the (date, category) sums of every batch that they
    are derived from. The sums are Parquet under ``root``, and so are the totals unless
    ``database_table`` makes them from a name and a schema."""

    def __init__(self, spark: SparkSession, root: str,
                 database_table: Callable[[str, T.StructType], DatabaseTable] | None = None):
        def table(name: str, schema: T.StructType) -> BatchTable | DatabaseTable:
            if database_table is not None:
                return database_table(name, schema)
            return BatchTable(spark, f"{root}/{name}", schema, TABLE_KEYS[name])

        self.batch_sums = BatchTable(spark, f"{root}/batch_sums", SALES_PER_CATEGORY_SCHEMA)
        self.per_category = table("sales_per_category", SALES_PER_CATEGORY_SCHEMA)
        self.per_day = table("sales_per_day", SALES_PER_DAY_SCHEMA)
        self.per_month = table("sales_per_month", SALES_PER_MONTH_SCHEMA)

    def create(self) -> None:
        for t in (self.batch_sums, self.per_category, self.per_day, self.per_month):
            t.create()

    def add_batch(self, kept: DataFrame, batch_id: int, with_day_and_month: bool = True) -> None:
        """Store one micro-batch's sums, then rewrite the totals they affect: each
        affected category's cumulative rows from its earliest changed date on, and the
        affected dates and months. A batch delivered again replaces its own sums."""
        self.batch_sums.write(totals.daily_category_sales(kept), batch_id)
        changed = self.batch_sums.read(["transaction_date", "category"], before=batch_id + 1, since=batch_id)
        # The sums are few, and a cached table keeps the partitions of its shuffle.
        daily = self.batch_sums.read().groupBy("transaction_date", "category").agg(
            F.sum("total_sales").alias("total_sales")
        ).coalesce(self.batch_sums.spark.sparkContext.defaultParallelism).persist()
        try:
            first = changed.groupBy("category").agg(F.min("transaction_date").alias("_from"))
            history = totals.cumulate_by_category(daily.join(first.select("category"), "category"))
            self.per_category.write(history.join(first, "category").where("transaction_date >= _from"), batch_id)
            if with_day_and_month:
                day = F.col("transaction_date")
                self.per_day.write(
                    daily.join(changed.select("transaction_date").distinct(), "transaction_date")
                    .groupBy("transaction_date").agg(F.sum("total_sales").alias("total_sales")),
                    batch_id,
                )
                months = changed.select(F.year(day).alias("year"), F.month(day).alias("month")).distinct()
                self.per_month.write(
                    daily.withColumns({"year": F.year(day), "month": F.month(day)}).join(months, ["year", "month"])
                    .groupBy("year", "month").agg(F.sum("total_sales").alias("total_sales")),
                    batch_id,
                )
        finally:
            daily.unpersist()


def stream_sales_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cumulative sales_per_category table maintained over the stream."""
    root = work_folder(spark, "stream-sales-per-category")
    tables = SalesTables(spark, f"{root}/tables")
    tables.create()
    kept = accepted_rows(decoded_stream(spark, _topic_source(data_dir))).where(F.col("productCategory").isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            tables.add_batch(batch, batch_id, with_day_and_month=False)
        finally:
            batch.unpersist()

    _finish(_run(kept.writeStream.foreachBatch(write), f"{root}/checkpoint"))
    return tables.per_category.read()


# -- running totals -----------------------------------------------------------

def running_rows_job(spark: SparkSession, source: TopicStream, rows: BatchTable, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Gather what running totals need of every record, once per batch id."""
    stream = accepted_rows(decoded_stream(spark, source)).where(
        F.col("productCategory").isNotNull()
    ).select(*RUNNING_ROWS_SCHEMA.names)
    writer = stream.writeStream.foreachBatch(rows.write)
    return _run(writer, checkpoint, available_now)


def running_totals(rows: BatchTable, closings: BatchTable, closed_before: str = END_OF_TOPIC) -> DataFrame:
    """Each category's running total after every record of the period that ends at
    ``closed_before``, in arrival order.

    A record that arrived earlier than others may be delivered in a later batch, and a
    total once given out cannot be taken back. So totals are given out period by period,
    once the caller knows a record time to be closed. ``closings`` keeps every
    category's total at the end of each period. A call goes on from the last period
    before its own and reads only records that arrived since. Closing a period again
    gives the same rows.
    """
    until = F.to_timestamp(F.lit(closed_before))
    before = keep_last(closings.read().where(F.col("closed_before") < until), ["productCategory"], ["closed_before"])
    since = before.agg(F.max("closed_before")).first()[0]
    gathered = rows.read().where(F.col("arrival_ts") < until)
    if since is not None:
        gathered = gathered.where(F.col("arrival_ts") >= F.lit(since))
    carried = write_once(before.select("productCategory", F.col("total_sales").alias("_carried")), work_folder(rows.spark, "carried"))

    sums = gathered.groupBy("productCategory").agg(F.sum("totalCost").alias("_own"))
    total = F.coalesce("_carried", F.lit(0.0)) + F.coalesce("_own", F.lit(0.0))
    closings.write(
        carried.join(sums, "productCategory", "full").select("productCategory", total.alias("total_sales"), until.alias("closed_before")),
        int(rows.spark.range(1).select(F.unix_seconds(until)).first()[0]),
    )
    return running_total(gathered, ["productCategory"], "totalCost").join(carried, "productCategory", "left").select(
        "partition", "offset", "transactionId", "productCategory",
        (F.col("running_total") + F.coalesce("_carried", F.lit(0.0))).alias("running_total"),
    )


def stream_running_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every intermediate per-category running total over the stream."""
    root = work_folder(spark, "stream-running-sales")
    rows = BatchTable(spark, f"{root}/rows", RUNNING_ROWS_SCHEMA)
    closings = BatchTable(spark, f"{root}/closings", CLOSINGS_SCHEMA)
    rows.create()
    closings.create()
    _finish(running_rows_job(spark, _topic_source(data_dir), rows, f"{root}/checkpoint"))
    return running_totals(rows, closings)


# -- keyed tables over the stream ---------------------------------------------

def latest_table(spark: SparkSession, root: str) -> BatchTable:
    """Decoded records keyed by transactionId, last arrival winning."""
    return BatchTable(spark, root, DECODED_SCHEMA, ["transactionId"], ARRIVAL_ORDER)


def stream_latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream by transactionId; returns the keyed table."""
    root = work_folder(spark, "stream-latest")
    table = latest_table(spark, f"{root}/table")
    table.create()
    stream = accepted_rows(decoded_stream(spark, _topic_source(data_dir)))
    writer = stream.writeStream.foreachBatch(table.write)
    _finish(_run(writer, f"{root}/checkpoint"))
    return table.read().select(*DECODED_OUTPUT)


INDEX_TABLE_SCHEMA = T.StructType([*STORE_SCHEMA.fields, *ORDER_FIELDS])
TRANSACTIONS_TABLE_SCHEMA = T.StructType([*RELATIONAL_SCHEMA.fields, *ORDER_FIELDS])


def index_table(spark: SparkSession, root: str, initial: DataFrame | None = None) -> BatchTable:
    """A search index keyed by ``_id``; a later-arrived document replaces an
    earlier one whole. Documents it starts with carry no arrival order."""
    table = BatchTable(spark, root, INDEX_TABLE_SCHEMA, ["_id"], ORDER_COLUMNS)
    if initial is not None:
        table.create(_null_order(initial))
    return table


def index_batch(table: BatchTable, accepted: DataFrame, batch_id: int) -> None:
    """Write accepted records to the index keyed by transaction id."""
    docs = document_fields(_with_order(accepted), keep=ORDER_COLUMNS)
    table.write(docs, batch_id)


def read_index(table: BatchTable) -> DataFrame:
    return table.read(STORE_SCHEMA.fieldNames())


def stream_index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the stream into a copy of the search index; returns the index."""
    root = work_folder(spark, "stream-index")
    table = index_table(spark, f"{root}/index", index_documents(spark, data_dir))
    stream = accepted_rows(decoded_stream(spark, _topic_source(data_dir)))
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: index_batch(table, batch, batch_id))
    _finish(_run(writer, f"{root}/checkpoint"))
    return read_index(table)


# -- quarantine ---------------------------------------------------------------

def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stream into accepted rows and a quarantine of rejected raw
    records, each batch written once; returns the quarantine."""
    root = work_folder(spark, "stream-quarantine")
    good = BatchTable(spark, f"{root}/accepted", DECODED_SCHEMA)
    bad = BatchTable(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)
    good.create()
    bad.create()
    stream = decoded_stream(spark, _topic_source(data_dir))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            good.write(accepted_rows(batch), batch_id)
            bad.write(rejected_rows(batch), batch_id)
        finally:
            batch.unpersist()

    _finish(_run(stream.writeStream.foreachBatch(write), f"{root}/checkpoint"))
    return bad.read()


# -- the relational job ---------------------------------------------------------

class RelationalTarget:
    """Where the relational job writes: the four tables and the quarantine.

    With ``connect``, which opens a DB-API connection, the four tables are in a
    database of the given dialect; otherwise they are keyed Parquet tables. The
    quarantine and the daily sums behind the totals are always under ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, dialect: str = "postgres",
                 connect: Callable[[], object] | None = None):
        self.spark = spark
        self.dialect = dialect

        def database_table(name: str, schema: T.StructType, order: Sequence[str] = ()) -> DatabaseTable:
            return DatabaseTable(connect, name, schema, TABLE_KEYS[name], dialect, order)

        if connect is None:
            self.transactions = BatchTable(
                spark, f"{root}/transactions", TRANSACTIONS_TABLE_SCHEMA, TABLE_KEYS["transactions"],
                ORDER_COLUMNS,
            )
            self.sales = SalesTables(spark, f"{root}/totals")
        else:
            self.transactions = database_table("transactions", TRANSACTIONS_TABLE_SCHEMA, ORDER_COLUMNS)
            self.sales = SalesTables(spark, f"{root}/totals", database_table)
        self.quarantine = BatchTable(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)

    def ensure_tables(self, initial_rows: DataFrame | None = None) -> list[str]:
        """Create the four tables once, before any write; returns their database
        DDL without the version column (timestamps keep milliseconds)."""
        if initial_rows is not None:
            self.transactions.create(_null_order(initial_rows))
        else:
            self.transactions.create()
        self.sales.create()
        self.quarantine.create()
        ddl = [
            create_table_statement(name, schema, TABLE_KEYS[name], self.dialect)
            for name, schema in [
                ("transactions", RELATIONAL_SCHEMA),
                ("sales_per_category", SALES_PER_CATEGORY_SCHEMA),
                ("sales_per_day", SALES_PER_DAY_SCHEMA),
                ("sales_per_month", SALES_PER_MONTH_SCHEMA),
            ]
        ]
        for statement in ddl:
            log.info("table: %s", statement)
        log.info(
            "upsert: %s",
            upsert_statement("transactions", RELATIONAL_COLUMNS, TABLE_KEYS["transactions"], self.dialect),
        )
        return ddl

    def read_transactions(self) -> DataFrame:
        return self.transactions.read(RELATIONAL_COLUMNS)


def relational_job(
    spark: SparkSession,
    source: TopicStream,
    target: RelationalTarget,
    index: BatchTable,
    checkpoint: str,
    print_accepted: bool = True,
    available_now: bool = True,
) -> tuple[StreamingQuery, ...]:
    """The relational job as one query over the topic, so each record is read
    and decoded once.

    Per micro-batch it quarantines rejected and null-category records (once
    per batch id), prints accepted records, upserts transactions and indexes
    documents (ordered by arrival, harmless to repeat), and adds the batch to
    the daily sums (once per batch id) before rewriting the affected totals.
    The daily sums table, days x categories, is the job's only state.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            no_category = batch.where(F.col("reason").isNull() & F.col("productCategory").isNull())
            set_aside = rejected_rows(batch).unionByName(
                no_category.select(
                    "partition", "offset", "key", "value", F.lit("missing productCategory").alias("reason")
                )
            )
            target.quarantine.write(set_aside, batch_id)
            kept = accepted_rows(batch).where(F.col("productCategory").isNotNull()).persist()
            try:
                if print_accepted:
                    print_records(kept)
                target.transactions.write(to_relational(_with_order(kept), keep=ORDER_COLUMNS), batch_id)
                index_batch(index, kept, batch_id)
                target.sales.add_batch(kept, batch_id)
            finally:
                kept.unpersist()
        finally:
            batch.unpersist()

    target.sales.create()
    stream = decoded_stream(spark, source)
    return (_run(stream.writeStream.foreachBatch(write), f"{checkpoint}/rows", available_now),)


def run_relational(spark: SparkSession, data_dir: str, root: str, dialect: str = "postgres",
                   source: TopicStream | None = None,
                   connect: Callable[[], object] | None = None) -> RelationalTarget:
    """Create the targets once (transactions from the stored table, the index
    from the search index) and run the relational job to the end of the topic."""
    target = RelationalTarget(spark, f"{root}/target", dialect, connect)
    target.ensure_tables(stored_transactions(spark, data_dir))
    index = index_table(spark, f"{root}/index", index_documents(spark, data_dir))
    queries = relational_job(
        spark, source or _topic_source(data_dir), target, index, f"{root}/checkpoint",
    )
    for q in queries:
        _finish(q)
    target.index = index
    return target


def sql_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The relational job against a PostgreSQL-style target; returns the
    transactions table after all input."""
    return run_relational(spark, data_dir, work_folder(spark, "sql-sales-stream")).read_transactions()


def mysql_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The relational job against a MySQL-style target (``ON DUPLICATE KEY
    UPDATE`` upserts, ``DATETIME(3)`` timestamps)."""
    return run_relational(
        spark, data_dir, work_folder(spark, "mysql-sales-stream"), dialect="mysql"
    ).read_transactions()


# -- the document job ---------------------------------------------------------------

COLLECTION_SCHEMA = DOCUMENT_SCHEMA


def document_job(
    spark: SparkSession,
    source: TopicStream,
    collection: BatchTable,
    index: BatchTable,
    checkpoint: str,
    print_accepted: bool = True,
    available_now: bool = True,
) -> StreamingQuery:
    """Append every accepted record to the collection (each batch once) and
    index it by id; no totals."""
    stream = decoded_stream(spark, source)

    def write(batch: DataFrame, batch_id: int) -> None:
        accepted = accepted_rows(batch).persist()
        try:
            if print_accepted:
                print_records(accepted)
            collection.write(document_fields(accepted).select(*DOCUMENT_COLUMNS), batch_id)
            index_batch(index, accepted, batch_id)
        finally:
            accepted.unpersist()

    return _run(stream.writeStream.foreachBatch(write), checkpoint, available_now)


def document_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the document job; returns the documents appended to the collection."""
    root = work_folder(spark, "document-sales-stream")
    collection = BatchTable(spark, f"{root}/collection", COLLECTION_SCHEMA)
    collection.create()
    index = index_table(spark, f"{root}/index", index_documents(spark, data_dir))
    _finish(document_job(spark, _topic_source(data_dir), collection, index, f"{root}/checkpoint"))
    return collection.read()


# -- live dashboard -------------------------------------------------------------------

def live_dashboard_job(
    spark: SparkSession,
    source: TopicStream,
    index: BatchTable,
    counts: BatchTable,
    checkpoint: str,
    every: str = DASHBOARD_REFRESH,
) -> StreamingQuery:
    """Each cycle: write the cycle's accepted records to the index (last
    arrival wins), then count documents per category over the whole index."""
    stream = accepted_rows(decoded_stream(spark, source))

    def write(batch: DataFrame, batch_id: int) -> None:
        index_batch(index, batch, batch_id)
        fresh = terms_breakdown(index.read(["productCategory"]), "productCategory")
        previous = counts.read().select("productCategory").join(fresh, "productCategory", "left_anti")
        # Categories that vanished from the index drop to zero.
        counts.write(fresh.unionByName(previous.withColumn("doc_count", F.lit(0).cast("long"))), batch_id)

    writer = stream.writeStream.foreachBatch(write).trigger(processingTime=every)
    return writer.option("checkpointLocation", checkpoint).start()


def live_dashboard_refresh(spark: SparkSession, data_dir: str, every: str = DASHBOARD_REFRESH) -> DataFrame:
    """Refresh the category counts every ``every`` while the topic streams in;
    stops once everything on the topic is processed and returns the counts."""
    root = work_folder(spark, "live-dashboard")
    index = index_table(spark, f"{root}/index", index_documents(spark, data_dir))
    counts = BatchTable(spark, f"{root}/counts", CATEGORY_COUNTS_SCHEMA, ["productCategory"])
    counts.create()
    query = live_dashboard_job(spark, _topic_source(data_dir), index, counts, f"{root}/checkpoint", every)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception():
        raise query.exception()
    return counts.read().where(F.col("doc_count") > 0)


# -- buffered writes with retries -------------------------------------------------------

def retrying(write: Callable[[DataFrame, int], None], retries: int = 3) -> Callable[[DataFrame, int], None]:
    """Wrap a batch writer so a failed batch is retried up to ``retries``
    times; the last failure propagates and fails the query, and so does a flush
    that has used up its own retries."""
    def run(batch: DataFrame, batch_id: int) -> None:
        for attempt in range(retries + 1):
            try:
                write(batch, batch_id)
                return
            except FlushFailed:
                raise
            except Exception as exc:
                log.warning("flush of batch %s failed (attempt %d): %s", batch_id, attempt + 1, exc)
                if attempt == retries:
                    raise FlushFailed(f"batch {batch_id} failed after {retries} retries") from exc
    return run


def buffered_upsert_job(
    spark: SparkSession,
    source: TopicStream,
    table: BatchTable,
    checkpoint: str,
    max_rows: int = 1000,
    interval: float = 0.2,
    retries: int = 3,
    before_flush: Callable[[int], None] | None = None,
    available_now: bool = False,
    before_write: Callable[[int, int, int], None] | None = None,
) -> StreamingQuery:
    """Upsert accepted records into ``table`` in flushes of at most
    ``max_rows`` rows or every ``interval`` seconds, each flush retried up to
    ``retries`` times. The partitions of a micro-batch flush side by side, so the
    number of micro-batches does not grow with the number of flushes.
    ``before_flush`` is called with each micro-batch's id before its flushes,
    ``before_write`` before every one of them (see ``BatchTable.write_in_flushes``)."""
    stream = accepted_rows(decoded_stream(spark, source))

    def flush(batch: DataFrame, batch_id: int) -> None:
        if before_flush is not None:
            before_flush(batch_id)
        rows = to_relational(_with_order(batch), keep=ORDER_COLUMNS)
        table.write_in_flushes(rows, batch_id, max_rows, interval, retries, before_write)

    writer = stream.writeStream.foreachBatch(retrying(flush, retries)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{round(interval * 1000)} milliseconds")
    return writer.start()


def transactions_table(spark: SparkSession, root: str, initial: DataFrame | None = None) -> BatchTable:
    """The relational transactions table with the arrival order of each row."""
    table = BatchTable(spark, root, TRANSACTIONS_TABLE_SCHEMA, TABLE_KEYS["transactions"], ORDER_COLUMNS)
    if initial is not None:
        table.create(_null_order(initial))
    return table


def retrying_table_writes(spark: SparkSession, data_dir: str, source: TopicStream | None = None,
                          before_flush: Callable[[int], None] | None = None,
                          before_write: Callable[[int, int, int], None] | None = None) -> DataFrame:
    """Buffered, retried upserts of the stream into a copy of the stored
    table; returns the table once the topic is drained."""
    root = work_folder(spark, "retrying-writes")
    table = transactions_table(spark, f"{root}/table", stored_transactions(spark, data_dir))
    query = buffered_upsert_job(
        spark, source or _topic_source(data_dir), table, f"{root}/checkpoint",
        before_flush=before_flush, before_write=before_write,
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception():
        raise query.exception()
    return table.read(RELATIONAL_COLUMNS)

