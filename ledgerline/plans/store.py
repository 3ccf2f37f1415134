"""Jobs over the relational transactions table: reading, slicing, merging new
messages in, rebuilding totals and publishing rows back to the topic."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.decode import ACCEPTED_TRANSACTIONS_SQL
from ledgerline.functions.encode import document_fields, encode_messages, from_relational, to_relational
from ledgerline.operators import totals
from ledgerline.operators.latest import keep_last
from ledgerline.plans.common import accepted, stored_transactions
from ledgerline.schemas import ARRIVAL_ORDER, RELATIONAL_COLUMNS
from ledgerline.session import work_folder
from ledgerline.sources.documents import DOCUMENT_OUTPUT
from ledgerline.sources.tables import write_once
from ledgerline.sources.topic import write_topic

log = logging.getLogger(__name__)

_STORE_COLUMNS = ", ".join(RELATIONAL_COLUMNS)

READ_TRANSACTIONS_TABLE_SQL = f"SELECT {_STORE_COLUMNS} FROM txn_store"
DERIVE_TOTAL_COST_SQL = (
    "SELECT transaction_id, CAST(product_price AS DOUBLE) * CAST(product_quantity AS DOUBLE) "
    "AS total_cost FROM txn_store"
)
# The dashboard time slider's window.
TIME_SLICE_START = "2024-11-01 00:00:00"
TIME_SLICE_END = "2025-01-01 00:00:00"
TIME_SLICE_TRANSACTIONS_SQL = (
    f"SELECT {_STORE_COLUMNS} FROM txn_store "
    f"WHERE transaction_date >= TIMESTAMPTZ '{TIME_SLICE_START}+00' "
    f"AND transaction_date < TIMESTAMPTZ '{TIME_SLICE_END}+00'"
)

_LATEST_AS_ROWS = (
    "SELECT \"transactionId\" AS transaction_id, \"productId\" AS product_id, "
    "\"productName\" AS product_name, \"productCategory\" AS product_category, "
    "\"productPrice\" AS product_price, \"productQuantity\" AS product_quantity, "
    "\"productBrand\" AS product_brand, \"totalCost\" AS total_amount, currency, "
    "\"customerId\" AS customer_id, \"transactionDate\" AS transaction_date, "
    "\"paymentMethod\" AS payment_method FROM (SELECT * EXCLUDE (rn) FROM ("
    "SELECT *, row_number() OVER (PARTITION BY \"transactionId\" ORDER BY arrival_ts DESC, "
    f"\"partition\" DESC, \"offset\" DESC) AS rn FROM ({ACCEPTED_TRANSACTIONS_SQL})) WHERE rn = 1)"
)
MERGE_TRANSACTIONS_TABLE_SQL = (
    f"WITH latest AS ({_LATEST_AS_ROWS}) "
    f"SELECT {_STORE_COLUMNS} FROM latest UNION ALL "
    "SELECT transaction_id, product_id, product_name, product_category, product_price, "
    "product_quantity, product_brand, total_amount, currency, customer_id, "
    "timezone('UTC', transaction_date) AS transaction_date, payment_method FROM txn_store "
    "WHERE transaction_id NOT IN (SELECT transaction_id FROM latest)"
)
_MERGED = (
    f"(SELECT * FROM ({MERGE_TRANSACTIONS_TABLE_SQL}) "
    "WHERE product_category IS NOT NULL AND transaction_date IS NOT NULL)"
)
MERGED_SALES_PER_DAY_SQL = (
    "SELECT CAST(transaction_date AS DATE) AS transaction_date, sum(total_amount) AS total_sales "
    f"FROM {_MERGED} GROUP BY 1"
)
MERGED_SALES_PER_MONTH_SQL = (
    "SELECT CAST(year(transaction_date) AS INTEGER) AS year, "
    "CAST(month(transaction_date) AS INTEGER) AS month, sum(total_amount) AS total_sales "
    f"FROM {_MERGED} GROUP BY 1, 2"
)
MERGED_SALES_PER_CATEGORY_SQL = (
    "SELECT transaction_date, category, sum(total_sales) OVER (PARTITION BY category "
    "ORDER BY transaction_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_sales "
    "FROM (SELECT CAST(transaction_date AS DATE) AS transaction_date, product_category AS category, "
    f"sum(total_amount) AS total_sales FROM {_MERGED} GROUP BY 1, 2)"
)
REBUILD_INDEX_FROM_TABLE_SQL = (
    "SELECT transaction_id AS _id, transaction_id AS \"transactionId\", product_id AS \"productId\", "
    "product_name AS \"productName\", product_category AS \"productCategory\", "
    "product_price AS \"productPrice\", product_quantity AS \"productQuantity\", "
    "product_brand AS \"productBrand\", total_amount AS \"totalCost\", currency, "
    "customer_id AS \"customerId\", epoch_ms(transaction_date) AS \"transactionDate\", "
    "payment_method AS \"paymentMethod\" FROM txn_store"
)


def read_transactions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole stored transactions table, unchanged."""
    return stored_transactions(spark, data_dir)


def derive_total_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored transaction's price times quantity, unrounded."""
    rows = stored_transactions(spark, data_dir)
    return totals.with_total_cost(
        rows, "product_price", "product_quantity", "total_cost"
    ).select("transaction_id", "total_cost")


def time_slice(rows: DataFrame, start: str, end: str, time_col: str = "transaction_date") -> DataFrame:
    """Rows whose ``time_col`` lies in ``[start, end)`` (UTC); the bounds are
    literals, so the filter is pushed down to the Parquet scan."""
    t = F.col(time_col)
    return rows.where((t >= F.to_timestamp(F.lit(start))) & (t < F.to_timestamp(F.lit(end))))


def time_slice_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored transactions in the dashboard's time window."""
    return time_slice(stored_transactions(spark, data_dir), TIME_SLICE_START, TIME_SLICE_END)


# What the sales totals need of a transaction.
TOTALS_COLUMNS = ("transaction_id", "product_category", "total_amount", "transaction_date")


def merged_transactions(spark: SparkSession, data_dir: str, columns: Sequence[str] = RELATIONAL_COLUMNS) -> DataFrame:
    """Stored rows overlaid by the last-arrived accepted version of each id,
    computed without writing. Only ``columns`` are read and shuffled.

    Stored rows (no arrival order) and accepted records (ordered by arrival)
    go through one "last by order per id" aggregation: the topic is decoded
    once and both inputs are shuffled once, by ``transaction_id``.
    """
    arriving = to_relational(accepted(spark, data_dir), keep=["arrival_ts", "partition", "offset"]).select(
        "arrival_ts", "partition", "offset", *columns
    )
    stored = stored_transactions(spark, data_dir).select(
        F.lit(None).cast("timestamp").alias("arrival_ts"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        *columns,
    )
    merged = keep_last(stored.unionByName(arriving), ["transaction_id"], ARRIVAL_ORDER)
    return merged.select(*columns)


def merge_transactions_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The stored table with all accepted messages merged in by ``transaction_id``
    (last arrival wins), written as a new table."""
    return write_once(merged_transactions(spark, data_dir), target or work_folder(spark, "transactions"))


def _merged_for_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.stored_as_transactions(merged_transactions(spark, data_dir, TOTALS_COLUMNS))


def merged_sales_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative per-category daily totals rebuilt from the merged table."""
    return totals.sales_per_category(_merged_for_totals(spark, data_dir))


def merged_sales_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals rebuilt from the merged table."""
    return totals.sales_per_day(_merged_for_totals(spark, data_dir))


def merged_sales_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals rebuilt from the merged table."""
    return totals.sales_per_month(_merged_for_totals(spark, data_dir))


def rebuild_index_from_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write a search index (keyed by ``_id``) from the stored table and return it."""
    docs = document_fields(from_relational(stored_transactions(spark, data_dir)))
    return write_once(docs.select(*DOCUMENT_OUTPUT), target or work_folder(spark, "index"))


def publish_transactions(spark: SparkSession, data_dir: str, target: str | None = None,
                         servers: str | None = None) -> DataFrame:
    """Publish every stored row to the topic as a keyed JSON message in the
    producer's wire format; returns the published ``(topic, key, value)``.

    Offline the topic is a folder of Parquet files at ``target``; the number of
    delivered messages is read back from what landed there and logged.
    """
    out = encode_messages(from_relational(stored_transactions(spark, data_dir)))
    if servers:
        sent = Observation("published messages")
        write_topic(out.observe(sent, F.count(F.lit(1)).alias("delivered")), servers=servers)
        log.info("published %d messages to %s", sent.get["delivered"], servers)
        return out
    target = target or work_folder(spark, "topic")
    write_topic(out, path=target)
    published = spark.read.parquet(target).select("topic", "key", "value")
    delivered = published.count()
    log.info("published %d messages to %s", delivered, target)
    return published


