"""Jobs over the document stores: reading the search index and the collection,
reindexing with rewritten dates, dashboard breakdowns and metrics, and
indexing new transactions by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.decode import ACCEPTED_TRANSACTIONS_SQL
from ledgerline.functions.encode import (
    ISO_SECONDS_FORMAT,
    READABLE_DATE_FORMAT,
    document_fields,
    reindex_dates,
)
from ledgerline.operators import breakdowns
from ledgerline.operators.latest import keep_last
from ledgerline.plans.common import accepted, load
from ledgerline.schemas import ARRIVAL_ORDER
from ledgerline.session import work_folder
from ledgerline.sources import documents as docsrc
from ledgerline.sources.documents import DOCUMENT_OUTPUT
from ledgerline.sources.tables import write_once

# The collection find parameters: the walk-in customer's sales in pounds.
FIND_FILTER = {"customerId": "walkin_guest", "currency": "GBP"}
# The dashboard chart's time-slider window (UTC).
DASHBOARD_START = "2024-06-01 00:00:00"
DASHBOARD_END = "2024-09-01 00:00:00"


def _typed_docs_sql(table: str, json_col: str) -> str:
    j = f"\"{json_col}\""
    return (
        f"SELECT _id, json_extract_string({j}, '$.transactionId') AS \"transactionId\", "
        f"json_extract_string({j}, '$.productId') AS \"productId\", "
        f"json_extract_string({j}, '$.productName') AS \"productName\", "
        f"json_extract_string({j}, '$.productCategory') AS \"productCategory\", "
        f"try_cast(json_extract({j}, '$.productPrice') AS DOUBLE) AS \"productPrice\", "
        f"try_cast(json_extract({j}, '$.productQuantity') AS INTEGER) AS \"productQuantity\", "
        f"json_extract_string({j}, '$.productBrand') AS \"productBrand\", "
        f"try_cast(json_extract({j}, '$.totalCost') AS DOUBLE) AS \"totalCost\", "
        f"json_extract_string({j}, '$.currency') AS currency, "
        f"json_extract_string({j}, '$.customerId') AS \"customerId\", "
        f"try_cast(json_extract({j}, '$.transactionDate') AS BIGINT) AS \"transactionDate\", "
        f"json_extract_string({j}, '$.paymentMethod') AS \"paymentMethod\" "
        f"FROM {table} WHERE json_valid({j}) AND json_type({j}) = 'OBJECT'"
    )


READ_INDEX_DOCUMENTS_SQL = _typed_docs_sql("search_docs", "_source")
READ_COLLECTION_DOCUMENTS_SQL = _typed_docs_sql("collection_docs", "document")
_INDEX = f"({READ_INDEX_DOCUMENTS_SQL})"
_COLLECTION = f"({READ_COLLECTION_DOCUMENTS_SQL})"
_DOC_FIELDS = (
    "_id, \"transactionId\", \"productId\", \"productName\", \"productCategory\", \"productPrice\", "
    "\"productQuantity\", \"productBrand\", \"totalCost\", currency, \"customerId\""
)

REINDEX_ISO_DATE_SQL = (
    f"SELECT {_DOC_FIELDS}, strftime(make_timestamp(\"transactionDate\" * 1000), '%Y-%m-%dT%H:%M:%S') "
    f"AS \"transactionDate\", \"paymentMethod\" FROM {_INDEX}"
)
REINDEX_READABLE_DATE_SQL = (
    f"SELECT {_DOC_FIELDS}, strftime(make_timestamp(\"transactionDate\" * 1000), "
    f"'%a %b %d %H:%M:%S UTC %Y') AS \"transactionDate\", \"paymentMethod\" FROM {_INDEX}"
)
CATEGORY_BREAKDOWN_SQL = (
    "SELECT \"productCategory\", count(*) AS doc_count FROM "
    f"{_INDEX} WHERE \"productCategory\" IS NOT NULL GROUP BY 1"
)
COLLECTION_CATEGORY_COUNTS_SQL = (
    "SELECT \"productCategory\", count(*) AS doc_count FROM "
    f"{_COLLECTION} WHERE \"productCategory\" IS NOT NULL GROUP BY 1"
)
FIND_DOCUMENTS_SQL = (
    f"SELECT * FROM {_COLLECTION} WHERE \"customerId\" = 'walkin_guest' AND currency = 'GBP'"
)
PAYMENT_METHOD_BREAKDOWN_SQL = (
    "SELECT \"paymentMethod\", count(*) AS doc_count, sum(coalesce(\"totalCost\", 0.0)) AS total_sales "
    f"FROM {_INDEX} WHERE \"paymentMethod\" IS NOT NULL GROUP BY 1"
)
CUSTOMER_SALES_TOTALS_SQL = (
    "SELECT \"customerId\", count(*) AS doc_count, sum(coalesce(\"totalCost\", 0.0)) AS total_sales "
    f"FROM {_INDEX} WHERE \"customerId\" IS NOT NULL GROUP BY 1"
)
DASHBOARD_CATEGORY_BREAKDOWN_SQL = (
    "SELECT \"productCategory\", count(*) AS doc_count FROM "
    f"{_INDEX} WHERE \"productCategory\" IS NOT NULL AND \"transactionDate\" IS NOT NULL "
    f"AND make_timestamp((\"transactionDate\" // 1000) * 1000000) >= TIMESTAMP '{DASHBOARD_START}' "
    f"AND make_timestamp((\"transactionDate\" // 1000) * 1000000) < TIMESTAMP '{DASHBOARD_END}' GROUP BY 1"
)
INDEX_LATEST_DOCUMENTS_SQL = (
    "WITH latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY "
    "\"transactionId\" ORDER BY arrival_ts DESC, \"partition\" DESC, \"offset\" DESC) AS rn "
    f"FROM ({ACCEPTED_TRANSACTIONS_SQL})) WHERE rn = 1) "
    "SELECT \"transactionId\" AS _id, \"transactionId\", \"productId\", \"productName\", "
    "\"productCategory\", \"productPrice\", \"productQuantity\", \"productBrand\", \"totalCost\", "
    "currency, \"customerId\", epoch_ms(\"transactionDate\") AS \"transactionDate\", \"paymentMethod\" "
    f"FROM latest UNION ALL SELECT * FROM {_INDEX} WHERE _id NOT IN (SELECT \"transactionId\" FROM latest)"
)


def index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return docsrc.read_index_documents(load(spark, data_dir, "search_docs"))


def collection_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return docsrc.read_collection_documents(load(spark, data_dir, "collection_docs"))


def read_index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every search-index document as typed columns."""
    return index_documents(spark, data_dir)


def read_collection_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every collection document as typed columns, repeats included."""
    return collection_documents(spark, data_dir)


def _reindex(spark: SparkSession, data_dir: str, pattern: str, name: str, target: str | None) -> DataFrame:
    """Copy the index to a new keyed index with the date rewritten; the source
    is only read."""
    copy = reindex_dates(index_documents(spark, data_dir), pattern)
    return write_once(copy, target or work_folder(spark, name))


def reindex_readable_date(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Index copy ``transaction_test``: dates as readable UTC text."""
    return _reindex(spark, data_dir, READABLE_DATE_FORMAT, "transaction_test", target)


def reindex_iso_date(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Index copy ``transaction_new``: dates as ISO UTC text to whole seconds."""
    return _reindex(spark, data_dir, ISO_SECONDS_FORMAT, "transaction_new", target)


def dashboard_category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per category in the ISO-dated copy, inside the time slider."""
    copy = reindex_iso_date(spark, data_dir)
    t = F.to_timestamp(F.col("transactionDate"), ISO_SECONDS_FORMAT)
    window = copy.where(
        (t >= F.to_timestamp(F.lit(DASHBOARD_START))) & (t < F.to_timestamp(F.lit(DASHBOARD_END)))
    )
    return breakdowns.terms_breakdown(window, "productCategory")


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per category in the live index."""
    return breakdowns.terms_breakdown(index_documents(spark, data_dir), "productCategory")


def collection_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per category in the collection; a re-sent sale counts twice."""
    return breakdowns.terms_breakdown(collection_documents(spark, data_dir), "productCategory")


def find_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collection documents of the walk-in customer paid in pounds."""
    return docsrc.find_documents(collection_documents(spark, data_dir), **FIND_FILTER)


def payment_method_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and summed total cost per payment method."""
    return breakdowns.terms_breakdown(
        index_documents(spark, data_dir), "paymentMethod", with_sales=True
    )


def customer_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and summed total cost per customer (a heavily skewed key)."""
    return breakdowns.terms_breakdown(
        index_documents(spark, data_dir), "customerId", with_sales=True
    )


def approx_unique_customers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers and exact documents per category."""
    return breakdowns.unique_count(index_documents(spark, data_dir), "productCategory", "customerId")


def approx_total_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of total cost per category."""
    return breakdowns.percentiles(index_documents(spark, data_dir), "productCategory", "totalCost")


def merged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search index overlaid by the last-arrived accepted record of each id, in
    one aggregation over both."""
    arriving = document_fields(accepted(spark, data_dir), keep=ARRIVAL_ORDER)
    indexed = index_documents(spark, data_dir).select(
        "*", *[F.lit(None).cast(arriving.schema[c].dataType).alias(c) for c in ARRIVAL_ORDER]
    )
    return keep_last(indexed.unionByName(arriving), ["_id"], ARRIVAL_ORDER).select(*DOCUMENT_OUTPUT)


def index_latest_documents(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The search index with accepted transactions merged in by ``_id`` (each id ends
    at its last-arrived document), written as a new index."""
    return write_once(merged_documents(spark, data_dir), target or work_folder(spark, "index"))
