"""Keeping the stores right: their history, what they miss, and how to mend it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.decode import accepted_rows, decode_messages
from ledgerline.functions.encode import to_relational
from ledgerline.operators import totals
from ledgerline.operators.currency import in_dollars
from ledgerline.operators.history import versions
from ledgerline.operators.latest import keep_last, latest_transactions
from ledgerline.operators.reconcile import store_states
from ledgerline.plans.common import accepted, decoded, load, stored_transactions
from ledgerline.plans.documents import READ_COLLECTION_DOCUMENTS_SQL, index_documents
from ledgerline.plans.ingest import RELATIONAL_ROWS_SQL
from ledgerline.schemas import (
    ARRIVAL_ORDER,
    DECODED_OUTPUT,
    RELATIONAL_COLUMNS,
    RELATIONAL_SCHEMA,
    TABLE_KEYS,
    TABLE_SCHEMAS,
)
from ledgerline.session import work_folder
from ledgerline.sources.documents import read_collection_documents
from ledgerline.sources.tables import BatchTable, DatabaseTable, read_table, write_once

MIGRATED_TRANSACTIONS_SQL = f"""
SELECT "transactionId" AS transaction_id, "productId" AS product_id, "productName" AS product_name,
       "productCategory" AS product_category, coalesce("productPrice", 0) AS product_price,
       coalesce("productQuantity", 0) AS product_quantity, "productBrand" AS product_brand,
       coalesce("totalCost", 0) AS total_amount, currency, "customerId" AS customer_id,
       epoch_ms("transactionDate") AS transaction_date, "paymentMethod" AS payment_method
FROM ({READ_COLLECTION_DOCUMENTS_SQL}) WHERE "transactionId" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY "transactionId" ORDER BY _id DESC) = 1
"""
_VALUES = ", ".join(c for c in RELATIONAL_COLUMNS if c != "transaction_id")
_STORED_VALUES = _VALUES.replace("transaction_date", "timezone('UTC', transaction_date) AS transaction_date")
TRANSACTION_HISTORY_SQL = f"""
WITH rows AS (
    SELECT transaction_id, {_STORED_VALUES}, NULL::TIMESTAMP AS arrival_ts, NULL::INTEGER AS "partition", NULL::BIGINT AS "offset"
    FROM txn_store
    UNION ALL
    SELECT r.transaction_id, {_VALUES}, timezone('UTC', m."timestamp"), r."partition", r."offset"
    FROM ({RELATIONAL_ROWS_SQL}) r JOIN txn_messages m ON m."partition" = r."partition" AND m."offset" = r."offset"
), changes AS (
    SELECT *, row_number() OVER w AS place, lag(row({_VALUES})) OVER w AS before FROM rows
    WINDOW w AS (PARTITION BY transaction_id ORDER BY arrival_ts NULLS FIRST, "partition", "offset")
)
SELECT transaction_id, CAST(row_number() OVER w AS INTEGER) AS version, {_VALUES}, arrival_ts AS valid_from,
       lead(arrival_ts) OVER w AS valid_to
FROM changes WHERE place = 1 OR row({_VALUES}) IS DISTINCT FROM before
WINDOW w AS (PARTITION BY transaction_id ORDER BY place)
"""

# The arrival order of the record that a row of the transactions table came from.
_ORDER_SCHEMA = [
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
]
# Records set aside, until a later entry marks them as recovered.
OPEN_RECORDS_SCHEMA = T.StructType(
    [
        *_ORDER_SCHEMA,
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("recovered", T.BooleanType()),
    ]
)


def _ordered_rows(rows: DataFrame) -> DataFrame:
    """Stored rows with the arrival order they lack."""
    return rows.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in _ORDER_SCHEMA])


def transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each sale with the time it was valid."""
    arriving = to_relational(accepted(spark, data_dir), keep=ARRIVAL_ORDER)
    return versions(_ordered_rows(stored_transactions(spark, data_dir)).unionByName(arriving))


def reconcile_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales that the transactions table or the search index misses or holds outdated."""
    return store_states(
        latest_transactions(accepted(spark, data_dir)), stored_transactions(spark, data_dir), index_documents(spark, data_dir)
    )


def transactions_by_arrival(spark: SparkSession, root: str) -> BatchTable:
    """A transactions table that knows the arrival of every row, so that an older
    record never replaces a newer one."""
    return BatchTable(spark, root, T.StructType([*RELATIONAL_SCHEMA.fields, *_ORDER_SCHEMA]), TABLE_KEYS["transactions"], ARRIVAL_ORDER)


def open_records(quarantine: BatchTable) -> DataFrame:
    """What is still in the quarantine."""
    return quarantine.read().where(~F.col("recovered")).drop("recovered")


def recover(quarantine: BatchTable, transactions: BatchTable, batch_id: int) -> DataFrame:
    """Read the quarantine again, forgiving field names, and merge what now decodes.

    Recovered records leave the quarantine and the others stay as they are. Returns the
    recovered records; ``applied`` says whether the transactions table now holds the
    record. Run again, it finds nothing to recover and changes nothing.
    """
    messages = open_records(quarantine).withColumnRenamed("arrival_ts", "timestamp")
    again = decode_messages(messages, any_names=True).where(F.col("reason").isNull()).drop("reason")
    recovered = write_once(again, work_folder(quarantine.spark, "recovered"))
    if recovered.isEmpty():
        return recovered.select(*DECODED_OUTPUT, F.lit(True).alias("applied"))
    transactions.write(to_relational(recovered, keep=ARRIVAL_ORDER), batch_id)
    # Last, so that a run that is cut short before finds them again.
    quarantine.write(recovered.select(*ARRIVAL_ORDER, "key", "value", F.lit(True).alias("recovered")), batch_id)
    held = transactions.read(["transaction_id", *ARRIVAL_ORDER]).select(
        F.col("transaction_id").alias("transactionId"), F.struct(*ARRIVAL_ORDER).alias("_held")
    )
    applied = F.col("_held").eqNullSafe(F.struct(*ARRIVAL_ORDER))
    return recovered.join(held, "transactionId").select(*DECODED_OUTPUT, applied.alias("applied"))


def recover_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into a copy of the stored table and a quarantine, then recover
    the quarantined sales whose only fault is in their field names."""
    root = work_folder(spark, "recover-quarantine")
    transactions = transactions_by_arrival(spark, f"{root}/transactions")
    quarantine = BatchTable(spark, f"{root}/quarantine", OPEN_RECORDS_SCHEMA, ["partition", "offset"])
    records = write_once(decoded(spark, data_dir), f"{root}/decoded")
    transactions.create(_ordered_rows(stored_transactions(spark, data_dir)))
    transactions.write(to_relational(accepted_rows(records), keep=ARRIVAL_ORDER), 0)
    rejected = records.where(F.col("reason").isNotNull())
    quarantine.create(rejected.select(*ARRIVAL_ORDER, "key", "value", F.lit(False).alias("recovered")))
    return recover(quarantine, transactions, 1)


def parquet_tables(spark: SparkSession, root: str) -> dict[str, BatchTable]:
    """The four relational tables as Parquet."""
    return {name: BatchTable(spark, f"{root}/{name}", schema, TABLE_KEYS[name]) for name, schema in TABLE_SCHEMAS.items()}


def database_tables(connect: Callable[[], object], dialect: str = "postgres") -> dict[str, DatabaseTable]:
    """The four relational tables in a database that ``connect`` opens."""
    return {name: DatabaseTable(connect, name, schema, TABLE_KEYS[name], dialect) for name, schema in TABLE_SCHEMAS.items()}


# How each totals table follows from the sales.
_TOTALS = {
    "sales_per_category": totals.sales_per_category,
    "sales_per_day": totals.sales_per_day,
    "sales_per_month": totals.sales_per_month,
}


def sales_totals(rows: DataFrame) -> dict[str, DataFrame]:
    """The content of each totals table over rows of the transactions table."""
    sales = totals.stored_as_transactions(rows)
    return {name: total(sales) for name, total in _TOTALS.items()}


def repair_totals(
    spark: SparkSession, tables: dict[str, BatchTable] | dict[str, DatabaseTable], batch_id: int, tolerance: float = 0.005
) -> DataFrame:
    """Put right every stored total that the transactions table contradicts.

    Totals go wrong when a job restarts from zero and overwrites them. Returns the rows
    that differed by more than ``tolerance``, were missing or should not exist:
    ``table_name``, the key columns of all totals tables (null where a table lacks them),
    ``stored_total`` and ``right_total``. Only these rows are written, as batch
    ``batch_id``, which has to be later than the batches in the tables. Run again, it
    finds nothing.
    """
    keys = {"transaction_date": "date", "year": "int", "month": "int", "category": "string"}
    found = None
    for name, right in sales_totals(read_table(spark, tables["transactions"])).items():
        own = TABLE_KEYS[name]
        due = right.select(*own, F.col("total_sales").alias("right_total"), F.lit(True).alias("_due"))
        held = read_table(spark, tables[name]).select(*own, F.col("total_sales").alias("stored_total"), F.lit(True).alias("_held"))
        stored, right = F.col("stored_total"), F.col("right_total")
        same = stored.eqNullSafe(right) | F.coalesce(F.abs(stored - right) <= tolerance, F.lit(False))
        wrong = due.join(held, own, "full").where(F.col("_due").isNull() | F.col("_held").isNull() | ~same).select(
            F.lit(name).alias("table_name"),
            *[(F.col(k) if k in own else F.lit(None)).cast(kind).alias(k) for k, kind in keys.items()],
            "stored_total", "right_total", "_due",
        )
        found = wrong if found is None else found.unionByName(wrong)
    found = write_once(found, work_folder(spark, "wrong-totals"))
    for name in _TOTALS:
        wrong = found.where(F.col("table_name") == name)
        right = wrong.where("_due").withColumnRenamed("right_total", "total_sales")
        tables[name].write(right, batch_id, removed=wrong.where("_due is null"))
    return found.drop("_due")


def migrate_collection(
    collection: DataFrame, tables: dict[str, BatchTable] | dict[str, DatabaseTable], set_aside: str
) -> DataFrame:
    """Load a document collection into relational tables and build the totals from it.

    ``collection`` has ``_id`` and ``document``. Of several documents with one
    transaction id the last inserted counts, the one with the greatest ``_id``. Documents
    that do not parse or lack a transaction id go to the new folder ``set_aside`` as they
    are. Running it again, with another such folder, gives the same tables.
    """
    spark = collection.sparkSession
    for table in tables.values():
        table.create()

    parsed = read_collection_documents(collection).where(F.col("transactionId").isNotNull())
    collection.join(parsed.select("_id"), "_id", "left_anti").write.parquet(set_aside)
    zero = {f: F.coalesce(f, F.lit(0)).cast(parsed.schema[f].dataType) for f in ("productPrice", "productQuantity", "totalCost")}
    typed = parsed.withColumns({**zero, "transactionDate": F.timestamp_millis("transactionDate")})
    tables["transactions"].write(to_relational(keep_last(typed, ["transactionId"], ["_id"])), 0)
    for name, total in sales_totals(read_table(spark, tables["transactions"])).items():
        tables[name].write(total, 0)
    return read_table(spark, tables["transactions"])


def migrate_collection_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the document collection into new relational tables, each sale once."""
    root = work_folder(spark, "migrated-collection")
    return migrate_collection(load(spark, data_dir, "collection_docs"), parquet_tables(spark, root), f"{root}/set-aside")


def sales_in_dollars(sales: DataFrame, rates: DataFrame, tables: dict[str, BatchTable] | dict[str, DatabaseTable]) -> DataFrame:
    """Rows of the transactions table with their value in US dollars, and the three totals
    tables in dollars written to ``tables``.

    ``rates`` has a ``date`` and ``usd_per_gbp``. Sales without a value in dollars (see
    ``in_dollars``) are in no total.
    """
    spark = sales.sparkSession
    needed = sales.select("transaction_id", "product_category", "transaction_date", "currency", "total_amount")
    valued = write_once(in_dollars(needed, rates), work_folder(spark, "in-dollars"))
    for name, total in sales_totals(valued.where("total_usd is not null").withColumn("total_amount", F.col("total_usd"))).items():
        tables[name].create()
        tables[name].write(total, 0)
    return valued.select("transaction_id", "currency", "total_amount", "rate", "total_usd")
