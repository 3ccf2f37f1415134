"""Jobs over the transactions table, the search index and the document collection together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.encode import document_fields, from_relational, to_relational
from ledgerline.operators.latest import keep_last
from ledgerline.plans.common import accepted, load, stored_transactions
from ledgerline.plans.documents import (
    READ_COLLECTION_DOCUMENTS_SQL,
    READ_INDEX_DOCUMENTS_SQL,
    collection_documents,
    index_documents,
)
from ledgerline.plans.ingest import LATEST_TRANSACTIONS_SQL
from ledgerline.schemas import ARRIVAL_ORDER, RELATIONAL_COLUMNS, RELATIONAL_SCHEMA, TABLE_KEYS
from ledgerline.session import work_folder
from ledgerline.sources.documents import STORE_SCHEMA, ConnectorStore, json_fields
from ledgerline.sources.tables import BatchTable, DatabaseTable, read_table, write_once

# Customers who asked to be forgotten.
CUSTOMERS_TO_ERASE = ("walkin_guest", "ta.xafen3", "gil_ñe")

_FIELDS = """"productId" AS product_id, "productName" AS product_name, "productCategory" AS product_category,
    coalesce("productPrice", 0) AS product_price, coalesce("productQuantity", 0) AS product_quantity, "productBrand" AS product_brand,
    coalesce("totalCost", 0) AS total_amount, currency, "customerId" AS customer_id"""
CONSOLIDATED_SALES_SQL = f"""
SELECT * EXCLUDE (place, _id) FROM (
    SELECT "transactionId" AS transaction_id, {_FIELDS}, "transactionDate" AS transaction_date, "paymentMethod" AS payment_method,
           'topic' AS source, 1 AS place, NULL AS _id FROM ({LATEST_TRANSACTIONS_SQL})
    UNION ALL SELECT {", ".join(RELATIONAL_COLUMNS).replace("transaction_date", "timezone('UTC', transaction_date)")}, 'table', 2, NULL
    FROM txn_store
    UNION ALL SELECT _id, {_FIELDS}, epoch_ms("transactionDate"), "paymentMethod", 'index', 3, NULL FROM ({READ_INDEX_DOCUMENTS_SQL})
    UNION ALL SELECT "transactionId", {_FIELDS}, epoch_ms("transactionDate"), "paymentMethod", 'collection', 4, _id
    FROM ({READ_COLLECTION_DOCUMENTS_SQL})
) WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY place, _id DESC) = 1
"""
_ERASED = "('" + "', '".join(CUSTOMERS_TO_ERASE) + "')"
ERASED_RECORDS_SQL = f"""
SELECT 'transactions' AS store, transaction_id AS record_id, 'erased' AS status FROM txn_store WHERE customer_id IN {_ERASED}
UNION ALL SELECT 'index', _id, 'erased' FROM ({READ_INDEX_DOCUMENTS_SQL}) WHERE "customerId" IN {_ERASED}
UNION ALL SELECT 'collection', _id, 'erased' FROM ({READ_COLLECTION_DOCUMENTS_SQL}) WHERE "customerId" IN {_ERASED}
UNION ALL SELECT 'index', _id, 'unreadable' FROM search_docs WHERE _id NOT IN (SELECT _id FROM ({READ_INDEX_DOCUMENTS_SQL}))
UNION ALL SELECT 'collection', _id, 'unreadable' FROM collection_docs
WHERE _id NOT IN (SELECT _id FROM ({READ_COLLECTION_DOCUMENTS_SQL}))
"""


def _documents_as_rows(docs: DataFrame) -> DataFrame:
    """Typed documents as rows of the transactions table; missing numbers become 0."""
    numbers = {f: F.coalesce(f, F.lit(0)).cast(docs.schema[f].dataType) for f in ("productPrice", "productQuantity", "totalCost")}
    return to_relational(docs.withColumns(numbers | {"transactionDate": F.timestamp_millis("transactionDate")}), keep=["_id"])


def consolidate(
    records: DataFrame,
    transactions: BatchTable | DatabaseTable,
    index: BatchTable | ConnectorStore,
    collection: BatchTable | ConnectorStore,
    batch_id: int,
) -> DataFrame:
    """Give every store the sales that only others hold.

    Returns one row per sale found anywhere, as the transactions table holds it, with the
    ``source`` it comes from: the last of the decoded ``records`` (topic), else the
    table, the index, or the collection's document with the greatest ``_id``. Afterwards
    the table and the index hold these rows, and the collection has a new document for
    each sale it lacked. Only rows that differ are written, as batch ``batch_id``, so
    another run changes nothing. Documents without a transaction id are left out.
    """
    spark = records.sparkSession
    indexed = index.read().withColumn("transactionId", F.col("_id"))
    collected = collection.read()
    found = None
    # From the last choice to the first.
    for rank, (source, rows) in enumerate(
        {
            "collection": _documents_as_rows(collected),
            "index": _documents_as_rows(indexed),
            "table": read_table(spark, transactions),
            "topic": to_relational(records, keep=ARRIVAL_ORDER),
        }.items()
    ):
        rows = rows.where(F.col("transaction_id").isNotNull()).withColumns({"source": F.lit(source), "_rank": F.lit(rank)})
        found = rows if found is None else found.unionByName(rows, allowMissingColumns=True)
    best = keep_last(found, ["transaction_id"], ["_rank", *ARRIVAL_ORDER, "_id"])
    sales = write_once(best.select(*RELATIONAL_COLUMNS, "source"), work_folder(spark, "all-sales"))

    rows = sales.drop("source")
    docs = document_fields(from_relational(rows))
    transactions.write(rows.subtract(read_table(spark, transactions).select(*rows.columns)), batch_id)
    index.write(docs.subtract(index.read().select(*docs.columns)), batch_id)
    # Like the ids the collection gives: seconds first, so that later documents sort last.
    new_id = F.lower(F.concat(F.hex(F.unix_timestamp()), F.lpad(F.hex(F.monotonically_increasing_id()), 16, "0")))
    collection.write(docs.join(collected.select("transactionId"), "transactionId", "left_anti").withColumn("_id", new_id).select(*docs.columns), batch_id)
    return sales


def consolidate_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring copies of all stores to the same sales, the topic's included."""
    root = work_folder(spark, "consolidated")
    transactions = BatchTable(spark, f"{root}/transactions", RELATIONAL_SCHEMA, TABLE_KEYS["transactions"])
    index = BatchTable(spark, f"{root}/index", STORE_SCHEMA, ["_id"])
    collection = BatchTable(spark, f"{root}/collection", STORE_SCHEMA)
    transactions.create(stored_transactions(spark, data_dir))
    index.create(index_documents(spark, data_dir))
    collection.create(collection_documents(spark, data_dir))
    return consolidate(accepted(spark, data_dir), transactions, index, collection, 0)


def erase(
    customers: DataFrame,
    transactions: BatchTable | DatabaseTable,
    documents: dict[str, tuple[BatchTable, str]],
    batch_id: int,
) -> DataFrame:
    """Take the ids in ``customers.customer_id`` out of every store; all else stays.

    ``documents`` names each document store, its table keyed by ``_id`` and the column
    with the JSON text. Ids are compared exactly. Returns ``store``, ``record_id`` and
    ``status``: ``erased``, or ``unreadable`` for a text that is not a JSON object, which
    stays as it is for a person to look at. Raises if a readable record still holds an id
    afterwards. Changes are written as batch ``batch_id``.
    """
    spark = customers.sparkSession
    ids = customers.select("customer_id").distinct()

    def rows_held() -> DataFrame:
        return read_table(spark, transactions).join(ids, "customer_id", "left_semi")

    def documents_held(table: BatchTable, text: str) -> DataFrame:
        own = F.expr("try_variant_get(_fields['customerId'], '$', 'string')")
        parsed = table.read().withColumn("_fields", json_fields(text))
        return parsed.withColumn("customer_id", own).join(ids, "customer_id", "left_semi")

    def report(store: str, rows: DataFrame, key: str, status: str) -> DataFrame:
        return rows.select(F.lit(store).alias("store"), F.col(key).alias("record_id"), F.lit(status).alias("status"))

    changed = write_once(rows_held().withColumn("customer_id", F.lit(None).cast("string")), work_folder(spark, "erased"))
    transactions.write(changed, batch_id)
    left = [rows_held().select("transaction_id")]
    found = report("transactions", changed, "transaction_id", "erased")
    without = "map_concat(map_filter(_fields, (name, value) -> name <> 'customerId'), map('customerId', parse_json('null')))"
    for store, (table, text) in documents.items():
        erased = documents_held(table, text).withColumn(text, F.to_json(F.expr(without), {"ignoreNullFields": "false"}))
        changed = write_once(erased.select(*table.schema.names), work_folder(spark, "erased"))
        table.write(changed, batch_id)
        left.append(documents_held(table, text).select("_id"))
        unreadable = table.read().where(json_fields(text).isNull())
        found = found.unionByName(report(store, changed, "_id", "erased")).unionByName(report(store, unreadable, "_id", "unreadable"))
    if not all(rows.isEmpty() for rows in left):
        raise RuntimeError("a store still holds the id of an erased customer")
    return found


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the customers who asked for it from copies of the three stores."""
    root = work_folder(spark, "erase-customers")
    transactions = BatchTable(spark, f"{root}/transactions", RELATIONAL_SCHEMA, TABLE_KEYS["transactions"])
    transactions.create(stored_transactions(spark, data_dir))
    documents = {}
    for store, name, text in (("index", "search_docs", "_source"), ("collection", "collection_docs", "document")):
        rows = load(spark, data_dir, name)
        table = BatchTable(spark, f"{root}/{store}", rows.schema, ["_id"])
        table.create(rows)
        documents[store] = (table, text)
    customers = spark.createDataFrame([(own,) for own in CUSTOMERS_TO_ERASE], "customer_id string")
    return erase(customers, transactions, documents, 0)
