"""Consolidation and erasure over several stores. Sales and customers are made up for the
tests."""

from __future__ import annotations

import datetime as dt
import json

from compare import diff
from ledgerline.plans.all_stores import consolidate, erase
from ledgerline.schemas import DOCUMENT_COLUMNS, RELATIONAL_COLUMNS, RELATIONAL_SCHEMA
from ledgerline.sources.documents import STORE_SCHEMA, ConnectorStore
from ledgerline.sources.tables import BatchTable
from ledgerline.streaming.jobs import DECODED_SCHEMA

NOON = dt.datetime(2024, 1, 1, 12)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _record(own, quantity, offset):
    known = {"partition": 0, "offset": offset, "arrival_ts": NOON, "transactionId": own, "productQuantity": quantity,
             "productPrice": 1.0, "totalCost": 1.0, "transactionDate": NOON}
    return tuple(known.get(c) for c in DECODED_SCHEMA.names)


def _document(_id, own, quantity):
    known = {"_id": _id, "transactionId": own, "productQuantity": quantity, "transactionDate": 1704110400000}
    return tuple(known.get(c) for c in STORE_SCHEMA.names)


def _stored(own, quantity):
    known = {"transaction_id": own, "product_quantity": quantity, "product_price": 1.0, "total_amount": 1.0}
    return tuple(known.get(c) for c in RELATIONAL_COLUMNS)


def test_every_store_gains_what_it_lacks(spark, scratch):
    records = spark.createDataFrame([_record("a", 1, 1), _record("a", 2, 2)], DECODED_SCHEMA)
    transactions = BatchTable(spark, scratch + "/transactions", RELATIONAL_SCHEMA, ["transaction_id"])
    transactions.create(spark.createDataFrame([_stored("a", 9), _stored("b", 3)], RELATIONAL_SCHEMA))
    index = BatchTable(spark, scratch + "/index", STORE_SCHEMA, ["_id"])
    index.create(spark.createDataFrame([_document("b", "b", 8), _document("c", None, None)], STORE_SCHEMA))
    collection = ConnectorStore(spark, "json", {"path": scratch + "/collection"})
    old = [_document("01", "d", 4), _document("02", "d", 5), _document("03", "c", 7), _document("04", None, 6)]
    collection.write(spark.createDataFrame(old, STORE_SCHEMA))

    got = {r["transaction_id"]: (r["product_quantity"], r["source"]) for r in
           consolidate(records, transactions, index, collection, 0).collect()}
    assert got == {"a": (2, "topic"), "b": (3, "table"), "c": (0, "index"), "d": (5, "collection")}
    stores = [_rows(s.read()) for s in (transactions, index, collection)]
    numbers = RELATIONAL_COLUMNS.index("product_quantity"), STORE_SCHEMA.names.index("productQuantity")
    assert {r[0]: r[numbers[0]] for r in stores[0]} == {own: quantity for own, (quantity, _) in got.items()}
    assert {r[0]: r[numbers[1]] for r in stores[1]} == {own: quantity for own, (quantity, _) in got.items()}
    added = [r for r in stores[2] if r not in old]
    assert len(stores[2]) == len(old) + 2 and {r[1] for r in added} == {"a", "b"}
    assert {len(r[0]) for r in added} == {24}
    consolidate(records, transactions, index, collection, 1)
    assert all(not diff(_rows(s.read()), rows) for s, rows in zip((transactions, index, collection), stores))


def test_only_the_customers_id_is_erased(spark, scratch):
    transactions = BatchTable(spark, scratch + "/transactions", RELATIONAL_SCHEMA, ["transaction_id"])
    place = RELATIONAL_COLUMNS.index("customer_id")
    owners = {"1": "Zoë", "2": "Zoë ", "3": "zoë", "4": None}
    transactions.create(
        spark.createDataFrame([(*_stored(own, 1)[:place], who, *_stored(own, 1)[place + 1:]) for own, who in owners.items()], RELATIONAL_SCHEMA)
    )
    whole = dict.fromkeys(DOCUMENT_COLUMNS) | {"totalCost": 2.675, "transactionDate": 1704110400000, "productName": 'a "customerId": "Zoë"\n'}
    texts = {
        "plain": json.dumps(whole | {"customerId": "Zoë"}, ensure_ascii=False),
        "escaped": json.dumps(whole | {"customerId": "Zoë", "more": {"customerId": "Zoë"}}),
        "longer": json.dumps(whole | {"customerId": "Zoë2"}),
        "none": json.dumps(whole),
        "cut": '{"customerId": "Zoë"',
        "list": '["Zoë"]',
        "missing": None,
    }
    docs = BatchTable(spark, scratch + "/docs", spark.createDataFrame([], "_id string, _source string").schema, ["_id"])
    docs.create(spark.createDataFrame(list(texts.items()), docs.schema))
    customers = spark.createDataFrame([("Zoë",), ("Zoë",), (None,)], "customer_id string")

    unreadable = {("index", own, "unreadable") for own in ("cut", "list", "missing")}
    erased = {("transactions", "1", "erased"), ("index", "plain", "erased"), ("index", "escaped", "erased")}
    found = _rows(erase(customers, transactions, {"index": (docs, "_source")}, 0))
    assert len(found) == 6 and set(found) == unreadable | erased
    assert {r["transaction_id"]: r["customer_id"] for r in transactions.read().collect()} == owners | {"1": None}
    now = {r["_id"]: r["_source"] for r in docs.read().collect()}
    for own in ("plain", "escaped"):
        assert json.loads(now.pop(own)) == json.loads(texts.pop(own)) | {"customerId": None}
    assert now == texts
    assert set(_rows(erase(customers, transactions, {"index": (docs, "_source")}, 1))) == unreadable
