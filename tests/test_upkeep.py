"""History, reconciliation, recovery and migration of sales. Records written here are
made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import sqlite3
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from compare import diff
from ledgerline.operators import totals
from ledgerline.operators.currency import in_dollars
from ledgerline.operators.history import as_of, versions
from ledgerline.operators.latest import latest_transactions
from ledgerline.operators.reconcile import store_states
from ledgerline.plans import documents, store, upkeep
from ledgerline.plans.common import accepted
from ledgerline.schemas import RELATIONAL_COLUMNS, RELATIONAL_SCHEMA
from ledgerline.sources.tables import BatchTable, read_table

# The connection classes below run in Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FormatCursor(sqlite3.Cursor):
    """Takes the ``%s`` parameters of the PostgreSQL and MySQL drivers."""

    def execute(self, statement, values=()):
        return super().execute(statement.replace("%s", "?"), values)

    def executemany(self, statement, rows):
        return super().executemany(statement.replace("%s", "?"), rows)


class FormatConnection(sqlite3.Connection):
    def cursor(self):
        return super().cursor(FormatCursor)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _sale(own, quantity, hour, offset=0, **changes):
    row = dict.fromkeys(RELATIONAL_COLUMNS) | {"transaction_id": own, "product_quantity": quantity, "product_price": 1.0, "total_amount": 1.0}
    at = None if hour is None else dt.datetime(2024, 1, 1, hour)
    return (*(row | changes).values(), at, None if hour is None else 0, None if hour is None else offset)


def test_versions(spark):
    schema = spark.createDataFrame([], RELATIONAL_SCHEMA).selectExpr("*", "timestamp'2024-01-01' arrival_ts", "0 partition", "0L offset").schema
    rows = [
        _sale("a", 1, None), _sale("a", 1, 1), _sale("a", 2, 2), _sale("a", 2, 2, 1), _sale("a", 2, 3), _sale("a", 1, 3, 1),
        _sale("b", 5, 4, 7), _sale("b", 6, 4, 8), _sale("b", 6, 5, currency="USD"), _sale("A", 1, 6), *[_sale("a", 1, 9, i) for i in range(50)],
    ]
    for f in schema.fields:
        f.nullable = True
    history = versions(spark.createDataFrame(rows, schema))
    got = [(r["transaction_id"], r["version"], r["product_quantity"], r["valid_from"] and r["valid_from"].hour, r["valid_to"] and r["valid_to"].hour)
           for r in history.orderBy("transaction_id", "version").collect()]
    assert got == [
        ("A", 1, 1, 6, None), ("a", 1, 1, None, 2), ("a", 2, 2, 2, 3), ("a", 3, 1, 3, None),
        ("b", 1, 5, 4, 4), ("b", 2, 6, 4, 5), ("b", 3, 6, 5, None),
    ]
    then = {r["transaction_id"]: r["product_quantity"] for r in as_of(history, "2024-01-01 04:30:00").collect()}
    assert then == {"a": 1, "b": 6}


def test_open_versions_are_the_merged_table(spark, small):
    open_ones = upkeep.transaction_history(spark, small).where("valid_to is null").select(*RELATIONAL_COLUMNS)
    assert not diff(_rows(open_ones), _rows(store.merge_transactions_table(spark, small)))


def test_nothing_to_reconcile_once_both_stores_are_written(spark, small):
    latest = latest_transactions(accepted(spark, small))
    found = {r["transactionId"]: (r["table_state"], r["index_state"]) for r in upkeep.reconcile_sinks(spark, small).collect()}
    held = {r[0] for r in store.stored_transactions(spark, small).select("transaction_id").collect()}
    assert {state[0] == "missing" for own, state in found.items() if own in held} == {False}
    assert {state[0] for own, state in found.items() if own not in held} == {"missing"}
    table, index = store.merge_transactions_table(spark, small), documents.index_latest_documents(spark, small)
    assert store_states(latest, table, index).count() == 0
    some = latest.orderBy("transactionId").first()["transactionId"]
    changed = table.withColumn("currency", F.when(F.col("transaction_id") != some, F.col("currency")))
    assert (some, "differs", "current") in _rows(store_states(latest, changed, index).select("transactionId", "table_state", "index_state"))


def test_recovery_changes_nothing_the_second_time(spark, small, monkeypatch):
    tables = []
    recover = upkeep.recover
    monkeypatch.setattr(upkeep, "recover", lambda *a: tables.append(a) or recover(*a))
    recovered = _rows(upkeep.recover_quarantine(spark, os.path.join(os.path.dirname(small), "sf0.01")))
    quarantine, transactions, _ = tables[0]
    assert recovered and len({r[:2] for r in recovered}) == len(recovered)
    left, rows = _rows(upkeep.open_records(quarantine)), _rows(transactions.read())
    assert left and not {r[:2] for r in recovered} & {(r[1], r[2]) for r in left}
    held = {(r[0], r[-2], r[-1]) for r in rows}
    assert all(((r[3], r[0], r[1]) in held) == r[-1] for r in recovered)
    assert recover(quarantine, transactions, 2).count() == 0
    assert not diff(_rows(upkeep.open_records(quarantine)), left) and not diff(_rows(transactions.read()), rows)


def test_recovered_records_do_not_undo_newer_versions(spark, scratch):
    transactions = upkeep.transactions_by_arrival(spark, scratch + "/transactions")
    transactions.create()
    transactions.write(spark.createDataFrame([_sale("a", 9, 5)], transactions.schema), 0)
    quarantine = BatchTable(spark, scratch + "/quarantine", upkeep.OPEN_RECORDS_SCHEMA, ["partition", "offset"])
    values = ['{"transactionid": "a", "productQuantity": 1}', '{"transactionId": "b", "more": [1]}', '{"transactionId": "c", "TransactionId": "d"}', None]
    rows = [(dt.datetime(2024, 1, 1, 1), 0, i, b"k", v and v.encode(), False) for i, v in enumerate(values)]
    quarantine.create(spark.createDataFrame(rows, upkeep.OPEN_RECORDS_SCHEMA))
    got = {r["transactionId"]: r["applied"] for r in upkeep.recover(quarantine, transactions, 1).collect()}
    assert got == {"a": False, "b": True}
    assert {r["transaction_id"]: r["product_quantity"] for r in transactions.read().collect()} == {"a": 9, "b": 0}
    assert sorted(r["offset"] for r in upkeep.open_records(quarantine).collect()) == [2, 3]


@pytest.mark.parametrize("kind", ["parquet", "database"])
def test_migrated_twice_gives_the_same_tables(spark, small, scratch, kind):
    file = scratch + "/sales.db"

    def connect():
        return sqlite3.connect(file, timeout=120, factory=FormatConnection)

    tables = upkeep.parquet_tables(spark, scratch) if kind == "parquet" else upkeep.database_tables(connect)
    docs = spark.read.parquet(os.path.join(small, "collection_docs.parquet"))
    odd = spark.createDataFrame([("1", "{bad"), ("2", '{"currency": "USD"}'), ("3", '{"transactionId": "x", "totalCost": null}')], docs.schema)
    runs = []
    for run in ("one", "two"):
        got = upkeep.migrate_collection(docs.unionByName(odd), tables, f"{scratch}/aside-{run}")
        read = [t.read(spark) if kind == "database" else t.read() for t in tables.values()]
        runs.append([_rows(df) for df in read])
        assert sorted(r["_id"] for r in spark.read.parquet(f"{scratch}/aside-{run}").collect()) == ["1", "2"]
        assert not diff(_rows(got), runs[-1][0])
    assert all(rows and not diff(rows, again) for rows, again in zip(*runs))
    sales = totals.stored_as_transactions(got)
    for rows, total in zip(runs[0][1:], (totals.sales_per_category, totals.sales_per_day, totals.sales_per_month)):
        assert not diff(rows, _rows(total(sales)))
    expected = upkeep.migrate_collection_to_tables(spark, small)
    assert not diff([r for r in runs[0][0] if r[0] != "x"], _rows(expected))


@pytest.mark.parametrize("kind", ["parquet", "database"])
def test_only_wrong_totals_are_repaired(spark, small, scratch, kind):
    file = scratch + "/sales.db"

    def connect():
        return sqlite3.connect(file, timeout=120, factory=FormatConnection)

    tables = upkeep.parquet_tables(spark, scratch) if kind == "parquet" else upkeep.database_tables(connect)
    rows = store.stored_transactions(spark, small)
    tables["transactions"].create(rows)
    right = {name: _rows(total) for name, total in upkeep.sales_totals(rows).items()}
    for name, total in right.items():
        kept = sorted(total)[1:]
        # One row is missing, one is wrong, one is off by less than a cent, and one should not exist.
        kept[0] = (*kept[0][:-1], kept[0][-1] + 7)
        kept[1] = (*kept[1][:-1], kept[1][-1] + 0.001)
        extra = (2031, 1, 5.0) if name == "sales_per_month" else (dt.date(2031, 1, 1), *kept[0][1:-1], 5.0)
        tables[name].create(spark.createDataFrame([*kept, extra], tables[name].schema))
    wrong = _rows(upkeep.repair_totals(spark, tables, 0))
    for name, total in right.items():
        found = [r[-2:] for r in wrong if r[0] == name]
        assert len(found) == 3 and (5.0, None) in found and sum(stored is None for stored, _ in found) == 1
        assert not diff(_rows(read_table(spark, tables[name])), total, rel=1e-3)
    assert upkeep.repair_totals(spark, tables, 1).count() == 0


def test_rates_hold_until_the_next(spark):
    rates = spark.createDataFrame(
        [("2024-01-05", 1.25), ("2024-01-08", 1.5), ("2024-01-08", 1.4), (None, 9.0), ("2024-01-07", None)], "date string, usd_per_gbp double"
    ).withColumn("date", F.to_date("date"))
    sales = [
        ("GBP", "2024-01-04 23:59:59", None), ("GBP", "2024-01-05 00:00:00", 1.25), ("GBP", "2024-01-07 12:00:00", 1.25),
        ("GBP", "2024-01-08 00:00:00", 1.5), ("GBP", "2031-01-01 00:00:00", 1.5), ("GBP", None, None),
        ("USD", None, 1.0), ("usd", "2024-01-05 00:00:00", None), (None, "2024-01-05 00:00:00", None),
    ]
    rows = spark.createDataFrame([(i, c, t, 10.0) for i, (c, t, _) in enumerate(sales)], "id int, currency string, at string, total_amount double")
    rows = rows.withColumn("transaction_date", F.to_timestamp("at"))
    got = {r["id"]: (r["rate"], r["total_usd"]) for r in in_dollars(rows, rates).collect()}
    assert got == {i: (rate, rate and 10.0 * rate) for i, (_, _, rate) in enumerate(sales)}
    assert {r["rate"] for r in in_dollars(rows, rates.limit(0)).collect()} == {None, 1.0}
