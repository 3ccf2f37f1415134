"""Six hand-made sales that separate event time from arrival time, a
correction from a re-send, and January 2024 from January 2025. They go
through the producer's wire format and the strict decoder first."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.decode import accepted_rows, decode_messages
from ledgerline.functions.encode import (
    ISO_SECONDS_FORMAT,
    READABLE_DATE_FORMAT,
    document_fields,
    encode_messages,
    reindex_dates,
)
from ledgerline.operators import running, totals
from ledgerline.operators.latest import latest_transactions
from ledgerline.schemas import TRANSACTION_SCHEMA

# seq, id, category, price, quantity, total, currency, event time, arrival time
SALES = [
    (1, "t1", "electronic", 100.00, 2, 200.0, "USD", "2024-01-31 10:00:00.123999", "2024-01-31 10:00:01"),
    (2, "t2", "fashion", 25.50, 2, 51.0, "GBP", "2024-01-31 12:00:00", "2024-01-31 12:00:01"),
    (3, "t3", "electronic", 10.25, 4, 41.0, "USD", "2024-01-31 23:59:59.999999", "2024-02-01 00:00:01"),
    (4, "t2", "fashion", 25.50, 3, 76.5, "GBP", "2024-01-31 12:00:00", "2024-02-01 09:00:01"),
    (5, "t4", "electronic", 30.00, 1, 30.0, "USD", "2024-02-01 09:00:00", "2024-02-01 09:00:01"),
    (6, "t5", "electronic", 500.00, 1, 500.0, "USD", "2025-01-15 08:00:00", "2025-01-15 08:00:01"),
]


def _ts(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def tx(spark):
    rows = [
        (i, c, "product1", "watch", cat, p, q, "kestro", tot, cur, "made_up_customer", _ts(e), "credit_card", _ts(a), seq)
        for seq, i, cat, p, q, tot, cur, e, a in SALES
        for c in [None]
    ]
    schema = (
        "transactionId string, unused string, productId string, productName string, productCategory string, "
        "productPrice double, productQuantity int, productBrand string, totalCost double, currency string, "
        "customerId string, transactionDate timestamp, paymentMethod string, arrival_ts timestamp, seq int"
    )
    raw = spark.createDataFrame(rows, schema)
    wire = encode_messages(raw.select(*TRANSACTION_SCHEMA.fieldNames()))
    wire = wire.withColumn("_seq", F.monotonically_increasing_id())
    stamped = raw.select("seq", "arrival_ts").withColumn("_seq", F.monotonically_increasing_id())
    messages = wire.join(stamped, "_seq").select(
        "key", "value", "topic", F.lit(0).alias("partition"), F.col("seq").cast("long").alias("offset"),
        F.col("arrival_ts").alias("timestamp"),
    )
    return accepted_rows(decode_messages(messages)).cache()


def _d(text):
    return dt.date.fromisoformat(text)


def _rows(df, *cols):
    return {tuple(r[c] for c in cols[:-1]): r[cols[-1]] for r in df.collect()}


def test_all_six_decode(tx):
    assert tx.count() == 6
    first = tx.where("offset = 1").collect()[0]
    assert first["transactionDate"] == dt.datetime(2024, 1, 31, 10, 0, 0, 123000)


def test_sales_per_category(tx):
    assert _rows(totals.sales_per_category(tx), "transaction_date", "category", "total_sales") == {
        (_d("2024-01-31"), "electronic"): 241.0,
        (_d("2024-01-31"), "fashion"): 127.5,
        (_d("2024-02-01"), "electronic"): 271.0,
        (_d("2025-01-15"), "electronic"): 771.0,
    }
    assert _rows(totals.sales_per_category(tx, "arrival_ts"), "transaction_date", "category", "total_sales") == {
        (_d("2024-01-31"), "electronic"): 200.0,
        (_d("2024-01-31"), "fashion"): 51.0,
        (_d("2024-02-01"), "electronic"): 271.0,
        (_d("2024-02-01"), "fashion"): 127.5,
        (_d("2025-01-15"), "electronic"): 771.0,
    }


def test_sales_per_day(tx):
    assert _rows(totals.sales_per_day(tx), "transaction_date", "total_sales") == {
        (_d("2024-01-31"),): 368.5, (_d("2024-02-01"),): 30.0, (_d("2025-01-15"),): 500.0,
    }
    assert _rows(totals.sales_per_day_as_written(tx), "transaction_date", "total_sales") == {
        (_d("2024-01-31"),): 51.0, (_d("2024-02-01"),): 106.5, (_d("2025-01-15"),): 500.0,
    }


def test_sales_per_month(tx):
    assert _rows(totals.sales_per_month(tx), "year", "month", "total_sales") == {
        (2024, 1): 368.5, (2024, 2): 30.0, (2025, 1): 500.0,
    }
    assert _rows(totals.sales_per_month_as_written(tx), "year", "month", "total_sales") == {
        (2024, 1): 751.0, (2024, 2): 147.5,
    }


def test_category_totals_and_running(tx):
    assert _rows(totals.category_totals(tx), "category", "total_sales") == {
        ("electronic",): 771.0, ("fashion",): 127.5,
    }
    got = running.running_sales(tx).orderBy("offset").collect()
    assert [r["running_total"] for r in got] == [200.0, 51.0, 241.0, 127.5, 271.0, 771.0]


def test_latest(tx):
    latest = latest_transactions(tx)
    assert latest.count() == 5
    assert latest.agg(F.sum("totalCost")).collect()[0][0] == 847.5
    assert latest.where("transactionId = 't2'").collect()[0]["totalCost"] == 76.5


def test_document_dates(tx):
    docs = document_fields(tx.where("offset = 1"))
    assert docs.collect()[0]["transactionDate"] == 1706695200123
    assert reindex_dates(docs, READABLE_DATE_FORMAT).collect()[0]["transactionDate"] == "Wed Jan 31 10:00:00 UTC 2024"
    assert reindex_dates(docs, ISO_SECONDS_FORMAT).collect()[0]["transactionDate"] == "2024-01-31T10:00:00"
