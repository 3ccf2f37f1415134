"""Strict decoding: one message changed at a time, each case checked for
acceptance and for the decoded values."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.decode import accepted_rows, decode_messages, decode_or_fail, rejected_rows
from ledgerline.schemas import MESSAGE_SCHEMA

# A made-up, valid transaction message used as the base of every case.
BASE = {
    "transactionId": "t-100",
    "productId": "product7",
    "productName": "watch",
    "productCategory": "electronic",
    "productPrice": 100.0,
    "productQuantity": 2,
    "productBrand": "kestro",
    "totalCost": 200.0,
    "currency": "USD",
    "customerId": "made_up_customer",
    "transactionDate": "2024-06-27T08:15:30.123999",
    "paymentMethod": "credit_card",
}


def _message(value, offset=1):
    raw = value if isinstance(value, (bytes, type(None))) else value.encode("utf-8")
    return (b"k", raw, "financial_transactions", 0, offset, dt.datetime(2024, 6, 27, 8, 15, 31))


def _decode(spark, values):
    rows = [_message(v, i) for i, v in enumerate(values)]
    return decode_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA))


def _with(**changes):
    doc = dict(BASE)
    for k, v in changes.items():
        if v is _MISSING:
            doc.pop(k)
        else:
            doc[k] = v
    return json.dumps(doc)


_MISSING = object()


ACCEPTED = [
    (_with(), "transactionDate", dt.datetime(2024, 6, 27, 8, 15, 30, 123000)),
    (_with(transactionDate="2024-06-27T08:15:30.123+0700"), "transactionDate", dt.datetime(2024, 6, 27, 1, 15, 30, 123000)),
    (_with(transactionDate="2024-06-27T08:15:30Z"), "transactionDate", dt.datetime(2024, 6, 27, 8, 15, 30)),
    (_with(transactionDate=1719476130123), "transactionDate", dt.datetime(2024, 6, 27, 8, 15, 30, 123000)),
    (_with(transactionDate=_MISSING), "transactionDate", None),
    (_with(totalCost=_MISSING), "totalCost", 0.0),
    (_with(totalCost=None), "totalCost", 0.0),
    (_with(productPrice="466.79"), "productPrice", 466.79),
    (_with(productBrand=_MISSING), "productBrand", None),
    (_with(productQuantity="3"), "productQuantity", 3),
    (_with(productQuantity=2.7), "productQuantity", 2),
    (_with(productQuantity=None), "productQuantity", 0),
    (_with(customerId=12), "customerId", "12"),
    (_with(customerId=1).replace('"customerId": 1', '"customerId": 12.50'), "customerId", "12.50"),
    (_with(customerId=1).replace('"customerId": 1', '"customerId": 1e2'), "customerId", "1e2"),
    (_with(customerId=True), "customerId", "true"),
    (_with(customerId="øle"), "customerId", "øle"),
    (_with(productCategory="home "), "productCategory", "home "),
    (_with(customerId="{braces}"), "customerId", "{braces}"),
    (_with(customerId="007.50"), "customerId", "007.50"),
    (_with(customerId="two\n12\nlines"), "customerId", "two\n12\nlines"),
    # Text after the object is ignored.
    *[(_with() + text, "transactionId", "t-100") for text in (" trailing", _with(), ",24", "}", " junk}", "]")],
    # Of a repeated name the last value counts.
    (_with()[:-1] + ', "productQuantity": 7}', "productQuantity", 7),
    (_with()[:-1] + ', "customerId": "a", "customerId": 2.50}', "customerId", "2.50"),
]


@pytest.fixture(scope="module")
def accepted_cases(spark):
    rows = _decode(spark, [v for v, _, _ in ACCEPTED]).collect()
    return {r["offset"]: r for r in rows}


@pytest.mark.parametrize("case", range(len(ACCEPTED)))
def test_accepted_values(accepted_cases, case):
    _, field, expected = ACCEPTED[case]
    row = accepted_cases[case]
    assert row["reason"] is None
    assert row[field] == expected


REJECTED = [
    _with(productQuantity="many"),
    _with(productQuantity="2.7"),
    _with(transactionDate="soon"),
    _with(transactionDate=1.5),
    _with(couponCode="X"),
    _with(ProductPrice=1.0),
    _with(productBrand={"name": "x"}),
    _with(productName=["x"]),
    _with(transactionId=_MISSING),
    _with(transactionId=None),
    _with(productPrice="cheap"),
    "{bad",
    _with()[:-20],
    _with().replace('"', "'"),
    "",
    "null",
    "[" + _with() + "]",
    _with()[:-1] + ', "productPrice": "cheap", "productPrice": 1.0}',
    _with()[:-1] + ', "productBrand": {"name": "x"}, "productBrand": "x"}',
    _with()[:-1] + ', "transactionId": null}',
    None,
]


@pytest.fixture(scope="module")
def rejected_cases(spark):
    rows = _decode(spark, REJECTED).collect()
    return {r["offset"]: r for r in rows}


@pytest.mark.parametrize("case", range(len(REJECTED)))
def test_rejected(rejected_cases, case):
    assert rejected_cases[case]["reason"] is not None


def test_split_keeps_every_record_once(spark):
    decoded = _decode(spark, [_with(), _with(productQuantity="many"), None])
    assert accepted_rows(decoded).count() == 1
    assert rejected_rows(decoded).count() == 2


def test_fail_fast_names_the_record(spark):
    decoded = _decode(spark, [_with(), _with(transactionDate="soon")])
    with pytest.raises(Exception, match="offset 1"):
        decode_or_fail(decoded).collect()
    assert decode_or_fail(_decode(spark, [_with()])).count() == 1


def test_filter_stays_above_the_parse(spark):
    plan = accepted_rows(_decode(spark, [_with()])).where(F.col("productCategory").isNotNull())
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("from_json") == 2  # once for all records, once more for odd ones


def test_other_names_can_be_forgiven(spark):
    lower = _with().lower().replace("2024-06-27t", "2024-06-27T")
    values = [
        _with(couponCode={"x": [1]}), lower, _with(), _with(PRODUCTID="twice"), _with(ProductQuantity="many", productQuantity=_MISSING),
        _with()[:-1] + ', "currency": "GBP", "Ünknown": 1}', _with(productİd=1), _with(transactionId=None), "{bad",
    ]
    rows = [_message(v, i) for i, v in enumerate(values)]
    decoded = decode_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA), any_names=True)
    got = {r["offset"]: r for r in decoded.collect()}
    assert [i for i in got if got[i]["reason"] is None] == [0, 1, 2, 5, 6]
    assert got[0]["transactionId"] == "t-100" and got[1]["productQuantity"] == 2 and got[5]["currency"] == "GBP"
    assert got[3]["reason"] == "two names for one field"
