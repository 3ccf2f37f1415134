"""Carts, cohorts, segments and forecasts on hand-written sales, made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from ledgerline.operators.carts import bought_together, carts
from ledgerline.operators.customers import customer_figures, retention, segments
from ledgerline.operators.forecast import forecast_sales


def _at(day, second=0):
    return dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=day, seconds=second)


def test_products_bought_together(spark):
    rows = [  # transaction, customer, product, arrival, partition, offset
        ("1", "ann", "hat", _at(0), 0, 1), ("2", "ann", "bag", _at(0), 3, 1), ("3", "ann", "hat", _at(0), 1, 1),
        ("4", "bob", "bag", _at(0), 0, 2), ("5", "bob", "hat", _at(0), 0, 3), ("6", "bob", "pen", _at(0), 0, 4),
        ("7", "ann", "pen", _at(1), 0, 5), ("8", None, "hat", _at(2), 0, 6), ("9", None, "pen", _at(2), 0, 7),
        ("10", "cat", None, _at(3), 0, 8), ("11", "cat", "Zip", _at(3), 0, 9), ("12", "Ann", "éclair", _at(1), 0, 10),
        ("4", "bob", "bag", _at(1), 0, 11), ("5", "bob", "hat", _at(1), 0, 12),  # sent again: no cart
        ("13", "Ann", "zip", _at(1), 0, 13),
    ]
    tx = spark.createDataFrame(rows, "transactionId string, customerId string, productId string, arrival_ts timestamp, partition int, offset long")
    got = {(r["product_a"], r["product_b"]): (r["carts"], round(r["lift"], 9)) for r in bought_together(carts(tx)).collect()}
    # Carts: ann hat+bag, bob bag+hat+pen, ann pen, cat Zip, Ann éclair+zip.
    assert got == {
        ("bag", "hat"): (2, 2.5), ("bag", "pen"): (1, 1.25), ("hat", "pen"): (1, 1.25), ("zip", "éclair"): (1, 5.0),
    }


STORED = "customer_id string, transaction_date timestamp, total_amount double"


def test_retention_counts_every_customer_once(spark):
    rows = [("guest", _at(i % 90), 1.0) for i in range(900)]
    rows += [("ann", _at(0), 5.0), ("ann", _at(40), 2.0), ("Ann", _at(40), 7.0), ("bob", None, 9.0), (None, _at(0), 9.0)]
    got = sorted(map(tuple, retention(spark.createDataFrame(rows, STORED)).collect()))
    jan, feb, mar = (dt.date(2024, m, 1) for m in (1, 2, 3))
    assert got == [(jan, jan, 2, 2, 315.0), (jan, feb, 2, 2, 292.0), (jan, mar, 2, 1, 300.0), (feb, feb, 1, 1, 7.0)]


def test_segments_give_equal_figures_equal_scores(spark):
    rows = [(f"c{i}", _at(i // 2), float(i % 3)) for i in range(20)] + [("c19", _at(0), 100.0)]
    figures = customer_figures(spark.createDataFrame(rows, STORED))
    found = {r["customer_id"]: r for r in segments(figures).collect()}
    for figure, score, rounded in (("last_sale", "recency_score", False), ("sales", "frequency_score", False), ("total_sales", "value_score", True)):
        values = [round(r[figure], 2) if rounded else r[figure] for r in found.values()]
        for r in found.values():
            lower = sum(v < (round(r[figure], 2) if rounded else r[figure]) for v in values)
            assert r[score] == 1 + 5 * lower // len(found)
    assert segments(figures.where("false")).count() == 0


def test_forecast_learns_weekdays_from_earlier_sales_only(spark):
    rng = random.Random(4)
    start = dt.date(2024, 1, 1)

    def daily(last_weeks):
        rows = []
        for i in range(200):
            day = start + dt.timedelta(days=i)
            amount = (300.0 if day.weekday() == 5 else 100.0) + rng.random()
            rows.append(("hats", day, amount if i < 172 else amount * last_weeks))
        rows.append(("rare", start + dt.timedelta(days=190), 7.0))
        return spark.createDataFrame(rows, "category string, sales_date date, sales double")

    rng.seed(4)
    one = {(r["category"], r["sales_date"]): r for r in forecast_sales(daily(1)).collect()}
    rng.seed(4)
    other = {(r["category"], r["sales_date"]): r for r in forecast_sales(daily(50)).collect()}
    last = start + dt.timedelta(days=199)
    assert len(one) == 2 * 56 and set(one) == set(other)
    for (category, day), r in one.items():
        assert (r["actual"] is None) == (day > last) and r["forecast"] is not None
        if day <= last:
            assert r["forecast"] == other[category, day]["forecast"]
            if category == "hats":
                assert abs(r["forecast"] - r["actual"]) < 5
            else:
                assert r["forecast"] == 0 and r["actual"] == (7.0 if day == start + dt.timedelta(days=190) else 0)
    assert forecast_sales(daily(1).where("false")).count() == 0
    single = forecast_sales(spark.createDataFrame([("x", start, 3.0)], "category string, sales_date date, sales double"))
    assert {r["forecast"] for r in single.where("actual is not null").collect()} == {0.0}
