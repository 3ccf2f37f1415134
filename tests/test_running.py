"""Bucketed running totals against a plain window, with one hot key."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.running import running_total


def test_matches_plain_window_with_hot_key(spark):
    rnd = random.Random(7)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randrange(20)}"
        ts = start + dt.timedelta(seconds=rnd.randrange(0, 6 * 3600))
        rows.append((key, ts, rnd.randrange(4), i, round(rnd.uniform(-5, 100), 2)))
    # Ties in time are broken by partition and offset.
    rows.append(("hot", start, 0, 10_000, 1.0))
    rows.append(("hot", start, 1, 10_001, 2.0))
    df = spark.createDataFrame(rows, "key string, arrival_ts timestamp, partition int, offset long, amount double")
    got = running_total(df, ["key"], "amount", bucket_seconds=600)
    w = Window.partitionBy("key").orderBy("arrival_ts", "partition", "offset").rowsBetween(
        Window.unboundedPreceding, 0
    )
    want = df.withColumn("expected", F.sum("amount").over(w))
    joined = got.join(want, ["partition", "offset"])
    assert joined.count() == len(rows)
    bad = joined.where(F.abs(F.col("running_total") - F.col("expected")) > 1e-6 * F.greatest(F.abs("expected"), F.lit(1.0)))
    assert bad.count() == 0


def test_plan_has_no_window_over_the_bare_key(spark):
    df = spark.createDataFrame(
        [("a", dt.datetime(2024, 1, 1), 0, 1, 1.0)],
        "key string, arrival_ts timestamp, partition int, offset long, amount double",
    )
    plan = running_total(df, ["key"], "amount")._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert len(windows) == 2
    # The window over raw rows is partitioned by (key, bucket); the one over
    # the per-bucket sums is ordered by bucket.
    for line in windows:
        partition_spec = line.split("], [")[1]
        assert "_bucket" in partition_spec or "_bucket_sum" in line
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
