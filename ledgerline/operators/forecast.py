"""Forecasts of daily sales per category, with a back-test.

A category's forecast is its mean daily sales, moved towards the mean of the day's
weekday by as much as the weekdays differ beyond chance. Where weekdays tell
nothing, or there are few weeks to learn from, it is close to the plain mean.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _days(categories: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every category with every date of a range (none if it is empty)."""
    if first > last:
        return categories.select("category", F.lit(None).cast("date").alias("sales_date")).where("false")
    return categories.select("category", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("sales_date"))


def weekday_levels(daily: DataFrame, categories: DataFrame, first: dt.date, until: dt.date) -> DataFrame:
    """The expected sales of each category and weekday, learned from the dates from
    ``first`` to before ``until``. Dates without sales count as 0."""
    calendar = _days(categories, first, until - dt.timedelta(days=1))
    filled = calendar.join(daily, ["category", "sales_date"], "left")
    by_weekday = filled.groupBy("category", F.weekday("sales_date").alias("weekday")).agg(
        F.count("*").alias("n"),
        F.avg(F.coalesce("sales", F.lit(0.0))).alias("level"),
        F.var_pop(F.coalesce("sales", F.lit(0.0))).alias("spread"),
    )
    overall = by_weekday.groupBy("category").agg(
        (F.sum(F.col("n") * F.col("level")) / F.sum("n")).alias("mean"),
        F.var_pop("level").alias("between"),
        # The variance that weekday means have by chance alone.
        (F.sum(F.col("n") * F.col("spread")) / F.greatest(F.sum("n") - F.count("*"), F.lit(1)) / F.avg("n")).alias("chance"),
    )
    real = F.greatest(F.col("between") - F.col("chance"), F.lit(0.0))
    weight = F.when(F.col("between") > 0, real / F.col("between")).otherwise(0.0)
    return by_weekday.join(overall, "category").select(
        "category", "weekday", (F.col("mean") + weight * (F.col("level") - F.col("mean"))).alias("forecast")
    )


def forecast_sales(daily: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecast every category for the ``horizon`` days after the last date, and, as a
    test, for the ``horizon`` days up to it from earlier sales alone.

    ``daily`` has ``category``, ``sales_date`` and ``sales``, one row per category and
    date that sold; it is read several times. Returns ``category``, ``sales_date``,
    ``actual`` (null after the last date) and ``forecast``.
    """
    first, last = daily.agg(F.min("sales_date"), F.max("sales_date")).first()
    if last is None:
        return daily.select("category", "sales_date", F.col("sales").alias("actual"), F.col("sales").alias("forecast"))
    categories = daily.select("category").distinct()
    day = dt.timedelta(days=1)
    parts = []
    for begin in (last - (horizon - 1) * day, last + day):
        levels = weekday_levels(daily, categories, first, begin)
        days = _days(categories, begin, begin + (horizon - 1) * day).withColumn("weekday", F.weekday("sales_date"))
        parts.append(days.join(levels, ["category", "weekday"], "left"))
    actual = F.when(F.col("sales_date") <= F.lit(last), F.coalesce("sales", F.lit(0.0)))
    return parts[0].unionByName(parts[1]).join(daily, ["category", "sales_date"], "left").select(
        "category", "sales_date", actual.alias("actual"), F.coalesce("forecast", F.lit(0.0)).alias("forecast")
    )
