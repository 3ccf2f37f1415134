"""Sales in one currency, at the exchange rate of their day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_rates(rates: DataFrame) -> DataFrame:
    """One ``(date, usd_per_gbp)`` row for every day from the first rate to the last.

    A rate holds until the next one, however long the gap. Rows without a date or a
    rate are no rates, and the greatest rate of a date that repeats counts. The table
    is as long as the calendar, whatever the number of sales.
    """
    known = rates.dropna(subset=["date", "usd_per_gbp"]).groupBy("date").agg(F.max("usd_per_gbp").alias("usd_per_gbp"))
    following = F.lead("date").over(Window.orderBy("date"))
    until = known.withColumn("_until", F.coalesce(F.date_sub(following, 1), "date"))
    return until.select(F.explode(F.sequence("date", "_until")).alias("date"), "usd_per_gbp")


def in_dollars(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Stored rows with ``rate``, the dollars for one unit of their currency on their UTC
    date, and ``total_usd``, unrounded.

    The last rate also holds for all later days. Both columns are null for a currency
    other than ``USD`` and ``GBP``, and for pounds without a date or before the first rate.
    """
    by_day = daily_rates(rates).withColumnRenamed("date", "_day")
    last = by_day.agg(F.max("_day")).first()[0]
    sold = F.to_date("transaction_date")
    day = F.when(sold.isNotNull(), F.least(sold, F.lit(last).cast("date")))
    rate = F.when(F.col("currency") == "USD", 1.0).when(F.col("currency") == "GBP", F.col("usd_per_gbp"))
    rated = rows.withColumn("_day", day).join(by_day, "_day", "left").withColumn("rate", rate)
    return rated.withColumn("total_usd", F.col("total_amount") * F.col("rate")).drop("_day", "usd_per_gbp")
