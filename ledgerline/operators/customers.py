"""What customers do over time: cohorts and segments.

Both take stored transactions (``customer_id``, ``transaction_date``,
``total_amount``), compare customers exactly, and first reduce every customer to a
few numbers, so one who makes a large share of all sales is no burden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root


def _with_customer_and_date(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())


def retention(rows: DataFrame) -> DataFrame:
    """For the customers who first bought in ``cohort_month`` (``cohort_size`` of them):
    how many bought in each ``sales_month``, and for how much."""
    monthly = (
        _with_customer_and_date(rows)
        .groupBy("customer_id", F.trunc("transaction_date", "month").alias("sales_month"))
        .agg(F.sum("total_amount").alias("spent"))
    )
    # A customer has at most one row a month here.
    cohort = F.min("sales_month").over(Window.partitionBy("customer_id"))
    by_month = monthly.withColumn("cohort_month", cohort).groupBy("cohort_month", "sales_month").agg(
        F.count("*").alias("customers"), F.sum("spent").alias("total_sales")
    )
    first = F.when(F.col("sales_month") == F.col("cohort_month"), F.col("customers"))
    size = F.max(first).over(Window.partitionBy("cohort_month"))
    return by_month.select("cohort_month", "sales_month", size.alias("cohort_size"), "customers", "total_sales")


def customer_figures(rows: DataFrame) -> DataFrame:
    """Each customer's last sale (a UTC date), number of sales and total."""
    return _with_customer_and_date(rows).groupBy("customer_id").agg(
        F.to_date(F.max("transaction_date")).alias("last_sale"),
        F.count("*").alias("sales"),
        F.sum("total_amount").alias("total_sales"),
    )


def _fifths(figures: DataFrame, figure: Column, name: str, customers: int) -> DataFrame:
    """``name``, 1 to 5, for every distinct value of ``figure`` (null for none).

    Values are counted first. Where each value begins among all customers follows from
    the counts of ranges of values and a running sum within each range, so no task
    sees all values.
    """
    counts = figures.groupBy(figure.alias("value")).agg(F.count("*").alias("n"))
    ranged = counts.repartitionByRange("value").withColumn("part", F.spark_partition_id())
    checkpoint_root(figures.sparkSession)
    ranged = ranged.checkpoint()
    parts = ranged.groupBy("part").agg(F.sum("n").alias("in_part"))
    before_part = F.coalesce(F.sum("in_part").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select("part", before_part.alias("before_part"))
    within = F.coalesce(
        F.sum("n").over(Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    lower = F.col("before_part") + within
    return ranged.join(starts, "part").select("value", (1 + F.floor(5 * lower / F.lit(customers))).cast("int").alias(name))


def segments(stored_figures: DataFrame) -> DataFrame:
    """Score every customer from 1 to 5 (best) by how recently, how often and for how
    much they buy: 1 plus the fifths of all customers with a lower figure. Totals
    count in cents. Feed ``customer_figures`` from a stored table."""
    customers = stored_figures.count()
    scored = stored_figures
    for name, figure in (
        ("recency_score", F.col("last_sale")),
        ("frequency_score", F.col("sales")),
        ("value_score", F.round("total_sales", 2)),
    ):
        scores = _fifths(stored_figures, figure, name, max(customers, 1))
        scored = scored.withColumn("_value", figure).join(scores, F.col("_value") == F.col("value")).drop("_value", "value")
    return scored
