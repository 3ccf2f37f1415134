"""Sales far above what the customer usually spends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.schemas import ARRIVAL_ORDER

SPENDER = ["customerId", "currency"]


def unusual_sales(sales: DataFrame, least_earlier: int = 10, deviations: float = 3.0, bucket_seconds: int = 3600) -> DataFrame:
    """Sales above the mean of the customer's earlier sales in the same currency plus
    ``deviations`` sample standard deviations, once there are ``least_earlier``.

    ``sales`` has one row per sale with its arrival order, and is read twice. Adds
    ``earlier_sales`` and ``usual_amount``, their number and mean. Sales without a customer
    or currency are left out. As with running totals, one task sorts only one customer's
    sales of ``bucket_seconds``; earlier ones enter as sums.
    """
    amount = F.col("totalCost")
    rows = sales.dropna(subset=SPENDER).withColumn("_bucket", F.floor(F.unix_seconds("arrival_ts") / bucket_seconds))
    sums = {"n": F.count("*"), "sum": F.sum(amount), "squares": F.sum(amount * amount)}
    buckets = rows.groupBy(*SPENDER, "_bucket").agg(*[total.alias(name) for name, total in sums.items()])
    past = Window.partitionBy(*SPENDER).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = buckets.select(*SPENDER, "_bucket", *[F.sum(name).over(past).alias(f"_{name}") for name in sums])
    within = Window.partitionBy(*SPENDER, "_bucket").orderBy(*ARRIVAL_ORDER).rowsBetween(Window.unboundedPreceding, -1)

    known = rows.join(before, [*SPENDER, "_bucket"]).withColumns(
        {f"_{name}": F.coalesce(f"_{name}", F.lit(0)) + F.coalesce(total.over(within), F.lit(0)) for name, total in sums.items()}
    )
    enough = known.where(F.col("_n") >= max(least_earlier, 2)).withColumn("usual_amount", F.col("_sum") / F.col("_n"))
    variance = (F.col("_squares") - F.col("_sum") * F.col("usual_amount")) / (F.col("_n") - 1)
    limit = F.col("usual_amount") + deviations * F.sqrt(F.greatest(variance, F.lit(0.0)))
    return enough.where(amount > limit).select(*sales.columns, F.col("_n").alias("earlier_sales"), "usual_amount")
