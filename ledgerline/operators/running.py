"""Running totals per key in arrival order, without one task per key.

A plain ``sum().over(partitionBy(key).orderBy(order))`` sends every row of a
key to one task; with six categories, or one customer making a tenth of all
sales, that is six (or one) tasks holding most of the data. Instead the order
is cut into fixed time buckets and the total is assembled from two parts:

1. the sums of all earlier buckets of the key: an aggregation to
   (key, bucket) totals, then a window over that small table (its size is
   bounded by keys x buckets, independent of the number of sales);
2. the running sum inside the row's own (key, bucket), a window partitioned by
   (key, bucket), so a hot key spreads over as many tasks as it has buckets.

The join of rows to their bucket offsets and the inner window share one hash
partitioning on (key, bucket), so the raw rows are shuffled once. The input is
read twice (once for the bucket sums), so feed it from a stored or
checkpointed table rather than from an expensive computation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.schemas import ARRIVAL_ORDER

DEFAULT_BUCKET_SECONDS = 3600


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    amount: str,
    order: Sequence[str] = ARRIVAL_ORDER,
    time_col: str = "arrival_ts",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    out: str = "running_total",
) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over rows of the same ``keys`` up to
    and including this row, by ``order`` (whose first column is ``time_col``).

    ``bucket_seconds`` bounds the rows one task sorts: a bucket holds one key's
    rows of that many seconds. Rows with a null ``time_col`` come first.
    """
    keys = list(keys)
    if list(order)[0] != time_col:
        raise ValueError("the first order column must be the bucketing time column")
    bucket = F.coalesce(
        F.floor(F.unix_micros(F.col(time_col)) / F.lit(bucket_seconds * 1_000_000)),
        F.lit(-(2**62)),
    ).cast("long")
    rows = df.withColumn("_bucket", bucket)

    bucket_totals = rows.groupBy(*keys, "_bucket").agg(F.sum(amount).alias("_bucket_sum"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = bucket_totals.select(
        *keys,
        "_bucket",
        F.coalesce(F.sum("_bucket_sum").over(before), F.lit(0.0)).alias("_offset"),
    )

    inner = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(*[F.col(c) for c in order])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        rows.join(offsets, on=[*keys, "_bucket"], how="inner")
        .withColumn(out, F.col("_offset") + F.sum(amount).over(inner))
        .drop("_bucket", "_offset")
    )


def running_sales(accepted: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each category's running total after every record with a category."""
    rows = accepted.where(F.col("productCategory").isNotNull()).select(
        "partition", "offset", "arrival_ts", "transactionId", "productCategory", "totalCost"
    )
    return running_total(
        stable(rows), ["productCategory"], "totalCost", bucket_seconds=bucket_seconds
    ).select("partition", "offset", "transactionId", "productCategory", "running_total")


def running_sales_by_customer(
    accepted: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Each customer's running spend after every record with a customer."""
    rows = accepted.where(F.col("customerId").isNotNull()).select(
        "partition", "offset", "arrival_ts", "customerId", "totalCost"
    )
    return running_total(
        stable(rows), ["customerId"], "totalCost", bucket_seconds=bucket_seconds
    ).select("partition", "offset", "customerId", "running_total")


def stable(rows: DataFrame) -> DataFrame:
    """``rows`` cut from its lineage by a reliable checkpoint in the session's
    shared checkpoint folder, so the two passes of ``running_total`` read the
    narrow stored rows instead of recomputing them (a streaming or already
    stored input is returned as it is)."""
    if rows.isStreaming:
        return rows
    from ledgerline.session import checkpoint_root

    checkpoint_root(rows.sparkSession)
    return rows.checkpoint(eager=True)
