"""Dashboard metrics over documents: terms breakdowns, unique counts and
percentiles.

All are single aggregations with map-side partial aggregation. The unique
count and percentiles use mergeable sketches (HyperLogLog++ and
Greenwald-Khanna summaries), so memory per group is fixed however many
documents a group holds, and a hot group (one customer holding a tenth of the
documents) is combined per input partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 0.5% gives
# 2^16 registers per group, keeping estimates well inside 2% of the truth.
UNIQUE_COUNT_RSD = 0.005
# Percentile summary accuracy: rank error at most 1/accuracy of the values.
PERCENTILE_ACCURACY = 100_000


def terms_breakdown(docs: DataFrame, field: str, with_sales: bool = False,
                    amount: str = "totalCost") -> DataFrame:
    """Documents per distinct non-null ``field`` value (compared exactly);
    with ``with_sales`` also the summed ``amount``, a null amount counting 0."""
    aggs = [F.count(F.lit(1)).alias("doc_count")]
    if with_sales:
        aggs.append(F.sum(F.coalesce(F.col(amount), F.lit(0.0))).alias("total_sales"))
    return docs.where(F.col(field).isNotNull()).groupBy(field).agg(*aggs)


def unique_count(docs: DataFrame, field: str, distinct_of: str,
                 rsd: float = UNIQUE_COUNT_RSD) -> DataFrame:
    """Per ``field`` value: approximate distinct non-null ``distinct_of``
    values and the exact number of documents."""
    return (
        docs.where(F.col(field).isNotNull())
        .groupBy(field)
        .agg(
            F.approx_count_distinct(distinct_of, rsd).alias("unique_customers"),
            F.count(F.lit(1)).alias("doc_count"),
        )
    )


def percentiles(docs: DataFrame, field: str, value: str,
                accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per ``field`` value over non-null ``value``: the number of values and
    approximate 50th and 95th percentiles (the smallest value with at least
    that share of values at or below it)."""
    q = F.percentile_approx(value, [0.5, 0.95], accuracy)
    return (
        docs.where(F.col(field).isNotNull() & F.col(value).isNotNull())
        .groupBy(field)
        .agg(F.count(F.lit(1)).alias("doc_count"), q.alias("_q"))
        .select(field, "doc_count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )
