"""Sales totals by category, day and month.

Amounts are summed as doubles without currency conversion (the messages mix
USD and GBP and carry no rates). Each total is one hash aggregation with a
map-side partial aggregate, so a shuffle carries at most one row per key per
input partition; the hot keys of this data (six categories, a few hundred
days) never concentrate raw rows in one task.

Time handling: ``time_col`` picks the clock. ``transactionDate`` (event time)
gives the intended tables; ``arrival_ts`` (the record timestamp) is a
replayable processing-time clock: when each sale reached the topic. All
calendar arithmetic is UTC (set ``spark.sql.session.timeZone=UTC``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EVENT_TIME = "transactionDate"
ARRIVAL_TIME = "arrival_ts"


def with_total_cost(df: DataFrame, price: str = "productPrice", quantity: str = "productQuantity",
                    out: str = "totalCost") -> DataFrame:
    """Add ``out = price * quantity`` as an unrounded double."""
    return df.withColumn(out, F.col(price).cast("double") * F.col(quantity).cast("double"))


def category_amounts(tx: DataFrame, time_col: str = EVENT_TIME) -> DataFrame:
    """(transaction_date, category, amount) per record with a category."""
    return tx.where(F.col("productCategory").isNotNull()).select(
        F.to_date(F.col(time_col)).alias("transaction_date"),
        F.col("productCategory").alias("category"),
        F.col("totalCost").alias("amount"),
    )


def category_totals(tx: DataFrame) -> DataFrame:
    """Total sales per category over every record, whatever its date."""
    return (
        tx.where(F.col("productCategory").isNotNull())
        .groupBy(F.col("productCategory").alias("category"))
        .agg(F.sum("totalCost").alias("total_sales"))
    )


def daily_category_sales(tx: DataFrame, time_col: str = EVENT_TIME) -> DataFrame:
    """Sales per (date, category) for each date on its own."""
    return (
        category_amounts(tx, time_col)
        .where(F.col("transaction_date").isNotNull())
        .groupBy("transaction_date", "category")
        .agg(F.sum("amount").alias("total_sales"))
    )


def cumulate_by_category(daily: DataFrame) -> DataFrame:
    """Turn (date, category, total_sales) daily sums into running totals per
    category along dates.

    The window runs over the aggregated table (dates x categories), whose size
    is bounded by the calendar, not by the number of sales.
    """
    w = (
        Window.partitionBy("category")
        .orderBy("transaction_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "transaction_date", "category", F.sum("total_sales").over(w).alias("total_sales")
    )


def sales_per_category(tx: DataFrame, time_col: str = EVENT_TIME, cumulative: bool = True) -> DataFrame:
    """Closing total per category for each date it sold.

    With ``cumulative`` (the table's content) each row holds the category's
    sales on that date and all earlier dates; otherwise the date's own sales.
    """
    daily = daily_category_sales(tx, time_col)
    return cumulate_by_category(daily) if cumulative else daily


def sales_per_day(tx: DataFrame, time_col: str = EVENT_TIME) -> DataFrame:
    """Total sales per calendar date of ``time_col`` (records with a category)."""
    return (
        tx.where(F.col("productCategory").isNotNull() & F.col(time_col).isNotNull())
        .groupBy(F.to_date(F.col(time_col)).alias("transaction_date"))
        .agg(F.sum("totalCost").alias("total_sales"))
    )


def sales_per_month(tx: DataFrame, time_col: str = EVENT_TIME) -> DataFrame:
    """Total sales per calendar (year, month) of ``time_col``."""
    t = F.col(time_col)
    return (
        tx.where(F.col("productCategory").isNotNull() & t.isNotNull())
        .groupBy(F.year(t).alias("year"), F.month(t).alias("month"))
        .agg(F.sum("totalCost").alias("total_sales"))
    )


def sales_per_day_as_written(tx: DataFrame, time_col: str = ARRIVAL_TIME) -> DataFrame:
    """The day total as a table keyed by millisecond keeps it when each write
    replaces the day's row: each date ends holding only the sales of its
    latest millisecond.

    Two aggregations: sum per millisecond (partial-aggregated), then per date
    the sum at the greatest millisecond (``max_by`` over the per-millisecond
    sums, again partial-aggregated).
    """
    t = F.col(time_col)
    per_ms = (
        tx.where(F.col("productCategory").isNotNull() & t.isNotNull())
        .groupBy(F.date_trunc("millisecond", t).alias("_ms"))
        .agg(F.sum("totalCost").alias("_sum"))
    )
    return per_ms.groupBy(F.to_date("_ms").alias("transaction_date")).agg(
        F.max_by("_sum", "_ms").alias("total_sales")
    )


def sales_per_month_as_written(tx: DataFrame, time_col: str = ARRIVAL_TIME) -> DataFrame:
    """The month total keyed by month number alone, as a table without the
    year in its key accumulates it: the same month of different years adds
    up, and the year shown is that of the earliest record of the month number.
    """
    t = F.col(time_col)
    return (
        tx.where(F.col("productCategory").isNotNull() & t.isNotNull())
        .groupBy(F.month(t).alias("month"))
        .agg(F.sum("totalCost").alias("total_sales"), F.min(t).alias("_first"))
        .select(F.year("_first").alias("year"), "month", "total_sales")
    )


# Relational-table flavour: the same totals over stored rows (snake_case).
def stored_as_transactions(rows: DataFrame) -> DataFrame:
    """Stored relational rows under the message field names the totals use,
    keeping only rows with a category and an event time."""
    return rows.where(
        F.col("product_category").isNotNull() & F.col("transaction_date").isNotNull()
    ).select(
        F.col("product_category").alias("productCategory"),
        F.col("total_amount").alias("totalCost"),
        F.col("transaction_date").alias("transactionDate"),
    )
