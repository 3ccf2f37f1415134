"""Sales totals over the decoded topic: by category, day and month, by event
time or arrival time, counting every record or each transaction once, and
running totals in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.decode import ACCEPTED_TRANSACTIONS_SQL
from ledgerline.operators import running, totals
from ledgerline.operators.latest import keep_last
from ledgerline.plans.common import accepted
from ledgerline.schemas import ARRIVAL_ORDER

_ACC = f"({ACCEPTED_TRANSACTIONS_SQL})"
_WITH_CATEGORY = f"(SELECT * FROM {_ACC} WHERE \"productCategory\" IS NOT NULL)"
# Records with a category, reduced to the last-arrived record per id.
_DEDUPED = (
    "(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY \"transactionId\" "
    "ORDER BY arrival_ts DESC, \"partition\" DESC, \"offset\" DESC) AS rn "
    f"FROM {_WITH_CATEGORY}) WHERE rn = 1)"
)

CATEGORY_TOTALS_SQL = (
    "SELECT \"productCategory\" AS category, sum(\"totalCost\") AS total_sales "
    f"FROM {_WITH_CATEGORY} GROUP BY 1"
)
CATEGORY_TOTALS_DEDUPED_SQL = (
    "SELECT \"productCategory\" AS category, sum(\"totalCost\") AS total_sales "
    "FROM (SELECT *, row_number() OVER (PARTITION BY \"transactionId\" ORDER BY arrival_ts DESC, "
    f"\"partition\" DESC, \"offset\" DESC) AS rn FROM ({ACCEPTED_TRANSACTIONS_SQL})) "
    "WHERE rn = 1 AND \"productCategory\" IS NOT NULL GROUP BY 1"
)


def _daily_sql(source: str, time_col: str) -> str:
    return (
        f"SELECT CAST({time_col} AS DATE) AS transaction_date, \"productCategory\" AS category, "
        f"sum(\"totalCost\") AS total_sales FROM {source} WHERE {time_col} IS NOT NULL GROUP BY 1, 2"
    )


def _cumulative_sql(daily: str) -> str:
    return (
        "SELECT transaction_date, category, sum(total_sales) OVER (PARTITION BY category "
        "ORDER BY transaction_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_sales "
        f"FROM ({daily})"
    )


DAILY_CATEGORY_SALES_SQL = _daily_sql(_WITH_CATEGORY, '"transactionDate"')
SALES_PER_CATEGORY_SQL = _cumulative_sql(DAILY_CATEGORY_SALES_SQL)
SALES_PER_CATEGORY_ARRIVAL_SQL = _cumulative_sql(_daily_sql(_WITH_CATEGORY, "arrival_ts"))


def _per_day_sql(source: str, time_col: str) -> str:
    return (
        f"SELECT CAST({time_col} AS DATE) AS transaction_date, sum(\"totalCost\") AS total_sales "
        f"FROM {source} WHERE {time_col} IS NOT NULL GROUP BY 1"
    )


def _per_month_sql(source: str, time_col: str) -> str:
    return (
        f"SELECT CAST(year({time_col}) AS INTEGER) AS year, CAST(month({time_col}) AS INTEGER) AS month, "
        f"sum(\"totalCost\") AS total_sales FROM {source} WHERE {time_col} IS NOT NULL GROUP BY 1, 2"
    )


SALES_PER_DAY_SQL = _per_day_sql(_WITH_CATEGORY, '"transactionDate"')
SALES_PER_DAY_ARRIVAL_SQL = _per_day_sql(_WITH_CATEGORY, "arrival_ts")
SALES_PER_DAY_DEDUPED_SQL = _per_day_sql(_DEDUPED, '"transactionDate"')
SALES_PER_MONTH_SQL = _per_month_sql(_WITH_CATEGORY, '"transactionDate"')
SALES_PER_MONTH_ARRIVAL_SQL = _per_month_sql(_WITH_CATEGORY, "arrival_ts")
SALES_PER_MONTH_DEDUPED_SQL = _per_month_sql(_DEDUPED, '"transactionDate"')

SALES_PER_DAY_AS_WRITTEN_SQL = (
    "WITH ms AS (SELECT arrival_ts, \"totalCost\" FROM " + _WITH_CATEGORY + "), "
    "last_ms AS (SELECT CAST(arrival_ts AS DATE) AS d, max(arrival_ts) AS t FROM ms GROUP BY 1) "
    "SELECT d AS transaction_date, sum(\"totalCost\") AS total_sales "
    "FROM ms JOIN last_ms ON ms.arrival_ts = last_ms.t GROUP BY 1"
)
SALES_PER_MONTH_AS_WRITTEN_SQL = (
    "SELECT CAST(year(min(arrival_ts)) AS INTEGER) AS year, CAST(month(arrival_ts) AS INTEGER) AS month, "
    f"sum(\"totalCost\") AS total_sales FROM {_WITH_CATEGORY} GROUP BY 2"
)

RUNNING_SALES_SQL = (
    "SELECT \"partition\", \"offset\", \"transactionId\", \"productCategory\", "
    "sum(\"totalCost\") OVER (PARTITION BY \"productCategory\" ORDER BY arrival_ts, \"partition\", "
    "\"offset\" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total "
    f"FROM {_WITH_CATEGORY}"
)
RUNNING_SALES_BY_CUSTOMER_SQL = (
    "SELECT \"partition\", \"offset\", \"customerId\", "
    "sum(\"totalCost\") OVER (PARTITION BY \"customerId\" ORDER BY arrival_ts, \"partition\", "
    "\"offset\" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total "
    f"FROM {_ACC} WHERE \"customerId\" IS NOT NULL"
)


def _with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted(spark, data_dir).where(F.col("productCategory").isNotNull())


def _deduped(rows: DataFrame) -> DataFrame:
    """Each transaction at its last-arrived version among the records given."""
    return keep_last(
        rows.select(*ARRIVAL_ORDER, "transactionId", "productCategory", "totalCost", "transactionDate"),
        ["transactionId"],
    )


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per category since the start, every accepted record counted."""
    return totals.category_totals(accepted(spark, data_dir))


def sales_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing cumulative sales per category for each event date it sold."""
    return totals.sales_per_category(accepted(spark, data_dir), totals.EVENT_TIME)


def daily_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per category for each event date on its own."""
    return totals.sales_per_category(accepted(spark, data_dir), totals.EVENT_TIME, cumulative=False)


def sales_per_category_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative sales per category stamped with the arrival date."""
    return totals.sales_per_category(accepted(spark, data_dir), totals.ARRIVAL_TIME)


def sales_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """True total sales per event date."""
    return totals.sales_per_day(accepted(spark, data_dir), totals.EVENT_TIME)


def sales_per_day_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per arrival date."""
    return totals.sales_per_day(accepted(spark, data_dir), totals.ARRIVAL_TIME)


def sales_per_day_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arrival date's sales of its latest millisecond only."""
    return totals.sales_per_day_as_written(accepted(spark, data_dir))


def sales_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per calendar year and month of event time."""
    return totals.sales_per_month(accepted(spark, data_dir), totals.EVENT_TIME)


def sales_per_month_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per calendar year and month of arrival."""
    return totals.sales_per_month(accepted(spark, data_dir), totals.ARRIVAL_TIME)


def sales_per_month_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per arrival month number across years, with the first year seen."""
    return totals.sales_per_month_as_written(accepted(spark, data_dir))


def category_totals_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per category, each transaction once at its latest version; one whose
    latest version has no category counts nowhere."""
    return totals.category_totals(_deduped(accepted(spark, data_dir)))


def sales_per_day_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per event date, each transaction once at its latest version."""
    return totals.sales_per_day(_deduped(_with_category(spark, data_dir)), totals.EVENT_TIME)


def sales_per_month_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per event year and month, each transaction once at its latest version."""
    return totals.sales_per_month(_deduped(_with_category(spark, data_dir)), totals.EVENT_TIME)


def running_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's running total after every record, in arrival order."""
    return running.running_sales(accepted(spark, data_dir))


def running_sales_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's running spend after every record, in arrival order."""
    return running.running_sales_by_customer(accepted(spark, data_dir))


# Records arriving more than this long after their event time count as late.
LATE_AFTER_SECONDS = 86_400

CURRENCY_BREAKDOWN_SQL = (
    "SELECT \"productCategory\" AS category, currency, count(*) AS records, "
    f"sum(\"totalCost\") AS total_sales FROM {_WITH_CATEGORY} GROUP BY 1, 2"
)
LATE_ARRIVALS_SQL = (
    "SELECT CAST(arrival_ts AS DATE) AS arrival_date, count(*) AS late_records, "
    "sum(\"totalCost\") AS late_sales, "
    "max(epoch_ms(arrival_ts) - epoch_ms(\"transactionDate\")) // 1000 AS max_delay_seconds "
    f"FROM {_WITH_CATEGORY} WHERE \"transactionDate\" IS NOT NULL "
    f"AND epoch_ms(arrival_ts) - epoch_ms(\"transactionDate\") > {LATE_AFTER_SECONDS * 1000} GROUP BY 1"
)


def currency_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and sales per category and currency, so totals that add USD
    and GBP together can be read apart."""
    return (
        accepted(spark, data_dir)
        .where(F.col("productCategory").isNotNull())
        .groupBy(F.col("productCategory").alias("category"), "currency")
        .agg(F.count(F.lit(1)).alias("records"), F.sum("totalCost").alias("total_sales"))
    )


def late_arrivals(spark: SparkSession, data_dir: str, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per arrival date: records (with a category) that arrived more than
    ``late_after_seconds`` after their event time, their sales, and the
    longest delay in whole seconds. These are the records that change totals
    of dates already reported."""
    delay_ms = F.unix_millis("arrival_ts") - F.unix_millis("transactionDate")
    late = accepted(spark, data_dir).where(
        F.col("productCategory").isNotNull()
        & F.col("transactionDate").isNotNull()
        & (delay_ms > late_after_seconds * 1000)
    )
    return late.groupBy(F.to_date("arrival_ts").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("late_records"),
        F.sum("totalCost").alias("late_sales"),
        F.floor(F.max(delay_ms) / 1000).alias("max_delay_seconds"),
    )
