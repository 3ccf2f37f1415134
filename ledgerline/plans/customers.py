"""What customers buy: carts, retention, segments and sales forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.decode import ACCEPTED_TRANSACTIONS_SQL
from ledgerline.operators import carts, customers, forecast
from ledgerline.plans.common import accepted
from ledgerline.plans.store import MERGE_TRANSACTIONS_TABLE_SQL, merged_transactions
from ledgerline.session import work_folder
from ledgerline.sources.tables import write_once

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH first AS (
    SELECT * FROM ({ACCEPTED_TRANSACTIONS_SQL})
    QUALIFY row_number() OVER (PARTITION BY "transactionId" ORDER BY arrival_ts, "partition", "offset") = 1
), sold AS (
    SELECT DISTINCT "customerId" AS c, arrival_ts AS t, "productId" AS p FROM first
    WHERE "customerId" IS NOT NULL AND "productId" IS NOT NULL
), holding AS (SELECT p, count(*) AS n FROM sold GROUP BY p)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS carts,
       count(*) * (SELECT count(*) FROM (SELECT DISTINCT c, t FROM sold))::DOUBLE / (any_value(ha.n) * any_value(hb.n)) AS lift
FROM sold a JOIN sold b ON a.c = b.c AND a.t = b.t AND a.p < b.p
JOIN holding ha ON ha.p = a.p JOIN holding hb ON hb.p = b.p GROUP BY 1, 2
"""
_MERGED_SALES = (
    f"SELECT * FROM ({MERGE_TRANSACTIONS_TABLE_SQL}) WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL"
)
CUSTOMER_RETENTION_SQL = f"""
WITH monthly AS (
    SELECT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS sales_month, sum(total_amount) AS spent
    FROM ({_MERGED_SALES}) GROUP BY 1, 2
), cohorts AS (SELECT customer_id, min(sales_month) AS cohort_month FROM monthly GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_month, sales_month, any_value(cohort_size) AS cohort_size, count(*) AS customers, sum(spent) AS total_sales
FROM monthly JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2
"""
CUSTOMER_SEGMENTS_SQL = f"""
WITH figures AS (
    SELECT customer_id, CAST(max(transaction_date) AS DATE) AS last_sale, count(*) AS sales, sum(total_amount) AS total_sales
    FROM ({_MERGED_SALES}) GROUP BY 1
)
SELECT customer_id, last_sale, sales, total_sales,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_sale) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY sales) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY round(total_sales, 2)) - 1) // count(*) OVER () AS INTEGER) AS value_score
FROM figures
"""

# What the jobs on customers need of a transaction.
_CUSTOMER_COLUMNS = ("transaction_id", "customer_id", "transaction_date", "total_amount")


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products found in one cart, and how much more often than chance."""
    found = carts.carts(accepted(spark, data_dir)).select("products")
    return carts.bought_together(write_once(found, work_folder(spark, "carts")))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by the month of their first purchase, and what they bought since."""
    return customers.retention(merged_transactions(spark, data_dir, _CUSTOMER_COLUMNS))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and value scores of every customer."""
    figures = customers.customer_figures(merged_transactions(spark, data_dir, _CUSTOMER_COLUMNS))
    return customers.segments(write_once(figures, work_folder(spark, "customer-figures")))


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's daily sales for the next four weeks, tested on the last four."""
    rows = merged_transactions(spark, data_dir, ("transaction_id", "product_category", "transaction_date", "total_amount"))
    daily = (
        rows.where(F.col("product_category").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy(F.col("product_category").alias("category"), F.to_date("transaction_date").alias("sales_date"))
        .agg(F.sum("total_amount").alias("sales"))
    )
    return forecast.forecast_sales(write_once(daily, work_folder(spark, "daily-sales")))
