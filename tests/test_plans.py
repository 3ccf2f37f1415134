"""Physical plans: filters reach the scan and batch jobs stay in the JVM."""

from __future__ import annotations

from ledgerline.plans import sales, store


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_slice_pushes_both_bounds(spark, small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(store.time_slice_transactions(spark, small))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "GreaterThanOrEqual(transaction_date" in pushed and "LessThan(transaction_date" in pushed


def test_batch_totals_use_no_python(spark, small):
    for job in (sales.category_totals, sales.sales_per_category, sales.sales_per_month_as_written,
                sales.category_totals_deduped, store.merged_sales_per_day):
        plan = _plan(job(spark, small))
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_totals_aggregate_partially_before_the_shuffle(spark, small):
    plan = _plan(sales.category_totals(spark, small))
    assert "partial_sum" in plan
