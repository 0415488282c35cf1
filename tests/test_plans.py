"""Physical plans have the shape the reports are designed for."""

from __future__ import annotations

import contextlib
import io

import pytest

from basketry import jobs


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


SALES_REPORTS = ["monthly_kpis", "category_profitability", "cohort_retention", "rfm_segments",
                 "top_returned_products", "channel_conversion", "lapsed_customers", "new_vs_returning_revenue",
                 "daily_revenue", "revenue_cube", "customer_lifetime_summary", "inter_purchase_gap"]


@pytest.mark.parametrize("name", SALES_REPORTS)
def test_no_python_in_sales_plans(spark, small_dir, name):
    text = plan(getattr(jobs, name)(spark, small_dir))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_monthly_kpis_has_no_expand(spark, small_dir):
    assert "Expand" not in plan(jobs.monthly_kpis(spark, small_dir))


def test_completed_filter_reaches_the_scan(spark, small_dir):
    text = plan(jobs.monthly_kpis(spark, small_dir))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,completed)" in text


def test_scores_use_no_window(spark, small_dir):
    for df in (jobs.rfm_segments(spark, small_dir), jobs.customer_rfm_scores(spark, small_dir)):
        assert "Window" not in plan(df)


def test_order_totals_shuffle_only_on_order_id(spark, small_dir):
    text = plan(jobs.order_totals(spark, small_dir))
    shuffles = [line for line in text.splitlines() if "Arguments: hashpartitioning(" in line]
    assert 1 <= len(shuffles) <= 2 and all("hashpartitioning(order_id" in line for line in shuffles), shuffles


def test_results_do_not_depend_on_partition_count(spark, small_dir):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "5"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([tuple(r) for r in jobs.customer_rfm_scores(spark, small_dir).orderBy("customer_id").collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]
