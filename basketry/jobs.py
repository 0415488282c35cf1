"""Runnable jobs: each reads the stored tables at `location` and returns a report.

Every job takes (spark, location) and returns a lazy DataFrame. Reports over
sales read one de-duplicated copy of the tables, since repeated rows are
exact copies and must count once.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.plans import breakdowns, customers, estimates, loading, models, quality, sales, trends
from basketry.schema import SCHEMAS, STORED_NAMES, Tables
from basketry.session import configure, scratch_folder
from basketry.sources import exports, layout, snapshots
from basketry.sources.tables import read_export_records, scan_tables
from basketry.streaming import jobs as streams

# Report date of the registered customer jobs: the first day after the
# shop's sales period, so their results do not change from day to day.
REPORT_DATE = dt.date(2026, 1, 1)


def _tables(spark: SparkSession, location: str) -> Tables:
    configure(spark)
    return scan_tables(spark, location).distinct_rows()


def sales_lines(spark: SparkSession, location: str) -> DataFrame:
    return sales.sales_lines(_tables(spark, location))


def order_totals(spark: SparkSession, location: str) -> DataFrame:
    return sales.order_totals(_tables(spark, location))


def refunds_per_line(spark: SparkSession, location: str) -> DataFrame:
    return sales.refunds_per_line(_tables(spark, location))


def monthly_kpis(spark: SparkSession, location: str) -> DataFrame:
    return sales.monthly_kpis(_tables(spark, location))


def category_profitability(spark: SparkSession, location: str) -> DataFrame:
    return sales.category_profitability(_tables(spark, location))


def top_returned_products(spark: SparkSession, location: str, min_units: int = 30, k: int = 10) -> DataFrame:
    return sales.top_returned_products(_tables(spark, location), min_units, k)


def channel_conversion(spark: SparkSession, location: str) -> DataFrame:
    return sales.channel_conversion(_tables(spark, location))


def daily_revenue(spark: SparkSession, location: str) -> DataFrame:
    return sales.daily_revenue(_tables(spark, location))


def first_purchase(spark: SparkSession, location: str) -> DataFrame:
    return customers.first_purchase(_tables(spark, location))


def cohort_activity(spark: SparkSession, location: str) -> DataFrame:
    return customers.cohort_activity(_tables(spark, location))


def cohort_retention(spark: SparkSession, location: str, max_months: int = 6) -> DataFrame:
    return customers.cohort_retention(_tables(spark, location), max_months)


def customer_rfm_scores(spark: SparkSession, location: str, as_of=REPORT_DATE) -> DataFrame:
    return customers.customer_rfm_scores(_tables(spark, location), as_of)


def rfm_segments(spark: SparkSession, location: str, as_of=REPORT_DATE) -> DataFrame:
    return customers.rfm_segments(_tables(spark, location), as_of)


def lapsed_customers(spark: SparkSession, location: str, as_of=REPORT_DATE,
                     min_days: int = 90, k: int = 50) -> DataFrame:
    return customers.lapsed_customers(_tables(spark, location), as_of, min_days, k)


def new_vs_returning_revenue(spark: SparkSession, location: str) -> DataFrame:
    return customers.new_vs_returning_revenue(_tables(spark, location))


def repeat_purchase_rate(spark: SparkSession, location: str) -> DataFrame:
    return customers.repeat_purchase_rate(_tables(spark, location))


def cumulative_buyers(spark: SparkSession, location: str) -> DataFrame:
    return customers.cumulative_buyers(_tables(spark, location))


def _raw(spark: SparkSession, location: str) -> Tables:
    configure(spark)
    return scan_tables(spark, location)


def validation_report(spark: SparkSession, location: str, fail: bool = False) -> DataFrame:
    """Violations of the 52 declared rules; with fail=True, raise after reporting if any."""
    report = quality.validation_report(_raw(spark, location))
    if fail:
        quality.require_valid(report)
    return report


def table_row_counts(spark: SparkSession, location: str) -> DataFrame:
    return quality.table_row_counts(_raw(spark, location))


def duplicate_keys(spark: SparkSession, location: str) -> DataFrame:
    return quality.duplicate_keys(_raw(spark, location))


def orphan_references(spark: SparkSession, location: str) -> DataFrame:
    return quality.orphan_references(_raw(spark, location))


def null_required_fields(spark: SparkSession, location: str) -> DataFrame:
    return quality.null_required_fields(_raw(spark, location))


def disallowed_values(spark: SparkSession, location: str) -> DataFrame:
    return quality.disallowed_values(_raw(spark, location))


def out_of_range_values(spark: SparkSession, location: str) -> DataFrame:
    return quality.out_of_range_values(_raw(spark, location))


def dedupe_exact_rows(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Write one de-duplicated copy of every table to `target` and count the repeats removed.

    The default target is a new folder under the checkpoint dir.
    """
    raw = _raw(spark, location)
    quality.write_distinct_tables(raw, target or scratch_folder(spark, "distinct-tables"))
    return quality.dedupe_report(raw)


def orders_without_lines(spark: SparkSession, location: str) -> DataFrame:
    return quality.orders_without_lines(_tables(spark, location))


def cancelled_orders_with_lines(spark: SparkSession, location: str) -> DataFrame:
    return quality.cancelled_orders_with_lines(_tables(spark, location))


def refund_exceeds_line(spark: SparkSession, location: str) -> DataFrame:
    return quality.refund_exceeds_line(_tables(spark, location))


def payment_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    return quality.payment_reconciliation(_tables(spark, location))


def latest_row_per_key(spark: SparkSession, location: str) -> DataFrame:
    return customers.latest_row_per_key(_tables(spark, location))


def customer_lifetime_summary(spark: SparkSession, location: str) -> DataFrame:
    return customers.customer_lifetime_summary(_tables(spark, location))


def inter_purchase_gap(spark: SparkSession, location: str) -> DataFrame:
    return customers.inter_purchase_gap(_tables(spark, location))


def monthly_revenue_by_city(spark: SparkSession, location: str) -> DataFrame:
    return breakdowns.monthly_revenue_by_city(_tables(spark, location))


def monthly_revenue_by_channel(spark: SparkSession, location: str) -> DataFrame:
    return breakdowns.monthly_revenue_by_channel(_tables(spark, location))


def promo_code_usage(spark: SparkSession, location: str) -> DataFrame:
    return breakdowns.promo_code_usage(_tables(spark, location))


def delivery_days_by_month(spark: SparkSession, location: str) -> DataFrame:
    return breakdowns.delivery_days_by_month(_tables(spark, location))


def payment_method_mix(spark: SparkSession, location: str) -> DataFrame:
    return breakdowns.payment_method_mix(_tables(spark, location))


def refund_reasons_by_category(spark: SparkSession, location: str) -> DataFrame:
    return breakdowns.refund_reasons_by_category(_tables(spark, location))


def net_revenue_by_refund_month(spark: SparkSession, location: str) -> DataFrame:
    return breakdowns.net_revenue_by_refund_month(_tables(spark, location))


def cancellation_rate_by_month(spark: SparkSession, location: str) -> DataFrame:
    return breakdowns.cancellation_rate_by_month(_tables(spark, location))


def revenue_cube(spark: SparkSession, location: str) -> DataFrame:
    return breakdowns.revenue_cube(_tables(spark, location))


def return_latency(spark: SparkSession, location: str) -> DataFrame:
    return breakdowns.return_latency(_tables(spark, location))


def category_monthly_trend(spark: SparkSession, location: str) -> DataFrame:
    return breakdowns.category_monthly_trend(_tables(spark, location))


def rolling_30day_revenue(spark: SparkSession, location: str) -> DataFrame:
    return breakdowns.rolling_30day_revenue(_tables(spark, location))


def top_products_per_category(spark: SparkSession, location: str, k: int = 5) -> DataFrame:
    return breakdowns.top_products_per_category(_tables(spark, location), k)


def top_customers_by_revenue(spark: SparkSession, location: str, k: int = 100) -> DataFrame:
    return breakdowns.top_customers_by_revenue(_tables(spark, location), k)


def basket_size_distribution(spark: SparkSession, location: str) -> DataFrame:
    return breakdowns.basket_size_distribution(_tables(spark, location))


def registration_to_first_order(spark: SparkSession, location: str) -> DataFrame:
    return breakdowns.registration_to_first_order(_tables(spark, location))


def category_return_rate_by_month(spark: SparkSession, location: str) -> DataFrame:
    return trends.category_return_rate_by_month(_tables(spark, location))


def cohort_lifetime_value(spark: SparkSession, location: str) -> DataFrame:
    return trends.cohort_lifetime_value(_tables(spark, location))


def payment_settlement_lag(spark: SparkSession, location: str) -> DataFrame:
    return trends.payment_settlement_lag(_tables(spark, location))


def customer_segment_migration(spark: SparkSession, location: str) -> DataFrame:
    return trends.customer_segment_migration(_tables(spark, location))


def monthly_revenue_restatement(spark: SparkSession, location: str) -> DataFrame:
    return trends.monthly_revenue_restatement(_tables(spark, location), _export(spark, location))


def _export(spark: SparkSession, location: str) -> DataFrame:
    configure(spark)
    return read_export_records(spark, location)


def parse_customers_export(spark: SparkSession, location: str) -> DataFrame:
    return exports.parse_export(_export(spark, location), "customers")


def parse_products_export(spark: SparkSession, location: str) -> DataFrame:
    return exports.parse_export(_export(spark, location), "products")


def parse_orders_export(spark: SparkSession, location: str) -> DataFrame:
    return exports.parse_export(_export(spark, location), "orders")


def parse_order_lines_export(spark: SparkSession, location: str) -> DataFrame:
    return exports.parse_export(_export(spark, location), "order_items")


def parse_payments_export(spark: SparkSession, location: str) -> DataFrame:
    return exports.parse_export(_export(spark, location), "payments")


def parse_refunds_export(spark: SparkSession, location: str) -> DataFrame:
    return exports.parse_export(_export(spark, location), "returns")


def load_full_refresh(spark: SparkSession, location: str, target: str | None = None, fail: bool = False) -> DataFrame:
    """The 64-rule load report, after replacing the tables under `target` if no rule is broken.

    The default target is a new folder under the checkpoint dir. With `fail`,
    a broken rule raises `LoadRejected`.
    """
    return loading.load_full_refresh(_export(spark, location), target or scratch_folder(spark, "full-refresh"), fail)


def load_with_quarantine(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """The outcome of every exported record, after writing the loaded tables and the quarantine.

    The default target is a new folder under the checkpoint dir.
    """
    return loading.load_with_quarantine(_export(spark, location), target or scratch_folder(spark, "quarantine-load"))


def load_csv_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the headed CSV files in `folder`; records, filled values and value range of every column.

    The default target is a new folder under the checkpoint dir.
    """
    configure(spark)
    return loading.load_csv_files(spark, folder, target or scratch_folder(spark, "csv-load"))


def export_day_summary(spark: SparkSession, location: str) -> DataFrame:
    return loading.export_day_summary(_export(spark, location))


def incremental_order_upsert(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Orders after applying every export day not yet applied to the table under `target`.

    The default target is a new folder under the checkpoint dir.
    """
    target = target or scratch_folder(spark, "orders")
    loading.upsert_orders(_raw(spark, location).orders, _export(spark, location), target)
    return loading.read_upserted_orders(spark, target)


def customer_history(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """The customer history stored under `target`, after every export day not yet in it; by default it is a new one."""
    target = target or scratch_folder(spark, "customer-history")
    loading.update_customer_history(_raw(spark, location).customers, _export(spark, location), target)
    return loading.read_customer_history(spark, target)


def write_csv_export(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Write the six tables as headed CSV into `folder` (default: a new folder under the checkpoint dir)."""
    if folder is None:
        folder = scratch_folder(spark, "csv-export")
    return loading.write_csv_export(_raw(spark, location), folder)


def read_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Rows per table of the newest committed snapshot under `root`.

    A snapshot a stopped or failed load left without its commit marker is
    never read.
    """
    configure(spark)
    return quality.table_row_counts(snapshots.read_latest_snapshot(spark, root))


def _stream_source(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{STORED_NAMES[table]}.parquet*"


def stream_dedupe_payments(spark: SparkSession, location: str) -> DataFrame:
    """Stream the payments once to completion into a new folder; the appended rows."""
    configure(spark)
    root = scratch_folder(spark, "stream-dedupe-payments")
    streams.start_dedupe_payments(spark, _stream_source(location, "payments"), f"{root}/out",
                                  f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(SCHEMAS["payments"]).parquet(f"{root}/out")


def stream_daily_payments(spark: SparkSession, location: str) -> DataFrame:
    """Stream the payments to completion; the stored running totals per day and method."""
    configure(spark)
    root = scratch_folder(spark, "stream-daily-payments")
    streams.start_daily_payments(spark, _stream_source(location, "payments"), f"{root}/totals",
                                 f"{root}/checkpoint").awaitTermination()
    return streams.read_daily_payments(spark, f"{root}/totals")


def stream_order_state_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Stream the exported order records to completion; the stored latest state per order."""
    configure(spark)
    root = scratch_folder(spark, "stream-order-state")
    source = f"{location.rstrip('/')}/shop_export_records.parquet*"
    streams.start_order_state_upsert(spark, source, f"{root}/state", f"{root}/checkpoint").awaitTermination()
    return streams.read_order_state(spark, f"{root}/state")


def stream_unpaid_orders(spark: SparkSession, location: str, max_minutes: int = 60) -> DataFrame:
    """Stream orders, lines and payments to completion; the completed orders without a timely payment."""
    configure(spark)
    root = scratch_folder(spark, "stream-unpaid-orders")
    sources = (_stream_source(location, table) for table in ("orders", "order_items", "payments"))
    streams.start_unpaid_orders(spark, *sources, f"{root}/standings", f"{root}/checkpoint", max_minutes).awaitTermination()
    return streams.read_unpaid_orders(spark, f"{root}/standings")


def stream_hourly_orders_watermarked(spark: SparkSession, location: str, lateness: str = "10 days") -> DataFrame:
    """Stream completed orders to completion; the final hourly rows emitted so far."""
    configure(spark)
    root = scratch_folder(spark, "stream-hourly-orders")
    sales.order_totals(_tables(spark, location)).select("order_id", "order_revenue").write.parquet(f"{root}/order-totals", mode="errorifexists")
    totals = spark.read.parquet(f"{root}/order-totals")  # else every micro-batch would sum all lines again
    streams.start_hourly_orders(spark, _stream_source(location, "orders"), totals, f"{root}/out",
                                f"{root}/checkpoint", lateness).awaitTermination()
    return spark.read.schema(streams.HOURLY_SCHEMA).parquet(f"{root}/out")


def stream_lapse_alerts(spark: SparkSession, location: str, days: int = 90) -> DataFrame:
    """Stream completed orders to completion; one alert per lapse passed by the watermark."""
    configure(spark)
    root = scratch_folder(spark, "stream-lapse-alerts")
    streams.start_lapse_alerts(spark, _stream_source(location, "orders"), f"{root}/out",
                               f"{root}/checkpoint", days).awaitTermination()
    return spark.read.schema(streams.ALERT_SCHEMA).parquet(f"{root}/out")


def approx_monthly_buyers(spark: SparkSession, location: str) -> DataFrame:
    return estimates.approx_monthly_buyers(_tables(spark, location))


def approx_order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return estimates.approx_order_value_quantiles(_tables(spark, location))


def approx_top_products(spark: SparkSession, location: str) -> DataFrame:
    return estimates.approx_top_products(_tables(spark, location))


def sample_orders_by_month(spark: SparkSession, location: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return estimates.sample_orders_by_month(_tables(spark, location), fraction, seed)


def clustered_layout_write(spark: SparkSession, location: str, root: str | None = None,
                           database: str | None = None, buckets: int | None = None) -> DataFrame:
    """Write the report layouts; rows per stored layout, read back from where they were written.

    Without a root and database, both are new for this run.
    """
    configure(spark)
    root = root or scratch_folder(spark, "layouts")
    database = database or f"basketry_layouts_{root.rsplit('-', 1)[-1][:12]}"
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tables = _tables(spark, location)
    layout.write_report_layouts(spark, tables, root, database, buckets)
    counts = [
        spark.read.parquet(f"{root}/orders_by_customer").groupBy().count().select(F.lit("orders_by_customer").alias("layout"), F.col("count").alias("rows")),
        layout.completed_orders_from_layout(spark, root).groupBy().count().select(F.lit("completed_orders_by_time").alias("layout"), F.col("count").alias("rows")),
        spark.table(f"{database}.lines_by_order").groupBy().count().select(F.lit("lines_by_order").alias("layout"), F.col("count").alias("rows")),
        spark.table(f"{database}.returns_by_line").groupBy().count().select(F.lit("returns_by_line").alias("layout"), F.col("count").alias("rows")),
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


REPORTS = {
    "monthly_kpis": sales.monthly_kpis,
    "category_profitability": sales.category_profitability,
    "cohort_retention": customers.cohort_retention,
    "rfm_segments": lambda t: customers.rfm_segments(t, REPORT_DATE),
    "top_returned_products": sales.top_returned_products,
    "channel_conversion": sales.channel_conversion,
    "lapsed_customers": lambda t: customers.lapsed_customers(t, REPORT_DATE),
    "new_vs_returning_revenue": customers.new_vs_returning_revenue,
}


def report_suite(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Run the eight reports over one snapshot of the tables and store each result set.

    The tables are first stored as one committed snapshot, so every report
    reads the same data even if the source changes meanwhile. Returns rows
    per stored report.
    """
    configure(spark)
    target = (target or scratch_folder(spark, "report-suite")).rstrip("/")
    snapshots.write_snapshot(_raw(spark, location), f"{target}/input")
    tables = snapshots.read_latest_snapshot(spark, f"{target}/input").distinct_rows()
    counts = []
    for name, report in REPORTS.items():
        report(tables).write.mode("errorifexists").parquet(f"{target}/{name}")
        counts.append(spark.read.parquet(f"{target}/{name}").groupBy().count().select(
            F.lit(name).alias("report"), F.col("count").alias("rows")))
    return reduce(lambda a, b: a.unionByName(b), counts)


CHURN_CUTOFF = "2025-10-03T00:00:00"


def churn_prediction(spark: SparkSession, location: str, cutoff: str = CHURN_CUTOFF,
                     model_path: str | None = None) -> DataFrame:
    """Churn probability per buyer before the cutoff; the fitted model is stored."""
    configure(spark)
    model_path = model_path or scratch_folder(spark, "churn-model")
    return models.churn_prediction(_tables(spark, location), cutoff, model_path)


def kmeans_customer_clusters(spark: SparkSession, location: str, as_of=REPORT_DATE, k: int = 4) -> DataFrame:
    return models.kmeans_customer_clusters(_tables(spark, location), as_of, k)


def customer_value_forecast(spark: SparkSession, location: str, cutoff: str = CHURN_CUTOFF) -> DataFrame:
    return models.customer_value_forecast(_tables(spark, location), cutoff)


def monthly_revenue_forecast(spark: SparkSession, location: str, horizon: int = 3) -> DataFrame:
    return models.monthly_revenue_forecast(_tables(spark, location), horizon)


def return_risk_model(spark: SparkSession, location: str, cutoff: str = CHURN_CUTOFF) -> DataFrame:
    return models.return_risk_model(_tables(spark, location), cutoff)
