"""Estimates and samples: distinct buyers, order-value percentiles, heavy products, samples.

Sketches are mergeable partial aggregates (HyperLogLog++ for distinct
counts, a quantile summary for percentiles), so each month's estimate is
built map-side and merged, never from one task's copy of the month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.calendar import month_start
from basketry.functions.draws import draw
from basketry.functions.money import round_money
from basketry.plans.breakdowns import with_grand_total
from basketry.plans.sales import completed_orders, order_grain, sales_lines
from basketry.schema import Tables


def approx_monthly_buyers(t: Tables, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct buyers of completed orders per month (HyperLogLog++)."""
    return (
        completed_orders(t)
        .groupBy(month_start("ordered_at").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd=relative_error).cast("double").alias("est_buyers"))
        .orderBy("month")
    )


def approx_order_value_quantiles(t: Tables, accuracy: int = 100_000) -> DataFrame:
    """Exact order count and estimated 50th, 90th and 99th percentile order value per month.

    Rank error of the estimate is at most orders / accuracy.
    """
    values = order_grain(t).select(
        month_start("ordered_at").alias("month"), F.col("order_revenue").cast("double").alias("v"))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return (
        values.groupBy("month")
        .agg(F.count("*").alias("orders"), q.alias("q"))
        .select("month", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
        .orderBy("month")
    )


def approx_top_products(t: Tables, share: float = 0.01) -> DataFrame:
    """Products holding at least `share` of all units sold in completed orders.

    Units per product are an exact partial aggregate (one row per product),
    so the reported units carry no estimation error.
    """
    per_product = sales_lines(t).groupBy("product_id").agg(F.sum("quantity").alias("units"))
    total = per_product.agg(F.sum("units").alias("_all"))
    return (
        with_grand_total(per_product, total)
        .where(F.col("units") >= F.col("_all") * F.lit(share))
        .select("product_id", F.col("units").cast("double").alias("est_units"))
        .orderBy(F.col("est_units").desc(), "product_id")
    )


def sample_orders_by_month(t: Tables, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of completed orders with lines, with their values.

    Each order is kept when its draw from (seed, order_id) falls below
    `fraction`, so the sample depends on nothing but the seed and the id.
    """
    return order_grain(t).where(draw(seed, "sample", F.col("order_id")) < fraction).select(
        "order_id", month_start("ordered_at").alias("month"),
        round_money(F.col("order_revenue")).alias("order_value"),
    )
