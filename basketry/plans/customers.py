"""Customer reports: first purchase, cohorts, RFM, lapsed and returning buyers.

Inputs are de-duplicated `Tables`. Per-customer work is done with grouped
aggregates (partial aggregation first), so the shared guest account, which
holds a large share of all orders, never lands in one task. The only
windows partitioned by customer run over distinct (customer, month) rows,
at most one per calendar month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.calendar import (
    as_of_date, days_between, month_offset, month_start, seconds_as_days, utc_date,
)
from basketry.functions.money import mean_rounded, percent, round_money
from basketry.operators.latest import latest_customer_rows
from basketry.operators.ranking import ntiles
from basketry.plans.sales import REVENUE, completed_orders, order_grain, sales_lines
from basketry.schema import COMPLETED, Tables

SEGMENTS = ("Champions", "Loyal customers", "New customers", "At risk", "Needs attention")


def first_purchase(t: Tables) -> DataFrame:
    """Earliest completed order time, its UTC date and cohort month per customer."""
    return (
        completed_orders(t)
        .groupBy("customer_id")
        .agg(F.min("ordered_at").alias("first_ordered_at"))
        .select(
            "customer_id",
            "first_ordered_at",
            utc_date("first_ordered_at").alias("first_order_date"),
            month_start("first_ordered_at").alias("cohort_month"),
        )
    )


def _customer_months(t: Tables) -> DataFrame:
    """Distinct (customer, month) of completed orders with the cohort month.

    Months with lines also carry their buyer's revenue; `has_lines` tells
    whether any order of that month has lines.
    """
    orders = completed_orders(t).select("order_id", "customer_id", month_start("ordered_at").alias("month"))
    revenue = order_grain(t).select("order_id", "order_revenue")
    months = (
        orders.join(revenue, "order_id", "left")
        .groupBy("customer_id", "month")
        .agg(
            F.sum("order_revenue").alias("revenue"),
            F.max(F.col("order_revenue").isNotNull()).alias("has_lines"),
        )
    )
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    return months.withColumn("cohort_month", cohort)


def cohort_activity(t: Tables) -> DataFrame:
    """For every buyer, each calendar-month offset after the cohort month with a completed order."""
    months = completed_orders(t).select("customer_id", month_start("ordered_at").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    return months.select(
        "customer_id",
        cohort.alias("cohort_month"),
        month_offset(F.col("month"), cohort).alias("month_number"),
    )


def cohort_retention(t: Tables, max_months: int = 6) -> DataFrame:
    """Share of each first-purchase cohort active in each of the following months.

    The cohort size is the number active at offset 0, taken from that cell.
    Empty cells have no row.
    """
    cells = (
        cohort_activity(t)
        .where(F.col("month_number").between(0, max_months))
        .groupBy("cohort_month", "month_number")
        .agg(F.count("*").alias("active_customers"))
    )
    size = F.max(F.when(F.col("month_number") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return (
        cells.withColumn("cohort_customers", size)
        .select(
            "cohort_month",
            "month_number",
            "active_customers",
            "cohort_customers",
            percent(F.col("active_customers"), F.col("cohort_customers"), 1).alias("retention_pct"),
        )
        .orderBy("cohort_month", "month_number")
    )


def customer_rfm(t: Tables, as_of=None) -> DataFrame:
    """Recency (days), frequency (orders) and monetary value of buyers with lines."""
    return (
        order_grain(t)
        .groupBy("customer_id")
        .agg(
            F.max(utc_date("ordered_at")).alias("_last"),
            F.count("*").alias("frequency"),
            F.sum("order_revenue").cast(REVENUE).alias("monetary"),
        )
        .select(
            "customer_id",
            days_between(as_of_date(as_of), F.col("_last")).alias("recency_days"),
            "frequency",
            "monetary",
        )
    )


def rfm_scores(rfm: DataFrame, tiles: int = 5, scores: str = "rfm") -> DataFrame:
    """Add five-tile scores: r = 6 − tile by recency, f and m = tile.

    Ties are broken by customer_id. Only buyers near a tile's border are sorted
    (see `operators.ranking`).
    """
    columns = {"r": ("r_score", "recency_days"), "f": ("f_score", "frequency"), "m": ("m_score", "monetary")}
    scored = ntiles(rfm, tiles, dict(columns[score] for score in scores), "customer_id")
    return scored.withColumn("r_score", (F.lit(tiles + 1) - F.col("r_score")).cast("int")) if "r" in scores else scored


def rfm_label(r: F.Column, f: F.Column) -> F.Column:
    """Segment of a customer from the recency and frequency scores; first match wins."""
    return (
        F.when((r >= 4) & (f >= 4), "Champions")
        .when((r >= 3) & (f >= 3), "Loyal customers")
        .when((r >= 4) & (f <= 2), "New customers")
        .when((r <= 2) & (f >= 3), "At risk")
        .otherwise("Needs attention")
    )


def customer_rfm_scores(t: Tables, as_of=None) -> DataFrame:
    """Per buyer: recency, frequency, monetary, the three scores and the segment."""
    scored = rfm_scores(customer_rfm(t, as_of), scores="rfm")
    return scored.select(
        "customer_id",
        "recency_days",
        F.col("frequency").cast("bigint").alias("frequency"),
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        rfm_label(F.col("r_score"), F.col("f_score")).alias("segment"),
    )


def rfm_segments(t: Tables, as_of=None) -> DataFrame:
    """Size, mean revenue and mean recency of each RFM segment."""
    scored = rfm_scores(customer_rfm(t, as_of), scores="rf")
    return (
        scored.groupBy(rfm_label(F.col("r_score"), F.col("f_score")).alias("segment"))
        .agg(
            F.count("*").alias("customers"),
            F.sum("monetary").alias("_money"),
            F.sum("recency_days").alias("_days"),
        )
        .select(
            "segment",
            "customers",
            mean_rounded(F.col("_money"), F.col("customers"), 2).alias("avg_customer_revenue"),
            mean_rounded(F.col("_days"), F.col("customers"), 0).alias("avg_recency_days"),
        )
        .orderBy(F.col("customers").desc(), F.col("segment"))
    )


def lapsed_customers(t: Tables, as_of=None, min_days: int = 90, k: int = 50) -> DataFrame:
    """The most frequent buyers whose last completed order is at least min_days old.

    Orders are reduced per customer id first; each distinct customer row
    then joins, so a customer with two differing rows appears twice.
    """
    per_customer = completed_orders(t).groupBy("customer_id").agg(
        F.max(utc_date("ordered_at")).alias("last_order_date"),
        F.count("*").alias("completed_orders"),
    )
    # Customer rows that agree on (id, city, channel) form one group; each copy
    # joins every order, so the group's order count is multiplied by it.
    people = t.customers.groupBy("customer_id", "city", "acquisition_channel").agg(
        F.count("*").alias("_copies")
    )
    rows = (
        people.join(per_customer, "customer_id")
        .withColumn("days_since_last_order", days_between(as_of_date(as_of), F.col("last_order_date")))
        .where(F.col("days_since_last_order") >= min_days)
    )
    return rows.select(
        "customer_id", "city", "acquisition_channel", "last_order_date", "days_since_last_order",
        (F.col("completed_orders") * F.col("_copies")).cast("bigint").alias("completed_orders"),
    ).orderBy(
        F.col("completed_orders").desc(),
        F.col("days_since_last_order").desc(),
        F.col("customer_id").asc_nulls_first(),
        F.col("city").asc_nulls_first(),
        F.col("acquisition_channel").asc_nulls_first(),
    ).limit(k)


def new_vs_returning_revenue(t: Tables) -> DataFrame:
    """Monthly buyers and revenue of customers in their first-purchase month versus later.

    The first purchase counts orders without lines; buyers and revenue need lines.
    """
    months = _customer_months(t).where(F.col("has_lines"))
    buyer_type = F.when(F.col("month") == F.col("cohort_month"), "new").otherwise("returning")
    return (
        months.groupBy("month", buyer_type.alias("buyer_type"))
        .agg(F.count("*").alias("buyers"), round_money(F.sum("revenue")).alias("revenue"))
        .orderBy("month", "buyer_type")
    )


def repeat_purchase_rate(t: Tables) -> DataFrame:
    """Per cohort month: buyers, buyers with two or more completed orders, and the rate."""
    per_customer = completed_orders(t).groupBy("customer_id").agg(
        month_start(F.min("ordered_at")).alias("cohort_month"),
        F.count("*").alias("_orders"),
    )
    return (
        per_customer.groupBy("cohort_month")
        .agg(F.count("*").alias("buyers"), F.count_if(F.col("_orders") >= 2).alias("repeat_buyers"))
        .select(
            "cohort_month", "buyers", "repeat_buyers",
            percent(F.col("repeat_buyers"), F.col("buyers"), 1).alias("repeat_rate_pct"),
        )
        .orderBy("cohort_month")
    )


def cumulative_buyers(t: Tables) -> DataFrame:
    """Per month from the first to the last sale: active, new and cumulative buyers.

    Months without sales are filled in; the running total runs over one row
    per month.
    """
    months = _customer_months(t)
    per_month = months.groupBy("month").agg(
        F.count("*").alias("active_buyers"),
        F.count_if(F.col("month") == F.col("cohort_month")).alias("new_buyers"),
    )
    bounds = per_month.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    calendar = bounds.select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"), F.expr("interval 1 month"))).alias("month")
    )
    filled = calendar.join(per_month, "month", "left").select(
        "month",
        F.coalesce("active_buyers", F.lit(0)).cast("bigint").alias("active_buyers"),
        F.coalesce("new_buyers", F.lit(0)).cast("bigint").alias("new_buyers"),
    )
    running = F.sum("new_buyers").over(
        Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return filled.withColumn("cumulative_buyers", running.cast("bigint")).orderBy("month")


def latest_row_per_key(t: Tables) -> DataFrame:
    """One current row per customer id, with the number of distinct rows it had."""
    return latest_customer_rows(t.customers).select(
        "customer_id", "registered_at", "city", "acquisition_channel",
        F.col("versions").cast("bigint").alias("versions"),
    )


def customer_lifetime_summary(t: Tables) -> DataFrame:
    """Per ordering customer: order counts, first and last purchase, revenue, refunds, products.

    Each measure is reduced to one row per customer before the measures are
    joined, so no join runs on a hot customer key.
    """
    done = F.col("status") == COMPLETED
    counts = t.orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.count_if(done).alias("completed_orders"),
        F.min(F.when(done, F.col("ordered_at"))).alias("first_purchase_at"),
        F.max(F.when(done, F.col("ordered_at"))).alias("last_purchase_at"),
    )
    lines = sales_lines(t)
    revenue = lines.groupBy("customer_id").agg(F.sum("line_revenue").alias("_revenue"))
    refunds = (
        lines.select("order_item_id", "customer_id")
        .join(t.returns.groupBy("order_item_id").agg(F.sum("refunded_amount").alias("_r")), "order_item_id")
        .groupBy("customer_id").agg(F.sum("_r").alias("_refunds"))
    )
    products = (
        lines.select("customer_id", "product_id").distinct()
        .groupBy("customer_id").agg(F.count("*").alias("products"))
    )
    rev = F.coalesce("_revenue", F.lit(0)).cast(REVENUE)
    ref = F.coalesce("_refunds", F.lit(0)).cast(T.DecimalType(38, 2))
    return (
        counts.join(revenue, "customer_id", "left")
        .join(refunds, "customer_id", "left")
        .join(products, "customer_id", "left")
        .select(
            "customer_id",
            F.col("orders").cast("bigint").alias("orders"),
            F.col("completed_orders").cast("bigint").alias("completed_orders"),
            "first_purchase_at", "last_purchase_at",
            rev.alias("revenue"), ref.alias("refunds"), (rev - ref).cast(REVENUE).alias("net_revenue"),
            F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
        )
    )


def inter_purchase_gap(t: Tables) -> DataFrame:
    """Per repeat buyer: completed orders, mean and longest gap in days between orders.

    Orders are cut into (customer, UTC day) chunks: gaps inside a chunk come
    from a window over that chunk, gaps between chunks from a window over
    one summary row per chunk. A customer with a very large number of orders
    is therefore never sorted in one task.
    """
    orders = completed_orders(t).select("customer_id", "ordered_at", utc_date("ordered_at").alias("day"))
    micros = F.unix_micros("ordered_at")
    chunk = Window.partitionBy("customer_id", "day").orderBy("ordered_at")
    inside = (
        orders.withColumn("_gap", micros - F.lag(micros).over(chunk))
        .groupBy("customer_id", "day")
        .agg(F.count("*").alias("n"), F.min("ordered_at").alias("lo"), F.max("ordered_at").alias("hi"),
             F.max("_gap").alias("gap_inside"))
    )
    between = Window.partitionBy("customer_id").orderBy("day")
    chunks = inside.withColumn("_gap_before", F.unix_micros("lo") - F.unix_micros(F.lag("hi").over(between)))
    per_customer = chunks.groupBy("customer_id").agg(
        F.sum("n").alias("orders"),
        F.min("lo").alias("first"), F.max("hi").alias("last"),
        F.greatest(F.max("gap_inside"), F.max("_gap_before")).alias("max_gap"),
    ).where(F.col("orders") >= 2)
    return per_customer.select(
        "customer_id", F.col("orders").cast("bigint").alias("orders"),
        (seconds_as_days(F.col("last"), F.col("first")) / (F.col("orders") - 1)).alias("mean_gap_days"),
        (F.col("max_gap").cast("double") / F.lit(86_400_000_000.0)).alias("max_gap_days"),
    )
