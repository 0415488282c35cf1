"""Sales broken down by city, channel, promotion, category, day and method.

Inputs are de-duplicated `Tables`. Line-level data is always reduced (per
order, per product or per customer and month) before it meets a dimension,
so hot keys are collapsed by partial aggregation before any shuffle on them.
Windows only run over already aggregated rows: one per category, method or
calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.calendar import days_between, month_start, seconds_as_days, utc_date
from basketry.functions.money import percent, round_money, round_ratio
from basketry.functions.text import folded_key
from basketry.operators.heavy_keys import heavy_keys, join_heavy
from basketry.operators.latest import latest_customer_rows
from basketry.operators.topk import top_k, top_k_per_group
from basketry.plans.customers import first_purchase
from basketry.plans.sales import completed_orders, order_grain, sales_lines
from basketry.schema import COMPLETED, Tables


def with_grand_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach a one-row aggregate to every row (a broadcast of exactly one row)."""
    return df.withColumn("__one", F.lit(1)).join(
        F.broadcast(total.withColumn("__one", F.lit(1))), "__one"
    ).drop("__one")


def _monthly_by_customer_attribute(t: Tables, attribute: Column, name: str,
                                   customers: DataFrame | None = None) -> DataFrame:
    per_customer_month = (
        order_grain(t)
        .groupBy("customer_id", month_start("ordered_at").alias("month"))
        .agg(F.count("*").alias("_orders"), F.sum("order_revenue").alias("_revenue"))
    )
    people = latest_customer_rows(customers if customers is not None else t.customers).select(
        "customer_id", attribute.alias(name))
    return (
        per_customer_month.join(people, "customer_id", "left")
        .groupBy("month", name)
        .agg(
            F.count("*").alias("buyers"),
            F.sum("_orders").cast("bigint").alias("orders"),
            round_money(F.sum("_revenue")).alias("revenue"),
        )
        .orderBy("month", name)
    )


def monthly_revenue_by_city(t: Tables) -> DataFrame:
    """Monthly buyers, orders and revenue per city, spellings folded to one key.

    The fold runs once per distinct spelling; adaptive execution broadcasts
    that small side when it meets the customer rows.
    """
    spellings = t.customers.select("city").distinct().withColumn("city_key", folded_key("city"))
    keyed = t.customers.join(spellings, t.customers["city"].eqNullSafe(spellings["city"]), "left").select(
        t.customers["*"], "city_key")
    return _monthly_by_customer_attribute(t, F.col("city_key"), "city_key", keyed).select(
        "month", "city_key", "buyers", "orders", "revenue")


def monthly_revenue_by_channel(t: Tables) -> DataFrame:
    """Monthly buyers, orders and revenue per acquisition channel of the buyer's current row."""
    return _monthly_by_customer_attribute(t, F.col("acquisition_channel"), "channel").select(
        "month", "channel", "buyers", "orders", "revenue")


def promo_code_usage(t: Tables) -> DataFrame:
    """Orders, buyers, revenue and order value per promotion code, and without one."""
    code = F.upper(F.trim(F.col("promo_code")))
    codes = completed_orders(t).select("order_id", F.when(code != "", code).alias("code"))
    per_code = (
        order_grain(t).join(codes, "order_id")
        .groupBy("code")
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("customer_id").alias("buyers"),
            round_money(F.sum("order_revenue")).alias("revenue"),
        )
    )
    total = per_code.agg(F.sum("orders").alias("_all"))
    return with_grand_total(per_code, total).select(
        "code", "orders", "buyers", "revenue",
        round_ratio(F.col("revenue"), F.col("orders"), 2).alias("avg_order_value"),
        percent(F.col("orders"), F.col("_all"), 1).alias("order_share_pct"),
    ).orderBy(F.col("orders").desc(), F.col("code").asc_nulls_first())


def _nearest_rank(cum: Column, total: Column, share_num: int, share_den: int, value: Column) -> Column:
    """Smallest value whose cumulative count reaches share × total (exact integers)."""
    return F.min(F.when(cum * share_den >= total * share_num, value))


def delivery_days_by_month(t: Tables) -> DataFrame:
    """Count, mean, median, 90th percentile, maximum and over-limit count of delivery days.

    Exact percentiles come from a per-month histogram of day values, so no
    month's orders are ever sorted in one task.
    """
    days = completed_orders(t).where(F.col("delivery_days").isNotNull())
    histogram = days.groupBy(month_start("ordered_at").alias("month"), F.col("delivery_days").alias("v")).agg(
        F.count("*").alias("n")
    )
    by_month = Window.partitionBy("month")
    cum = F.sum("n").over(by_month.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = histogram.withColumn("cum", cum).withColumn("total", F.sum("n").over(by_month))
    return (
        ranked.groupBy("month")
        .agg(
            F.first("total").alias("orders"),
            (F.sum(F.col("v") * F.col("n")).cast("double") / F.first("total").cast("double")).alias("mean_days"),
            _nearest_rank(F.col("cum"), F.col("total"), 1, 2, F.col("v")).alias("median_days"),
            _nearest_rank(F.col("cum"), F.col("total"), 9, 10, F.col("v")).alias("p90_days"),
            F.max("v").alias("max_days"),
            F.sum(F.when(F.col("v") > 60, F.col("n")).otherwise(0)).alias("over_limit"),
        )
        .select(
            "month", F.col("orders").cast("bigint").alias("orders"), "mean_days",
            F.col("median_days").cast("int").alias("median_days"),
            F.col("p90_days").cast("int").alias("p90_days"),
            F.col("max_days").cast("int").alias("max_days"),
            F.col("over_limit").cast("bigint").alias("over_limit"),
        )
        .orderBy("month")
    )


def payment_method_mix(t: Tables) -> DataFrame:
    """Monthly payments and amount per method, with the method's share of the month's amount."""
    per_method = (
        t.payments.where(F.col("paid_at").isNotNull())
        .groupBy(month_start("paid_at").alias("month"), "payment_method")
        .agg(F.count("*").alias("payments"), F.sum("amount").cast(T.DecimalType(38, 2)).alias("amount"))
    )
    month_total = F.sum("amount").over(Window.partitionBy("month"))
    return per_method.select(
        "month", "payment_method", "payments", "amount",
        percent(F.col("amount"), month_total, 1).alias("amount_share_pct"),
    ).orderBy("month", "payment_method")


def _refunds_with_products(t: Tables) -> DataFrame:
    """Refund rows that reach a line, with the line's product_id and order_id."""
    lines = t.order_items.select("order_item_id", "order_id", "product_id")
    return t.returns.join(lines, "order_item_id")


def refund_reasons_by_category(t: Tables) -> DataFrame:
    """Refunds and amount per category and reason, with the reason's share of the category."""
    per_product = _refunds_with_products(t).groupBy("product_id", "reason").agg(
        F.count("*").alias("_n"), F.sum("refunded_amount").alias("_amount")
    )
    per_category = (
        per_product.join(t.products.select("product_id", "category"), "product_id")
        .groupBy("category", "reason")
        .agg(F.sum("_n").cast("bigint").alias("refunds"),
             F.sum("_amount").cast(T.DecimalType(38, 2)).alias("refunded_amount"))
    )
    category_total = F.sum("refunds").over(Window.partitionBy("category"))
    return per_category.select(
        "category", "reason", "refunds", "refunded_amount",
        percent(F.col("refunds"), category_total, 1).alias("refund_share_pct"),
    ).orderBy("category", F.col("reason").asc_nulls_first())


def net_revenue_by_refund_month(t: Tables) -> DataFrame:
    """Revenue by order month beside refunds by refund month, and the net."""
    revenue = order_grain(t).groupBy(month_start("ordered_at").alias("month")).agg(
        F.sum("order_revenue").alias("_revenue")
    )
    refunds = t.returns.groupBy(month_start("returned_at").alias("month")).agg(
        F.sum("refunded_amount").alias("_refunds")
    )
    rev = F.coalesce("_revenue", F.lit(0))
    ref = F.coalesce("_refunds", F.lit(0))
    return revenue.join(refunds, "month", "full").select(
        "month",
        round_money(rev).alias("revenue"),
        ref.cast(T.DecimalType(38, 2)).alias("refunds"),
        round_money(rev - ref).alias("net"),
    ).orderBy("month")


def cancellation_rate_by_month(t: Tables) -> DataFrame:
    """Orders, completed, cancelled and unrecognised per month, with the cancellation rate."""
    status = F.col("status")
    per_month = t.orders.groupBy(month_start("ordered_at").alias("month")).agg(
        F.count("*").alias("orders"),
        F.count_if(status == COMPLETED).alias("completed"),
        F.count_if(status == "cancelled").alias("cancelled"),
    )
    return per_month.select(
        "month", "orders", "completed", "cancelled",
        (F.col("orders") - F.col("completed") - F.col("cancelled")).alias("other"),
        percent(F.col("cancelled"), F.col("completed") + F.col("cancelled"), 1).alias("cancel_rate_pct"),
    ).orderBy("month")


def _lines_with_categories(t: Tables) -> DataFrame:
    """Completed lines joined to every product row of their product_id; best sellers are spread over several tasks."""
    best_sellers = heavy_keys(t.order_items, ["product_id"])
    return join_heavy(sales_lines(t), t.products.select("product_id", "category"), ["product_id"], heavy=best_sellers)


def revenue_cube(t: Tables) -> DataFrame:
    """Revenue and distinct orders over month × category × channel with all subtotals.

    level = 4·(month totalled) + 2·(category totalled) + (channel totalled).
    Distinct orders are counted without a distinct aggregate: with category
    in the grouping, each (order, category) pair is one order of that
    category; without it, each order is one row. Both inputs are reduced
    per customer before the customer's channel is attached.
    """
    pairs = (
        _lines_with_categories(t)
        .groupBy("order_id", "customer_id", month_start("ordered_at").alias("month"), "category")
        .agg(F.sum("line_revenue").alias("rev"))
    )
    per_category = pairs.groupBy("customer_id", "month", "category").agg(
        F.count("*").alias("n"), F.sum("rev").alias("rev")
    )
    per_order = (
        pairs.groupBy("order_id", "customer_id", "month").agg(F.sum("rev").alias("rev"))
        .groupBy("customer_id", "month").agg(F.count("*").alias("n"), F.sum("rev").alias("rev"))
    )
    channel = latest_customer_rows(t.customers).select("customer_id", F.col("acquisition_channel").alias("channel"))

    def cube(df: DataFrame, cols: list[str]) -> DataFrame:
        return (
            df.join(channel, "customer_id", "left")
            .cube(*cols)
            .agg(F.grouping_id().alias("_g"), F.sum("n").alias("n"), F.sum("rev").alias("rev"))
        )

    with_category = cube(per_category, ["month", "category", "channel"]).where(
        F.col("_g").bitwiseAND(2) == 0
    ).withColumn("level", F.col("_g"))
    without_category = cube(per_order, ["month", "channel"]).select(
        "month", F.lit(None).cast("string").alias("category"), "channel", "n", "rev",
        (F.shiftright("_g", 1) * 4 + 2 + F.col("_g").bitwiseAND(1)).alias("level"),
    )
    both = with_category.select("month", "category", "channel", "n", "rev", "level").unionByName(without_category)
    return both.select(
        F.col("level").cast("int").alias("level"), "month", "category", "channel",
        F.col("n").cast("bigint").alias("orders"), round_money(F.col("rev")).alias("revenue"),
    )


def return_latency(t: Tables) -> DataFrame:
    """Returns and days from order to return (mean, min, max) per category, any status."""
    days = (
        _refunds_with_products(t)
        .join(t.orders.select("order_id", "ordered_at"), "order_id")
        .select("product_id", days_between(utc_date("returned_at"), utc_date("ordered_at")).alias("d"))
    )
    per_product = days.groupBy("product_id").agg(
        F.count("*").alias("n"), F.sum("d").alias("s"), F.min("d").alias("lo"), F.max("d").alias("hi")
    )
    return (
        per_product.join(t.products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(F.sum("n").alias("returns"), F.sum("s").alias("_s"), F.min("lo").alias("min_days"),
             F.max("hi").alias("max_days"))
        .select(
            "category", F.col("returns").cast("bigint").alias("returns"),
            (F.col("_s").cast("double") / F.col("returns").cast("double")).alias("mean_days"),
            F.col("min_days").cast("int").alias("min_days"), F.col("max_days").cast("int").alias("max_days"),
        )
    )


def category_monthly_trend(t: Tables) -> DataFrame:
    """Monthly units and revenue per category, with rank and share within the month."""
    per_product = sales_lines(t).groupBy("product_id", month_start("ordered_at").alias("month")).agg(
        F.sum("quantity").alias("_units"), F.sum("line_revenue").alias("_rev")
    )
    per_category = (
        per_product.join(t.products.select("product_id", "category"), "product_id")
        .groupBy("month", "category")
        .agg(F.sum("_units").cast("bigint").alias("units"), F.sum("_rev").alias("_rev"))
    )
    month = Window.partitionBy("month")
    return per_category.select(
        "month", "category", "units",
        round_money(F.col("_rev")).alias("revenue"),
        F.rank().over(month.orderBy(F.col("_rev").desc())).cast("int").alias("revenue_rank"),
        percent(F.col("_rev"), F.sum("_rev").over(month), 1).alias("revenue_share_pct"),
    ).orderBy("month", "revenue_rank", "category")


def rolling_30day_revenue(t: Tables, days: int = 30) -> DataFrame:
    """Daily revenue and the revenue of the `days` days ending each day, gaps filled.

    The frame runs over one row per calendar day of the sales period.
    """
    daily = order_grain(t).groupBy(utc_date("ordered_at").alias("order_date")).agg(
        F.sum("order_revenue").alias("_rev")
    )
    bounds = daily.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("order_date"))
    filled = calendar.join(daily, "order_date", "left")
    frame = Window.orderBy("order_date").rowsBetween(-(days - 1), Window.currentRow)
    return filled.select(
        "order_date",
        round_money(F.coalesce("_rev", F.lit(0))).alias("day_revenue"),
        round_money(F.coalesce(F.sum("_rev").over(frame), F.lit(0))).alias("revenue_30d"),
        F.count("_rev").over(frame).cast("int").alias("active_days_30d"),
    ).orderBy("order_date")


def top_products_per_category(t: Tables, k: int = 5) -> DataFrame:
    """The k best-selling products by revenue in each category."""
    per_product = sales_lines(t).groupBy("product_id").agg(
        F.sum("quantity").alias("_units"), F.sum("line_revenue").alias("_rev")
    )
    rows = (
        per_product.join(t.products.select("product_id", "category"), "product_id")
        .groupBy("category", "product_id")
        .agg(F.sum("_units").cast("bigint").alias("units"), F.sum("_rev").alias("_rev"))
    )
    best = top_k_per_group(rows, ["category"], [F.col("_rev").desc(), F.col("product_id")], k, "product_id")
    return best.select(
        "category", F.col("rank").cast("int").alias("rank"), "product_id", "units",
        round_money(F.col("_rev")).alias("revenue"),
    ).orderBy("category", "rank")


def top_customers_by_revenue(t: Tables, k: int = 100) -> DataFrame:
    """The k customers with the highest completed-order revenue, guest account included."""
    per_customer = order_grain(t).groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.sum("order_revenue").alias("_rev")
    )
    best = top_k(per_customer, [F.col("_rev").desc(), F.col("customer_id")], k)
    return best.select(
        "rank", "customer_id", F.col("orders").cast("bigint").alias("orders"),
        round_money(F.col("_rev")).alias("revenue"),
    ).orderBy("rank")


def basket_size_distribution(t: Tables) -> DataFrame:
    """Completed orders, units and revenue per number of lines, with the share of orders."""
    per_size = order_grain(t).groupBy("line_count").agg(
        F.count("*").alias("orders"), F.sum("units").cast("bigint").alias("units"),
        round_money(F.sum("order_revenue")).alias("revenue"),
    )
    total = per_size.agg(F.sum("orders").alias("_all"))
    return with_grand_total(per_size, total).select(
        "line_count", "orders", "units", "revenue",
        percent(F.col("orders"), F.col("_all"), 2).alias("order_share_pct"),
    ).orderBy("line_count")


def registration_to_first_order(t: Tables) -> DataFrame:
    """Registered customers, buyers, conversion and mean days to first order per channel.

    A customer's registration is their earliest registered_at, and the
    channel is that row's (ties: smallest channel, nulls first).
    """
    registered = (
        t.customers.where(F.col("registered_at").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(F.struct("registered_at", "acquisition_channel")).alias("r"))
        .select("customer_id", F.col("r.registered_at").alias("registered"),
                F.col("r.acquisition_channel").alias("channel"))
    )
    first = first_purchase(t).select("customer_id", "first_ordered_at")
    joined = registered.join(first, "customer_id", "left")
    gap = seconds_as_days(F.col("first_ordered_at"), F.col("registered"))
    return (
        joined.groupBy("channel")
        .agg(
            F.count("*").alias("customers"),
            F.count("first_ordered_at").alias("buyers"),
            F.avg(gap).alias("mean_days_to_first"),
        )
        .select("channel", "customers", "buyers",
                percent(F.col("buyers"), F.col("customers"), 1).alias("conversion_pct"),
                "mean_days_to_first")
        .orderBy(F.col("channel").asc_nulls_first())
    )
