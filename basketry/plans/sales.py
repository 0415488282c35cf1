"""Sales reports: revenue of completed orders by month, category and product.

Every function takes a `Tables` bundle whose rows are already distinct
(`Tables.distinct_rows()`), and returns a lazy DataFrame.

Layout notes. After `distinct_rows()` orders, lines and payments are all
hash-partitioned on order_id, so joining them needs no further shuffle.
Lines are never shuffled on product_id or customer_id: they are first
reduced per product or per order (map-side partial aggregation), which also
defuses the best-selling product and the guest account, the two hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.calendar import month_start, utc_date
from basketry.functions.money import line_revenue, percent, round_money, round_ratio
from basketry.schema import COMPLETED, Tables

REVENUE = T.DecimalType(38, 6)


def completed_orders(t: Tables) -> DataFrame:
    """Orders that count as sales: status exactly 'completed'."""
    return t.orders.where(F.col("status") == COMPLETED)


def sales_lines(t: Tables) -> DataFrame:
    """Every line of a completed order with its order's customer and time.

    line_revenue = quantity × unit_price × (1 − discount_pct), exact and
    unrounded. Lines of unknown or not completed orders drop out.
    """
    orders = completed_orders(t).select("order_id", "customer_id", "ordered_at")
    lines = t.order_items.select("order_item_id", "order_id", "product_id", "quantity",
                                 "unit_price", "discount_pct")
    return lines.join(orders, "order_id").select(
        "order_item_id", "order_id", "customer_id", "ordered_at", "product_id", "quantity",
        line_revenue().cast(REVENUE).alias("line_revenue"),
    )


def order_grain(t: Tables) -> DataFrame:
    """Completed orders with lines: line count, units and exact revenue per order.

    Lines and orders share the order_id partitioning, so this runs without
    a shuffle after de-duplication.
    """
    return (
        sales_lines(t)
        .groupBy("order_id", "customer_id", "ordered_at")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("line_revenue").cast(REVENUE).alias("order_revenue"),
        )
    )


def order_totals(t: Tables) -> DataFrame:
    """Exact revenue and line count of every completed order with lines."""
    return order_grain(t).select("order_id", "customer_id", "ordered_at", "line_count", "order_revenue")


def refunds_per_line(t: Tables) -> DataFrame:
    """Number of refunds and exact refunded total per order_item_id."""
    return t.returns.groupBy("order_item_id").agg(
        F.count("*").alias("refund_rows"),
        F.sum("refunded_amount").cast(T.DecimalType(38, 2)).alias("refunded_amount"),
    )


def monthly_kpis(t: Tables) -> DataFrame:
    """Completed orders, buyers, revenue, average order value and growth per month.

    Growth compares the rounded revenue with that of the previous reported
    month (months without sales are skipped); null for the first row or a
    zero previous month. The window runs over one row per calendar month.
    """
    months = (
        order_totals(t)
        .groupBy(month_start("ordered_at").alias("month"))
        .agg(
            F.count("*").alias("completed_orders"),
            F.count_distinct("customer_id").alias("buyers"),
            F.sum("order_revenue").alias("_revenue"),
        )
        .withColumn("gross_revenue", round_money(F.col("_revenue")))
    )
    previous = F.lag("gross_revenue").over(Window.orderBy("month"))
    return months.select(
        "month",
        "completed_orders",
        "buyers",
        "gross_revenue",
        round_ratio(F.col("gross_revenue"), F.col("completed_orders"), 2).alias("avg_order_value"),
        percent(F.col("gross_revenue") - previous, previous, 1).alias("revenue_mom_pct"),
    ).orderBy("month")


def category_profitability(t: Tables) -> DataFrame:
    """Gross revenue, refunds, net revenue, profit and margin per category.

    Refunds are summed per line before they meet the line, so revenue is
    never duplicated. Cost is quantity × the product's unit_cost; a product
    row without a cost is left out of the profit sum. Every product row with
    the line's product_id counts, as a join would.
    """
    sales = sales_lines(t).join(refunds_per_line(t), "order_item_id", "left").groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_revenue").alias("revenue"),
        F.sum("refunded_amount").alias("refund"),
    )
    products = t.products.select("product_id", "category", "unit_cost")
    per_product = (
        sales.join(products, "product_id")
        .select(
            "category",
            F.col("revenue"),
            F.coalesce(F.col("refund"), F.lit(0)).alias("refund"),
            (F.col("units").cast(T.DecimalType(20, 0)) * F.col("unit_cost")).alias("cost"),
        )
    )
    net = F.col("revenue") - F.col("refund")
    by_category = per_product.groupBy("category").agg(
        F.sum("revenue").alias("_gross"),
        F.sum("refund").alias("_refunds"),
        F.sum(net).alias("_net"),
        F.sum(net - F.col("cost")).alias("_profit"),
    )
    return by_category.select(
        "category",
        round_money(F.col("_gross")).alias("gross_revenue"),
        round_money(F.col("_refunds")).alias("refunds"),
        round_money(F.col("_net")).alias("net_revenue"),
        round_money(F.col("_profit")).alias("gross_profit"),
        percent(F.col("_profit"), F.col("_net"), 1).alias("margin_pct"),
    ).orderBy(F.col("net_revenue").desc(), F.col("category"))


def top_returned_products(t: Tables, min_units: int = 30, k: int = 10) -> DataFrame:
    """Product names with the highest return rate among those selling enough units.

    Rate = 100 × refund rows / units sold in completed orders. Refunds have
    no status filter; products sharing a name are merged.
    """
    sold = completed_orders(t).select("order_id", F.lit(True).alias("sold"))
    per_product = (
        t.order_items.select("order_item_id", "order_id", "product_id", "quantity")
        .join(sold, "order_id", "left").join(refunds_per_line(t), "order_item_id", "left")
        .groupBy("product_id")
        .agg(F.sum(F.when(F.col("sold"), F.col("quantity"))).alias("units"),
             F.sum("refund_rows").alias("rows"), F.sum("refunded_amount").alias("amount"))
    )
    by_name = per_product.join(t.products.select("product_id", "product_name"), "product_id").groupBy("product_name").agg(
        F.sum("units").cast("bigint").alias("sold_units"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("returned_lines"),
        F.coalesce(F.sum("amount"), F.lit(0)).alias("refund"),
    )
    report = by_name.where(F.col("sold_units") >= min_units).select(
        "product_name", "sold_units", "returned_lines",
        percent(F.col("returned_lines"), F.col("sold_units"), 2).alias("return_rate_pct"),
        round_money(F.col("refund")).alias("refunded_amount"),
    )
    return report.orderBy(
        F.col("return_rate_pct").desc(), F.col("refunded_amount").desc(), F.col("product_name")
    ).limit(k)


def channel_conversion(t: Tables) -> DataFrame:
    """Orders created and completed, completion rate and mean payment per channel.

    Counts are over orders joined to their payments, so an order paid in two
    parts counts twice. Orders are reduced per customer before meeting the
    customer table; every customer row with the id counts, as a join would.
    """
    payments = t.payments.select("order_id", "amount")
    rows = t.orders.select("order_id", "customer_id", "status").join(payments, "order_id", "left")
    done = F.col("status") == COMPLETED
    per_customer = rows.groupBy("customer_id").agg(
        F.count("*").alias("created"),
        F.count_if(done).alias("completed"),
        F.sum(F.when(done, F.col("amount"))).alias("paid"),
        F.count(F.when(done, F.col("amount"))).alias("paid_rows"),
    )
    channels = (
        per_customer.join(t.customers.select("customer_id", "acquisition_channel"), "customer_id")
        .groupBy("acquisition_channel")
        .agg(
            F.sum("created").alias("created_orders"),
            F.sum("completed").alias("completed_orders"),
            F.sum("paid").alias("_paid"),
            F.sum("paid_rows").alias("_paid_rows"),
        )
    )
    return channels.select(
        "acquisition_channel",
        F.col("created_orders").cast("bigint").alias("created_orders"),
        F.col("completed_orders").cast("bigint").alias("completed_orders"),
        percent(F.col("completed_orders"), F.col("created_orders"), 1).alias("completion_rate_pct"),
        round_ratio(F.col("_paid"), F.col("_paid_rows"), 2).alias("avg_paid_amount"),
    ).orderBy(F.col("completion_rate_pct").desc(), F.col("acquisition_channel").asc_nulls_first())


def daily_revenue(t: Tables) -> DataFrame:
    """Completed orders, buyers, units and revenue per UTC calendar day."""
    return (
        order_grain(t)
        .groupBy(utc_date("ordered_at").alias("order_date"))
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("customer_id").alias("buyers"),
            F.sum("units").cast("bigint").alias("units"),
            round_money(F.sum("order_revenue")).alias("revenue"),
        )
        .orderBy("order_date")
    )
