"""How returns, cohort value, payment times and customer segments develop over time.

Inputs are de-duplicated `Tables`. Ranks over many rows come from the
distributed global rank, so no month or quarter is sorted in one task.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.calendar import days_between, month_offset, month_start, utc_date
from basketry.functions.money import line_revenue, percent, round_money, round_ratio
from basketry.operators.ranking import global_rank, ntile_of_rank
from basketry.plans.customers import rfm_label
from basketry.plans.loading import initial_orders, line_changes, merge_changes, order_changes
from basketry.plans.sales import completed_orders, order_grain, refunds_per_line, sales_lines
from basketry.schema import Tables


def category_return_rate_by_month(t: Tables) -> DataFrame:
    """Units sold, refund rows and their ratio per month and product category.

    Sales count in the month of the order and refunds in their own, so a
    month's refunds may belong to earlier sales. Both sides are reduced per
    product and month before they meet the catalogue.
    """
    sold = sales_lines(t).groupBy("product_id", month_start("ordered_at").alias("month")).agg(
        F.sum("quantity").alias("sold"), F.lit(0).cast("long").alias("returned"))
    refunds = t.returns.groupBy("order_item_id", month_start("returned_at").alias("month")).agg(F.count("*").alias("rows"))
    returned = (
        refunds.join(t.order_items.select("order_item_id", "product_id"), "order_item_id")
        .groupBy("product_id", "month").agg(F.lit(0).cast("long").alias("sold"), F.sum("rows").alias("returned"))
    )
    return (
        sold.unionByName(returned).groupBy("product_id", "month").agg(F.sum("sold").alias("sold"), F.sum("returned").alias("returned"))
        .join(t.products.select("product_id", "category"), "product_id")
        .groupBy("month", "category").agg(F.sum("sold").alias("sold_units"), F.sum("returned").alias("returned_lines"))
        .withColumn("return_rate_pct", percent(F.col("returned_lines"), F.col("sold_units"), 2))
        .orderBy("month", "category")
    )


def cohort_lifetime_value(t: Tables) -> DataFrame:
    """Net revenue of each first-purchase cohort per month since then, running total and value per customer.

    Refunds count in the month of the order they belong to. Windows run over
    one row per customer and month, then over one per cohort and month.
    """
    net = (
        sales_lines(t).join(refunds_per_line(t), "order_item_id", "left").groupBy("order_id")
        .agg(F.sum(F.col("line_revenue") - F.coalesce("refunded_amount", F.lit(0))).alias("net"))
    )
    months = (
        completed_orders(t).select("order_id", "customer_id", month_start("ordered_at").alias("month"))
        .join(net, "order_id", "left")
        .groupBy("customer_id", "month").agg(F.sum(F.coalesce("net", F.lit(0))).alias("net"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    )
    cells = months.groupBy("cohort_month", month_offset(F.col("month"), F.col("cohort_month")).alias("month_number")).agg(
        F.sum("net").alias("net"), F.count("*").alias("active"))
    so_far = Window.partitionBy("cohort_month").orderBy("month_number")
    total, customers = F.sum("net").over(so_far), F.first("active").over(so_far)
    return cells.select(
        "cohort_month", "month_number", customers.alias("cohort_customers"),
        round_money(F.col("net")).alias("net_revenue"),
        round_money(total).alias("cumulative_net_revenue"),
        round_ratio(total, customers, 2).alias("value_per_customer"),
    ).orderBy("cohort_month", "month_number")


def payment_settlement_lag(t: Tables) -> DataFrame:
    """Minutes from completed orders to their payments per month and method, and orders left unpaid.

    Percentiles are exact, by nearest rank: payments are ranked over all
    groups at once, and each group looks up the two ranks it needs. A month's
    unpaid orders stand in a row without a method.
    """
    orders = completed_orders(t).select("order_id", month_start("ordered_at").alias("month"), "ordered_at")
    paid = t.payments.where(F.col("paid_at").isNotNull()).join(orders, "order_id").select(
        "month", "payment_method", (F.unix_micros("paid_at") - F.unix_micros("ordered_at")).alias("lag"))
    ranked, _ = global_rank(paid, [F.col("month"), F.col("payment_method"), F.col("lag")], "place")
    groups = ranked.groupBy("month", "payment_method").agg(
        F.count("*").alias("payments"), F.min("place").alias("start"), F.avg("lag").alias("mean"), F.max("lag").alias("most"))

    def at_share(tenths: int, name: str) -> tuple[DataFrame, F.Column]:
        rank = F.col("start") + F.floor((F.col("payments") * tenths + 9) / 10) - 1
        lags = ranked.select(F.col("place").alias(f"{name}_place"), F.col("lag").alias(name))
        return lags, F.col(f"{name}_place") == rank

    def minutes(name: str) -> F.Column:
        return F.col(name).cast("double") / F.lit(60_000_000.0)

    lags = groups.join(*at_share(5, "median")).join(*at_share(9, "p90")).select(
        "month", "payment_method", "payments", minutes("mean").alias("mean_minutes"), minutes("median").alias("median_minutes"),
        minutes("p90").alias("p90_minutes"), minutes("most").alias("max_minutes"), F.lit(0).cast("long").alias("unpaid_orders"))
    owed = t.order_items.groupBy("order_id").agg(F.sum(round_money(line_revenue())).alias("owed")).where("owed > 0")
    unpaid = (
        orders.join(owed, "order_id", "left_semi").join(t.payments.select("order_id"), "order_id", "left_anti")
        .groupBy("month").agg(F.count("*").alias("unpaid_orders"), F.lit(0).cast("long").alias("payments"))
    )
    return lags.unionByName(unpaid, allowMissingColumns=True).orderBy("month", "payment_method")


def customer_segment_migration(t: Tables) -> DataFrame:
    """Customers who moved from one recency-frequency segment to another between quarter-ends.

    A buyer's standing holds from a quarter with orders until the next one,
    so it is computed once per such quarter and repeated for the dates
    between. All dates are ranked in one pass per score.
    """
    day = utc_date("ordered_at")
    quarter_end = F.last_day(F.add_months(F.trunc(day, "quarter"), 2))
    orders = completed_orders(t).join(t.order_items.select("order_id"), "order_id", "left_semi")
    active = orders.groupBy("customer_id", quarter_end.alias("since")).agg(F.count("*").alias("orders"), F.max(day).alias("last"))
    dates = sorted(row[0] for row in active.select("since").distinct().collect())
    customer = Window.partitionBy("customer_id")
    standing = active.select(
        "customer_id", "since", "last", F.sum("orders").over(customer.orderBy("since")).alias("frequency"),
        F.lead("since").over(customer.orderBy("since")).alias("until"))
    reported = F.filter(
        F.array(*[F.lit(date) for date in dates]).cast("array<date>"),
        lambda date: (date >= F.col("since")) & (F.col("until").isNull() | (date < F.col("until"))))
    scored = standing.withColumn("to_date", F.explode(reported)).select(
        "customer_id", "to_date", "frequency", days_between(F.col("to_date"), F.col("last")).alias("recency"))
    sizes = scored.groupBy("to_date").agg(F.count("*").alias("buyers"))
    sizes = sizes.withColumn("before", F.sum("buyers").over(Window.orderBy("to_date")) - F.col("buyers"))
    for metric in ("recency", "frequency"):
        ranked, _ = global_rank(scored, [F.col("to_date"), F.col(metric), F.col("customer_id")], "place")
        tile = ntile_of_rank(F.col("place") - F.col("before"), F.col("buyers"), 5)
        scored = ranked.join(sizes, "to_date").withColumn(f"{metric}_tile", tile).drop("place", "before", "buyers")
    history = customer.orderBy("to_date")
    moves = scored.withColumn("to_segment", rfm_label(6 - F.col("recency_tile"), F.col("frequency_tile"))).withColumn(
        "from_segment", F.lag("to_segment").over(history))
    previous = F.array_max(F.filter(F.array(*[F.lit(date) for date in dates]).cast("array<date>"), lambda date: date < F.col("to_date")))
    return (
        moves.groupBy("to_date", "from_segment", "to_segment").agg(F.count("*").alias("customers"))
        .withColumn("from_date", previous).where("from_date is not null")
        .select("from_date", "to_date", "from_segment", "to_segment", "customers")
        .orderBy("from_date", "from_segment", "to_segment")
    )


def monthly_revenue_restatement(t: Tables, export: DataFrame) -> DataFrame:
    """Completed orders and revenue per month before and after the exported order and line records apply."""
    restated = replace(
        t, orders=merge_changes(initial_orders(t.orders), order_changes(export), "orders"),
        order_items=merge_changes(t.order_items.withColumn("last_export_day", F.lit(None).cast("int")), line_changes(export), "order_items"))

    def months(tables: Tables, side: str) -> DataFrame:
        return order_grain(tables).where(F.col("ordered_at").isNotNull()).groupBy(month_start("ordered_at").alias("month")).agg(
            F.count("*").alias(f"orders_{side}"), F.sum("order_revenue").alias(side))

    def or_zero(name: str) -> F.Column:
        return F.coalesce(name, F.lit(0))

    return months(t, "before").join(months(restated, "after"), "month", "full").select(
        "month", or_zero("orders_before").cast("long").alias("orders_before"), or_zero("orders_after").cast("long").alias("orders_after"),
        round_money(or_zero("before")).alias("revenue_before"), round_money(or_zero("after")).alias("revenue_after"),
        round_money(or_zero("after") - or_zero("before")).alias("revenue_change"),
    ).orderBy("month")
