"""Estimates stay within their stated error; samples, layouts and reloads behave."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from basketry import jobs
from basketry.schema import FOREIGN_KEYS, TABLE_ORDER, Tables
from basketry.sources import layout
from basketry.sources.jdbc import write_jdbc
from basketry.sources.tables import scan_tables
from tests.compare import duckdb_over

ORDER_VALUES = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM shop_order_lines)
SELECT date_trunc('month', o.ordered_at AT TIME ZONE 'UTC')::DATE AS month, o.order_id,
       SUM(l.quantity * l.unit_price * (1 - l.discount_pct))::DOUBLE AS v
FROM o JOIN l USING (order_id) WHERE o.status = 'completed' GROUP BY 1, 2
"""


def test_distinct_buyers_within_five_percent(spark, small_dir, odd_dir):
    for location in [small_dir] + ([odd_dir] if odd_dir else []):
        exact = dict(duckdb_over(location).execute(
            "SELECT date_trunc('month', ordered_at AT TIME ZONE 'UTC')::DATE, COUNT(DISTINCT customer_id) "
            "FROM shop_orders WHERE status = 'completed' GROUP BY 1").fetchall())
        got = {r["month"]: r["est_buyers"] for r in jobs.approx_monthly_buyers(spark, location).collect()}
        assert set(got) == set(exact)
        assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_order_value_percentiles_within_five_percent(spark, small_dir):
    by_month: dict = {}
    for month, _, v in duckdb_over(small_dir).execute(ORDER_VALUES).fetchall():
        by_month.setdefault(month, []).append(v)
    got = {r["month"]: r for r in jobs.approx_order_value_quantiles(spark, small_dir).collect()}
    assert set(got) == set(by_month)
    for month, values in by_month.items():
        values.sort()
        assert got[month]["orders"] == len(values)
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = values[math.ceil(p * len(values)) - 1]
            assert abs(got[month][col] - exact) <= 0.05 * abs(exact), (month, col)


def test_top_products_are_exactly_the_heavy_ones(spark, odd_dir, small_dir):
    location = odd_dir or small_dir
    units = dict(duckdb_over(location).execute(
        "WITH o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM shop_order_lines) "
        "SELECT l.product_id, SUM(l.quantity) FROM l JOIN o USING (order_id) "
        "WHERE o.status = 'completed' GROUP BY 1").fetchall())
    total = sum(units.values())
    got = {r["product_id"]: r["est_units"] for r in jobs.approx_top_products(spark, location).collect()}
    assert {p for p, u in units.items() if u >= 0.01 * total} <= set(got)
    assert all(units[p] >= 0.008 * total and abs(v - units[p]) <= 0.02 * units[p] for p, v in got.items())


def test_sample_is_reproducible_and_sized_by_month(spark, small_dir):
    first = jobs.sample_orders_by_month(spark, small_dir, fraction=0.2, seed=7)
    again = jobs.sample_orders_by_month(spark, small_dir, fraction=0.2, seed=7)
    assert sorted(first.collect()) == sorted(again.collect())
    population = {r[0]: r[1] for r in duckdb_over(small_dir).execute(
        "SELECT month, COUNT(*) FROM (" + ORDER_VALUES + ") GROUP BY 1").fetchall()}
    sizes = {r["month"]: r["count"] for r in first.groupBy("month").count().collect()}
    for month, n in population.items():
        mean, sd = 0.2 * n, math.sqrt(n * 0.2 * 0.8)
        assert abs(sizes.get(month, 0) - mean) <= 4 * sd + 1e-9, month
    other = jobs.sample_orders_by_month(spark, small_dir, fraction=0.2, seed=8)
    assert sorted(other.collect()) != sorted(first.collect())


def test_jdbc_reload_stages_all_rows_and_swaps_in_one_transaction(spark, small_dir):
    calls = []
    # made-up connection URL for the test; nothing is contacted
    url = "jdbc:postgresql://example.invalid/shop"
    write = lambda df, table, to, properties: calls.append(("write", table, to, properties["batchsize"]))
    execute = lambda session, to, properties, statements: calls.append(("execute", to, *statements))
    statements = write_jdbc(scan_tables(spark, small_dir), url, {"user": "shop"}, 500, write, execute)
    assert calls[:6] == [("write", f"{table}_staging", url, "500") for table in TABLE_ORDER]
    assert calls[6:] == [("execute", url, *statements)]
    # No table is emptied without those that refer to it, and parents are filled before children.
    assert [s for s in statements if "TRUNCATE" in s] == ["TRUNCATE TABLE " + ", ".join(reversed(TABLE_ORDER))]
    filled = [s.split()[2] for s in statements if s.startswith("INSERT")]
    assert filled == list(TABLE_ORDER) and all(filled.index(parent) < filled.index(child) for child, _, parent in FOREIGN_KEYS)

    def refuse(*_):
        raise OSError("disk full")

    with pytest.raises(OSError):
        write_jdbc(scan_tables(spark, small_dir), url, writer=refuse, execute=execute)
    assert len(calls) == 7  # a failed write never reaches the swap


def test_clustered_layouts_keep_every_row(spark, small_dir, scratch_dir):
    counts = {r["layout"]: r["rows"] for r in jobs.clustered_layout_write(
        spark, small_dir, str(scratch_dir / "layouts"), "basketry_test_layouts", 4).collect()}
    t = jobs._tables(spark, small_dir)
    assert counts["orders_by_customer"] == t.orders.count()
    assert counts["completed_orders_by_time"] == t.orders.where(F.col("status") == "completed").count()
    assert counts["lines_by_order"] == t.order_items.count()
    assert counts["returns_by_line"] == t.returns.count()
    detail = {r[0]: r[1] for r in spark.sql("DESCRIBE TABLE EXTENDED basketry_test_layouts.lines_by_order").collect()}
    assert detail.get("Bucket Columns") == "[`order_id`]"


def test_layout_files_stay_few_and_split_the_busiest_customer(spark, small_dir, scratch_dir):
    root = scratch_dir / "few-files"
    t = jobs._tables(spark, small_dir)
    layout.write_report_layouts(spark, Tables(**{name: df.repartition(7) for name, df in t.items()}), str(root), "basketry_few_files", 4)
    for name in ("orders_by_customer", "lines_by_order", "returns_by_line"):
        assert len(list((root / name).glob("part-*"))) <= 4
    stored = spark.read.parquet(str(root / "orders_by_customer")).select("customer_id", "ordered_at", F.input_file_name().alias("file"))
    busiest = stored.groupBy("customer_id").agg(F.count("*").alias("n"), F.count_distinct("file").alias("files")).orderBy(F.desc("n")).first()
    spans = sorted(tuple(r)[1:] for r in stored.groupBy("file").agg(F.min(F.struct("customer_id", "ordered_at")), F.max(F.struct("customer_id", "ordered_at"))).collect())
    assert busiest["n"] < t.orders.count() / 4 or busiest["files"] > 1
    assert all(earlier[1] <= later[0] for earlier, later in zip(spans, spans[1:]))  # each file holds one range
