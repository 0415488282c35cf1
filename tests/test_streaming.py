"""Streaming jobs give the batch answer whatever the batch boundaries and restarts."""

from __future__ import annotations

import shutil
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.plans import duckdb_sql
from basketry.schema import SCHEMAS, STORED_NAMES
from basketry.sources.tables import EXPORT_SCHEMA
from basketry.streaming import jobs as streams
from tests.compare import assert_same, duckdb_over, normalise


def _chunks(df, order, folder: Path, parts: int = 4) -> list[Path]:
    df.repartitionByRange(parts, *order).sortWithinPartitions(*order).write.parquet(str(folder))
    return sorted(folder.glob("part-*.parquet"))


def _feed(files: list[Path], source: Path, start: int, stop: int) -> None:
    source.mkdir(exist_ok=True)
    for f in files[start:stop]:
        shutil.copy(f, source / f.name)


def test_payments_dedupe_and_daily_totals_survive_restart(spark, odd_dir, small_dir, scratch_dir):
    location = odd_dir or small_dir
    payments = spark.read.schema(SCHEMAS["payments"]).parquet(f"{location}/shop_payments.parquet")
    root = scratch_dir / "stream-payments"
    files = _chunks(payments, ["paid_at", "payment_id"], root / "staged")
    source = root / "source"
    for stop in (2, len(files)):
        _feed(files, source, 0, stop)
        streams.start_dedupe_payments(spark, str(source), str(root / "out"), str(root / "ck1"),
                                      max_files=1).awaitTermination()
        streams.start_daily_payments(spark, str(source), str(root / "totals"), str(root / "ck2"),
                                     max_files=1).awaitTermination()
    emitted = spark.read.schema(SCHEMAS["payments"]).parquet(str(root / "out"))
    assert emitted.count() == emitted.select("payment_id").distinct().count()
    assert normalise(tuple(r) for r in emitted.collect()) == normalise(tuple(r) for r in payments.distinct().collect())
    want = (payments.distinct().where(F.col("paid_at").isNotNull())
            .groupBy(F.col("paid_at").cast("date").alias("d"), "payment_method")
            .agg(F.count("*"), F.sum("amount").cast("decimal(38,2)")))
    got = streams.read_daily_payments(spark, str(root / "totals"))
    assert normalise(tuple(r) for r in got.collect()) == normalise(tuple(r) for r in want.collect())


def test_replayed_batch_changes_nothing(spark, small_dir, scratch_dir):
    root = scratch_dir / "stream-replay"
    start = lambda checkpoint="ck": streams.start_daily_payments(spark, f"{small_dir}/shop_payments.parquet*", str(root / "out"), str(root / checkpoint)).awaitTermination()
    start()
    totals = normalise(tuple(r) for r in streams.read_daily_payments(spark, str(root / "out")).collect())
    # A stop after the result was committed, but before Spark recorded the batch.
    for name in ("0", ".0.crc"):
        (root / "ck" / "commits" / name).unlink(missing_ok=True)
    start()
    assert normalise(tuple(r) for r in streams.read_daily_payments(spark, str(root / "out")).collect()) == totals
    with pytest.raises(ValueError, match="another checkpoint"):
        start("other")


def test_identical_order_records_keep_the_lowest_id_in_any_order(spark, scratch_dir):
    import datetime as dt

    root = scratch_dir / "stream-copies"
    # made-up records for the test; the copy with the higher id arrives first
    for number in (900, 10):
        row = (number, 1, dt.datetime(2024, 1, 2, 2), "orders.csv", "O1,C1,2024-01-01T10:00:00Z,completed,2,")
        spark.createDataFrame([row], EXPORT_SCHEMA).coalesce(1).write.mode("append").parquet(str(root / "source"))
    streams.start_order_state_upsert(spark, str(root / "source"), str(root / "out"), str(root / "ck"), max_files=1).awaitTermination()
    assert [r["source_record_id"] for r in streams.read_order_state(spark, str(root / "out")).collect()] == [10]


def test_hourly_orders_equal_batch_hours_behind_the_watermark(spark, small_dir, scratch_dir):
    from basketry import jobs

    root = scratch_dir / "stream-hourly"
    totals = jobs.sales.order_totals(jobs._tables(spark, small_dir))
    streams.start_hourly_orders(spark, f"{small_dir}/shop_orders.parquet*", totals, str(root / "out"),
                                str(root / "ck"), lateness="30 days").awaitTermination()
    got = {(r[0], r[2], r[3]) for r in spark.read.schema(streams.HOURLY_SCHEMA).parquet(str(root / "out")).collect()}
    orders = jobs._tables(spark, small_dir).orders.where(F.col("status") == "completed")
    horizon = orders.agg(F.max("ordered_at")).collect()[0][0] - __import__("datetime").timedelta(days=30)
    want = (orders.join(totals.select("order_id", "order_revenue"), "order_id", "left")
            .groupBy(F.window("ordered_at", "1 hour").alias("w"))
            .agg(F.count("*").alias("n"), F.round(F.sum(F.coalesce("order_revenue", F.lit(0))), 2).cast("decimal(38,2)").alias("rev"))
            .where(F.col("w.end") <= F.lit(horizon)).select("w.start", "n", "rev"))
    assert {tuple(r) for r in want.collect()} == got


def test_lapse_alerts_once_per_lapse(spark, scratch_dir):
    import datetime as dt

    day = lambda d: dt.datetime(2024, 1, 1) + dt.timedelta(days=d)
    # made-up orders for the test: A lapses after day 0 and after day 200;
    # B never lapses until its last order; C keeps the watermark moving.
    rows = [("OA1", "A", day(0)), ("OA2", "A", day(200)), ("OB1", "B", day(0)), ("OB2", "B", day(60)),
            ("OB3", "B", day(120)), ("OC1", "C", day(400))]
    source = scratch_dir / "stream-lapse-source"
    for i, chunk in enumerate((rows[:3], rows[3:5], rows[5:])):
        spark.createDataFrame([(o, c, t, "completed", 1, None) for o, c, t in chunk], SCHEMAS["orders"]) \
            .coalesce(1).write.mode("append").parquet(str(source))
    root = scratch_dir / "stream-lapse"
    streams.start_lapse_alerts(spark, str(source), str(root / "out"), str(root / "ck"), days=90,
                               lateness="0 seconds", max_files=1).awaitTermination()
    got = sorted((r["customer_id"], r["last_order_at"]) for r in
                 spark.read.schema(streams.ALERT_SCHEMA).parquet(str(root / "out")).collect())
    assert got == [("A", day(0)), ("A", day(200)), ("B", day(120))]


@pytest.mark.parametrize("ahead", ["orders", "payments"])
def test_unpaid_orders_equal_the_batch_answer_whichever_stream_is_ahead(spark, small_dir, scratch_dir, ahead):
    root = scratch_dir / f"stream-unpaid-{ahead}"
    tables = {"orders": "ordered_at", "order_items": "order_item_id", "payments": "paid_at"}
    files = {t: _chunks(spark.read.schema(SCHEMAS[t]).parquet(f"{small_dir}/{STORED_NAMES[t]}.parquet"), [key], root / f"staged-{t}", 3) for t, key in tables.items()}

    def run():
        streams.start_unpaid_orders(spark, *(str(root / t) for t in tables), str(root / "out"), str(root / "ck"), max_files=2).awaitTermination()

    for table in tables:
        _feed(files[table], root / table, 0, 3 if table == ahead else 1)
    run()
    before = {r["order_id"] for r in streams.read_unpaid_orders(spark, str(root / "out")).collect()}
    for table in tables:
        _feed(files[table], root / table, 0, 3)
    run()  # goes on from the checkpoint
    got = streams.read_unpaid_orders(spark, str(root / "out"))
    assert_same(got, duckdb_over(small_dir), duckdb_sql("stream_unpaid_orders"), ahead)
    if ahead == "orders":
        assert before - {r["order_id"] for r in got.collect()}  # payments that came later withdrew reports


def test_unpaid_orders_by_hand(spark, scratch_dir):
    import datetime as dt

    root, noon = scratch_dir / "stream-unpaid-by-hand", dt.datetime(2024, 1, 1, 12)
    # made-up orders for the test: A is paid after exactly an hour, B a minute later, C before the order, D at an unknown time,
    # E never; F has no line, G is cancelled.
    orders = [(o, "C1", noon, "cancelled" if o == "G" else "completed", 1, None) for o in "ABCDEFG"]
    minutes = {"A": 60, "B": 61, "C": -5}
    payments = [(f"P{o}", o, None if o == "D" else noon + dt.timedelta(minutes=minutes[o]), "card", 1) for o in "ABCD"]
    lines = [(f"I{o}", o, "P1", 1, 1, 0) for o in "ABCDEG"] * 2
    for table, rows in {"orders": orders, "order_items": lines, "payments": payments}.items():
        typed = [tuple(Decimal(v) if isinstance(f.dataType, T.DecimalType) else v for v, f in zip(row, SCHEMAS[table].fields, strict=True)) for row in rows]
        spark.createDataFrame(typed, SCHEMAS[table]).coalesce(1).write.parquet(str(root / table))
    streams.start_unpaid_orders(spark, *(str(root / t) for t in ("orders", "order_items", "payments")), str(root / "out"), str(root / "ck")).awaitTermination()
    rows = streams.read_unpaid_orders(spark, str(root / "out")).orderBy("order_id").collect()
    assert [(r["order_id"], r["due_at"]) for r in rows] == [("B", noon + dt.timedelta(hours=1)), ("E", noon + dt.timedelta(hours=1))]


def test_lapse_alerts_of_a_busy_account_in_one_batch(spark, scratch_dir):
    import datetime as dt

    # made-up orders for the test: many a day, then none for 100 days
    start, root = dt.datetime(2024, 1, 1), scratch_dir / "stream-lapse-busy"
    times = [start + dt.timedelta(days=d, minutes=m) for d in (*range(10), *range(110, 115)) for m in range(0, 1440, 60)]
    spark.createDataFrame([(f"O{i}", "guest", t, "completed", 1, None) for i, t in enumerate(times)], SCHEMAS["orders"]).write.parquet(str(root / "source"))
    streams.start_lapse_alerts(spark, str(root / "source"), str(root / "out"), str(root / "ck"), days=90).awaitTermination()
    assert [r["last_order_at"] for r in spark.read.schema(streams.ALERT_SCHEMA).parquet(str(root / "out")).collect()] == [times[239]]


def test_a_late_order_prevents_a_lapse_alert(spark, scratch_dir):
    import datetime as dt

    # made-up orders for the test: the one of day 50 arrives after that of day 95
    day = lambda d: dt.datetime(2024, 1, 1) + dt.timedelta(days=d)
    source, root = scratch_dir / "stream-lapse-late-source", scratch_dir / "stream-lapse-late"
    for order, customer, at in (("O1", "A", 0), ("O2", "A", 95), ("O3", "A", 50), ("O4", "C", 400)):
        spark.createDataFrame([(order, customer, day(at), "completed", 1, None)], SCHEMAS["orders"]).coalesce(1).write.mode("append").parquet(str(source))
    streams.start_lapse_alerts(spark, str(source), str(root / "out"), str(root / "ck"), days=90, lateness="60 days", max_files=1).awaitTermination()
    got = [tuple(r) for r in spark.read.schema(streams.ALERT_SCHEMA).parquet(str(root / "out")).collect()]
    assert got == [("A", day(95), day(185))]
