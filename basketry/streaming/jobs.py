"""Streaming jobs: payments de-duplication and daily totals, order state, unpaid orders, hourly orders, lapses.

Each `start_*` function starts a streaming query from a file source and
returns it (by default with an availableNow trigger, which processes what
is there and stops). Restarting a query from its checkpoint resumes after
the last committed micro-batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketry.functions.calendar import utc_date
from basketry.schema import COMPLETED, SCHEMAS
from basketry.sources import exports
from basketry.sources.tables import EXPORT_SCHEMA
from basketry.streaming.tables import BatchResults

DAILY_SCHEMA = T.StructType([
    T.StructField("paid_date", T.DateType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("payments", T.LongType()),
    T.StructField("amount", T.DecimalType(38, 2)),
])


def read_stream(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_dedupe_payments(spark: SparkSession, source: str, sink: str, checkpoint: str,
                          max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Pass each payment on once: the first arrival of every payment_id is appended to `sink`.

    The set of seen ids is streaming state in the checkpoint, and the file
    sink commits each batch once, so restarts emit nothing twice.
    """
    payments = read_stream(spark, source, SCHEMAS["payments"], max_files)
    writer = (payments.dropDuplicates(["payment_id"]).writeStream.format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, available_now).start()


def start_daily_payments(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                         max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Running totals per UTC day and method of first-arrival payments.

    Each micro-batch stores its own per-day totals once; the running totals
    are their sum (`read_daily_payments`).
    """
    results = BatchResults(spark, table_root, DAILY_SCHEMA)
    results.claim(checkpoint)

    def store(batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy(utc_date("paid_at").alias("paid_date"), "payment_method").agg(
            F.count("*").cast("bigint").alias("payments"),
            F.sum("amount").cast(T.DecimalType(38, 2)).alias("amount"))
        results.write(delta, batch_id)

    payments = read_stream(spark, source, SCHEMAS["payments"], max_files).where(F.col("paid_at").isNotNull())
    writer = (payments.dropDuplicates(["payment_id"]).writeStream.foreachBatch(store)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def read_daily_payments(spark: SparkSession, table_root: str) -> DataFrame:
    return (
        BatchResults(spark, table_root, DAILY_SCHEMA).read()
        .groupBy("paid_date", "payment_method")
        .agg(F.sum("payments").cast("bigint").alias("payments"),
             F.sum("amount").cast(T.DecimalType(38, 2)).alias("amount"))
    )


ORDER_FIELDS = [f.name for f in SCHEMAS["orders"].fields]
ORDER_STATE_SCHEMA = T.StructType(
    list(SCHEMAS["orders"].fields)
    + [T.StructField("export_day", T.IntegerType()), T.StructField("source_record_id", T.LongType()), T.StructField("record_hash", T.StringType())]
)


def _newest_order_rows(rows: DataFrame) -> DataFrame:
    """Per order_id the row with the greatest (export_day, source_record_id)."""
    rank = F.struct("export_day", "source_record_id")
    best = rows.groupBy("order_id").agg(
        F.max_by(F.struct(*[c for c in ORDER_FIELDS if c != "order_id"], "export_day", "source_record_id"), rank)
        .alias("v"))
    return best.select("order_id", "v.*")


def _first_copies(rows: DataFrame) -> DataFrame:
    """Of identical records the one with the lowest record id."""
    return rows.groupBy("record_hash").agg(F.min_by(F.struct(*[c for c in rows.columns if c != "record_hash"]), "source_record_id").alias("v")).select("v.*", "record_hash")


def start_order_state_upsert(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                             max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the latest state of each order from exported order records.

    Each micro-batch stores its distinct records. Identical records count once,
    with their lowest record id, in whatever order they arrive; the table's
    state is then the newest record per order (`read_order_state`). The stream
    itself keeps no state, so replays and late records are safe.
    """
    results = BatchResults(spark, table_root, ORDER_STATE_SCHEMA)
    results.claim(checkpoint)

    def store(batch: DataFrame, batch_id: int) -> None:
        parsed = exports.parse_records(batch.withColumn("record_hash", F.sha2("record", 256)), "orders", ["record_id", "export_day", "record_hash"])
        clean = parsed.where((F.size("parse_errors") == 0) & F.col("order_id").isNotNull()).select(
            *ORDER_FIELDS, "export_day", F.col("record_id").alias("source_record_id"), "record_hash")
        results.write(_first_copies(clean).select(*ORDER_STATE_SCHEMA.fieldNames()), batch_id)

    records = read_stream(spark, source, EXPORT_SCHEMA, max_files).where(F.col("file_name") == "orders.csv")
    writer = (records.writeStream.foreachBatch(store)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def read_order_state(spark: SparkSession, table_root: str) -> DataFrame:
    stored = BatchResults(spark, table_root, ORDER_STATE_SCHEMA).read()
    return _newest_order_rows(_first_copies(stored)).select(*ORDER_FIELDS, F.col("source_record_id").cast("bigint"))


UNPAID_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("ordered_at", T.TimestampType()),
    T.StructField("due_at", T.TimestampType()),
])
UNPAID_VERSION_SCHEMA = T.StructType([*UNPAID_SCHEMA.fields, T.StructField("unpaid", T.BooleanType()), T.StructField("version", T.LongType())])
#: Stands for a payment whose time is unknown, which counts as in time.
LONG_AGO = dt.datetime(1, 1, 2, tzinfo=dt.timezone.utc)


def start_unpaid_orders(spark: SparkSession, orders_source: str, lines_source: str, payments_source: str, table_root: str, checkpoint: str,
                        max_minutes: int = 60, max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Report completed orders with lines that got no payment within `max_minutes`, and withdraw reports that a payment refutes.

    The three streams become one of facts about orders. Per order the state
    holds the smallest summary of them: the order itself, whether it has a
    line, and its earliest payment. Facts only add up, so repeated rows change
    nothing and no stream has to wait for another. Nothing is ever too late,
    so the state keeps every order; large shops need RocksDB for it. Each
    micro-batch stores the new standing of the orders it touched
    (`read_unpaid_orders` gives the reports that stand).
    """
    results = BatchResults(spark, table_root, UNPAID_VERSION_SCHEMA)
    results.claim(checkpoint)
    read = lambda source, table: read_stream(spark, source, SCHEMAS[table], max_files)
    orders = read(orders_source, "orders").where(F.col("status") == COMPLETED).select("order_id", "customer_id", "ordered_at")
    lines = read(lines_source, "order_items").select("order_id", F.lit(True).alias("has_line"))
    payments = read(payments_source, "payments").select("order_id", F.coalesce("paid_at", F.lit(LONG_AGO)).alias("first_paid_at"))
    facts = orders.unionByName(lines, allowMissingColumns=True).unionByName(payments, allowMissingColumns=True)
    summary = facts.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max("customer_id").alias("customer_id"), F.max("ordered_at").alias("ordered_at"),
        F.max("has_line").alias("has_line"), F.min("first_paid_at").alias("first_paid_at"))

    def store(batch: DataFrame, batch_id: int) -> None:
        due = F.col("ordered_at") + F.make_interval(mins=F.lit(max_minutes))
        known = batch.where(F.col("ordered_at").isNotNull() & F.col("has_line")).withColumn("due_at", due)
        unpaid = F.col("first_paid_at").isNull() | (F.col("first_paid_at") > F.col("due_at"))
        results.write(known.select("order_id", "customer_id", "ordered_at", "due_at", unpaid.alias("unpaid"), F.lit(batch_id).cast("long").alias("version")), batch_id)

    writer = summary.writeStream.foreachBatch(store).outputMode("update").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_unpaid_orders(spark: SparkSession, table_root: str) -> DataFrame:
    """The reports that stand: orders whose newest stored standing is unpaid."""
    stored = BatchResults(spark, table_root, UNPAID_VERSION_SCHEMA).read()
    newest = stored.groupBy("order_id").agg(F.max_by(F.struct("customer_id", "ordered_at", "due_at", "unpaid"), "version").alias("v"))
    return newest.where("v.unpaid").select("order_id", "v.customer_id", "v.ordered_at", "v.due_at")


HOURLY_SCHEMA = "window_start timestamp, window_end timestamp, orders bigint, revenue decimal(38,2)"


def start_hourly_orders(spark: SparkSession, orders_source: str, order_totals: DataFrame, sink: str,
                        checkpoint: str, lateness: str = "10 days", max_files: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Final hourly completed orders and revenue, emitted once the watermark passes the hour.

    Order revenue comes from a static per-order total (stream-static join);
    orders later than `lateness` behind the newest order time are dropped.
    """
    orders = (read_stream(spark, orders_source, SCHEMAS["orders"], max_files)
              .where(F.col("status") == COMPLETED).withWatermark("ordered_at", lateness)
              .dropDuplicates(["order_id", "ordered_at"]))
    joined = orders.join(order_totals.select("order_id", "order_revenue"), "order_id", "left")
    hourly = joined.groupBy(F.window("ordered_at", "1 hour")).agg(
        F.count("*").alias("orders"),
        F.sum(F.coalesce("order_revenue", F.lit(0))).alias("_rev"),
    ).select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
             "orders", F.round("_rev", 2).cast(T.DecimalType(38, 2)).alias("revenue"))
    writer = (hourly.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, available_now).start()


ALERT_SCHEMA = "customer_id string, last_order_at timestamp, lapsed_at timestamp"


def start_lapse_alerts(spark: SparkSession, orders_source: str, sink: str, checkpoint: str,
                       days: int = 90, lateness: str = "10 days", max_files: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Alert once per lapse: a customer passing `days` without a new completed order.

    A customer's orders less than `days` apart form one session. It ends
    `days` after its last order, and the alert is given once the watermark
    passes that end, so no order that is merely late can refute it. The state
    holds one row per open session.
    """
    gap = dt.timedelta(days=days)
    # A session takes in an order at its very end, which is one after `days` already; so it ends a microsecond earlier.
    session_gap = f"{(gap - dt.timedelta(microseconds=1)) // dt.timedelta(microseconds=1)} microseconds"
    # Else all orders of a shared account would meet in one task before they are merged.
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    orders = (read_stream(spark, orders_source, SCHEMAS["orders"], max_files)
              .where((F.col("status") == COMPLETED) & F.col("customer_id").isNotNull()).select("customer_id", "ordered_at")
              .withWatermark("ordered_at", lateness))
    alerts = orders.groupBy("customer_id", F.session_window("ordered_at", session_gap)).agg(F.max("ordered_at").alias("last_order_at")).select(
        "customer_id", "last_order_at", (F.col("last_order_at") + F.lit(gap)).alias("lapsed_at"))
    writer = (alerts.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, available_now).start()
