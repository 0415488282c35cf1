"""Clustered storage layouts that let the reports read less.

* orders in ranges of (customer_id, ordered_at), one file each: reads of some
  customers skip the other files, and a customer with many orders, such as
  the guest account, is split by time;
* orders partitioned by status and sorted by ordered_at within files:
  completed-order scans skip other statuses and prune by time from Parquet
  row-group statistics;
* order lines bucketed by order_id and refunds bucketed by order_item_id:
  the order and refund joins read co-located buckets.

Bucketed layouts are catalog tables (bucketing lives in the catalog);
their files go to the given location. Every bucket is one file, however many
tasks held its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.schema import Tables


def write_clustered(df: DataFrame, table: str, path: str, buckets: int, by: str, sort: list[str]) -> None:
    """Write `df` as a catalog table bucketed by `by`, sorted by `sort`, with files under `path`."""
    (df.repartition(buckets, by).write.mode("errorifexists").format("parquet").option("path", path)
     .bucketBy(buckets, by).sortBy(*sort).saveAsTable(table))


def write_ranges(df: DataFrame, path: str, files: int, by: list[str]) -> None:
    """Write `df` as at most so many files, each with one range of the columns `by`, in order."""
    df.repartitionByRange(files, *by).sortWithinPartitions(*by).write.mode("errorifexists").parquet(path)


def write_partitioned_by_time(df: DataFrame, path: str, partition: str, time_col: str) -> None:
    """Partition by `partition`; rows sorted by time within each file for min/max pruning."""
    (df.repartitionByRange(partition, time_col).sortWithinPartitions(partition, time_col)
     .write.mode("errorifexists").partitionBy(partition).parquet(path))


def write_report_layouts(spark: SparkSession, tables: Tables, root: str, database: str, buckets: int) -> list[str]:
    """Write the four layouts under `root`, in `buckets` files each, registering bucketed tables in `database`."""
    root = root.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/catalog'")
    written = []
    write_ranges(tables.orders, f"{root}/orders_by_customer", buckets, ["customer_id", "ordered_at"])
    written.append(f"{root}/orders_by_customer")
    write_partitioned_by_time(tables.orders, f"{root}/orders_by_status", "status", "ordered_at")
    written.append(f"{root}/orders_by_status")
    write_clustered(tables.order_items, f"{database}.lines_by_order", f"{root}/lines_by_order",
                    buckets, "order_id", ["order_id"])
    written.append(f"{database}.lines_by_order")
    write_clustered(tables.returns, f"{database}.returns_by_line", f"{root}/returns_by_line",
                    buckets, "order_item_id", ["order_item_id"])
    written.append(f"{database}.returns_by_line")
    return written


def completed_orders_from_layout(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders read from the status layout: only that partition is listed and read."""
    return spark.read.parquet(f"{root.rstrip('/')}/orders_by_status").where(F.col("status") == "completed")
