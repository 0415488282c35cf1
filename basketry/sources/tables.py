"""Scan the stored shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketry.schema import SCHEMAS, STORED_NAMES, Tables

EXPORT_TABLE = "shop_export_records"
EXPORT_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("export_day", T.IntegerType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("record", T.StringType()),
])


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read one stored table by its logical name (customers, orders, ...).

    The declared schema is given to the reader, so no file footer is read
    to infer it; columns are matched by name and extra columns are ignored.
    """
    path = f"{location.rstrip('/')}/{STORED_NAMES[table]}.parquet"
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def scan_tables(spark: SparkSession, location: str) -> Tables:
    """Lazily read all six shop tables from a folder of Parquet files."""
    return Tables(**{name: read_table(spark, location, name) for name in SCHEMAS})


def read_export_records(spark: SparkSession, location: str) -> DataFrame:
    """The raw nightly export: one CSV record per row."""
    return spark.read.schema(EXPORT_SCHEMA).parquet(f"{location.rstrip('/')}/{EXPORT_TABLE}.parquet")
