"""Export parsing, CSV round trips, snapshot loads, quarantine and merges."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from basketry.schema import CSV_FILES, SCHEMAS, Tables
from basketry.sources import change_sets
from basketry.sources.change_sets import ChangeSets
from tests.python_parsing import split_csv

TABLES = list(SCHEMAS)


def test_csv_splitter_handles_quotes():
    # made-up record for the test
    assert split_csv('a,"b, ""c""",,""') == [("a", False), ('b, "c"', True), ("", False), ("", True)]


def _records_from_tables(spark, tables: Tables, day: int = 1):
    """Export records (one per row) for a set of tables, as the nightly export would hold them."""
    frames = []
    for name, df in tables.items():
        cols = [F.col(f.name) if f.dataType.typeName() != "timestamp"
                else F.date_format(f.name, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx").alias(f.name)
                for f in SCHEMAS[name].fields]
        frames.append(df.select(
            F.lit(day).alias("export_day"), F.lit(dt.datetime(2024, 1, day, 2)).alias("exported_at"),
            F.lit(CSV_FILES[name]).alias("file_name"),
            F.to_csv(F.struct(*cols), {"quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""'}).alias("record"),
        ))
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union.withColumn("record_id", F.monotonically_increasing_id() + day * 1_000_000)


def _clean_tables(spark) -> Tables:
    # made-up shop rows for the test: every declared rule holds
    ts = dt.datetime(2024, 1, 10, 12)
    return Tables(
        customers=spark.createDataFrame([("C1", ts, "Kazan", "organic"), ("C2", ts, "Moscow", "email")], SCHEMAS["customers"]),
        products=spark.createDataFrame([("P1", "Mug", "Kitchen", Decimal("10.00"), Decimal("4.00"))], SCHEMAS["products"]),
        orders=spark.createDataFrame([("O1", "C1", ts, "completed", 3, None), ("O2", "C2", ts, "cancelled", None, "")], SCHEMAS["orders"]),
        order_items=spark.createDataFrame([("I1", "O1", "P1", 2, Decimal("10.00"), Decimal("0.1000"))], SCHEMAS["order_items"]),
        payments=spark.createDataFrame([("PAY1", "O1", ts, "card", Decimal("18.00"))], SCHEMAS["payments"]),
        returns=spark.createDataFrame([("R1", "I1", ts, "damaged", Decimal("9.00"))], SCHEMAS["returns"]),
    )


def test_change_sets_stay_few_and_survive_stops(spark, scratch_dir, monkeypatch):
    stored, latest = ChangeSets(spark, str(scratch_dir / "sets"), ["key"]), {}
    with pytest.raises(FileNotFoundError):
        stored.read()
    monkeypatch.setattr(change_sets, "MOST_SETS", 3)

    def changes(days):
        return spark.createDataFrame([(key, f"{key}.{day}", day) for day in days for key in range(day % 3, 9, 3)], "key int, value string, day int")

    for day in range(0, 20, 2):
        stored.commit(changes([day, day + 1]), [day, day + 1])
        latest |= {row["key"]: row["value"] for row in changes([day, day + 1]).orderBy("day").collect()}
        assert len(stored._open_sets()) <= 4
        assert {row["key"]: row["value"] for row in stored.read().collect()} == latest
    # A stop before any mark, one between two marks, and one while merging.
    changes([20]).write.parquet(f"{stored.root}/sets/stopped")
    changes([20, 21]).write.parquet(f"{stored.root}/sets/halfway")
    stored._mark("commits", 20, "halfway")
    changes([5]).write.parquet(f"{stored.root}/sets/merging")
    latest |= {row["key"]: row["value"] for row in changes([20]).collect()}
    assert {row["key"]: row["value"] for row in stored.read().collect()} == latest and max(stored.committed_days()) == 20
    stored.commit(changes([21]), [21])
    latest |= {row["key"]: row["value"] for row in changes([21]).collect()}
    assert {row["key"]: row["value"] for row in stored.read().collect()} == latest
