"""Joins of large tables with tables whose size is only known at run time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes that may be broadcast, and those of a row of a few numbers.
MOST_BROADCAST_BYTES, ROW_BYTES = 20_000_000, 40


def stored(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder: computed once, and safe when executors are lost."""
    from basketry.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def join_stored(large: DataFrame, other: DataFrame, on: str | list[str] | Column, how: str = "inner", row_bytes: Column | None = None) -> DataFrame:
    """Join with a stored table: broadcast if it is small, else shuffled on both sides, where Spark splits hot keys.

    row_bytes: the size of each row, needed where rows hold arrays.
    """
    size = other.count() * ROW_BYTES if row_bytes is None else other.agg(F.sum(row_bytes)).first()[0] or 0
    return large.join(F.broadcast(other) if size <= MOST_BROADCAST_BYTES else other, on, how)
