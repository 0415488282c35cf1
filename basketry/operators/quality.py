"""Row-level checks of the declared rules, as distributed aggregates.

Each check returns offending keys or rows, never collecting a key set on
the driver. Children are reduced per key before any anti-join, so a hot key
(such as the guest account) is one row by the time it is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.schema import ALLOWED_VALUES, RANGES


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value (nulls included as their own key)."""
    return df.groupBy(key).agg(F.count("*").alias("rows"))


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values that occur in more than one row, with occurrences and distinct versions."""
    versions = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return (
        versions.groupBy(key)
        .agg(F.sum("_copies").alias("occurrences"), F.count("*").alias("versions"))
        .where(F.col("occurrences") > 1)
    )


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-null child key values with no parent row, with the number of child rows."""
    keys = key_counts(child.where(F.col(column).isNotNull()), column)
    parents = parent.select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull())
    return keys.join(parents, column, "left_anti")


def range_ok(table: str, column: str) -> Column:
    """True when the value lies in its declared range; null passes, as a CHECK does."""
    low, low_inclusive, high, high_inclusive = RANGES[(table, column)]
    c = F.col(column)
    ok = F.lit(True)
    if low is not None:
        ok = ok & ((c >= low) if low_inclusive else (c > low))
    if high is not None:
        ok = ok & ((c <= high) if high_inclusive else (c < high))
    return c.isNull() | ok


def allowed_ok(table: str, column: str) -> Column:
    """True when the value is null or exactly one of the listed values."""
    c = F.col(column)
    return c.isNull() | c.isin(*ALLOWED_VALUES[(table, column)])
