"""One current row per key, chosen by a total preference order.

The choice is a grouped `min` over a struct whose field order encodes the
preference, so it runs as a partial (map-side) aggregate and no key's rows
need to meet in one task before being reduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LAST = 9_223_372_036_854_775_807


def newest_first(ts: str | Column) -> Column:
    """A sort key that puts later times first and a null time last."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.coalesce(-F.unix_micros(c), F.lit(_LAST))


def latest_customer_rows(customers: DataFrame) -> DataFrame:
    """Each customer's row with the latest registered_at (null oldest).

    Ties go to the smallest city, then channel, nulls first. `versions`
    counts the distinct rows the id had. Columns derived from the four
    (such as a folded city key) are carried along.
    """
    extra = [c for c in customers.columns
             if c not in ("customer_id", "registered_at", "city", "acquisition_channel")]
    distinct_rows = customers.groupBy(*customers.columns).agg(F.count("*").alias("_copies"))
    pick = F.struct(
        newest_first("registered_at").alias("k"),
        F.col("city"), F.col("acquisition_channel"), F.col("registered_at"), *extra,
    )
    return (
        distinct_rows.groupBy("customer_id")
        .agg(F.min(pick).alias("p"), F.count("*").alias("versions"))
        .select("customer_id", "p.registered_at", "p.city", "p.acquisition_channel",
                *[f"p.{c}" for c in extra], "versions")
    )
