"""Top-k rows per group without putting a whole group in one task.

Rows are first ranked within (group, salt) where the salt is a hash of a
unique key, keeping k per salt; the survivors (at most k × salts per group)
are ranked within the group. Every global top-k row survives the first
stage, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order_by: list[Column], k: int,
                    salt_key: str, rank_name: str = "rank", salts: int | None = None) -> DataFrame:
    """Keep the first k rows of each group in `order_by` order, numbered 1..k.

    `order_by` must be a total order within a group (end it with a unique
    key) for the numbering to be deterministic.
    """
    if salts is None:
        salts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    salt = F.pmod(F.xxhash64(F.col(salt_key)), F.lit(salts))
    first = (
        df.withColumn("__salt", salt)
        .withColumn("__r", F.row_number().over(Window.partitionBy(*group, "__salt").orderBy(*order_by)))
        .where(F.col("__r") <= k)
        .drop("__salt", "__r")
    )
    ranked = first.withColumn(rank_name, F.row_number().over(Window.partitionBy(*group).orderBy(*order_by)))
    return ranked.where(F.col(rank_name) <= k)


def top_k(df: DataFrame, order_by: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first k rows overall, numbered 1..k.

    The limit runs as a distributed partial top-k; only the k survivors are
    numbered in one partition.
    """
    best = df.orderBy(*order_by).limit(k)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
