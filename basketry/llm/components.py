"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.joins import join_stored, stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the other) neighbours of every node, and the node, to the smallest of them all."""
    both = edges.union(edges.select("b", "a")) if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = stored(both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least")))
    moved = join_stored(both, least, "a").where(F.col("b") > F.col("a") if larger else F.lit(True)).select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return (moved if larger else moved.union(own)).where("a != b").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every edge (a, b) hangs a node on the middle of its star: then stars are components."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).union(edges.select("b", F.lit(0), F.lit(1)))
    roles = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return roles.where("hangs + holds > 1 and hangs > 0").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of undirected edges (a, b), named by its smallest node: columns node, component.

    Alternates between linking larger neighbours and smaller neighbours to the
    least node around until every node hangs on its component's least node.
    Each step is stored, so the plan stays short. No edges give no rows.
    """
    now = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _settled(now):
        now = stored(_star(_star(now, larger=True), larger=False))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
