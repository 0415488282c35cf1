"""Merge conversations that begin alike into a trie of their shared beginnings.

Every turn gets an id, and the ids of a few consecutive turns stand side by
side in columns. One ROLLUP over these columns then groups all beginnings of
all lengths together. A long conversation has several rows of such columns;
each names the node that the row before it ended at, so its groups continue
there and no conversation is too long.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.joins import stored

#: Turns that stand side by side in one row.
WIDTH = 4
TURNS = [f"turn_{i}" for i in range(1, WIDTH + 1)]
#: Conversation ids are joined into texts of at most about so many before they are hashed.
IDS_PER_PART = 10_000


def _turn_ids(turns: DataFrame) -> DataFrame:
    """The conversation, the place and the id of each turn: two hashes of its role and text, and its length."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn_id = F.struct(F.xxhash64(role, text).alias("first"), F.xxhash64(F.lit(1), text, role).alias("second"), F.length(text).cast("long").alias("chars"))
    return turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), turn_id.alias("turn_id"))


def _marks(number: Column, turn_id: Column) -> tuple[Column, Column]:
    """Two hashes of a turn at its place. Joined by exclusive or over a beginning they name its node; no turn changes nothing."""
    first, second = turn_id["first"], turn_id["second"]
    mark = lambda *parts: F.when(turn_id.isNotNull(), F.xxhash64(*parts)).otherwise(0)
    return mark(number, first, second), mark(second, number, first)


def _in_columns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and WIDTH turns: their ids, the node before them and the length of the text up to there."""
    ids = _turn_ids(turns)
    if conversations is not None:
        # A row without a turn keeps conversations that have none; it comes last and adds nothing to others.
        ids = ids.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)
    whole = Window.partitionBy("conv_id")
    ordered = whole.orderBy(F.col("turn_id").isNull(), F.col("turn").asc_nulls_first(), "role", "turn_id")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    numbered = ids.withColumn("number", F.row_number().over(ordered))
    first, second = _marks(F.col("number"), F.col("turn_id"))
    rows = numbered.withColumns({"first_mark": first, "second_mark": second}).select(
        "conv_id",
        "number",
        F.count("turn_id").over(whole).alias("n_turns"),
        F.coalesce(F.sum("turn_id.chars").over(whole), F.lit(0)).alias("all_chars"),
        F.coalesce(F.sum("turn_id.chars").over(before), F.lit(0)).alias("chars_before"),
        F.coalesce(F.bit_xor("first_mark").over(before), F.lit(0)).alias("node_first"),
        F.coalesce(F.bit_xor("second_mark").over(before), F.lit(0)).alias("node_second"),
        *(F.lead("turn_id", i).over(ordered).alias(name) if i else F.col("turn_id").alias(name) for i, name in enumerate(TURNS)),
    )
    return rows.where((F.col("number") - 1) % WIDTH == 0).withColumn("depth_before", F.col("number") - 1).drop("number")


def _node_key(depth: Column) -> list[Column]:
    """The two hashes of the node at a depth, and of its parent, from the node before a row and the turns up to there."""
    sums = [F.col("node_first"), F.col("node_second"), F.col("node_first"), F.col("node_second")]
    for i, name in enumerate(TURNS, 1):
        marks = _marks(F.col("depth_before") + i, F.col(name))
        for k in range(4):
            reached = F.col("depth_before") + i <= (depth if k < 2 else depth - 1)
            sums[k] = sums[k].bitwiseXOR(F.when(reached, marks[k % 2]).otherwise(0))
    return [column.alias(name) for column, name in zip(sums, ["first", "second", "parent_first", "parent_second"], strict=True)]


def _nodes(rows: DataFrame, totals: dict[str, str]) -> DataFrame:
    """Every beginning that occurs, its depth, the length of the text before its last turn, and totals over its conversations."""
    rolled = rows.sparkSession.sql(
        f"""SELECT depth_before, node_first, node_second, {", ".join(TURNS)},
                   depth_before + {WIDTH} - bit_count(grouping_id()) AS depth, min(chars_before) AS chars_before,
                   {", ".join(f"{total} AS {name}" for name, total in totals.items())}
            FROM {{rows}} GROUP BY depth_before, node_first, node_second, ROLLUP({", ".join(TURNS)})""",
        rows=rows,
    )
    place = F.col("depth") - F.col("depth_before")
    last = F.coalesce(*(F.when(place == i, F.col(name)) for i, name in enumerate(TURNS, 1)))
    earlier = sum((F.when(place > i, F.col(name)["chars"]).otherwise(0) for i, name in enumerate(TURNS, 1)), F.col("chars_before"))
    # Conversations that ended earlier share a group without a last turn; rows of later turns start with the node that the row before has already.
    return rolled.where(last.isNotNull() | (F.col("depth") == 0)).select("depth", *_node_key(F.col("depth")), earlier.alias("text_before"), *totals)


def _joined_id_hashes(ended: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the ids of its conversations, ascending and joined by commas.

    The ids are first joined in parts; the parts of a node pass through one hash in order, one at a time.
    """
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    parts = ended.withColumn("part", F.expr(f"conv_id div {IDS_PER_PART}")).groupBy("first", "second", "part").agg(ids.alias("ids"), F.count("*").alias("n"))
    ordered = parts.repartition("first", "second").sortWithinPartitions("first", "second", "part")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest, n = None, None, 0
        for batch in batches:
            done = []
            for first, second, ids, count in zip(*(batch.column(name).to_pylist() for name in ("first", "second", "ids", "n")), strict=True):
                if (first, second) == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, n, digest.hexdigest()))
                    node, digest, n = (first, second), hashlib.sha256(), 0
                digest.update(ids.encode())
                n += count
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(values) for values in zip(*done, strict=True)], names=["first", "second", "n_ended", "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([value]) for value in (*node, n, digest.hexdigest())], names=["first", "second", "n_ended", "ends_sha256"])

    return ordered.mapInArrow(hashed, "first long, second long, n_ended long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations, from the empty one (depth 0) on.

    turns: conv_id, turn, role, text. Turns are ordered by `turn`, null first,
    equal ones by role and a hash of the text; each row is a turn, repeated ones
    too. A null role or text counts as empty; rows without a conv_id take no part.
    conversations: conv_id of all conversations, if some may have no turns.

    conv_id names a node by its smallest member, the conversations that begin
    with it; parent_conv_id does so for the node one turn shorter. n_convs
    counts members, n_children the next turns, n_leaves the ends of branches
    below, saved_tokens the characters that need not be stored again when
    members share the text from this turn on. ends_sha256 hashes the ids of
    members that end here. Empty tables give no rows.
    """
    rows = stored(_in_columns(turns, conversations))
    # The first conversation that reaches a node owns it: per conversation, the text that it shares with earlier ones, and whether it owns an end.
    owners = _nodes(rows, {"conv_id": "min(conv_id)", "longest": "max(n_turns)"}).groupBy(F.col("conv_id").alias("owner"))
    owners = owners.agg(F.min("text_before").alias("shared"), F.max((F.col("longest") == F.col("depth")).cast("long")).alias("owns_end"))
    known = rows.join(owners, rows["conv_id"] == owners["owner"], "left").drop("owner")
    known = known.withColumns({"shared": F.coalesce("shared", "all_chars"), "owns_end": F.coalesce("owns_end", F.lit(0))})
    totals = {"conv_id": "min(conv_id)", "n_convs": "count(*)", "n_leaves": "sum(owns_end)", "shared": "sum(shared)", "shared_by_owner": "min(shared)"}
    nodes = stored(_nodes(known, totals))

    ended = rows.where(f"n_turns <= depth_before + {WIDTH} and (n_turns > depth_before or depth_before = 0)")
    ends = _joined_id_hashes(ended.select("conv_id", *_node_key(F.col("n_turns"))[:2]))
    children = nodes.where("depth > 0").groupBy(F.col("parent_first").alias("first"), F.col("parent_second").alias("second"), (F.col("depth") - 1).alias("depth"))
    parents = nodes.select(F.col("first").alias("parent_first"), F.col("second").alias("parent_second"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    placed = nodes.join(ends, ["first", "second"], "left").join(children.agg(F.count("*").alias("n_children")), ["first", "second", "depth"], "left")
    # Members but the owner save what they share with earlier ones, from this node's turn on.
    saved = F.col("shared") - F.col("shared_by_owner") - (F.col("n_convs") - 1) * F.col("text_before")
    return placed.join(parents, ["parent_first", "parent_second", "depth"], "left").select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves",
        saved.alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
