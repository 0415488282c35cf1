"""Split large CSV files into records with several tasks per file.

Spark's own reader takes a file in one task when quoted fields may hold line
breaks, since a line in the middle can belong to a field. Whether it does follows
from the number of quotes before it: doubled quotes count twice, so an odd
number means that a field is open. One pass counts the quotes of each block of
a file, and a second puts the lines of each block together. Records that reach
over blocks come out in pieces, two a block at most, which are joined at the end.

Quotes may stand only around a field and, doubled, inside it, as every writer
that quotes by the CSV rules leaves them.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Functions of this module run on Python workers; ship them by value so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A whole record, the rest of a record of an earlier block, and the start of one that the block does not end.
WHOLE, REST, START = range(3)


def _lines(spark: SparkSession, path: str) -> DataFrame:
    text = spark.read.text(path, lineSep="\n")
    return text.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))


def _open_blocks(lines: DataFrame) -> DataFrame:
    """For each block of a file whether it starts inside a quoted field: one row per block."""
    quotes = lines.groupBy("file", "block").agg(F.sum(F.length("value") - F.length(F.replace("value", F.lit('"')))).alias("quotes"))
    before = F.sum("quotes").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    return quotes.select("file", "block", (F.coalesce(before, F.lit(0)) % 2 == 1).alias("is_open"))


class _Block:
    """The lines of one block as far as they have been read, put together to records."""

    def __init__(self, file: str, block: int, is_open: bool):
        self.key, self.is_open, self.kind, self.waiting = (file, block), is_open, REST if is_open else WHOLE, []
        self.leads = block == 0

    def add(self, lines: pa.Array) -> list[tuple[int, str]]:
        """The pieces that these further lines complete."""
        after = (np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)) + self.is_open) % 2 == 1
        texts, start, done = lines.to_pylist(), 0, []
        for end in np.flatnonzero(~after) + 1:
            done.append((self.kind, "\n".join([*self.waiting, *texts[start:end]])))
            self.waiting, self.kind, start = [], WHOLE, end
        self.waiting += texts[start:]
        self.is_open = bool(after[-1]) if len(after) else self.is_open
        return done

    def rest(self) -> list[tuple[int, str]]:
        """What the block leaves open: the start of a record, or one more part of a record that began before it."""
        return [(START if self.kind == WHOLE else REST, "\n".join(self.waiting))] if self.waiting else []


def _put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(block: _Block, pieces: list[tuple[int, str]]) -> pa.RecordBatch:
        leads = [False] * len(pieces)
        if block.leads and (filled := next((i for i, (_, text) in enumerate(pieces) if text.strip("\r")), None)) is not None:
            leads[filled], block.leads = True, False
        columns = [pa.array([block.key[0]] * len(pieces), pa.string()), pa.array([block.key[1]] * len(pieces), pa.int64()), pa.array([k for k, _ in pieces], pa.int32()), pa.array([t for _, t in pieces], pa.string()), pa.array(leads, pa.bool_())]
        return pa.RecordBatch.from_arrays(columns, names=["file", "block", "kind", "record", "leads"])

    current = None
    for batch in batches:
        files, blocks = (batch.column(name).to_pylist() for name in ("file", "block"))
        changes = [i for i in range(batch.num_rows) if i == 0 or (files[i], blocks[i]) != (files[i - 1], blocks[i - 1])]
        for start, end in zip(changes, [*changes[1:], batch.num_rows], strict=True):
            if current is None or current.key != (files[start], blocks[start]):
                if current:
                    yield rows(current, current.rest())
                current = _Block(files[start], blocks[start], batch.column("is_open")[start].as_py())
            yield rows(current, current.add(batch.column("value").slice(start, end - start)))
    if current:
        yield rows(current, current.rest())


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record under `path` as text: columns file, block, record and leads, in no order; blank lines are left out.

    `leads` tells the first record of each file, which may be its header. A record ends at a line break outside quotes. A quoted field that the file
    never closes ends with the file.
    """
    lines = _lines(spark, path)
    # One row per block of the file system, so a few bytes for every 128 MB; a shuffle would lose the order of lines.
    pieces = lines.join(F.broadcast(_open_blocks(lines)), ["file", "block"]).mapInArrow(_put_together, "file string, block long, kind int, record string, leads boolean")
    whole = pieces.where(F.col("kind") == WHOLE).drop("kind")
    parts = pieces.where(F.col("kind") != WHOLE)
    in_order = Window.partitionBy("file").orderBy("block", "kind")
    numbered = parts.withColumn("number", F.sum((F.col("kind") == START).cast("int")).over(in_order))
    ordered = F.sort_array(F.collect_list(F.struct("block", "kind", "record")))
    text = F.array_join(F.transform(ordered, lambda part: part["record"]), "\n")
    joined = numbered.groupBy("file", "number").agg(F.min("block").alias("block"), text.alias("record"), F.max("leads").alias("leads")).drop("number")
    every = whole.unionByName(joined)
    return every.withColumn("record", F.regexp_replace("record", r"\r\z", "")).where("record != ''")
