"""Run plain Python over documents in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketry.llm.token_table import release_tables

#: Texts are handed over in groups of about so many bytes, so that memory does not follow the batch size.
GROUP_BYTES = 4 << 20


def text_groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch, each of about GROUP_BYTES of its `text` and of one row at least."""
    if not batch.num_rows:
        return
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column("text")), 0), dtype=np.int64) + 64
    groups = (np.cumsum(sizes) - sizes) // GROUP_BYTES
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def by_groups(change: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for mapInArrow that hands over text groups one by one and keeps no tables when its task ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in batches:
                yield from map(change, text_groups(batch))
        finally:
            release_tables()

    return run


def _arguments(group: pa.RecordBatch, reads: Sequence[str]) -> list[list]:
    return [[text or "" for text in group.column("text").to_pylist()], *(group.column(name).to_pylist() for name in reads)]


def per_document(documents: DataFrame, columns: str, measure: Callable[..., Sequence[Sequence]], reads: Sequence[str] = ()) -> DataFrame:
    """One row per document: its doc_id and the columns that `measure` returns for a list of texts.

    columns: DDL of the measured columns. reads: columns whose values `measure`
    gets as further lists. A null text counts as empty. Other columns of
    `documents` are not read, so their names cannot clash.
    """
    schema = StructType([documents.schema["doc_id"], *StructType.fromDDL(columns).fields])
    arrow = to_arrow_schema(schema)

    def measured(group: pa.RecordBatch) -> pa.RecordBatch:
        arrays = [pa.array(values, field.type) for values, field in zip(measure(*_arguments(group, reads)), list(arrow)[1:], strict=True)]
        return pa.RecordBatch.from_arrays([group.column("doc_id").cast(arrow.field(0).type), *arrays], schema=arrow)

    return documents.select("doc_id", "text", *reads).mapInArrow(by_groups(measured), schema)


def kept_documents(documents: DataFrame, keep: Callable[..., Sequence[bool]], reads: Sequence[str] = ()) -> DataFrame:
    """The whole rows for which `keep`, given texts and the columns in `reads`, returns true."""

    kept = lambda group: group.filter(pa.array(keep(*_arguments(group, reads)), pa.bool_()))
    return documents.mapInArrow(by_groups(kept), documents.schema)
