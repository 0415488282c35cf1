"""Pack documents into training sequences of binary lengths.

The token ids of a document, with an end mark, are cut into pieces whose
lengths are powers of two: as many of the longest length as fit, then the
binary digits of the rest. Every piece is a sequence of its own, so no sequence
holds two documents and none is padded. Sequences of one length form a
bucket, from which training draws batches of equal shape.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketry.llm.batches import by_groups
from basketry.llm.token_table import encode_texts

END_OF_TEXT = 0
LONGEST = 1024


def binary_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """Falling powers of two that sum to `tokens`; `longest` is a power of two and repeats as needed."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack_documents(documents: DataFrame, tokenizer: str, longest: int = LONGEST, with_ids: bool = True) -> DataFrame:
    """One row per sequence: the document's piece, its place there, its bucket and its token ids.

    tokenizer: path of a byte-level BPE file, readable on every machine. A null
    or empty text holds only the end mark. Repeated rows are packed each for
    itself. sequence_id is unique in the result. Without ids, only their
    checksum is returned.
    """
    columns = "start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    schema = StructType([documents.schema["doc_id"], *StructType.fromDDL(columns).fields])

    def cut(group: pa.RecordBatch) -> pa.RecordBatch:
        owners, rows = [], []
        for owner, ids in enumerate(encode_texts(tokenizer, [text or "" for text in group.column("text").to_pylist()])):
            ids, start = np.append(ids, END_OF_TEXT).astype("<u4"), 0
            for length in binary_lengths(len(ids), longest):
                piece = ids[start : start + length]
                owners.append(owner)
                rows.append((start, length, crc32(piece), len(ids), piece.astype(np.int32))[: 4 + with_ids])
                start += length
        values = [pa.array(column, pa.int64()) for column in list(zip(*rows, strict=True))[:4]]
        ids = [pa.array([row[4] for row in rows], pa.list_(pa.int32()))] if with_ids else []
        return pa.RecordBatch.from_arrays([group.column("doc_id").take(pa.array(owners)), *values, *ids], names=schema.names)

    pieces = documents.select("doc_id", "text").mapInArrow(by_groups(cut), schema)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long"), "bucket": F.col("length")})


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the sequences to a new folder, one subfolder per length."""
    sequences.write.partitionBy("bucket").parquet(path, mode="errorifexists")
