"""Stored results of streaming micro-batches that survive replays and lost executors.

Each micro-batch writes its result into a new folder
`batch=<id>/attempt=<uuid>/` and then a commit marker. A micro-batch replayed
after a failure runs again in full, as Spark needs that to save its state, and
adds another attempt; readers take one committed attempt per batch. Nothing is
rewritten or removed: readers combine the committed batch results (sums for
running totals, the newest row per key for latest state). Batch ids are those
of one checkpoint, so a folder belongs to the stream that first wrote to it.
"""

from __future__ import annotations

import uuid
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketry.sources.snapshots import _fs

MARKER = "_COMMITTED"


class BatchResults:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def committed(self) -> dict[int, str]:
        """Batch id → the folder of its first committed attempt."""
        fs, root = _fs(self.spark, self.root)
        found: dict[int, str] = {}
        if not fs.exists(root):
            return found
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for batch in fs.listStatus(root):
            name = batch.getPath().getName()
            if not name.startswith("batch="):
                continue
            for attempt in sorted(fs.listStatus(batch.getPath()), key=lambda s: s.getPath().getName()):
                if fs.exists(path(attempt.getPath(), MARKER)):
                    found.setdefault(int(name.split("=", 1)[1]), attempt.getPath().toString())
        return found

    def claim(self, checkpoint: str) -> None:
        """Mark the folder as that of the stream with this checkpoint; raise if another stream has it."""
        own = f"_stream-{sha256(checkpoint.rstrip('/').encode()).hexdigest()}"
        fs, root = _fs(self.spark, self.root)
        names = [entry.getPath().getName() for entry in fs.listStatus(root)] if fs.exists(root) else []
        if any(name.startswith("_stream-") and name != own for name in names):
            raise ValueError(f"{self.root} holds the results of a stream with another checkpoint")
        if own not in names:
            fs, marker = _fs(self.spark, f"{self.root}/{own}")
            fs.create(marker, False).close()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Store one attempt at a batch and commit it."""
        folder = f"{self.root}/batch={batch_id}/attempt={uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(folder)
        fs, marker = _fs(self.spark, f"{folder}/{MARKER}")
        fs.create(marker, False).close()

    def read(self) -> DataFrame:
        """All committed batch results, one DataFrame."""
        folders = list(self.committed().values())
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)
