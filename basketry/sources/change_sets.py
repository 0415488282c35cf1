"""Keyed tables kept as sets of dated changes, so that a change never rewrites what it leaves alone.

A run writes the rows that its days change into one new folder and then marks
each day as committed, oldest first. Readers take the newest version of every
key from committed days only, so a stopped run is never half seen and the next
one starts at the first day without a mark. After a number of runs the newest
versions are written once more as a merged set, from which readers start; what
a table costs to read thus follows its size, not the number of its days.
Nothing is overwritten or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.snapshots import _fs

#: A merged set is written when readers would otherwise open over so many sets of changes.
MOST_SETS = 16


class ChangeSets:
    """The changes of one table under `root`; `keys` name its rows."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark, self.root, self.keys = spark, root.rstrip("/"), keys

    def _marks(self, kind: str) -> dict[int, str]:
        """Marked day → the name of the set that holds it, in order of days."""
        fs, folder = _fs(self.spark, f"{self.root}/{kind}")
        names = sorted(entry.getPath().getName() for entry in fs.listStatus(folder)) if fs.exists(folder) else []
        found: dict[int, str] = {}
        for day, name in (name.split(".") for name in names if not name.startswith((".", "_"))):
            found.setdefault(int(day), name)
        return dict(sorted(found.items()))

    def _mark(self, kind: str, day: int, name: str) -> None:
        fs, marker = _fs(self.spark, f"{self.root}/{kind}/{day}.{name}")
        fs.create(marker, False).close()

    def committed_days(self) -> list[int]:
        return list(self._marks("commits"))

    def commit(self, rows: DataFrame, days: list[int]) -> None:
        """Add the changed rows of these days, with the day of each in `day`; a key may change once a day."""
        name = uuid.uuid4().hex
        rows.write.mode("errorifexists").parquet(f"{self.root}/sets/{name}")
        for day in sorted(days):
            self._mark("commits", day, name)
        if len(self._open_sets()) > MOST_SETS:
            self.merge()

    def merge(self) -> None:
        """Write the newest versions through the last committed day as one set for readers to start from."""
        last, name = max(self.committed_days()), uuid.uuid4().hex
        self.read().write.mode("errorifexists").parquet(f"{self.root}/sets/{name}")
        self._mark("merged", last, name)

    def _open_sets(self) -> dict[str, list[int]]:
        """Name of each set that readers need → its days that count."""
        merged = self._marks("merged")
        start = max(merged, default=None)
        needed: dict[str, list[int]] = {} if start is None else {merged[start]: []}
        for day, name in self._marks("commits").items():
            if start is None or day > start:
                needed.setdefault(name, []).append(day)
        return needed

    def read(self) -> DataFrame:
        """The newest committed version of every key, with its `day`."""
        sets = self._open_sets()
        if not sets:
            raise FileNotFoundError(f"no committed changes under {self.root}")
        # Days of a set are marked in order, so those of a stopped run that do not count are its last ones.
        parts = [self.spark.read.parquet(f"{self.root}/sets/{name}").where(F.col("day").between(min(days), max(days)) if days else F.lit(True)) for name, days in sets.items()]
        versions = parts[0]
        for part in parts[1:]:
            versions = versions.unionByName(part)
        if len(parts) == 1 and not next(iter(sets.values())):
            return versions
        others = [c for c in versions.columns if c not in (*self.keys, "day")]
        newest = versions.groupBy(*self.keys).agg(F.max_by(F.struct(*others), "day").alias("v"), F.max("day").alias("day"))
        return newest.select(*self.keys, "v.*", "day")
