"""Mine hard negatives: rows of another label that score nearly as high with an anchor as its positives do.

All vectors are filed in an inverted multi-index. Each half of a vector belongs
to the nearest entry of that half's codebook, and the two entries together name
its cell. No row of a cell can score higher with an anchor than the sum of its
two half-score bounds: the score of the entry plus the entry's radius times the
length of the anchor's half. An anchor visits cells by falling bound. The first
ones show how good its results are at least; it then goes on until no cell left
can hold a better one, so results are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.joins import stored

#: Codebooks are fitted on about so many rows; every row is filed.
SAMPLE_ROWS = 10_000
#: Codebooks grow until a cell holds about so many rows, or they have MOST_ENTRIES.
ROWS_PER_CELL, MOST_ENTRIES = 2_000, 64
#: An anchor first visits cells of so many rows together.
FIRST_ROWS = 1_000
#: Larger cells are split; a task holds so many rows at a time, and scores so many anchors with them at once.
PART_ROWS, ANCHORS_AT_ONCE = 8_000, 256
ANY_SCORE = 1 << 62
FOUND = "query_id long, window int, vec_id long, score long"


class MultiIndex(NamedTuple):
    """Two codebooks, the radius of each entry, and the number of rows in each pair of entries."""

    codebooks: list[np.ndarray]
    radii: np.ndarray
    rows: np.ndarray

    def half_bounds(self, vector: np.ndarray, sign: int = 1) -> list[np.ndarray]:
        """For each half, the highest score (or lowest, with sign -1) that a row of each entry can have with the vector's half."""
        halves = np.split(vector, [self.codebooks[0].shape[1]])
        slack = 1 + 1e-9
        return [book @ half + sign * slack * (np.linalg.norm(half) * radii + 1e-3) for book, half, radii in zip(self.codebooks, halves, self.radii, strict=True)]

    def cells(self, vector: np.ndarray) -> Iterator[tuple[float, int]]:
        """The bound and number of every filled cell, by falling bound: a heap holds the best pair not yet visited of each run."""
        first, second = self.half_bounds(vector)
        by_first, by_second = np.argsort(-first), np.argsort(-second)
        entry = lambda i, j: (-(first[by_first[i]] + second[by_second[j]]), i, j)
        waiting = [entry(0, 0)]
        while waiting:
            bound, i, j = heapq.heappop(waiting)
            if j + 1 < len(second):
                heapq.heappush(waiting, entry(i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(waiting, entry(i + 1, 0))
            cell = int(by_first[i] * len(second) + by_second[j])
            if self.rows[cell]:
                yield -bound, cell

    def to_visit(self, vector: np.ndarray, least: int, most: int, first: bool) -> Iterator[int]:
        """The first cells of a vector, or those after them that can hold scores from `least` to `most`."""
        lowest, seen = self.half_bounds(vector, -1), 0
        for bound, cell in self.cells(vector):
            if seen < FIRST_ROWS:
                if first:
                    yield cell
            elif first or bound < least:
                return
            elif lowest[0][cell // len(lowest[1])] + lowest[1][cell % len(lowest[1])] <= most:
                yield cell
            seen += self.rows[cell]


def fit_codebook(sample: np.ndarray, entries: int, rounds: int = 10) -> np.ndarray:
    """The centres of a k-means clustering; `sample` has a row at least."""
    centres = sample[np.linspace(0, len(sample) - 1, entries).astype(int)]
    for _ in range(rounds):
        nearest = _nearest(sample, centres)
        for entry in np.unique(nearest):
            centres[entry] = sample[nearest == entry].mean(axis=0)
    return centres


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (np.square(centres).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a column, all of one length, as rows."""
    values = column.flatten().to_numpy()
    return values.reshape(len(column), len(values) // max(len(column), 1))


def _lists(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of vectors."""
    return pa.ListArray.from_arrays(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel())


def _whole_vectors(embeddings: DataFrame, vector: str, scale: int) -> DataFrame:
    """vec_id, label and the vector scaled and rounded down, shorter ones filled up with zeros; rows with a missing or endless part go."""
    usable = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    usable = usable.where("vec_id is not null and label is not null and vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    length = usable.agg(F.max(F.size("vector"))).first()[0] or 0

    def scaled(batches):
        for batch in batches:
            for part in (batch.slice(at, ANCHORS_AT_ONCE) for at in range(0, batch.num_rows, ANCHORS_AT_ONCE)):
                rows = np.zeros((part.num_rows, length))
                sizes = np.diff(part.column("vector").offsets.to_numpy())
                rows[np.arange(length) < sizes[:, None]] = part.column("vector").flatten().to_numpy()
                # Adding zero turns a negative zero into a plain one, so that equal vectors group together.
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), part.column("label"), _lists(np.floor(scale * rows) + 0.0)], names=["vec_id", "label", "vector"])

    return stored(usable.mapInArrow(scaled, "vec_id long, label long, vector array<double>"))


def _filed(rows: DataFrame) -> tuple[DataFrame, MultiIndex]:
    """The rows with their cells and parts of cells, and the index: its size has a fixed bound."""
    n = rows.count()
    entries = int(np.clip(round((n / ROWS_PER_CELL) ** 0.5), 1, MOST_ENTRIES))
    drawn = F.xxhash64("vec_id") <= int(-(1 << 63) + min(SAMPLE_ROWS / max(n, 1), 1) * ((1 << 64) - 1025))
    sample = _matrix(rows.where(drawn).select("vector").toArrow()["vector"].combine_chunks())
    sample = sample if len(sample) else _matrix(rows.select("vector").limit(1).toArrow()["vector"].combine_chunks())
    middle = sample.shape[1] // 2
    codebooks = [fit_codebook(half, entries) for half in (sample[:, :middle], sample[:, middle:])]

    def file(batches):
        for batch in batches:
            vectors = _matrix(batch.column("vector"))
            nearest = [_nearest(half, book) for half, book in zip((vectors[:, :middle], vectors[:, middle:]), codebooks, strict=True)]
            apart = [np.linalg.norm(half - book[at], axis=1) for half, book, at in zip((vectors[:, :middle], vectors[:, middle:]), codebooks, nearest, strict=True)]
            columns = [*batch.columns, pa.array(nearest[0] * entries + nearest[1]), *map(pa.array, apart)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "cell", "first_distance", "second_distance"])

    filed = stored(rows.mapInArrow(file, "vec_id long, label long, vector array<double>, cell long, first_distance double, second_distance double"))
    radii, sizes = np.zeros((2, entries)), np.zeros(entries**2, dtype=np.int64)
    for row in filed.groupBy("cell").agg(F.count("*").alias("n"), F.max("first_distance").alias("first"), F.max("second_distance").alias("second")).collect():
        sizes[row["cell"]] = row["n"]
        for half, entry in enumerate(divmod(row["cell"], entries)):
            radii[half, entry] = max(radii[half, entry], row["second" if half else "first"])
    return filed.drop("first_distance", "second_distance"), MultiIndex(codebooks, radii, sizes)


def _products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    largest = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * rows.shape[1]
    kind = np.float64 if largest < 2**53 else np.int64 if largest < 2**63 else object
    return anchors.astype(kind) @ (np.vectorize(int, otypes=[object])(rows) if kind is object else rows.astype(kind)).T


def _best(scores: np.ndarray, wanted: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the highest wanted scores in each row, at most `most`; of equal ones the first columns."""
    size = scores.shape[1]
    if np.abs(scores).max(initial=0) * size < 2**52:
        ranked = np.where(wanted, scores * size - np.arange(size), -np.inf)
        columns = np.argpartition(-ranked, min(most, size) - 1, axis=1)[:, :most]
    else:
        order = np.argsort(-scores, axis=1, kind="stable")
        columns = np.take_along_axis(order, np.argsort(~np.take_along_axis(wanted, order, axis=1), axis=1, kind="stable"), axis=1)[:, :most]
    rows = np.repeat(np.arange(len(scores)), columns.shape[1])
    held = wanted[rows, columns.ravel()]
    return rows[held], columns.ravel()[held]


def _scored(most: int, same_label: bool):
    """Scores the anchors of each part of a cell with its rows, which come first, and gives the best of each part and window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows, ready = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(name).to_numpy(zero_copy_only=False) for name in ("cell", "part", "asks")], axis=1)
            starts = [0, *np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, batch.num_rows] if batch.num_rows else [0]
            for start, end in zip(starts, starts[1:], strict=False):
                run_of, asks = tuple(keys[start, :2]), keys[start, 2]
                if run_of != part:
                    part, rows, ready = run_of, [], None
                if not asks:
                    rows.append(batch.slice(start, end - start))
                elif rows:
                    ready = ready or _in_id_order(rows)
                    for at in range(start, end, ANCHORS_AT_ONCE):
                        yield from _answers(batch.slice(at, min(ANCHORS_AT_ONCE, end - at)), *ready, most, same_label)

    return run


def _in_id_order(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks().sort_by("id")
    return table["id"].to_numpy(), table["label"].to_numpy(), _matrix(table["vector"].combine_chunks())


def _answers(asking: pa.RecordBatch, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, most: int, same_label: bool) -> Iterator[pa.RecordBatch]:
    scores = _products(_matrix(asking.column("vector")), vectors)
    fits = (asking.column("label").to_numpy()[:, None] == labels) == same_label
    lows, highs = (asking.column(name).to_pylist() for name in ("lows", "highs"))
    for window in range(max(map(len, lows))):
        low, high = (np.array([bounds[window] if window < len(bounds) else other for bounds in all_bounds])[:, None] for all_bounds, other in ((lows, 1), (highs, 0)))
        at, found = _best(scores, fits & (scores >= low) & (scores <= high), most)
        if len(at):
            columns = [asking.column("id").take(pa.array(at)), pa.array(np.full(len(at), window, dtype=np.int32)), pa.array(ids[found]), pa.array(scores[at, found].astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["query_id", "window", "vec_id", "score"])


def _search(filed: DataFrame, index: MultiIndex, queries: DataFrame, most: int, same_label: bool) -> DataFrame:
    """The best rows of each query and score window, `most` at most: FOUND and their rank.

    queries: query_id, label, vector, and the bounds of its windows in lows and highs.
    """
    parts = -(-index.rows // PART_ROWS)
    asked = "cell long, part long, asks boolean, id long, label long, vector array<double>, lows array<long>, highs array<long>"
    rows = filed.select("cell", F.pmod(F.xxhash64("vec_id"), F.element_at(F.lit(parts.tolist()), F.col("cell").cast("int") + 1)).alias("part"), F.lit(False).alias("asks"), F.col("vec_id").alias("id"), "label", "vector")

    def visits(first: bool):
        def run(batches):
            for batch in batches:
                for at, (vector, lows, highs) in enumerate(zip(_matrix(batch.column("vector")), batch.column("lows").to_pylist(), batch.column("highs").to_pylist(), strict=True)):
                    cells = np.fromiter(index.to_visit(vector, min(lows), max(highs), first), dtype=np.int64)
                    if len(cells):
                        part = np.concatenate([np.arange(parts[cell]) for cell in cells])
                        again = batch.take(pa.array(np.full(len(part), at)))
                        columns = [pa.array(np.repeat(cells, parts[cells])), pa.array(part), pa.array(np.ones(len(part), dtype=bool)), *again.columns]
                        yield pa.RecordBatch.from_arrays(columns, names=["cell", "part", "asks", "id", "label", "vector", "lows", "highs"])

        return run

    def best(asking: DataFrame, first: bool) -> DataFrame:
        visiting = asking.select("query_id", "label", "vector", "lows", "highs").mapInArrow(visits(first), asked)
        met = rows.unionByName(visiting, allowMissingColumns=True).repartition("cell", "part").sortWithinPartitions("cell", "part", "asks")
        return met.mapInArrow(_scored(most, same_label), FOUND)

    ranked = Window.partitionBy("query_id", "window").orderBy(F.desc("score"), "vec_id")
    near = stored(best(queries, True).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= most).drop("rank"))
    # A window that is full already needs no scores below its last one.
    full = near.groupBy("query_id", "window").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") == most)
    raised = full.groupBy("query_id").agg(F.map_from_entries(F.collect_list(F.struct("window", "least"))).alias("least"))
    further = queries.join(raised, "query_id", "left").withColumn("lows", F.expr("transform(lows, (low, i) -> greatest(low, least[i]))"))
    return stored(near.union(best(further, False)).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= most))


def mine_hard_negatives(
    embeddings: DataFrame, anchors: Column, vector: str = "embedding", scale: int = 256, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95)
) -> DataFrame:
    """Per anchor and positive, the highest-scoring rows of other labels whose score is within `percent` of the positive's.

    embeddings: vec_id, label and a vector column. anchors: which rows are
    anchors, as a condition on vec_id. A score is the inner product of the
    vectors, each part times `scale` and rounded down; it must fit a long. Higher
    scores come first, equal ones by vec_id. An anchor's positives are its best
    other rows of the same label.

    Rows with a null id, label or vector, or a null or non-finite part, take no
    part. Shorter vectors are filled up with zeros. Repeated rows count once. A
    positive without such negatives gives no rows, nor does an empty table.
    """
    rows = _whole_vectors(embeddings, vector, scale)
    # Of equal vectors with one label, only the first few ids can be among the best, so copies cost no more than that.
    alike = Window.partitionBy("label", "vector").orderBy("vec_id")
    distinct = rows.withColumn("place", F.dense_rank().over(alike)).where(F.col("place") <= max(positives + 1, negatives)).drop("place").dropDuplicates(["label", "vector", "vec_id"])
    distinct = stored(distinct)
    if distinct.isEmpty():
        return embeddings.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    filed, index = _filed(distinct)

    asking = rows.where(anchors).distinct()
    queries = asking.groupBy("label", "vector").agg(F.min("vec_id").alias("query_id"))
    queries = stored(queries.withColumns({"lows": F.array(F.lit(-ANY_SCORE)), "highs": F.array(F.lit(ANY_SCORE))}))
    near = _search(filed, index, queries, positives + 1, same_label=True)
    anchor_ids = asking.join(queries, ["label", "vector"]).select(F.col("vec_id").alias("anchor_id"), "query_id")
    others = anchor_ids.join(near, "query_id").where("vec_id != anchor_id")
    first = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    pairs = others.withColumn("place", first).where(F.col("place") <= positives).select("query_id", "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))

    windows = near.where("score >= 0").groupBy("query_id").agg(F.sort_array(F.collect_set("score")).alias("scores"))
    bounds = {"lows": F.expr(f"transform(scores, s -> (s * {percent[0]} + 99) div 100)"), "highs": F.expr(f"transform(scores, s -> s * {percent[1]} div 100)")}
    windowed = queries.drop("lows", "highs").join(windows, "query_id").withColumns(bounds)
    hard = _search(filed, index, windowed, negatives, same_label=False).join(windows, "query_id")
    hard = hard.select("query_id", F.expr("scores[window]").alias("positive_score"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return pairs.join(hard, ["query_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
