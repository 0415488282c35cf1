"""Hard negatives of small made-up vectors against a full comparison."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def full_comparison(rows):
    """Every anchor (vec_id divisible by 5) compared with all rows."""
    usable = {(i, label, tuple(vector)) for i, label, vector in rows if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector)}
    whole = {(i, label): [math.floor(256 * float(np.float32(x))) for x in vector] for i, label, vector in usable}
    found = []
    for (anchor, label), own in whole.items():
        if anchor % 5:
            continue
        scores = sorted(((-sum(a * b for a, b in zip(own, other, strict=False)), i, other_label) for (i, other_label), other in whole.items()))
        for positive, i, _ in [s for s in scores if s[2] == label and s[1] != anchor][:5]:
            fits = [s for s in scores if s[2] != label and 50 * positive >= 100 * s[0] >= 95 * positive][:3]
            found += [(anchor, i, rank, s[1], -positive, -s[0]) for rank, s in enumerate(fits, 1)]
    return sorted(found)


def mined(spark, rows):
    table = spark.createDataFrame([(*row, "extra") for row in rows], SCHEMA)
    return sorted(map(tuple, hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 5 == 0).collect()))


@pytest.fixture
def rows():
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(4, 8))
    rows = [(i, int(draw.integers(4)), (centres[i % 4] + 0.4 * draw.normal(size=8)).tolist()) for i in range(300)]
    return rows + [(i, i % 2, centres[0].tolist()) for i in range(300, 380)]  # copies with two labels: many ties


def test_mining_equals_a_full_comparison(spark, rows, monkeypatch):
    rows += [(900, None, [1.0] * 8), (905, 1, None), (910, 1, [1.0, None]), (915, 1, [math.nan] * 8), (920, 2, [math.inf] * 8), (925, 1, [1.0, -2.0]), (930, 1, []), rows[0], rows[5]]
    expected = full_comparison(rows)
    assert expected and mined(spark, rows) == expected
    # Small cells and parts: several visits for each anchor.
    for name, value in {"ROWS_PER_CELL": 10, "FIRST_ROWS": 15, "PART_ROWS": 7}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    assert mined(spark, rows) == expected


def test_large_parts_are_scored_exactly(spark):
    rows = [(i, i % 3 % 2, [3e5 + i, -2e5 * (i % 4), 1e5]) for i in range(40)]
    assert mined(spark, rows) == full_comparison(rows)


def test_cells_come_by_falling_bound_and_bounds_hold(rows):
    vectors = np.floor(256 * np.array([row[2] for row in rows]))
    books = [hard_negatives.fit_codebook(half, 5) for half in (vectors[:, :4], vectors[:, 4:])]
    nearest = [hard_negatives._nearest(half, book) for half, book in zip((vectors[:, :4], vectors[:, 4:]), books, strict=True)]
    radii = np.array([[np.linalg.norm(half[at == e] - book[e], axis=1).max(initial=0) for e in range(5)] for half, book, at in zip((vectors[:, :4], vectors[:, 4:]), books, nearest, strict=True)])
    cells = nearest[0] * 5 + nearest[1]
    index = hard_negatives.MultiIndex(books, radii, np.bincount(cells, minlength=25))
    order = list(index.cells(vectors[7]))
    assert [bound for bound, _ in order] == sorted((bound for bound, _ in order), reverse=True) and {cell for _, cell in order} == set(cells.tolist())
    assert all((vectors[cells == cell] @ vectors[7]).max() <= bound for bound, cell in order)


def test_no_rows_or_no_anchor(spark):
    assert mined(spark, []) == [] and mined(spark, [(1, 1, [1.0]), (2, 2, [1.0])]) == []
