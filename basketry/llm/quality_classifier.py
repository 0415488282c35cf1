"""Score how good texts are with a regularised quadratic discriminant over their statistics.

Good and poor texts each have a mean and a covariance of a few transformed
statistics: lengths, kinds of characters, repetition, entropy. A class with few
labelled texts borrows most of its covariance from both together. A text's score
compares its log-densities under the two classes.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.batches import per_document
from basketry.llm.joins import join_stored, stored

FOLDS = 5
SENTENCE_MARKS = ".,;:!?'\"()-’…¿¡"
STATISTICS = (
    "words", "word_length", "line_length", "other_than_letters", "capitals", "digits", "sentence_marks", "symbols",
    "repeated_words", "stuttered_words", "repeated_pairs", "repeated_lines", "character_entropy",
)
#: As many labelled texts as the covariance that both classes share counts for beside a class's own.
SHARED_WEIGHT = 100
#: The share of each variance that is kept apart from the correlations, so that no direction is without spread.
RIDGE = 0.02
#: A share of so many cases counts half.
FEW_CASES = 30
LETTER, CAPITAL, DIGIT, MARK, SPACE, SYMBOL = range(6)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of each character; the last entry stands for all beyond the table."""

    def kind(character: str) -> int:
        if character.isalpha():
            return CAPITAL if character.isupper() else LETTER
        if character.isspace():
            return SPACE
        return DIGIT if character.isdigit() else MARK if character in SENTENCE_MARKS else SYMBOL

    return np.array([*(kind(chr(code)) for code in range(0x3000)), LETTER], dtype=np.uint8)


def _root_share(part: float, whole: float) -> float:
    """Square root of a share, whose scatter hardly depends on the share; few cases pull it towards none."""
    return float(np.sqrt(max(part, 0) / (whole + FEW_CASES)))


def text_statistics(text: str) -> list[float]:
    """The transformed statistics of a text, in the order of STATISTICS; all are finite, also for an empty text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kinds = np.bincount(_kinds()[np.minimum(codes, 0x3000)], minlength=6)
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    pairs = set(zip(words, words[1:], strict=False))
    filled, letters = len(codes) - int(kinds[SPACE]), int(kinds[LETTER] + kinds[CAPITAL])
    counts = np.bincount(np.minimum(codes, 0x3000))
    shares = counts[counts > 0] / max(len(codes), 1)
    return [
        float(np.log1p(len(words))),
        float(np.log1p(filled / max(len(words), 1))),
        float(np.log1p(len(words) / max(len(lines), 1))),
        _root_share(filled - letters, filled),
        _root_share(kinds[CAPITAL], letters),
        _root_share(kinds[DIGIT], filled),
        _root_share(kinds[MARK], filled),
        _root_share(kinds[SYMBOL], filled),
        _root_share(len(words) - len(set(words)), len(words)),
        _root_share(sum(map(str.__eq__, words, words[1:])), len(words)),
        _root_share(len(words) - 1 - len(pairs), len(words)),
        _root_share(len(lines) - len(set(lines)), len(lines)),
        float(-(shares * np.log2(shares)).sum()),
    ]


class Discriminant(NamedTuple):
    """Per class, poor and good: its mean, the inverse of its covariance's Cholesky factor, and its log-density at the mean with its share of texts."""

    means: np.ndarray
    whitening: np.ndarray
    offsets: np.ndarray

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """The chance that each row of statistics is good."""
        good, poor = (self.offsets[k] - 0.5 * np.square((statistics - self.means[k]) @ self.whitening[k].T).sum(axis=1) for k in (1, 0))
        return 1 / (1 + np.exp(np.clip(poor - good, -500, 500)))


def fit_discriminant(counts: np.ndarray, sums: np.ndarray, products: np.ndarray) -> Discriminant:
    """The discriminant of two classes from their numbers of texts, sums of statistics and sums of products.

    A class without texts gets the mean and covariance of the other; without any text, both are standard.
    """
    size = sums.shape[1]
    if not counts.sum():
        return Discriminant(np.zeros((2, size)), np.stack([np.eye(size)] * 2), np.zeros(2))
    means = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], sums.sum(axis=0) / counts.sum())
    scatter = products - counts[:, None, None] * means[:, :, None] * means[:, None, :]
    shared = scatter.sum(axis=0) / counts.sum()
    whitening, offsets = [], []
    for own, count in zip(scatter, counts, strict=True):
        covariance = (own + SHARED_WEIGHT * shared) / (count + SHARED_WEIGHT)
        covariance = (1 - RIDGE) * covariance + np.diag(RIDGE * np.diag(covariance) + 1e-3)
        factor = np.linalg.cholesky(covariance)
        whitening.append(np.linalg.inv(factor))
        offsets.append(np.log((count + 1) / (counts.sum() + 2)) - np.log(np.diag(factor)).sum())
    return Discriminant(means, np.stack(whitening), np.array(offsets))


def _class_sums(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of texts, sums and sums of products per class, added up by Spark: a few hundred numbers in all."""
    size = len(STATISTICS)

    def add(batches):
        totals = np.zeros((2, (size + 1) ** 2))
        for batch in batches:
            rows = np.stack([np.ones(batch.num_rows), *(batch.column(name).to_numpy() for name in STATISTICS)], axis=1)
            good = batch.column("quality").to_numpy() == 1
            totals += np.stack([(part.T @ part).ravel() for part in (rows[~good], rows[good])])
        quality, place = np.divmod(np.arange(totals.size), totals.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(quality), pa.array(place), pa.array(totals.ravel())], names=["quality", "place", "total"])

    added = labelled.mapInArrow(add, "quality long, place long, total double").groupBy("quality", "place").agg(F.sum("total").alias("total"))
    totals = np.zeros((2, (size + 1) ** 2))
    for row in added.collect():
        totals[row["quality"], row["place"]] = row["total"]
    totals = totals.reshape(2, size + 1, size + 1)
    return totals[:, 0, 0], totals[:, 0, 1:], totals[:, 1:, 1:]


def _fold():
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS


def score_quality(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Per document: whether it was held out from learning, its score from 0 (poor) to 1 (good), and the predicted label.

    labels: doc_id and quality (0, 1 or null). One fold of five is never learned
    from. Every text is measured once, whole. A null text counts as empty; an
    empty text is scored by its statistics like any other. Repeated rows are
    scored each for itself. With labels of one class only, all scores lean to
    it; without labels they are 0.5.
    """
    measured = stored(per_document(documents, ", ".join(f"{name} double" for name in STATISTICS), lambda texts: zip(*map(text_statistics, texts), strict=True)))
    usable = stored(labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where((F.col("quality").isin(0, 1)) & (_fold() != 0)).distinct())
    model = fit_discriminant(*_class_sums(join_stored(measured, usable, "doc_id")))

    def score(batches):
        for batch in batches:
            scores = model.scores(np.stack([batch.column(name).to_numpy() for name in STATISTICS], axis=1))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    scored = measured.mapInArrow(score, f"doc_id {measured.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select("doc_id", F.coalesce(_fold() == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
