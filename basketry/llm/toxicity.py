"""Score texts for toxicity with two Kneser-Ney models, one of toxic and one of ordinary writing.

Both models predict the next character of a word from the five before it.
Each discounts its own counts and gives what is saved to one backoff model that
both share, learned from the words of all documents. A spelling that neither
class has seen thus changes nothing; only evidence of a class does. A
word's score is the difference of its log-likelihoods divided by its length.
A text is judged by the mean of all its words and by its most telling words,
weighted by a logistic fit on labelled texts that the counts have not seen.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.batches import per_document
from basketry.llm.joins import join_stored, stored
from basketry.llm.token_table import TokenTable, split_words

ORDER = 6
DISCOUNT = 0.75
PAD = "\x02"
TELLING_WORDS = (1, 3, 8)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _hashes(letters: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of the highest order that end at these letters, and of their contexts."""
    hashed = np.zeros(len(ends), dtype=np.uint64)
    for n in range(ORDER):
        hashed = hashed + (letters[ends - n] + np.uint64(1)) * _FACTOR ** np.uint64(n + 1)
    context = hashed - (letters[ends] + np.uint64(1)) * _FACTOR
    return hashed ^ hashed >> np.uint64(29), context ^ context >> np.uint64(29)


def _letters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the n-grams that end at each character of the words and word end, of their contexts, and the word of each."""
    start = PAD * (ORDER - 1)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
    ends = np.arange(lengths.sum()) + np.repeat(np.arange(1, len(words) + 1) * (ORDER - 1), lengths)
    grams, contexts = _hashes(_letters(start + (PAD + start).join(words) + PAD), ends)
    return grams, contexts, np.repeat(np.arange(len(words)), lengths)


def _looked_up(keys: np.ndarray, values: np.ndarray, probes: np.ndarray, missing: float) -> tuple[np.ndarray, np.ndarray]:
    """The value of each probe, and whether it is among the sorted keys."""
    if not len(keys):
        return np.full(len(probes), missing), np.zeros(len(probes), dtype=bool)
    at = np.minimum(np.searchsorted(keys, probes), len(keys) - 1)
    found = keys[at] == probes
    return np.where(found, values[at], missing), found


class ClassModels(NamedTuple):
    """Log-likelihood ratios, toxic over ordinary, of seen n-grams and, for unseen ones, of their contexts."""

    grams: np.ndarray
    ratios: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray
    weights: np.ndarray


def _gram_counts(words: DataFrame) -> DataFrame:
    """How often each n-gram of the highest order occurs in toxic and in ordinary texts, from the counts of distinct words."""

    def count(batches):
        for batch in batches:
            padded = [PAD * (ORDER - 1) + word + PAD for word in batch.column("word").to_pylist()]
            grams = pa.array([word[i : i + ORDER] for word in padded for i in range(len(word) - ORDER + 1)], pa.string())
            owners = pa.array(np.repeat(np.arange(len(padded)), [len(word) - ORDER + 1 for word in padded]))
            counted = pa.table({"gram": grams, "toxic": batch.column("toxic").take(owners), "ordinary": batch.column("ordinary").take(owners)})
            counted = counted.group_by("gram").aggregate([("toxic", "sum"), ("ordinary", "sum")]).select(["gram", "toxic_sum", "ordinary_sum"])
            yield from counted.rename_columns(["gram", "toxic", "ordinary"]).to_batches()

    return words.mapInArrow(count, "gram string, toxic long, ordinary long").groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _shared_backoff(grams: DataFrame) -> DataFrame:
    """Interpolated Kneser-Ney probability of each n-gram of the order below the highest, from continuation counts.

    A continuation count says in how many longer n-grams an n-gram occurs.
    """
    levels, level = {}, grams
    for n in range(ORDER - 1, 0, -1):
        levels[n] = level = stored(level.groupBy(F.substring("gram", 2, n).alias("gram")).agg(F.count("*").alias("n")))
    lower = None
    for n in range(1, ORDER):
        counts = levels[n].select("gram", "n", F.substring("gram", 1, n - 1).alias("context"), F.substring("gram", 2, n - 1).alias("ending"))
        totals = counts.groupBy("context").agg(F.sum("n").alias("total"), F.count("*").alias("followers"))
        known = counts.join(totals, "context")
        known = known.join(lower.withColumnsRenamed({"gram": "ending", "probability": "rest"}), "ending") if lower else known.withColumn("rest", F.lit(1 / 256))
        probability = (F.greatest(F.col("n") - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col("followers") * F.col("rest")) / F.col("total")
        lower = stored(known.select("gram", probability.alias("probability")))
    return lower


def fit_class_models(words: DataFrame) -> ClassModels:
    """Models of distinct words that occur so often in toxic and in ordinary texts, or in neither; unweighted as yet.

    Only n-grams of labelled texts are collected: others tell the classes apart no better than their contexts.
    """
    grams = stored(_gram_counts(words))
    backoff = _shared_backoff(grams).withColumnRenamed("gram", "ending")
    seen = grams.where("toxic + ordinary > 0").withColumn("ending", F.substring("gram", 2, ORDER - 1)).join(backoff, "ending")
    counts = seen.select("gram", "toxic", "ordinary", "probability").toArrow()
    letters = _letters("".join(counts["gram"].to_pylist()))
    keys, context_of = _hashes(letters, np.arange(1, counts.num_rows + 1) * ORDER - 1)
    contexts, of = np.unique(context_of, return_inverse=True)
    logs, saved = [], []
    for name in ("toxic", "ordinary"):
        n = np.asarray(counts[name])
        total = np.bincount(of, n, len(contexts))
        followers = np.bincount(of, n > 0, len(contexts))
        rest = np.where(total > 0, DISCOUNT * followers / np.maximum(total, 1), 1.0)
        own = np.maximum(n - DISCOUNT, 0) / np.maximum(total[of], 1)
        logs.append(np.log(own + rest[of] * np.asarray(counts["probability"])))
        saved.append(np.log(rest))
    order = np.argsort(keys)
    return ClassModels(keys[order], (logs[0] - logs[1])[order].astype(np.float32), contexts, (saved[0] - saved[1]).astype(np.float32), np.zeros(0))


def word_ratios(models: ClassModels, words: list[str]) -> np.ndarray:
    """Length-normalised log-likelihood ratio of each word."""
    grams, contexts, owners = _grams(words)
    ratios, found = _looked_up(models.grams, models.ratios, grams, 0.0)
    unseen = np.flatnonzero(~found)
    ratios[unseen] = _looked_up(models.contexts, models.backoffs, contexts[unseen], 0.0)[0]
    return (np.bincount(owners, ratios, len(words)) / np.bincount(owners, minlength=len(words))).astype(np.float32)


def text_features(table: TokenTable, texts: list[str]) -> np.ndarray:
    """Per text a constant, the mean ratio of its words and the means of its most telling ones; zeros for a text without words."""
    words, owners = split_words(pc.utf8_lower(pa.array(texts, pa.string())))
    ratios = table.tokens(table.number(words))[0].astype(np.float64)
    order = np.lexsort((-ratios, owners))
    totals = np.bincount(owners, minlength=len(texts))
    rank = np.arange(len(order)) - np.repeat(np.cumsum(totals) - totals, totals)
    features = [np.ones(len(texts)), np.bincount(owners, ratios, len(texts)) / np.maximum(totals, 1)]
    for most in TELLING_WORDS:
        telling = order[rank < most]
        features.append(np.bincount(owners[telling], ratios[telling], len(texts)) / most)
    return np.stack(features, axis=1)


def ratio_table(models: ClassModels) -> TokenTable:
    return TokenTable(lambda words: (word_ratios(models, words), np.ones(len(words), dtype=np.int64)), np.float32)


def fit_weights(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Logistic regression by Newton steps until they vanish; the penalty keeps separable labels finite."""
    weights, ridge = np.zeros(features.shape[1]), penalty * np.eye(features.shape[1])
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        curve = features.T * (chance * (1 - chance)) @ features + ridge
        step = np.linalg.solve(curve, features.T @ (labels - chance) - penalty * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


#: The weights are fitted on a fifth of each class's labelled texts, but on so many if the other half leaves them, and on a fifth of this bound at most.
MOST_LABELLED, FEWEST_LABELLED = 2_000, 10
FOLDS = 5


def _usable_labels(labels: DataFrame, most: int) -> DataFrame:
    """Labels outside the held-out fold, and whether the text serves to fit the weights; the n-grams of all others are counted.

    Of each class the texts with the smallest hashes are taken, so a class with two labelled texts has one on either side.
    """
    labels = stored(labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("doc_id").alias("draw")).where((F.col("toxic").isin(0, 1)) & (_fold() != 0)).distinct())
    limits = {0: None, 1: None}
    for row in labels.groupBy("toxic").count().collect():
        size = row["count"]
        share = min(max(1 / FOLDS, min(1 / 2, FEWEST_LABELLED / size)), most / FOLDS / size)
        limits[row["toxic"]] = labels.where(F.col("toxic") == row["toxic"]).agg(F.percentile_approx("draw", share, 10_000)).first()[0]
    weighs = F.when(F.col("toxic") == 1, F.col("draw") <= F.lit(limits[1])).otherwise(F.col("draw") <= F.lit(limits[0]))
    return stored(labels.select("doc_id", "toxic", weighs.alias("weighs")))


def _fold():
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS


def _word_counts(texts: DataFrame) -> DataFrame:
    """How often each lower-cased word occurs in toxic and in ordinary texts; words of texts with a null label are listed too."""

    def count(batches):
        for batch in batches:
            words, owners = split_words(pc.utf8_lower(batch.column("text")))
            counted = pa.table({"word": words, "toxic": batch.column("toxic").take(pa.array(owners))}).group_by(["word", "toxic"]).aggregate([([], "count_all")])
            yield from counted.select(["word", "toxic", "count_all"]).to_batches()

    parts = texts.select("text", "toxic").where("text is not null").mapInArrow(count, "word string, toxic int, n long")
    return parts.groupBy("word").agg(F.sum(F.expr("if(toxic = 1, n, 0L)")).alias("toxic"), F.sum(F.expr("if(toxic = 0, n, 0L)")).alias("ordinary"))


def fit(documents: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> ClassModels:
    """Fit both models on all labelled texts and the weights on a bounded sample apart from them, never on labels of the held-out fold.

    Without a toxic labelled text every score is close to 0.
    """
    usable = _usable_labels(labels, most)
    counted = join_stored(documents.select("doc_id", "text"), usable.where("not weighs").drop("weighs"), "doc_id", "left")
    models = fit_class_models(_word_counts(counted))
    sample = join_stored(documents.select("doc_id", "text"), usable.where("weighs"), "doc_id")
    table_of = ratio_tables(documents.sparkSession.sparkContext.broadcast(models))
    seen = per_document(sample, "toxic int, features array<double>", lambda texts, toxic: [toxic, list(text_features(table_of(), texts))], reads=["toxic"]).toPandas()
    if not seen["toxic"].sum():
        return models._replace(weights=np.array([-30.0, *[0.0] * (len(TELLING_WORDS) + 1)]))
    return models._replace(weights=fit_weights(np.stack(seen["features"]), seen["toxic"].to_numpy()))


def ratio_tables(models):
    """Opens one table of word ratios per task for a broadcast pair of models."""
    opened = []

    def table() -> TokenTable:
        if not opened:
            opened.append(ratio_table(models.value))
        return opened[0]

    return table


def score_documents(documents: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> DataFrame:
    """Per document: whether it was held out from learning, its score from 0 to 1, and the predicted label.

    labels: doc_id and toxic (0, 1 or null). most: the weights are fitted on at
    most about a fifth of so many labelled texts of each class. A null or empty text gets the score of a text
    without telling words. Repeated rows are scored each for itself.
    """
    models = documents.sparkSession.sparkContext.broadcast(fit(documents, labels, most))
    table_of = ratio_tables(models)
    measure = lambda texts: [1 / (1 + np.exp(-np.clip(text_features(table_of(), texts) @ models.value.weights, -30, 30)))]
    scored = per_document(documents, "score double", measure)
    return scored.select("doc_id", F.coalesce(_fold() == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
