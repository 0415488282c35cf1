"""Find passages of benchmark items in documents and remove the documents that hold too many.

Every run of 13 benchmark words is an n-gram to look for. The n-grams are kept
in a broadcast hash table under their longest word, so a scan of a document's
words probes one key per word and builds a 13-word window only where the
longest word fits. Everything runs as Spark expressions in one pass.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13
#: A document is contaminated if at least one word in so many lies inside a benchmark n-gram.
ONE_WORD_IN = 20
#: N-grams that one scan looks for. Larger benchmarks are looked for in several scans, so a broadcast never exceeds this.
MOST_GRAMS = 1_000_000

_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, digits and all characters beyond ASCII, as written; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BREAKS), "")


def _joined(words: Column) -> Column:
    return F.translate(F.array_join(words, " "), _CAPITALS, _SMALL)


def benchmark_grams(benchmark: DataFrame) -> DataFrame:
    """Distinct n-grams per item with their longest word and its place. An item of fewer words is one n-gram."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("item_words")).where("size(item_words) > 0")
    starts = items.withColumn("start", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("item_words") - WINDOW + 1))))
    grams = starts.select("item_id", F.slice("item_words", F.col("start"), WINDOW).alias("gram_words"))
    longest = F.array_max(F.transform("gram_words", lambda word, at: F.struct(F.length(word).alias("length"), F.lower(word).alias("word"), at.alias("at"))))
    keyed = grams.select("item_id", _joined(F.col("gram_words")).alias("gram"), F.size("gram_words").alias("gram_size"), longest.alias("longest"))
    return keyed.select("item_id", "gram", "gram_size", F.col("longest.word").alias("anchor"), F.col("longest.at").alias("anchor_at")).distinct()


def _scan(documents: DataFrame, grams: DataFrame) -> DataFrame:
    """A row per document and found n-gram, and one for each document's first word or lack of words."""
    texts = documents.select("doc_id", F.monotonically_increasing_id().alias("row_id"), text_key(F.col("text")).alias("text_key"), words_of(F.col("text")).alias("words"))
    words = texts.select("*", F.posexplode_outer("words").alias("at", "word"))
    start = F.col("at") - F.col("anchor_at")
    window = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("gram_size"))
    hit = (F.lower("word") == F.col("anchor")) & (start >= 0) & (_joined(window) == F.col("gram"))
    found = words.join(F.broadcast(grams), hit, "left").where("gram is not null or at is null or at = 0")
    span = F.when(F.col("gram").isNotNull(), F.struct(start.alias("start"), (start + F.col("gram_size")).alias("end")))
    return found.select("doc_id", "row_id", "text_key", F.size("words").cast("long").alias("n_words"), span.alias("span"), "item_id")


def text_key(text: Column) -> Column:
    """Equal for equal texts; the verdict on a document depends on its text alone."""
    return F.struct(F.xxhash64(text), F.crc32(text), F.length(text))


def find_passages(documents: DataFrame, benchmark: DataFrame, most_grams: int = MOST_GRAMS) -> DataFrame:
    """Per document its words, the words inside benchmark n-grams, the items they come from and the verdict.

    Null and empty texts have no words and are clean; an empty benchmark finds
    nothing. Items that share an id count once. Repeated documents are judged
    each for itself.
    """
    grams = benchmark_grams(benchmark)
    slices = max(1, ceil(grams.count() / most_grams))
    scans = [_scan(documents, grams.where(F.pmod(F.xxhash64("gram"), F.lit(slices)) == part)) for part in range(slices)]
    found = scans[0]
    for scan in scans[1:]:
        found = found.unionByName(scan)
    texts = found.groupBy("row_id", "doc_id", "text_key").agg(F.max("n_words").alias("n_words"), F.collect_set("span").alias("spans"), F.collect_set("item_id").alias("items"))
    nothing = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("reached"))
    add = lambda sofar, span: F.struct(
        (sofar["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], sofar["reached"]))).alias("words"),
        F.greatest(sofar["reached"], span["end"]).alias("reached"),
    )
    return texts.select(
        "doc_id",
        "text_key",
        "n_words",
        F.aggregate(F.array_sort("spans"), nothing, add, lambda sofar: sofar["words"]).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
    ).withColumn("contaminated", F.expr(f"n_hit > 0 and {ONE_WORD_IN} * n_hit >= n_words"))


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows whose text is not contaminated, unchanged; null texts stay."""
    leaked = find_passages(documents, benchmark).where("contaminated").select(F.col("text_key").alias("leaked")).distinct()
    return documents.join(leaked, text_key(F.col("text")) == F.col("leaked"), "left_anti")
