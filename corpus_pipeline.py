"""Turn raw documents into training sequences, stage by stage.

Each stage reads what the one before has written, so a stopped run loses one
stage at most and every intermediate table can be inspected.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketry.llm import decontamination, near_copies, packing, quality, secret_scan
from basketry.session import scratch_folder


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the word rules or the fertility bands reject; a null text has no words and goes."""
    return quality.good_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; null and empty texts are in no group and stay."""
    return near_copies.without_near_copies(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages; null texts hold none and stay."""
    return decontamination.clean_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def free_of_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; null texts stay null."""
    return secret_scan.redact_documents(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the token ids of every document into sequences of binary lengths; a null text counts as empty."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_quality),
    ("near copies", one_of_each),
    ("benchmark decontamination", free_of_benchmarks),
    ("secret scan", free_of_secrets),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training sequences of the documents in a folder; every stage is kept in a new folder beside the checkpoints."""
    folder, docs = scratch_folder(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}", mode="errorifexists")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
