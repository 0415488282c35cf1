"""Corpus jobs over the tables of a folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketry.llm import decontamination, near_copies, packing, passages, personal_data, quality, quality_classifier, secret_scan, token_counts, toxicity, url_filter


def _tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents_of(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.scan_documents(documents_of(spark, folder))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of each document that an earlier one holds too."""
    return passages.repeated_passages(documents_of(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place and checksum of every training sequence of all documents."""
    return packing.pack_documents(documents_of(spark, folder), _tokenizer("byte_bpe_50k.json"), with_ids=False)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark text in every document."""
    return decontamination.find_passages(documents_of(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet")).drop("text_key")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document under the public 32k vocabulary."""
    return token_counts.count_tokens(documents_of(spark, folder), _tokenizer("piece_bpe_32k.model"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones."""
    return toxicity.score_documents(documents_of(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies.group_near_copies(documents_of(spark, folder))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages the address lists allow."""
    return url_filter.judge_pages(spark.read.parquet(f"{folder}/pages.parquet"), url_filter.RULES, url_filter.UNWANTED_SITES)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts, fertility and verdict of every document."""
    return quality.measure_documents(documents_of(spark, folder), _tokenizer("piece_bpe_32k.model"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return secret_scan.scan_documents(documents_of(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, learned from the labelled ones."""
    return quality_classifier.score_quality(documents_of(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
