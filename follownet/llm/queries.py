"""The operators applied to whole stored tables, as ``query(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from follownet.llm import (
    byte_bpe,
    contamination,
    embedding_dedup,
    filter_audit,
    licenses,
    line_dedup,
    quality,
    secret_scan,
    simhash_dedup,
    substring_dedup,
    token_counts,
    url_filter,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document to tokens and back."""
    return byte_bpe.round_trip(table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts the tokens of every document."""
    return token_counts.document_lengths(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def shared_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Drops the lines that many documents share."""
    return line_dedup.line_report(table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allows or blocks every page by its url."""
    return url_filter.judge_pages(table(spark, folder, "pages"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores the text quality of every document."""
    return quality.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups documents whose SimHash fingerprints differ in at most two bits."""
    return simhash_dedup.near_duplicates(table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Finds benchmark passages in every document."""
    return contamination.contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links embeddings with a cosine of 0.95 or more."""
    return embedding_dedup.near_duplicates(table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Removes passages of 13 words or more that an earlier document has."""
    return substring_dedup.passage_report(table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Finds license notices in every document."""
    return licenses.license_report(table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Finds credentials in every document."""
    return secret_scan.secret_report(table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Shows what five document filters remove in every order in which they can be applied."""
    return filter_audit.filter_report(table(spark, folder, "documents"), table(spark, folder, "labels"))
