"""Prepares a document table for language-model training.

``STAGES`` run in order, each on all that the one before kept.  Results are
written as Parquet to the session's shared folder between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from follownet.llm import byte_bpe, contamination, line_dedup, quality, simhash_dedup
from follownet.llm.queries import table, tokenizer_file
from follownet.session import new_run_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.  The held-out labels stay unseen, so they can measure this very model."""
    model = quality.fit(docs, table(spark, sf_dir, "labels"), ~quality.held_out())
    return quality.score(docs, model, "__score").where("__score >= 0.3").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    return line_dedup.drop_shared_lines(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash_dedup.drop_near_duplicates(docs, shingle=3, max_bits=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return contamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"), window=10)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return byte_bpe.encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken")).drop("text")


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("byte-level BPE encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents stored in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    folder = new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage={number}"
        stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
