"""Prepare a text corpus for training: filter, deduplicate, pseudonymise and pack.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps. ``run`` writes
every stage's result as Parquet and reads it back for the next, so a lost executor
costs no more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from depotflow.llm.columns import stage
from depotflow.llm.line_dedup import without_common_lines
from depotflow.llm.packing import pack_documents
from depotflow.llm.pii import pseudonym_key, without_personal_data
from depotflow.llm.quality_rules import keep_good_documents
from depotflow.llm.simhash_dedup import keep_one_of_each_group


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, or whose host does."""
    return keep_good_documents(docs)


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines out that ten or more documents share."""
    return without_common_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal numbers, dates and addresses by pseudonyms."""
    return without_personal_data(docs, pseudonym_key())


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [("quality", quality), ("lines", lines), ("near_duplicates", near_duplicates),
          ("personal_data", personal_data), ("packing", packing)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name)
    return docs
