"""Corpus jobs over the tables of a data folder.

Each takes ``(spark, data_dir)``, runs one operator over a whole table and returns a
compact form of its result: digests in place of texts, so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm.byte_bpe import bpe_codec, joined_ids
from depotflow.llm.line_dedup import drop_common_lines
from depotflow.llm.packing import pack_documents
from depotflow.llm.pii import pseudonym_key, pseudonymise
from depotflow.llm.quality_rules import judge_documents
from depotflow.llm.secret_scan import BASE_KINDS, find_secrets, written
from depotflow.llm.sharding import SHARDS, shard_documents
from depotflow.llm.simhash_dedup import near_duplicates
from depotflow.llm.source_divergence import source_divergence
from depotflow.llm.suffix_dedup import remove_earlier_passages
from depotflow.llm.tokenizer_alignment import token_correspondence
from depotflow.llm.url_filter import judge_urls
from depotflow.llm.vector_search import top_inner_products

#: Host and start of the path, with the verdict for what lies below.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Vectors become whole numbers at this many steps per unit, so that scores are exact.
VECTOR_STEPS = 64
#: Every n-th vector is a query.
QUERY_EVERY = 20


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(_documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document; shards hold equally many, give or take one."""
    placed = shard_documents(_documents(spark, data_dir), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    _, _, recode = bpe_codec(spark, _tokenizer_file("byte_bpe_50k.tiktoken"))
    coded = _documents(spark, data_dir).select("doc_id", recode("text").alias("coded")).select(
        "doc_id", "coded.*")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(joined_ids(F.col("ids")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats an earlier one, and a digest of what stays."""
    cut = remove_earlier_passages(_documents(spark, data_dir))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every query vector."""
    raw = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    usable = F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    vectors = raw.where(F.col("x").isNotNull() & usable).select(F.col("vec_id").alias("id"), F.transform(
        "x", lambda c: F.floor(c * VECTOR_STEPS).cast("long")).alias("vector"))
    found = top_inner_products(vectors, vectors.where(F.col("id") % QUERY_EVERY == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or else by its path template."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), URL_RULES)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether it is kept."""
    judged = judge_documents(_documents(spark, data_dir), ["doc_id"])
    return judged.select("document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept")


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with personal numbers, dates and addresses replaced by pseudonyms."""
    safe = pseudonymise(_documents(spark, data_dir), pseudonym_key(), ["doc_id"])
    return safe.select("document.doc_id", F.col("safe_text").alias("text"), "n_replaced")


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of every document's lines are common to ten documents, and a digest of the others."""
    cleaned = drop_common_lines(_documents(spark, data_dir), ["doc_id"], min_documents=10)
    return cleaned.select("document.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    packed = pack_documents(_documents(spark, data_dir), _tokenizer_file("byte_bpe_50k.tiktoken"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: how many of each kind, their places, and how many look live."""
    base = lambda s: s["kind"].isin(list(BASE_KINDS))
    count = lambda test: F.size(F.filter("spans", test)).cast("long")
    of_kind = lambda kind: count(lambda s: s["kind"] == kind).alias(f"n_{kind}")
    return find_secrets(_documents(spark, data_dir), ["doc_id"]).select(
        "document.doc_id", *[of_kind(kind) for kind in BASE_KINDS],
        F.sha2(written(F.filter("spans", base)), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
        count(lambda s: s["is_live"]).alias("n_live"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and what marks each source."""
    return source_divergence(_documents(spark, data_dir))


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual their links are."""
    return token_correspondence(_documents(spark, data_dir), _tokenizer_file("byte_bpe_50k.tiktoken"),
                                _tokenizer_file("piece_bpe_32k.model"))[0]
