"""The training-data operators over a folder of tables, with production settings."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import (
    decontaminate, fill_in_middle, html_text, license_scan, line_dedup, packing, quality, sharding,
    simhash, substring_dedup, url_filter, vector_codes, vector_search)
from riskframe.plans.strategy import bounded_broadcast

SHARDS = 40
# Hosts, or sections of hosts, that are allowed or blocked with all their subdomains.
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/"))


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def word_tokenizer() -> str:
    """The vocabulary file for packing, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def line_dedup_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the line passages that the corpus holds earlier."""
    return line_dedup.remove_repeated_lines(
        _read(spark, source_dir, "documents").select("doc_id", "text"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article text of every page."""
    return html_text.extract_text(_read(spark, source_dir, "pages")).select(
        "page_id", "url", "text", "n_chars")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard and slot of every document among 40 equal shards, and its shard among 41."""
    placed = sharding.shard_documents(_read(spark, source_dir, "documents"), [1.0] * SHARDS,
                                      [1.0] * (SHARDS + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                         "grown_shard")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of at most 4096 tokens."""
    return packing.pack_documents(_read(spark, source_dir, "documents"), word_tokenizer())


def substring_dedup_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document and how many of them repeat a passage of an earlier one."""
    left = substring_dedup.remove_repeated_passages(_read(spark, source_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed",
                       substring_dedup.text_sha256("text").alias("kept_sha256"))


def quality_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents drawn as resembling those labelled good, with their log weight."""
    drawn = quality.resample(_read(spark, source_dir, "documents").select("doc_id", "text", "lang"),
                             _read(spark, source_dir, "labels"))
    return drawn.select("doc_id", "log_weight")


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return license_scan.scan_licenses(_read(spark, source_dir, "documents"))


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest others of every vector whose id is divisible by 20."""
    return vector_search.nearest_neighbours(_read(spark, source_dir, "embeddings"),
                                            F.col("vec_id") % 20 == 0)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it gives away."""
    return decontaminate.find_leaks(_read(spark, source_dir, "documents"),
                                    _read(spark, source_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_read(spark, source_dir, "documents"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page may be used, by the rule for its address or the links of its host."""
    return url_filter.judge_urls(_read(spark, source_dir, "pages"), URL_RULES)


def vector_code_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight-byte code of every vector, with its error and that of all vectors of its label."""
    codes, books = vector_codes.compress_vectors(_read(spark, source_dir, "embeddings"))
    by_label = bounded_broadcast(codes.groupBy(F.col("label").alias("of_label")).agg(
        F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))


def middles_moved(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document rewritten for fill-in-the-middle training, and of its way back."""
    moved = fill_in_middle.move_middles(_read(spark, source_dir, "documents"))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256)
        .alias("restored_sha256"))
