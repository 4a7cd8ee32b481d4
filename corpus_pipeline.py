"""From raw documents to packed training sequences.

Each stage reads what the one before it kept, as a stored table.  All but the
last return documents with their columns; the last returns the packed pieces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import decontaminate, line_dedup, packing, quality, queries, simhash
from riskframe.session import work_root

# Words of the shortest benchmark item whose documents go; common phrases are no leak.
MIN_ITEM_WORDS = 5


def keep_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that do not resemble those labelled good."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return quality.resample(docs, labels).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of three or more lines that an earlier text holds; no document goes."""
    cut = line_dedup.remove_repeated_lines(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return simhash.keep_first(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item of at least ``MIN_ITEM_WORDS`` words."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet").where(
        F.regexp_count("text", F.lit(r"\S+")) >= MIN_ITEM_WORDS)
    leaks = decontaminate.find_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return packing.pack_documents(docs, queries.word_tokenizer())


STAGES = [
    ("quality", keep_quality),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each is stored under the session's work folder."""
    root = f"{work_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{root}/{number}_{name.replace(' ', '_')}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
