"""Select documents that resemble a target collection by importance resampling.

Two generative models of hashed n-grams, one of the target and one of the raw
corpus, give every document the logarithm of its likelihood ratio.  Adding
Gumbel noise and keeping the largest values draws documents without
replacement in proportion to that ratio.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from riskframe.llm.words import WordHash, mix, split_words, text_blocks
from riskframe.plans.strategy import materialize

BUCKETS = 1 << 16
# Languages get models of their own, so a sample with few texts of one language does
# not count against it; names are hashed, which bounds the models.
LANGUAGES = 16
# Labelled documents that the target model is fitted on, at most.
TARGET_DOCUMENTS = 20_000
# A language with fewer of them than this has no target model: its documents are neutral, as
# one long text on one subject would otherwise count against all others.
MIN_TARGET_DOCUMENTS = 10
# Occurrences in either model that count as no evidence yet.
PRIOR = 8.0
# Documents whose log ratio is above this count as drawn from the target.
LENIENCE = -5.0
SEED = 17


def gram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, row) of all runs of three bytes and, in buckets of their own, all pairs of words."""
    rows = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    wide = data.astype(np.uint64)
    three = wide[:-2] | wide[1:-1] << np.uint64(8) | wide[2:] << np.uint64(16)
    inside = rows[:-2] == rows[2:]
    hasher, words = WordHash(3), split_words(data, offsets)
    starts = words.windows(2)
    pairs = hasher.windows(hasher.words(data, words), starts, 2)
    shift = np.uint64(64 - 16)
    return (np.concatenate([(mix(three[inside]) >> shift).astype(np.int64),
                            (pairs >> shift).astype(np.int64) + BUCKETS]),
            np.concatenate([rows[:-2][inside], words.rows()[starts].astype(np.int32)]))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """n-grams of a task's documents by bucket: of all, and of those in the target.

    The buckets after those of the last language count the documents of each.
    """
    raw, target = (np.zeros(LANGUAGES * 2 * BUCKETS + LANGUAGES, np.int64) for _ in range(2))
    for batch in batches:
        language = batch.column(1).to_numpy()
        wanted = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
        raw[-LANGUAGES:] += np.bincount(language, minlength=LANGUAGES)
        target[-LANGUAGES:] += np.bincount(language[wanted], minlength=LANGUAGES)
        for row, data, offsets in text_blocks(batch.column(0)):
            buckets, rows = gram_buckets(data, offsets)
            buckets += language[row + rows] * 2 * BUCKETS
            for counts, of in ((raw, buckets), (target, buckets[wanted[row + rows]])):
                at, n = np.unique(of, return_counts=True)
                counts[at] += n
    at = np.flatnonzero(raw)
    yield pa.record_batch([pa.array(at), pa.array(raw[at]), pa.array(target[at])],
                          ["bucket", "raw", "target"])


def language(docs: DataFrame) -> Column:
    """The number of a document's language model; 0 for all where the table has no lang."""
    if "lang" not in docs.columns:
        return F.lit(0).cast("long")
    return F.pmod(F.xxhash64("lang"), F.lit(LANGUAGES))


def log_ratios(docs: DataFrame, labels: DataFrame, max_target: int = TARGET_DOCUMENTS
               ) -> np.ndarray:
    """Log of target over raw probability for each bucket, close to zero where little was seen.

    The raw count leaves out one occurrence, the one in the document that will
    be scored; otherwise a small corpus would hold its own words against it.
    """
    target = (labels.where("quality = 1").select("doc_id").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_target)
              .withColumn("target", F.lit(True)))
    marked = docs.select("doc_id", "text", language(docs).alias("language")).join(
        F.broadcast(target), "doc_id", "left").select(
        "text", "language", F.coalesce("target", F.lit(False)).alias("target"))
    counts = np.zeros((2, LANGUAGES * 2 * BUCKETS + LANGUAGES))
    for row in (marked.mapInArrow(_count, "bucket long, raw long, target long")
                .groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect()):
        counts[:, row[0]] = row[1:]
    raw, wanted = np.maximum(counts[:, :-LANGUAGES] - [[1], [0]], 0)
    modelled = np.repeat(counts[1, -LANGUAGES:] >= MIN_TARGET_DOCUMENTS, 2)
    ratios = np.zeros(len(raw))
    for number in np.flatnonzero(modelled):
        model = slice(number * BUCKETS, (number + 1) * BUCKETS)
        if wanted[model].sum():
            expected = raw[model] * (wanted[model].sum() / raw[model].sum())
            ratios[model] = np.log((wanted[model] + PRIOR) / (expected + PRIOR))
    return ratios


def log_weight(text: Column, model: Column, ratios) -> Column:
    """Log likelihood ratio of each text under the broadcast ratios of its language's buckets."""
    @arrow_udf("double")
    def weigh(texts: pa.Array, models: pa.Array) -> pa.Array:
        out, models = np.zeros(len(texts)), models.to_numpy()
        for row, data, offsets in text_blocks(texts):
            buckets, rows = gram_buckets(data, offsets)
            buckets += models[row + rows] * 2 * BUCKETS
            n = len(offsets) - 1
            out[row:row + n] = np.bincount(rows, ratios.value[buckets], n)
        return pa.array(out)
    return weigh(text, model)


def cutoff(keys: DataFrame, k: int, bins: int = 1000, enough: int = 10_000) -> tuple[float, int]:
    """The k-th largest (key, doc_id), exactly: counts in ever narrower ranges, then a short sort."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    while True:
        within = keys.where(F.col("key").between(low, high))
        width = (high - low) / bins
        if within.count() <= enough or low + width <= low:
            return tuple(within.orderBy(F.desc("key"), F.desc("doc_id")).limit(k).select(
                F.min("key"), F.min_by("doc_id", F.struct("key", "doc_id"))).first())
        bin_of = F.least(F.floor((F.col("key") - low) / width), F.lit(bins - 1))
        counts = dict(within.groupBy(bin_of).count().collect())
        for at in sorted(counts, reverse=True):
            if counts[at] >= k:
                edges = within.where(bin_of == at).agg(F.min("key"), F.max("key")).first()
                low, high = edges
                break
            k -= counts[at]


def resample(docs: DataFrame, labels: DataFrame, lenience: float = LENIENCE, seed: int = SEED,
             max_target: int = TARGET_DOCUMENTS) -> DataFrame:
    """The selected documents with all their columns, and log_weight in front of them.

    The target model is fitted on at most ``max_target`` documents that
    ``labels`` (doc_id, quality) calls good; the raw model counts every
    document.  As many documents are drawn as have a log ratio above
    ``lenience``.  Noise depends on doc_id and ``seed`` alone, so a rerun draws
    the same.  Texts that are null or without any n-gram have ratio 1 and pass
    as neutral; so does every document without labels, or in a language with
    fewer than ``MIN_TARGET_DOCUMENTS`` good ones.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, labels, max_target))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / 2.0**53
    noise = -F.log(-F.log(uniform))
    scored = docs.select(log_weight(F.col("text"), language(docs), ratios).alias("log_weight"),
                         *[F.col(f"`{c}`") for c in docs.columns if c != "log_weight"])
    keys = materialize(scored.select("doc_id", "log_weight").withColumn(
        "key", F.col("log_weight") + noise))
    k = keys.where(F.col("log_weight") > lenience).count()
    if not k:
        return scored.limit(0)
    key, doc_id = cutoff(keys, k)
    drawn = F.col("log_weight") + noise
    # Rows without a doc_id share their noise and come last among equals.
    last = F.lit(True) if doc_id is None else F.coalesce(F.col("doc_id") >= doc_id, F.lit(False))
    return scored.where((drawn > key) | (drawn == key) & last)
