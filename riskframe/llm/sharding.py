"""Rendezvous hashing of records over weighted shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.ranks import gapless_ranks
from riskframe.plans.strategy import materialize


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins the draw for a key: each wins in proportion to its weight.

    Every shard draws its own number from the key, so adding a shard moves only
    the keys that it wins, and removing one moves only the keys that it had.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive")

    def draw(shard: Column, weight: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((-F.log(uniform) / weight).alias("wait"), shard.alias("shard"))

    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight"))
                       for i, w in enumerate(weights)])
    return F.array_min(F.transform(shards, lambda s: draw(s["shard"], s["weight"])))["shard"]


def shard_documents(docs: DataFrame, weights: Sequence[float],
                    grown: Sequence[float] | None = None, key: str = "doc_id") -> DataFrame:
    """Place every document in a shard by its key alone, and number the documents of each shard.

    Returns the key, size (UTF-8 bytes of the text plus 16 for the record),
    text_crc32 (unsigned), shard, slot (gapless from 0 within the shard) and
    grown_shard, the shard under the weights ``grown`` (null without them).  A
    null text has no bytes; rows with the same key, or with none, share a
    shard.  Columns other than the key and text are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = materialize(docs.select(
        F.col(key), (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), rendezvous_shard(F.col(key), weights).alias("shard"),
        (rendezvous_shard(F.col(key), grown) if grown else F.lit(None).cast("int"))
        .alias("grown_shard")))
    return gapless_ranks(placed, "shard", [key, "text_crc32", "size"], "slot").select(
        key, "size", "text_crc32", "shard", "slot", "grown_shard")
