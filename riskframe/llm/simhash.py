"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Candidates come from the pigeonring principle.  Cut the 64 bits into a ring of
eight segments: if two fingerprints differ in at most ``max_bits`` bits, some
segment starts a chain of which the first n segments together differ in at
most n * max_bits / 8 bits, for every n.  At least 8 - max_bits segments are equal,
so a join on that many finds every pair; chains of four segments then discard
most of the others before the full count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components
from riskframe.plans.strategy import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
SEGMENTS = 8
# Segments of a chain: longer ones cost more than the count that they save.
CHAIN = 4
BITS_OF_BYTE = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of all word shingles, repeats included; a text without words gives zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(len(words) - shingle_words + 1, 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans),
                         np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 14):
        bits = np.unpackbits(hashes[at:at + (1 << 14)].astype(">u8").view(np.uint8))
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def _fingerprints(shingle_words: int):
    def give(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(
                np.array(prints, np.uint64).view(np.int64), pa.int64())], ["doc_id", "print"])
    return give


def chain_passes(differ: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether a chain within its budgets starts anywhere on the ring of segments."""
    ring = BITS_OF_BYTE[differ.view(np.uint8).reshape(-1, SEGMENTS)].astype(np.int64)
    sums = np.cumsum(np.concatenate([np.zeros((len(ring), 1), np.int64), ring, ring], 1), 1)
    passes = np.zeros(len(ring), bool)
    for start in range(SEGMENTS):
        chain = np.ones(len(ring), bool)
        for n in range(1, CHAIN + 1):
            chain &= (sums[:, start + n] - sums[:, start]) * SEGMENTS <= n * max_bits
        passes |= chain
    return passes


def near(prints: np.ndarray, to: np.uint64 | np.ndarray, max_bits: int) -> np.ndarray:
    """Which fingerprints differ from one, or from theirs, in at most ``max_bits`` bits.

    Only those that pass the chain test are counted.
    """
    differ = prints ^ to
    hit = np.zeros(len(prints), bool)
    maybe = np.flatnonzero(chain_passes(differ, max_bits))
    count = BITS_OF_BYTE[differ[maybe].view(np.uint8).reshape(-1, SEGMENTS)].sum(1)
    hit[maybe[count <= max_bits]] = True
    return hit


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect a bucket as all its near pairs would, at most one for each fingerprint.

    Searches from one fingerprint after another, only among those not yet
    reached, so a bucket of near copies takes about one pass and not all pairs.
    """
    left, links = prints, []
    while len(left) > 1:
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            hit = near(left, at, max_bits)
            links += [(int(at), int(x)) for x in left[hit]]
            frontier += list(left[hit])
            left = left[~hit]
    return links


def _bucket_links(max_bits: int):
    """Read rows sorted by key and link each bucket; a bucket may span several batches."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def of(keys, prints):
            cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            starts, ends = np.r_[0, cuts], np.r_[cuts, len(keys)]
            two = starts[ends - starts == 2]
            a, b = prints[two], prints[two + 1]
            ok = near(a, b, max_bits)
            pairs = [np.stack([a[ok], b[ok]], 1)]
            for s, e in zip(starts[ends - starts > 2], ends[ends - starts > 2], strict=True):
                pairs.append(np.array(spanning_links(prints[s:e], max_bits),
                                      np.uint64).reshape(-1, 2))
            pairs = np.concatenate(pairs).view(np.int64)
            return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if whole:
                yield of(keys[:whole], prints[:whole])
                keys, prints = keys[whole:], prints[whole:]
        if len(keys):
            yield of(keys, prints)
    return link


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints as all pairs within ``max_bits`` would."""
    equal = SEGMENTS - max_bits
    if not 0 < equal <= SEGMENTS:
        raise ValueError(f"max_bits must be 0 to {SEGMENTS - 1}")
    masks = [sum(0xFF << 8 * s for s in segments) for segments in
             combinations(range(SEGMENTS), equal)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("print", F.posexplode(F.array(*[F.lit(m).cast("long") for m in signed])))
    keyed = keyed.select(F.xxhash64("pos", F.col("print").bitwiseAND(F.col("col"))).alias("key"),
                         "print")
    return (keyed.repartition("key").sortWithinPartitions("key")
            .mapInArrow(_bucket_links(max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Words are separated by ASCII white space, with A to Z in lower case.  A
    text shorter than a shingle is one shingle; an empty or null one has
    fingerprint zero, which links like any other.  Documents whose fingerprints
    differ in at most ``max_bits`` bits belong together, directly or through
    others; component_id is the smallest doc_id of the group, the document's
    own if it stands alone.  Equal fingerprints are one node of the graph,
    however many documents share them.
    """
    prints = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                         .mapInArrow(_fingerprints(shingle_words), "doc_id long, print long"))
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = connected_components(near_links(nodes.select("print"), max_bits))
    nodes = nodes.join(roots, nodes["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("root"))
    groups = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    named = nodes.join(groups, "root").select("print", "component_id")
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
               max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest doc_id stays.

    Rows with the same doc_id stay or go together: they go if each of them has
    a near copy with a smaller doc_id.  A row without a doc_id has no place in
    the order and stays.
    """
    later = (near_duplicates(docs, shingle_words, max_bits).groupBy("doc_id")
             .agg(F.max("component_id").alias("first")).where("first < doc_id"))
    return docs.join(later.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
