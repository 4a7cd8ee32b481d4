"""Remove long word sequences that an earlier document already holds.

Two passes over the texts.  The first counts one representative of every window
in count-min sketches that Spark merges; merged counters can only overestimate,
so a window estimated to occur once does occur once.  The second pass hashes
only windows estimated repeated and finds the smallest document of each exactly.

The sketch grows with the corpus and lies in blocks, one task's memory each.
Representatives go to their block to be looked up; no task holds the whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.words import WordHash, mix, split_words, text_blocks

# Words of a window.
WINDOW = 50
# Bytes of text for each counter in one of the two rows of the sketch; about
# one representative comes from 80 bytes, so one counter in ten is taken.
BYTES_PER_CELL = 8
# Counters a row in one block of the sketch.
BLOCK_CELLS = 1 << 20
# What is sent to a block, in the order in which it is read.
COUNT, LOOK_UP, KNOWN = 0, 1, 2


def representatives(hashes: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """For every window the smallest hash among its half-length runs; equal windows share it.

    Neighbouring windows mostly have the same representative, which keeps the
    sketch far smaller than one with a counter for every window.
    """
    half = (window + 1) // 2
    runs = WordHash(11).windows(hashes, np.arange(max(len(hashes) - half + 1, 0)), half)
    span, least = 1, runs
    while 2 * span <= window - half + 1:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    rest = window - half + 1 - span
    return mix(np.minimum(least[starts], least[starts + rest]))


def _cells(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The counter of each key in either row of its block."""
    low, high = keys & np.uint64(0xFFFFF), keys >> np.uint64(20) & np.uint64(0xFFFFF)
    return (low % np.uint64(size)).astype(np.int64), (high % np.uint64(size)).astype(np.int64) + size


def _by_block(kind: int, blocks: np.ndarray, docs: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """One row for each block, with the documents and keys that go there."""
    order = np.argsort(blocks, kind="stable")
    names, first = np.unique(blocks[order], return_index=True)
    offsets = pa.array(np.r_[first, len(keys)].astype(np.int32))
    docs, keys = (pa.ListArray.from_arrays(offsets, pa.array(values[order].view(np.int64)))
                  for values in (docs, keys))
    return pa.record_batch([pa.array(names), pa.array(np.full(len(names), kind, np.int32)),
                            docs, keys], ["block", "kind", "docs", "keys"])


def _sketch_parts(blocks: int, window: int):
    """Send the representatives of each batch to the sketch, to be counted and looked up.

    A representative counts once a batch.  If several documents of the batch
    share it, it is known to be repeated and needs no counter, so a passage that a
    third of all documents hold does not crowd one block.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHash(7)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, data, offsets in text_blocks(batch.column(1)):
                words = split_words(data, offsets)
                starts = words.windows(window)
                if not len(starts):
                    continue
                keys = representatives(hasher.words(data, words), starts, window)
                docs = ids[row + words.rows()[starts]]
                for order in (np.arange(len(keys)), None):
                    order = np.lexsort((docs, keys)) if order is None else order
                    keys, docs = keys[order], docs[order]
                    new = np.r_[True, (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1])]
                    keys, docs = keys[new], docs[new]
                first = np.r_[True, keys[1:] != keys[:-1]]
                single = first & np.r_[first[1:], True]
                home = (keys >> np.uint64(40)).astype(np.int64) % blocks
                yield _by_block(COUNT, home[first], np.zeros(first.sum(), np.int64), keys[first])
                yield _by_block(LOOK_UP, home[single], docs[single], keys[single])
                yield _by_block(KNOWN, docs[~single] % blocks, docs[~single], keys[~single])
    return send


def _look_up(size: int):
    """Add up the counts of a block, which arrive first, and give the representatives repeated there."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, once, twice = None, None, None
        for batch in batches:
            found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
            for block, kind, docs, keys in zip(*batch.columns, strict=True):
                if block != current:
                    current = block
                    once, twice = np.zeros(2 * size, bool), np.zeros(2 * size, bool)
                kind, docs = kind.as_py(), docs.values.to_numpy()
                keys = keys.values.to_numpy().view(np.uint64)
                left, right = _cells(keys, size)
                if kind == COUNT:
                    at = np.sort(np.concatenate([left, right]))
                    twice[at[once[at]]] = True
                    twice[at[1:][at[1:] == at[:-1]]] = True
                    once[at] = True
                else:
                    repeated = twice[left] & twice[right] | (kind == KNOWN)
                    found.append((docs[repeated], keys[repeated]))
            docs, keys = (np.concatenate(parts) for parts in zip(*found, strict=True))
            yield pa.record_batch([pa.array(docs), pa.array(keys.view(np.int64))],
                                  ["doc_id", "key"])
    return look


def repeated_representatives(docs: DataFrame, window: int, cells: int | None = None) -> DataFrame:
    """(doc_id, keys): representatives that the merged sketch estimates to occur more than once.

    ``cells`` is the number of counters in each row of the sketch; by default it
    follows from the bytes of all texts.
    """
    if cells is None:
        cells = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BYTES_PER_CELL
    blocks = max(1, -(-cells // BLOCK_CELLS))
    size = max(1, min(cells, BLOCK_CELLS))
    parts = docs.where("doc_id IS NOT NULL").mapInArrow(
        _sketch_parts(blocks, window), "block long, kind int, docs array<long>, keys array<long>")
    return (parts.repartition("block").sortWithinPartitions("block", "kind")
            .mapInArrow(_look_up(size), "doc_id long, key long")
            .groupBy("doc_id").agg(F.collect_list("key").alias("keys")))


def _repeated_windows(window: int):
    """Windows whose representative is repeated, each with two independent hashes.

    Within a batch all but the smallest document of a window are settled at
    once, so a passage that a third of all documents hold costs each batch
    one row of the shuffle; settled ones keep no hash.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = WordHash(7), WordHash(101)
        for batch in batches:
            batch = batch.filter(batch.column(3).is_valid())
            ids, tags = batch.column(0).to_numpy(), batch.column(2).to_numpy().astype(np.int64)
            for row, data, offsets in text_blocks(batch.column(1)):
                words = split_words(data, offsets)
                starts = words.windows(window)
                if not len(starts):
                    continue
                hashes = one.words(data, words)
                keys = batch.column(3).slice(row, len(offsets) - 1).flatten().to_numpy()
                starts = starts[np.isin(representatives(hashes, starts, window),
                                        keys.view(np.uint64))]
                if not len(starts):
                    continue
                high = one.windows(hashes, starts, window).view(np.int64)
                low = two.windows(two.words(data, words), starts, window).view(np.int64)
                rows = words.rows()[starts]
                doc, place = ids[row + rows], tags[row + rows] << 32 | starts - words.first[rows]
                order = np.lexsort((doc, low, high))
                high, low, doc, place = high[order], low[order], doc[order], place[order]
                new = np.r_[True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])]
                first = doc[np.flatnonzero(new)[np.cumsum(new) - 1]]
                settled = doc > first
                yield pa.record_batch([
                    pa.array(high, pa.int64(), mask=settled),
                    pa.array(low, pa.int64(), mask=settled), pa.array(doc), pa.array(place)],
                    ["high", "low", "doc_id", "place"])
    return find


def repeated_places(docs: DataFrame, window: int = WINDOW, cells: int | None = None) -> DataFrame:
    """(doc_id, places): windows that a smaller doc_id also holds.

    A place is the number of the first word, below the tag of the text that it
    belongs to, as several rows may have the same doc_id.
    """
    keys = repeated_representatives(docs.select("doc_id", "text"), window, cells)
    found = docs.join(keys, "doc_id", "left").select("doc_id", "text", "tag", "keys").mapInArrow(
        _repeated_windows(window), "high long, low long, doc_id long, place long")
    settled = found.where("high IS NULL").select("doc_id", "place")
    same = Window.partitionBy("high", "low")
    later = (found.where("high IS NOT NULL").withColumn("first", F.min("doc_id").over(same))
             .where("doc_id > first").select("doc_id", "place"))
    return settled.union(later).groupBy("doc_id").agg(F.collect_list("place").alias("places"))


def _cut(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, tag, places in zip(*batch.columns, strict=True):
                words = (text.as_py() or "").encode().split()
                gone = np.zeros(len(words) + 1, np.int32)
                if places.is_valid:
                    at = places.values.to_numpy()
                    at = at[at >> 32 == tag.as_py()] & 0xFFFFFFFF
                    np.add.at(gone, at, 1)
                    np.add.at(gone, at + window, -1)
                keep = np.cumsum(gone)[:-1] == 0
                kept = b" ".join([w for w, k in zip(words, keep.tolist(), strict=True) if k])
                out.append((doc_id.as_py(), len(words), len(words) - int(keep.sum()),
                            kept.decode()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(
                    zip(*out, strict=True) if out else [[]] * 4,
                    (pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=True)],
                ["doc_id", "n_words", "n_removed", "text"])
    return cut


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW,
                             cells: int | None = None) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and the text that is left.

    Words are separated by ASCII white space and compared as they are.  Every
    word inside a run of ``window`` words that also occurs in a document with
    a smaller ``doc_id`` goes; runs are judged on the input, so the result does
    not depend on any order of removal.  Repeats within one document stay, and
    so do texts shorter than a window.  A null text counts as empty.  Rows with
    the same doc_id are compared with smaller ones each by itself; a row without
    one is neither cut nor compared.  What is left is joined by single spaces.
    Columns other than doc_id and text are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.hash("text").alias("tag"))
    places = repeated_places(docs, window, cells)
    return docs.join(places, "doc_id", "left").select("doc_id", "text", "tag", "places").mapInArrow(
        _cut(window), "doc_id long, n_words long, n_removed long, text string")


def text_sha256(column: str):
    """Lower-case hex digest of a text's UTF-8 bytes."""
    return F.sha2(F.col(column).cast("binary"), 256)
