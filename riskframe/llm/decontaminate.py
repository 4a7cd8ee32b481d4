"""Find benchmark questions in a corpus, also when their numbers and names were changed.

Numbers, names and units become typed placeholders, so a re-parameterised
question keeps its template.  Windows of the templates, and of the words
themselves without case, are joined by hash, and a match counts only if every
value of the question turned into one value throughout one version of it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.words import (
    WHITE_SPACE, RunHash, WordHash, Words, split_words, text_blocks)
from riskframe.plans.strategy import materialize

WINDOW = 8
# Share of an item's windows that a document must hold.
COVERAGE = 0.5
FILTER_BITS = 1 << 26

UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams pound pounds "
         "ounce ounces ml l liter liters litre litres second seconds minute minutes hour hours day "
         "days week weeks month months year years dollar dollars euro euros cent cents percent "
         "degrees mph kmh watt watts volt volts").split()

_BYTES = np.arange(256)
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) & (_BYTES < 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
# Points and commas belong to numbers; elsewhere they are no part of a word.
_SEPARATOR = WHITE_SPACE | ((_BYTES < 128) & ~_LETTER & ~_DIGIT & (_BYTES != 46) & (_BYTES != 44))
_FOLD = np.where(_LETTER, _BYTES | 32, np.where((_BYTES == 46) | (_BYTES == 44), 0, _BYTES))
NUMBER, NAME, UNIT = 1, 2, 3
# Keeps hashes of the words themselves apart from those of templates.
EXACT = np.uint64(0x9E3779B97F4A7C15)


def split_text(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words without punctuation; points and commas count only within a number."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    number = np.zeros(len(data), bool)
    number[1:-1] = _DIGIT[data[:-2]] & _DIGIT[data[2:]]
    blank = ((data == 46) | (data == 44)) & ~(number & ~edge[:-1] & ~edge[1:])
    # Signs of Latin-1 but for the letters among them, then curly quotes, dashes and the like.
    at = np.flatnonzero(data[:-1] == 0xC2)
    at = at[~np.isin(data[at + 1], [0xAA, 0xB5, 0xBA])]
    blank[at] = blank[at + 1] = True
    at = np.flatnonzero(data[:-2] == 0xE2)
    at = at[data[at + 1] == 0x80]
    blank[at] = blank[at + 1] = blank[at + 2] = True
    return split_words(np.where(blank, np.uint8(32), data), offsets, _SEPARATOR)


def _word_kinds(data: np.ndarray, words: Words, values: np.ndarray, units: np.ndarray
                ) -> np.ndarray:
    """NUMBER, UNIT or NAME for words that may change, 0 for plain ones."""
    first = data[words.starts]
    # A capital starts a name; so do the two-byte capitals of Latin-1.
    second = data[np.minimum(words.starts + 1, len(data) - 1)] if len(data) else first
    capital = (_LETTER[first] & (first < 97)) | ((first == 0xC3) & (second < 0x9F))
    return np.select([_DIGIT[first], np.isin(values, units), capital], [NUMBER, UNIT, NAME], 0)


def _windows(window: int, wanted=None, lengths: Sequence[int] = ()):
    """Windows of a batch of (id, text, text in lower case), as they are and as templates.

    ``exact`` marks windows of the words themselves, ``typed`` the places that
    have a template too.  Without ``wanted``, a bit set of the hashes worth
    keeping, a text shorter than a window is a window of its own; with it, so are
    runs of as many words as ``lengths`` names, once for each text.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, runs = WordHash(23, _FOLD), RunHash(29)
        names = np.frombuffer("\n".join(UNITS).encode(), np.uint8)
        units = hasher.words(names, split_text(names, np.array([0, len(names)])))
        for batch in batches:
            ids = batch.column(0)
            for row, data, offsets in text_blocks(batch.column(1), 1 << 18):
                _, lower, lower_offsets = next(text_blocks(
                    batch.column(2).slice(row, len(offsets) - 1), 1 << 62))
                words = split_text(lower, lower_offsets)
                values = hasher.words(lower, words)
                kind = _word_kinds(data, split_text(data, offsets), values, units)
                starts = words.windows(window)
                slots = np.concatenate([[0], np.cumsum(kind > 0)])
                typed = 2 * (slots[starts + window] - slots[starts]) <= window
                template = np.where(kind > 0, kind.astype(np.uint64), values)
                if wanted is None:
                    size = np.diff(words.first)
                    short = words.first[:-1][(size > 0) & (size < window)]
                    sizes = size[(size > 0) & (size < window)]
                else:
                    parts = [words.windows(n) for n in lengths]
                    short = np.concatenate([starts[:0], *parts])
                    sizes = np.repeat(np.array(lengths, np.int64), [len(part) for part in parts])
                hashes = np.concatenate([
                    runs.runs(template, starts[typed], starts[typed] + window),
                    runs.runs(values, starts, starts + window) ^ EXACT,
                    runs.runs(values, short, short + sizes) ^ EXACT])
                exact = np.arange(len(hashes)) >= typed.sum()
                whole = np.arange(len(hashes)) >= typed.sum() + len(starts)
                starts, typed = (np.concatenate([starts[typed], starts, short]),
                                 np.concatenate([typed[typed], typed, np.zeros(len(short), bool)]))
                if wanted is not None:
                    at = (hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                    keep = np.flatnonzero((wanted.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1)
                    order = np.lexsort((hashes[keep], words.rows()[starts[keep]], whole[keep]))
                    keep = keep[order]
                    rows = words.rows()[starts[keep]]
                    again = np.zeros(len(keep), bool)
                    again[1:] = (whole[keep][1:] & whole[keep][:-1] & (rows[1:] == rows[:-1])
                                 & (hashes[keep][1:] == hashes[keep][:-1]))
                    keep = keep[~again]
                    starts, hashes = starts[keep], hashes[keep]
                    exact, typed, whole = exact[keep], typed[keep], whole[keep]
                rows = words.rows()[starts]
                # Texts held as a whole have no changed values to compare.
                spans = np.where(whole[:, None], 0, starts[:, None] + np.arange(window))
                marks = (kind[spans] > 0) & ~whole[:, None]
                slots = pa.ListArray.from_arrays(
                    np.concatenate([[0], np.cumsum(marks.sum(1))]).astype(np.int32),
                    pa.array(values[spans][marks].view(np.int64), pa.int64()))
                yield pa.record_batch([ids.take(pa.array(row + rows)),
                                       pa.array((starts - words.first[rows]).astype(np.int32)),
                                       pa.array(hashes.view(np.int64)), pa.array(exact),
                                       pa.array(typed), slots,
                                       pa.array(np.diff(words.first)[rows].astype(np.int32))],
                                      ["id", "pos", "hash", "exact", "typed", "slots", "n_words"])
    return find


def _places(window: int) -> Column:
    """The places in a document that a matching window may belong to, as (kind, number).

    Windows of one occurrence share the distance between their positions in the
    document and in the item.  Words put in or left out shift it, so half
    overlapping bands of distances, half as wide as the item is long, count as
    places too; the next copy of the item lies further off.  The last two places
    are the whole document, with all windows and with those of templates.
    """
    shift = F.col("pos") - F.col("item_pos")
    half = F.ceil((F.col("n_exact") + window - 1) / 4)
    band = F.floor(shift / half)
    places = [(0, shift), (1, band - F.pmod(band, F.lit(2))),
              (1, band - F.pmod(band + 1, F.lit(2))), (2, F.lit(0)),
              (3, F.when(~F.col("exact"), 0))]
    return F.filter(
        F.array(*(F.struct(F.lit(kind).alias("kind"), number.cast("long").alias("number"))
                  for kind, number in places)), lambda p: p["number"].isNotNull())


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
               coverage: float = COVERAGE) -> DataFrame:
    """Pairs of a document and a benchmark item it holds: doc_id, item_id, coverage, n_changed.

    Texts are compared word by word without case and punctuation.  Words that
    start with a digit or a capital, and units of measurement, are slots: they
    may also have changed, if the document writes names with a capital as the
    item does.  A document holds an item if it has at least ``coverage`` of the
    item's windows of ``window`` words, and each slot value of the item became a
    single value there; ``n_changed`` counts the values that differ.  This is
    judged for every occurrence, also with some words more or fewer in between,
    and for the whole document, which may hold an item in pieces; the one with
    the largest coverage and then the fewest changes is returned.

    Windows with more slots than plain words say too little once their slots
    change, so they count only word for word.  The coverage is the larger share
    of all windows held word for word and of the others held either way.  An item
    of fewer words than a window is held where all its words stand in order, even
    if it is a single word.  Null and empty texts match nothing.  Other columns
    are ignored.
    """
    shape = ("id long, pos int, hash long, exact boolean, typed boolean, slots array<long>, "
             "n_words int")
    items = materialize(
        benchmark.select(F.col("item_id").cast("long"), "text", F.lower("text").alias("lower"))
        .mapInArrow(_windows(window), shape)
        .withColumnsRenamed({"id": "item_id", "pos": "item_pos", "slots": "item_slots"}))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    byte = F.shiftright(F.col("hash").bitwiseAND(FILTER_BITS - 1), 3)
    bit = F.call_function("shiftleft", F.lit(1), F.col("hash").bitwiseAND(7).cast("int"))
    for row in items.groupBy(byte.alias("at")).agg(F.bit_or(bit).alias("bits")).toLocalIterator():
        bits[row["at"]] = row["bits"]
    lengths = [row["n_words"] for row in
               items.where(F.col("n_words") < window).select("n_words").distinct().collect()]
    wanted = docs.sparkSession.sparkContext.broadcast(bits)
    found = materialize(
        docs.select(F.col("doc_id").cast("long"), "text", F.lower("text").alias("lower"))
        .mapInArrow(_windows(window, wanted, lengths), shape)
        .select(F.col("id").alias("doc_id"), "pos", "hash", "slots"))
    total = items.groupBy("item_id").agg(F.count_if("exact").alias("n_exact"),
                                         F.count_if(~F.col("exact")).alias("n_typed"))
    pairs = found.join(items, "hash").join(total, "item_id").withColumn(
        "slots", F.when(F.col("exact"), F.col("item_slots")).otherwise(F.col("slots")))
    pairs = pairs.withColumn("place", F.explode(_places(window)))
    place = ["doc_id", "item_id", "place"]
    held = (pairs.groupBy(*place, "item_pos")
            .agg(F.bool_or("exact").alias("exact"), F.bool_or("typed").alias("typed"))
            .groupBy(*place)
            .agg(F.count_if("exact").alias("exact"), F.count_if("typed").alias("typed")))
    held = held.join(total, "item_id").withColumn("coverage", F.greatest(
        F.try_divide("exact", "n_exact"), F.try_divide("typed", "n_typed")))
    held = held.where(F.col("coverage") >= coverage)
    values = (pairs.select(*place, F.inline(F.arrays_zip(F.col("item_slots").alias("was"),
                                                         F.col("slots").alias("now"))))
              .groupBy(*place, "was")
              .agg(F.min("now").alias("low"), F.max("now").alias("high"))
              .groupBy(*place)
              .agg(F.max(F.col("low") != F.col("high")).alias("mixed"),
                   F.count_if((F.col("low") != F.col("was"))).alias("n_changed")))
    best = F.min(F.struct((-F.col("coverage")).alias("rank"),
                          F.coalesce("n_changed", F.lit(0)).alias("n_changed")))
    return (held.join(values, place, "left").where("NOT coalesce(mixed, false)")
            .groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", (-F.col("best.rank")).alias("coverage"), "best.n_changed"))
