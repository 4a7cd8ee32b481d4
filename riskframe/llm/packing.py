"""Pack tokenised documents into fixed windows by non-negative least squares.

Only a histogram of piece lengths reaches the driver.  Combinations of up to
three lengths that fill a window are enumerated, repeat counts are solved
against the histogram by non-negative least squares and rounded down, and
what the histogram still holds is packed greedily, largest first.  The plan is
a short list of (combination, repeats); each piece finds its place in it from
its rank among the pieces of its length.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from riskframe.llm.ranks import gapless_ranks
from riskframe.plans.strategy import materialize

WINDOW = 4096
END_ID = 2
# Tokens of a length class: pieces count as the next multiple.
UNIT = 16
# Distinct words that a task remembers with their ids.
REMEMBERED_WORDS = 400_000
# Characters of the texts whose new words are tokenised together.
GROUP_CHARACTERS = 1 << 20
# Lines of lower-case Latin letters with punctuation behind: (line, letters, punctuation).
LATIN_WORDS = re.compile("^(([{}]+)([{}]*))$".format(
    "".join(c for c in map(chr, range(0x250)) if c.isalpha() and c.islower()),
    re.escape(string.punctuation)), re.MULTILINE)


class WordTokenizer:
    """Token ids of texts for a tokenizer that ignores case and drops white space.

    No token of such a vocabulary spans white space or joins letters with
    punctuation.  So a text's ids are those of its words in a row, each distinct
    word is tokenised once, and punctuation behind it apart.
    """

    def __init__(self, model: str):
        self.model, self.known = Tokenizer.from_str(model), {}
        self.whole = self.model.normalizer, self.model.pre_tokenizer
        # Lower-case letters need no normalising and are cut at white space alone.
        self.letters = None, pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.model.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Ids of lower-case Latin words: tokenised in long rows, cut after each last token."""
        rows = [" ".join(words[at:at + 500]) for at in range(0, len(words), 500)]
        self.model.normalizer, self.model.pre_tokenizer = self.letters
        encoded = self.model.encode_batch_fast(rows, add_special_tokens=False)
        self.model.normalizer, self.model.pre_tokenizer = self.whole
        ids = np.array([i for row in encoded for i in row.ids], "<u4")
        ends = (np.flatnonzero(self.last[ids]) + 1).tolist()
        whole = ids.tobytes()
        return [whole[4 * a:4 * b] for a, b in zip([0, *ends][:-1], ends, strict=True)]

    def _encode(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.model.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, new: set[str]) -> None:
        """Add the ids of new words: Latin stems in long rows, the punctuation behind them apart."""
        known, latin = self.known, LATIN_WORDS.findall("\n".join(new))
        tails = {tail for _, _, tail in latin}
        other = list(new.difference([word for word, _, _ in latin]).union(tails).difference(known))
        known.update(zip(other, self._encode(other), strict=True))
        stems = list({stem for _, stem, _ in latin}.difference(known))
        known.update(zip(stems, self._encode_letters(stems), strict=True))
        known.update([(word, known[stem] + known[tail]) for word, stem, tail in latin if tail])

    def ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text; new words of all of them are tokenised together."""
        # Lower case depends on the neighbours for these, and marks of special tokens have a case.
        texts = [t if "\u0130" in t or "\u03a3" in t or "<|" in t else t.lower() for t in texts]
        split = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        self._learn(set().union(*split).difference(self.known))
        for words in split:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")


def text_groups(texts: Iterable[str], characters: int = GROUP_CHARACTERS) -> Iterator[list[str]]:
    """Cut a list into runs of about so many characters; a longer text ends its run."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= characters:
            yield group
            group, size = [], 0
    yield group


def _pieces(model: str, window: int, end_id: int):
    """Tokenise documents and cut them into full windows and one remainder."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = WordTokenizer(model)
        for batch in batches:
            out = []
            texts = (text.as_py() or "" for text in batch.column(1))
            encoded = (ids for group in text_groups(texts) for ids in tokenizer.ids(group))
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded, strict=True):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), window):
                    part = ids[start:start + window]
                    out.append((doc_id, start, len(part), zlib.crc32(part.tobytes()), len(ids)))
            yield pa.record_batch([pa.array(c, pa.int64()) for c in (
                zip(*out, strict=True) if out else [[]] * 5)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
    return cut


def combinations_filling(units: int) -> np.ndarray:
    """All multisets of one to three lengths that add up to ``units``, padded with zeros."""
    a, b = np.meshgrid(np.arange(units + 1), np.arange(units + 1), indexing="ij")
    c = units - a - b
    keep = (a <= b) & (b <= c)
    return np.stack([a[keep], b[keep], c[keep]], 1)


def solve_nonnegative(matrix: np.ndarray, target: np.ndarray, rounds: int = 2000) -> np.ndarray:
    """Least squares with non-negative unknowns, by the active-set method of Lawson and Hanson."""
    x, active = np.zeros(matrix.shape[1]), np.zeros(matrix.shape[1], bool)
    enough = 1e-9 * max(1.0, float(np.abs(target).max(initial=0))) * len(target)
    for _ in range(rounds):
        gain = matrix.T @ (target - matrix @ x)
        gain[active] = -np.inf
        if gain.max() <= enough:
            break
        active[gain.argmax()] = True
        while True:
            at = np.flatnonzero(active)
            best = np.linalg.lstsq(matrix[:, at], target, rcond=None)[0]
            if best.min() > 0:
                x[:] = 0
                x[at] = best
                break
            low = best <= 0
            step = (x[at][low] / np.maximum(x[at][low] - best[low], 1e-300)).min()
            x[at] += step * (best - x[at])
            active[at[x[at] <= 1e-12 + 1e-12 * x.max()]] = False
            active[at[low & (x[at] <= 1e-9)]] = False
            x[~active] = 0
            if not active.any():
                break
    return x


def plan_windows(histogram: np.ndarray) -> list[tuple[list[int], int]]:
    """Cover a histogram of lengths 0..n exactly with (lengths that fit a window of n, repeats)."""
    units, left, plan = len(histogram) - 1, histogram.astype(np.int64).copy(), []
    combos = combinations_filling(units)
    combos = combos[((combos == 0) | (histogram[combos] > 0)).all(1)]
    if len(combos):
        matrix = np.zeros((units + 1, len(combos)))
        for column in combos.T:
            np.add.at(matrix, (column, np.arange(len(combos))), 1.0)
        repeats = solve_nonnegative(matrix[1:], histogram[1:].astype(float))
        for i in np.argsort(-repeats):
            lengths = [int(n) for n in combos[i] if n]
            need = np.bincount(lengths, minlength=units + 1)
            times = int(min(repeats[i] + 1e-6, (left[need > 0] // need[need > 0]).min()))
            if times > 0:
                plan.append((lengths, times))
                left -= times * need
    while left.any():
        lengths, room, free = [], units, left.copy()
        while room and free[1:room + 1].any():
            n = int(np.flatnonzero(free[:room + 1])[-1])
            take = int(min(free[n], room // n))
            lengths += [n] * take
            room, free[n] = room - take * n, free[n] - take
        need = np.bincount(lengths, minlength=units + 1)
        times = int((left[need > 0] // need[need > 0]).min())
        plan.append((lengths, times))
        left -= times * need
    return plan


def place_ranges(plan: list[tuple[list[int], int]]) -> list[tuple[int, int, int, int, int]]:
    """(class, first rank, ranks, first sequence, position) for every member of every combination."""
    used: dict[int, int] = {}
    ranges, sequence = [], 0
    for lengths, times in plan:
        for position, n in enumerate(lengths):
            ranges.append((n, used.get(n, 0), times, sequence, position))
            used[n] = used.get(n, 0) + times
        sequence += times
    return ranges


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW,
                   end_id: int = END_ID, unit: int = UNIT) -> DataFrame:
    """One row per piece: where its tokens lie in their document and in a training sequence.

    Returns doc_id, start and length (tokens of the document), ids_crc32 (over
    little-endian 32-bit ids), doc_tokens, sequence_id and offset.  Each text is
    tokenised whole, without special tokens, and ends with ``end_id``; a null
    or empty text is that one token.  Only documents longer than a window are
    cut.  The tokenizer must drop white space.  Columns other than doc_id and
    text are ignored; rows with the same doc_id are packed as separate texts.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = file.read()
    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _pieces(model, window, end_id),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")
    pieces = materialize(pieces.withColumn("units", F.ceil(F.col("length") / unit).cast("int")))
    histogram = np.zeros(window // unit + 1, np.int64)
    for row in pieces.groupBy("units").count().collect():
        histogram[row["units"]] = row["count"]
    ranges = docs.sparkSession.createDataFrame(
        place_ranges(plan_windows(histogram)),
        "units int, first_rank long, ranks long, first_sequence long, position int")
    by_class = ranges.groupBy("units").agg(F.sort_array(F.collect_list(F.struct(
        "first_rank", "ranks", "first_sequence", "position"))).alias("places"))
    ranked = gapless_ranks(pieces, "units", ["doc_id", "start", "ids_crc32"], "rank")
    place = F.filter("places", lambda p: (p["first_rank"] <= F.col("rank"))
                     & (F.col("rank") < p["first_rank"] + p["ranks"]))[0]
    placed = ranked.join(F.broadcast(by_class), "units").withColumn("place", place).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("place.first_sequence") + F.col("rank") - F.col("place.first_rank"))
        .alias("sequence_id"), F.col("place.position").alias("position"))
    before = (Window.partitionBy("sequence_id").orderBy("position")
              .rowsBetween(Window.unboundedPreceding, -1))
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop(
        "position")
