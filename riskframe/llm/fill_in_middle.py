"""Rewrite texts for fill-in-the-middle training, and rebuild them.

A text is cut twice, between units (code points, unless another pattern is
given), into prefix, middle and suffix.  The middle moves to the end, behind
markers that tell a model which part it reads.  One match of the repeated unit
retains where every repetition ended: the number of ends is the length of the
text, and both cuts are looked up among them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
CODE_POINT = "."
# Percent of texts to rewrite, and percent of those that start with their suffix.
REWRITE_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20
# Repetitions that one match retains, at about 200 bytes each; longer texts take several matches.
MATCH_UNITS = 500_000


class UnitEnds:
    """Finds where the repetitions of a unit end in a text."""

    def __init__(self, unit: str, match_units: int = MATCH_UNITS):
        import regex
        self.match_units = match_units
        self.whole = regex.compile(f"({unit})*+", regex.DOTALL)
        self.some = regex.compile(f"({unit}){{1,{match_units}}}+", regex.DOTALL)

    def of(self, text: str) -> np.ndarray | list[int] | None:
        """The end of every unit, or None where the text isn't a sequence of units."""
        if len(text) <= self.match_units:
            match = self.whole.fullmatch(text)
            return match and match.ends(1)
        parts, at = [], 0
        while at < len(text):
            match = self.some.match(text, at)
            if match is None or match.end() == at:
                return None
            parts.append(np.array(match.ends(1)))
            at = match.end()
        return np.concatenate(parts)


def draws(doc_id: object, seed: int) -> list[int]:
    """Four 32-bit numbers that depend on the seed and the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    return [int(digest[at:at + 8], 16) for at in range(0, 32, 8)]


def rewrite(text: str, numbers: list[int], units: UnitEnds, rewrite_percent: int,
            suffix_first_percent: int) -> tuple[int | None, str, int | None, int | None, str]:
    """(units, form, length of the prefix, length of the middle, rewritten text)."""
    ends = units.of(text)
    n = None if ends is None else len(ends)
    if not n or numbers[2] % 100 >= rewrite_percent or any(m in text for m in MARKERS):
        return n, "plain", None, None, text
    first, last = sorted((numbers[0] % (n + 1), numbers[1] % (n + 1)))
    a, b = (int(ends[cut - 1]) if cut else 0 for cut in (first, last))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if numbers[3] % 100 < suffix_first_percent:
        return n, "spm", a, b - a, "".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return n, "psm", a, b - a, "".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def move_middles(docs: DataFrame, seed: int = 1, unit: str = CODE_POINT,
                 rewrite_percent: int = REWRITE_PERCENT,
                 suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """One row per document: doc_id, n (units), form, prefix_chars, middle_chars and output.

    ``form`` is psm (prefix, suffix, middle), spm (suffix, prefix, middle) or
    plain, where ``output`` is the text itself.  Plain are a share of the texts,
    empty ones, those that hold a marker, and those that aren't a sequence of
    ``unit`` (their n is null).  Lengths are in code points, null if plain.  The
    cuts follow from ``seed`` and doc_id, so a rerun repeats them, and rows that
    share a doc_id share them.  Null text counts as empty; other columns are
    ignored.
    """
    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = UnitEnds(unit)
        for batch in batches:
            rows = [rewrite(text.as_py() or "", draws(doc_id, seed), units, rewrite_percent,
                            suffix_first_percent)
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1),
                                            strict=True)]
            n, form, prefix, middle, output = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.record_batch(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(form, pa.string()),
                 pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
                 pa.array(output, pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        move, "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
              "output string")


def restored(output: Column, form: Column) -> Column:
    """The text before its middle was moved."""
    parts = F.split(output, "|".join(MARKERS), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
            .otherwise(output))
