"""Remove passages of three or more lines that the corpus already holds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

WINDOW_LINES = 3


def line_windows(docs: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """(doc_id, place, high, low): overlapping runs of lines as 128-bit hashes; blank lines don't count.

    A place is the number of the first line, below the tag of its text.
    """
    lines = F.filter(F.transform(F.split("text", "\n"), lambda x: F.trim(x)), lambda x: x != "")
    tag = F.shiftleft(F.hash("text").cast("long"), 32)
    docs = docs.select("doc_id", lines.alias("lines"), tag.alias("tag")).where(
        (F.size("lines") >= size) & F.col("doc_id").isNotNull())

    def window(start):
        return F.struct((F.col("tag") + start).alias("place"), F.array_join(
            F.slice("lines", start + 1, size), "\n").alias("run"))

    starts = F.sequence(F.lit(0), F.size("lines") - size)
    return docs.select("doc_id", F.inline(F.transform(starts, window))).select(
        "doc_id", "place", F.xxhash64("run").alias("high"), F.xxhash64(F.lit(1), "run").alias("low"))


def repeated_windows(docs: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """(doc_id, places): windows that also occur earlier, by doc_id and then by place in the text."""
    windows = line_windows(docs, size)
    first = (windows.groupBy("high", "low").agg(
        F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n"))
        .where("n > 1").drop("n"))
    return (windows.join(first, ["high", "low"]).where(F.struct("doc_id", "place") > F.col("first"))
            .groupBy("doc_id").agg(F.collect_list("place").alias("places")))


def _cut(size: int):
    @arrow_udf("text string, n_lines int, n_removed int")
    def cut(texts: pa.Array, tags: pa.Array, places: pa.Array) -> pa.Array:
        kept, counts, gone = [], [], []
        for text, tag, at in zip(texts, tags, places, strict=True):
            text = text.as_py()
            lines = (text or "").split("\n")
            filled = np.cumsum([bool(x.strip(" ")) for x in lines])
            covered = np.zeros(int(filled[-1]) + 1, bool)
            if at.is_valid:
                at = at.values.to_numpy()
                at = at[at >> 32 == tag.as_py()] & 0xFFFFFFFF
                covered[(at[:, None] + np.arange(1, size + 1)).ravel()] = True
            drop = covered[filled]
            kept.append(text if not drop.any() else "\n".join(
                [x for x, d in zip(lines, drop.tolist(), strict=True) if not d]))
            counts.append(int(filled[-1]))
            gone.append(int(covered.sum()))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(counts, pa.int32()), pa.array(gone, pa.int32())],
            ["text", "n_lines", "n_removed"])
    return cut


def remove_repeated_lines(docs: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """The documents with what is left of their text, and n_lines and n_removed behind it.

    A line goes if one of the windows of ``size`` consecutive lines that cover
    it occurs earlier in the corpus: in a document with a smaller doc_id, or
    further up in the same one.  Lines are compared without spaces at their
    ends; blank lines count for no window and go with the line before them.
    Windows are judged on the input.  Texts that share a doc_id come in an order
    that their hashes fix; a row without one is neither cut nor compared.  Texts
    with fewer lines than a window stay as they are, a null text stays null with
    no lines.  All other columns are kept, except earlier ones named n_lines and
    n_removed.
    """
    others = [F.col(f"d.`{c}`") for c in docs.columns
              if c not in ("doc_id", "text", "n_lines", "n_removed")]
    places = repeated_windows(docs, size).withColumnRenamed("places", "_places")
    cut = _cut(size)(F.col("d.text"), F.hash("d.text").cast("long"), F.col("_places"))
    return docs.alias("d").join(places, "doc_id", "left").select(
        "doc_id", *others, cut.alias("_cut")).select(
        "doc_id", *[F.col(f"`{c}`") for c in docs.columns
                    if c not in ("doc_id", "text", "n_lines", "n_removed")], "_cut.*")
