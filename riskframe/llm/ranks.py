"""Gapless numbering within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task numbers, on average.
ROWS_PER_BIN = 250_000


def gapless_ranks(df: DataFrame, group: str, order: list[str], name: str,
                  rows_per_bin: int = ROWS_PER_BIN) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each ``group``, in an order fixed by the ``order`` columns.

    Rows are hashed into bins on ``order``, numbered within their bin and moved
    up by the sizes of the bins before, so a group that holds a third of all
    rows is numbered by many tasks.  ``df`` is read twice: pass a stored table.
    """
    bins = max(1, -(-df.count() // rows_per_bin))
    df = df.withColumn("_bin", F.pmod(F.xxhash64(*order), F.lit(bins)))
    before = Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = df.groupBy(group, "_bin").agg(F.count("*").alias("_n")).withColumn(
        "_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = Window.partitionBy(group, "_bin").orderBy(*order)
    return (df.withColumn(name, F.row_number().over(within).cast("long") - 1)
            .join(offsets, [group, "_bin"])
            .withColumn(name, F.col(name) + F.col("_before")).drop("_bin", "_before"))
