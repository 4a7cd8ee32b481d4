"""Profiles of raw tables: what every column holds, before anything is loaded."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType

from riskframe.functions.expressions import WHITE_SPACE, nan_to_null


def column_values(df: DataFrame) -> DataFrame:
    """(column_name, kind, value, n): each distinct value of each column, as text, with its rows.

    Every column also has a null value with no rows, so that empty tables have columns too.
    """
    cells, columns = [], []
    for field in df.schema.fields:
        value, kind = F.col(field.name), "number"
        if isinstance(field.dataType, StringType):
            kind = "text"
        elif isinstance(field.dataType, BooleanType):
            kind = "flag"
        elif isinstance(field.dataType, DoubleType):
            # Adding zero makes a negative zero equal to zero.
            value = nan_to_null(value) + F.lit(0.0)
        cells.append(F.struct(F.lit(field.name).alias("column_name"), F.lit(kind).alias("kind"),
                              value.cast("string").alias("value")))
        columns.append((field.name, kind, None, 0))
    counted = df.select(F.inline(F.array(*cells))).groupBy("column_name", "kind", "value").agg(
        F.count("*").alias("n"))
    return counted.union(df.sparkSession.createDataFrame(columns, counted.schema))


def profile(df: DataFrame) -> DataFrame:
    """One row per column: gaps, distinct values, blanks, range and most frequent value.

    Values are counted before they meet, so a value that fills a third of the
    rows costs each task one row.  NaN counts as null.
    """
    value, kind, n = F.col("value"), F.col("kind"), F.col("n")
    text, number = kind == "text", F.when(kind == "number", value.cast("double"))
    known = value.isNotNull()
    top = F.min(F.when(known & (kind != "number"), F.struct((-n).alias("rank"), "value")))
    blank = F.btrim(value, F.lit(WHITE_SPACE)) == ""
    return column_values(df).groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(~known, n)), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_values"),
        F.sum(F.when(text, F.when(blank, n).otherwise(0))).alias("blank_count"),
        F.min(F.when(text, value)).alias("min_text"), F.max(F.when(text, value)).alias("max_text"),
        F.min(number).alias("min_number"), F.max(number).alias("max_number"), top.alias("top")
    ).select("column_name", "row_count", "null_count", "distinct_values", "blank_count", "min_text",
             "max_text", "min_number", "max_number", F.col("top.value").alias("top_value"),
             (-F.col("top.rank")).alias("top_count"))


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The profile of every column of several tables."""
    result = None
    for name, df in tables.items():
        part = profile(df).select(F.lit(name).alias("table_name"), "*")
        result = part if result is None else result.union(part)
    return result
