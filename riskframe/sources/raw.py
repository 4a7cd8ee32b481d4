"""Reading raw exports and stored tables.

Sources are read by column name with their declared schema, never by
position or inference.  Parquet is the default; CSV exports are read as
text and cast by name, so a reordered header still binds correctly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructType

from riskframe.sources.schemas import INCIDENT_EXPORTS, POLICY_WEIGHTS, SOURCE_BY_NAME

CSV_NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")
CSV_TRUE = ("True", "true", "TRUE", "1")
CSV_FALSE = ("False", "false", "FALSE", "0")


def source_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def conform(df: DataFrame, schema: StructType,
            defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Bind ``df`` to ``schema`` by column name in one projection.

    Present columns are cast to the declared type; an absent column takes
    its declared default, or null when it has none.
    """
    present = set(df.columns)
    defaults = defaults or {}
    cols = []
    for fld in schema.fields:
        if fld.name in present:
            value = F.col(f"`{fld.name}`")
            if df.schema[fld.name].dataType != fld.dataType:
                value = value.cast(fld.dataType)
        else:
            value = F.lit(defaults.get(fld.name)).cast(fld.dataType)
        cols.append(value.alias(fld.name))
    return df.select(cols)


def read_parquet(spark: SparkSession, path: str, schema: StructType,
                 defaults: Mapping[str, object] | None = None) -> DataFrame:
    """A Parquet source bound by column name to ``schema`` (see :func:`conform`)."""
    return conform(spark.read.parquet(path), schema, defaults)


def read_csv(spark: SparkSession, path: str, schema: StructType,
             null_tokens: tuple[str, ...] = CSV_NULL_TOKENS,
             defaults: Mapping[str, object] | None = None) -> DataFrame:
    """A CSV export with a header, read as text and cast to ``schema`` by name.

    Text stays as it is, except that CSV cannot tell an empty text from a null:
    both become null.  In other columns the listed null tokens become null, flags
    accept True/False text, and a malformed number fails the job.  A column the file lacks takes its declared default, or null when it has none.
    Quoted fields may span lines, which makes Spark read each CSV file in one
    task: land large exports as many files, or as Parquet.
    """
    text = spark.read.option("header", True).option("multiLine", True).option(
        "escape", '"').csv(path)
    present = set(text.columns)
    defaults = defaults or {}
    cols = []
    for fld in schema.fields:
        if fld.name not in present:
            cols.append(F.lit(defaults.get(fld.name)).cast(fld.dataType).alias(fld.name))
            continue
        raw = F.col(f"`{fld.name}`")
        if isinstance(fld.dataType, StringType):
            cols.append(raw)
            continue
        value = F.when(~raw.isin(list(null_tokens)), raw)
        if isinstance(fld.dataType, BooleanType):
            value = (F.when(value.isin(list(CSV_TRUE)), F.lit(True))
                     .when(value.isin(list(CSV_FALSE)), F.lit(False)))
        else:
            value = value.cast(fld.dataType)
        cols.append(value.alias(fld.name))
    return text.select(cols)


def read_source(spark: SparkSession, source_dir: str, name: str,
                fmt: str = "parquet") -> DataFrame:
    """Read raw export ``name`` (incidents, compliance_checks or pipeline_runs)."""
    src = SOURCE_BY_NAME[name]
    path = source_path(source_dir, name, fmt)
    if fmt == "csv":
        return read_csv(spark, path, src.raw_schema, defaults=src.defaults)
    return read_parquet(spark, path, src.raw_schema, src.defaults)


def try_read_source(spark: SparkSession, source_dir: str, name: str,
                    fmt: str = "parquet") -> DataFrame | None:
    """Like :func:`read_source`, but ``None`` when the export does not exist."""
    try:
        return read_source(spark, source_dir, name, fmt)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def read_incident_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_parquet(spark, source_path(source_dir, "incident_exports"), INCIDENT_EXPORTS)


def read_policy_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_parquet(spark, source_path(source_dir, "policy_weights"), POLICY_WEIGHTS)
