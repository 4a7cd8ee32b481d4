"""The daily load: add raw files that arrived since the last run to the curated tables.

The store remembers which files are in its tables.  Rows and file names arrive
in one commit, so a run that fails leaves both as they were and the next one
loads its files.
"""

from __future__ import annotations

import datetime as _dt
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.plans.etl import CURATORS, curated
from riskframe.sources import raw
from riskframe.sources.schemas import SOURCES
from riskframe.sources.tables import TableStore, path_missing

LOADED = "loaded_files"
EVENT_DATES = {"incidents": "created_date", "compliance_checks": "check_date",
               "pipeline_runs": "run_date"}


def offered_files(spark: SparkSession, source_dir: str, source: str) -> list[str]:
    """Parquet files of an export in ``source_dir``: single files, or folders of part files."""
    try:
        files = spark.read.parquet(f"{source_dir}/{source}*.parquet").inputFiles()
        return [unquote(file) for file in files]
    except Exception as exc:
        if not path_missing(exc):
            raise
        return []


def load_new_files(store: TableStore, source_dir: str, as_of: _dt.datetime,
                   load_time: _dt.datetime | None = None) -> dict[str, int]:
    """Append the rows of all files not loaded before; returns the rows added per table.

    Files are known by their path: one that is offered again counts once.
    """
    spark, frames, names = store.spark, {}, []
    known = store.try_read(LOADED)
    loaded = set() if known is None else {r["path"] for r in known.select("path").collect()}
    for src in SOURCES:
        new = sorted(set(offered_files(spark, source_dir, src.source)) - loaded)
        if new:
            rows = raw.conform(spark.read.parquet(*new), src.raw_schema, src.defaults)
            frames[curated(src.curated)] = CURATORS[src.source](rows, as_of, load_time or as_of)
            names += [(src.source, path) for path in new]
    if not frames:
        return {}
    files = spark.createDataFrame(names, "source string, path string").coalesce(1)
    counts = store.commit(append=frames | {LOADED: files})
    return {name: counts[name] for name in frames}


def table_spans(store: TableStore) -> DataFrame:
    """Rows, first and last date of each curated table."""
    spans = None
    for src in SOURCES:
        table = store.try_read(curated(src.curated))
        if table is None:
            table = store.spark.createDataFrame([], src.curated_schema)
        date = EVENT_DATES[src.source]
        span = table.agg(F.lit(src.curated).alias("table_name"), F.count("*").alias("row_count"),
                         F.min(date).alias("first_date"), F.max(date).alias("last_date"))
        spans = span if spans is None else spans.union(span)
    return spans


TABLE_SPANS_SQL = """
SELECT 'incidents' AS table_name, count(*) AS row_count, CAST(min(created_date) AS DATE) AS first_date,
       CAST(max(created_date) AS DATE) AS last_date FROM incidents
UNION ALL SELECT 'compliance_checks', count(*), CAST(min(check_date) AS DATE),
                 CAST(max(check_date) AS DATE) FROM compliance_checks
UNION ALL SELECT 'pipeline_runs', count(*), CAST(min(run_date) AS DATE), CAST(max(run_date) AS DATE)
FROM pipeline_runs"""
