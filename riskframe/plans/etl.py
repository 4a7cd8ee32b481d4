"""The ETL job: load raw exports to staging, curate them, validate the result.

Tables in the store of a job::

    staging/<raw_incidents|raw_compliance|raw_pipeline_runs>
    curated/<incidents|compliance_checks|pipeline_runs>
    quality/check_ledger

Each stage switches its tables at once, so a job that fails or is killed
leaves those of the run before, and a rerun on the same input writes
identical tables.  A failed quality check is recorded in the ledger and never stops the run.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.expressions import timestamp_ntz
from riskframe.operators import curate, quality
from riskframe.sources import raw, tables
from riskframe.sources.schemas import SOURCE_BY_NAME, SOURCES

MANIFEST_SCHEMA = "table_name string, status string, row_count bigint"
CURATED_COUNTS_SCHEMA = "table_name string, row_count bigint"
ETL_RESULT_SCHEMA = "rows_processed bigint, quality_score double, duration_seconds double"


@dataclass(frozen=True)
class JobPaths:
    """The folder of one job and the tables stored there."""

    root: str

    def store(self, spark: SparkSession) -> tables.TableStore:
        return tables.TableStore(spark, self.root)


LEDGER = "quality/check_ledger"


def staging(name: str) -> str:
    return f"staging/{name}"


def curated(name: str) -> str:
    return f"curated/{name}"


def ingest_all(spark: SparkSession, source_dir: str, paths: JobPaths,
               load_time: _dt.datetime, fmt: str = "parquet") -> DataFrame:
    """Load each raw export into its staging table stamped with one load time.

    A missing export is skipped and reported; the others still load.
    Returns the manifest: table_name, status (loaded/skipped), row_count.
    """
    loads = {}
    for src in SOURCES:
        df = raw.try_read_source(spark, source_dir, src.source, fmt)
        if df is not None:
            loads[staging(src.staging)] = df.withColumn("ingested_at", timestamp_ntz(load_time))
    counts = paths.store(spark).commit(loads) if loads else {}
    manifest = [(s.staging, "loaded", counts[staging(s.staging)]) if staging(s.staging) in counts
                else (s.staging, "skipped", None) for s in SOURCES]
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


CURATORS = {
    "incidents": lambda df, as_of, load: curate.curate_incidents(df, as_of, load),
    "compliance_checks": lambda df, as_of, load: curate.curate_compliance_checks(df, load),
    "pipeline_runs": lambda df, as_of, load: curate.curate_pipeline_runs(df, load),
}


def curated_frame(spark: SparkSession, paths: JobPaths, source: str, as_of: _dt.datetime,
                  load_time: _dt.datetime) -> DataFrame:
    """Curation of one staging table, as a plan; fails if the staging table is absent."""
    src = SOURCE_BY_NAME[source]
    return CURATORS[source](paths.store(spark).read(staging(src.staging)), as_of, load_time)


def curate_all(spark: SparkSession, paths: JobPaths, as_of: _dt.datetime,
               load_time: _dt.datetime, checked: Mapping[str, Observation] | None = None
               ) -> DataFrame:
    """Write the three curated tables from staging; returns rows written per table.

    The observations in ``checked``, by table, count the rows that break each row
    rule while the table is written.
    """
    frames = {src.curated: curated_frame(spark, paths, src.source, as_of, load_time)
              for src in SOURCES}
    for name, broken in (checked or {}).items():
        frames[name] = frames[name].observe(broken, *quality.row_rule_counts(quality.SUITES[name]))
    return write_curated(spark, frames, paths)


def write_curated(spark: SparkSession, frames: dict[str, DataFrame], paths: JobPaths
                  ) -> DataFrame:
    """Replace the stored curated tables, all at once; returns rows written per table."""
    counts = paths.store(spark).commit({curated(name): df for name, df in frames.items()})
    return spark.createDataFrame([(name, counts[curated(name)]) for name in frames],
                                 CURATED_COUNTS_SCHEMA)


def read_curated(spark: SparkSession, paths: JobPaths) -> dict[str, DataFrame]:
    """The stored curated tables, all of the same commit; those never written are left out."""
    stored = paths.store(spark).read_all([curated(src.curated) for src in SOURCES])
    return {src.curated: stored[curated(src.curated)] for src in SOURCES
            if curated(src.curated) in stored}


def validate_curated(spark: SparkSession, paths: JobPaths,
                     checked: Mapping[str, Observation] | None = None) -> DataFrame:
    """Run both suites over the stored curated tables and store the check ledger.

    Tables whose writing was ``checked`` by :func:`curate_all` are only read for repeated ids.
    """
    frames = read_curated(spark, paths)
    counted = {name: broken.get for name, broken in (checked or {}).items()}
    ledger = (quality.validate_incidents(frames["incidents"], counted.get("incidents"))
              .select(F.lit("incidents").alias("suite"), "*")
              .unionByName(quality.validate_compliance(frames["compliance_checks"],
                                                       counted.get("compliance_checks"))
                           .select(F.lit("compliance_checks").alias("suite"), "*")))
    paths.store(spark).commit({LEDGER: ledger.coalesce(1)})
    return paths.store(spark).read(LEDGER)


def etl_run(spark: SparkSession, source_dir: str, paths: JobPaths, as_of: _dt.datetime,
            load_time: _dt.datetime | None = None, fmt: str = "parquet") -> DataFrame:
    """Ingest, curate and validate; one row of rows_processed, quality_score, duration_seconds.

    A skipped export is curated from the staging table an earlier run left;
    the run fails when there is none.
    """
    started = time.perf_counter()
    load_time = load_time or as_of
    manifest = ingest_all(spark, source_dir, paths, load_time, fmt).collect()
    processed = sum(r["row_count"] for r in manifest if r["status"] == "loaded")
    checked = {name: Observation() for name in quality.SUITES}
    curate_all(spark, paths, as_of, load_time, checked).collect()
    ledger = validate_curated(spark, paths, checked)
    score = quality.quality_overall([ledger.drop("suite")]).first()["overall_score"]
    duration = time.perf_counter() - started
    return spark.createDataFrame([(processed, float(score), float(duration))], ETL_RESULT_SCHEMA)


# Reference SQL (DuckDB) over the raw tables for the stable job outputs.
INGEST_MANIFEST_SQL = (
    "SELECT 'raw_incidents' AS table_name, 'loaded' AS status, count(*) AS row_count "
    "FROM incidents UNION ALL "
    "SELECT 'raw_compliance', 'loaded', count(*) FROM compliance_checks UNION ALL "
    "SELECT 'raw_pipeline_runs', 'loaded', count(*) FROM pipeline_runs")

CURATE_ALL_SQL = (
    "SELECT 'incidents' AS table_name, count(*) AS row_count FROM incidents UNION ALL "
    "SELECT 'compliance_checks', count(*) FROM compliance_checks UNION ALL "
    "SELECT 'pipeline_runs', count(*) FROM pipeline_runs")
