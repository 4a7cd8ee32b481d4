"""The report job and the full refresh (ETL, then report).

A report bundle is a new folder ``risk_report_<yyyyMMdd_HHmm>`` under
``<root>/reports`` with one Parquet dataset per sheet: kpi_summary,
incidents, compliance_checks and department_risk.  Each dataset is one
distributed write; nothing is collected.  An earlier bundle is never
overwritten: if the minute's folder exists, the bundle takes the next free
``_<n>`` suffix.  The six chart datasets are written beside the bundle in
``risk_charts_<stamp>``.
"""

from __future__ import annotations

import datetime as _dt
import time
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import reports, totals
from riskframe.operators.totals import SharedTotals
from riskframe.plans.etl import JobPaths, etl_run, read_curated
from riskframe.plans.strategy import run_concurrently
from riskframe.sources import tables

BUNDLE_SCHEMA = "dataset string, row_count bigint"
REFRESH_SCHEMA = ("rows_processed bigint, quality_score double, datasets_written int, "
                  "etl_seconds double, report_seconds double")


def bundle_datasets(curated: dict[str, DataFrame], shared: SharedTotals) -> dict[str, DataFrame]:
    """The four sheets; only the two listings read the curated tables again."""
    return {"kpi_summary": reports.kpi_summary(totals.headline_values(shared)),
            "incidents": reports.incident_extract(curated["incidents"]),
            "compliance_checks": reports.compliance_extract(curated["compliance_checks"]),
            "department_risk": reports.renamed_risk(totals.department_risk(shared.incidents))}


def _new_folder(parent: str, stamp: str, first: DataFrame,
                first_name: str) -> tuple[str, int]:
    """Write ``first`` into a folder that did not exist; return the folder and row count."""
    n = 1
    while True:
        folder = f"{parent}/risk_report_{stamp}" + ("" if n == 1 else f"_{n}")
        try:
            return folder, tables.write_counted(first, f"{folder}/{first_name}")
        except AnalysisException as exc:
            if not tables.already_exists(exc):
                raise
        n += 1


def report_run(spark: SparkSession, curated: dict[str, DataFrame], reports_root: str,
               run_time: _dt.datetime | None = None) -> DataFrame:
    """Write the report bundle from curated tables; one row per dataset written.

    The first dataset claims a new folder; the rest of the bundle and the
    chart datasets are then written as concurrent jobs.
    """
    run_time = run_time or _dt.datetime.now()
    stamp = run_time.strftime("%Y%m%d_%H%M")
    shared = SharedTotals.of(*(curated[name] for name in (
        "incidents", "compliance_checks", "pipeline_runs")))
    datasets = bundle_datasets(curated, shared)
    names = list(datasets)
    folder, first_count = _new_folder(reports_root, stamp, datasets[names[0]], names[0])
    chart_folder = folder.replace("/risk_report_", "/risk_charts_")
    writes = {name: partial(tables.write_counted, datasets[name], f"{folder}/{name}")
              for name in names[1:]}
    charts = reports.chart_datasets(shared)
    writes.update({f"chart:{name}": partial(tables.write_counted, df.coalesce(1),
                                            f"{chart_folder}/{name}")
                   for name, df in charts.items()})
    counts = run_concurrently(writes)
    written = [(names[0], first_count)] + [(name, counts[name]) for name in names[1:]]
    return spark.createDataFrame(written, BUNDLE_SCHEMA)


def full_refresh_run(spark: SparkSession, source_dir: str, paths: JobPaths,
                     as_of: _dt.datetime, load_time: _dt.datetime | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """ETL, then the report on its freshly curated tables; no report if the ETL fails."""
    started = time.perf_counter()
    etl = etl_run(spark, source_dir, paths, as_of, load_time, fmt).first()
    etl_seconds = time.perf_counter() - started
    started = time.perf_counter()
    bundle = report_run(spark, read_curated(spark, paths), f"{paths.root}/reports").collect()
    report_seconds = time.perf_counter() - started
    return spark.createDataFrame(
        [(etl["rows_processed"], etl["quality_score"], len(bundle), float(etl_seconds),
          float(report_seconds))], REFRESH_SCHEMA)


# Reference SQL (DuckDB) over the raw tables: rows per bundle dataset.
REPORT_RUN_SQL = (
    "SELECT 'kpi_summary' AS dataset, CAST(9 AS BIGINT) AS row_count UNION ALL "
    "SELECT 'incidents', count(*) FROM incidents UNION ALL "
    "SELECT 'compliance_checks', count(*) FROM compliance_checks UNION ALL "
    "SELECT 'department_risk', count(*) FROM (SELECT DISTINCT department FROM incidents)")
