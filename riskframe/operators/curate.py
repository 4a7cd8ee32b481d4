"""Curation: staged raw rows to typed tables with derived fields.

Each function is one narrow projection (no shuffle) that keeps every input
row: nothing is trimmed, deduplicated or re-cased, so the quality checks
see the data exactly as it arrived.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions import expressions as E
from riskframe.sources.schemas import (
    CURATED_COMPLIANCE_CHECKS, CURATED_INCIDENTS, CURATED_PIPELINE_RUNS, DATE_FORMAT,
    OPEN_STATUSES, SEVERITY_SCORES)


def _load_time(df: DataFrame, load_time: _dt.datetime) -> F.Column:
    """Keep the staging stamp when present, else stamp with ``load_time``."""
    if "ingested_at" in df.columns:
        return F.col("ingested_at").cast("timestamp_ntz")
    return E.timestamp_ntz(load_time)


def _typed(columns: dict[str, F.Column], schema) -> list[F.Column]:
    """The columns of ``schema`` in order, each cast to its declared type."""
    return [columns[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]


def curate_incidents(raw: DataFrame, as_of: _dt.datetime,
                     load_time: _dt.datetime | None = None,
                     date_format: str = DATE_FORMAT) -> DataFrame:
    """Typed incidents with sla_breached, days_to_resolve, is_open, month, quarter, severity_score.

    ``sla_breached`` is 1 when a deadline exists and the resolution time (or
    ``as_of`` while unresolved) is later than the deadline's midnight: a row
    resolved on the deadline day is on time, one still open on that day at
    ``as_of`` past midnight is late.  The whole curation is one projection.
    """
    load_time = load_time or as_of
    created = E.parse_date_strict(F.col("created_date"), "created_date", date_format)
    deadline = E.parse_date_strict(F.col("sla_deadline"), "sla_deadline", date_format)
    resolved = E.parse_date_lenient(F.col("resolved_date"), date_format)
    finish = F.coalesce(resolved.cast("timestamp_ntz"), E.timestamp_ntz(as_of))
    columns = {name: F.col(name) for name in raw.columns}
    columns.update({
        "created_date": created,
        "sla_deadline": deadline,
        "resolved_date": resolved,
        "escalated": E.flag(F.col("escalated")),
        "repeat_incident": E.flag(F.col("repeat_incident")),
        "estimated_cost_usd": E.nan_to_null(F.col("estimated_cost_usd")),
        "ingested_at": _load_time(raw, load_time),
        "sla_breached": E.one_if(deadline.isNotNull()
                                 & (finish > deadline.cast("timestamp_ntz"))),
        "days_to_resolve": F.datediff(resolved, created),
        "is_open": E.one_if(E.in_set(F.col("status"), OPEN_STATUSES)),
        "month": E.month_label(created),
        "quarter": E.quarter_label(created),
        "severity_score": E.lookup(F.col("severity"), SEVERITY_SCORES),
    })
    return raw.select(_typed(columns, CURATED_INCIDENTS))


def curate_compliance_checks(raw: DataFrame, load_time: _dt.datetime,
                             date_format: str = DATE_FORMAT) -> DataFrame:
    """Typed compliance checks with month, passed (result exactly Pass) and normalized_score."""
    checked = E.parse_date_strict(F.col("check_date"), "check_date", date_format)
    score = E.nan_to_null(F.col("score"))
    columns = {name: F.col(name) for name in raw.columns}
    columns.update({
        "check_date": checked,
        "score": score,
        "repeat_finding": E.flag(F.col("repeat_finding")),
        "ingested_at": _load_time(raw, load_time),
        "month": E.month_label(checked),
        "passed": F.col("result").eqNullSafe("Pass").cast("int"),
        "normalized_score": score / 100,
    })
    return raw.select(_typed(columns, CURATED_COMPLIANCE_CHECKS))


def curate_pipeline_runs(raw: DataFrame, load_time: _dt.datetime,
                         date_format: str = DATE_FORMAT) -> DataFrame:
    """Typed pipeline runs with month and success (status exactly Success)."""
    ran = E.parse_date_strict(F.col("run_date"), "run_date", date_format)
    columns = {name: F.col(name) for name in raw.columns}
    columns.update({
        "run_date": ran,
        "duration_seconds": E.nan_to_null(F.col("duration_seconds")),
        "ingested_at": _load_time(raw, load_time),
        "month": E.month_label(ran),
        "success": F.col("status").eqNullSafe("Success").cast("int"),
    })
    return raw.select(_typed(columns, CURATED_PIPELINE_RUNS))


# Reference SQL (DuckDB) for the curated tables over the raw tables
# incidents, compliance_checks and pipeline_runs, with the snapshot and load
# time 2025-01-01 00:00:00.  Other reference SQL builds on these as CTEs.
CURATED_INCIDENTS_SQL = """
SELECT incident_id, created_date, sla_deadline, resolved_date, incident_type, severity, status,
       department, region, assigned_to, escalated, repeat_incident, estimated_cost_usd,
       description, ingested_at,
       CASE WHEN sla_deadline IS NOT NULL
             AND COALESCE(CAST(resolved_date AS TIMESTAMP), TIMESTAMP '2025-01-01 00:00:00')
                 > CAST(sla_deadline AS TIMESTAMP) THEN 1 ELSE 0 END AS sla_breached,
       CAST(resolved_date - created_date AS INTEGER) AS days_to_resolve,
       CASE WHEN status IN ('Open', 'In Progress', 'Escalated') THEN 1 ELSE 0 END AS is_open,
       strftime(created_date, '%Y-%m') AS month,
       CAST(year(created_date) AS VARCHAR) || 'Q' || CAST(quarter(created_date) AS VARCHAR)
           AS quarter,
       CASE severity WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3
                     WHEN 'Critical' THEN 4 END AS severity_score
FROM (
  SELECT incident_id,
         CAST(strptime(created_date, '%Y-%m-%d') AS DATE) AS created_date,
         CAST(strptime(sla_deadline, '%Y-%m-%d') AS DATE) AS sla_deadline,
         CAST(try_strptime(resolved_date, '%Y-%m-%d') AS DATE) AS resolved_date,
         incident_type, severity, status, department, region, assigned_to,
         CAST(escalated AS INTEGER) AS escalated,
         CAST(repeat_incident AS INTEGER) AS repeat_incident,
         CASE WHEN isnan(estimated_cost_usd) THEN NULL ELSE estimated_cost_usd END
             AS estimated_cost_usd,
         description,
         TIMESTAMP '2025-01-01 00:00:00' AS ingested_at
  FROM incidents)
"""

CURATED_COMPLIANCE_CHECKS_SQL = """
SELECT check_id, CAST(strptime(check_date, '%Y-%m-%d') AS DATE) AS check_date, department,
       policy_area, result,
       CASE WHEN isnan(score) THEN NULL ELSE score END AS score,
       auditor, findings_count, CAST(repeat_finding AS INTEGER) AS repeat_finding,
       TIMESTAMP '2025-01-01 00:00:00' AS ingested_at,
       strftime(CAST(strptime(check_date, '%Y-%m-%d') AS DATE), '%Y-%m') AS month,
       CASE WHEN result = 'Pass' THEN 1 ELSE 0 END AS passed,
       (CASE WHEN isnan(score) THEN NULL ELSE score END) / 100 AS normalized_score
FROM compliance_checks
"""

CURATED_PIPELINE_RUNS_SQL = """
SELECT run_id, CAST(strptime(run_date, '%Y-%m-%d') AS DATE) AS run_date, pipeline_name, status,
       records_processed,
       CASE WHEN isnan(duration_seconds) THEN NULL ELSE duration_seconds END AS duration_seconds,
       error_message,
       TIMESTAMP '2025-01-01 00:00:00' AS ingested_at,
       strftime(CAST(strptime(run_date, '%Y-%m-%d') AS DATE), '%Y-%m') AS month,
       CASE WHEN status = 'Success' THEN 1 ELSE 0 END AS success
FROM pipeline_runs
"""

CURATED_CTES = (f"WITH ci AS ({CURATED_INCIDENTS_SQL}),\n"
                f"cc AS ({CURATED_COMPLIANCE_CHECKS_SQL}),\n"
                f"cp AS ({CURATED_PIPELINE_RUNS_SQL})\n")


def with_curated(select_sql: str) -> str:
    """Prefix reference SQL with the curated-table CTEs ci, cc and cp."""
    return CURATED_CTES + select_sql
