"""Measures evaluated at the dashboard's department-by-month grain.

Null departments and null months are groups of their own.  Calendar
month-over-month change works on the aggregated monthly counts, so its
window partitions hold one row per month, never raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions import measures as M
from riskframe.functions.expressions import month_index, rows
from riskframe.operators.curate import with_curated

GRAIN = ("department", "month")


def _by_grain(df: DataFrame, name: str, measure: M.Measure, grain=GRAIN) -> DataFrame:
    return M.evaluate(df, {name: measure}, list(grain))


def total_incidents(incidents: DataFrame) -> DataFrame:
    """Incident rows per department and month."""
    return _by_grain(incidents, "total_incidents", M.total_incidents)


def sla_breach_rate(incidents: DataFrame) -> DataFrame:
    """Percent of rows with sla_breached = 1 per department and month, unrounded."""
    return _by_grain(incidents, "sla_breach_rate", M.sla_breach_rate)


def avg_compliance_score(checks: DataFrame) -> DataFrame:
    """Mean non-null score per department and check month, unrounded."""
    return _by_grain(checks, "avg_compliance_score", M.avg_compliance_score)


def mttr_days(incidents: DataFrame) -> DataFrame:
    """Mean non-null days_to_resolve per department and month."""
    return _by_grain(incidents, "mttr_days", M.mttr_days)


def escalation_rate(incidents: DataFrame) -> DataFrame:
    """Percent of rows with escalated = 1 per department and month, unrounded."""
    return _by_grain(incidents, "escalation_rate", M.escalation_rate)


def run_success_rate(runs: DataFrame) -> DataFrame:
    """Percent of runs with status exactly Success per pipeline and run month."""
    return _by_grain(runs, "pipeline_success_rate", M.run_success_rate,
                     ("pipeline_name", "month"))


def policy_violation_rate(checks: DataFrame) -> DataFrame:
    """Percent of checks with result exactly Fail per department and month, unrounded."""
    return _by_grain(checks, "policy_violation_rate", M.policy_violation_rate)


def repeat_incident_rate(incidents: DataFrame) -> DataFrame:
    """Percent of rows with repeat_incident = 1 per department and month, unrounded."""
    return _by_grain(incidents, "repeat_incident_rate", M.repeat_incident_rate)


def avg_resolution_cost(incidents: DataFrame) -> DataFrame:
    """Mean non-null cost of Resolved or Closed rows, for every group that has incidents."""
    return _by_grain(incidents, "avg_resolution_cost", M.avg_resolution_cost)


def risk_index(incidents: DataFrame) -> DataFrame:
    """Risk index formula per department and month, unrounded; null without a severity score."""
    return _by_grain(incidents, "risk_index", M.risk_index)


def mom_change(incidents: DataFrame, group_by: str = "department") -> DataFrame:
    """Change of each group's latest month from the calendar month before it.

    The previous month is found with a range frame over month numbers, so a
    gap month counts as 0 rather than reaching back to an older month.
    """
    monthly = (incidents.where(F.col("month").isNotNull())
               .groupBy(group_by, "month").agg(rows().alias("current_count"))
               .withColumn("_mi", month_index(F.col("month"))))
    previous = Window.partitionBy(group_by).orderBy("_mi").rangeBetween(-1, -1)
    latest = Window.partitionBy(group_by)
    return (monthly
            .withColumn("previous_count",
                        F.coalesce(F.sum("current_count").over(previous), F.lit(0)).cast("bigint"))
            .withColumn("latest_month", F.max("month").over(latest))
            .where(F.col("month") == F.col("latest_month"))
            .select(group_by, "latest_month", "current_count", "previous_count",
                    F.when(F.col("previous_count") == 0, F.lit(0.0))
                    .otherwise(F.lit(100.0) * (F.col("current_count") - F.col("previous_count"))
                               / F.col("previous_count")).alias("mom_change_pct")))


def _grain_sql(table: str, value_sql: str, name: str, keys: str = "department, month") -> str:
    return with_curated(f"SELECT {keys}, {value_sql} AS {name} FROM {table} GROUP BY {keys}")


def _rate_sql(cond: str) -> str:
    return f"COALESCE(100.0 * count(*) FILTER (WHERE {cond}) / NULLIF(count(*), 0), 0.0)"


TOTAL_INCIDENTS_SQL = _grain_sql("ci", "count(*)", "total_incidents")
SLA_BREACH_RATE_SQL = _grain_sql("ci", _rate_sql("sla_breached = 1"), "sla_breach_rate")
AVG_COMPLIANCE_SCORE_SQL = _grain_sql("cc", "avg(score)", "avg_compliance_score")
MTTR_DAYS_SQL = _grain_sql("ci", "avg(days_to_resolve)", "mttr_days")
ESCALATION_RATE_SQL = _grain_sql("ci", _rate_sql("escalated = 1"), "escalation_rate")
RUN_SUCCESS_RATE_SQL = _grain_sql("cp", _rate_sql("status = 'Success'"), "pipeline_success_rate",
                                  "pipeline_name, month")
POLICY_VIOLATION_RATE_SQL = _grain_sql("cc", _rate_sql("result = 'Fail'"),
                                       "policy_violation_rate")
REPEAT_INCIDENT_RATE_SQL = _grain_sql("ci", _rate_sql("repeat_incident = 1"),
                                      "repeat_incident_rate")
AVG_RESOLUTION_COST_SQL = _grain_sql(
    "ci", "avg(CASE WHEN status IN ('Resolved', 'Closed') THEN estimated_cost_usd END)",
    "avg_resolution_cost")
RISK_INDEX_SQL = _grain_sql(
    "ci", "0.4 * avg(severity_score) + 0.3 * " + _rate_sql("sla_breached = 1")
    + " + 0.3 * " + _rate_sql("escalated = 1"), "risk_index")

MOM_CHANGE_SQL = with_curated(
    ", m AS (SELECT department, month, count(*) AS n, "
    "CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) - 1 AS mi "
    "FROM ci WHERE month IS NOT NULL GROUP BY department, month), "
    "l AS (SELECT department, max(mi) AS mi FROM m GROUP BY department) "
    "SELECT l.department, cur.month AS latest_month, cur.n AS current_count, "
    "COALESCE(p.n, 0) AS previous_count, "
    "CASE WHEN COALESCE(p.n, 0) = 0 THEN 0.0 ELSE 100.0 * (cur.n - p.n) / p.n END "
    "AS mom_change_pct FROM l "
    "JOIN m cur ON cur.department IS NOT DISTINCT FROM l.department AND cur.mi = l.mi "
    "LEFT JOIN m p ON p.department IS NOT DISTINCT FROM l.department AND p.mi = l.mi - 1")
