"""Report datasets: the scorecard, its formatted summary, chart data and extracts.

The scorecard takes one aggregate per fact table.  The three one-row
results are stacked and collapsed with ``max`` (each column is filled by
exactly one of them), which avoids joining them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.expressions import count_where, pct, rnd, rows
from riskframe.operators import kpis, quality, totals
from riskframe.operators.curate import with_curated
from riskframe.operators.totals import SharedTotals
from riskframe.plans.strategy import stack_rows
from riskframe.sources.schemas import (
    CURATED_COMPLIANCE_CHECKS, CURATED_INCIDENTS, RESOLVED_STATUSES)

SCORECARD_COLUMNS = ("sla_breach_rate_pct", "total_incidents", "avg_compliance_score",
                     "pipeline_success_rate_pct", "mean_time_to_resolve_days",
                     "escalation_rate_pct", "policy_violation_rate_pct",
                     "repeat_incident_rate_pct", "avg_resolution_cost_usd")


def resolved_cost(resolved_statuses: Sequence[str] = RESOLVED_STATUSES) -> Column:
    return F.when(F.col("status").isin(list(resolved_statuses)),
                  F.col("estimated_cost_usd")).cast(kpis.MONEY)


def scorecard(incidents: DataFrame, checks: DataFrame, runs: DataFrame) -> DataFrame:
    """The nine headline KPI values of the report, as one row."""
    inc = incidents.agg(
        pct(count_where(F.col("sla_breached") == 1), rows()).alias("sla_breach_rate_pct"),
        rows().alias("total_incidents"),
        rnd(F.avg("days_to_resolve"), 1).alias("mean_time_to_resolve_days"),
        pct(F.sum("escalated"), rows()).alias("escalation_rate_pct"),
        pct(F.sum("repeat_incident"), rows()).alias("repeat_incident_rate_pct"),
        rnd(F.avg(resolved_cost()), 2).alias("avg_resolution_cost_usd"))
    chk = checks.agg(
        rnd(F.avg("score"), 2).alias("avg_compliance_score"),
        pct(count_where(F.col("result") == "Fail"), rows()).alias("policy_violation_rate_pct"))
    run = runs.agg(
        pct(count_where(F.col("success") == 1), rows()).alias("pipeline_success_rate_pct"))
    return stack_rows([inc, chk, run], SCORECARD_COLUMNS)


def _sql_r(x: str, d: int) -> str:
    return f"CAST(ROUND(CAST({x} AS DECIMAL(30,8)), {d}) AS DOUBLE)"


_SCORECARD_CTES = (
    ", i AS (SELECT "
    + _sql_r("100.0 * count(*) FILTER (WHERE sla_breached = 1) / NULLIF(count(*), 0)", 2)
    + " AS sla_breach_rate_pct, count(*) AS total_incidents, "
    + _sql_r("avg(days_to_resolve)", 1) + " AS mean_time_to_resolve_days, "
    + _sql_r("100.0 * sum(escalated) / NULLIF(count(*), 0)", 2) + " AS escalation_rate_pct, "
    + _sql_r("100.0 * sum(repeat_incident) / NULLIF(count(*), 0)", 2)
    + " AS repeat_incident_rate_pct, "
    + _sql_r("avg(CASE WHEN status IN ('Resolved', 'Closed') THEN estimated_cost_usd END)", 2)
    + " AS avg_resolution_cost_usd FROM ci), "
    "c AS (SELECT " + _sql_r("avg(score)", 2) + " AS avg_compliance_score, "
    + _sql_r("100.0 * count(*) FILTER (WHERE result = 'Fail') / NULLIF(count(*), 0)", 2)
    + " AS policy_violation_rate_pct FROM cc), "
    "p AS (SELECT "
    + _sql_r("100.0 * count(*) FILTER (WHERE success = 1) / NULLIF(count(*), 0)", 2)
    + " AS pipeline_success_rate_pct FROM cp), "
    "s AS (SELECT i.sla_breach_rate_pct, i.total_incidents, "
    "(SELECT avg_compliance_score FROM c) AS avg_compliance_score, "
    "(SELECT pipeline_success_rate_pct FROM p) AS pipeline_success_rate_pct, "
    "i.mean_time_to_resolve_days, i.escalation_rate_pct, "
    "(SELECT policy_violation_rate_pct FROM c) AS policy_violation_rate_pct, "
    "i.repeat_incident_rate_pct, i.avg_resolution_cost_usd FROM i) ")

SCORECARD_SQL = with_curated(_SCORECARD_CTES + "SELECT * FROM s")

# Labels of the KPI summary sheet, in scorecard order, with how each value
# is written: as a percent, a plain count, a plain number, days or dollars.
SUMMARY_LABELS = (
    ("SLA Breach Rate", "sla_breach_rate_pct", "percent"),
    ("Total Incidents", "total_incidents", "count"),
    ("Avg Compliance Score", "avg_compliance_score", "number"),
    ("Pipeline Success Rate", "pipeline_success_rate_pct", "percent"),
    ("Mean Time to Resolve", "mean_time_to_resolve_days", "days"),
    ("Escalation Rate", "escalation_rate_pct", "percent"),
    ("Policy Violation Rate", "policy_violation_rate_pct", "percent"),
    ("Repeat Incident Rate", "repeat_incident_rate_pct", "percent"),
    ("Avg Resolution Cost", "avg_resolution_cost_usd", "dollars"),
)


def _format(value: Column, style: str) -> Column:
    text = value.cast("string")
    if style == "percent":
        return F.concat(text, F.lit("%"))
    if style == "days":
        return F.concat(text, F.lit(" days"))
    if style == "dollars":
        return F.concat(F.lit("$"), F.format_number(value, 2))
    return text


def kpi_summary(card: DataFrame) -> DataFrame:
    """The summary sheet: nine labelled KPI values written as text; null stays null."""
    entries = [F.struct(F.lit(label).alias("KPI"), _format(F.col(c), style).alias("Value"))
               for label, c, style in SUMMARY_LABELS]
    return card.select(F.inline(F.array(*entries)))


def _summary_sql() -> str:
    def fmt(c: str, style: str) -> str:
        if style == "percent":
            return f"CAST({c} AS VARCHAR) || '%'"
        if style == "days":
            return f"CAST({c} AS VARCHAR) || ' days'"
        if style == "dollars":
            return f"'$' || format('{{:,.2f}}', {c})"
        return f"CAST({c} AS VARCHAR)"
    parts = [f"SELECT '{label}' AS \"KPI\", {fmt(c, style)} AS \"Value\" FROM s"
             for label, c, style in SUMMARY_LABELS]
    return with_curated(_SCORECARD_CTES + " UNION ALL ".join(parts))


KPI_SUMMARY_SQL = _summary_sql()


def monthly_volume(incidents: DataFrame) -> DataFrame:
    """Chart data: incidents per creation month."""
    return kpis.monthly_incidents(incidents).withColumnRenamed("incident_count", "count")


MONTHLY_VOLUME_SQL = with_curated(
    "SELECT month, count(*) AS count FROM ci GROUP BY month ORDER BY month ASC NULLS FIRST")


def severity_distribution(incidents: DataFrame) -> DataFrame:
    """Chart data: rows per exact severity text."""
    return incidents.groupBy("severity").agg(rows().alias("count"))


SEVERITY_DISTRIBUTION_SQL = with_curated(
    "SELECT severity, count(*) AS count FROM ci GROUP BY severity")


def risk_ranking(incidents: DataFrame) -> DataFrame:
    """Chart data: department risk index, highest first."""
    return kpis.department_risk_index(incidents).select(
        "department", F.col("department_risk_index").alias("risk_index"))


RISK_RANKING_SQL = with_curated(
    "SELECT department, " + _sql_r(
        "0.4 * avg(severity_score) + 0.3 * (100.0 * sum(sla_breached) / count(*)) "
        "+ 0.3 * (100.0 * sum(escalated) / count(*))", 2)
    + " AS risk_index FROM ci GROUP BY department "
    "ORDER BY risk_index DESC NULLS LAST, department ASC NULLS FIRST")


def pass_rate_by_department(checks: DataFrame) -> DataFrame:
    """Chart data: pass rate to 1 decimal from the counts, lowest first."""
    return (checks.groupBy("department")
            .agg(pct(count_where(F.col("result") == "Pass"), rows(), 1).alias("pass_rate"))
            .orderBy(F.asc_nulls_first("pass_rate"), F.asc_nulls_first("department")))


PASS_RATE_BY_DEPARTMENT_SQL = with_curated(
    "SELECT department, "
    + _sql_r("100.0 * count(*) FILTER (WHERE result = 'Pass') / count(*)", 1)
    + " AS pass_rate FROM cc GROUP BY department "
    "ORDER BY pass_rate ASC NULLS FIRST, department ASC NULLS FIRST")


def top_incident_types(incidents: DataFrame, k: int = 6) -> DataFrame:
    """Chart data: the ``k`` most frequent types and each one's share of those ``k``.

    Ties go to the type that sorts first, null last.  The share is taken on
    the ``k`` kept rows.
    """
    return top_of_types(incidents.groupBy("incident_type").agg(rows().alias("count")), k)


def top_of_types(types: DataFrame, k: int = 6) -> DataFrame:
    order = [F.desc("count"), F.asc_nulls_last("incident_type")]
    top = types.orderBy(*order).limit(k)
    kept = F.sum("count").over(Window.partitionBy())
    return top.select("incident_type", "count",
                      pct(F.col("count"), kept, 1).alias("slice_pct")).orderBy(*order)


TOP_INCIDENT_TYPES_SQL = with_curated(
    ", t AS (SELECT incident_type, count(*) AS count FROM ci GROUP BY incident_type "
    "ORDER BY count DESC, incident_type ASC NULLS LAST LIMIT 6) "
    "SELECT incident_type, count, "
    + _sql_r("100.0 * count / (SELECT sum(count) FROM t)", 1)
    + " AS slice_pct FROM t ORDER BY count DESC, incident_type ASC NULLS LAST")


def breach_rate_by_department(incidents: DataFrame) -> DataFrame:
    """Chart data: SLA breach rate to 1 decimal, highest first."""
    return (incidents.groupBy("department")
            .agg(pct(count_where(F.col("sla_breached") == 1), rows(), 1).alias("breach_rate"))
            .orderBy(F.desc_nulls_last("breach_rate"), F.asc_nulls_first("department")))


BREACH_RATE_BY_DEPARTMENT_SQL = with_curated(
    "SELECT department, "
    + _sql_r("100.0 * count(*) FILTER (WHERE sla_breached = 1) / count(*)", 1)
    + " AS breach_rate FROM ci GROUP BY department "
    "ORDER BY breach_rate DESC NULLS LAST, department ASC NULLS FIRST")


def incident_extract(incidents: DataFrame) -> DataFrame:
    """Report dataset: every curated incident column, in table order."""
    return incidents.select(*[f.name for f in CURATED_INCIDENTS.fields])


INCIDENT_EXTRACT_SQL = with_curated("SELECT * FROM ci")


def compliance_extract(checks: DataFrame) -> DataFrame:
    """Report dataset: every curated compliance-check column, in table order."""
    return checks.select(*[f.name for f in CURATED_COMPLIANCE_CHECKS.fields])


COMPLIANCE_EXTRACT_SQL = with_curated("SELECT * FROM cc")


def department_risk(incidents: DataFrame) -> DataFrame:
    """Report dataset: the department risk table with report column names."""
    return renamed_risk(kpis.department_risk_index(incidents))


def renamed_risk(table: DataFrame) -> DataFrame:
    return table.withColumnsRenamed(
        {"avg_severity_score": "avg_severity", "department_risk_index": "risk_index"})


DEPARTMENT_RISK_SQL = kpis.DEPARTMENT_RISK_INDEX_SQL.replace(
    "AS avg_severity_score", "AS avg_severity").replace(
    "AS department_risk_index", "AS risk_index").replace(
    "ORDER BY department_risk_index", "ORDER BY risk_index")


def chart_datasets(shared: SharedTotals) -> dict[str, DataFrame]:
    """The six chart datasets of the report."""
    incidents = shared.incidents
    ranking = totals.department_risk(incidents).select(
        "department", F.col("department_risk_index").alias("risk_index"))
    return {"monthly_volume": totals.sums(incidents, "month").select(
                "month", F.col("n").alias("count")).orderBy(F.asc_nulls_first("month")),
            "severity_distribution": totals.sums(incidents, "severity").select(
                "severity", F.col("n").alias("count")),
            "risk_ranking": ranking,
            "pass_rate_by_department": totals.pass_rates(shared.checks),
            "top_incident_types": top_of_types(totals.sums(incidents, "incident_type").select(
                "incident_type", F.col("n").alias("count"))),
            "breach_rate_by_department": totals.breach_rates(incidents)}


# Executive summary page ------------------------------------------------------

EXECUTIVE_KPIS = ("sla_breach_rate_pct", "overall_compliance_score", "pipeline_success_rate_pct",
                  "mean_time_to_resolve_days", "open_closed_ratio", "escalation_rate_pct",
                  "violation_rate_pct", "findings_per_100_audits", "repeat_incident_rate_pct",
                  "avg_resolution_cost_usd", "data_quality_score", "total_incidents",
                  "high_risk_cases", "top_department_risk_index", "latest_mom_change_pct")


def executive_summary(incidents: DataFrame, checks: DataFrame, runs: DataFrame,
                      shared: SharedTotals | None = None) -> dict[str, DataFrame]:
    """Executive page: fifteen KPI cards, the monthly trend and the department ranking.

    All but the count of repeated ids comes from ``shared`` totals, computed
    here when none are given.
    """
    shared = shared or SharedTotals.of(incidents, checks, runs)
    trend, ranking = (make(shared.incidents) for make in (
        totals.monthly_trend, totals.department_ranking))
    latest = trend.where("month IS NOT NULL").agg(
        F.max_by("mom_change_pct", "month").alias("latest_mom_change_pct"))
    top = ranking.agg(F.max("department_risk_index").alias("top_department_risk_index"))
    headline = totals.headline_values(shared).withColumnsRenamed({
        "avg_compliance_score": "overall_compliance_score",
        "policy_violation_rate_pct": "violation_rate_pct"})
    parts = [headline, latest, top, totals.quality_score(shared, incidents, checks)]
    card = stack_rows([part.select(*(F.col(c).cast("double") for c in part.columns))
                       for part in parts], EXECUTIVE_KPIS)
    card_rows = card.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("kpi"), F.col(k).alias("value")) for k in EXECUTIVE_KPIS])))
    return {"cards": card_rows, "kpi_monthly_trend": trend, "department_ranking": ranking}


def _executive_sql() -> str:
    cards = {
        "sla_breach_rate_pct": "xi", "overall_compliance_score": "xc",
        "pipeline_success_rate_pct": "xp", "mean_time_to_resolve_days": "xi",
        "open_closed_ratio": "xi", "escalation_rate_pct": "xi", "violation_rate_pct": "xc",
        "findings_per_100_audits": "xc", "repeat_incident_rate_pct": "xi",
        "avg_resolution_cost_usd": "xi", "data_quality_score": "xq", "total_incidents": "xi",
        "high_risk_cases": "xi", "top_department_risk_index": "xd",
        "latest_mom_change_pct": "xl"}
    ctes = (
        ", xi AS (SELECT "
        + _sql_r("100.0 * count(*) FILTER (WHERE sla_breached = 1) / NULLIF(count(*), 0)", 2)
        + " AS sla_breach_rate_pct, " + _sql_r("avg(days_to_resolve)", 1)
        + " AS mean_time_to_resolve_days, "
        + _sql_r("CAST(count(*) FILTER (WHERE is_open = 1) AS DOUBLE) / "
                 "NULLIF(count(*) - count(*) FILTER (WHERE is_open = 1), 0)", 2)
        + " AS open_closed_ratio, "
        + _sql_r("100.0 * sum(escalated) / NULLIF(count(*), 0)", 2) + " AS escalation_rate_pct, "
        + _sql_r("100.0 * sum(repeat_incident) / NULLIF(count(*), 0)", 2)
        + " AS repeat_incident_rate_pct, "
        + _sql_r("avg(CASE WHEN status IN ('Resolved', 'Closed') THEN estimated_cost_usd END)", 2)
        + " AS avg_resolution_cost_usd, count(*) AS total_incidents, "
        "count(*) FILTER (WHERE severity IN ('High', 'Critical')) AS high_risk_cases FROM ci), "
        "xc AS (SELECT " + _sql_r("avg(score)", 2) + " AS overall_compliance_score, "
        + _sql_r("100.0 * count(*) FILTER (WHERE result = 'Fail') / NULLIF(count(*), 0)", 2)
        + " AS violation_rate_pct, "
        + _sql_r("100.0 * sum(findings_count) / NULLIF(count(*), 0)", 2)
        + " AS findings_per_100_audits FROM cc), "
        "xp AS (SELECT "
        + _sql_r("100.0 * count(*) FILTER (WHERE success = 1) / NULLIF(count(*), 0)", 2)
        + " AS pipeline_success_rate_pct FROM cp), "
        "xd AS (SELECT max(r) AS top_department_risk_index FROM (SELECT "
        + _sql_r("0.4 * avg(severity_score) + 0.3 * (100.0 * sum(sla_breached) / count(*)) "
                 "+ 0.3 * (100.0 * sum(escalated) / count(*))", 2)
        + " AS r FROM ci GROUP BY department)), "
        "xt AS (SELECT month, " + _sql_r("100.0 * (n - prev) / NULLIF(prev, 0)", 1)
        + " AS p FROM (SELECT month, n, lag(n) OVER (PARTITION BY month IS NULL ORDER BY month) AS prev "
        "FROM (SELECT month, count(*) AS n FROM ci GROUP BY month))), "
        "xl AS (SELECT max(p) AS latest_mom_change_pct FROM xt "
        "WHERE month = (SELECT max(month) FROM xt)), "
        "xq AS (SELECT COALESCE(round_even(100.0 * count(*) FILTER (WHERE status = 'PASS') "
        "/ NULLIF(count(*), 0), 1), 0.0) AS data_quality_score FROM l) ")
    body = " UNION ALL ".join(f"SELECT '{k}' AS kpi, CAST({k} AS DOUBLE) AS value FROM {t}"
                              for k, t in cards.items())
    return with_curated(quality._pooled_ledger_ctes() + ctes.lstrip(" ") + body)


EXECUTIVE_SUMMARY_SQL = _executive_sql()
