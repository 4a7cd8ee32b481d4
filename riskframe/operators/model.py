"""Dashboard model: relationships, slicers, heatmaps, bands and page datasets.

Relationships between the incident and compliance facts are many-to-many
on department or month, so facts are never joined row to row: each side
is aggregated to one row per key first and the aggregates are joined, or
the filtering side is reduced to its distinct keys.  Page datasets
aggregate once at the finest grain the page shows and roll that small
result up, so each page plans a single scan of its fact table.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions import measures as M
from riskframe.functions.expressions import (
    band_high_good, band_low_good, count_where, month_label, ratio_pct, rnd, rows)
from riskframe.operators.curate import with_curated
from riskframe.operators.kpis import incident_type_breakdown
from riskframe.plans.strategy import bounded_broadcast
from riskframe.sources.schemas import OPEN_STATUSES, POLICY_AREAS


def _full_join_on(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Full outer join of two per-key aggregates; null keys match each other."""
    lcols = [c for c in left.columns if c != key]
    rcols = [c for c in right.columns if c != key]
    joined = left.alias("l").join(right.alias("r"), F.col(f"l.{key}").eqNullSafe(F.col(f"r.{key}")),
                                  "full")
    return joined.select(F.coalesce(F.col(f"l.{key}"), F.col(f"r.{key}")).alias(key),
                         *[F.col(f"l.{c}") for c in lcols], *[F.col(f"r.{c}") for c in rcols])


def relate_by_department(incidents: DataFrame, checks: DataFrame) -> DataFrame:
    """Incident and compliance measures side by side per department, no row fan-out."""
    inc = M.evaluate(incidents, {"total_incidents": M.total_incidents,
                                 "sla_breach_rate": M.sla_breach_rate,
                                 "escalation_rate": M.escalation_rate}, ["department"])
    chk = M.evaluate(checks, {"total_checks": rows,
                              "avg_compliance_score": M.avg_compliance_score,
                              "policy_violation_rate": M.policy_violation_rate}, ["department"])
    return _full_join_on(inc, chk, "department")


RELATE_BY_DEPARTMENT_SQL = with_curated(
    ", i AS (SELECT department, count(*) AS total_incidents, "
    "100.0 * count(*) FILTER (WHERE sla_breached = 1) / count(*) AS sla_breach_rate, "
    "100.0 * count(*) FILTER (WHERE escalated = 1) / count(*) AS escalation_rate "
    "FROM ci GROUP BY department), "
    "c AS (SELECT department, count(*) AS total_checks, avg(score) AS avg_compliance_score, "
    "100.0 * count(*) FILTER (WHERE result = 'Fail') / count(*) AS policy_violation_rate "
    "FROM cc GROUP BY department) "
    "SELECT COALESCE(i.department, c.department) AS department, total_incidents, "
    "sla_breach_rate, escalation_rate, total_checks, avg_compliance_score, "
    "policy_violation_rate FROM i FULL OUTER JOIN c "
    "ON i.department IS NOT DISTINCT FROM c.department")


def relate_by_month(incidents: DataFrame, checks: DataFrame) -> DataFrame:
    """Incident and compliance measures side by side per month label."""
    inc = M.evaluate(incidents, {"total_incidents": M.total_incidents,
                                 "sla_breach_rate": M.sla_breach_rate}, ["month"])
    chk = M.evaluate(checks, {"total_checks": rows,
                              "avg_compliance_score": M.avg_compliance_score,
                              "pass_rate": M.pass_rate}, ["month"])
    return _full_join_on(inc, chk, "month")


RELATE_BY_MONTH_SQL = with_curated(
    ", i AS (SELECT month, count(*) AS total_incidents, "
    "100.0 * count(*) FILTER (WHERE sla_breached = 1) / count(*) AS sla_breach_rate "
    "FROM ci GROUP BY month), "
    "c AS (SELECT month, count(*) AS total_checks, avg(score) AS avg_compliance_score, "
    "100.0 * count(*) FILTER (WHERE result = 'Pass') / count(*) AS pass_rate "
    "FROM cc GROUP BY month) "
    "SELECT COALESCE(i.month, c.month) AS month, total_incidents, sla_breach_rate, "
    "total_checks, avg_compliance_score, pass_rate FROM i FULL OUTER JOIN c "
    "ON i.month IS NOT DISTINCT FROM c.month")


def cross_filter(target: DataFrame, source: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``target`` whose key equals the key of some ``source`` row.

    The source is reduced to its distinct keys with no null part.  A left semi
    join keeps each target row at most once; the key side is broadcast when its
    checked size allows, so the target is not shuffled.
    """
    keys = [key] if isinstance(key, str) else list(key)
    distinct = source.select(*keys).dropna().distinct()
    return target.join(bounded_broadcast(distinct), on=keys, how="left_semi")


CROSS_FILTER_COLUMNS = ("check_id", "check_date", "department", "policy_area", "result", "score",
                        "auditor", "findings_count")


def checks_of_departments_with(incidents: DataFrame, checks: DataFrame,
                               severity: str = "Critical") -> DataFrame:
    """Compliance checks of departments that have an incident of ``severity``."""
    source = incidents.where(F.col("severity") == severity)
    return cross_filter(checks, source, "department").select(*CROSS_FILTER_COLUMNS)


CROSS_FILTER_SQL = with_curated(
    "SELECT check_id, check_date, department, policy_area, result, score, auditor, "
    "findings_count FROM cc WHERE department IN "
    "(SELECT department FROM ci WHERE severity = 'Critical' AND department IS NOT NULL)")


def slice_filter(df: DataFrame, selections: Mapping[str, Sequence[str]] | None = None,
                 date_column: str | None = None,
                 date_range: tuple[_dt.date | str, _dt.date | str] | None = None) -> DataFrame:
    """Dashboard slicers: OR within a slicer, AND across; no selection keeps all.

    A date range also bounds ``month`` so a month-partitioned table reads only
    the partitions in range.
    """
    conds: list[Column] = []
    for column, values in (selections or {}).items():
        if values:
            conds.append(F.col(column).isin(list(values)))
    if date_column and date_range:
        lo, hi = (F.lit(str(v)).cast("date") for v in date_range)
        conds.append(F.col(date_column).between(lo, hi))
        if "month" in df.columns:
            conds.append(F.col("month").between(month_label(lo), month_label(hi)))
    for cond in conds:
        df = df.where(cond)
    return df


SLICE_DEPARTMENTS = ("Finance", "Risk")
SLICE_REGIONS = ("North", "East")
SLICE_DATES = ("2024-04-01", "2024-06-30")


def sliced_incidents(incidents: DataFrame, departments: Sequence[str] = SLICE_DEPARTMENTS,
                     regions: Sequence[str] = SLICE_REGIONS,
                     dates: tuple[str, str] = SLICE_DATES) -> DataFrame:
    """Incidents under department, region and created-date slicers."""
    return slice_filter(incidents, {"department": departments, "region": regions},
                        "created_date", dates).select(
        "incident_id", "created_date", "department", "region", "severity", "status")


SLICE_FILTER_SQL = with_curated(
    "SELECT incident_id, created_date, department, region, severity, status FROM ci "
    "WHERE department IN ('Finance', 'Risk') AND region IN ('North', 'East') "
    "AND created_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'")


def _area_cells(checks: DataFrame, areas: Sequence[str], cell_aggs) -> DataFrame:
    """Department x policy-area cells from one aggregation per department.

    Every department that occurs gets a row for each listed area, empty cells
    included, without joining or crossing tables: the per-area aggregates
    are computed side by side and then turned into rows.
    """
    named = []
    structs = []
    for i, area in enumerate(areas):
        in_area = F.col("policy_area") == area
        fields = [F.lit(area).alias("policy_area")]
        for name, build in cell_aggs:
            col_name = f"_{name}_{i}"
            named.append(build(in_area).alias(col_name))
            fields.append(F.col(col_name).alias(name))
        structs.append(F.struct(*fields))
    wide = checks.groupBy("department").agg(*named)
    return wide.select("department", F.inline(F.array(*structs)))


def compliance_heatmap(checks: DataFrame, areas: Sequence[str] = POLICY_AREAS) -> DataFrame:
    """Mean score per department and policy area; an empty cell is null."""
    return _area_cells(checks, areas, [
        ("avg_score", lambda in_area: F.avg(F.when(in_area, F.col("score"))))])


def violation_heatmap(checks: DataFrame, areas: Sequence[str] = POLICY_AREAS) -> DataFrame:
    """Checks and percent failed per department and policy area; null rate for an empty cell."""
    cells = _area_cells(checks, areas, [
        ("checks", lambda in_area: count_where(in_area)),
        ("_fails", lambda in_area: count_where(in_area & (F.col("result") == "Fail")))])
    return cells.select("department", "policy_area", "checks",
                        ratio_pct(F.col("_fails"), F.col("checks")).alias("violation_rate"))


_AREA_LIST = "[" + ", ".join(f"'{a}'" for a in POLICY_AREAS) + "]"

COMPLIANCE_HEATMAP_SQL = with_curated(
    f", grid AS (SELECT department, unnest({_AREA_LIST}) AS policy_area "
    "FROM (SELECT DISTINCT department FROM cc)), "
    "cells AS (SELECT department, policy_area, avg(score) AS avg_score FROM cc "
    "GROUP BY department, policy_area) "
    "SELECT grid.department, grid.policy_area, cells.avg_score FROM grid "
    "LEFT JOIN cells ON cells.department IS NOT DISTINCT FROM grid.department "
    "AND cells.policy_area = grid.policy_area")

VIOLATION_HEATMAP_SQL = with_curated(
    f", grid AS (SELECT department, unnest({_AREA_LIST}) AS policy_area "
    "FROM (SELECT DISTINCT department FROM cc)), "
    "cells AS (SELECT department, policy_area, count(*) AS n, "
    "count(*) FILTER (WHERE result = 'Fail') AS f FROM cc GROUP BY department, policy_area) "
    "SELECT grid.department, grid.policy_area, COALESCE(cells.n, 0) AS checks, "
    "100.0 * cells.f / NULLIF(cells.n, 0) AS violation_rate FROM grid "
    "LEFT JOIN cells ON cells.department IS NOT DISTINCT FROM grid.department "
    "AND cells.policy_area = grid.policy_area")


def resolution_cost_points(incidents: DataFrame) -> DataFrame:
    """Scatter data: days to resolve against cost, for rows that have both."""
    return (incidents.where(F.col("days_to_resolve").isNotNull()
                            & F.col("estimated_cost_usd").isNotNull())
            .select("incident_id", "severity", "days_to_resolve", "estimated_cost_usd"))


RESOLUTION_COST_POINTS_SQL = with_curated(
    "SELECT incident_id, severity, days_to_resolve, estimated_cost_usd FROM ci "
    "WHERE days_to_resolve IS NOT NULL AND estimated_cost_usd IS NOT NULL")


def sla_status_band(incidents: DataFrame, green_below: float = 10.0,
                    red_above: float = 20.0) -> DataFrame:
    """Traffic-light band of each department's unrounded SLA breach rate."""
    return (incidents.groupBy("department")
            .agg(ratio_pct(count_where(F.col("sla_breached") == 1), rows()).alias("breach_rate"))
            .withColumn("band", band_low_good(F.col("breach_rate"), green_below, red_above)))


SLA_STATUS_BAND_SQL = with_curated(
    "SELECT department, breach_rate, CASE WHEN breach_rate < 10 THEN 'Green' "
    "WHEN breach_rate <= 20 THEN 'Yellow' WHEN breach_rate > 20 THEN 'Red' END AS band FROM ("
    "SELECT department, 100.0 * count(*) FILTER (WHERE sla_breached = 1) / count(*) "
    "AS breach_rate FROM ci GROUP BY department)")


def compliance_status_band(checks: DataFrame, green_above: float = 80.0,
                           red_below: float = 60.0) -> DataFrame:
    """Traffic-light band of each department's mean compliance score."""
    return (checks.groupBy("department").agg(F.avg("score").alias("avg_score"))
            .withColumn("band", band_high_good(F.col("avg_score"), green_above, red_below)))


COMPLIANCE_STATUS_BAND_SQL = with_curated(
    "SELECT department, avg_score, CASE WHEN avg_score > 80 THEN 'Green' "
    "WHEN avg_score >= 60 THEN 'Yellow' WHEN avg_score < 60 THEN 'Red' END AS band FROM ("
    "SELECT department, avg(score) AS avg_score FROM cc GROUP BY department)")


# Page datasets ---------------------------------------------------------------

def _levels(fine: DataFrame, levels: Sequence[tuple[str, Sequence[str]]], keys: Sequence[str],
            sums: Sequence[str], finish) -> DataFrame:
    """Roll a fine-grained aggregate up to each level and finish the measures.

    The ``()`` level is a global aggregate, so it yields its row even when
    nothing passed the slicers.
    """
    parts = []
    for level, group in levels:
        aggs = [F.sum(c).alias(c) for c in sums]
        rolled = fine.groupBy(*group).agg(*aggs) if group else fine.agg(*aggs)
        key_cols = [(F.col(k) if k in group else F.lit(None).cast("string")).alias(k)
                    for k in keys]
        parts.append(rolled.select(F.lit(level).alias("level"), *key_cols, *finish))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


RISK_OVERVIEW_DEPARTMENTS = ("Risk", "Finance", "Operations")
RISK_OVERVIEW_DATES = ("2024-01-01", "2024-06-30")


def page_risk_overview(incidents: DataFrame,
                       departments: Sequence[str] = RISK_OVERVIEW_DEPARTMENTS,
                       dates: tuple[str, str] = RISK_OVERVIEW_DATES) -> DataFrame:
    """Headline incident measures overall, per month and per severity under the slicers."""
    sliced = slice_filter(incidents, {"department": departments}, "created_date", dates)
    fine = sliced.groupBy("month", "severity").agg(
        rows().alias("n"),
        count_where(F.col("sla_breached") == 1).alias("breaches"),
        count_where(F.col("escalated") == 1).alias("escalations"),
        F.sum("days_to_resolve").cast("bigint").alias("days_sum"),
        F.count("days_to_resolve").alias("days_n"))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    finish = [
        n.alias("total_incidents"),
        F.coalesce(ratio_pct(F.col("breaches"), F.col("n")), F.lit(0.0)).alias("sla_breach_rate"),
        F.try_divide(F.col("days_sum").cast("double"), F.col("days_n")).alias("mttr_days"),
        F.coalesce(ratio_pct(F.col("escalations"), F.col("n")), F.lit(0.0))
        .alias("escalation_rate"),
    ]
    return _levels(fine, [("total", []), ("month", ["month"]), ("severity", ["severity"])],
                   ["month", "severity"], ["n", "breaches", "escalations", "days_sum", "days_n"],
                   finish)


def _page_sql(body_cols: str, groups: list[tuple[str, str, str]], where: str, table: str) -> str:
    parts = []
    for level, select_keys, group in groups:
        parts.append(f"SELECT '{level}' AS level, {select_keys}, {body_cols} FROM {table} "
                     f"WHERE {where}" + (f" GROUP BY {group}" if group else ""))
    return with_curated(" UNION ALL ".join(parts))


PAGE_RISK_OVERVIEW_SQL = _page_sql(
    "count(*) AS total_incidents, "
    "COALESCE(100.0 * count(*) FILTER (WHERE sla_breached = 1) / NULLIF(count(*), 0), 0.0) "
    "AS sla_breach_rate, avg(days_to_resolve) AS mttr_days, "
    "COALESCE(100.0 * count(*) FILTER (WHERE escalated = 1) / NULLIF(count(*), 0), 0.0) "
    "AS escalation_rate",
    [("total", "NULL AS month, NULL AS severity", ""),
     ("month", "month, NULL AS severity", "month"),
     ("severity", "NULL AS month, severity", "severity")],
    "department IN ('Risk', 'Finance', 'Operations') AND created_date BETWEEN "
    "DATE '2024-01-01' AND DATE '2024-06-30'", "ci")

COMPLIANCE_PAGE_MONTHS = ("2024-04", "2024-09")
COMPLIANCE_PAGE_AREAS = ("Data Privacy", "AML", "KYC")


def page_compliance(checks: DataFrame, months: tuple[str, str] = COMPLIANCE_PAGE_MONTHS,
                    policy_areas: Sequence[str] = COMPLIANCE_PAGE_AREAS) -> DataFrame:
    """Compliance measures overall, per department and per department x area cell."""
    sliced = slice_filter(checks, {"policy_area": policy_areas}).where(
        F.col("month").between(months[0], months[1]))
    fine = sliced.groupBy("department", "policy_area").agg(
        rows().alias("n"),
        F.sum("score").alias("score_sum"), F.count("score").alias("score_n"),
        count_where(F.col("result") == "Fail").alias("fails"),
        count_where(F.col("result") == "Pass").alias("passes"),
        F.sum("findings_count").cast("bigint").alias("findings"))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    finish = [
        n.alias("total_checks"),
        F.try_divide(F.col("score_sum"), F.col("score_n")).alias("avg_compliance_score"),
        F.coalesce(ratio_pct(F.col("fails"), F.col("n")), F.lit(0.0))
        .alias("policy_violation_rate"),
        F.coalesce(ratio_pct(F.col("passes"), F.col("n")), F.lit(0.0)).alias("pass_rate"),
        F.coalesce(ratio_pct(F.col("findings"), F.col("n")), F.lit(0.0))
        .alias("findings_per_100_audits"),
    ]
    return _levels(fine, [("all", []), ("department", ["department"]),
                          ("cell", ["department", "policy_area"])],
                   ["department", "policy_area"],
                   ["n", "score_sum", "score_n", "fails", "passes", "findings"], finish)


PAGE_COMPLIANCE_SQL = _page_sql(
    "count(*) AS total_checks, avg(score) AS avg_compliance_score, "
    "COALESCE(100.0 * count(*) FILTER (WHERE result = 'Fail') / NULLIF(count(*), 0), 0.0) "
    "AS policy_violation_rate, "
    "COALESCE(100.0 * count(*) FILTER (WHERE result = 'Pass') / NULLIF(count(*), 0), 0.0) "
    "AS pass_rate, "
    "COALESCE(100.0 * sum(findings_count) / NULLIF(count(*), 0), 0.0) "
    "AS findings_per_100_audits",
    [("all", "NULL AS department, NULL AS policy_area", ""),
     ("department", "department, NULL AS policy_area", "department"),
     ("cell", "department, policy_area", "department, policy_area")],
    "month BETWEEN '2024-04' AND '2024-09' AND policy_area IN ('Data Privacy', 'AML', 'KYC')",
    "cc")


def page_incident_tracker(incidents: DataFrame, statuses: Sequence[str] = (),
                          regions: Sequence[str] = (), departments: Sequence[str] = ()
                          ) -> dict[str, DataFrame]:
    """Incident tracker datasets under status, region and department slicers.

    ``incidents`` is the incident list, ``type_distribution`` the count and
    share per incident type, and ``cost_points`` the resolution-time against
    cost scatter.  An empty slicer selects everything.
    """
    sliced = slice_filter(incidents, {"status": statuses, "region": regions,
                                      "department": departments})
    listing = sliced.select("incident_id", "created_date", "incident_type", "severity", "status",
                            "department", "region", "assigned_to", "sla_deadline",
                            "sla_breached", "days_to_resolve", "estimated_cost_usd")
    return {"incidents": listing,
            "type_distribution": incident_type_breakdown(sliced),
            "cost_points": resolution_cost_points(sliced)}


def incident_tracker_rows(page: dict[str, DataFrame]) -> DataFrame:
    """The tracker's datasets as one table; ``level`` names the dataset, its columns are filled."""
    parts = [df.select(F.lit(level).alias("level"), "*") for level, df in page.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def quarter_of_month(month: Column) -> Column:
    """Quarter label such as 2024Q1 from a yyyy-MM month label; null stays null."""
    return F.concat(F.substring(month, 1, 4), F.lit("Q"),
                    F.ceil(F.substring(month, 6, 2).cast("int") / 3).cast("string"))


def quarterly_department_scorecard(incidents: DataFrame, checks: DataFrame) -> DataFrame:
    """Per department and quarter: incidents, breach rate, risk index, checks and pass rate.

    Incidents fall in the quarter they were created, checks in the quarter
    they were made.  Each side is aggregated to one row per (department,
    quarter) before the two are full-joined on null-safe keys, so no row is
    multiplied; a side with no rows for a pair leaves its columns null.
    Rates are percentages rounded half away from zero to 2 decimals.
    """
    keys = ["department", "quarter"]
    inc = incidents.groupBy(*keys).agg(
        rows().alias("total_incidents"),
        rnd(M.sla_breach_rate(), 2).alias("sla_breach_rate_pct"),
        rnd(M.risk_index(), 2).alias("risk_index"))
    chk = (checks.withColumn("quarter", quarter_of_month(F.col("month")))
           .groupBy(*keys).agg(rows().alias("total_checks"),
                               rnd(M.pass_rate(), 2).alias("pass_rate_pct"),
                               rnd(F.avg("score"), 2).alias("avg_compliance_score")))
    joined = inc.alias("l").join(
        chk.alias("r"),
        F.col("l.department").eqNullSafe(F.col("r.department"))
        & F.col("l.quarter").eqNullSafe(F.col("r.quarter")), "full")
    return (joined.select(*[F.coalesce(F.col(f"l.{k}"), F.col(f"r.{k}")).alias(k) for k in keys],
                          "total_incidents", "sla_breach_rate_pct", "risk_index",
                          "total_checks", "pass_rate_pct", "avg_compliance_score")
            .orderBy(F.asc_nulls_first("quarter"), F.asc_nulls_first("department")))


QUARTERLY_DEPARTMENT_SCORECARD_SQL = with_curated(
    ", i AS (SELECT department, quarter, count(*) AS total_incidents, "
    "CAST(ROUND(CAST(100.0 * count(*) FILTER (WHERE sla_breached = 1) / count(*) "
    "AS DECIMAL(30,8)), 2) AS DOUBLE) AS sla_breach_rate_pct, "
    "CAST(ROUND(CAST(0.4 * avg(severity_score) + 0.3 * (100.0 * count(*) FILTER "
    "(WHERE sla_breached = 1) / count(*)) + 0.3 * (100.0 * count(*) FILTER "
    "(WHERE escalated = 1) / count(*)) AS DECIMAL(30,8)), 2) AS DOUBLE) AS risk_index "
    "FROM ci GROUP BY department, quarter), "
    "c AS (SELECT department, substr(month, 1, 4) || 'Q' || "
    "CAST(CAST(ceil(CAST(substr(month, 6, 2) AS INTEGER) / 3.0) AS INTEGER) AS VARCHAR) "
    "AS quarter, count(*) AS total_checks, "
    "CAST(ROUND(CAST(100.0 * count(*) FILTER (WHERE result = 'Pass') / count(*) "
    "AS DECIMAL(30,8)), 2) AS DOUBLE) AS pass_rate_pct, "
    "CAST(ROUND(CAST(avg(score) AS DECIMAL(30,8)), 2) AS DOUBLE) AS avg_compliance_score "
    "FROM cc GROUP BY 1, 2) "
    "SELECT COALESCE(i.department, c.department) AS department, "
    "COALESCE(i.quarter, c.quarter) AS quarter, total_incidents, sla_breach_rate_pct, "
    "risk_index, total_checks, pass_rate_pct, avg_compliance_score FROM i FULL OUTER JOIN c "
    "ON i.department IS NOT DISTINCT FROM c.department AND i.quarter IS NOT DISTINCT FROM "
    "c.quarter ORDER BY quarter ASC NULLS FIRST, department ASC NULLS FIRST")
