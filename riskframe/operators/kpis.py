"""Headline KPIs over the curated tables.

Each KPI is one aggregation: scalar KPIs are a single global ``agg`` (a
partial aggregate per task and one tiny final merge), grouped KPIs a
``groupBy`` on a low-cardinality key whose map-side combine absorbs hot
keys.  Shares of the total are taken on the aggregated rows, never by a
second scan.  Rounding is half away from zero on the printed value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.expressions import count_where, pct, ratio_pct, rnd, rows
from riskframe.operators.curate import with_curated
from riskframe.sources.schemas import RESOLVED_STATUSES

MONEY = "decimal(30,8)"


def _sql_rnd(x: str, digits: int) -> str:
    return f"CAST(ROUND(CAST({x} AS DECIMAL(30,8)), {digits}) AS DOUBLE)"


def _sql_pct(num: str, den: str, digits: int = 2) -> str:
    return _sql_rnd(f"100.0 * ({num}) / NULLIF({den}, 0)", digits)


def money_sum(c: F.Column) -> F.Column:
    """Exact, order-independent sum of amounts."""
    return F.sum(c.cast(MONEY))


def money_avg(c: F.Column) -> F.Column:
    return F.avg(c.cast(MONEY))


def risk_index(avg_severity: F.Column, breaches: F.Column, escalations: F.Column,
               total: F.Column, weights: tuple[float, float, float] = (0.4, 0.3, 0.3)) -> F.Column:
    """Weighted mean severity plus weighted breach and escalation percentages."""
    w_sev, w_breach, w_esc = weights
    return (F.lit(w_sev) * avg_severity
            + F.lit(w_breach) * ratio_pct(breaches, total)
            + F.lit(w_esc) * ratio_pct(escalations, total))


def sla_breach_rate(incidents: DataFrame) -> DataFrame:
    """Percent of all incidents that breached their SLA."""
    return incidents.agg(
        pct(count_where(F.col("sla_breached") == 1), rows()).alias("sla_breach_rate_pct"))


SLA_BREACH_RATE_SQL = with_curated(
    f"SELECT {_sql_pct('count(*) FILTER (WHERE sla_breached = 1)', 'count(*)')} "
    "AS sla_breach_rate_pct FROM ci")


def monthly_incidents(incidents: DataFrame) -> DataFrame:
    """Incidents per creation month, null month as its own row, ascending."""
    return (incidents.groupBy("month").agg(rows().alias("incident_count"))
            .orderBy(F.asc_nulls_first("month")))


MONTHLY_INCIDENTS_SQL = with_curated(
    "SELECT month, count(*) AS incident_count FROM ci GROUP BY month "
    "ORDER BY month ASC NULLS FIRST")


def compliance_score(checks: DataFrame) -> DataFrame:
    """Unweighted mean score and percent of checks passed."""
    return checks.agg(
        rnd(F.avg("score"), 2).alias("overall_compliance_score"),
        pct(count_where(F.col("passed") == 1), rows()).alias("pass_rate_pct"))


COMPLIANCE_SCORE_SQL = with_curated(
    f"SELECT {_sql_rnd('avg(score)', 2)} AS overall_compliance_score, "
    f"{_sql_pct('count(*) FILTER (WHERE passed = 1)', 'count(*)')} AS pass_rate_pct FROM cc")


def run_success(runs: DataFrame) -> DataFrame:
    """Pipeline success rate; every run that is not exactly Success counts as failed."""
    ok = count_where(F.col("success") == 1)
    return runs.agg(
        pct(ok, rows()).alias("pipeline_success_rate_pct"),
        rows().alias("total_runs"),
        ok.alias("successful_runs"),
        (rows() - ok).alias("failed_runs"))


RUN_SUCCESS_SQL = with_curated(
    f"SELECT {_sql_pct('count(*) FILTER (WHERE success = 1)', 'count(*)')} "
    "AS pipeline_success_rate_pct, count(*) AS total_runs, "
    "count(*) FILTER (WHERE success = 1) AS successful_runs, "
    "count(*) - count(*) FILTER (WHERE success = 1) AS failed_runs FROM cp")


def time_to_resolve(incidents: DataFrame) -> DataFrame:
    """Mean (1 decimal), shortest and longest days to resolve over rows with a duration."""
    d = F.col("days_to_resolve")
    return incidents.where(d.isNotNull()).agg(
        rnd(F.avg(d), 1).alias("mean_time_to_resolve_days"),
        F.min(d).alias("min_days"), F.max(d).alias("max_days"))


TIME_TO_RESOLVE_SQL = with_curated(
    f"SELECT {_sql_rnd('avg(days_to_resolve)', 1)} AS mean_time_to_resolve_days, "
    "min(days_to_resolve) AS min_days, max(days_to_resolve) AS max_days "
    "FROM ci WHERE days_to_resolve IS NOT NULL")


def high_risk_volume(incidents: DataFrame, severities: tuple[str, ...] = ("High", "Critical")
                     ) -> DataFrame:
    """Rows per listed severity that occurs, as a share of all incidents.

    One global aggregate counts each listed severity and the total together;
    the counts are then turned into rows.
    """
    counts = incidents.agg(rows().alias("_total"), *[
        count_where(F.col("severity") == s).alias(f"_n{i}") for i, s in enumerate(severities)])
    cells = F.inline(F.array(*[
        F.struct(F.lit(s).alias("severity"), F.col(f"_n{i}").alias("case_count"))
        for i, s in enumerate(severities)]))
    return (counts.select("_total", cells)
            .where(F.col("case_count") > 0)
            .select("severity", "case_count",
                    pct(F.col("case_count"), F.col("_total")).alias("pct_of_total")))


HIGH_RISK_VOLUME_SQL = with_curated(
    f"SELECT severity, count(*) AS case_count, "
    f"{_sql_pct('count(*)', '(SELECT count(*) FROM ci)')} AS pct_of_total "
    "FROM ci WHERE severity IN ('High', 'Critical') GROUP BY severity")


def open_closed_ratio(incidents: DataFrame) -> DataFrame:
    """Open and closed counts; closed is every row that is not open."""
    opened = count_where(F.col("is_open") == 1)
    closed = rows() - opened
    return incidents.agg(
        opened.alias("open_cases"), closed.alias("closed_cases"),
        rnd(F.try_divide(opened, closed), 2).alias("open_closed_ratio"))


OPEN_CLOSED_RATIO_SQL = with_curated(
    "SELECT count(*) FILTER (WHERE is_open = 1) AS open_cases, "
    "count(*) - count(*) FILTER (WHERE is_open = 1) AS closed_cases, "
    + _sql_rnd("CAST(count(*) FILTER (WHERE is_open = 1) AS DOUBLE) / "
               "NULLIF(count(*) - count(*) FILTER (WHERE is_open = 1), 0)", 2)
    + " AS open_closed_ratio FROM ci")


def _flag_rate(df: DataFrame, flag: str, rate_name: str, count_name: str,
               total_name: str) -> DataFrame:
    summed = F.sum(flag).cast("bigint")
    return df.agg(pct(summed, rows()).alias(rate_name), summed.alias(count_name),
                  rows().alias(total_name))


def escalation_rate(incidents: DataFrame) -> DataFrame:
    """Percent of incidents with the escalated flag (not the Escalated status)."""
    return _flag_rate(incidents, "escalated", "escalation_rate_pct", "escalated_count",
                      "total_incidents")


ESCALATION_RATE_SQL = with_curated(
    f"SELECT {_sql_pct('sum(escalated)', 'count(*)')} AS escalation_rate_pct, "
    "CAST(sum(escalated) AS BIGINT) AS escalated_count, count(*) AS total_incidents FROM ci")


def policy_violation_rate(checks: DataFrame) -> DataFrame:
    """Percent of checks whose result is exactly Fail."""
    failed = count_where(F.col("result") == "Fail")
    return checks.agg(pct(failed, rows()).alias("violation_rate_pct"),
                      rows().alias("total_checks"), failed.alias("violations"))


POLICY_VIOLATION_RATE_SQL = with_curated(
    "SELECT " + _sql_pct("count(*) FILTER (WHERE result = 'Fail')", "count(*)") + " "
    "AS violation_rate_pct, count(*) AS total_checks, "
    "count(*) FILTER (WHERE result = 'Fail') AS violations FROM cc")


def audit_finding_rate(checks: DataFrame) -> DataFrame:
    """Findings per 100 checks; may exceed 100."""
    findings = F.sum("findings_count").cast("bigint")
    return checks.agg(pct(findings, rows()).alias("findings_per_100_audits"),
                      findings.alias("total_findings"), rows().alias("total_audits"))


AUDIT_FINDING_RATE_SQL = with_curated(
    f"SELECT {_sql_pct('sum(findings_count)', 'count(*)')} AS findings_per_100_audits, "
    "CAST(sum(findings_count) AS BIGINT) AS total_findings, count(*) AS total_audits FROM cc")


def repeat_incident_rate(incidents: DataFrame) -> DataFrame:
    """Percent of incidents flagged as repeats by the reporter."""
    return _flag_rate(incidents, "repeat_incident", "repeat_incident_rate_pct",
                      "repeat_incidents", "total_incidents")


REPEAT_INCIDENT_RATE_SQL = with_curated(
    f"SELECT {_sql_pct('sum(repeat_incident)', 'count(*)')} AS repeat_incident_rate_pct, "
    "CAST(sum(repeat_incident) AS BIGINT) AS repeat_incidents, count(*) AS total_incidents "
    "FROM ci")


def resolution_cost(incidents: DataFrame,
                    resolved_statuses: tuple[str, ...] = RESOLVED_STATUSES) -> DataFrame:
    """Mean and total cost of incidents with a resolved status; the count includes null costs."""
    cost = F.col("estimated_cost_usd")
    return incidents.where(F.col("status").isin(list(resolved_statuses))).agg(
        rnd(money_avg(cost), 2).alias("avg_resolution_cost_usd"),
        rnd(money_sum(cost), 2).alias("total_cost_usd"),
        rows().alias("resolved_incidents"))


RESOLUTION_COST_SQL = with_curated(
    f"SELECT {_sql_rnd('avg(estimated_cost_usd)', 2)} AS avg_resolution_cost_usd, "
    f"{_sql_rnd('sum(estimated_cost_usd)', 2)} AS total_cost_usd, "
    "count(*) AS resolved_incidents FROM ci WHERE status IN ('Resolved', 'Closed')")


def department_risk_index(incidents: DataFrame,
                          weights: tuple[float, float, float] = (0.4, 0.3, 0.3)) -> DataFrame:
    """Risk index per department, highest first.

    0.4 x mean severity score + 0.3 x breach percent + 0.3 x escalation
    percent, from unrounded parts and rounded once.
    """
    breaches = F.sum("sla_breached").cast("bigint")
    escalations = F.sum("escalated").cast("bigint")
    return risk_table(incidents.groupBy("department").agg(
        rows().alias("total_incidents"),
        F.avg("severity_score").alias("_sev"),
        breaches.alias("sla_breaches"),
        escalations.alias("escalations")), weights)


def risk_table(departments: DataFrame,
               weights: tuple[float, float, float] = (0.4, 0.3, 0.3)) -> DataFrame:
    """The risk index from each department's counts and its mean severity ``_sev``."""
    return (departments
        .select("department", "total_incidents",
                rnd(F.col("_sev"), 2).alias("avg_severity_score"),
                "sla_breaches", "escalations",
                rnd(risk_index(F.col("_sev"), F.col("sla_breaches"), F.col("escalations"),
                               F.col("total_incidents"), weights), 2)
                .alias("department_risk_index"))
        .orderBy(F.desc_nulls_last("department_risk_index"), F.asc_nulls_first("department")))


DEPARTMENT_RISK_INDEX_SQL = with_curated(
    "SELECT department, count(*) AS total_incidents, "
    f"{_sql_rnd('avg(severity_score)', 2)} AS avg_severity_score, "
    "CAST(sum(sla_breached) AS BIGINT) AS sla_breaches, "
    "CAST(sum(escalated) AS BIGINT) AS escalations, "
    + _sql_rnd("0.4 * avg(severity_score) + 0.3 * (100.0 * sum(sla_breached) / count(*)) "
               "+ 0.3 * (100.0 * sum(escalated) / count(*))", 2)
    + " AS department_risk_index FROM ci GROUP BY department "
    "ORDER BY department_risk_index DESC NULLS LAST, department ASC NULLS FIRST")


def monthly_trend(incidents: DataFrame) -> DataFrame:
    """Monthly counts with the change from the preceding listed month.

    Undated incidents have a row of their own, which no change is measured
    against or on.
    ``lag`` runs over the aggregated months (one row per label), so the
    single window partition holds a handful of rows at any data size.
    """
    return month_changes(incidents.groupBy("month").agg(rows().alias("incident_count")))


def month_changes(monthly: DataFrame) -> DataFrame:
    """Each month's incident_count with its change from the dated month before it."""
    dated = F.col("month").isNotNull()
    prev = F.lag("incident_count").over(Window.partitionBy(dated).orderBy("month"))
    return (monthly.withColumn("_prev", prev)
            .select("month", "incident_count",
                    (F.col("incident_count") - F.col("_prev")).alias("mom_change"),
                    pct(F.col("incident_count") - F.col("_prev"), F.col("_prev"), 1)
                    .alias("mom_change_pct"))
            .orderBy(F.asc_nulls_first("month")))


MONTHLY_TREND_SQL = with_curated(
    "SELECT month, incident_count, incident_count - prev AS mom_change, "
    f"{_sql_pct('incident_count - prev', 'prev', 1)} AS mom_change_pct FROM ("
    "SELECT month, incident_count, lag(incident_count) OVER (PARTITION BY month IS NULL ORDER BY month) "
    "AS prev FROM (SELECT month, count(*) AS incident_count FROM ci GROUP BY month)) "
    "ORDER BY month ASC NULLS FIRST")


def compliance_by_department(checks: DataFrame) -> DataFrame:
    """Checks, passes, pass rate and mean score per department, lowest pass rate first."""
    passed = count_where(F.col("result") == "Pass")
    return (checks.groupBy("department").agg(
        rows().alias("total_checks"), passed.alias("passed_checks"),
        pct(passed, rows()).alias("pass_rate_pct"),
        rnd(F.avg("score"), 2).alias("avg_score"))
        .orderBy(F.asc_nulls_first("pass_rate_pct"), F.asc_nulls_first("department")))


COMPLIANCE_BY_DEPARTMENT_SQL = with_curated(
    "SELECT department, count(*) AS total_checks, "
    "count(*) FILTER (WHERE result = 'Pass') AS passed_checks, "
    + _sql_pct("count(*) FILTER (WHERE result = 'Pass')", "count(*)") + " AS pass_rate_pct, "
    f"{_sql_rnd('avg(score)', 2)} AS avg_score FROM cc GROUP BY department "
    "ORDER BY pass_rate_pct ASC NULLS FIRST, department ASC NULLS FIRST")


def incident_type_breakdown(incidents: DataFrame) -> DataFrame:
    """Count, share of all incidents and mean cost per incident type, most frequent first."""
    total = F.sum("count").over(Window.partitionBy())
    return (incidents.groupBy("incident_type").agg(
        rows().alias("count"), money_avg(F.col("estimated_cost_usd")).alias("_cost"))
        .select("incident_type", "count", pct(F.col("count"), total).alias("pct_share"),
                rnd(F.col("_cost"), 2).alias("avg_cost_usd"))
        .orderBy(F.desc("count"), F.asc_nulls_first("incident_type")))


INCIDENT_TYPE_BREAKDOWN_SQL = with_curated(
    "SELECT incident_type, count(*) AS count, "
    f"{_sql_pct('count(*)', '(SELECT count(*) FROM ci)')} AS pct_share, "
    f"{_sql_rnd('avg(estimated_cost_usd)', 2)} AS avg_cost_usd FROM ci GROUP BY incident_type "
    "ORDER BY count DESC, incident_type ASC NULLS FIRST")


def regional_risk(incidents: DataFrame) -> DataFrame:
    """Incidents, breaches and mean severity per region, most incidents first."""
    return (incidents.groupBy("region").agg(
        rows().alias("incident_count"),
        F.sum("sla_breached").cast("bigint").alias("sla_breaches"),
        rnd(F.avg("severity_score"), 2).alias("avg_severity"))
        .orderBy(F.desc("incident_count"), F.asc_nulls_first("region")))


REGIONAL_RISK_SQL = with_curated(
    "SELECT region, count(*) AS incident_count, CAST(sum(sla_breached) AS BIGINT) "
    f"AS sla_breaches, {_sql_rnd('avg(severity_score)', 2)} AS avg_severity FROM ci "
    "GROUP BY region ORDER BY incident_count DESC, region ASC NULLS FIRST")


def distinct_departments(incidents: DataFrame) -> DataFrame:
    """Exact count of distinct non-null department texts."""
    return incidents.agg(F.count_distinct("department").alias("distinct_departments"))


DISTINCT_DEPARTMENTS_SQL = with_curated(
    "SELECT count(DISTINCT department) AS distinct_departments FROM ci")
