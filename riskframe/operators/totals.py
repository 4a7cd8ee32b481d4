"""Totals that many report and dashboard datasets share.

Each fact table is aggregated once, by every column the datasets group on, and
stored: a few thousand rows at any size of the data.  Charts, tables and
headline values are then sums over those rows.  Exact counts of repeated ids
don't add up and take a second, narrow scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.expressions import count_where, pct, rnd, rows
from riskframe.operators import kpis, quality
from riskframe.plans.strategy import materialize, stack_rows
from riskframe.sources.schemas import HIGH_SEVERITIES, POLICY_AREAS, RESOLVED_STATUSES

INCIDENT_KEYS = ("month", "severity", "department", "incident_type")
CHECK_KEYS = ("department", "policy_area")


def _total(name: str, value: Column) -> Column:
    """A sum of whole numbers; null if no row has a value."""
    return value.cast("bigint").alias(name)


@dataclass(frozen=True)
class SharedTotals:
    """The stored totals of curated incidents, checks and runs, and repeated ids per table."""

    incidents: DataFrame
    checks: DataFrame
    runs: DataFrame

    @classmethod
    def of(cls, incidents: DataFrame, checks: DataFrame, runs: DataFrame) -> SharedTotals:
        cost = F.when(F.col("status").isin(list(RESOLVED_STATUSES)),
                      F.col("estimated_cost_usd")).cast(kpis.MONEY)
        return cls(
            materialize(incidents.groupBy(*INCIDENT_KEYS).agg(
                rows().alias("n"), count_where(F.col("sla_breached") == 1).alias("breached"),
                count_where(F.col("is_open") == 1).alias("opened"),
                _total("escalated", F.sum("escalated")), _total("repeated", F.sum("repeat_incident")),
                _total("days", F.sum("days_to_resolve")), F.count("days_to_resolve").alias("timed"),
                F.sum(cost).alias("cost"), F.count(cost).alias("priced"),
                _total("severities", F.sum("severity_score")), F.count("severity_score").alias("rated"),
                *quality.row_rule_counts(quality.INCIDENT_RULES))),
            materialize(checks.groupBy(*CHECK_KEYS).agg(
                rows().alias("n"), count_where(F.col("result") == "Pass").alias("passed"),
                count_where(F.col("result") == "Fail").alias("failed"),
                _total("findings", F.sum("findings_count")),
                F.sum(F.col("score").cast(kpis.MONEY)).alias("scores"), F.count("score").alias("scored"),
                *quality.row_rule_counts(quality.CHECK_RULES))),
            runs.agg(rows().alias("n"), count_where(F.col("success") == 1).alias("succeeded")))


def sums(totals: DataFrame, *keys: str) -> DataFrame:
    """Totals by fewer columns, or one row of them all."""
    kept = [c for c in totals.columns if c not in (*INCIDENT_KEYS, *CHECK_KEYS)]
    return totals.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in kept))


def _mean(total: str, n: str) -> Column:
    return F.try_divide(F.col(total).cast("double"), F.col(n))


def department_risk(incidents: DataFrame) -> DataFrame:
    """The department risk index of :func:`kpis.department_risk_index`, from totals."""
    return kpis.risk_table(sums(incidents, "department").select(
        "department", F.col("n").alias("total_incidents"), _mean("severities", "rated").alias("_sev"),
        F.col("breached").alias("sla_breaches"), F.col("escalated").alias("escalations")))


def department_ranking(incidents: DataFrame) -> DataFrame:
    """Departments by risk index with their rank: ties share one, a null index has none."""
    index = F.col("department_risk_index")
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("department_risk_index")))
    return department_risk(incidents).withColumn("rank", F.when(index.isNotNull(), rank))


def monthly_risk(incidents: DataFrame) -> DataFrame:
    """The risk index of each month; undated incidents are left out."""
    return sums(incidents.where("month IS NOT NULL"), "month").select("month", rnd(
        kpis.risk_index(_mean("severities", "rated"), F.col("breached"),
                        F.coalesce("escalated", F.lit(0)), F.col("n")), 2).alias("risk_index"))


def monthly_trend(incidents: DataFrame) -> DataFrame:
    """The counts and changes of :func:`kpis.monthly_trend`, from totals."""
    return kpis.month_changes(sums(incidents, "month").select(
        "month", F.col("n").alias("incident_count")))


def heatmap(checks: DataFrame, areas: Sequence[str] = POLICY_AREAS) -> DataFrame:
    """Mean score of every department in every listed policy area; null for an empty cell."""
    cells = [F.struct(F.lit(area).alias("policy_area"), F.try_divide(
        F.sum(F.when(F.col("policy_area") == area, F.col("scores"))).cast("double"),
        F.sum(F.when(F.col("policy_area") == area, F.col("scored")))).alias("avg_score"))
        for area in areas]
    return checks.groupBy("department").agg(F.array(*cells).alias("cells")).select(
        "department", F.inline("cells"))


def pass_rates(checks: DataFrame) -> DataFrame:
    """Percent of checks passed per department, to 1 decimal, lowest first."""
    return (sums(checks, "department").select(
        "department", pct(F.col("passed"), F.col("n"), 1).alias("pass_rate"))
        .orderBy(F.asc_nulls_first("pass_rate"), F.asc_nulls_first("department")))


def breach_rates(incidents: DataFrame) -> DataFrame:
    """Percent of incidents that breached their SLA per department, to 1 decimal, highest first."""
    return (sums(incidents, "department").select(
        "department", pct(F.col("breached"), F.col("n"), 1).alias("breach_rate"))
        .orderBy(F.desc_nulls_last("breach_rate"), F.asc_nulls_first("department")))


def headline_values(totals: SharedTotals) -> DataFrame:
    """One row with every headline value of the report and the executive page but data quality."""
    share = {name: pct(F.col(name), F.col("n")) for name in ("breached", "escalated", "repeated")}
    incidents = sums(totals.incidents.withColumn("high", F.when(
        F.col("severity").isin(list(HIGH_SEVERITIES)), F.col("n")))).select(
        share["breached"].alias("sla_breach_rate_pct"),
        F.coalesce("n", F.lit(0)).alias("total_incidents"),
        F.coalesce("high", F.lit(0)).alias("high_risk_cases"),
        rnd(_mean("days", "timed"), 1).alias("mean_time_to_resolve_days"),
        rnd(F.try_divide(F.col("opened"), F.col("n") - F.col("opened")), 2)
        .alias("open_closed_ratio"),
        share["escalated"].alias("escalation_rate_pct"),
        share["repeated"].alias("repeat_incident_rate_pct"),
        rnd(F.try_divide(F.col("cost"), F.col("priced")), 2).alias("avg_resolution_cost_usd"))
    checks = sums(totals.checks).select(
        rnd(_mean("scores", "scored"), 2).alias("avg_compliance_score"),
        pct(F.col("failed"), F.col("n")).alias("policy_violation_rate_pct"),
        pct(F.col("findings"), F.col("n")).alias("findings_per_100_audits"))
    runs = totals.runs.select(pct(F.col("succeeded"), F.col("n")).alias("pipeline_success_rate_pct"))
    parts = [incidents, checks, runs]
    return stack_rows(parts, [c for part in parts for c in part.columns])


def quality_score(totals: SharedTotals, incidents: DataFrame, checks: DataFrame) -> DataFrame:
    """The pooled data quality score; of the two tables only the ids are read again."""
    ledgers = []
    for stored, table, rules in ((totals.incidents, incidents, quality.INCIDENT_RULES),
                                 (totals.checks, checks, quality.CHECK_RULES)):
        names = quality.count_names(rules)
        counted = [name for name, rule in zip(names, rules, strict=True) if rule.ok]
        repeats = [quality.repeated_rows(table, rule.unique_key).select(F.col("_repeats").alias(name))
                   for name, rule in zip(names, rules, strict=True) if rule.unique_key]
        broken = stored.agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counted))
        ledgers.append(quality.check_ledger(stack_rows([broken, *repeats], names), rules))
    return quality.quality_overall(ledgers).select(F.col("overall_score").alias("data_quality_score"))
