"""Measures: named aggregate columns that evaluate at any grain under any filter.

A measure is unrounded, and its rates fall back to 0 on an empty group.
``evaluate`` applies a set of measures under a ``groupBy``; the same
columns drive the dashboard pages, the relationships and the stream.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.expressions import rate, rows
from riskframe.sources.schemas import RESOLVED_STATUSES

Measure = Callable[[], Column]


def total_incidents() -> Column:
    return rows()


def sla_breach_rate() -> Column:
    return rate(F.col("sla_breached") == 1)


def avg_compliance_score() -> Column:
    return F.avg("score")


def mttr_days() -> Column:
    return F.avg("days_to_resolve")


def escalation_rate() -> Column:
    return rate(F.col("escalated") == 1)


def run_success_rate() -> Column:
    return rate(F.col("status") == "Success")


def policy_violation_rate() -> Column:
    return rate(F.col("result") == "Fail")


def pass_rate() -> Column:
    return rate(F.col("result") == "Pass")


def repeat_incident_rate() -> Column:
    return rate(F.col("repeat_incident") == 1)


def findings_per_100_audits() -> Column:
    return F.coalesce(F.try_divide(F.lit(100.0) * F.sum("findings_count"), rows()),
                      F.lit(0.0))


def avg_resolution_cost(resolved_statuses: Sequence[str] = RESOLVED_STATUSES) -> Column:
    cost = F.when(F.col("status").isin(list(resolved_statuses)), F.col("estimated_cost_usd"))
    return F.avg(cost.cast("decimal(30,8)")).cast("double")


def risk_index(weights: tuple[float, float, float] = (0.4, 0.3, 0.3)) -> Column:
    """Risk index formula at any grain; null when the group has no severity score."""
    w_sev, w_breach, w_esc = weights
    return (F.lit(w_sev) * F.avg("severity_score") + F.lit(w_breach) * sla_breach_rate()
            + F.lit(w_esc) * escalation_rate())


INCIDENT_MEASURES: Mapping[str, Measure] = {
    "total_incidents": total_incidents,
    "sla_breach_rate": sla_breach_rate,
    "mttr_days": mttr_days,
    "escalation_rate": escalation_rate,
    "repeat_incident_rate": repeat_incident_rate,
    "avg_resolution_cost": avg_resolution_cost,
    "risk_index": risk_index,
}

CHECK_MEASURES: Mapping[str, Measure] = {
    "avg_compliance_score": avg_compliance_score,
    "policy_violation_rate": policy_violation_rate,
    "pass_rate": pass_rate,
    "findings_per_100_audits": findings_per_100_audits,
}

RUN_MEASURES: Mapping[str, Measure] = {"pipeline_success_rate": run_success_rate}


def evaluate(df: DataFrame, measures: Mapping[str, Measure] | Sequence[str],
             group_by: Sequence[str] = (), catalog: Mapping[str, Measure] | None = None,
             filters: Mapping[str, Sequence[object]] | None = None) -> DataFrame:
    """Evaluate measures per group (one row overall when ``group_by`` is empty).

    ``measures`` maps output names to measure builders, or names measures
    of ``catalog``.  ``filters`` keeps rows whose column equals one of the
    listed values (OR within a column, AND across columns; an empty list
    keeps everything).  Null group keys form their own groups.
    """
    if not isinstance(measures, Mapping):
        source = catalog or {**INCIDENT_MEASURES, **CHECK_MEASURES, **RUN_MEASURES}
        measures = {name: source[name] for name in measures}
    for column, values in (filters or {}).items():
        if values:
            df = df.where(F.col(column).isin(list(values)))
    aggs = [build().alias(name) for name, build in measures.items()]
    if group_by:
        return df.groupBy(*group_by).agg(*aggs)
    return df.agg(*aggs)
