"""Derived risk analyses: recurrence, weighted compliance, risk trend and SLA alerts.

Recurrence is the one analysis that compares rows with each other.  Rows
are first reduced to their distinct (keys, day) pairs, a bounded set
whatever the row count, the 30-day look-back runs as a range window over
those pairs, and the per-pair flags are joined back.  No group of raw
rows is ever gathered into one task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions import measures as M
from riskframe.functions.expressions import rnd, timestamp_ntz
from riskframe.operators.curate import with_curated
from riskframe.plans.strategy import bounded_broadcast

RECURRENCE_KEYS = ("department", "incident_type")


def recurrence_within_days(incidents: DataFrame, keys: Sequence[str] = RECURRENCE_KEYS,
                           days: int = 30) -> DataFrame:
    """Flag rows with an incident of the same keys opened 1 to ``days`` days earlier.

    Same-day rows do not count; a row with a null key or date gets 0.
    """
    keys = list(keys)
    day = F.unix_date(F.col("created_date"))
    valid = incidents.where(F.col("created_date").isNotNull())
    for k in keys:
        valid = valid.where(F.col(k).isNotNull())
    pairs = valid.select(*keys, "created_date").distinct()
    lookback = Window.partitionBy(*keys).orderBy(day).rangeBetween(-days, -1)
    flags = pairs.select(*keys, "created_date",
                         (F.count(F.lit(1)).over(lookback) > 0).cast("int").alias("_recur"))
    joined = incidents.join(bounded_broadcast(flags), on=[*keys, "created_date"], how="left")
    return joined.select("incident_id", "created_date", "department", "incident_type",
                         F.coalesce(F.col("_recur"), F.lit(0)).alias("is_recurrence"))


RECURRENCE_WITHIN_DAYS_SQL = with_curated(
    "SELECT a.incident_id, a.created_date, a.department, a.incident_type, "
    "CASE WHEN EXISTS (SELECT 1 FROM ci b WHERE b.department = a.department "
    "AND b.incident_type = a.incident_type AND b.created_date BETWEEN a.created_date - 30 "
    "AND a.created_date - 1) THEN 1 ELSE 0 END AS is_recurrence FROM ci a")


def weighted_compliance_score(checks: DataFrame, weights: DataFrame,
                              default_weight: float = 1.0) -> DataFrame:
    """Score per department weighted by policy area; unlisted areas weigh ``default_weight``.

    Checks are summed up by department and area first, so only that small
    result meets the weights.  An area listed more than once takes its
    largest weight.
    """
    sums = checks.groupBy("department", "policy_area").agg(
        F.count("score").alias("_n"), F.sum("score").alias("_sum"))
    listed = weights.groupBy("policy_area").agg(F.max("weight").alias("_w"))
    weight = F.coalesce(F.col("_w"), F.lit(default_weight))
    return sums.join(listed, on="policy_area", how="left").groupBy("department").agg(
        F.sum("_n").alias("scored_checks"),
        rnd(F.try_divide(F.sum(weight * F.col("_sum")),
                         F.sum(F.when(F.col("_n") > 0, weight * F.col("_n")))), 2)
        .alias("weighted_score"))


WEIGHTED_COMPLIANCE_SCORE_SQL = with_curated(
    ", w AS (SELECT cc.department, cc.score, COALESCE(pw.weight, 1.0) AS wt FROM cc "
    "LEFT JOIN policy_weights pw ON pw.policy_area = cc.policy_area) "
    "SELECT department, count(score) AS scored_checks, "
    "CAST(ROUND(CAST(sum(wt * score) / sum(CASE WHEN score IS NOT NULL THEN wt END) "
    "AS DECIMAL(30,8)), 2) AS DOUBLE) AS weighted_score FROM w GROUP BY department")


def monthly_risk_trend(incidents: DataFrame) -> DataFrame:
    """Risk index per month (null month left out) and its change from the prior listed month."""
    monthly = (incidents.where(F.col("month").isNotNull()).groupBy("month")
               .agg(rnd(M.risk_index(), 2).alias("risk_index")))
    prev = F.lag("risk_index").over(Window.orderBy("month"))
    return (monthly.withColumn("mom_change", rnd(F.col("risk_index") - prev, 2))
            .orderBy("month"))


MONTHLY_RISK_TREND_SQL = with_curated(
    ", m AS (SELECT month, CAST(ROUND(CAST(0.4 * avg(severity_score) + 0.3 * (100.0 * "
    "count(*) FILTER (WHERE sla_breached = 1) / count(*)) + 0.3 * (100.0 * count(*) FILTER "
    "(WHERE escalated = 1) / count(*)) AS DECIMAL(30,8)), 2) AS DOUBLE) AS risk_index "
    "FROM ci WHERE month IS NOT NULL GROUP BY month) "
    "SELECT month, risk_index, CAST(ROUND(CAST(risk_index - lag(risk_index) OVER "
    "(ORDER BY month) AS DECIMAL(30,8)), 2) AS DOUBLE) AS mom_change FROM m ORDER BY month")


def sla_breach_alerts(incidents: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Open, unresolved incidents past their SLA deadline, most overdue first.

    ``days_overdue`` counts started days from the deadline's midnight to
    ``as_of``, so a breached incident is at least 1 day overdue.
    """
    seconds = F.timestamp_diff("SECOND", F.col("sla_deadline").cast("timestamp_ntz"),
                               timestamp_ntz(as_of))
    return (incidents.where((F.col("is_open") == 1) & F.col("resolved_date").isNull()
                            & (F.col("sla_breached") == 1))
            .select("incident_id", "department", "severity", "status", "assigned_to",
                    "sla_deadline", F.ceil(seconds / 86400).cast("int").alias("days_overdue"))
            .orderBy(F.desc("days_overdue"), F.asc_nulls_first("incident_id")))


SLA_BREACH_ALERTS_SQL = with_curated(
    "SELECT incident_id, department, severity, status, assigned_to, sla_deadline, "
    "CAST(DATE '2025-01-01' - sla_deadline AS INTEGER) AS days_overdue FROM ci "
    "WHERE is_open = 1 AND resolved_date IS NULL AND sla_breached = 1 "
    "ORDER BY days_overdue DESC, incident_id ASC NULLS FIRST")


def sla_due_soon(incidents: DataFrame, as_of: _dt.datetime, within_days: int = 3) -> DataFrame:
    """Open, unresolved incidents not yet breached whose deadline falls within ``within_days``.

    ``days_left`` counts whole days from the ``as_of`` date to the deadline
    (0 for a deadline today); soonest first.  The early-warning companion
    of :func:`sla_breach_alerts`.
    """
    today = timestamp_ntz(as_of).cast("date")
    days_left = F.datediff(F.col("sla_deadline"), today)
    return (incidents.where((F.col("is_open") == 1) & F.col("resolved_date").isNull()
                            & (F.col("sla_breached") == 0) & F.col("sla_deadline").isNotNull())
            .select("incident_id", "department", "severity", "status", "assigned_to",
                    "sla_deadline", days_left.alias("days_left"))
            .where(F.col("days_left") <= within_days)
            .orderBy(F.asc("days_left"), F.asc_nulls_first("incident_id")))


SLA_DUE_SOON_SQL = with_curated(
    "SELECT incident_id, department, severity, status, assigned_to, sla_deadline, "
    "CAST(sla_deadline - DATE '2025-01-01' AS INTEGER) AS days_left FROM ci "
    "WHERE is_open = 1 AND resolved_date IS NULL AND sla_breached = 0 "
    "AND sla_deadline IS NOT NULL AND sla_deadline - DATE '2025-01-01' <= 3 "
    "ORDER BY days_left ASC, incident_id ASC NULLS FIRST")
