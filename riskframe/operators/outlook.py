"""How long incidents take, and how likely a new one is to breach its SLA."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.curate import with_curated
from riskframe.plans.strategy import bounded_broadcast

# Columns known when an incident opens, in the order in which they refine the estimate.
FORECAST_KEYS = ("severity", "incident_type")
# Weight of the coarser estimate, in incidents: small groups stay close to it.
PRIOR_INCIDENTS = 200.0


def resolution_curve(incidents: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Share of incidents still unresolved after each number of days, per severity.

    Open incidents count for as long as they are known to have lasted (the
    product-limit estimate).  Left out are rows without a resolution that aren't
    open, and those without or with a negative duration.
    """
    lasted = F.coalesce("days_to_resolve", F.when(
        F.col("resolved_date").isNull() & (F.col("is_open") == 1),
        F.datediff(F.lit(as_of.date()), "created_date")))
    per_day = (incidents.select("severity", lasted.alias("days"), "days_to_resolve").where("days >= 0")
               .groupBy("severity", "days").agg(F.count("*").alias("n"),
                                                F.count("days_to_resolve").alias("resolved")))
    by_severity = Window.partitionBy("severity")
    at_risk = F.sum("n").over(by_severity.orderBy(F.desc("days")))
    left = F.product(1 - F.col("resolved") / F.col("at_risk")).over(by_severity.orderBy("days"))
    return (per_day.withColumn("at_risk", at_risk).where("resolved > 0")
            .select("severity", "days", "at_risk", "resolved", left.alias("share_unresolved")))


RESOLUTION_CURVE_SQL = with_curated("""
, d AS (SELECT severity, resolved_date IS NOT NULL AS done,
               CAST(coalesce(resolved_date, DATE '2025-01-01') - created_date AS INTEGER) AS days
        FROM ci WHERE (resolved_date IS NOT NULL OR is_open = 1)
        AND coalesce(resolved_date, DATE '2025-01-01') >= created_date),
r AS (SELECT a.severity, a.days, count(*) FILTER (WHERE a.done) AS resolved,
             (SELECT count(*) FROM d b WHERE b.severity IS NOT DISTINCT FROM a.severity
              AND b.days >= a.days) AS at_risk
      FROM d a GROUP BY a.severity, a.days)
SELECT severity, days, at_risk, resolved,
       product(1 - resolved / at_risk) OVER (PARTITION BY severity ORDER BY days) AS share_unresolved
FROM r WHERE resolved > 0""")


def sla_breach_forecast(incidents: DataFrame, opened_from: _dt.date,
                        keys: Sequence[str] = FORECAST_KEYS, prior: float = PRIOR_INCIDENTS
                        ) -> DataFrame:
    """Chance of a breach for each incident opened from a day on, learned from those before.

    The estimate starts at the breached share of all earlier incidents with as
    many days to their deadline, and is refined by one key after another:
    each group's share is drawn towards the coarser estimate, the more so the
    fewer incidents it has.  Groups not seen before keep the coarser one.  Only
    counts are learned, so a rerun gives the same values.
    """
    allowed = F.datediff("sla_deadline", "created_date")
    dated = incidents.where("created_date IS NOT NULL").withColumn("allowed", allowed)
    counts = bounded_broadcast(
        dated.where(F.col("created_date") < F.lit(opened_from)).groupBy("allowed", *keys).agg(
            F.count("*").alias("n"), F.sum("sla_breached").alias("breached")))
    total = counts.agg(F.coalesce(F.try_divide(F.sum("breached").cast("double"), F.sum("n")),
                                  F.lit(0.5))).first()[0]
    scored = dated.where((F.col("created_date") >= F.lit(opened_from))
                         & F.col("sla_deadline").isNotNull()).withColumn("chance", F.lit(total))
    for depth in range(len(keys) + 1):
        group = ["allowed", *keys[:depth]]
        seen = bounded_broadcast(counts.groupBy(*(F.col(c).alias(f"_{c}") for c in group)).agg(
            F.sum("n").alias("_n"), F.sum("breached").alias("_hit")))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]
        weight = prior if depth else 0.0
        scored = scored.join(seen, same, "left").withColumn("chance", F.coalesce(
            (F.col("_hit") + weight * F.col("chance")) / (F.col("_n") + weight), "chance")).drop(
            "_n", "_hit", *(f"_{c}" for c in group))
    return scored.select("incident_id", "created_date", "sla_deadline",
                         F.col("chance").alias("breach_probability"))
