"""Workload and consistency views over owners, auditors and pipelines.

Owners and auditors are the most skewed keys of the data (one owner or
auditor can hold a large share of all rows).  Every view here is a
partial aggregate on that key, so a hot key is reduced inside each task
before the shuffle, and comparisons with the overall figure are taken on
the aggregated rows.  Duration quantiles use Spark's mergeable quantile
sketch, so no group's values are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.expressions import (
    WHITE_SPACE, count_where, pct, ratio_pct, rnd, rows)
from riskframe.operators.curate import with_curated

# Relative error of the duration quantile sketch.
QUANTILE_ACCURACY = 10_000


def owner_workload(incidents: DataFrame) -> DataFrame:
    """Per owner: incidents, open ones, open and breached ones, breach rate, days to resolve.

    Busiest open queues first; a null owner is its own row.
    """
    return (incidents.groupBy("assigned_to").agg(
        rows().alias("total_incidents"),
        count_where(F.col("is_open") == 1).alias("open_incidents"),
        count_where((F.col("is_open") == 1) & (F.col("sla_breached") == 1)).alias("open_breached"),
        pct(count_where(F.col("sla_breached") == 1), rows()).alias("breach_rate_pct"),
        rnd(F.avg("days_to_resolve"), 1).alias("mttr_days"))
        .orderBy(F.desc("open_incidents"), F.asc_nulls_first("assigned_to")))


OWNER_WORKLOAD_SQL = with_curated(
    "SELECT assigned_to, count(*) AS total_incidents, "
    "count(*) FILTER (WHERE is_open = 1) AS open_incidents, "
    "count(*) FILTER (WHERE is_open = 1 AND sla_breached = 1) AS open_breached, "
    "CAST(ROUND(CAST(100.0 * count(*) FILTER (WHERE sla_breached = 1) / count(*) "
    "AS DECIMAL(30,8)), 2) AS DOUBLE) AS breach_rate_pct, "
    "CAST(ROUND(CAST(avg(days_to_resolve) AS DECIMAL(30,8)), 1) AS DOUBLE) AS mttr_days "
    "FROM ci GROUP BY assigned_to ORDER BY open_incidents DESC, assigned_to ASC NULLS FIRST")


def auditor_consistency(checks: DataFrame) -> DataFrame:
    """Per auditor: pass rate against the overall pass rate, largest deviation first.

    ``deviation_pct`` is the auditor's pass rate minus the rate over all
    checks, both unrounded before the difference and reported to 2 decimals.
    """
    per = checks.groupBy("auditor").agg(
        rows().alias("total_checks"),
        count_where(F.col("result") == "Pass").alias("_passed"),
        rnd(F.avg("score"), 2).alias("avg_score"))
    everyone = Window.partitionBy()
    overall = ratio_pct(F.sum("_passed").over(everyone), F.sum("total_checks").over(everyone))
    own = ratio_pct(F.col("_passed"), F.col("total_checks"))
    return (per.select("auditor", "total_checks", rnd(own, 2).alias("pass_rate_pct"),
                       rnd(overall, 2).alias("overall_pass_rate_pct"),
                       rnd(own - overall, 2).alias("deviation_pct"), "avg_score")
            .orderBy(F.desc(F.abs("deviation_pct")), F.asc_nulls_first("auditor")))


AUDITOR_CONSISTENCY_SQL = with_curated(
    ", a AS (SELECT auditor, count(*) AS n, count(*) FILTER (WHERE result = 'Pass') AS p, "
    "avg(score) AS s FROM cc GROUP BY auditor), "
    "t AS (SELECT a.*, (SELECT 100.0 * sum(p) / sum(n) FROM a) AS o FROM a) "
    "SELECT auditor, n AS total_checks, "
    "CAST(ROUND(CAST(100.0 * p / n AS DECIMAL(30,8)), 2) AS DOUBLE) AS pass_rate_pct, "
    "CAST(ROUND(CAST(o AS DECIMAL(30,8)), 2) AS DOUBLE) AS overall_pass_rate_pct, "
    "CAST(ROUND(CAST(100.0 * p / n - o AS DECIMAL(30,8)), 2) AS DOUBLE) AS deviation_pct, "
    "CAST(ROUND(CAST(s AS DECIMAL(30,8)), 2) AS DOUBLE) AS avg_score FROM t "
    "ORDER BY abs(deviation_pct) DESC, auditor ASC NULLS FIRST")


def run_duration_profile(runs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per pipeline and month: runs, failures, mean and approximate median and p95 duration.

    The quantiles come from a mergeable sketch with rank error about
    ``1 / accuracy``; the mean is exact.
    """
    d = F.col("duration_seconds")
    return (runs.groupBy("pipeline_name", "month").agg(
        rows().alias("runs"),
        count_where(F.col("success") != 1).alias("failed_runs"),
        F.avg(d).alias("mean_seconds"),
        F.percentile_approx(d, 0.5, accuracy).alias("p50_seconds"),
        F.percentile_approx(d, 0.95, accuracy).alias("p95_seconds"))
        .orderBy(F.asc_nulls_first("pipeline_name"), F.asc_nulls_first("month")))


def repeat_finding_rate(checks: DataFrame) -> DataFrame:
    """Per policy area: checks, checks with a repeat finding, and their share, highest first.

    A repeat finding is one seen in an earlier check, so a high share marks
    controls that keep failing the same way.  Null flags count as not repeated.
    """
    repeated = count_where(F.col("repeat_finding") == 1)
    return (checks.groupBy("policy_area").agg(
        rows().alias("total_checks"), repeated.alias("repeat_findings"),
        pct(repeated, rows()).alias("repeat_finding_rate_pct"))
        .orderBy(F.desc_nulls_last("repeat_finding_rate_pct"), F.asc_nulls_first("policy_area")))


REPEAT_FINDING_RATE_SQL = with_curated(
    "SELECT policy_area, count(*) AS total_checks, "
    "count(*) FILTER (WHERE repeat_finding = 1) AS repeat_findings, "
    "CAST(ROUND(CAST(100.0 * count(*) FILTER (WHERE repeat_finding = 1) / count(*) "
    "AS DECIMAL(30,8)), 2) AS DOUBLE) AS repeat_finding_rate_pct FROM cc GROUP BY policy_area "
    "ORDER BY repeat_finding_rate_pct DESC NULLS LAST, policy_area ASC NULLS FIRST")


def run_failure_causes(runs: DataFrame) -> DataFrame:
    """Per pipeline and error cause: failed runs, their share, first and last day, records handled.

    The cause is the error message up to its first colon, so traces and details
    don't split it.  Every run that isn't a success counts as failed; the share
    is that of the pipeline's failed runs.
    """
    cause = F.btrim(F.substring_index("error_message", ":", 1), F.lit(WHITE_SPACE))
    failed = runs.where("success = 0").groupBy(
        "pipeline_name", F.when(cause != "", cause).alias("cause")).agg(
        rows().alias("failed_runs"), F.min("run_date").alias("first_date"),
        F.max("run_date").alias("last_date"), F.sum("records_processed").alias("records_processed"))
    of_pipeline = F.sum("failed_runs").over(Window.partitionBy("pipeline_name"))
    return failed.select("pipeline_name", "cause", "failed_runs",
                         pct(F.col("failed_runs"), of_pipeline).alias("share_pct"),
                         "first_date", "last_date", "records_processed")


RUN_FAILURE_CAUSES_SQL = with_curated(r"""
, f AS (SELECT *, nullif(regexp_replace(split_part(error_message, ':', 1), '^\s+|\s+$', '', 'g'), '')
                  AS cause FROM cp WHERE success = 0),
g AS (SELECT pipeline_name, cause, count(*) AS failed_runs, min(run_date) AS first_date,
             max(run_date) AS last_date, sum(records_processed) AS records_processed
      FROM f GROUP BY pipeline_name, cause)
SELECT pipeline_name, cause, failed_runs,
       CAST(round(CAST(100.0 * failed_runs / sum(failed_runs) OVER (PARTITION BY pipeline_name)
                       AS DECIMAL(30,8)), 2) AS DOUBLE) AS share_pct,
       first_date, last_date, CAST(records_processed AS BIGINT) AS records_processed FROM g""")
