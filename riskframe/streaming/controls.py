"""Keep monthly compliance and data-job measures current as checks and run logs arrive.

Both exports are read as streams, reduced to amounts that add up, and joined by
union: one query with one state and one checkpoint, so a restart resumes both at
the same point.  The state is one row per month; late rows update their own.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.expressions import ratio_pct
from riskframe.operators.curate import (
    curate_compliance_checks, curate_pipeline_runs, with_curated)
from riskframe.streaming.refresh import keep_totals, raw_stream

AMOUNTS = ("checks", "scored", "score_sum", "violations", "runs", "successes")
# Version of the state's columns; it names the checkpoint folder.
STATE_VERSION = 1


def control_amounts(checks: DataFrame, runs: DataFrame) -> DataFrame:
    """One row of amounts for every curated check and run, under its month."""
    def amounts(df: DataFrame, **given) -> DataFrame:
        return df.select("month", *(F.coalesce(given.get(name, F.lit(0)), F.lit(0))
                                    .cast("decimal(20,8)" if name == "score_sum" else "bigint")
                                    .alias(name) for name in AMOUNTS))
    return amounts(checks, checks=F.lit(1), scored=F.col("score").isNotNull().cast("int"),
                   score_sum=F.col("score"), violations=(F.col("result") == "Fail").cast("int")
                   ).union(amounts(runs, runs=F.lit(1), successes=F.col("success")))


def monthly_totals(checks: DataFrame, runs: DataFrame) -> DataFrame:
    """Sums of the amounts per month; works on streams or batches."""
    return control_amounts(checks, runs).groupBy("month").agg(
        *(F.sum(name).alias(name) for name in AMOUNTS))


def finish_measures(totals: DataFrame) -> DataFrame:
    """Unrounded means and rates; null where a month has no rows of the export."""
    def known(name: str) -> F.Column:
        return F.when(F.col(name) > 0, F.col(name))
    return totals.select(
        "month", known("checks").alias("total_checks"),
        F.try_divide(F.col("score_sum").cast("double"), F.col("scored"))
        .alias("avg_compliance_score"),
        ratio_pct(F.col("violations"), F.col("checks")).alias("policy_violation_rate"),
        known("runs").alias("total_runs"),
        ratio_pct(F.col("successes"), F.col("runs")).alias("run_success_rate"))


def refresh_control_measures(spark: SparkSession, source_dir: str, root: str,
                             load_time: _dt.datetime, max_files_per_trigger: int | None = None
                             ) -> DataFrame:
    """Consume every raw check and run file not yet seen and return the monthly measures.

    ``root`` holds the checkpoint and the totals; use one root per source folder.
    """
    checks, runs = (raw_stream(spark, source_dir, name, None, max_files_per_trigger)
                    for name in ("compliance_checks", "pipeline_runs"))
    return finish_measures(keep_totals(
        monthly_totals(curate_compliance_checks(checks, load_time),
                       curate_pipeline_runs(runs, load_time)), f"{root}/v{STATE_VERSION}"))


# Reference SQL (DuckDB) for the measure table after all rows have arrived.
CONTROL_MEASURES_SQL = with_curated("""
, c AS (SELECT coalesce(month, '') AS m, count(*) AS total_checks,
               avg(score) AS avg_compliance_score,
               100.0 * count(*) FILTER (WHERE result = 'Fail') / count(*) AS policy_violation_rate
        FROM cc GROUP BY m),
r AS (SELECT coalesce(month, '') AS m, count(*) AS total_runs,
             100.0 * count(*) FILTER (WHERE status = 'Success') / count(*) AS run_success_rate
      FROM cp GROUP BY m)
SELECT nullif(m, '') AS month, total_checks, avg_compliance_score, policy_violation_rate,
       total_runs, run_success_rate FROM c FULL JOIN r USING (m)""")
