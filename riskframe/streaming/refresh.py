"""Keep monthly incident measures current as raw incident files arrive.

Raw incident files are read as an append-only file stream and curated
with the batch rules and one ``as_of``.  The stream keeps additive
per-month state (rows, breached rows, escalated rows, and the sum and
count of known durations), one row per month, so no watermark is needed
and a late row simply updates its month.  After every micro-batch the
complete state replaces the monthly totals table; replaying a
batch writes the same table again, and the checkpoint records which files
were consumed, so a restart neither loses nor double-counts rows.  Rates
are finished from the totals when the table is read.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.expressions import count_where, ratio_pct, rows
from riskframe.operators.curate import curate_incidents, with_curated
from riskframe.sources import tables
from riskframe.sources.schemas import SOURCE_BY_NAME

MEASURE_COLUMNS = ("month", "incident_count", "sla_breach_rate", "escalation_rate", "mttr_days")
# Version of the stream's state layout (the monthly totals).  It names the
# checkpoint folder, so a release that changes the totals starts a new
# checkpoint instead of failing to restore an incompatible one.
STATE_VERSION = 2


def monthly_state(curated: DataFrame) -> DataFrame:
    """Additive monthly totals; works on a stream or a batch."""
    return curated.groupBy("month").agg(
        rows().alias("incident_count"),
        count_where(F.col("sla_breached") == 1).alias("breached"),
        count_where(F.col("escalated") == 1).alias("escalated"),
        F.sum("days_to_resolve").cast("bigint").alias("days_sum"),
        F.count("days_to_resolve").alias("days_n"))


def finish_measures(state: DataFrame) -> DataFrame:
    """Rates and mean duration from the monthly totals, unrounded."""
    return state.select(
        "month", "incident_count",
        F.coalesce(ratio_pct(F.col("breached"), F.col("incident_count")), F.lit(0.0))
        .alias("sla_breach_rate"),
        F.coalesce(ratio_pct(F.col("escalated"), F.col("incident_count")), F.lit(0.0))
        .alias("escalation_rate"),
        F.try_divide(F.col("days_sum").cast("double"), F.col("days_n")).alias("mttr_days"))


def monthly_measures(curated: DataFrame) -> DataFrame:
    """The batch computation the stream converges to."""
    return finish_measures(monthly_state(curated))


def raw_stream(spark: SparkSession, source_dir: str, source: str, file_glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw files of one export as an append-only stream.

    A match of ``file_glob`` in ``source_dir`` may be a file or a folder of part files.
    """
    reader = spark.readStream.schema(SOURCE_BY_NAME[source].raw_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir}/{file_glob or source + '*.parquet'}")


def keep_totals(totals: DataFrame, root: str) -> DataFrame:
    """Consume everything a stream of totals has to offer; returns the stored totals table.

    ``root`` holds the stream's checkpoint and the table, which each micro-batch
    replaces whole: readers never see half a batch.
    """
    store = tables.TableStore(totals.sparkSession, f"{root}/tables")

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        store.commit({"monthly_totals": batch.coalesce(1)})

    query = (totals.writeStream.outputMode("complete")
             .option("checkpointLocation", f"{root}/checkpoint")
             .foreachBatch(write_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    stored = store.try_read("monthly_totals")
    return totals.sparkSession.createDataFrame([], totals.schema) if stored is None else stored


def refresh_measures(spark: SparkSession, source_dir: str, root: str, as_of: _dt.datetime,
                     file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume every raw incident file not yet seen and return the monthly measures.

    ``root`` is kept apart for each ``as_of``; use one root per source folder.
    """
    stream = raw_stream(spark, source_dir, "incidents", file_glob, max_files_per_trigger)
    totals = keep_totals(monthly_state(curate_incidents(stream, as_of)),
                         f"{root}/v{STATE_VERSION}/{as_of:%Y%m%dT%H%M%S}")
    return finish_measures(totals).select(*MEASURE_COLUMNS)


# Reference SQL (DuckDB) for the measure table after all rows have arrived.
MONTHLY_MEASURES_SQL = with_curated(
    "SELECT month, count(*) AS incident_count, "
    "100.0 * count(*) FILTER (WHERE sla_breached = 1) / count(*) AS sla_breach_rate, "
    "100.0 * count(*) FILTER (WHERE escalated = 1) / count(*) AS escalation_rate, "
    "avg(days_to_resolve) AS mttr_days FROM ci GROUP BY month")
