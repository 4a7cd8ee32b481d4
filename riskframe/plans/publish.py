"""Physical layout of the curated tables and their publication to SQL users.

The layout partitions each table by ``month`` and orders rows within a
month by the columns analysts filter on, so a month filter prunes whole
folders and min/max statistics on the sort columns skip row groups.  Rows
are rebalanced by month before writing: AQE packs small months into one
task and splits a large month over several, so tasks stay even when one
month holds most rows, and each task writes files for one month only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.curate import with_curated
from riskframe.sources import tables

LAYOUT_KEYS = {
    "incidents": ("department", "severity", "status"),
    "compliance_checks": ("department",),
    "pipeline_runs": ("pipeline_name",),
}
LAYOUT_COUNTS_SCHEMA = "table_name string, month string, row_count bigint"
VIEW_SCHEMA = "view_name string, row_count bigint, column_count int"


def laid_out(df: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """``df`` dealt to tasks by month and sorted within each month, to be written by month.

    The rebalance hint shuffles rows by month and lets AQE size the tasks:
    small months are packed together, and a month larger than the advisory
    partition size is split over several tasks, so one dominant month never
    lands in a single task.  Each task then writes files for one month.
    """
    return df.hint("rebalance", "month").sortWithinPartitions("month", *sort_keys)


def month_counts(table_name: str, stored: DataFrame) -> DataFrame:
    """Rows per month of a stored table, null month included."""
    return (stored.groupBy("month").count()
            .select(F.lit(table_name).alias("table_name"), "month",
                    F.col("count").alias("row_count")))


def table_layout(spark: SparkSession, curated: dict[str, DataFrame], root: str,
                 keys: dict[str, Sequence[str]] = LAYOUT_KEYS) -> DataFrame:
    """Write each curated table laid out by month; rows per (table, month) as stored."""
    store = tables.TableStore(spark, f"{root}/layout")
    store.commit({name: laid_out(df, keys[name]) for name, df in curated.items()},
                 partition_by=["month"])
    parts = [month_counts(name, stored) for name, stored in store.read_all(list(curated)).items()]
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part)
    return spark.createDataFrame([tuple(r) for r in counts.collect()], LAYOUT_COUNTS_SCHEMA)


def publish_views(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """Register each table as a temporary view; nothing is written, so a view never goes stale.

    Returns what each name answers: view_name, row_count and column_count.
    """
    report = []
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
        published = spark.table(name)
        report.append((name, published.count(), len(published.columns)))
    return spark.createDataFrame(report, VIEW_SCHEMA)


# Reference SQL (DuckDB) over the raw tables.
TABLE_LAYOUT_SQL = with_curated(
    "SELECT 'incidents' AS table_name, month, count(*) AS row_count FROM ci GROUP BY month "
    "UNION ALL SELECT 'compliance_checks', month, count(*) FROM cc GROUP BY month "
    "UNION ALL SELECT 'pipeline_runs', month, count(*) FROM cp GROUP BY month")

PUBLISH_VIEWS_SQL = (
    "SELECT 'incidents' AS view_name, count(*) AS row_count, 21 AS column_count FROM incidents "
    "UNION ALL SELECT 'compliance_checks', count(*), 13 FROM compliance_checks "
    "UNION ALL SELECT 'pipeline_runs', count(*), 10 FROM pipeline_runs")
