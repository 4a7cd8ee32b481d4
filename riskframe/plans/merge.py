"""Keep the current incident table up to date from pieces of the nightly export log.

The job's store holds three tables: ``incidents`` with one row per incident,
``applied`` with the numbers of the exports already in it, and ``quarantine``
with the exports that name no incident.  A run changes all three at once, so it
can be repeated after any failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions import expressions as E
from riskframe.plans.strategy import materialize
from riskframe.sources.tables import TableStore

INCIDENTS, APPLIED, QUARANTINE = "incidents", "applied", "quarantine"
VALUES = ("created_date", "department", "severity", "status", "resolved_date",
          "estimated_cost_usd")


def not_applied(piece: DataFrame, applied: DataFrame | None) -> DataFrame:
    """The exports of ``piece`` that no earlier run has merged, each number once.

    The numbers alone are counted first.  Whole rows are shuffled by number only if
    one comes more than once, or if an earlier run has merged one within the piece's
    range.  Pieces cover ranges of the log, so Parquet statistics skip the other
    applied numbers.
    """
    low, high, most = piece.groupBy("export_seq").count().agg(
        F.min("export_seq"), F.max("export_seq"), F.max("count")).first()
    if most != 1:
        piece = piece.dropDuplicates(["export_seq"])
    if applied is None:
        return piece
    merged = applied.where(F.col("export_seq").between(low, high))
    return piece if merged.isEmpty() else piece.join(merged, "export_seq", "left_anti")


def incident_rows(exports: DataFrame) -> DataFrame:
    """One row per incident in ``exports``: its latest version, first export time and their number."""
    typed = {name: F.col(name) for name in VALUES} | {
        "created_date": E.parse_date_strict(F.col("created_date"), "created_date"),
        "resolved_date": E.parse_date_lenient(F.col("resolved_date")),
        "estimated_cost_usd": E.nan_to_null(F.col("estimated_cost_usd"))}
    rows = exports.where("incident_id IS NOT NULL").select(
        "incident_id", F.col("export_seq").alias("last_export_seq"),
        F.col("exported_at").alias("first_exported_at"), F.lit(1).cast("bigint").alias("exports"),
        *(value.alias(name) for name, value in typed.items()))
    return combined(rows)


def combined(rows: DataFrame) -> DataFrame:
    """Merge rows of the incident table that describe one incident; any order gives the same."""
    latest = F.max(F.struct("last_export_seq", *VALUES)).alias("latest")
    return rows.groupBy("incident_id").agg(
        latest, F.min("first_exported_at").alias("first_exported_at"),
        F.sum("exports").alias("exports")).select(
        "incident_id", "latest.last_export_seq", "first_exported_at", "exports",
        *(f"latest.{name}" for name in VALUES))


def merge_exports(store: TableStore, piece: DataFrame) -> DataFrame:
    """Merge a piece of the export log into the stored incident table, and return the table.

    The latest export of an incident is the one with the greatest export_seq;
    its nulls are not filled from earlier ones.  Pieces may come in any order,
    overlap, or be applied again: an export_seq counts once.  Exports without an
    incident id go to the quarantine table with all their columns.  Columns
    beyond those of the log are kept there only.
    """
    stored = store.read_all([INCIDENTS, APPLIED])
    new = materialize(not_applied(piece, stored.get(APPLIED)))
    rows = incident_rows(new)
    if INCIDENTS in stored:
        rows = combined(stored[INCIDENTS].unionByName(rows))
    store.commit({INCIDENTS: rows},
                 append={APPLIED: new.select("export_seq").sortWithinPartitions("export_seq"),
                         QUARANTINE: new.where("incident_id IS NULL")})
    return store.read(INCIDENTS)


# Reference SQL (DuckDB) for the incident table once the whole log is merged.
MERGED_EXPORTS_SQL = """
SELECT incident_id, max(export_seq) AS last_export_seq, min(exported_at) AS first_exported_at,
       count(*) AS exports, CAST(v.a AS DATE) AS created_date, v.b AS department, v.c AS severity,
       v.d AS status, CAST(try_strptime(v.e, '%Y-%m-%d') AS DATE) AS resolved_date,
       CASE WHEN NOT isnan(v.f) THEN v.f END AS estimated_cost_usd
FROM (SELECT *, first_value({a: created_date, b: department, c: severity, d: status,
                             e: resolved_date, f: estimated_cost_usd})
                OVER (PARTITION BY incident_id ORDER BY export_seq DESC) AS v
      FROM incident_exports WHERE incident_id IS NOT NULL)
GROUP BY incident_id, v"""
