"""Check the incident file against the log of exports that it came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.expressions import nan_to_null
from riskframe.plans.strategy import bounded_broadcast, materialize
from riskframe.sources.tables import TableStore

SHARED = ("incident_id", "created_date", "department", "severity", "status", "resolved_date",
          "estimated_cost_usd")
OUTCOMES = ("no_id", "current", "superseded", "different", "not_exported", "missing")


def version_outcomes(incidents: DataFrame, exports: DataFrame) -> DataFrame:
    """One row per distinct version in file or log: its columns, ``n`` rows of the file, outcome.

    Both sides are reduced to distinct versions before they meet, so repeats
    cost one row per task.  Versions that only the log has are ``missing`` if the
    file lacks their incident, and have no outcome otherwise.
    """
    def versions(df: DataFrame, n: F.Column, seq: F.Column) -> DataFrame:
        return df.withColumn("estimated_cost_usd", nan_to_null(F.col("estimated_cost_usd"))).select(
            *SHARED, n.alias("n"), seq.cast("bigint").alias("seq"))
    both = versions(incidents, F.lit(1), F.lit(None)).union(
        versions(exports.where("incident_id IS NOT NULL"), F.lit(0), F.col("export_seq")))
    merged = both.groupBy(*SHARED).agg(F.sum("n").alias("n"), F.max("seq").alias("seq"))
    known = merged.where("incident_id IS NOT NULL").groupBy(F.col("incident_id").alias("_id")).agg(
        F.max("seq").alias("latest"), F.sum("n").alias("in_file"))
    outcome = (F.when(F.col("incident_id").isNull(), "no_id")
               .when(F.col("in_file") == 0, "missing")
               .when(F.col("n") == 0, F.lit(None))
               .when(F.col("seq") == F.col("latest"), "current")
               .when(F.col("seq").isNotNull(), "superseded")
               .when(F.col("latest").isNotNull(), "different")
               .otherwise("not_exported"))
    return merged.join(known, F.col("incident_id") == F.col("_id"), "left").select(
        *SHARED, "n", "seq", "latest", outcome.alias("outcome"))


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Rows of the file and distinct incidents for each of the six outcomes."""
    per_incident = outcomes.where("outcome IS NOT NULL").groupBy("outcome", "incident_id").agg(
        F.sum("n").alias("n"))
    rows = [F.struct(
        F.lit(name).alias("outcome"),
        F.coalesce(F.sum(F.when(F.col("outcome") == name, F.col("n"))), F.lit(0)).alias("row_count"),
        F.count(F.when(F.col("outcome") == name, F.col("incident_id"))).alias("incident_count"))
        for name in OUTCOMES]
    return per_incident.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def reconcile_exports(store: TableStore, incidents: DataFrame, exports: DataFrame) -> DataFrame:
    """Store what differs between file and log, and count the outcomes.

    ``not_current`` holds every row of the file that is not its incident's latest
    export, with its outcome; ``missing`` the latest export of each incident that
    the file lacks.
    """
    outcomes = materialize(version_outcomes(incidents, exports))
    stale = outcomes.where("outcome NOT IN ('current', 'missing', 'no_id')").select(
        *(F.col(c).alias(f"_{c}") for c in SHARED), "outcome")
    same = [nan_to_null(F.col(c)).eqNullSafe(F.col(f"_{c}")) if c == "estimated_cost_usd"
            else F.col(c) == F.col("_incident_id") if c == "incident_id"
            else F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SHARED]
    found = incidents.join(bounded_broadcast(stale), same).select(*incidents.columns, "outcome")
    nameless = incidents.where("incident_id IS NULL").withColumn("outcome", F.lit("no_id"))
    gone = outcomes.where("outcome = 'missing' AND seq = latest").select(F.col("seq").alias("export_seq"))
    store.commit({"not_current": found.union(nameless),
                  "missing": exports.join(bounded_broadcast(gone), "export_seq", "left_semi")})
    return outcome_counts(outcomes)


RECONCILE_EXPORTS_SQL = """
WITH i AS (SELECT incident_id AS id, {a: created_date, b: department, c: severity, d: status,
                  e: resolved_date,
                  f: CASE WHEN NOT isnan(estimated_cost_usd) THEN estimated_cost_usd END} AS v
           FROM incidents),
x AS (SELECT incident_id AS id, export_seq AS s, {a: created_date, b: department, c: severity,
             d: status, e: resolved_date,
             f: CASE WHEN NOT isnan(estimated_cost_usd) THEN estimated_cost_usd END} AS v
      FROM incident_exports WHERE incident_id IS NOT NULL),
l AS (SELECT id, max(s) AS latest FROM x GROUP BY id),
m AS (SELECT id, v, max(s) AS s FROM x GROUP BY id, v),
o AS (SELECT i.id, CASE WHEN i.id IS NULL THEN 'no_id' WHEN m.s = l.latest THEN 'current'
                        WHEN m.s IS NOT NULL THEN 'superseded' WHEN l.latest IS NOT NULL THEN 'different'
                        ELSE 'not_exported' END AS outcome
      FROM i LEFT JOIN l ON i.id = l.id LEFT JOIN m ON i.id = m.id AND i.v IS NOT DISTINCT FROM m.v)
SELECT outcome, count(o.outcome) AS row_count, count(DISTINCT id) AS incident_count
FROM (SELECT unnest(['no_id', 'current', 'superseded', 'different', 'not_exported']) AS outcome)
LEFT JOIN o USING (outcome) GROUP BY outcome
UNION ALL SELECT 'missing', 0, count(*) FROM l WHERE id NOT IN (SELECT id FROM i WHERE id IS NOT NULL)"""
