"""Analyses of the nightly export log, which holds every version of an incident that was sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION = ("status", "severity", "cost_usd")


def stale_reexports(exports: DataFrame) -> DataFrame:
    """Incidents whose exports differ in status, severity or cost, with their first and last version.

    Exports are reduced to one row per distinct version before they meet by
    incident, so an incident sent very often costs one row per task.  Null
    equals null, a NaN cost is null, and exports without an id are left out.
    """
    cost = F.nanvl("estimated_cost_usd", F.lit(None).cast("double"))
    versions = (exports.where("incident_id IS NOT NULL").withColumn("cost_usd", cost)
                .groupBy("incident_id", *VERSION)
                .agg(F.count("*").alias("n"), F.min("export_seq").alias("first_seq"),
                     F.max("export_seq").alias("last_seq")))
    first = F.min(F.struct(F.col("first_seq").alias("export_seq"), *VERSION)).alias("first")
    last = F.max(F.struct(F.col("last_seq").alias("export_seq"), *VERSION)).alias("last")
    changed = versions.groupBy("incident_id").agg(
        F.sum("n").alias("exports"), F.count("*").alias("versions"), first, last)
    ends = [F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in ("first", "last")
            for c in ("export_seq", *VERSION)]
    return changed.where("versions > 1").select("incident_id", "exports", "versions", *ends)


# Reference SQL (DuckDB) over the export log.
STALE_REEXPORTS_SQL = """
WITH e AS (SELECT incident_id, export_seq, status, severity,
                  CASE WHEN NOT isnan(estimated_cost_usd) THEN estimated_cost_usd END AS cost
           FROM incident_exports WHERE incident_id IS NOT NULL),
v AS (SELECT incident_id, count(*) AS versions
      FROM (SELECT DISTINCT incident_id, status, severity, cost FROM e) GROUP BY incident_id),
s AS (SELECT incident_id, count(*) AS exports, min(export_seq) AS a, max(export_seq) AS b
      FROM e GROUP BY incident_id)
SELECT s.incident_id, exports, versions, a AS first_export_seq, f.status AS first_status,
       f.severity AS first_severity, f.cost AS first_cost_usd, b AS last_export_seq,
       l.status AS last_status, l.severity AS last_severity, l.cost AS last_cost_usd
FROM s JOIN v USING (incident_id) JOIN e f ON f.export_seq = a JOIN e l ON l.export_seq = b
WHERE versions > 1"""
