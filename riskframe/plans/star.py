"""The BI model as a star: shared department and month tables, and facts with a key to each.

Incidents and checks then meet through one row per department or month,
instead of many rows on either side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.plans.strategy import bounded_broadcast, materialize
from riskframe.sources.tables import TableStore

# Key of the member that stands for facts without a value.
NO_MEMBER = 0
FACTS = ("incidents", "compliance_checks", "pipeline_runs")


def month_key(month: Column) -> Column:
    """202403 for 2024-03: a month has the same key in every run."""
    return F.coalesce(F.replace(month, F.lit("-"), F.lit("")).cast("int"), F.lit(NO_MEMBER))


def month_members(facts: dict[str, DataFrame]) -> DataFrame:
    """Every calendar month from the first to the last of any table, and one for undated facts."""
    ends = None
    for table in facts.values():
        span = table.agg(F.min("month").alias("first"), F.max("month").alias("last"))
        ends = span if ends is None else ends.union(span)
    day = [F.to_date(F.concat(end, F.lit("-01"))) for end in (F.min("first"), F.max("last"))]
    months = F.transform(F.coalesce(F.sequence(*day, F.expr("INTERVAL 1 MONTH")), F.array()),
                         lambda d: F.date_format(d, "yyyy-MM"))
    return ends.agg(months.alias("months")).select(F.explode(
        F.concat("months", F.array(F.lit(None).cast("string")))).alias("month")).select(
        month_key(F.col("month")).alias("month_key"), "month")


def department_members(facts: dict[str, DataFrame], known: DataFrame | None) -> DataFrame:
    """Every department text of incidents and checks; those ``known`` keep their keys."""
    found = facts["incidents"].select("department").union(
        facts["compliance_checks"].select("department")).where("department IS NOT NULL").distinct()
    if known is None:
        known = found.sparkSession.createDataFrame(
            [(NO_MEMBER, None)], "department_key int, department string")
    top = known.agg(F.max("department_key")).first()[0]
    new = found.join(known, "department", "left_anti").select(
        (F.row_number().over(Window.orderBy("department")) + top).alias("department_key"),
        "department")
    return known.union(new)


def star_schema(store: TableStore, facts: dict[str, DataFrame]) -> DataFrame:
    """Write both dimensions and the three fact tables; rows linked to each member.

    Every fact keeps its columns and links to exactly one member of each
    dimension it has; runs have no department.  Members stay in the department
    table with their key when later data lacks them.
    """
    months = materialize(month_members(facts))
    departments = materialize(department_members(facts, store.try_read("department")))
    keys = bounded_broadcast(departments.select("department_key", F.col("department").alias("_of")))
    linked = {}
    for name in FACTS:
        linked[name] = facts[name].withColumn("month_key", month_key(F.col("month")))
        if name != "pipeline_runs":
            linked[name] = linked[name].join(
                keys, F.col("department").eqNullSafe(F.col("_of")), "left").drop("_of")
    store.commit({"department": departments.coalesce(1), "month": months.coalesce(1)}
                 | {f"fact_{name}": table for name, table in linked.items()})
    stored = store.read_all(["department", "month", *(f"fact_{name}" for name in FACTS)])
    result = None
    for dimension in ("department", "month"):
        key, counts = f"{dimension}_key", stored[dimension]
        for name, column in zip(FACTS, ("incidents", "checks", "runs"), strict=True):
            if key in stored[f"fact_{name}"].columns:
                per_member = stored[f"fact_{name}"].groupBy(key).agg(F.count("*").alias(column))
                counts = counts.join(per_member, key, "left").fillna(0, [column])
            else:
                counts = counts.withColumn(column, F.lit(None).cast("bigint"))
        part = counts.select(F.lit(dimension).alias("dimension"), F.col(dimension).alias("member"),
                             "incidents", "checks", "runs")
        result = part if result is None else result.union(part)
    return result
