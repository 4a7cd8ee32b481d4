"""Load raw exports into the declared schema, and set aside the rows it rejects.

Rows are tidied, exact copies dropped, and what is left either loads or goes to
quarantine with the names of the rules it breaks.  Every row read is accounted
for, and no bad row fails the job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from riskframe.functions import expressions as E
from riskframe.plans.strategy import bounded_broadcast, materialize, run_concurrently
from riskframe.sources.schemas import (
    DECLARED_RULES, DEPARTMENTS, POLICY_AREAS, RESULTS, RUN_STATUSES, SEVERITIES, STATUSES,
    DeclaredRules)
from riskframe.sources.tables import TableStore

# Values whose listed spelling replaces any that differs from it in case only.
SPELLINGS: Mapping[str, Mapping[str, Sequence[str]]] = {
    "incidents": {"severity": SEVERITIES, "status": STATUSES, "department": DEPARTMENTS},
    "compliance_checks": {"result": RESULTS, "policy_area": POLICY_AREAS,
                          "department": DEPARTMENTS},
    "pipeline_runs": {"status": RUN_STATUSES},
}
# Dates that a row needs to be right, and dates that are dropped where they are wrong.
DATES = {"incidents": ("created_date", "sla_deadline"), "compliance_checks": ("check_date",),
         "pipeline_runs": ("run_date",)}
OPTIONAL_DATES = {"incidents": ("resolved_date",)}
# Rows that a task compares for copies, up to the number of partitions that Spark's shuffle
# writes straight to files; past it, each writer would hold its rows in memory.
ROWS_PER_TASK = 100_000
MAX_PARTITIONS = 200

BALANCE_SCHEMA = ("table_name string, rows_read bigint, rows_tidied bigint, copies_dropped bigint, "
                  "rows_quarantined bigint, rows_loaded bigint")


def tidy_text(column: Column, spellings: Sequence[str] = ()) -> Column:
    """Text without white space around it, in its listed spelling if only case differs."""
    trimmed = F.btrim(column, F.lit(E.WHITE_SPACE))
    if not spellings:
        return trimmed
    return F.coalesce(E.lookup(F.lower(trimmed), {s.lower(): s for s in spellings}), trimmed)


def tidied_rows(raw: DataFrame, table: str) -> DataFrame:
    """The rows with tidy values; ``_changed`` is 1 where that changed their text."""
    tidied, changed = {}, F.lit(False)
    for field in raw.schema.fields:
        column = F.col(field.name)
        if isinstance(field.dataType, StringType):
            tidied[field.name] = tidy_text(column, SPELLINGS[table].get(field.name, ()))
            changed = changed | ~tidied[field.name].eqNullSafe(column)
            if field.name in OPTIONAL_DATES.get(table, ()):
                tidied[field.name] = E.parse_date_lenient(tidied[field.name]).cast("string")
        elif isinstance(field.dataType, DoubleType):
            tidied[field.name] = E.nan_to_null(column)
        else:
            tidied[field.name] = column
    return raw.select(*(value.alias(name) for name, value in tidied.items()),
                      changed.cast("bigint").alias("_changed"))


def distinct_rows(raw: DataFrame, spec: DeclaredRules) -> DataFrame:
    """Tidied rows without exact copies; ``_rows`` were read for each, ``_tidied`` of them changed.

    Most rows have no copy, so a task that looked for copies in its part of a file
    would hold nearly all of it in memory: rows are dealt out to small partitions first.
    Rows of a key with more rows than such a partition collapse where they are read instead.
    """
    tidied = tidied_rows(raw, spec.table)
    key = F.coalesce(F.col(spec.primary_key), F.lit(""))
    frequent = tidied.select(key.alias("key")).freqItems(["key"], 1 / MAX_PARTITIONS).first()[0]
    is_frequent = key.isin(list(frequent or ()))
    partitions = min(MAX_PARTITIONS, raw.count() // ROWS_PER_TASK + 1)
    # Grouping rewrites doubles (-0.0 becomes 0.0), so dealing by them would cost a second shuffle.
    dealt_by = [f.name for f in raw.schema.fields if not isinstance(f.dataType, DoubleType)]
    parts = (tidied.where(is_frequent), tidied.where(~is_frequent).repartition(partitions, *dealt_by))
    frequent_rows, other_rows = (
        part.groupBy(*raw.columns).agg(F.count("*").alias("_rows"), F.sum("_changed").alias("_tidied"))
        for part in parts)
    return frequent_rows.union(other_rows)


def broken_rules(spec: DeclaredRules) -> Column:
    """Names of the declared rules that a row breaks by itself; in value rules a null passes."""
    broken = {f"null_key:{spec.primary_key}": F.col(spec.primary_key).isNull()}
    broken |= {f"not_null:{c}": F.col(c).isNull() for c in spec.not_null}
    broken |= {f"accepted:{c}": ~F.col(c).isin(list(v)) for c, v in spec.accepted.items()}
    broken |= {f"range:{c}": ~F.col(c).between(*v) for c, v in spec.ranges.items()}
    broken |= {f"date:{c}": F.col(c).isNotNull() & E.parse_date_lenient(F.col(c)).isNull()
               for c in DATES[spec.table]}
    return F.array_compact(F.array(*(F.when(bad, F.lit(name)) for name, bad in broken.items())))


def judged_rows(distinct: DataFrame, spec: DeclaredRules) -> DataFrame:
    """``distinct`` with ``broken_rules``, an empty list for rows that may load.

    Of rows that break no other rule, all that share a key are set aside, as
    nothing says which one is right.
    """
    key = spec.primary_key
    judged = distinct.withColumn("broken_rules", broken_rules(spec))
    sound = F.size("broken_rules") == 0
    repeated = (judged.where(sound).groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_n"))
                .where("_n > 1").select("_key"))
    shared = sound & F.col("_key").isNotNull()
    return judged.join(bounded_broadcast(repeated), F.col(key) == F.col("_key"), "left").withColumn(
        "broken_rules", F.when(shared, F.array(F.lit(f"repeated_key:{key}")))
        .otherwise(F.col("broken_rules"))).drop("_key")


def typed_rows(judged: DataFrame, table: str) -> DataFrame:
    """The rows that break no rule, with their dates as dates."""
    dates = (*DATES[table], *OPTIONAL_DATES.get(table, ()))
    return (judged.where(F.size("broken_rules") == 0).drop("broken_rules")
            .withColumns({c: E.parse_date_lenient(F.col(c)) for c in dates}))


def clean_load(store: TableStore, raw: Mapping[str, DataFrame],
               declared: Sequence[DeclaredRules] = DECLARED_RULES) -> DataFrame:
    """Replace the tables ``clean/<name>`` and ``quarantine/<name>``, all at once.

    Returns one row per table with rows_read, rows_tidied (rows whose text was
    changed), copies_dropped, rows_quarantined and rows_loaded; the last three
    add up to the first.
    """
    distinct = run_concurrently({
        spec.table: partial(lambda spec: materialize(distinct_rows(raw[spec.table], spec)), spec)
        for spec in declared})
    frames = {}
    for spec in declared:
        judged = judged_rows(distinct[spec.table].drop("_rows", "_tidied"), spec)
        frames[f"clean/{spec.table}"] = typed_rows(judged, spec.table)
        frames[f"quarantine/{spec.table}"] = judged.where(F.size("broken_rules") > 0)
    written = store.commit(frames)
    balance = []
    for name, rows in distinct.items():
        read, tidied, kept = rows.agg(F.sum("_rows"), F.sum("_tidied"), F.count("*")).first()
        balance.append((name, read or 0, tidied or 0, (read or 0) - kept,
                        written[f"quarantine/{name}"], written[f"clean/{name}"]))
    return store.spark.createDataFrame(balance, BALANCE_SCHEMA)
