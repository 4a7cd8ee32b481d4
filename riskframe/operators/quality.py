"""Data-quality rules, check ledgers, scores, constraint audit and row flags.

A suite evaluates its row rules in one aggregation and turns the counts
into an ordered ledger.  The uniqueness rule counts rows beyond the first
per key with a separate per-key count, a partial aggregate whose shuffle
carries only each id and its count, so repeated or hot ids collapse
before the shuffle and no other rule's counts travel with them.  Per-row
flags find repeated ids by aggregating the id counts and joining them back
on the id: broadcast when the repeated ids are few, otherwise a shuffle
join where null ids are spread and AQE splits a skewed id partition.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.expressions import count_where, pct, rows, violations
from riskframe.operators.curate import with_curated
from riskframe.plans.strategy import bounded_broadcast, stack_rows
from riskframe.sources.schemas import (
    DECLARED_RULES, OPEN_STATUSES, RESULTS, SEVERITIES, STATUSES, DeclaredRules)

@dataclass(frozen=True)
class Rule:
    """A data-quality rule.

    ``name`` identifies it in per-row flags, ``label`` in the check ledger.
    ``ok`` is a per-row predicate where null counts as a violation; a rule
    with ``unique_key`` instead counts repeated keys.  ``detail`` formats the
    ledger detail from the violation count.
    """

    name: str
    label: str
    ok: Callable[[], Column] | None = None
    unique_key: str | None = None
    detail: Callable[[Column], Column] | None = None
    sql_broken: str = ""

    @property
    def sql_violations(self) -> str:
        """Reference SQL counting the rule's violations over a table."""
        if self.unique_key is not None:
            k = self.unique_key
            return (f"count(*) - count(DISTINCT {k}) - "
                    f"CASE WHEN bool_or({k} IS NULL) THEN 1 ELSE 0 END")
        return f"count(*) FILTER (WHERE {self.sql_broken})"


def _not_null(column: str, label: str) -> Rule:
    return Rule(f"not_null:{column}", label, lambda: F.col(column).isNotNull(),
                sql_broken=f"{column} IS NULL")


def _accepted(column: str, values: Sequence[str], label: str) -> Rule:
    listed = ", ".join(f"'{v}'" for v in values)
    return Rule(f"accepted:{column}", label, lambda: F.col(column).isin(list(values)),
                sql_broken=f"{column} IS NULL OR {column} NOT IN ({listed})")


def _unique(column: str, label: str, detail: bool = False) -> Rule:
    return Rule(f"unique:{column}", label, unique_key=column,
                detail=(lambda v: F.concat(v.cast("string"), F.lit(" duplicates found")))
                if detail else None)


_OPEN = ", ".join(f"'{s}'" for s in OPEN_STATUSES)

INCIDENT_RULES = (
    _not_null("incident_id", "No null incident_ids"),
    _not_null("created_date", "No null created_dates"),
    _not_null("department", "No null departments"),
    _accepted("severity", SEVERITIES, "Severity values valid"),
    _accepted("status", STATUSES, "Status values valid"),
    Rule("open_without_date:status", "Open incidents have no resolved_date",
         lambda: F.col("resolved_date").isNotNull() | F.col("status").isin(list(OPEN_STATUSES)),
         sql_broken=f"resolved_date IS NULL AND (status IS NULL OR status NOT IN ({_OPEN}))"),
    Rule("non_negative:estimated_cost_usd", "Estimated costs are positive",
         lambda: F.col("estimated_cost_usd") >= 0,
         sql_broken="estimated_cost_usd IS NULL OR estimated_cost_usd < 0"),
    _unique("incident_id", "Duplicate incident IDs", detail=True),
)

CHECK_RULES = (
    _not_null("check_id", "No null check_ids"),
    Rule("range:score", "Scores within 0–100 range",
         lambda: F.col("score").between(0, 100),
         sql_broken="score IS NULL OR score < 0 OR score > 100"),
    _accepted("result", RESULTS, "Result values valid"),
    _unique("check_id", "No duplicate check_ids"),
)

SUITES = {"incidents": INCIDENT_RULES, "compliance_checks": CHECK_RULES}


def repeated_rows(df: DataFrame, key: str, nulls_equal: bool = True) -> DataFrame:
    """One row, ``_repeats``: rows beyond the first per key value.

    Rows are counted per key in a partial aggregate, so the shuffle carries
    only each key and its count, and a hot key collapses inside each task.
    With ``nulls_equal`` null keys form one group; otherwise they are skipped.
    """
    keyed = df if nulls_equal else df.where(F.col(key).isNotNull())
    per_key = keyed.groupBy(F.col(key).alias("_key")).agg(rows().alias("_n"))
    return per_key.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint")
                       .alias("_repeats"))


def count_names(rules: Sequence[Rule]) -> list[str]:
    """Column names for the violation counts of a suite."""
    return [f"_v{i}" for i in range(len(rules))]


def row_rule_counts(rules: Sequence[Rule]) -> list[Column]:
    """Aggregates that count the violations of each row rule."""
    return [violations(rule.ok()).cast("bigint").alias(name)
            for name, rule in zip(count_names(rules), rules, strict=True) if rule.ok]


def run_suite(df: DataFrame, rules: Sequence[Rule],
              counted: Mapping[str, int] | None = None) -> DataFrame:
    """The :func:`check_ledger` of a table.

    Row rules are counted in one aggregate over the scan; each uniqueness
    rule counts its repeated keys in its own lean aggregate.  An empty table
    passes every check.  ``counted`` holds the :func:`row_rule_counts` of the
    table if they are known, so that only its keys are read.
    """
    names = count_names(rules)
    if counted is None:
        parts = [df.agg(*row_rule_counts(rules))]
    else:
        parts = [df.sparkSession.range(1).select(
            *(F.lit(n).cast("bigint").alias(name) for name, n in counted.items()))]
    for i, rule in enumerate(rules):
        if rule.unique_key is not None:
            parts.append(repeated_rows(df, rule.unique_key)
                         .select(F.col("_repeats").alias(names[i])))
    return check_ledger(stack_rows(parts, names), rules)


def check_ledger(counts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Ordered check ledger: position, check, status (PASS/FAIL), violations, detail.

    ``counts`` is one row with the violations of each rule, as :func:`count_names` names them.
    """
    entries = []
    for i, (name, rule) in enumerate(zip(count_names(rules), rules, strict=True)):
        v = F.col(name)
        detail = rule.detail(v) if rule.detail else F.lit("")
        entries.append(F.struct(F.lit(i + 1).alias("position"), F.lit(rule.label).alias("check"),
                                F.when(v == 0, "PASS").otherwise("FAIL").alias("status"),
                                v.alias("violations"), detail.alias("detail")))
    return counts.select(F.inline(F.array(*entries)))


def validate_incidents(incidents: DataFrame,
                       counted: Mapping[str, int] | None = None) -> DataFrame:
    """The eight incident checks over curated incidents."""
    return run_suite(incidents, INCIDENT_RULES, counted)


def validate_compliance(checks: DataFrame, counted: Mapping[str, int] | None = None) -> DataFrame:
    """The four compliance-check checks over curated checks."""
    return run_suite(checks, CHECK_RULES, counted)


def _suite_sql(table: str, rules: Sequence[Rule]) -> str:
    counts = ", ".join(f"{r.sql_violations} AS v{i}" for i, r in enumerate(rules))
    parts = []
    for i, r in enumerate(rules):
        detail = f"CAST(v{i} AS VARCHAR) || ' duplicates found'" if r.detail else "''"
        parts.append(f"SELECT {i + 1} AS position, '{r.label}' AS \"check\", "
                     f"CASE WHEN v{i} = 0 THEN 'PASS' ELSE 'FAIL' END AS status, "
                     f"CAST(v{i} AS BIGINT) AS violations, {detail} AS detail FROM a")
    return with_curated(f", a AS (SELECT {counts} FROM {table}) " + " UNION ALL ".join(parts))


VALIDATE_INCIDENTS_SQL = _suite_sql("ci", INCIDENT_RULES)
VALIDATE_COMPLIANCE_SQL = _suite_sql("cc", CHECK_RULES)


def quality_score(passed: Column, total: Column) -> Column:
    """Percent of checks passed, rounded half to even to 1 decimal; 0.0 with no checks."""
    return F.coalesce(F.bround(F.try_divide(F.lit(100.0) * passed, total), 1), F.lit(0.0))


def _tally(ledger: DataFrame) -> list[Column]:
    passed = count_where(F.col("status") == "PASS").cast("int")
    failed = count_where(F.col("status") == "FAIL").cast("int")
    return [rows().cast("int").alias("total_checks"), passed.alias("passed"),
            failed.alias("failed")]


def quality_summary(ledgers: dict[str, DataFrame]) -> DataFrame:
    """One row per suite: checks run, passed, failed and the data quality score."""
    parts = [ledger.agg(*_tally(ledger)).select(F.lit(suite).alias("suite"), "*")
             for suite, ledger in ledgers.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("data_quality_score",
                          quality_score(F.col("passed"), F.col("total_checks")))


def quality_overall(ledgers: Sequence[DataFrame]) -> DataFrame:
    """Pooled score over the checks of every suite (not the mean of suite scores)."""
    pooled = ledgers[0]
    for ledger in ledgers[1:]:
        pooled = pooled.unionByName(ledger)
    return pooled.agg(*_tally(pooled)).withColumn(
        "overall_score", quality_score(F.col("passed"), F.col("total_checks")))


_SUMMARY_ROW = ("count(*)::INTEGER AS total_checks, "
                "count(*) FILTER (WHERE status = 'PASS')::INTEGER AS passed, "
                "count(*) FILTER (WHERE status = 'FAIL')::INTEGER AS failed")


def _pooled_ledger_ctes() -> str:
    """CTEs a (incident counts), b (check counts) and l (suite, status) per check."""
    def counts(rules):
        return ", ".join(f"{r.sql_violations} AS v{i}" for i, r in enumerate(rules))

    def statuses(suite, source, rules):
        return [f"SELECT '{suite}' AS suite, CASE WHEN v{i} = 0 THEN 'PASS' ELSE 'FAIL' END "
                f"AS status FROM {source}" for i in range(len(rules))]

    ledger = " UNION ALL ".join(statuses("incidents", "a", INCIDENT_RULES)
                                + statuses("compliance_checks", "b", CHECK_RULES))
    return (f", a AS (SELECT {counts(INCIDENT_RULES)} FROM ci), "
            f"b AS (SELECT {counts(CHECK_RULES)} FROM cc), l AS ({ledger}) ")


QUALITY_SUMMARY_SQL = with_curated(
    _pooled_ledger_ctes() + f"SELECT suite, {_SUMMARY_ROW}, "
    "round_even(100.0 * count(*) FILTER (WHERE status = 'PASS') / count(*), 1) "
    "AS data_quality_score FROM l GROUP BY suite")

QUALITY_OVERALL_SQL = with_curated(
    _pooled_ledger_ctes() + f"SELECT {_SUMMARY_ROW}, "
    "COALESCE(round_even(100.0 * count(*) FILTER (WHERE status = 'PASS') / NULLIF(count(*), 0), "
    "1), 0.0) AS overall_score FROM l")


# Declared-schema audit -------------------------------------------------------

def constraint_audit(tables: dict[str, DataFrame],
                     declared: Sequence[DeclaredRules] = DECLARED_RULES) -> DataFrame:
    """Audit curated tables against declared PRIMARY KEY, NOT NULL and CHECK rules.

    Primary key violations are null keys plus rows beyond the first per key.
    In CHECK rules a null value passes, as in SQL.
    """
    parts = []
    for spec in declared:
        df = tables[spec.table]
        key = F.col(spec.primary_key)
        entries = [("not_null", c, count_where(F.col(c).isNull())) for c in spec.not_null]
        entries += [("check", c, count_where(~F.col(c).isin(list(values))))
                    for c, values in spec.accepted.items()]
        entries += [("check", c, count_where(~F.col(c).between(lo, hi)))
                    for c, (lo, hi) in spec.ranges.items()]
        names = ["_pk"] + [f"_v{i}" for i in range(len(entries))]
        plain = df.agg(count_where(key.isNull()).alias("_null_keys"),
                       *[e[2].cast("bigint").alias(names[i + 1]) for i, e in enumerate(entries)])
        counts = stack_rows([plain, repeated_rows(df, spec.primary_key, nulls_equal=False)],
                            ["_null_keys", "_repeats", *names[1:]]).withColumn(
            "_pk", (F.col("_null_keys") + F.col("_repeats")).cast("bigint"))
        rules = [("pk", spec.primary_key)] + [(e[0], e[1]) for e in entries]
        structs = [F.struct(F.lit(spec.table).alias("table_name"), F.lit(rule).alias("rule"),
                            F.lit(column).alias("column_name"),
                            F.col(names[i]).alias("violations"),
                            F.when(F.col(names[i]) == 0, "PASS").otherwise("FAIL").alias("status"))
                   for i, (rule, column) in enumerate(rules)]
        parts.append(counts.select(F.inline(F.array(*structs))))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _audit_sql() -> str:
    ctes = {"incidents": "ci", "compliance_checks": "cc", "pipeline_runs": "cp"}
    parts = []
    for spec in DECLARED_RULES:
        t = ctes[spec.table]
        k = spec.primary_key
        items = [("pk", k, f"count(*) - count(DISTINCT {k})")]
        items += [("not_null", c, f"count(*) FILTER (WHERE {c} IS NULL)") for c in spec.not_null]
        items += [("check", c, "count(*) FILTER (WHERE {0} NOT IN ({1}))".format(
            c, ", ".join(f"'{v}'" for v in vals))) for c, vals in spec.accepted.items()]
        items += [("check", c, f"count(*) FILTER (WHERE NOT ({c} BETWEEN {lo} AND {hi}))")
                  for c, (lo, hi) in spec.ranges.items()]
        for rule, column, expr in items:
            parts.append(f"SELECT '{spec.table}' AS table_name, '{rule}' AS rule, "
                         f"'{column}' AS column_name, CAST({expr} AS BIGINT) AS violations, "
                         f"CASE WHEN {expr} = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM {t}")
    return with_curated(" UNION ALL ".join(parts))


CONSTRAINT_AUDIT_SQL = _audit_sql()


# Per-row flags ---------------------------------------------------------------

NULL_KEY_SPREAD = 1024
# Columns that the rules read anyway and that differ between rows.
SPREAD_COLUMNS = ("created_date", "estimated_cost_usd", "check_date", "score")


def spread_null_key(key: F.Column, columns: Sequence[str]) -> dict[str, F.Column]:
    """Join columns that keep null keys from piling into one shuffle partition.

    ``_null`` marks a null key, which never matches; for those rows ``_k`` is
    a deterministic hash of the row's values, so they spread over many
    partitions and a retried task places them the same way.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(NULL_KEY_SPREAD))
    return {"_null": key.isNull(), "_k": F.coalesce(key, salt.cast("string"))}

def anomaly_flags(df: DataFrame, rules: Sequence[Rule], table_name: str,
                  record_id: str) -> DataFrame:
    """Every row with the names of the rules it breaks, in rule order.

    Every row of a repeated non-null key breaks the uniqueness rule.  Repeated
    keys are found by an aggregate over the key and joined back on it; the
    joined side holds one row per repeated key, so no row is multiplied.  It
    is broadcast when its checked size allows, so the table is not shuffled;
    otherwise null keys are spread and AQE splits hot ids.
    """
    flagged = df
    unique_rules = [r for r in rules if r.unique_key is not None]
    for i, rule in enumerate(unique_rules):
        key = rule.unique_key
        repeated = (df.where(F.col(key).isNotNull()).groupBy(key).agg(rows().alias("_n"))
                    .where(F.col("_n") > 1)
                    .select(F.lit(False).alias("_null"), F.col(key).alias("_k"),
                            F.lit(True).alias(f"_dup{i}")))
        flagged = (flagged.withColumns(spread_null_key(
            F.col(key), [c for c in SPREAD_COLUMNS if c in df.columns] or df.columns))
                   .join(bounded_broadcast(repeated), on=["_null", "_k"], how="left")
                   .drop("_null", "_k"))
    names = []
    u = 0
    for rule in rules:
        if rule.unique_key is not None:
            broken = F.coalesce(F.col(f"_dup{u}"), F.lit(False))
            u += 1
        else:
            broken = ~F.coalesce(rule.ok(), F.lit(False))
        names.append(F.when(broken, F.lit(rule.name)))
    return flagged.select(F.lit(table_name).alias("table_name"),
                          F.col(record_id).alias("record_id"),
                          F.array_compact(F.array(*names)).alias("failed_rules"))


def incident_anomaly_flags(incidents: DataFrame) -> DataFrame:
    return anomaly_flags(incidents, INCIDENT_RULES, "incidents", "incident_id")


def check_anomaly_flags(checks: DataFrame) -> DataFrame:
    return anomaly_flags(checks, CHECK_RULES, "compliance_checks", "check_id")


def all_anomaly_flags(incidents: DataFrame, checks: DataFrame) -> DataFrame:
    """Flags for every curated incident and compliance-check row."""
    return incident_anomaly_flags(incidents).unionByName(check_anomaly_flags(checks))


def record_quality_score(flags: dict[str, DataFrame]) -> DataFrame:
    """Share of records that break no rule, per table (not the share of checks passed)."""
    parts = []
    for table, f in flags.items():
        clean = count_where(F.size("failed_rules") == 0)
        parts.append(f.agg(F.lit(table).alias("table_name"), rows().alias("total_records"),
                           clean.alias("clean_records"),
                           pct(clean, rows()).alias("record_quality_pct")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _flags_sql(table: str, name: str, rid: str, rules: Sequence[Rule]) -> str:
    key = next(r.unique_key for r in rules if r.unique_key)
    conds = []
    for r in rules:
        if r.unique_key:
            cond = f"{key} IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL " \
                   f"GROUP BY {key} HAVING count(*) > 1)"
        else:
            cond = f"({r.sql_broken})"
        conds.append(f"CASE WHEN {cond} THEN '{r.name}' END")
    names = f"list_filter([{', '.join(conds)}], lambda x: x IS NOT NULL)"
    return (f"SELECT '{name}' AS table_name, {rid} AS record_id, {names} AS failed_rules "
            f"FROM {table}")


ANOMALY_FLAGS_SQL = with_curated(
    _flags_sql("ci", "incidents", "incident_id", INCIDENT_RULES) + " UNION ALL "
    + _flags_sql("cc", "compliance_checks", "check_id", CHECK_RULES))

RECORD_QUALITY_SCORE_SQL = with_curated(
    ", f AS (" + _flags_sql("ci", "incidents", "incident_id", INCIDENT_RULES) + " UNION ALL "
    + _flags_sql("cc", "compliance_checks", "check_id", CHECK_RULES) + ") "
    "SELECT table_name, count(*) AS total_records, "
    "count(*) FILTER (WHERE len(failed_rules) = 0) AS clean_records, "
    "CAST(ROUND(CAST(100.0 * count(*) FILTER (WHERE len(failed_rules) = 0) / count(*) "
    "AS DECIMAL(30,8)), 2) AS DOUBLE) AS record_quality_pct FROM f GROUP BY table_name")
