"""The history of incidents, rebuilt from the log of their exports.

Every export is a version of its incident; the one with the greatest
``export_seq`` counts.  Exports without an incident id are left out.  An
incident may have any number of exports: they are reduced, or cut into blocks,
before they meet by incident.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions import expressions as E
from riskframe.operators.kpis import money_sum
from riskframe.sources.schemas import OPEN_STATUSES

# Numbers of the log that are looked at together when one incident's exports are put in order.
SEQUENCE_BLOCK = 1_000_000


def month_number(moment: Column) -> Column:
    """Months since year 0, so calendar neighbours differ by 1."""
    return F.year(moment) * 12 + F.month(moment) - 1


def month_start(number: Column) -> Column:
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def month_end_versions(exports: DataFrame) -> DataFrame:
    """How each incident stood at month ends: one row per version that stood at one or more.

    A version stands from the end of ``month`` until before the end of the month
    ``until``, which is null for the current version (months as numbers).  Only
    an incident's last export of each month can stand, so the log is first
    reduced to those, hot incidents within each task.
    """
    created = E.parse_date_lenient(F.col("created_date"))
    values = F.struct("export_seq", created.alias("created_date"), "department", "severity",
                      "status", E.nan_to_null(F.col("estimated_cost_usd")).alias("cost_usd"))
    monthly = (exports.where("incident_id IS NOT NULL")
               .groupBy("incident_id", month_number(F.col("exported_at")).alias("month"))
               .agg(F.max(values).alias("v")))
    in_time = Window.partitionBy("incident_id").orderBy("month")
    earlier = F.max("v.export_seq").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    # A version sent late, after a later one, never stands.
    return (monthly.withColumn("earlier", earlier)
            .where("earlier IS NULL OR v.export_seq > earlier")
            .withColumn("until", F.lead("month").over(in_time))
            .select("incident_id", "month", "until", "v.*"))


def month_end_backlog(exports: DataFrame, open_statuses: tuple[str, ...] = OPEN_STATUSES
                      ) -> DataFrame:
    """Open incidents per department at each month end, the escalated ones and their mean age.

    A version adds to its department from the month it stands and takes the same
    away when it ends, so incidents aren't repeated for every month they stay
    open: only the sums of each department and month are carried forward.
    """
    versions = month_end_versions(exports)
    is_open = F.coalesce(F.col("status").isin(list(open_statuses)), F.lit(False))
    dated = is_open & F.col("created_date").isNotNull()
    amounts = {"opened": is_open.cast("long"),
               "escalated": (is_open & (F.col("status") == "Escalated")).cast("long"),
               "dated": dated.cast("long"),
               "born": F.when(dated, F.unix_date("created_date")).otherwise(0).cast("long")}
    counted = versions.select("department", "month", "until",
                              *(value.alias(name) for name, value in amounts.items()))
    changes = counted.groupBy("department", "month", "until").agg(
        *(F.sum(name).alias(name) for name in amounts))
    ends = changes.where("until IS NOT NULL").select(
        "department", F.col("until").alias("month"), *((-F.col(n)).alias(n) for n in amounts))
    monthly = changes.drop("until").union(ends).groupBy("department", "month").agg(
        *(F.sum(name).alias(name) for name in amounts))
    by_department = Window.partitionBy("department").orderBy("month")
    last = exports.where("incident_id IS NOT NULL").agg(
        F.max(month_number(F.col("exported_at")))).scalar()
    after = F.coalesce(F.lead("month").over(by_department), last + 1)
    month_end = F.date_sub(month_start(F.col("at") + 1), 1)
    return (monthly.select("department", "month", after.alias("after"),
                           *(F.sum(n).over(by_department).alias(n) for n in amounts))
            .where("opened > 0")
            .withColumn("at", F.explode(F.sequence(F.col("month"), F.col("after") - 1)))
            .select(E.month_label(month_end).alias("month"), "department",
                    F.col("opened").alias("open_incidents"),
                    F.col("escalated").alias("escalated_incidents"),
                    F.try_divide(F.unix_date(month_end) * F.col("dated") - F.col("born"),
                                 F.col("dated")).alias("mean_age_days")))


MONTH_END_BACKLOG_SQL = """
WITH e AS (SELECT * FROM incident_exports WHERE incident_id IS NOT NULL),
m AS (SELECT unnest(generate_series(date_trunc('month', min(exported_at)),
                                    date_trunc('month', max(exported_at)), INTERVAL 1 MONTH))
             + INTERVAL 1 MONTH AS close FROM e),
v AS (SELECT close, arg_max({s: status, d: department, c: TRY_CAST(created_date AS DATE)},
                            export_seq) AS v
      FROM m JOIN e ON exported_at < close GROUP BY close, incident_id)
SELECT strftime(close - INTERVAL 1 DAY, '%Y-%m') AS month, v.d AS department,
       count(*) AS open_incidents, count(*) FILTER (WHERE v.s = 'Escalated') AS escalated_incidents,
       avg(CAST(close - INTERVAL 1 DAY AS DATE) - v.c) AS mean_age_days
FROM v WHERE v.s IN ('Open', 'In Progress', 'Escalated') GROUP BY close, v.d"""


def restated_months(exports: DataFrame) -> DataFrame:
    """Incidents, high risks and cost per month as of its own close, and as of the last export.

    A version counts for the month of its own created_date: at the close if it
    stood when that month ended, and now if it is the incident's current one.
    """
    born = month_number(F.col("created_date"))
    closed = (F.col("month") <= born) & (F.col("until").isNull() | (born < F.col("until")))
    now = F.col("until").isNull()
    high = F.col("severity").isin("High", "Critical")
    sides = {"at_close": closed, "now": now}
    return (month_end_versions(exports).where(F.col("created_date").isNotNull() & (closed | now))
            .groupBy(E.month_label(F.col("created_date")).alias("month")).agg(
                *(E.count_where(side).alias(f"incidents_{name}") for name, side in sides.items()),
                *(E.count_where(side & high).alias(f"high_risk_{name}")
                  for name, side in sides.items()),
                *(money_sum(F.when(side, F.col("cost_usd"))).cast("double")
                  .alias(f"cost_usd_{name}") for name, side in sides.items())))


RESTATED_MONTHS_SQL = """
WITH e AS (SELECT *, date_trunc('month', TRY_CAST(created_date AS DATE)) AS born,
                  CASE WHEN NOT isnan(estimated_cost_usd) THEN estimated_cost_usd END AS cost
           FROM incident_exports WHERE incident_id IS NOT NULL),
months AS (SELECT DISTINCT born FROM e WHERE born IS NOT NULL),
closed AS (SELECT months.born AS month,
                  arg_max({b: e.born, s: severity, c: cost}, export_seq) AS v
           FROM months JOIN e ON exported_at < months.born + INTERVAL 1 MONTH
           GROUP BY months.born, incident_id),
a AS (SELECT month, count(*) AS n, count(*) FILTER (WHERE v.s IN ('High', 'Critical')) AS h,
             sum(v.c) AS c FROM closed WHERE v.b = month GROUP BY month),
latest AS (SELECT arg_max({b: born, s: severity, c: cost}, export_seq) AS v
           FROM e GROUP BY incident_id),
b AS (SELECT v.b AS month, count(*) AS n, count(*) FILTER (WHERE v.s IN ('High', 'Critical')) AS h,
             sum(v.c) AS c FROM latest WHERE v.b IS NOT NULL GROUP BY v.b)
SELECT strftime(month, '%Y-%m') AS month, coalesce(a.n, 0) AS incidents_at_close,
       coalesce(b.n, 0) AS incidents_now, coalesce(a.h, 0) AS high_risk_at_close,
       coalesce(b.h, 0) AS high_risk_now, a.c AS cost_usd_at_close, b.c AS cost_usd_now
FROM a FULL JOIN b USING (month)"""


def _stay_starts(rows: DataFrame, window: Window) -> DataFrame:
    """The rows whose status differs from the row before them, and the first of each window."""
    before = F.lag(F.struct("status")).over(window)
    return rows.withColumn("before", before).where(
        "before IS NULL OR NOT (before.status <=> status)").drop("before")


def status_changes(exports: DataFrame, block: int = SEQUENCE_BLOCK) -> DataFrame:
    """(incident_id, from_status, to_status, seconds): every change of status, and the stay before.

    Successive exports with one status form a stay, which starts with the first
    of them.  Exports are compared within blocks of the log; only the first two
    stays and the last of each block are compared again across blocks, so one
    incident with very many exports is shared out over many tasks.
    """
    rows = exports.where("incident_id IS NOT NULL").select(
        "incident_id", "export_seq", F.floor(F.col("export_seq") / block).alias("block"), "status",
        "exported_at")
    in_block = Window.partitionBy("incident_id", "block").orderBy("export_seq")
    overall = Window.partitionBy("incident_id").orderBy("export_seq")

    def change(window: Window) -> Column:
        return F.lag(F.struct("status", "exported_at")).over(window)

    starts = _stay_starts(rows, in_block).select(
        "*", change(in_block).alias("was"), F.row_number().over(in_block).alias("nth"),
        F.lead("export_seq").over(in_block).isNull().alias("is_last"))
    # From the third stay of a block on, the stay before is known to start within the block.
    within = starts.where("nth > 2")
    edges = starts.where("nth <= 2 OR is_last").select(
        "incident_id", "export_seq", "status", "exported_at", "nth", "block")
    before = F.lag(F.struct("status")).over(overall)
    across = (edges.withColumn("before", before)
              .where("nth > 1 OR before IS NULL OR NOT (before.status <=> status)")
              .withColumn("was", change(overall)).where("nth <= 2 AND was IS NOT NULL"))
    columns = ["incident_id", F.col("was.status").alias("from_status"),
               F.col("status").alias("to_status"),
               (F.col("exported_at") - F.col("was.exported_at")).cast("interval second")
               .cast("decimal(20,6)").alias("seconds")]
    return within.select(columns).union(across.select(columns))


def status_transitions(exports: DataFrame, block: int = SEQUENCE_BLOCK) -> DataFrame:
    """How often each change of status happens, to how many incidents, and after how many days."""
    return (status_changes(exports, block).groupBy("from_status", "to_status", "incident_id")
            .agg(F.count("*").alias("n"), F.sum("seconds").alias("total"),
                 F.max("seconds").alias("longest"))
            .groupBy("from_status", "to_status")
            .agg(F.sum("n").alias("transitions"), F.count("*").alias("incidents"),
                 (F.sum("total").cast("double") / F.sum("n") / 86400).alias("mean_days"),
                 (F.max("longest").cast("double") / 86400).alias("max_days")))


STATUS_TRANSITIONS_SQL = """
WITH e AS (SELECT incident_id, export_seq, status, exported_at,
                  row_number() OVER w AS n, lag(status) OVER w AS before
           FROM incident_exports WHERE incident_id IS NOT NULL
           WINDOW w AS (PARTITION BY incident_id ORDER BY export_seq)),
s AS (SELECT incident_id, status, exported_at, row_number() OVER w AS n,
             lag(status) OVER w AS from_status, lag(exported_at) OVER w AS since
      FROM e WHERE n = 1 OR status IS DISTINCT FROM before
      WINDOW w AS (PARTITION BY incident_id ORDER BY export_seq))
SELECT from_status, status AS to_status, count(*) AS transitions,
       count(DISTINCT incident_id) AS incidents,
       avg(epoch_us(exported_at) - epoch_us(since)) / 86400000000.0 AS mean_days,
       max(epoch_us(exported_at) - epoch_us(since)) / 86400000000.0 AS max_days
FROM s WHERE n > 1 GROUP BY from_status, status"""
