"""Random raw incidents: queries agree with their reference SQL on whatever rows arrive."""

import datetime as dt
import math
import tempfile

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riskframe import catalog
from riskframe.operators import kpis, measure_views, quality
from riskframe.sources.schemas import RAW_INCIDENTS

# Values drawn for the made-up rows, including the kinds of dirt real exports carry.
TEXT = st.sampled_from(["Risk", "risk", "Risk ", "HR", None])
SEVERITY = st.sampled_from(["Low", "Medium", "High", "Critical", "high", None])
STATUS = st.sampled_from(["Open", "In Progress", "Escalated", "Resolved", "Closed", "open", None])
DAY = st.dates(min_value=dt.date(2024, 1, 1), max_value=dt.date(2024, 12, 31))
RESOLVED = st.one_of(st.none(), DAY.map(str), st.sampled_from(["TBD", "2024-02-30", ""]))
COST = st.one_of(st.none(), st.floats(min_value=-100, max_value=50000, allow_nan=False),
                 st.just(float("nan")))
FLAG = st.one_of(st.none(), st.booleans())

ROW = st.tuples(st.sampled_from(["INC-1", "INC-2", "INC-3", None]),
                st.one_of(st.none(), DAY.map(str)), DAY.map(str), RESOLVED,
                st.sampled_from(["Fraud Alert", "SLA Breach"]), SEVERITY, STATUS, TEXT,
                st.sampled_from(["North", None]), st.just("emp-1"), FLAG, FLAG, COST,
                st.just("made-up description"))

PAIRS = [
    ("kpi_department_risk_index", kpis.DEPARTMENT_RISK_INDEX_SQL),
    ("kpi_open_closed_ratio", kpis.OPEN_CLOSED_RATIO_SQL),
    ("kpi_monthly_trend", kpis.MONTHLY_TREND_SQL),
    ("kpi_resolution_cost", kpis.RESOLUTION_COST_SQL),
    ("measure_mom_change", measure_views.MOM_CHANGE_SQL),
    ("validate_incidents", quality.VALIDATE_INCIDENTS_SQL),
]


def _norm(rows):
    def one(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else round(v, 6)
        return v
    return sorted((tuple(one(v) for v in r) for r in rows), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=0, max_size=25))
def test_random_incidents_match_reference_sql(spark, scratch, rows):
    folder = tempfile.mkdtemp(prefix="prop-", dir=scratch)
    spark.createDataFrame(rows, RAW_INCIDENTS).coalesce(1).write.parquet(
        f"{folder}/incidents.parquet")
    con = duckdb.connect()
    con.sql(f"CREATE VIEW incidents AS SELECT * FROM '{folder}/incidents.parquet'")
    for name, sql in PAIRS:
        got = getattr(catalog, name)(spark, folder).collect()
        assert _norm(got) == _norm(con.sql(sql).fetchall()), name
