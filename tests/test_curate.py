import datetime as dt

import pytest

from builders import AS_OF, THREE, incident
from riskframe.operators.curate import (
    curate_compliance_checks, curate_incidents, curate_pipeline_runs)
from riskframe.sources.schemas import (
    CURATED_COMPLIANCE_CHECKS, CURATED_INCIDENTS, CURATED_PIPELINE_RUNS)


def _by_id(df):
    return {r["incident_id"]: r for r in df.collect()}


def test_three_row_case(raw_incidents):
    rows = _by_id(curate_incidents(raw_incidents(THREE), AS_OF))
    assert [rows[i]["sla_breached"] for i in ("INC-1", "INC-2", "INC-3")] == [0, 1, 1]
    assert [rows[i]["days_to_resolve"] for i in ("INC-1", "INC-2", "INC-3")] == [5, None, 15]
    assert [rows[i]["is_open"] for i in ("INC-1", "INC-2", "INC-3")] == [0, 1, 0]
    assert [rows[i]["severity_score"] for i in ("INC-1", "INC-2", "INC-3")] == [3, 4, 2]
    assert [rows[i]["month"] for i in ("INC-1", "INC-2", "INC-3")] == [
        "2024-01", "2024-02", "2024-03"]
    assert {r["quarter"] for r in rows.values()} == {"2024Q1"}
    assert rows["INC-1"]["ingested_at"] == AS_OF


def _types(schema):
    return [(f.name, f.dataType) for f in schema.fields]


def test_schema_is_the_declared_one(raw_incidents, raw_checks, raw_runs):
    assert _types(curate_incidents(raw_incidents(THREE), AS_OF).schema) == _types(CURATED_INCIDENTS)
    assert (_types(curate_compliance_checks(raw_checks([]), AS_OF).schema)
            == _types(CURATED_COMPLIANCE_CHECKS))
    assert _types(curate_pipeline_runs(raw_runs([]), AS_OF).schema) == _types(CURATED_PIPELINE_RUNS)


def test_breach_at_the_deadline_boundary(raw_incidents):
    rows = [incident("on-day", "2024-01-01", "2024-01-05", "2024-01-05", status="Resolved"),
            incident("open", "2024-01-01", "2024-01-05", None),
            incident("no-deadline", "2024-01-01", None, None)]
    df = raw_incidents(rows)
    at_midnight = _by_id(curate_incidents(df, dt.datetime(2024, 1, 5)))
    a_second_later = _by_id(curate_incidents(df, dt.datetime(2024, 1, 5, 0, 0, 1)))
    assert at_midnight["on-day"]["sla_breached"] == 0
    assert at_midnight["open"]["sla_breached"] == 0
    assert a_second_later["open"]["sla_breached"] == 1
    assert a_second_later["no-deadline"]["sla_breached"] == 0


def test_lenient_resolved_date_and_kept_negatives(raw_incidents):
    rows = [incident("junk", resolved="TBD"), incident("slash", resolved="2024/06/15"),
            incident("impossible", resolved="2024-02-30"),
            incident("before", created="2024-03-10", resolved="2024-03-01")]
    out = _by_id(curate_incidents(raw_incidents(rows), AS_OF))
    assert out["junk"]["resolved_date"] is None
    assert out["slash"]["resolved_date"] is None
    assert out["impossible"]["resolved_date"] is None
    assert out["before"]["days_to_resolve"] == -9


def test_bad_created_date_fails_the_job(raw_incidents):
    df = curate_incidents(raw_incidents([incident(created="15/01/2024")]), AS_OF)
    with pytest.raises(Exception, match="invalid created_date"):
        df.collect()


def test_text_flags_and_costs(raw_incidents):
    rows = [incident("lower", severity="high", status=" Open", cost=float("nan")),
            incident("nulls", severity=None, status=None, escalated=None, repeat=None,
                     cost=None)]
    out = _by_id(curate_incidents(raw_incidents(rows), AS_OF))
    assert out["lower"]["severity"] == "high"
    assert out["lower"]["severity_score"] is None
    assert out["lower"]["is_open"] == 0
    assert out["lower"]["estimated_cost_usd"] is None
    assert out["nulls"]["escalated"] is None
    assert out["nulls"]["is_open"] == 0


def test_every_row_kept(raw_incidents):
    rows = THREE + THREE + [incident(None, created=None)]
    assert curate_incidents(raw_incidents(rows), AS_OF).count() == 7


def test_checks_and_runs(raw_checks, raw_runs):
    from builders import check, run
    checks = curate_compliance_checks(raw_checks([
        check("a", result="Pass", score=95.5), check("b", result="pass", score=None),
        check("c", result=None, score=float("nan"), repeat=None)]), AS_OF).collect()
    by = {r["check_id"]: r for r in checks}
    assert by["a"]["passed"] == 1 and by["a"]["normalized_score"] == pytest.approx(0.955)
    assert by["b"]["passed"] == 0 and by["c"]["passed"] == 0
    assert by["c"]["score"] is None and by["c"]["repeat_finding"] is None
    runs = curate_pipeline_runs(raw_runs([
        run("r1", status="Success"), run("r2", status="SUCCESS"),
        run("r3", status=None, error="Connection timeout\n  at line 3")]), AS_OF).collect()
    assert [r["success"] for r in sorted(runs, key=lambda r: r["run_id"])] == [1, 0, 0]
    assert runs[2]["error_message"] == "Connection timeout\n  at line 3"
    assert runs[0]["month"] == "2024-01"


def test_csv_export_binds_by_name(spark, scratch):
    import os
    import tempfile
    from riskframe.sources import raw
    folder = tempfile.mkdtemp(prefix="csv-", dir=scratch)
    # made-up export: columns reordered, text flags, NA tokens, no repeat_incident column
    lines = [
        "severity,incident_id,created_date,sla_deadline,resolved_date,incident_type,status,"
        "department,region,assigned_to,escalated,estimated_cost_usd,description",
        'High,INC-9,2024-01-02,2024-01-05,NA,Data Anomaly,Open,Risk,North,emp-1,True,12.5,'
        '"two\nlines"',
        "Low,INC-10,2024-01-03,2024-01-06,2024-01-04,Data Anomaly,Closed,Risk,,emp-2,False,NA,",
    ]
    with open(os.path.join(folder, "incidents.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    df = raw.read_source(spark, folder, "incidents", fmt="csv")
    rows = {r["incident_id"]: r for r in curate_incidents(df, AS_OF).collect()}
    assert rows["INC-9"]["escalated"] == 1 and rows["INC-10"]["escalated"] == 0
    assert rows["INC-9"]["resolved_date"] is None
    assert rows["INC-9"]["description"] == "two\nlines"
    assert rows["INC-10"]["estimated_cost_usd"] is None
    assert rows["INC-9"]["repeat_incident"] == 0
    assert rows["INC-9"]["severity_score"] == 3


def test_absent_parquet_column_takes_its_default(spark, scratch):
    import tempfile
    from riskframe.sources import raw
    folder = tempfile.mkdtemp(prefix="pq-", dir=scratch)
    spark.createDataFrame([("RUN-1", "2024-01-01", "incidents_etl", "Success")],
                          "run_id string, run_date string, pipeline_name string, status string"
                          ).write.parquet(f"{folder}/pipeline_runs.parquet")
    row = raw.read_source(spark, folder, "pipeline_runs").first()
    assert row["records_processed"] == 0 and row["duration_seconds"] is None
