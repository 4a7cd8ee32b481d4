from builders import AS_OF, THREE, incident, run
from riskframe import catalog
from riskframe.operators import reports
from riskframe.operators.curate import (
    curate_compliance_checks, curate_incidents, curate_pipeline_runs)


def test_summary_formats(raw_incidents, raw_checks, raw_runs):
    from builders import check
    inc = curate_incidents(raw_incidents(THREE), AS_OF)
    chk = curate_compliance_checks(raw_checks([check("a", score=72.5),
                                               check("b", result="Fail", score=40.0)]), AS_OF)
    runs = curate_pipeline_runs(raw_runs([run("r1"), run("r2", status="Failed")]), AS_OF)
    summary = dict(map(tuple, reports.kpi_summary(reports.scorecard(inc, chk, runs)).collect()))
    assert summary == {
        "SLA Breach Rate": "66.67%", "Total Incidents": "3", "Avg Compliance Score": "56.25",
        "Pipeline Success Rate": "50.0%", "Mean Time to Resolve": "10.0 days",
        "Escalation Rate": "33.33%", "Policy Violation Rate": "50.0%",
        "Repeat Incident Rate": "33.33%", "Avg Resolution Cost": "$3,750.00"}


def test_null_kpi_gives_null_value(raw_incidents, raw_checks, raw_runs):
    inc = curate_incidents(raw_incidents([incident(status="Open")]), AS_OF)
    card = reports.scorecard(inc, curate_compliance_checks(raw_checks([]), AS_OF),
                             curate_pipeline_runs(raw_runs([]), AS_OF))
    summary = dict(map(tuple, reports.kpi_summary(card).collect()))
    assert summary["Avg Resolution Cost"] is None
    assert summary["Pipeline Success Rate"] is None
    assert summary["Total Incidents"] == "1"


def test_top_types_tie_break_and_share(raw_incidents):
    types = ["A", "A", "B", "B", "C", "D", "E", "F", "G", None]
    inc = curate_incidents(raw_incidents(
        [incident(str(i), itype=t) for i, t in enumerate(types)]), AS_OF)
    top = [tuple(r) for r in reports.top_incident_types(inc).collect()]
    assert top == [("A", 2, 25.0), ("B", 2, 25.0), ("C", 1, 12.5), ("D", 1, 12.5),
                   ("E", 1, 12.5), ("F", 1, 12.5)]


def test_extracts_keep_every_row_and_column(raw_incidents):
    rows = THREE + THREE
    inc = curate_incidents(raw_incidents(rows), AS_OF)
    out = reports.incident_extract(inc)
    assert out.count() == 6 and len(out.columns) == 21


def test_executive_page_stores_trend_and_ranking(spark, raw_incidents, raw_checks, raw_runs,
                                                 tmp_path):
    rows = [incident(incident_id=f"i{n}", department=d, severity=s)
            for n, (d, s) in enumerate([("HR", "High"), ("Legal", "High"), ("Risk", "Low")])]
    for name, table in (("incidents", raw_incidents(rows)), ("compliance_checks", raw_checks([])),
                        ("pipeline_runs", raw_runs([run("r1")]))):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    assert catalog.page_executive_summary(spark, str(tmp_path)).count() == 15
    store = catalog.job_paths(spark, "executive_page", str(tmp_path)).store(spark)
    ranking = store.read("department_ranking")
    assert {r.department: r["rank"] for r in ranking.collect()} == {"HR": 1, "Legal": 1, "Risk": 3}
    trend = store.read("kpi_monthly_trend")
    assert trend.collect() == catalog.kpi_monthly_trend(spark, str(tmp_path)).collect()
