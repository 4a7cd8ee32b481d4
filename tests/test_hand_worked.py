"""Compliance, run and report figures worked out by hand on made-up rows."""

import os

import pytest

from builders import AS_OF, THREE, check, incident, run
from riskframe import catalog
from riskframe.operators import kpis, measure_views, model, reports, workload
from riskframe.operators.curate import (
    curate_compliance_checks, curate_incidents, curate_pipeline_runs)

CHECKS = [
    check("a", "2024-01-10", "Risk", "AML", "Pass", 80.0, "aud-1"),
    check("b", "2024-01-20", "Risk", "AML", "Fail", 45.5, "aud-1", findings=3, repeat=True),
    check("b", "2024-02-01", "Legal", "KYC", "Pass", None, "aud-2", findings=None),
    check(None, None, None, "KYC", "pass", 150.0, None, findings=2, repeat=None),
]
RUNS = [run("a"), run("b", status="Failed"), run("c", date=None, status=None),
        run("d", date=None, status="success")]


@pytest.fixture
def incidents(raw_incidents):
    return lambda *more: curate_incidents(raw_incidents([*THREE, *more]), AS_OF)


@pytest.fixture
def checks(raw_checks):
    return curate_compliance_checks(raw_checks(CHECKS), AS_OF)


@pytest.fixture
def runs(raw_runs):
    return curate_pipeline_runs(raw_runs(RUNS), AS_OF)


def tuples(df):
    return [tuple(r) for r in df.collect()]


def test_scores_and_findings(checks):
    assert tuples(kpis.compliance_score(checks)) == [(91.83, 50.0)]
    assert tuples(kpis.audit_finding_rate(checks)) == [(125.0, 5, 4)]
    assert set(tuples(measure_views.avg_compliance_score(checks))) == {
        ("Risk", "2024-01", 62.75), ("Legal", "2024-02", None), (None, None, 150.0)}
    assert tuples(reports.pass_rate_by_department(checks)) == [
        (None, 0.0), ("Risk", 50.0), ("Legal", 100.0)]
    assert tuples(workload.repeat_finding_rate(checks)) == [("AML", 2, 1, 50.0), ("KYC", 2, 0, 0.0)]


def test_auditors_against_the_overall_pass_rate(checks):
    rows = {r["auditor"]: r.asDict() for r in workload.auditor_consistency(checks).collect()}
    assert {a: r["pass_rate_pct"] for a, r in rows.items()} == {"aud-1": 50.0, "aud-2": 100.0, None: 0.0}
    assert {a: r["deviation_pct"] for a, r in rows.items()} == {"aud-1": 0.0, "aud-2": 50.0, None: -50.0}


def test_only_runs_marked_success_succeed(runs):
    assert tuples(kpis.run_success(runs)) == [(25.0, 4, 1, 3)]
    assert set(tuples(measure_views.run_success_rate(runs))) == {
        ("incidents_etl", "2024-01", 50.0), ("incidents_etl", None, 0.0)}


def test_regions_and_severities(incidents):
    rows = incidents(incident("e", region="East", resolved="2024-01-20"),
                     incident("n", region=None, severity="high", resolved="2024-01-20"))
    regions = tuples(kpis.regional_risk(rows))
    assert regions[0] == ("North", 3, 2, 3.0)
    assert ("East", 1, 0, 3.0) in regions and [r[:3] for r in regions if r[0] is None] == [(None, 1, 0)]
    assert dict(tuples(reports.severity_distribution(rows))) == {
        "High": 2, "high": 1, "Critical": 1, "Medium": 1}


def test_cost_of_resolved_incidents(incidents):
    rows = incidents(incident("early", resolved="2024-01-10", status="Open", cost=1.0),
                     incident("unknown", resolved="2024-01-20", cost=float("nan")))
    assert set(tuples(model.resolution_cost_points(rows))) == {
        ("INC-1", "High", 5, 5000.0), ("INC-3", "Medium", 15, 2500.0), ("early", "High", -5, 1.0)}
    assert set(tuples(measure_views.avg_resolution_cost(rows))) == {
        ("Risk", "2024-01", 5000.0), ("Legal", "2024-02", None), ("Operations", "2024-03", 2500.0)}


def test_months_of_incidents_and_checks_meet(incidents, checks):
    assert set(tuples(model.relate_by_month(incidents(), checks))) == {
        ("2024-01", 1, 0.0, 2, 62.75, 50.0), ("2024-02", 1, 100.0, 1, None, 100.0),
        ("2024-03", 1, 100.0, None, None, None), (None, None, None, 1, 150.0, 0.0)}


def test_full_refresh_reports_only_after_a_sound_load(spark, raw_incidents, raw_checks, raw_runs, tmp_path):
    def refresh(name, incidents):
        source = str(tmp_path / name)
        for table, df in {"incidents": raw_incidents(incidents), "compliance_checks": raw_checks(CHECKS),
                          "pipeline_runs": raw_runs(RUNS)}.items():
            df.write.parquet(f"{source}/{table}.parquet")
        bundles = f"{catalog.job_paths(spark, 'full_refresh', source).root}/reports"
        return lambda: catalog.full_refresh_run(spark, source).first(), bundles

    run_sound, bundles = refresh("sound", THREE)
    summary = run_sound()
    assert (summary["rows_processed"], summary["datasets_written"]) == (11, 4)
    assert any(name.startswith("risk_report_") for name in os.listdir(bundles))
    run_broken, bundles = refresh("broken", [incident(created="no date")])
    with pytest.raises(Exception, match="created_date"):
        run_broken()
    assert not os.path.exists(bundles)
