"""Datasets from shared totals equal those computed from the rows."""

import pytest

from riskframe import catalog
from riskframe.operators import reports
from riskframe.operators.totals import SharedTotals


def rounded(rows):
    return sorted((tuple(round(float(v), 6) if isinstance(v, (int, float)) else v for v in r) for r in rows),
                  key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_visuals_hold_the_values_of_their_queries(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    run = [r[:] for r in catalog.dashboard_run(spark, source).collect()]

    def query(name, category, value, series=None):
        return [(r[category], series and r[series], r[value])
                for r in getattr(catalog, name)(spark, source).collect()]

    expected = {
        "monthly_volume": query("report_monthly_volume", "month", "count"),
        "severity": query("report_severity_distribution", "severity", "count"),
        "pass_rate": query("report_pass_rate_by_department", "department", "pass_rate"),
        "heatmap": query("compliance_heatmap", "department", "avg_score", "policy_area"),
        "type_distribution": query("kpi_incident_type_breakdown", "incident_type", "count"),
        "kpi_cards": query("page_executive_summary", "kpi", "value"),
        "risk_trend": query("monthly_risk_trend", "month", "risk_index"),
        "risk_ranking": query("report_risk_ranking", "department", "risk_index")}
    for visual, rows in expected.items():
        assert rounded(r[2:5] for r in run if r[1] == visual) == rounded(rows), visual
    ranked = [r for r in run if r[1] == "risk_ranking"]
    for r in ranked:
        assert r[5] == (None if r[4] is None else 1 + sum((o[4] or 0) > r[4] for o in ranked))
    assert all(r[5] is None for r in run if r[1] != "risk_ranking")
    store = catalog.job_paths(spark, "dashboard", source).store(spark)
    assert store.read("incident_tracker/incidents").count() == catalog.curated_incidents(spark, source).count()
    assert store.read("incident_tracker/cost_scatter").count() == catalog.resolution_cost_points(
        spark, source).count()


def test_report_charts_equal_their_queries(spark, data_dir):
    source = f"{data_dir}/odd"
    charts = reports.chart_datasets(SharedTotals.of(
        catalog.curated_incidents(spark, source), catalog.curated_compliance_checks(spark, source),
        catalog.curated_pipeline_runs(spark, source)))
    queries = {"severity_distribution": "report_severity_distribution", "monthly_volume": "report_monthly_volume",
               "risk_ranking": "report_risk_ranking", "top_incident_types": "report_top_incident_types",
               "pass_rate_by_department": "report_pass_rate_by_department",
               "breach_rate_by_department": "report_breach_rate_by_department"}
    assert set(queries) == set(charts)
    for name, df in charts.items():
        rows = getattr(catalog, queries[name])(spark, source)
        assert df.columns == rows.columns
        assert rounded(df.collect()) == rounded(rows.collect())


def test_incidents_are_scanned_once_for_all_charts(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    page = reports.executive_summary(
        catalog.curated_incidents(spark, source), catalog.curated_compliance_checks(spark, source),
        catalog.curated_pipeline_runs(spark, source))
    plan = page["cards"]._jdf.queryExecution().optimizedPlan().toString()
    scans = [line for line in plan.splitlines() if "Relation [" in line and "incident_id" in line]
    assert len(scans) == 1
    assert "Relation [" not in page["department_ranking"]._jdf.queryExecution().optimizedPlan().toString()
