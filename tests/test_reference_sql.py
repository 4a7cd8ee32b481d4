"""Each query agrees with its reference SQL run by DuckDB over the same raw tables."""

import math
import os

import duckdb
import pytest

from riskframe import catalog
from riskframe.operators import (
    curate, history, insights, kpis, measure_views, model, outlook, quality, reconcile, reports,
    workload)
from riskframe.plans import incremental, merge, publish
from riskframe.streaming import controls, refresh

PAIRS = {
    "kpi_sla_breach_rate": kpis.SLA_BREACH_RATE_SQL,
    "kpi_monthly_trend": kpis.MONTHLY_TREND_SQL,
    "kpi_department_risk_index": kpis.DEPARTMENT_RISK_INDEX_SQL,
    "kpi_incident_type_breakdown": kpis.INCIDENT_TYPE_BREAKDOWN_SQL,
    "kpi_resolution_cost": kpis.RESOLUTION_COST_SQL,
    "kpi_compliance_by_department": kpis.COMPLIANCE_BY_DEPARTMENT_SQL,
    "kpi_high_risk_volume": kpis.HIGH_RISK_VOLUME_SQL,
    "measure_risk_index": measure_views.RISK_INDEX_SQL,
    "measure_mom_change": measure_views.MOM_CHANGE_SQL,
    "measure_avg_resolution_cost": measure_views.AVG_RESOLUTION_COST_SQL,
    "relate_by_department": model.RELATE_BY_DEPARTMENT_SQL,
    "relate_by_month": model.RELATE_BY_MONTH_SQL,
    "cross_filter": model.CROSS_FILTER_SQL,
    "compliance_heatmap": model.COMPLIANCE_HEATMAP_SQL,
    "violation_heatmap": model.VIOLATION_HEATMAP_SQL,
    "page_risk_overview": model.PAGE_RISK_OVERVIEW_SQL,
    "page_compliance": model.PAGE_COMPLIANCE_SQL,
    "validate_incidents": quality.VALIDATE_INCIDENTS_SQL,
    "validate_compliance": quality.VALIDATE_COMPLIANCE_SQL,
    "quality_summary": quality.QUALITY_SUMMARY_SQL,
    "constraint_audit": quality.CONSTRAINT_AUDIT_SQL,
    "anomaly_flags": quality.ANOMALY_FLAGS_SQL,
    "record_quality_score": quality.RECORD_QUALITY_SCORE_SQL,
    "report_kpi_summary": reports.KPI_SUMMARY_SQL,
    "report_top_incident_types": reports.TOP_INCIDENT_TYPES_SQL,
    "page_executive_summary": reports.EXECUTIVE_SUMMARY_SQL,
    "recurrence_within_days": insights.RECURRENCE_WITHIN_DAYS_SQL,
    "weighted_compliance_score": insights.WEIGHTED_COMPLIANCE_SCORE_SQL,
    "monthly_risk_trend": insights.MONTHLY_RISK_TREND_SQL,
    "sla_breach_alerts": insights.SLA_BREACH_ALERTS_SQL,
    "curated_incidents": curate.CURATED_INCIDENTS_SQL,
    "table_layout": publish.TABLE_LAYOUT_SQL,
    "refresh_measures": refresh.MONTHLY_MEASURES_SQL,
    "merge_exports": merge.MERGED_EXPORTS_SQL,
    "status_transitions": history.STATUS_TRANSITIONS_SQL,
    "month_end_backlog": history.MONTH_END_BACKLOG_SQL,
    "restated_months": history.RESTATED_MONTHS_SQL,
    "refresh_control_measures": controls.CONTROL_MEASURES_SQL,
    "incremental_etl": incremental.TABLE_SPANS_SQL,
    "reconcile_exports": reconcile.RECONCILE_EXPORTS_SQL,
    "resolution_curve": outlook.RESOLUTION_CURVE_SQL,
    "run_failure_causes": workload.RUN_FAILURE_CAUSES_SQL,
}
TABLES = ("incidents", "incident_exports", "compliance_checks", "pipeline_runs", "policy_weights")


def _norm(rows):
    def one(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else round(v, 6)
        if isinstance(v, list):
            return tuple(one(x) for x in v)
        return v
    return sorted((tuple(one(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_reference_sql(spark, source, name):
    folder, con = source
    df = getattr(catalog, name)(spark, folder)
    rel = con.sql(PAIRS[name])
    assert df.columns == rel.columns
    assert _norm(df.collect()) == _norm(rel.fetchall())
