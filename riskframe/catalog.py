"""Named queries over a folder of raw exports.

Each function takes a session and the folder that holds the raw tables
(``incidents``, ``compliance_checks``, ``pipeline_runs`` and
``policy_weights``), curates what it needs as of the run's snapshot time,
and returns the query's DataFrame.  Curation is a narrow projection that
Catalyst fuses into the scan and prunes to the columns a query reads, so a
KPI never reads more of the source than it uses.

Jobs that write (loading, curating, reports, layouts, the stream) write
under :func:`riskframe.session.work_root`.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.expressions import timestamp_ntz
from riskframe.operators import (
    curate, exports, history, insights, kpis, measure_views, model, outlook, profile, quality,
    reconcile, reports, workload)
from riskframe.plans import clean, dashboard, etl, incremental, merge, publish, star
from riskframe.plans import report as report_plan
from riskframe.session import run_as_of, work_root
from riskframe.sources import raw, tables
from riskframe.sources.schemas import SOURCE_BY_NAME
from riskframe.streaming import controls, refresh


# First day of the incidents that the breach forecast scores.
FORECAST_FROM = dt.date(2024, 10, 1)


def curated_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated incidents as plans over the raw export, as of the run's snapshot time."""
    as_of = run_as_of(spark)
    return curate.curate_incidents(raw.read_source(spark, source_dir, "incidents"), as_of)


def curated_compliance_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated compliance checks as plans over the raw export (nothing is stored)."""
    return curate.curate_compliance_checks(
        raw.read_source(spark, source_dir, "compliance_checks"), run_as_of(spark))


def curated_pipeline_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated pipeline runs as plans over the raw export (nothing is stored)."""
    return curate.curate_pipeline_runs(
        raw.read_source(spark, source_dir, "pipeline_runs"), run_as_of(spark))


# KPIs -----------------------------------------------------------------------

def kpi_sla_breach_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent of all incidents that breached their SLA."""
    return kpis.sla_breach_rate(curated_incidents(spark, source_dir))


def kpi_monthly_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents per creation month, null month as its own row, ascending."""
    return kpis.monthly_incidents(curated_incidents(spark, source_dir))


def kpi_compliance_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unweighted mean score and percent of checks passed."""
    return kpis.compliance_score(curated_compliance_checks(spark, source_dir))


def kpi_run_success(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pipeline success rate; every run that is not exactly Success counts as failed."""
    return kpis.run_success(curated_pipeline_runs(spark, source_dir))


def kpi_time_to_resolve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean (1 decimal), shortest and longest days to resolve over rows with a duration."""
    return kpis.time_to_resolve(curated_incidents(spark, source_dir))


def kpi_high_risk_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per listed severity that occurs, as a share of all incidents."""
    return kpis.high_risk_volume(curated_incidents(spark, source_dir))


def kpi_open_closed_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open and closed counts; closed is every row that is not open."""
    return kpis.open_closed_ratio(curated_incidents(spark, source_dir))


def kpi_escalation_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent of incidents with the escalated flag (not the Escalated status)."""
    return kpis.escalation_rate(curated_incidents(spark, source_dir))


def kpi_policy_violation_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent of checks whose result is exactly Fail."""
    return kpis.policy_violation_rate(curated_compliance_checks(spark, source_dir))


def kpi_audit_finding_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Findings per 100 checks; may exceed 100."""
    return kpis.audit_finding_rate(curated_compliance_checks(spark, source_dir))


def kpi_repeat_incident_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent of incidents flagged as repeats by the reporter."""
    return kpis.repeat_incident_rate(curated_incidents(spark, source_dir))


def kpi_resolution_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and total cost of incidents with a resolved status; the count includes null costs."""
    return kpis.resolution_cost(curated_incidents(spark, source_dir))


def kpi_department_risk_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk index per department, highest first."""
    return kpis.department_risk_index(curated_incidents(spark, source_dir))


def kpi_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly counts with the change from the preceding listed month."""
    return kpis.monthly_trend(curated_incidents(spark, source_dir))


def kpi_compliance_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks, passes, pass rate and mean score per department, lowest pass rate first."""
    return kpis.compliance_by_department(curated_compliance_checks(spark, source_dir))


def kpi_incident_type_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, share of all incidents and mean cost per incident type, most frequent first."""
    return kpis.incident_type_breakdown(curated_incidents(spark, source_dir))


def kpi_regional_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents, breaches and mean severity per region, most incidents first."""
    return kpis.regional_risk(curated_incidents(spark, source_dir))


def distinct_departments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact count of distinct non-null department texts."""
    return kpis.distinct_departments(curated_incidents(spark, source_dir))


# Measures at the department-by-month grain ----------------------------------

def measure_total_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incident rows per department and month."""
    return measure_views.total_incidents(curated_incidents(spark, source_dir))


def measure_sla_breach_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent of rows with sla_breached = 1 per department and month, unrounded."""
    return measure_views.sla_breach_rate(curated_incidents(spark, source_dir))


def measure_avg_compliance_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean non-null score per department and check month, unrounded."""
    return measure_views.avg_compliance_score(curated_compliance_checks(spark, source_dir))


def measure_mttr_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean non-null days_to_resolve per department and month."""
    return measure_views.mttr_days(curated_incidents(spark, source_dir))


def measure_escalation_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent of rows with escalated = 1 per department and month, unrounded."""
    return measure_views.escalation_rate(curated_incidents(spark, source_dir))


def measure_run_success_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent of runs with status exactly Success per pipeline and run month."""
    return measure_views.run_success_rate(curated_pipeline_runs(spark, source_dir))


def measure_policy_violation_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent of checks with result exactly Fail per department and month, unrounded."""
    return measure_views.policy_violation_rate(curated_compliance_checks(spark, source_dir))


def measure_repeat_incident_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent of rows with repeat_incident = 1 per department and month, unrounded."""
    return measure_views.repeat_incident_rate(curated_incidents(spark, source_dir))


def measure_avg_resolution_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean non-null cost of Resolved or Closed rows, for every group that has incidents."""
    return measure_views.avg_resolution_cost(curated_incidents(spark, source_dir))


def measure_risk_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """The risk index formula per department and month, unrounded."""
    return measure_views.risk_index(curated_incidents(spark, source_dir))


def measure_mom_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of each group's latest month from the calendar month before it."""
    return measure_views.mom_change(curated_incidents(spark, source_dir))


# Dashboard model -------------------------------------------------------------

def relate_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incident and compliance measures side by side per department, no row fan-out."""
    return model.relate_by_department(curated_incidents(spark, source_dir),
                                      curated_compliance_checks(spark, source_dir))


def relate_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incident and compliance measures side by side per month label."""
    return model.relate_by_month(curated_incidents(spark, source_dir),
                                 curated_compliance_checks(spark, source_dir))


def cross_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compliance checks of departments that have at least one Critical incident."""
    return model.checks_of_departments_with(curated_incidents(spark, source_dir),
                                            curated_compliance_checks(spark, source_dir))


def slice_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents of Finance or Risk in the North or East region created April to June 2024."""
    return model.sliced_incidents(curated_incidents(spark, source_dir))


def compliance_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean score per department and policy area; an empty cell is null."""
    return model.compliance_heatmap(curated_compliance_checks(spark, source_dir))


def violation_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks and percent failed per department and policy area; null rate for an empty cell."""
    return model.violation_heatmap(curated_compliance_checks(spark, source_dir))


def resolution_cost_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scatter data: days to resolve against cost, for rows that have both."""
    return model.resolution_cost_points(curated_incidents(spark, source_dir))


def sla_status_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traffic-light band of each department's unrounded SLA breach rate."""
    return model.sla_status_band(curated_incidents(spark, source_dir))


def compliance_status_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traffic-light band of each department's mean compliance score."""
    return model.compliance_status_band(curated_compliance_checks(spark, source_dir))


def page_risk_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incident measures overall, per month and per severity for Risk, Finance and Operations,
    January to June 2024.
    """
    return model.page_risk_overview(curated_incidents(spark, source_dir))


def page_compliance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compliance measures overall, per department and per cell for three policy areas, April
    to September 2024.
    """
    return model.page_compliance(curated_compliance_checks(spark, source_dir))


def page_incident_tracker(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tracker's incident list, type distribution and cost scatter, marked by level."""
    return model.incident_tracker_rows(
        model.page_incident_tracker(curated_incidents(spark, source_dir)))


# Data quality ----------------------------------------------------------------

def validate_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight incident checks over curated incidents."""
    return quality.validate_incidents(curated_incidents(spark, source_dir))


def validate_compliance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four compliance-check checks over curated checks."""
    return quality.validate_compliance(curated_compliance_checks(spark, source_dir))


def _ledgers(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Both check ledgers, keyed by suite."""
    return {"incidents": validate_incidents(spark, source_dir),
            "compliance_checks": validate_compliance(spark, source_dir)}


def quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per suite: checks run, passed, failed and the data quality score."""
    return quality.quality_summary(_ledgers(spark, source_dir))


def quality_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pooled score over the checks of every suite (not the mean of suite scores)."""
    return quality.quality_overall(list(_ledgers(spark, source_dir).values()))


def constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit curated tables against declared PRIMARY KEY, NOT NULL and CHECK rules."""
    return quality.constraint_audit({
        "incidents": curated_incidents(spark, source_dir),
        "compliance_checks": curated_compliance_checks(spark, source_dir),
        "pipeline_runs": curated_pipeline_runs(spark, source_dir)})


def anomaly_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """The names of the quality rules each curated incident and compliance-check row breaks."""
    return quality.all_anomaly_flags(curated_incidents(spark, source_dir),
                                     curated_compliance_checks(spark, source_dir))


def record_quality_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of records that break no rule, per table (not the share of checks passed)."""
    return quality.record_quality_score({
        "incidents": quality.incident_anomaly_flags(curated_incidents(spark, source_dir)),
        "compliance_checks": quality.check_anomaly_flags(
            curated_compliance_checks(spark, source_dir))})


# Report datasets -------------------------------------------------------------

def report_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine headline KPI values of the report, as one row."""
    return reports.scorecard(curated_incidents(spark, source_dir),
                             curated_compliance_checks(spark, source_dir),
                             curated_pipeline_runs(spark, source_dir))


def report_kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The summary sheet: nine labelled KPI values written as text; null stays null."""
    return reports.kpi_summary(report_scorecard(spark, source_dir))


def report_monthly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chart data: incidents per creation month."""
    return reports.monthly_volume(curated_incidents(spark, source_dir))


def report_severity_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chart data: rows per exact severity text."""
    return reports.severity_distribution(curated_incidents(spark, source_dir))


def report_risk_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chart data: department risk index, highest first."""
    return reports.risk_ranking(curated_incidents(spark, source_dir))


def report_pass_rate_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chart data: pass rate to 1 decimal from the counts, lowest first."""
    return reports.pass_rate_by_department(curated_compliance_checks(spark, source_dir))


def report_top_incident_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chart data: the six most frequent incident types and each one's share of those six."""
    return reports.top_incident_types(curated_incidents(spark, source_dir))


def report_breach_rate_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chart data: SLA breach rate to 1 decimal, highest first."""
    return reports.breach_rate_by_department(curated_incidents(spark, source_dir))


def report_incident_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report dataset: every curated incident column, in table order."""
    return reports.incident_extract(curated_incidents(spark, source_dir))


def report_compliance_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report dataset: every curated compliance-check column, in table order."""
    return reports.compliance_extract(curated_compliance_checks(spark, source_dir))


def report_department_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report dataset: the department risk table with report column names."""
    return reports.department_risk(curated_incidents(spark, source_dir))


def page_executive_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifteen KPI cards of the executive page.

    The page's other two datasets are stored beside them, as the tables
    kpi_monthly_trend and department_ranking in the job's folder.
    """
    page = reports.executive_summary(curated_incidents(spark, source_dir),
                                     curated_compliance_checks(spark, source_dir),
                                     curated_pipeline_runs(spark, source_dir))
    root = job_paths(spark, "executive_page", source_dir).root
    tables.TableStore(spark, root).commit({
        name: page[name] for name in ("kpi_monthly_trend", "department_ranking")})
    return page["cards"]


# Derived analyses ------------------------------------------------------------

def recurrence_within_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag incidents with an incident of the same department and type opened 1 to 30 days
    earlier.
    """
    return insights.recurrence_within_days(curated_incidents(spark, source_dir))


def weighted_compliance_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score per department weighted by policy area; areas without a weight weigh 1."""
    return insights.weighted_compliance_score(curated_compliance_checks(spark, source_dir),
                                              raw.read_policy_weights(spark, source_dir))


def monthly_risk_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk index per month (null month left out) and its change from the prior listed month."""
    return insights.monthly_risk_trend(curated_incidents(spark, source_dir))


def resolution_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of incidents still unresolved after each number of days, open ones counted."""
    return outlook.resolution_curve(curated_incidents(spark, source_dir), run_as_of(spark))


def sla_breach_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of an SLA breach for each incident of the last quarter, from what earlier ones did."""
    return outlook.sla_breach_forecast(curated_incidents(spark, source_dir), FORECAST_FROM)


def sla_breach_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open, unresolved incidents past their SLA deadline, most overdue first."""
    return insights.sla_breach_alerts(curated_incidents(spark, source_dir), run_as_of(spark))


# Jobs that write -------------------------------------------------------------

def job_paths(spark: SparkSession, job: str, source_dir: str) -> etl.JobPaths:
    """The job's own folder for this source, so jobs and sources never share tables."""
    key = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return etl.JobPaths(f"{work_root(spark)}/{job}/{key}")


def _curate_one(spark: SparkSession, source_dir: str, source: str, job: str) -> DataFrame:
    """Stage one export in the plan, curate it, replace the stored table, read it back."""
    as_of = run_as_of(spark)
    paths = job_paths(spark, job, source_dir)
    staged = raw.read_source(spark, source_dir, source).withColumn(
        "ingested_at", timestamp_ntz(as_of))
    curated = SOURCE_BY_NAME[source].curated
    paths.store(spark).commit({curated: etl.CURATORS[source](staged, as_of, as_of)})
    return paths.store(spark).read(curated)


def curate_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curate raw incidents, replace the stored curated table, and return it."""
    return _curate_one(spark, source_dir, "incidents", "curate_incidents")


def curate_compliance_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curate raw compliance checks, replace the stored curated table, and return it."""
    return _curate_one(spark, source_dir, "compliance_checks", "curate_compliance_checks")


def curate_run_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curate the raw pipeline run log, replace the stored curated table, and return it."""
    return _curate_one(spark, source_dir, "pipeline_runs", "curate_run_log")


def ingest_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load each raw export into its staging table stamped with one load time."""
    return etl.ingest_all(spark, source_dir, job_paths(spark, "ingest", source_dir),
                          run_as_of(spark))


def curate_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the three raw exports, curate them, and report the rows written per table."""
    as_of = run_as_of(spark)
    paths = job_paths(spark, "curate_all", source_dir)
    etl.ingest_all(spark, source_dir, paths, as_of)
    return etl.curate_all(spark, paths, as_of, as_of)


def etl_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest, curate and validate; one row of rows_processed, quality_score, duration_seconds."""
    return etl.etl_run(spark, source_dir, job_paths(spark, "etl", source_dir), run_as_of(spark))


def _curated_frames(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The three curated tables as plans over the raw exports."""
    return {"incidents": curated_incidents(spark, source_dir),
            "compliance_checks": curated_compliance_checks(spark, source_dir),
            "pipeline_runs": curated_pipeline_runs(spark, source_dir)}


def report_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the report bundle from curated tables; one row per dataset written."""
    paths = job_paths(spark, "report", source_dir)
    return report_plan.report_run(spark, _curated_frames(spark, source_dir),
                                  f"{paths.root}/reports")


def dashboard_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the datasets of all dashboard pages; one row per page, visual and mark."""
    return dashboard.dashboard_run(job_paths(spark, "dashboard", source_dir).store(spark),
                                   _curated_frames(spark, source_dir))


def full_refresh_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """ETL, then the report on its freshly curated tables; no report if the ETL fails."""
    return report_plan.full_refresh_run(spark, source_dir,
                                        job_paths(spark, "full_refresh", source_dir),
                                        run_as_of(spark))


def table_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write each curated table laid out by month; rows per (table, month) as stored."""
    return publish.table_layout(spark, _curated_frames(spark, source_dir),
                                job_paths(spark, "layout", source_dir).root)


def publish_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the curated tables as SQL views; rows and columns per view."""
    return publish.publish_views(spark, _curated_frames(spark, source_dir))


def refresh_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly incident measures kept current from raw incident files read as a stream."""
    return refresh.refresh_measures(spark, source_dir,
                                    job_paths(spark, "refresh_measures", source_dir).root,
                                    run_as_of(spark))


def refresh_control_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly compliance and data-job measures kept current from raw files read as two streams."""
    return controls.refresh_control_measures(
        spark, source_dir, job_paths(spark, "refresh_control_measures", source_dir).root,
        run_as_of(spark))


def clean_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load tidied rows into clean tables, set rejected ones aside, and account for every row."""
    return clean.clean_load(job_paths(spark, "clean_load", source_dir).store(spark), {
        name: raw.read_source(spark, source_dir, name) for name in SOURCE_BY_NAME})


def incremental_etl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all raw files into new curated tables; rows and dates of each table.

    Every call starts its own store.  A daily job keeps one and calls
    :func:`incremental.load_new_files` on it.
    """
    root = job_paths(spark, "incremental_etl", source_dir).root
    store = tables.TableStore(spark, f"{root}/{uuid.uuid4().hex}")
    incremental.load_new_files(store, source_dir, run_as_of(spark))
    return incremental.table_spans(store)


def star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the BI model with shared department and month tables; facts linked to each member."""
    return star.star_schema(job_paths(spark, "star_schema", source_dir).store(spark),
                            _curated_frames(spark, source_dir))


def profile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps, distinct values, range and most frequent value of every raw column."""
    return profile.profile_tables({
        name: raw.read_source(spark, source_dir, name) for name in SOURCE_BY_NAME})


# The nightly export log --------------------------------------------------------

def incident_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw log of every incident version that was exported."""
    return raw.read_incident_exports(spark, source_dir)


def merge_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the exports not seen by an earlier run into the stored table of current incidents."""
    return merge.merge_exports(job_paths(spark, "merge_exports", source_dir).store(spark),
                               incident_exports(spark, source_dir))


def reconcile_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the rows of the incident file compare with the export log: latest, outdated or missing."""
    return reconcile.reconcile_exports(job_paths(spark, "reconcile_exports", source_dir).store(spark),
                                       raw.read_source(spark, source_dir, "incidents"),
                                       incident_exports(spark, source_dir))


def stale_reexports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents exported again with another status, severity or cost: first and last version."""
    return exports.stale_reexports(incident_exports(spark, source_dir))


def status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often incidents change from one status to another, and how long they stayed before."""
    return history.status_transitions(incident_exports(spark, source_dir))


def month_end_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open incidents per department as they stood at each month end, and their mean age."""
    return history.month_end_backlog(incident_exports(spark, source_dir))


def restated_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's incidents, high risks and cost at its own close, against the latest exports."""
    return history.restated_months(incident_exports(spark, source_dir))


# Workload, consistency and quarterly views ----------------------------------

def owner_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per owner: incidents, open ones, open and breached ones, breach rate and days to resolve."""
    return workload.owner_workload(curated_incidents(spark, source_dir))


def auditor_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per auditor: pass rate against the overall pass rate, largest deviation first."""
    return workload.auditor_consistency(curated_compliance_checks(spark, source_dir))


def run_duration_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pipeline and month: runs, failures, mean and approximate median and p95 duration."""
    return workload.run_duration_profile(curated_pipeline_runs(spark, source_dir))


def sla_due_soon(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open incidents not yet breached whose SLA deadline is within three days, soonest first."""
    return insights.sla_due_soon(curated_incidents(spark, source_dir), run_as_of(spark))


def run_failure_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed runs per pipeline and error cause, with their share, days and records handled."""
    return workload.run_failure_causes(curated_pipeline_runs(spark, source_dir))


def repeat_finding_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per policy area, the share of checks with a repeat finding, highest first."""
    return workload.repeat_finding_rate(curated_compliance_checks(spark, source_dir))


def quarterly_department_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per department and quarter: incidents, breach rate, risk index, checks and pass rate."""
    return model.quarterly_department_scorecard(curated_incidents(spark, source_dir),
                                                curated_compliance_checks(spark, source_dir))
