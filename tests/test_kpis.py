from builders import AS_OF, THREE, incident
from riskframe.operators import kpis, measure_views
from riskframe.operators.curate import curate_incidents


def _curated(raw_incidents, rows):
    return curate_incidents(raw_incidents(rows), AS_OF)


def test_three_row_kpis(raw_incidents):
    inc = _curated(raw_incidents, THREE)
    assert kpis.sla_breach_rate(inc).first()[0] == 66.67
    assert kpis.escalation_rate(inc).first()[0] == 33.33
    assert kpis.repeat_incident_rate(inc).first()[0] == 33.33
    assert tuple(kpis.time_to_resolve(inc).first()) == (10.0, 5, 15)
    assert sorted(map(tuple, kpis.high_risk_volume(inc).collect())) == [
        ("Critical", 1, 33.33), ("High", 1, 33.33)]
    assert tuple(kpis.open_closed_ratio(inc).first()) == (1, 2, 0.5)
    assert tuple(kpis.resolution_cost(inc).first()) == (3750.0, 7500.0, 2)
    risk = [(r["department"], r["department_risk_index"])
            for r in kpis.department_risk_index(inc).collect()]
    assert risk == [("Legal", 61.6), ("Operations", 30.8), ("Risk", 1.2)]
    trend = kpis.monthly_trend(inc).collect()
    assert [r["mom_change"] for r in trend] == [None, 0, 0]
    assert kpis.distinct_departments(inc).first()[0] == 3


def test_empty_input_gives_null_rates(raw_incidents):
    inc = _curated(raw_incidents, [])
    assert kpis.sla_breach_rate(inc).first()[0] is None
    assert tuple(kpis.escalation_rate(inc).first()) == (None, None, 0)
    assert kpis.high_risk_volume(inc).count() == 0
    assert kpis.monthly_incidents(inc).count() == 0


def test_every_incident_open_gives_null_ratio(raw_incidents):
    inc = _curated(raw_incidents, [incident("a"), incident("b", status="Escalated")])
    assert tuple(kpis.open_closed_ratio(inc).first()) == (2, 0, None)


def test_month_gap_observed_versus_calendar(raw_incidents):
    rows = ([incident(f"j{i}", created="2024-01-10") for i in range(2)]
            + [incident(f"m{i}", created="2024-03-10") for i in range(3)])
    inc = _curated(raw_incidents, rows)
    trend = {r["month"]: r["mom_change_pct"] for r in kpis.monthly_trend(inc).collect()}
    assert trend == {"2024-01": None, "2024-03": 50.0}
    mom = measure_views.mom_change(inc).first()
    assert (mom["latest_month"], mom["current_count"], mom["previous_count"],
            mom["mom_change_pct"]) == ("2024-03", 3, 0, 0.0)


def test_calendar_month_before_january(raw_incidents):
    rows = [incident("d", created="2023-12-20"), incident("j1", created="2024-01-02"),
            incident("j2", created="2024-01-03")]
    mom = measure_views.mom_change(_curated(raw_incidents, rows)).first()
    assert (mom["previous_count"], mom["mom_change_pct"]) == (1, 100.0)


def test_rounding_is_half_away_from_zero(raw_incidents):
    rows = [incident(f"i{i}", escalated=(i == 0)) for i in range(16)]
    assert kpis.escalation_rate(_curated(raw_incidents, rows)).first()[0] == 6.25
    from riskframe.operators import reports
    inc = _curated(raw_incidents, [incident(f"i{i}", resolved="2024-01-20",
                                            status="Resolved") for i in range(16)]
                   + [incident("late", created="2024-01-01", deadline="2024-01-02",
                               resolved="2024-01-30", status="Resolved")])
    assert reports.breach_rate_by_department(inc).first()["breach_rate"] == 5.9


def test_group_counts_add_up(raw_incidents, data_dir, spark):
    from riskframe import catalog
    src = f"{data_dir}/sf0.001"
    total = catalog.kpi_escalation_rate(spark, src).first()["total_incidents"]
    by_month = sum(r["incident_count"] for r in catalog.kpi_monthly_incidents(spark, src).collect())
    by_dept = sum(r["total_incidents"]
                  for r in catalog.kpi_department_risk_index(spark, src).collect())
    oc = catalog.kpi_open_closed_ratio(spark, src).first()
    assert total == by_month == by_dept == oc["open_cases"] + oc["closed_cases"]


def test_measure_at_department_grain_rounds_to_the_kpi(spark, data_dir):
    from riskframe import catalog
    from riskframe.functions import measures as M
    from riskframe.functions.expressions import rnd
    src = f"{data_dir}/odd"
    inc = catalog.curated_incidents(spark, src)
    grain = M.evaluate(inc, {"risk_index": M.risk_index}, ["department"])
    measured = {r["department"]: r["risk_index"] for r in grain.select(
        "department", rnd(grain["risk_index"], 2).alias("risk_index")).collect()}
    kpi = {r["department"]: r["department_risk_index"]
           for r in kpis.department_risk_index(inc).collect()}
    assert measured == kpi


def test_repartitioning_changes_nothing(spark, data_dir):
    from riskframe import catalog
    from riskframe.operators import quality, reports
    src = f"{data_dir}/odd"
    inc = catalog.curated_incidents(spark, src)
    chk = catalog.curated_compliance_checks(spark, src)
    runs = catalog.curated_pipeline_runs(spark, src)
    shuffled = (inc.repartition(13), chk.repartition(5, "auditor"), runs.repartition(3))

    def results(i, c, r):
        return [sorted(map(tuple, df.collect()), key=repr) for df in (
            reports.scorecard(i, c, r), kpis.department_risk_index(i),
            kpis.incident_type_breakdown(i), quality.validate_incidents(i),
            quality.validate_compliance(c), kpis.resolution_cost(i))]

    assert results(inc, chk, runs) == results(*shuffled)


def test_null_status_is_closed_but_not_resolved(raw_incidents):
    rows = [incident("open"), incident("nul", status=None, cost=100.0),
            incident("res", status="Resolved", resolved="2024-01-20", cost=300.0)]
    inc = _curated(raw_incidents, rows)
    assert tuple(kpis.open_closed_ratio(inc).first()) == (1, 2, 0.5)
    assert tuple(kpis.resolution_cost(inc).first()) == (300.0, 300.0, 1)


def test_one_in_sixteen_rounds_two_ways(spark):
    from pyspark.sql import functions as F
    from riskframe.functions.expressions import pct
    from riskframe.operators.quality import quality_score
    row = spark.range(1).select(pct(F.lit(1), F.lit(16), 1).alias("kpi"),
                                quality_score(F.lit(1), F.lit(16)).alias("quality")).first()
    assert (row["kpi"], row["quality"]) == (6.3, 6.2)


def test_undated_incidents_are_no_previous_month(raw_incidents):
    rows = [incident(created=None), incident(created="2024-01-02"), incident(created="2024-01-03"),
            incident(created="2024-03-01")]
    trend = kpis.monthly_trend(curate_incidents(raw_incidents(rows), AS_OF)).collect()
    assert [tuple(r) for r in trend] == [
        (None, 1, None, None), ("2024-01", 2, None, None), ("2024-03", 1, -1, -50.0)]
