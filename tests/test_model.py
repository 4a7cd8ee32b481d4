from builders import AS_OF, check, incident
from riskframe.functions.expressions import band_high_good, band_low_good
from riskframe.operators import model
from riskframe.operators.curate import curate_compliance_checks, curate_incidents


def test_bands_at_their_edges(spark):
    df = spark.createDataFrame([(9.99,), (10.0,), (20.0,), (20.01,), (None,)], "x double")
    assert [r[0] for r in df.select(band_low_good(df.x)).collect()] == [
        "Green", "Yellow", "Yellow", "Red", None]
    df = spark.createDataFrame([(59.9,), (60.0,), (80.0,), (80.1,), (None,)], "x double")
    assert [r[0] for r in df.select(band_high_good(df.x)).collect()] == [
        "Red", "Yellow", "Yellow", "Green", None]


def test_relationship_keeps_one_row_per_department(raw_incidents, raw_checks):
    inc = curate_incidents(raw_incidents(
        [incident("a", department="Risk"), incident("b", department="Risk"),
         incident("c", department=None)]), AS_OF)
    chk = curate_compliance_checks(raw_checks(
        [check("x", department="Risk"), check("y", department="HR"),
         check("z", department=None, result="Fail")]), AS_OF)
    rows = {r["department"]: r for r in model.relate_by_department(inc, chk).collect()}
    assert set(rows) == {"Risk", "HR", None}
    assert (rows["Risk"]["total_incidents"], rows["Risk"]["total_checks"]) == (2, 1)
    assert rows["HR"]["total_incidents"] is None
    assert (rows[None]["total_incidents"], rows[None]["policy_violation_rate"]) == (1, 100.0)


def test_cross_filter_never_multiplies_rows(raw_incidents, raw_checks):
    inc = curate_incidents(raw_incidents(
        [incident(str(i), severity="Critical", department="Risk") for i in range(5)]
        + [incident("n", severity="Critical", department=None)]), AS_OF)
    chk = curate_compliance_checks(raw_checks(
        [check("x", department="Risk"), check("x", department="Risk"),
         check("y", department="risk"), check("z", department=None)]), AS_OF)
    out = model.checks_of_departments_with(inc, chk).collect()
    assert sorted(r["check_id"] for r in out) == ["x", "x"]


def test_incident_tracker_delivers_its_three_datasets(raw_incidents):
    inc = curate_incidents(raw_incidents(
        [incident("1", status="Open"), incident("2", status="Closed", resolved="2024-03-09"),
         incident("3", status="Open", department="HR")]), AS_OF)
    page = model.incident_tracker_rows(model.page_incident_tracker(inc, departments=["Risk"]))
    levels = [r["level"] for r in page.collect()]
    assert sorted(levels) == ["cost_points", "incidents", "incidents", "type_distribution"]


def test_pages_keep_their_total_row_when_nothing_passes(raw_incidents, raw_checks):
    inc = curate_incidents(raw_incidents([incident(department="HR")]), AS_OF)
    page = model.page_risk_overview(inc).collect()
    assert [(r["level"], r["total_incidents"], r["sla_breach_rate"], r["mttr_days"])
            for r in page] == [("total", 0, 0.0, None)]
    chk = curate_compliance_checks(raw_checks([check(area="KYC", date="2024-01-01")]), AS_OF)
    page = model.page_compliance(chk).collect()
    assert [(r["level"], r["total_checks"], r["pass_rate"]) for r in page] == [("all", 0, 0.0)]


def test_heatmap_has_every_area_and_null_cells(raw_checks):
    chk = curate_compliance_checks(raw_checks(
        [check("a", department="Risk", area="AML", score=70.0),
         check("b", department="Risk", area="Unknown", score=10.0),
         check("c", department="HR", area="KYC", score=90.0, result="Fail")]), AS_OF)
    cells = {(r["department"], r["policy_area"]): r["avg_score"]
             for r in model.compliance_heatmap(chk).collect()}
    assert len(cells) == 14
    assert cells[("Risk", "AML")] == 70.0 and cells[("Risk", "KYC")] is None
    viol = {(r["department"], r["policy_area"]): (r["checks"], r["violation_rate"])
            for r in model.violation_heatmap(chk).collect()}
    assert viol[("HR", "KYC")] == (1, 100.0) and viol[("HR", "AML")] == (0, None)


def test_slicers_match_exactly(raw_incidents):
    inc = curate_incidents(raw_incidents(
        [incident("in", created="2024-04-01", department="Finance", region="East"),
         incident("edge", created="2024-06-30", department="Risk", region="North"),
         incident("late", created="2024-07-01", department="Risk", region="North"),
         incident("case", created="2024-05-01", department="finance", region="East"),
         incident("null", created=None, department="Risk", region="North")]), AS_OF)
    assert sorted(r["incident_id"] for r in model.sliced_incidents(inc).collect()) == [
        "edge", "in"]


def test_cross_filter_on_two_keys(raw_incidents, raw_checks):
    inc = curate_incidents(raw_incidents(
        [incident("1", severity="Critical", department="Risk", created="2024-01-05"),
         incident("2", severity="Critical", department="HR", created="2024-02-05")]), AS_OF)
    chk = curate_compliance_checks(raw_checks(
        [check("a", department="Risk", date="2024-01-20"),
         check("b", department="Risk", date="2024-02-20"),
         check("c", department="HR", date="2024-02-01"),
         check("d", department=None, date="2024-02-01")]), AS_OF)
    out = model.cross_filter(chk, inc, ["department", "month"]).collect()
    assert sorted(r["check_id"] for r in out) == ["a", "c"]


def test_measures_under_filters(raw_incidents):
    from riskframe.functions import measures as M
    inc = curate_incidents(raw_incidents(
        [incident("1", department="Risk", escalated=True), incident("2", department="Risk"),
         incident("3", department="HR", escalated=True)]), AS_OF)
    row = M.evaluate(inc, ["total_incidents", "escalation_rate"],
                     filters={"department": ["Risk"]}).first()
    assert (row["total_incidents"], row["escalation_rate"]) == (2, 50.0)
    empty = M.evaluate(inc, ["escalation_rate"], filters={"department": ["Legal"]}).first()
    assert empty["escalation_rate"] == 0.0


def test_quarterly_scorecard_keeps_one_row_per_pair(raw_incidents, raw_checks):
    inc = curate_incidents(raw_incidents(
        [incident("1", department="Risk", created="2024-03-31"),
         incident("2", department="Risk", created="2024-04-01", escalated=True)]), AS_OF)
    chk = curate_compliance_checks(raw_checks(
        [check("a", department="Risk", date="2024-02-10"),
         check("b", department="HR", date="2024-12-31", result="Fail"),
         check("c", department="HR", date=None)]), AS_OF)
    rows = {(r["department"], r["quarter"]): r
            for r in model.quarterly_department_scorecard(inc, chk).collect()}
    assert set(rows) == {("Risk", "2024Q1"), ("Risk", "2024Q2"), ("HR", "2024Q4"), ("HR", None)}
    assert (rows[("Risk", "2024Q1")]["total_incidents"], rows[("Risk", "2024Q1")]["total_checks"]) \
        == (1, 1)
    assert rows[("Risk", "2024Q2")]["total_checks"] is None
    assert rows[("HR", "2024Q4")]["pass_rate_pct"] == 0.0
