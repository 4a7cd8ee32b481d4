import datetime as dt

from builders import AS_OF, check, incident
from riskframe.operators import insights, kpis
from riskframe.operators.curate import curate_compliance_checks, curate_incidents


def test_recurrence_window_edges(raw_incidents):
    rows = [incident("base", created="2024-01-01"), incident("same-day", created="2024-01-01"),
            incident("d30", created="2024-01-31"),
            incident("other-type", created="2024-01-15", itype="Fraud Alert"),
            incident("null-dept", created="2024-01-20", department=None),
            incident("d31", created="2024-03-02"), incident("d61", created="2024-04-01")]
    out = {r["incident_id"]: r["is_recurrence"]
           for r in insights.recurrence_within_days(curate_incidents(raw_incidents(rows),
                                                                     AS_OF)).collect()}
    assert out == {"base": 0, "same-day": 0, "d30": 1, "other-type": 0, "null-dept": 0,
                   "d31": 0, "d61": 1}


def test_recurrence_matches_brute_force(spark, data_dir):
    from riskframe import catalog
    src = f"{data_dir}/odd"
    got = {(r["incident_id"], r["created_date"], r["department"], r["incident_type"],
            r["is_recurrence"]) for r in catalog.recurrence_within_days(spark, src).collect()}
    rows = catalog.curated_incidents(spark, src).select(
        "incident_id", "created_date", "department", "incident_type").collect()
    by_key = {}
    for r in rows:
        if r["department"] is not None and r["incident_type"] is not None and r["created_date"]:
            by_key.setdefault((r["department"], r["incident_type"]), []).append(r["created_date"])
    expected = set()
    for r in rows:
        days = by_key.get((r["department"], r["incident_type"]), []) if r["created_date"] else []
        hit = any(1 <= (r["created_date"] - d).days <= 30 for d in days)
        expected.add((r["incident_id"], r["created_date"], r["department"], r["incident_type"],
                      int(hit)))
    assert got == expected


def test_unit_weights_give_the_plain_mean(spark, raw_checks):
    chk = curate_compliance_checks(raw_checks(
        [check(str(i), department=d, area=a, score=s) for i, (d, a, s) in enumerate(
            [("Risk", "AML", 70.0), ("Risk", "KYC", 90.0), ("HR", "AML", 50.0),
             ("HR", "Other", None)])]), AS_OF)
    ones = spark.createDataFrame([("AML", 1.0), ("KYC", 1.0)], "policy_area string, weight double")
    weighted = {r["department"]: r["weighted_score"]
                for r in insights.weighted_compliance_score(chk, ones).collect()}
    plain = {r["department"]: r["avg_score"]
             for r in kpis.compliance_by_department(chk).collect()}
    assert weighted == plain
    heavy = spark.createDataFrame([("KYC", 3.0)], "policy_area string, weight double")
    risk = [r for r in insights.weighted_compliance_score(chk, heavy).collect()
            if r["department"] == "Risk"][0]
    assert (risk["scored_checks"], risk["weighted_score"]) == (2, 85.0)


def test_alerts_count_started_days(raw_incidents):
    rows = [incident("a", deadline="2024-03-30"), incident("b", deadline="2024-03-31"),
            incident("done", deadline="2024-03-01", resolved="2024-03-20", status="Resolved"),
            incident("closed", deadline="2024-03-01", status="Closed")]
    inc = curate_incidents(raw_incidents(rows), AS_OF)
    assert [(r["incident_id"], r["days_overdue"])
            for r in insights.sla_breach_alerts(inc, AS_OF).collect()] == [("a", 2), ("b", 1)]
    later = curate_incidents(raw_incidents(rows), dt.datetime(2024, 4, 1, 6))
    assert [r["days_overdue"] for r in insights.sla_breach_alerts(
        later, dt.datetime(2024, 4, 1, 6)).collect()] == [3, 2]


def test_risk_trend_skips_null_month(raw_incidents):
    rows = [incident("a", created="2024-01-05", severity="Low"),
            incident("b", created="2024-02-05", severity="Critical", escalated=True),
            incident("c", created=None)]
    out = insights.monthly_risk_trend(curate_incidents(raw_incidents(rows), AS_OF)).collect()
    assert [r["month"] for r in out] == ["2024-01", "2024-02"]
    assert out[0]["mom_change"] is None
    assert out[1]["mom_change"] == round(out[1]["risk_index"] - out[0]["risk_index"], 2)


def test_due_soon_window_edges(raw_incidents):
    snapshot = dt.datetime(2025, 1, 1)
    rows = [incident("today", created="2024-12-20", deadline="2025-01-01"),
            incident("in3", created="2024-12-20", deadline="2025-01-04"),
            incident("in4", created="2024-12-20", deadline="2025-01-05"),
            incident("late", created="2024-12-20", deadline="2024-12-31"),
            incident("done", created="2024-12-20", deadline="2025-01-02", status="Resolved",
                     resolved="2024-12-30")]
    inc = curate_incidents(raw_incidents(rows), snapshot)
    assert [(r["incident_id"], r["days_left"])
            for r in insights.sla_due_soon(inc, snapshot).collect()] == [("today", 0), ("in3", 3)]
