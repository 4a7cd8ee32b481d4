from builders import AS_OF, THREE, check, incident
from riskframe.operators import quality
from riskframe.operators.curate import curate_compliance_checks, curate_incidents


def _ledger(df):
    return [(r["check"], r["status"], r["violations"], r["detail"]) for r in df.collect()]


def test_three_rows_pass_all_eight(raw_incidents):
    ledger = _ledger(quality.validate_incidents(curate_incidents(raw_incidents(THREE), AS_OF)))
    assert len(ledger) == 8
    assert all(s == "PASS" for _, s, _, _ in ledger)
    assert ledger[7] == ("Duplicate incident IDs", "PASS", 0, "0 duplicates found")


def test_every_incident_rule_seen_failing(raw_incidents):
    rows = [incident(None), incident("a", created=None), incident("b", department=None),
            incident("c", severity="high"), incident("d", status="Pending"),
            incident("e", status="Closed", resolved=None), incident("f", cost=-1.0),
            incident("g"), incident("g")]
    ledger = _ledger(quality.validate_incidents(curate_incidents(raw_incidents(rows), AS_OF)))
    assert [s for _, s, _, _ in ledger] == ["FAIL"] * 8
    assert ledger[3][2] == 1
    assert ledger[5][2] == 2
    assert ledger[7] == ("Duplicate incident IDs", "FAIL", 1, "1 duplicates found")


def test_open_with_a_date_passes_and_empty_table_passes(raw_incidents):
    open_with_date = [incident("a", status="Open", resolved="2024-01-20")]
    ledger = _ledger(quality.validate_incidents(
        curate_incidents(raw_incidents(open_with_date), AS_OF)))
    assert ledger[5][1] == "PASS"
    empty = _ledger(quality.validate_incidents(curate_incidents(raw_incidents([]), AS_OF)))
    assert [s for _, s, _, _ in empty] == ["PASS"] * 8


def test_duplicates_count_nulls_as_equal(raw_checks):
    rows = [check("a"), check("a"), check(None), check(None)]
    ledger = _ledger(quality.validate_compliance(curate_compliance_checks(raw_checks(rows), AS_OF)))
    assert ledger[3] == ("No duplicate check_ids", "FAIL", 2, "")
    assert ledger[0][2] == 2


def test_cost_and_score_edges(raw_incidents, raw_checks):
    costs = [incident(f"c{i}", cost=c) for i, c in enumerate([0.0, -1.0, None, float("nan")])]
    ledger = _ledger(quality.validate_incidents(curate_incidents(raw_incidents(costs), AS_OF)))
    assert ledger[6][2] == 3
    scores = curate_compliance_checks(raw_checks(
        [check(f"s{i}", score=s) for i, s in enumerate([0.0, 100.0, 100.1, None])]), AS_OF)
    assert _ledger(quality.validate_compliance(scores))[1][2] == 2
    audit = {(r["rule"], r["column_name"]): r["violations"]
             for r in quality.constraint_audit(
                 {"compliance_checks": scores},
                 [d for d in quality.DECLARED_RULES if d.table == "compliance_checks"]).collect()}
    assert audit[("check", "score")] == 1


def test_scores_pool_checks_and_round_half_even(spark):
    def ledger(passed, failed):
        return spark.createDataFrame([("PASS",)] * passed + [("FAIL",)] * failed, "status string")
    overall = quality.quality_overall([ledger(7, 1), ledger(4, 0)]).first()
    assert tuple(overall) == (12, 11, 1, 91.7)
    summary = quality.quality_summary({"x": ledger(1, 15)}).first()
    assert summary["data_quality_score"] == 6.2
    assert quality.quality_overall([ledger(8, 2)]).first()["overall_score"] == 80.0
    empty = spark.createDataFrame([], "status string")
    assert quality.quality_overall([empty]).first()["overall_score"] == 0.0


def test_anomaly_flags_name_rules_in_order(raw_incidents, raw_checks):
    rows = [incident("dup", severity=None, cost=None), incident("dup"), incident("ok"),
            incident(None, department=None, status="Closed")]
    flags = quality.incident_anomaly_flags(curate_incidents(raw_incidents(rows), AS_OF)).collect()
    got = sorted((r["record_id"] or "", tuple(r["failed_rules"])) for r in flags)
    assert got == [
        ("", ("not_null:incident_id", "not_null:department", "open_without_date:status")),
        ("dup", ("accepted:severity", "non_negative:estimated_cost_usd", "unique:incident_id")),
        ("dup", ("unique:incident_id",)),
        ("ok", ()),
    ]
    checks = curate_compliance_checks(raw_checks([check("a"), check("b", result="Passed")]),
                                      AS_OF)
    score = quality.record_quality_score({
        "incidents": quality.incident_anomaly_flags(curate_incidents(raw_incidents(rows), AS_OF)),
        "compliance_checks": quality.check_anomaly_flags(checks)}).collect()
    assert sorted(map(tuple, score)) == [("compliance_checks", 2, 1, 50.0),
                                         ("incidents", 4, 1, 25.0)]
