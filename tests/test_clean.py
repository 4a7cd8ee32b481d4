"""The clean load against a plain version of its rules; hand-made rows are made up."""

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest

from builders import check, incident, run
from riskframe import catalog
from riskframe.plans.clean import clean_load, distinct_rows
from riskframe.sources.schemas import DECLARED_RULES
from riskframe.sources.tables import TableStore

LISTED = {"severity": "Low Medium High Critical".split(),
          "department": "Risk Legal Operations Finance Compliance Technology HR".split(),
          "policy_area": ["Data Privacy", "Financial Controls", "Vendor Management", "Access Control",
                          "Reporting Standards", "AML", "KYC"], "result": ["Pass", "Fail"]}
STATUS = {"incidents": ["Open", "In Progress", "Escalated", "Resolved", "Closed"],
          "pipeline_runs": ["Success", "Failed"]}
KEYS = {"incidents": "incident_id", "compliance_checks": "check_id", "pipeline_runs": "run_id"}
NEEDED = {"incidents": "created_date sla_deadline incident_type severity status department".split(),
          "compliance_checks": "check_date department policy_area result".split(),
          "pipeline_runs": "run_date pipeline_name status".split()}


def is_date(text):
    try:
        return len(text) == 10 and bool(dt.date.fromisoformat(text))
    except ValueError:
        return False


def plain_balance(name, rows):
    listed = LISTED | {"status": STATUS.get(name, [])}
    tidied, found = 0, Counter()
    for row in rows:
        new = {c: v.strip() if isinstance(v, str) else v for c, v in row.items()}
        for column, values in listed.items():
            if new.get(column):
                new[column] = {v.lower(): v for v in values}.get(new[column].lower(), new[column])
        tidied += new != row and any(isinstance(v, str) and v != row[c] for c, v in new.items())
        new = {c: None if v != v else v for c, v in new.items()}
        if new.get("resolved_date") and not is_date(new["resolved_date"]) or new.get("resolved_date") == "":
            new["resolved_date"] = None
        found[tuple(new.items())] += 1
    sound = []
    for row in map(dict, found):
        accepted = [c for c in ("severity", "status", "result") if c in row]
        good = (row[KEYS[name]] is not None and all(row[c] is not None for c in NEEDED[name])
                and all(row[c] in listed[c] for c in accepted)
                and (row.get("score") is None or 0 <= row["score"] <= 100)
                and all(is_date(row[c]) for c in NEEDED[name] if c.endswith(("date", "deadline"))))
        sound += [row[KEYS[name]]] if good else []
    loaded = sum(n == 1 for n in Counter(sound).values())
    return (name, len(rows), tidied, len(rows) - len(found), len(found) - loaded, loaded)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_every_row_is_accounted_for(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    balance = sorted(map(tuple, catalog.clean_load(spark, source).collect()))
    assert balance == [plain_balance(n, pq.read_table(f"{source}/{n}.parquet").to_pylist())
                       for n in ("compliance_checks", "incidents", "pipeline_runs")]
    assert all(read == copies + aside + loaded for _, read, _, copies, aside, loaded in balance)


def test_each_rule_sets_its_rows_aside(spark, raw_incidents, raw_checks, raw_runs, tmp_path):
    incidents = [
        incident("ok", severity=" HIGH ", resolved="TBD", cost=float("nan")), incident("ok", resolved=" n/a"),
        incident("ok2"), incident("ok2"), incident(" ok3", resolved="2024-02-30"), incident(None),
        incident("a", created=None), incident("b", created="2024-13-01"), incident("c", deadline="soon"),
        incident("d", severity="Urgent"), incident("e", status=None), incident("f", department=None),
        incident("twice", cost=1.0), incident("twice", cost=2.0), incident("g", severity=None), incident("g")]
    checks = [check("1", score=100.5), check("2", result="N/A"), check("3", score=None), check("4", area="aml")]
    runs = [run("1", status="Running"), run("2", name=None), run("3", status=" failed")]
    store = TableStore(spark, str(tmp_path))
    balance = clean_load(store, {"incidents": raw_incidents(incidents), "compliance_checks": raw_checks(checks),
                                 "pipeline_runs": raw_runs(runs)})
    assert [tuple(r) for r in balance.collect()] == [
        ("incidents", 16, 3, 1, 12, 3), ("compliance_checks", 4, 1, 0, 2, 2), ("pipeline_runs", 3, 1, 0, 2, 1)]
    aside = [(r.incident_id, *r.broken_rules) for r in store.read("quarantine/incidents").collect()]
    assert sorted(aside, key=repr) == sorted([
        (None, "null_key:incident_id"), ("a", "not_null:created_date"), ("b", "date:created_date"),
        ("c", "date:sla_deadline"), ("d", "accepted:severity"), ("e", "not_null:status"),
        ("f", "not_null:department"), ("g", "not_null:severity"), *[("ok", "repeated_key:incident_id")] * 2,
        *[("twice", "repeated_key:incident_id")] * 2], key=repr)
    clean = {r.incident_id: r for r in store.read("clean/incidents").collect()}
    assert set(clean) == {"ok2", "ok3", "g"} and clean["ok3"].resolved_date is None
    assert clean["g"].created_date == dt.date(2024, 1, 15)
    assert {r.policy_area for r in store.read("clean/compliance_checks").collect()} == {"AML"}
    assert {(*r.broken_rules,) for r in store.read("quarantine/compliance_checks").collect()} == {
        ("range:score",), ("accepted:result",)}
    assert [r.status for r in store.read("clean/pipeline_runs").collect()] == ["Failed"]


def test_rows_are_dealt_out_before_they_are_compared(spark, raw_runs):
    runs = [run(str(i)) for i in range(1000)] + [run("7 "), run(None), run(None)] + [run("often")] * 500
    spec = next(s for s in DECLARED_RULES if s.table == "pipeline_runs")
    found = distinct_rows(raw_runs(runs), spec)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2 and "HashAggregate" not in plan.split("REPARTITION_BY_NUM")[1]
    assert Counter((r["_rows"], r["_tidied"]) for r in found.collect()) == {
        (1, 0): 999, (2, 1): 1, (2, 0): 1, (500, 0): 1}
