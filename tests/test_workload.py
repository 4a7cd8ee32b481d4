from builders import AS_OF, incident, run
from riskframe.operators import workload
from riskframe.operators.curate import curate_incidents, curate_pipeline_runs


def test_owner_queue_counts(raw_incidents):
    rows = [incident("a", owner="emp-1", deadline="2024-01-16"),
            incident("b", owner="emp-1", status="Closed", resolved="2024-01-17"),
            incident("c", owner=None)]
    out = {r["assigned_to"]: tuple(r)[1:]
           for r in workload.owner_workload(curate_incidents(raw_incidents(rows), AS_OF)).collect()}
    assert out["emp-1"] == (2, 1, 1, 50.0, 2.0)
    assert out[None] == (1, 1, 1, 100.0, None)


def test_quantiles_within_rank_error(spark, raw_runs, data_dir):
    durations = [float(i) for i in range(1, 1001)]
    runs = curate_pipeline_runs(raw_runs(
        [run(str(i), duration=d) for i, d in enumerate(durations)]
        + [run("f", status="Failed", duration=None)]), AS_OF)
    row = workload.run_duration_profile(runs).first()
    assert (row["runs"], row["failed_runs"]) == (1001, 1)
    assert abs(row["p50_seconds"] - 500) <= 1 and abs(row["p95_seconds"] - 950) <= 1

    from riskframe import catalog
    src = f"{data_dir}/sf0.01"
    got = {(r["pipeline_name"], r["month"]): r
           for r in catalog.run_duration_profile(spark, src).collect()}
    values = {}
    for r in catalog.curated_pipeline_runs(spark, src).select(
            "pipeline_name", "month", "duration_seconds").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    assert set(got) == set(values)
    for key, vals in values.items():
        known = sorted(v for v in vals if v is not None)
        if not known:
            assert got[key]["p50_seconds"] is None
            continue
        tol = 1 / len(known) + 1 / workload.QUANTILE_ACCURACY
        for q, name in ((0.5, "p50_seconds"), (0.95, "p95_seconds")):
            estimate = got[key][name]
            below = sum(v < estimate for v in known) / len(known)
            at_or_below = sum(v <= estimate for v in known) / len(known)
            assert below <= q + tol and at_or_below >= q - tol, (key, name)
