import os
import re
import shutil
import tempfile

import pytest

from builders import check, incident
from riskframe import catalog
from riskframe.operators import curate, quality, reports
from riskframe.plans import etl, publish
from riskframe.plans import report as report_plan
from riskframe.session import DEFAULT_AS_OF
from riskframe.sources import raw
from riskframe.sources.tables import TableStore
from riskframe.streaming import refresh


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _copy_sources(data_dir, names):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in names:
        shutil.copy(f"{data_dir}/sf0.001/{name}.parquet", f"{folder}/{name}.parquet")
    return folder


def test_missing_source_is_skipped_and_stale_staging_is_used(spark, data_dir, scratch):
    paths = etl.JobPaths(tempfile.mkdtemp(prefix="job-", dir=scratch))
    full = f"{data_dir}/sf0.001"
    loaded = etl.ingest_all(spark, full, paths, DEFAULT_AS_OF).collect()
    first = {r["table_name"]: r for r in loaded}
    assert [first[n]["status"] for n in ("raw_incidents", "raw_compliance",
                                         "raw_pipeline_runs")] == ["loaded"] * 3
    partial = _copy_sources(data_dir, ["incidents", "compliance_checks"])
    out = etl.etl_run(spark, partial, paths, DEFAULT_AS_OF).first()
    manifest = {r["table_name"]: tuple(r) for r in
                etl.ingest_all(spark, partial, paths, DEFAULT_AS_OF).collect()}
    assert manifest["raw_pipeline_runs"] == ("raw_pipeline_runs", "skipped", None)
    assert out["rows_processed"] == first["raw_incidents"]["row_count"] + \
        first["raw_compliance"]["row_count"]
    curated = etl.read_curated(spark, paths)
    assert curated["pipeline_runs"].count() == first["raw_pipeline_runs"]["row_count"]


def test_etl_without_any_staging_fails(spark, data_dir, scratch):
    paths = etl.JobPaths(tempfile.mkdtemp(prefix="job-", dir=scratch))
    partial = _copy_sources(data_dir, ["incidents", "compliance_checks"])
    with pytest.raises(FileNotFoundError):
        etl.etl_run(spark, partial, paths, DEFAULT_AS_OF)


def test_rerun_writes_identical_tables(spark, data_dir, scratch):
    paths = etl.JobPaths(tempfile.mkdtemp(prefix="job-", dir=scratch))
    src = f"{data_dir}/sf0.001"
    first = etl.etl_run(spark, src, paths, DEFAULT_AS_OF).first()
    before = {n: _sorted(df) for n, df in etl.read_curated(spark, paths).items()}
    second = etl.etl_run(spark, src, paths, DEFAULT_AS_OF).first()
    after = {n: _sorted(df) for n, df in etl.read_curated(spark, paths).items()}
    assert before == after
    assert (first["rows_processed"], first["quality_score"]) == (
        second["rows_processed"], second["quality_score"])
    ledger = paths.store(spark).read(etl.LEDGER)
    assert ledger.count() == 12


def test_validation_reads_only_ids_of_the_tables_just_written(
        spark, raw_incidents, raw_checks, raw_runs, tmp_path, monkeypatch):
    source, paths = str(tmp_path / "source"), etl.JobPaths(str(tmp_path / "job"))
    incidents = [incident(None), incident("a", severity="high"), incident("b", cost=float("nan")),
                 incident("b", status=None, department=None), incident(None, created=None)]
    checks = [check("a", score=None), check("a", result="pass"), check(None, score=101.0)]
    for name, df in {"incidents": raw_incidents(incidents), "compliance_checks": raw_checks(checks),
                     "pipeline_runs": raw_runs([])}.items():
        df.write.parquet(f"{source}/{name}.parquet")
    plans, run_suite = [], quality.run_suite

    def seen(*args):
        ledger = run_suite(*args)
        plans.append(ledger._jdf.queryExecution().executedPlan().toString())
        return ledger

    monkeypatch.setattr(quality, "run_suite", seen)
    etl.etl_run(spark, source, paths, DEFAULT_AS_OF)
    monkeypatch.undo()
    assert [re.findall(r"ReadSchema: struct<(.*?)>", plan) for plan in plans] == [
        ["incident_id:string"], ["check_id:string"]]
    curated = etl.read_curated(spark, paths)
    ledger = paths.store(spark).read(etl.LEDGER)
    for suite, validate in (("incidents", quality.validate_incidents),
                            ("compliance_checks", quality.validate_compliance)):
        stored = ledger.where(f"suite = '{suite}'").drop("suite")
        assert _sorted(stored) == _sorted(validate(curated[suite]))
        assert stored.where("status = 'FAIL'").count() > 3


def test_report_bundle_reads_back_and_never_overwrites(spark, data_dir, scratch):
    import datetime as dt
    paths = etl.JobPaths(tempfile.mkdtemp(prefix="job-", dir=scratch))
    src = f"{data_dir}/sf0.001"
    etl.etl_run(spark, src, paths, DEFAULT_AS_OF)
    curated = etl.read_curated(spark, paths)
    when = dt.datetime(2025, 1, 2, 3, 4)
    first = dict(map(tuple, report_plan.report_run(spark, curated, paths.root + "/reports",
                                                   when).collect()))
    report_plan.report_run(spark, curated, paths.root + "/reports", when)
    folders = sorted(os.listdir(paths.root + "/reports"))
    assert folders == ["risk_charts_20250102_0304", "risk_charts_20250102_0304_2",
                       "risk_report_20250102_0304", "risk_report_20250102_0304_2"]
    expected = {"kpi_summary": reports.kpi_summary(reports.scorecard(
                    *(curated[n] for n in ("incidents", "compliance_checks", "pipeline_runs")))),
                "incidents": curated["incidents"], "compliance_checks": curated["compliance_checks"],
                "department_risk": reports.department_risk(curated["incidents"])}
    for name, df in expected.items():
        stored = spark.read.parquet(f"{paths.root}/reports/risk_report_20250102_0304/{name}")
        assert _sorted(stored) == _sorted(df)
        assert first[name] == df.count()


def test_layout_prunes_months_and_reads_back(spark, data_dir, scratch):
    src = f"{data_dir}/odd"
    curated = {"incidents": catalog.curated_incidents(spark, src)}
    root = tempfile.mkdtemp(prefix="job-", dir=scratch)
    counts = publish.table_layout(spark, curated, root, {"incidents": ("department",)})
    assert sum(r["row_count"] for r in counts.collect()) == curated["incidents"].count()
    assert None in {r["month"] for r in counts.collect()}
    stored = TableStore(spark, f"{root}/layout").read("incidents")
    assert _sorted(stored.select(*curated["incidents"].columns)) == _sorted(curated["incidents"])
    plan = stored.where("month = '2024-03'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan


def test_views_answer_sql(spark, data_dir):
    out = {r["view_name"]: (r["row_count"], r["column_count"])
           for r in catalog.publish_views(spark, f"{data_dir}/sf0.001").collect()}
    assert {k: v[1] for k, v in out.items()} == {
        "incidents": 21, "compliance_checks": 13, "pipeline_runs": 10}
    assert spark.sql("SELECT count(*) FROM incidents").first()[0] == out["incidents"][0]


def test_stream_equals_batch_across_restarts(spark, data_dir, scratch):
    src = f"{data_dir}/odd"
    incoming = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    source = raw.read_source(spark, src, "incidents")
    parts = source.randomSplit([0.5, 0.3, 0.2], seed=7)
    root = tempfile.mkdtemp(prefix="job-", dir=scratch)
    for i, part in enumerate(parts):
        written = tempfile.mkdtemp(prefix="batch-", dir=scratch) + "/part"
        part.write.parquet(written)
        for f in os.listdir(written):
            if f.endswith(".parquet"):
                shutil.move(f"{written}/{f}", f"{incoming}/incidents-{i}-{f}")
        result = refresh.refresh_measures(spark, incoming, root, DEFAULT_AS_OF,
                                          max_files_per_trigger=1)
    again = refresh.refresh_measures(spark, incoming, root, DEFAULT_AS_OF)
    batch = refresh.monthly_measures(curate.curate_incidents(source, DEFAULT_AS_OF))
    assert _sorted(result) == _sorted(batch)
    assert _sorted(again) == _sorted(batch)


def test_command_line_runs_a_query_and_the_etl(spark, data_dir, scratch, capsys):
    from riskframe.__main__ import main
    src = f"{data_dir}/sf0.001"
    out = tempfile.mkdtemp(prefix="cli-", dir=scratch)
    assert main(["query", "kpi_regional_risk", "--source", src, "--output", f"{out}/q"]) == 0
    assert _sorted(spark.read.parquet(f"{out}/q")) == _sorted(catalog.kpi_regional_risk(spark, src))
    assert main(["etl", "--source", src, "--root", f"{out}/job"]) == 0
    assert "rows_processed" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["report"])


def test_etl_from_csv_exports(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001"
    folder = tempfile.mkdtemp(prefix="csvsrc-", dir=scratch)
    for name in ("incidents", "compliance_checks", "pipeline_runs"):
        # one CSV file per export, written from the sample tables
        written = tempfile.mkdtemp(prefix="csvpart-", dir=scratch) + "/out"
        spark.read.parquet(f"{src}/{name}.parquet").coalesce(1).write.option(
            "header", True).option("escape", '"').csv(written)
        part = next(f for f in os.listdir(written) if f.endswith(".csv"))
        shutil.move(f"{written}/{part}", f"{folder}/{name}.csv")
    paths = etl.JobPaths(tempfile.mkdtemp(prefix="job-", dir=scratch))
    out = etl.etl_run(spark, folder, paths, DEFAULT_AS_OF, fmt="csv").first()
    from_parquet = etl.JobPaths(tempfile.mkdtemp(prefix="job-", dir=scratch))
    expected = etl.etl_run(spark, src, from_parquet, DEFAULT_AS_OF).first()
    assert (out["rows_processed"], out["quality_score"]) == (
        expected["rows_processed"], expected["quality_score"])
    assert (_sorted(etl.read_curated(spark, paths)["pipeline_runs"])
            == _sorted(etl.read_curated(spark, from_parquet)["pipeline_runs"]))


def test_command_line_stream_matches_batch(spark, data_dir, scratch, capsys):
    from riskframe.__main__ import main
    src = f"{data_dir}/odd"
    out = tempfile.mkdtemp(prefix="cli-", dir=scratch)
    assert main(["stream", "--source", src, "--root", out]) == 0
    assert "incident_count" in capsys.readouterr().out
    stored = refresh.refresh_measures(spark, src, f"{out}/stream", DEFAULT_AS_OF)
    batch = refresh.monthly_measures(curate.curate_incidents(
        raw.read_source(spark, src, "incidents"), DEFAULT_AS_OF))
    assert _sorted(stored) == _sorted(batch)
