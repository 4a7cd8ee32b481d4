"""Stored tables, CSV loading and the incident stream keep every row and value."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskframe.operators.insights import weighted_compliance_score
from riskframe.operators.curate import curate_incidents
from riskframe.sources import raw, tables
from riskframe.streaming.refresh import monthly_measures, refresh_measures


def test_failed_write_leaves_all_earlier_tables(spark, tmp_path):
    store = tables.TableStore(spark, str(tmp_path / "store"))
    assert store.try_read("a") is None
    assert store.commit({"a": spark.range(5), "b": spark.range(3)}) == {"a": 5, "b": 3}
    held = store.read("a")
    bad = spark.range(9).where(
        F.when(F.col("id") == 8, F.raise_error(F.lit("bad row"))).otherwise(True))
    with pytest.raises(Exception, match="bad row"):
        store.commit({"a": spark.range(1), "b": bad})
    assert (store.read("a").count(), store.read("b").count()) == (5, 3)
    assert store.commit({"a": store.read("a").where("id > 2")}) == {"a": 2}
    assert (store.read("a").count(), held.count()) == (2, 5)


def test_a_job_killed_before_its_commit_changes_nothing(spark, tmp_path, monkeypatch):
    store = tables.TableStore(spark, str(tmp_path / "store"))
    store.commit({"a": spark.range(5)})
    write = tables.write_counted

    def killed(df, path, partition_by=()):
        write(df, path, partition_by)
        raise KeyboardInterrupt

    monkeypatch.setattr(tables, "write_counted", killed)
    with pytest.raises(KeyboardInterrupt):
        store.commit({"a": spark.range(1)}, {"b": spark.range(1)})
    monkeypatch.undo()
    assert (store.read("a").count(), store.try_read("b")) == (5, None)
    assert store.commit(append={"a": spark.range(2)}) == {"a": 2}
    assert store.read("a").count() == 7
    assert len(store.folders()["a"]) == 2


def test_store_keeps_the_schema_of_empty_and_partitioned_tables(spark, tmp_path):
    store = tables.TableStore(spark, str(tmp_path / "store"))
    rows = spark.createDataFrame([("2024-01", 1), (None, 2)], "month string, n int")
    store.commit({"t": rows, "none": rows.limit(0)}, partition_by=["month"])
    assert store.read("t").schema == rows.schema == store.read("none").schema
    assert sorted(store.read("t").collect(), key=lambda r: r.n) == rows.collect()
    assert store.read("none").count() == 0


def test_csv_loads_the_values_of_parquet(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    for name in ("incidents", "compliance_checks", "pipeline_runs"):
        table = raw.read_source(spark, source, name)
        table.write.option("header", True).option("escape", '"').option(
            "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(
            f"{tmp_path}/{name}.csv")
        texts = [f.name for f in table.schema.fields if f.dataType.simpleString() == "string"]
        expected = table.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in texts})
        loaded = raw.read_source(spark, str(tmp_path), name, "csv")
        assert loaded.exceptAll(expected).count() == expected.exceptAll(loaded).count() == 0


def test_csv_rejects_a_malformed_number(spark, tmp_path):
    (tmp_path / "pipeline_runs.csv").write_text("run_id,records_processed\nRUN-1,N/A\nRUN-2,12x\n")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        raw.read_source(spark, str(tmp_path), "pipeline_runs", "csv").collect()


def test_stream_reads_a_folder_of_part_files_and_follows_as_of(spark, data_dir, tmp_path):
    incidents = raw.read_source(spark, f"{data_dir}/sf0.001", "incidents")
    incidents.repartition(3).write.parquet(f"{tmp_path}/src/incidents.parquet")
    for as_of in (dt.datetime(2025, 1, 1), dt.datetime(2024, 6, 1)):
        streamed = refresh_measures(spark, f"{tmp_path}/src", f"{tmp_path}/state", as_of).collect()
        batch = monthly_measures(curate_incidents(incidents, as_of)).collect()
        assert sorted(map(repr, streamed)) == sorted(map(repr, batch))
        assert len(batch) > 12


def test_repeated_weight_takes_the_largest(spark):
    checks = spark.createDataFrame([("HR", "AML", 50.0), ("HR", "KYC", 80.0), ("HR", "AML", None),
                                    (None, None, 10.0)], "department string, policy_area string, "
                                                         "score double")
    weights = spark.createDataFrame([("AML", 1.0), ("AML", 2.0)], "policy_area string, weight double")
    assert {tuple(r) for r in weighted_compliance_score(checks, weights).collect()} == {
        ("HR", 2, 60.0), (None, 1, 10.0)}
