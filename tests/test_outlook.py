"""Profiles, forecasts and the star model; hand-made rows are made up."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from builders import AS_OF, check, incident, run
from riskframe import catalog
from riskframe.operators import curate, outlook, profile, reconcile
from riskframe.plans import etl, incremental, star
from riskframe.sources import raw, tables
from riskframe.sources.schemas import INCIDENT_EXPORTS


@pytest.mark.parametrize("name", ["incidents", "pipeline_runs"])
def test_profile_equals_a_plain_count(spark, data_dir, name):
    table = raw.read_source(spark, f"{data_dir}/odd", name)
    rows = [r.asDict() for r in table.collect()]
    got = {r.column_name: r for r in profile.profile(table).collect()}
    assert set(got) == set(table.columns)
    for column, r in got.items():
        values = [v for row in rows if (v := row[column]) is not None and v == v]
        assert (r.row_count, r.null_count, r.distinct_values) == (
            len(rows), len(rows) - len(values), len(set(values)))
        if isinstance(values[0], str):
            assert (r.min_text, r.max_text) == (min(values), max(values))
            assert r.blank_count == sum(not v.strip() for v in values)
        if isinstance(values[0], (str, bool)):
            texts = [str(v).lower() if isinstance(v, bool) else v for v in values]
            assert (-r.top_count, r.top_value) == min((-n, v) for v, n in Counter(texts).items())
            assert r.min_number is None
        else:
            assert (r.min_number, r.max_number) == (min(values), max(values))
            assert r.top_value is r.top_count is r.blank_count is r.min_text is None


def test_profile_of_a_table_without_rows(raw_runs):
    out = {r.column_name: tuple(r)[1:] for r in profile.profile(raw_runs([])).collect()}
    assert len(out) == 7 and out["status"] == (0, 0, 0, 0, *[None] * 6)
    assert out["records_processed"] == (0, 0, 0, None, *[None] * 6)


def test_open_incidents_count_in_the_resolution_curve(raw_incidents):
    rows = [incident("a", resolved="2024-01-17"), incident("b", resolved="2024-01-20"), incident("c"),
            incident("d", status="Closed"), incident("e", created=None), incident("f", resolved="2024-01-01")]
    curated = curate.curate_incidents(raw_incidents(rows), AS_OF)
    out = [tuple(r) for r in outlook.resolution_curve(curated, AS_OF).collect()]
    assert [r[:4] for r in out] == [("High", 2, 3, 1), ("High", 5, 2, 1)]
    assert [round(r[4], 9) for r in out] == [round(2 / 3, 9), round(1 / 3, 9)]


def test_forecast_is_no_worse_than_a_plain_guess(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    rows = catalog.curated_incidents(spark, source).select(
        "incident_id", "created_date", "sla_deadline", "resolved_date", "sla_breached").collect()
    start, seen = dt.date(2024, 10, 1), defaultdict(list)
    for r in rows:
        if r.created_date and r.created_date < start:
            seen[r.sla_deadline and (r.sla_deadline - r.created_date).days].append(r.sla_breached)
    forecast = catalog.sla_breach_forecast(spark, source).collect()
    later = [r for r in rows if r.created_date and r.created_date >= start and r.sla_deadline]
    assert len(forecast) == len(later) and all(0 <= f.breach_probability <= 1 for f in forecast)
    assert sorted(map(repr, forecast)) == sorted(map(repr, catalog.sla_breach_forecast(spark, source).collect()))
    chance = {tuple(f[:3]): f.breach_probability for f in forecast}
    known = [r for r in later if r.resolved_date or r.sla_deadline < dt.date(2025, 1, 1)]
    ours = sum((chance[tuple(r[:3])] - r.sla_breached) ** 2 for r in known)
    plain = 0.0
    for r in known:
        group = seen[(r.sla_deadline - r.created_date).days]
        plain += (sum(group) / len(group) - r.sla_breached) ** 2
    assert ours <= 1.02 * plain


def test_members_keep_their_keys(spark, raw_incidents, raw_checks, raw_runs, tmp_path):
    def model(incidents, runs):
        return star.star_schema(tables.TableStore(spark, str(tmp_path)), {
            "incidents": curate.curate_incidents(raw_incidents(incidents), AS_OF),
            "compliance_checks": curate.curate_compliance_checks(raw_checks([check(department="HR")]), AS_OF),
            "pipeline_runs": curate.curate_pipeline_runs(raw_runs(runs), AS_OF)})

    first = model([incident(), incident(department=None, created=None)], [run(date="2024-04-02")])
    assert sorted(map(tuple, first.collect()), key=repr) == sorted([
        ("department", None, 1, 0, None), ("department", "HR", 0, 1, None), ("department", "Risk", 1, 0, None),
        ("month", None, 1, 0, 0), ("month", "2024-01", 1, 1, 0), ("month", "2024-02", 0, 0, 0),
        ("month", "2024-03", 0, 0, 0), ("month", "2024-04", 0, 0, 1)], key=repr)
    store = tables.TableStore(spark, str(tmp_path))
    keys = {r.department: r.department_key for r in store.read("department").collect()}
    second = model([incident(department="Audit"), incident()], [])
    later = {r.department: r.department_key for r in store.read("department").collect()}
    assert keys == {d: later[d] for d in keys} and len(set(later.values())) == 4
    assert sum(r.incidents for r in second.collect() if r.dimension == "department") == 2
    assert store.read("fact_incidents").where("department_key IS NULL").count() == 0


def test_each_file_is_loaded_once_whatever_the_runs(spark, data_dir, tmp_path, monkeypatch):
    source, incoming = f"{data_dir}/odd", tmp_path / "in"
    incoming.mkdir()
    store = tables.TableStore(spark, str(tmp_path / "store"))
    names = [s.source for s in etl.SOURCES]
    for name in names:
        raw.read_source(spark, source, name).repartition(4).write.parquet(f"{tmp_path}/parts/{name}")
    parts = [(name, f) for name in names for f in sorted((tmp_path / "parts" / name).glob("*.parquet"))]
    for at, (name, file) in enumerate(parts[::-1]):
        file.rename(incoming / f"{name} {at}%.parquet")
        if at == 5:
            with monkeypatch.context() as m, pytest.raises(RuntimeError):
                m.setattr(tables.TableStore, "commit", lambda *a, **k: (_ for _ in ()).throw(RuntimeError()))
                incremental.load_new_files(store, str(incoming), AS_OF)
        if at % 4 == 2 or at == len(parts) - 1:
            assert incremental.load_new_files(store, str(incoming), AS_OF)
    assert incremental.load_new_files(store, str(incoming), AS_OF) == {}
    for src in etl.SOURCES:
        whole = etl.CURATORS[src.source](raw.read_source(spark, source, src.source), AS_OF, AS_OF)
        stored = store.read(etl.curated(src.curated))
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, whole.collect()))


def test_reconciliation_stores_what_differs(spark, raw_incidents, tmp_path):
    rows = [incident("a"), incident("b", cost=float("nan")), incident("c", status="Closed"), incident("d"),
            incident(None), incident("a", status="Closed")]
    log = [(1, "a", "Closed", 1000.0), (2, "a", "Open", 1000.0), (3, "b", "Open", None), (4, "c", "Open", 1000.0),
           (5, "gone", "Open", 1.0), (6, "gone", "Closed", 1.0), (7, None, "Open", 1.0)]
    at = dt.datetime(2024, 2, 1)
    exports = spark.createDataFrame([(s, at, i, "2024-01-15", "Risk", "High", st, None, c) for s, i, st, c in log],
                                    INCIDENT_EXPORTS)
    store = tables.TableStore(spark, str(tmp_path))
    out = reconcile.reconcile_exports(store, raw_incidents(rows), exports)
    assert [tuple(r) for r in out.collect()] == [
        ("no_id", 1, 0), ("current", 2, 2), ("superseded", 1, 1), ("different", 1, 1), ("not_exported", 1, 1),
        ("missing", 0, 1)]
    assert sorted((str(r.incident_id), r.outcome) for r in store.read("not_current").collect()) == [
        ("None", "no_id"), ("a", "superseded"), ("c", "different"), ("d", "not_exported")]
    assert [r.export_seq for r in store.read("missing").collect()] == [6]
