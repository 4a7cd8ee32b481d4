"""Versions of re-exported incidents, against reference SQL and on a hand-worked case."""

import duckdb
import pytest

from riskframe import catalog
from riskframe.operators import exports


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_stale_reexports_match_sql(spark, data_dir, folder):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW incident_exports AS FROM '{data_dir}/{folder}/incident_exports.parquet'")
    expected = con.sql(exports.STALE_REEXPORTS_SQL)
    got = catalog.stale_reexports(spark, f"{data_dir}/{folder}")
    assert got.columns == expected.columns
    rows = expected.fetchall()
    assert rows and sorted(map(repr, rows)) == sorted(repr(tuple(r)) for r in got.collect())


def test_only_changed_versions_are_reported(spark):
    log = spark.createDataFrame([
        (1, "A", "Open", "Low", 1.0), (2, "A", "Open", "Low", 1.0),
        (3, "B", "Open", None, float("nan")), (4, "B", "Open", None, None),
        (5, "C", "Open", "Low", 1.0), (7, "C", "Open", "Low", 1.0), (6, "C", "Closed", "Low", None),
        (8, None, "Open", "Low", 1.0), (9, None, "Closed", "Low", 1.0)],
        "export_seq long, incident_id string, status string, severity string, "
        "estimated_cost_usd double")
    assert [tuple(r) for r in exports.stale_reexports(log).collect()] == [
        ("C", 3, 2, 5, "Open", "Low", 1.0, 7, "Open", "Low", 1.0)]
