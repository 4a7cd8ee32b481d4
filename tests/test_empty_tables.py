"""Every named query runs on tables with no rows and on the dirty sample tables."""

import inspect
import tempfile

import pytest

from riskframe import catalog

TABLES = ("incidents", "incident_exports", "compliance_checks", "pipeline_runs", "policy_weights")
NAMED = sorted(name for name, fn in vars(catalog).items()
               if inspect.isfunction(fn) and fn.__module__ == catalog.__name__
               and not name.startswith("_") and list(inspect.signature(fn).parameters)
               == ["spark", "source_dir"])


@pytest.fixture(scope="module")
def empty_dir(spark, data_dir, scratch):
    folder = tempfile.mkdtemp(prefix="empty-", dir=scratch)
    for t in TABLES:
        spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet").limit(0).write.parquet(
            f"{folder}/{t}.parquet")
    return folder


@pytest.mark.parametrize("name", NAMED)
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    rows = getattr(catalog, name)(spark, empty_dir).collect()
    if name in ("kpi_sla_breach_rate", "report_scorecard", "quality_overall"):
        assert len(rows) == 1
    if name == "page_risk_overview":
        assert [r["level"] for r in rows] == ["total"]


@pytest.mark.parametrize("name", NAMED)
def test_query_runs_on_dirty_tables(spark, data_dir, name):
    rows = getattr(catalog, name)(spark, f"{data_dir}/odd").collect()
    assert rows is not None
