"""The dashboard job: the data behind the charts of all four pages, in one run.

The charts come from totals that are computed once; only the incident list and
the cost scatter read the incidents again.  All datasets of a run appear
together in the job's store, named ``<page>/<visual>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators import model, reports, totals
from riskframe.operators.totals import SharedTotals
from riskframe.sources.tables import TableStore


def marks(df: DataFrame, category: str, value: str, series: str | None = None,
          rank: str | None = None) -> DataFrame:
    """A dataset in the form that all charts share: one row per bar, point, cell or card."""
    def optional(name: str | None) -> Column:
        return F.col(name) if name else F.lit(None)
    return df.select(F.col(category).alias("category"),
                     optional(series).cast("string").alias("series"),
                     F.col(value).cast("double").alias("value"),
                     optional(rank).cast("int").alias("rank"))


def chart_data(curated: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The marks of every chart, by page and visual."""
    tables = [curated[name] for name in ("incidents", "compliance_checks", "pipeline_runs")]
    shared = SharedTotals.of(*tables)
    executive = reports.executive_summary(*tables, shared)
    counts = {key: marks(totals.sums(shared.incidents, key), key, "n")
              for key in ("month", "severity", "incident_type")}
    return {
        "risk_overview/monthly_volume": counts["month"],
        "risk_overview/severity": counts["severity"],
        "compliance/pass_rate": marks(totals.pass_rates(shared.checks), "department", "pass_rate"),
        "compliance/heatmap": marks(totals.heatmap(shared.checks), "department", "avg_score",
                                    series="policy_area"),
        "incident_tracker/type_distribution": counts["incident_type"],
        "executive_summary/kpi_cards": marks(executive["cards"], "kpi", "value"),
        "executive_summary/risk_trend": marks(totals.monthly_risk(shared.incidents), "month",
                                              "risk_index"),
        "executive_summary/risk_ranking": marks(
            executive["department_ranking"], "department", "department_risk_index",
            rank="rank"),
    }


def dashboard_run(store: TableStore, curated: dict[str, DataFrame]) -> DataFrame:
    """Write every page's datasets; returns the marks of all charts with page and visual."""
    charts = chart_data(curated)
    store.commit({name: df.coalesce(1) for name, df in charts.items()} | {
        "incident_tracker/incidents": reports.incident_extract(curated["incidents"]),
        "incident_tracker/cost_scatter": model.resolution_cost_points(curated["incidents"])})
    written = None
    for name, stored in store.read_all(list(charts)).items():
        page, visual = name.split("/")
        part = stored.select(F.lit(page).alias("page"), F.lit(visual).alias("visual"), "*")
        written = part if written is None else written.union(part)
    return written
