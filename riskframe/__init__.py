"""riskframe: risk and compliance analytics on Spark.

The library loads raw incident, compliance-check and pipeline-run exports,
curates them into typed tables, scores their data quality, and computes the
KPIs, measures, dashboard datasets and report bundles that a risk office
reads.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark SQL built-ins, so Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
