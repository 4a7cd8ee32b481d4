"""Session settings and run parameters shared by the jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import SparkSession

# Snapshot time used when a run names none: the close of the 2024 reporting
# year.  SLA breach flags depend on it, so a fixed value keeps reruns equal.
DEFAULT_AS_OF = _dt.datetime(2025, 1, 1, 0, 0, 0)

AS_OF_CONF = "spark.riskframe.asOf"
ROOT_CONF = "spark.riskframe.root"


def build_session(master: str | None = None, app_name: str = "riskframe",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    AQE coalesces small shuffles and splits skewed join partitions at run
    time; the Spark UI stays off for batch runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        # Checkpoints go once nothing refers to them any more.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def run_as_of(spark: SparkSession, as_of: _dt.datetime | str | None = None) -> _dt.datetime:
    """The snapshot time of a run: the argument, the session setting, or the default."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    return as_of


def work_root(spark: SparkSession) -> str:
    """Shared folder for staging, curated and report outputs.

    ``spark.riskframe.root`` wins; otherwise a subfolder of the cluster's
    ``spark.checkpoint.dir``, which names storage every executor can reach.
    A local session without either uses its table warehouse; a cluster needs one.
    """
    root = spark.conf.get(ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if not shared:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {ROOT_CONF} or spark.checkpoint.dir to a shared folder")
        shared = spark.conf.get("spark.sql.warehouse.dir")
    return shared.rstrip("/") + "/riskframe"
