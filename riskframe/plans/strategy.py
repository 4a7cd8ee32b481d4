"""Join strategies with a checked size.

A side is broadcast only after its size is known: it is materialised once
as a reliable checkpoint in the cluster's shared checkpoint folder (which
also cuts its lineage, so a lost executor never recomputes the scan behind
it), counted, and hinted for broadcast when it is within the bound.
Beyond the bound the join stays a shuffle join, where AQE splits skewed
partitions.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

T = TypeVar("T")

# Bytes a join side may hold to be broadcast to every executor.
MAX_BROADCAST_BYTES = 64 << 20


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names, applied to the context.

    A local session without one gets a folder of its own; on a cluster the
    setting is required, as executors don't share their disks.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if not shared:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("spark.checkpoint.dir is not set; checkpoints need a shared folder")
        shared = tempfile.mkdtemp(prefix="checkpoints-")
    sc.setCheckpointDir(shared)
    return shared


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_bytes(df: DataFrame) -> int:
    """Bytes of the values of ``df``: texts by their length, anything else as eight bytes."""
    width = F.lit(0)
    for field in df.schema.fields:
        column = F.col(f"`{field.name}`")
        width += (F.coalesce(F.octet_length(column), F.lit(0)) if isinstance(
            field.dataType, (StringType, BinaryType)) else F.lit(0)) + F.lit(8)
    return df.agg(F.sum(width.cast("long"))).first()[0] or 0


def bounded_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` materialised, with a broadcast hint only if it holds at most ``max_bytes``."""
    cut = materialize(df)
    return F.broadcast(cut) if stored_bytes(cut) <= max_bytes else cut


def run_concurrently(tasks: dict[str, Callable[[], T]], max_workers: int = 8) -> dict[str, T]:
    """Run independent Spark actions as concurrent jobs; results keyed like ``tasks``.

    Independent writes (one per source or per dataset) then share the
    cluster instead of queueing behind each other.  The first failure is
    raised once all tasks have finished.
    """
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        wait(list(futures.values()))
        return {name: f.result() for name, f in futures.items()}


def stack_rows(parts: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Collapse one-row frames with disjoint columns into a single row, without a join.

    The frames are stacked and each column keeps its one non-null value.
    """
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])
