"""Stored tables: versions that readers see whole or not at all.

A write counts its rows while writing (an ``Observation`` on the written
plan), so no second pass is needed to report how many rows landed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.plans.strategy import run_concurrently

COMMIT_SCHEMA = ("version bigint, "
                 "tables map<string, struct<schema: string, folders: array<string>>>")


def write_counted(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Write ``df`` as Parquet into the new folder ``path``; returns the number of rows written."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def path_missing(exc: AnalysisException) -> bool:
    text = str(exc)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def already_exists(exc: AnalysisException) -> bool:
    text = str(exc)
    return "PATH_ALREADY_EXISTS" in text or "already exists" in text


class TableStore:
    """Tables under one folder that change by commits.

    Every write goes to a new folder.  Only when all folders of a change are
    complete does one small file under ``commits`` name them as the current
    tables, so a job that fails or is killed leaves every table as it was, and
    several tables change at once.  A frame may read the tables it replaces.

    Folders of earlier versions stay, for queries that still read them; any
    folder that :meth:`folders` no longer names may be deleted once none does.
    One job at a time may write to a store; any number may read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _latest(self) -> tuple[int, dict[str, dict]]:
        try:
            row = (self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/commits")
                   .orderBy(F.desc("version")).first())
        except AnalysisException as exc:
            if not path_missing(exc):
                raise
            row = None
        if row is None:
            return 0, {}
        return row["version"], {name: table.asDict() for name, table in row["tables"].items()}

    def folders(self) -> dict[str, list[str]]:
        """The folders that make up each current table."""
        return {name: [f"{self.root}/{folder}" for folder in table["folders"]]
                for name, table in self._latest()[1].items()}

    def commit(self, replace: Mapping[str, DataFrame] | None = None,
               append: Mapping[str, DataFrame] | None = None,
               partition_by: Sequence[str] = ()) -> dict[str, int]:
        """Write frames as new tables or as further rows of tables, and switch to all at once.

        Returns the rows written for each name.  Appending to a table that
        doesn't exist creates it; appended rows must have its columns.
        """
        replace, append = dict(replace or {}), dict(append or {})
        version, current = self._latest()
        frames = replace | append
        folders = {name: f"{name}/{version + 1:06d}-{uuid.uuid4().hex[:12]}" for name in frames}
        counts = run_concurrently({
            name: partial(write_counted, df, f"{self.root}/{folders[name]}", partition_by)
            for name, df in frames.items()})
        for name, df in frames.items():
            earlier = current[name]["folders"] if name in append and name in current else []
            current[name] = {"schema": json.dumps(df.schema.jsonValue()),
                             "folders": [*earlier, folders[name]]}
        self.spark.createDataFrame([(version + 1, current)], COMMIT_SCHEMA).coalesce(
            1).write.mode("append").json(f"{self.root}/commits")
        return counts

    def try_read(self, name: str) -> DataFrame | None:
        """The current table, or ``None`` if it was never written."""
        return self.read_all([name]).get(name)

    def read(self, name: str) -> DataFrame:
        table = self.try_read(name)
        if table is None:
            raise FileNotFoundError(f"no table {name} under {self.root}")
        return table

    def read_all(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Those of the named tables that exist, all as of the same commit."""
        current, found = self._latest()[1], {}
        for name in names:
            if name in current:
                schema = StructType.fromJson(json.loads(current[name]["schema"]))
                found[name] = self.spark.read.schema(schema).parquet(
                    *(f"{self.root}/{folder}" for folder in current[name]["folders"])
                ).select(*(f"`{column}`" for column in schema.names))
        return found
