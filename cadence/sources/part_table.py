"""Parquet tables that change by whole parts, in snapshots that appear at once.

A change writes new parts beside the old ones, then adds one small file that lists which folder holds each part from
now on.  Readers follow the latest list, so they see all of a change or nothing of it, and a change that stops half-way
leaves the table as it was.  Earlier snapshots stay readable.  One change runs at a time: of two that start from the
same snapshot, the second fails.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LIST = "parts array<struct<part:string,write:string>>"


@dataclass(frozen=True)
class PartTable:
    """A table of the given columns (as DDL) below a path; `part` is a text that follows from a row."""

    spark: SparkSession
    path: str
    columns: str
    part: Column

    def snapshot(self, version: int | None = None) -> tuple[int, dict[str, str]]:
        """(version, {part: write that holds it}) of the latest snapshot or an earlier one; version 0 if there is none yet."""
        try:
            lists = self.spark.read.schema(f"{LIST}, version long").json(os.path.join(self.path, "snapshots"))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return 0, {}
        wanted = lists if version is None else lists.where(F.col("version") == version)
        latest = wanted.orderBy(F.desc("version")).first()
        return (latest.version, {p.part: p.write for p in latest.parts}) if latest else (0, {})

    def read(self, parts: Iterable[str] | None = None, version: int | None = None) -> DataFrame:
        """The rows of a snapshot, or of some of its parts."""
        held = self.snapshot(version)[1]
        wanted = sorted(held if parts is None else held.keys() & set(parts))
        if not wanted:
            return self.spark.createDataFrame([], self.columns)
        rows = os.path.join(self.path, "rows")
        folders = [os.path.join(rows, f"write={held[part]}", f"part={part}") for part in wanted]
        found = self.spark.read.schema(f"{self.columns}, write string, part string").option("basePath", rows).parquet(*folders)
        return found.drop("write", "part")

    def replace(self, rows: DataFrame, parts: Iterable[str] | None = None) -> None:
        """Put rows in the place of the given parts, or of the whole table.  Large parts are written by several tasks."""
        version, held = self.snapshot()
        gone = held.keys() if parts is None else set(parts)
        self.publish(rows, version + 1, {part: write for part, write in held.items() if part not in gone})

    def publish(self, rows: DataFrame, version: int, kept: dict[str, str]) -> None:
        """Write rows as new parts, then list them as a version, together with the parts that are kept."""
        write = uuid4().hex
        folder = os.path.join(self.path, "rows", f"write={write}")
        columns = StructType.fromDDL(self.columns).names
        rows.select(*columns, self.part.alias("part")).hint("rebalance", "part").write.partitionBy("part").parquet(folder)
        new = [r.part for r in self.spark.read.schema("part string").parquet(folder).distinct().collect()]
        listed = self.spark.createDataFrame([([*(kept | dict.fromkeys(new, write)).items()],)], LIST).coalesce(1)
        listed.write.mode("errorifexists").json(os.path.join(self.path, "snapshots", f"version={version}"))
