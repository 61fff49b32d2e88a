"""The persisted workout history, in parts by workout month.

An import changes only the months that its rows touch.  The merge key contains the workout date, so a key never spans
two months.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.ingest import MERGE_KEY, MERGED_COLUMNS, history_arrivals, keep_latest
from cadence.sources.part_table import PartTable

ROWS = "athlete_id long, workout_date timestamp_ntz, " + ", ".join(f"{c} double" for c in MERGED_COLUMNS[2:])


def history_table(spark: SparkSession, path: str) -> PartTable:
    return PartTable(spark, path, ROWS, F.date_format("workout_date", "yyyy-MM"))


def store_exists(spark: SparkSession, path: str) -> bool:
    return history_table(spark, path).snapshot()[0] > 0


def read_store(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The history as of the latest snapshot, or of an earlier one."""
    return history_table(spark, path).read(version=version)


def upsert_into_store(spark: SparkSession, path: str, arrivals: DataFrame) -> None:
    """Merge arrival-ordered rows into the store, which is created if missing; stored rows rank before every arriving one."""
    table = history_table(spark, path)
    touched = [r[0] for r in arrivals.select(table.part).distinct().collect()]
    stored = table.read(touched).withColumn("seq", F.lit(0))
    table.replace(keep_latest(history_arrivals(stored).unionByName(arrivals)), touched)


def bootstrap_store(spark: SparkSession, history: DataFrame, path: str) -> None:
    """Fill the store from a history table, collapsing repeated keys by seq."""
    history_table(spark, path).replace(keep_latest(history_arrivals(history)))


def change_store(spark: SparkSession, path: str, changes: DataFrame) -> None:
    """Apply changes (key, action, metrics): `removed` keys go, `restored` ones get the row that is given."""
    table = history_table(spark, path)
    touched = [r[0] for r in changes.select(table.part).distinct().collect()]
    stored = table.read(touched)
    keys = changes.select(*(F.col(k).alias(f"_{k}") for k in MERGE_KEY))
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in MERGE_KEY))
    restored = changes.where("action = 'restored'").select(*MERGED_COLUMNS)
    table.replace(stored.join(keys, same, "left_anti").unionByName(restored), touched)
