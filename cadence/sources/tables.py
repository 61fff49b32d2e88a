"""Readers for the service's persisted tables.

Each table is one Parquet dataset named after the table inside a base folder.
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "workout_history",
    "device_exports",
    "history_uploads",
    "request_events",
    "metric_samples",
    "accounts",
    "legacy_accounts",
    "signups",
    "account_changes",
    "auth_events",
)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Load one table from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The persisted, cleaned workout history."""
    return read_table(spark, base_dir, "workout_history")
