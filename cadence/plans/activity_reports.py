"""Reports on people's activity: each reads its tables from a folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import activity
from cadence.sources.tables import read_table


def personal_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every workout that set a personal best, per metric."""
    return activity.personal_records(read_table(spark, base_dir, "workout_history"))


def request_sessions(spark: SparkSession, base_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each account's visits."""
    return activity.request_sessions(read_table(spark, base_dir, "request_events"), gap_minutes)


def account_activity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active, dormant and failing accounts at a glance."""
    names = ("accounts", "workout_history", "device_exports", "history_uploads", "request_events", "auth_events")
    return activity.account_activity(*(read_table(spark, base_dir, name) for name in names))


def goal_streaks(spark: SparkSession, base_dir: str, goal: int = 2) -> DataFrame:
    """The longest run of weeks in which each athlete reached a number of workouts."""
    return activity.goal_streaks(read_table(spark, base_dir, "workout_history"), goal)


def cohort_retention(spark: SparkSession, base_dir: str, as_of="2026-03-17") -> DataFrame:
    """How many accounts of each month still train in the months after."""
    return activity.cohort_retention(read_table(spark, base_dir, "accounts"), read_table(spark, base_dir, "workout_history"), as_of)
