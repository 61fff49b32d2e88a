"""Workout report jobs: each reads the history from a table folder and returns a DataFrame.

The keyword defaults are the standard report parameters; pass others to run a
report for another day, period, range or metric selection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cadence.functions import columns as C
from cadence.operators import workouts as W
from cadence.sources.tables import history

AS_OF = "2026-03-17"


def date_range_filter(spark: SparkSession, base_dir: str, start="2025-01-15", end="2026-02-01") -> DataFrame:
    """History rows in an inclusive date range; a bound is that day's midnight."""
    return W.date_range_filter(history(spark, base_dir), start, end)


def period_filter(spark: SparkSession, base_dir: str, period="3_months", as_of=AS_OF) -> DataFrame:
    """History rows inside a named period, with its canonical name and bounds."""
    return W.period_filter(history(spark, base_dir), period, as_of)


def field_select(spark: SparkSession, base_dir: str, fields=("Distance", "Bad", '"RPM"', "Distance"),
                 mode="lenient") -> DataFrame:
    """Requested metric columns in request order under an allow-list."""
    return W.field_select(history(spark, base_dir), list(fields) if fields is not None else None, mode)


def performance_series(spark: SparkSession, base_dir: str, fields=("Level", "Nope"), as_of=AS_OF) -> DataFrame:
    """One-year line-chart series of the chosen metrics."""
    return W.performance_series(history(spark, base_dir), fields, as_of)


def facet_filter(spark: SparkSession, base_dir: str, dates=None, choices=None) -> DataFrame:
    """Rows matching chosen dates and metric values; by default every March day of 2025
    and 2026 with level 5 and a missing heart rate."""
    if dates is None:
        dates = [dt.date(y, 3, d) for y in (2025, 2026) for d in range(1, 32)]
    if choices is None:
        choices = {"level": 5.0, "heart_rate": None}
    return W.facet_filter(history(spark, base_dir), dates, choices)


def timeseries_points(spark: SparkSession, base_dir: str, fields=("Distance", "Avg_Speed"),
                      start="2026-01-01", end=AS_OF) -> DataFrame:
    """Dashboard points (time, field, value) per athlete."""
    return W.timeseries_points(history(spark, base_dir), list(fields), start, end)


def calendar_bucket(spark: SparkSession, base_dir: str, period="3_months") -> DataFrame:
    """Each workout's calendar bucket at the grain of a period."""
    return W.calendar_bucket(history(spark, base_dir), period)


def format_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each workout's distance as display text."""
    return history(spark, base_dir).select("seq", C.format_distance("distance").alias("distance_text"))


def format_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each workout's duration as hours-and-minutes text."""
    return history(spark, base_dir).select("seq", C.format_minutes("workout_time").alias("time_text"))


def series_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Axis labels of all day, week and month buckets holding workouts."""
    return W.series_labels(history(spark, base_dir))


def window_summary(spark: SparkSession, base_dir: str, days=30, as_of=AS_OF) -> DataFrame:
    """Per-athlete totals over the last N days."""
    return W.window_summary(history(spark, base_dir), days, as_of)


def summary_cards(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Per-athlete 30- and 365-day summary cards."""
    return W.summary_cards(history(spark, base_dir), as_of)


def history_overview(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Per-athlete workout count, first/last date and days since the last workout."""
    return W.history_overview(history(spark, base_dir), as_of)


def period_stats(spark: SparkSession, base_dir: str, period="1_month", as_of=AS_OF) -> DataFrame:
    """Per-athlete statistics of a named period."""
    return W.period_stats(history(spark, base_dir), period, as_of)


def lifetime_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-athlete lifetime statistics."""
    return W.lifetime_stats(history(spark, base_dir))


def field_summary(spark: SparkSession, base_dir: str, fields=None, start="2026-01-01", end=AS_OF) -> DataFrame:
    """Per athlete and metric: count, mean, min and max within a date range."""
    return W.field_summary(history(spark, base_dir), fields, start, end)


def metric_breakdown(spark: SparkSession, base_dir: str, metric="Heart_Rate", period="3_months",
                     as_of=AS_OF) -> DataFrame:
    """Per athlete and calendar bucket, one metric's roll-up."""
    return W.metric_breakdown(history(spark, base_dir), metric, period, as_of)


def multi_metric_breakdown(spark: SparkSession, base_dir: str, fields=("Distance", "RPM", "Bogus"),
                           period="5_months", as_of=AS_OF) -> DataFrame:
    """Per athlete, the bucket roll-ups of every chosen metric."""
    return W.multi_metric_breakdown(history(spark, base_dir), fields, period, as_of)


def details_report(spark: SparkSession, base_dir: str, period="all", as_of=AS_OF) -> DataFrame:
    """Per athlete, period bounds and statistics beside lifetime statistics."""
    return W.details_report(history(spark, base_dir), period, as_of)


def facet_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per athlete, ranked distinct values of the date and every metric."""
    return W.facet_values(history(spark, base_dir))


def series_legend_stats(spark: SparkSession, base_dir: str, fields=("Distance", "Heart_Rate"),
                        start="2026-01-01", end=AS_OF) -> DataFrame:
    """Per athlete and series: min, max, mean and last point."""
    return W.series_legend_stats(history(spark, base_dir), list(fields), start, end)


def history_table(spark: SparkSession, base_dir: str, start="2025-03-17", end=None) -> DataFrame:
    """Per athlete, rows of a range newest first with shown and total counts."""
    return W.history_table(history(spark, base_dir), start, end)


def recent_workouts(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Per athlete, the last 30 days' workouts as display strings."""
    return W.recent_workouts(history(spark, base_dir), as_of)


def home_overview(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Per athlete, overview plus both summary cards."""
    return W.home_overview(history(spark, base_dir), as_of)


def performance_page(spark: SparkSession, base_dir: str, fields=None, as_of=AS_OF) -> DataFrame:
    """Per athlete, the one-year performance table with positions and counts."""
    return W.performance_page(history(spark, base_dir), fields, as_of)


def workout_details_page(spark: SparkSession, base_dir: str, period="3_months", fields=None,
                         as_of=AS_OF) -> DataFrame:
    """Per athlete, the whole period details view with its chart buckets."""
    return W.workout_details_page(history(spark, base_dir), period, fields, as_of)


def weekly_distance_by_athlete(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Weekly distance per athlete over the last three months."""
    return W.weekly_distance_by_athlete(history(spark, base_dir), as_of)


def all_period_stats(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Per athlete, bounds and statistics of all nine named periods."""
    return W.all_period_stats(history(spark, base_dir), as_of)
