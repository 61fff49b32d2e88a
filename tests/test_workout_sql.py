"""Workout reports against their plain-SQL statements in DuckDB."""

import os

import pytest

from cadence.plans import workout_reports as R
from cadence.plans import workout_sql as S
from tests.compare import assert_same_rows, duckdb_rows, rows_of_spark

CASES = [
    (R.weekly_distance_by_athlete, S.WEEKLY_DISTANCE_BY_ATHLETE_SQL),
    (R.window_summary, S.WINDOW_SUMMARY_30_DAYS_SQL),
    (R.history_overview, S.HISTORY_OVERVIEW_SQL),
    (R.lifetime_stats, S.LIFETIME_STATS_SQL),
    (R.period_stats, S.PERIOD_STATS_ONE_MONTH_SQL),
    (R.date_range_filter, S.DATE_RANGE_FILTER_SQL),
    (R.format_minutes, S.FORMAT_MINUTES_SQL),
    (R.format_distance, S.FORMAT_DISTANCE_SQL),
    (R.calendar_bucket, S.CALENDAR_BUCKET_THREE_MONTHS_SQL),
    (R.history_table, S.HISTORY_TABLE_SINCE_2025_03_17_SQL),
    (R.summary_cards, S.SUMMARY_CARDS_SQL),
    (R.series_labels, S.SERIES_LABELS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, tables, job, sql):
    folder = os.path.join(data_root, tables)
    assert_same_rows(rows_of_spark(job(spark, folder)), duckdb_rows(sql, folder))
