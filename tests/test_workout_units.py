"""Small hand-built cases for the workout operators, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cadence.functions.catalog import (
    UnknownFieldError,
    period_named,
    select_fields,
)
from cadence.operators import workouts as W
from cadence.operators.ranking import number_rows

SCHEMA = ("seq bigint, athlete_id bigint, workout_date timestamp_ntz, distance double, avg_speed double, "
          "workout_time double, total_calories double, heart_rate double, rpm double, level double")


def ride(seq, day, minutes, distance, athlete=1, speed=None, time=dt.time(0, 0)):
    return (seq, athlete, dt.datetime.combine(day, time), distance, speed, float(minutes), None, None, None, None)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_period_bounds():
    as_of = dt.date(2026, 3, 17)
    assert period_named("1_week").bounds(as_of)[0] == dt.date(2026, 3, 11)
    assert period_named("2 weeks").bounds(as_of)[0] == dt.date(2026, 3, 4)
    assert period_named("3-months").bounds(as_of)[0] == dt.date(2025, 12, 18)
    assert period_named("5_months").bounds(as_of)[0] == dt.date(2025, 10, 19)
    assert period_named("begin_month").bounds(as_of)[0] == dt.date(2026, 3, 1)
    assert period_named("current_year").bounds(as_of)[0] == dt.date(2026, 1, 1)
    assert period_named("last_1_year").bounds(as_of)[0] == dt.date(2025, 3, 18)
    assert period_named(" ALL_TIME ").name == "all"
    assert period_named("nonsense").name == "last_1_year"


def test_field_selection_modes():
    assert [m.column for m in select_fields(["Distance", "Bad", '"RPM"', "Distance"], "lenient")] == ["distance", "rpm"]
    assert select_fields([], "lenient") == []
    assert len(select_fields(None, "lenient")) == 7
    assert len(select_fields([], "strict")) == 7
    with pytest.raises(UnknownFieldError):
        select_fields(["Distance", "Bad"], "strict")


def test_window_summary_counts_only_the_window(spark):
    df = frame(spark, [ride(1, dt.date(2026, 2, 15), 20, 1.0), ride(2, dt.date(2026, 2, 17), 25, 2.0),
                       ride(3, dt.date(2026, 3, 17), 30, 3.0),
                       ride(4, dt.date(2026, 3, 17), 30, 9.0, time=dt.time(10, 0))])
    row = W.window_summary(df, 30, "2026-03-17").collect()[0]
    assert (row.workouts, row.distance, row.minutes) == (2, 5.0, 55)


def test_weekly_buckets_start_on_sunday(spark):
    df = frame(spark, [ride(1, dt.date(2026, 3, 14), 30, 1.0), ride(2, dt.date(2026, 3, 15), 30, 2.0),
                       ride(3, dt.date(2026, 3, 17), 30, 3.0)])
    rows = W.metric_breakdown(df, "Distance", "3_months", "2026-03-17").orderBy("bucket_date").collect()
    assert [(r.label, r.value, r.workouts) for r in rows] == [("Mar 8 - Mar 14", 1.0, 1), ("Mar 15 - Mar 21", 5.0, 2)]


def test_mean_bucket_skips_nulls_and_sum_bucket_keeps_them(spark):
    df = frame(spark, [ride(1, dt.date(2026, 3, 10), 30, 2.0, speed=10.0), ride(2, dt.date(2026, 3, 11), 30, None)])
    total = W.metric_breakdown(df, "Distance", "3_months", "2026-03-17").collect()[0]
    assert (total.value, total.workouts) == (2.0, 2)
    mean = W.metric_breakdown(df, "Avg_Speed", "3_months", "2026-03-17").collect()[0]
    assert (mean.value, mean.workouts) == (10.0, 1)
    assert W.metric_breakdown(df, "Nope", "3_months", "2026-03-17").count() == 0


def test_recent_workouts_display(spark):
    df = frame(spark, [ride(1, dt.date(2026, 2, 15), 30, 9.0), ride(2, dt.date(2026, 3, 1), 20, 1.0),
                       ride(3, dt.date(2026, 3, 5), 65, 2.25), ride(4, dt.date(2026, 3, 10), 45, 3.5)])
    rows = W.recent_workouts(df, "2026-03-17").orderBy("position").collect()
    assert [(r.time, r.distance) for r in rows] == [("45m", "3.5"), ("1h 5m", "2.2"), ("20m", "1")]


def test_all_period_excludes_later_times_on_last_day(spark):
    df = frame(spark, [ride(1, dt.date(2025, 1, 10), 30, 1.0),
                       ride(2, dt.date(2026, 3, 17), 30, 2.0, time=dt.time(10, 0))])
    row = W.period_stats(df, "all", "2026-03-17").collect()[0]
    assert row.workouts == 1


def test_number_rows_matches_row_number_with_a_hot_group(spark):
    rows = [(i, 1 if i % 3 else 2 + i % 5, i % 17) for i in range(3000)]
    df = spark.createDataFrame(rows, "seq bigint, g bigint, k bigint").repartition(7)
    got = number_rows(df, ["g"], F.floor(F.col("k") / 5), [F.col("k").desc(), F.col("seq").asc()], descending=True)
    w = Window.partitionBy("g").orderBy(F.col("k").desc(), F.col("seq").asc())
    want = df.withColumn("position", F.row_number().over(w).cast("bigint"))
    assert sorted(got.select("seq", "position").collect()) == sorted(want.select("seq", "position").collect())


def test_number_rows_shuffles_the_rows_once_and_keeps_null_keys(spark):
    rows = [(i, None if i % 4 == 0 else "" if i % 4 == 1 else "a", None if i % 5 == 0 else i % 17) for i in range(200)]
    df = spark.createDataFrame(rows, "seq bigint, g string, k bigint")
    got = number_rows(df, ["g"], F.floor(F.col("k") / 5), [F.col("k").asc(), F.col("seq").asc()])
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy("k", "seq")).cast("bigint"))
    assert got.dtypes == want.dtypes
    assert sorted(got.select("seq", "position").collect()) == sorted(want.select("seq", "position").collect())
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and sum("Exchange hashpartitioning" in line for line in plan.splitlines()) == 3  # two are of the chunks' counts
