"""Charts, tables and statistics of a few hand-built workouts, clause by clause."""

import datetime as dt

import pytest

from cadence.operators import workouts as W
from tests.test_workout_units import SCHEMA

AS_OF = "2026-03-17"


def at(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def history(spark):
    rows = [  # seq, athlete, date, distance, speed, minutes, calories, heart rate, rpm, level
        (1, 1, at("2026-03-17"), 5.0, 15.0, 20.0, 100.0, None, 60.0, 3.0),
        (2, 1, at("2026-03-17T10:00:00"), 7.0, 16.0, 30.0, 150.0, 120.0, 61.0, 3.0),  # after midnight of the last day
        (3, 1, at("2026-03-11"), None, 14.0, 25.0, None, 110.0, None, 4.0),
        (4, 1, at("2026-03-10"), 4.0, None, None, 90.0, 0.0, 70.0, 4.0),
        (5, 1, at("2025-03-17"), 9.0, 18.0, 60.0, 300.0, 130.0, 80.0, 5.0),
        (6, 1, at("2025-03-16T23:59:00"), 1.0, 10.0, 5.0, 10.0, 100.0, 50.0, 1.0),
        (7, 2, at("2024-01-31"), 2.0, 12.0, 15.0, 40.0, None, None, None),
        (8, 1, at("2026-03-11"), 3.0, 13.0, 10.0, 30.0, 115.0, 62.0, 2.0),
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def ordered(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_period_filter_is_inclusive_at_both_midnights(history):
    rows = W.period_filter(history, "1-Week", AS_OF).collect()
    assert {r.seq for r in rows} == {1, 3, 8}
    assert {(r.period, r.period_start, r.period_end) for r in rows} == {("1_week", dt.date(2026, 3, 11), dt.date(2026, 3, 17))}
    of_two = W.period_filter(history.where("athlete_id = 2"), "all", AS_OF).collect()
    assert [(r.seq, r.period_start, r.period_end) for r in of_two] == [(7, dt.date(2024, 1, 31), dt.date(2024, 1, 31))]


def test_tables_number_rows_newest_first_with_ties_by_arrival(history):
    page = W.performance_page(history, ["Distance"], AS_OF)
    assert ordered(page.where("athlete_id = 1"), "position", "seq", "shown", "total") == [
        (1, 2, 6, 7), (2, 1, 6, 7), (3, 3, 6, 7), (4, 8, 6, 7), (5, 4, 6, 7), (6, 5, 6, 7)]
    table = W.history_table(history, "2026-03-11", "2026-03-17")
    assert ordered(table, "position", "seq", "shown", "total") == [(1, 1, 3, 7), (2, 3, 3, 7), (3, 8, 3, 7)]


def test_points_skip_nulls_and_keep_field_order(history):
    points = W.timeseries_points(history, ["Heart_Rate", "Distance"], "2026-03-10", "2026-03-11")
    assert [(r.position, r.seq, r.field, r.value) for r in points.orderBy("position").collect()] == [
        (1, 4, "Heart_Rate", 0.0), (2, 4, "Distance", 4.0), (3, 3, "Heart_Rate", 110.0), (4, 8, "Heart_Rate", 115.0), (5, 8, "Distance", 3.0)]


def test_export_is_oldest_first(history):
    rows = W.history_export_rows(history.where("athlete_id = 1")).orderBy("position").collect()
    assert [r.Distance for r in rows] == [1.0, 9.0, 4.0, None, 3.0, 5.0, 7.0]


def test_all_periods_agree_with_each_alone(history):
    together = {(r.athlete_id, r.period): r.asDict() for r in W.all_period_stats(history, AS_OF).collect()}
    assert len(together) == 18
    for period in ("1_week", "begin_month", "current_year", "last_1_year", "all"):
        for row in W.period_stats(history, period, AS_OF).collect():
            both = row.asDict().keys() & together[row.athlete_id, period].keys()
            assert len(both) > 4 and all(row[k] == together[row.athlete_id, period][k] for k in both)


def test_several_metrics_agree_with_each_alone(history):
    together = W.multi_metric_breakdown(history, ["Distance", "Heart_Rate"], "1_month", AS_OF)
    keys = ("athlete_id", "bucket_date", "value", "workouts", "label")
    for metric in ("Distance", "Heart_Rate"):
        assert ordered(together.where(f"metric = '{metric}'"), *keys) == ordered(W.metric_breakdown(history, metric, "1_month", AS_OF), *keys)


def test_facets_rank_dates_down_and_values_up(history):
    rows = W.facet_values(history.where("athlete_id = 1")).collect()
    dates = sorted((r["rank"], r.date_value) for r in rows if r.date_value)
    assert [d for _, d in dates] == [dt.date(2026, 3, 17), dt.date(2026, 3, 11), dt.date(2026, 3, 10), dt.date(2025, 3, 17), dt.date(2025, 3, 16)]
    levels = sorted((r["rank"], r.num_value) for r in rows if r["column"] == "Level")
    assert levels == [(1, 1.0), (2, 2.0), (3, 3.0), (4, 4.0), (5, 5.0)]


def test_field_summary_and_legend(history):
    rows = {r.field: tuple(r)[2:] for r in W.field_summary(history, ["Distance", "RPM"], "2026-03-10", "2026-03-17").where("athlete_id = 1").collect()}
    assert rows == {"Distance": (4, 4.0, 3.0, 5.0), "RPM": (4, 64.0, 60.0, 70.0)}
    idle = W.field_summary(history, ["RPM"], "2026-03-10", "2026-03-17").where("athlete_id = 2").first()
    assert tuple(idle)[2:] == (0, None, None, None)
    legend = W.series_legend_stats(history, ["Distance", "Heart_Rate"], "2026-03-10", "2026-03-17")
    assert ordered(legend, "athlete_id", "field", "points", "min", "max", "mean", "last") == [
        (1, "Distance", 3, 3.0, 5.0, 4.0, 5.0), (1, "Heart_Rate", 3, 0.0, 115.0, 75.0, 115.0)]


def test_performance_series_defaults_and_start(history):
    assert W.performance_series(history, ["Nope"], AS_OF).columns[3:] == ["distance", "avg_speed", "workout_time"]
    series = W.performance_series(history, ["Level", "Nope", "Level"], AS_OF)
    assert series.columns == ["seq", "athlete_id", "workout_date", "level"]
    assert {r.seq for r in series.collect()} == {1, 2, 3, 4, 5, 8}


def test_field_select_keeps_request_order(history):
    assert W.field_select(history, ["RPM", "Distance"], "strict").columns[-2:] == ["rpm", "distance"]


def test_facets_combine_with_and(history):
    chosen = W.facet_filter(history, ["2026-03-17", "2026-03-10"], {"Level": 3.0})
    assert {r.seq for r in chosen.collect()} == {1, 2}
    assert {r.seq for r in W.facet_filter(history, ["2026-03-11"], {}).collect()} == {3, 8}


def test_pages_put_their_parts_side_by_side(history):
    home = {r.athlete_id: r.asDict() for r in W.home_overview(history, AS_OF).collect()}
    for part in (W.history_overview(history, AS_OF), W.summary_cards(history, AS_OF)):
        for row in part.collect():
            assert row.asDict().items() <= home[row.athlete_id].items()
    details = {r.athlete_id: r.asDict() for r in W.details_report(history, "1_week", AS_OF).collect()}
    assert details[1]["period_start"] == dt.date(2026, 3, 11) and details.keys() == {1, 2}
    page = {r.athlete_id: r for r in W.workout_details_page(history, "1_week", ["Distance"], AS_OF).collect()}
    assert [(c.bucket_date, c.value) for c in sorted(page[1].charts, key=lambda c: c.bucket_date)] == [
        (dt.date(2026, 3, 11), 3.0), (dt.date(2026, 3, 17), 5.0)]


@pytest.mark.parametrize("period", ["1_week", "3_months", "all"])
def test_details_page_equals_its_parts_from_one_scan(history, period):
    page = W.workout_details_page(history, period, None, AS_OF)
    report = W.details_report(history, period, AS_OF)
    assert ordered(page, *report.columns) == ordered(report, *report.columns)
    charts = W.multi_metric_breakdown(history, None, period, AS_OF)
    points = [(r.athlete_id, *c) for r in page.collect() for c in r.charts]
    assert sorted(points) == ordered(charts, "athlete_id", "metric", "bucket_date", "label", "value", "workouts")
    assert W.workout_details_page(history, period, ["Nope"], AS_OF).first().charts == []
    if period != "all":  # whose bounds come from the rows themselves
        assert page._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1


def test_facets_put_nulls_last(spark, history):
    rows = W.facet_values(history).where("athlete_id = 1 AND column = 'Heart_Rate'").collect()
    assert [r.num_value for r in sorted(rows, key=lambda r: r["rank"])] == [0.0, 100.0, 110.0, 115.0, 120.0, 130.0, None]
