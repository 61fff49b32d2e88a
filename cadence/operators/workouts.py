"""Workout-history operators: filters, reshaping, summaries and calendar roll-ups.

Every function takes the persisted history (columns ``seq, athlete_id,
workout_date`` and the seven lower-case metrics) and returns a lazy DataFrame.
Results are computed per ``athlete_id``.  Per-athlete outputs that must list
idle athletes use conditional aggregates over the whole table instead of a
filter followed by a join, so each is one scan and one shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.catalog import (
    BY_NAME,
    DATE_HEADER,
    HISTORY_COLUMNS,
    METRICS,
    PERIODS,
    as_date,
    one_calendar_year_before,
    performance_fields,
    period_named,
    select_fields,
)
from cadence.functions.columns import (
    bucket_date,
    bucket_label,
    format_distance,
    format_minutes,
    iso_z,
    midnight,
)
from cadence.operators.ranking import number_rows

KEY = "athlete_id"


def _wd() -> Column:
    return F.col("workout_date")


def _month() -> Column:
    """A workout's month: what row numbering counts an athlete's rows by."""
    return F.trunc(_wd(), "month")


# ---------------------------------------------------------------- filters


def in_date_range(start=None, end=None) -> Column:
    """Inclusive range on workout_date; a date bound is that day's midnight; None is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (_wd() >= midnight(start))
    if end is not None:
        cond = cond & (_wd() <= midnight(end))
    return cond


def date_range_filter(history: DataFrame, start=None, end=None) -> DataFrame:
    """Rows whose workout timestamp lies in [start 00:00, end 00:00]."""
    return history.where(in_date_range(start, end))


def with_period(history: DataFrame, period, as_of) -> DataFrame:
    """Attach period, period_start, period_end and an in_period flag to every row.

    Fixed periods end at as_of.  'all' spans each athlete's first to last workout
    date; its bounds come from a per-athlete aggregate joined back (one row per
    athlete, so the adaptive planner broadcasts it when it is small).
    """
    p = period_named(period)
    if p.first_day is None:
        bounds = history.groupBy(KEY).agg(
            F.to_date(F.min("workout_date")).alias("period_start"),
            F.to_date(F.max("workout_date")).alias("period_end"),
        )
        out = history.join(bounds, KEY, "inner")
    else:
        start, end = p.bounds(as_of)
        out = history.withColumn("period_start", F.lit(start)).withColumn("period_end", F.lit(end))
    inside = (_wd() >= midnight(F.col("period_start"))) & (_wd() <= midnight(F.col("period_end")))
    return out.withColumn("period", F.lit(p.name)).withColumn("in_period", inside)


def period_filter(history: DataFrame, period="3_months", as_of="2026-03-17") -> DataFrame:
    """Rows inside one named period, with the canonical name and its bounds."""
    out = with_period(history, period, as_of).where(F.col("in_period"))
    return out.select(*HISTORY_COLUMNS, "period", "period_start", "period_end")


def field_select(history: DataFrame, fields=None, mode: str = "strict") -> DataFrame:
    """Project requested metrics in request order under a strict or lenient allow-list."""
    chosen = select_fields(fields, mode)
    return history.select("seq", KEY, "workout_date", *[m.column for m in chosen])


def performance_series(history: DataFrame, fields=None, as_of="2026-03-17") -> DataFrame:
    """Unaggregated series since one calendar year before as_of, with no upper bound."""
    chosen = performance_fields(fields)
    since = one_calendar_year_before(as_of)
    return history.where(_wd() >= midnight(since)).select(
        "seq", KEY, "workout_date", *[m.column for m in chosen]
    )


def facet_filter(history: DataFrame, dates=(), choices=None) -> DataFrame:
    """AND of: calendar date in ``dates`` (if any) and, per chosen metric, an exact typed match.

    ``choices`` maps a metric (original or column name) to one value; None
    selects rows where that metric is null.
    """
    cond = F.lit(True)
    dates = [as_date(d) for d in (dates or [])]
    if dates:
        cond = cond & F.to_date(_wd()).isin(dates)
    for name, value in (choices or {}).items():
        column = BY_NAME[name].column if name in BY_NAME else name
        if column not in HISTORY_COLUMNS[3:]:
            raise ValueError(f"unknown metric {name!r}")
        target = F.lit(None).cast("double") if value is None else F.lit(float(value))
        cond = cond & F.col(column).eqNullSafe(target)
    return history.where(cond)


def _unpivot_fields(df: DataFrame, chosen, keep_cols) -> DataFrame:
    """(keep_cols..., field, field_index, value) for each chosen metric, nulls skipped."""
    entries = F.array(
        *[
            F.struct(
                F.lit(m.name).alias("field"),
                F.lit(i).alias("field_index"),
                F.col(m.column).alias("value"),
            )
            for i, m in enumerate(chosen)
        ]
    )
    long = df.select(*keep_cols, F.inline(entries))
    return long.where(F.col("value").isNotNull())


def timeseries_points(history: DataFrame, fields=("Distance", "Avg_Speed"), start="2026-01-01",
                      end="2026-03-17") -> DataFrame:
    """Long (time, field, value) points, nulls skipped, numbered by date, seq and field order."""
    chosen = select_fields(fields, "strict")
    kept = history.where(in_date_range(start, end))
    long = _unpivot_fields(kept, chosen, [KEY, "seq", "workout_date"])
    numbered = number_rows(
        long, [KEY], _month(), [_wd().asc(), F.col("seq").asc(), F.col("field_index").asc()]
    )
    return numbered.select(
        KEY, "seq", "field", iso_z("workout_date").alias("time"), "value", "position"
    )


def calendar_bucket(history: DataFrame, period="3_months") -> DataFrame:
    """Attach the day, Sunday-start week or month bucket chosen by the period's grain."""
    grain = period_named(period).grain
    return history.select(
        "seq", KEY, "workout_date", F.lit(grain).alias("granularity"),
        bucket_date("workout_date", grain).alias("bucket_date"),
    )


def series_labels(history: DataFrame) -> DataFrame:
    """Axis labels for every day, week and month bucket that holds workouts."""
    days = history.select(F.to_date(_wd()).alias("d")).distinct()
    grains = F.array(
        *[
            F.struct(F.lit(g).alias("granularity"), bucket_date(F.col("d"), g).alias("bucket_date"))
            for g in ("daily", "weekly", "monthly")
        ]
    )
    buckets = days.select(F.inline(grains)).distinct()
    return buckets.select(
        "granularity", "bucket_date", bucket_label(F.col("bucket_date"), F.col("granularity")).alias("label")
    )


# ---------------------------------------------------------------- summaries


def _zsum(cond: Column, c: str) -> Column:
    """Sum of a metric over rows meeting cond, nulls as 0, 0 when none qualify."""
    return F.sum(F.when(cond, F.coalesce(F.col(c), F.lit(0.0))).otherwise(F.lit(0.0)))


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def _window_cond(days: int, as_of) -> Column:
    start = as_date(as_of) - dt.timedelta(days=max(int(days) - 1, 0))
    return in_date_range(start, as_of)


def _window_aggs(days: int, as_of, suffix: str = ""):
    cond = _window_cond(days, as_of)
    return [
        _count_if(cond).alias(f"workouts{suffix}"),
        _zsum(cond, "distance").alias(f"distance{suffix}"),
        _zsum(cond, "workout_time").cast("bigint").alias(f"minutes{suffix}"),
    ]


def window_summary(history: DataFrame, days: int = 30, as_of="2026-03-17") -> DataFrame:
    """Per athlete: workouts, distance and whole minutes over the last N days, today included."""
    return history.groupBy(KEY).agg(*_window_aggs(days, as_of))


def _card_aggs(as_of):
    return _window_aggs(30, as_of, "_30") + _window_aggs(365, as_of, "_365")


def _card_columns():
    return [
        "workouts_30",
        format_distance("distance_30").alias("distance_30"),
        format_minutes("minutes_30").alias("time_30"),
        "workouts_365",
        format_distance("distance_365").alias("distance_365"),
        format_minutes("minutes_365").alias("time_365"),
    ]


def summary_cards(history: DataFrame, as_of="2026-03-17") -> DataFrame:
    """Per athlete, the 30- and 365-day cards in one aggregate, formatted for display."""
    agg = history.groupBy(KEY).agg(*_card_aggs(as_of))
    return agg.select(KEY, *_card_columns())


def _overview_aggs():
    return [
        F.count(F.lit(1)).alias("workouts"),
        F.to_date(F.min("workout_date")).alias("first_date"),
        F.to_date(F.max("workout_date")).alias("last_date"),
    ]


def history_overview(history: DataFrame, as_of="2026-03-17") -> DataFrame:
    """Per athlete: workouts, first and last date, days since the last workout."""
    agg = history.groupBy(KEY).agg(*_overview_aggs())
    return agg.withColumn("days_since", F.datediff(F.lit(as_date(as_of)), F.col("last_date")))


def home_overview(history: DataFrame, as_of="2026-03-17") -> DataFrame:
    """Overview counts and dates plus both summary cards, from one aggregate."""
    agg = history.groupBy(KEY).agg(*_overview_aggs(), *_card_aggs(as_of))
    return agg.select(
        KEY, "workouts", "first_date", "last_date",
        F.datediff(F.lit(as_date(as_of)), F.col("last_date")).alias("days_since"),
        *_card_columns(),
    )


def _stats_aggs(cond: Column, prefix: str = ""):
    """Period statistics: count, totals with null as 0, mean speed (0 when none)."""
    return [
        _count_if(cond).alias(f"{prefix}workouts"),
        _zsum(cond, "distance").alias(f"{prefix}total_distance"),
        _zsum(cond, "workout_time").alias(f"{prefix}total_minutes"),
        _zsum(cond, "total_calories").alias(f"{prefix}total_calories"),
        F.coalesce(F.avg(F.when(cond, F.col("avg_speed"))), F.lit(0.0)).alias(f"{prefix}avg_speed"),
    ]


CHART_POINTS = "array<struct<metric:string,bucket_date:date,label:string,value:double,workouts:bigint>>"
STATS = ("workouts", "total_distance", "total_minutes", "total_calories", "avg_speed")


def _lifetime_aggs(prefix: str = ""):
    return _stats_aggs(F.lit(True), prefix) + [
        F.to_date(F.min("workout_date")).alias("first_date"),
        F.to_date(F.max("workout_date")).alias("latest_date"),
        F.max(F.coalesce(F.col("distance"), F.lit(0.0))).alias("best_distance"),
        F.max(F.coalesce(F.col("workout_time"), F.lit(0.0))).alias("longest_minutes"),
    ]


def period_stats(history: DataFrame, period="1_month", as_of="2026-03-17") -> DataFrame:
    """Per athlete, statistics of one named period; zeros for athletes without rows in it."""
    framed = with_period(history, period, as_of)
    return framed.groupBy(KEY).agg(*_stats_aggs(F.col("in_period")))


def lifetime_stats(history: DataFrame) -> DataFrame:
    """Per athlete, statistics over all rows plus first/latest date and bests."""
    return history.groupBy(KEY).agg(*_lifetime_aggs())


def details_report(history: DataFrame, period="all", as_of="2026-03-17") -> DataFrame:
    """Period bounds and statistics beside lifetime statistics, one aggregate per athlete."""
    framed = with_period(history, period, as_of)
    agg = framed.groupBy(KEY, "period", "period_start", "period_end").agg(
        *_stats_aggs(F.col("in_period"), "p_"), *_lifetime_aggs("l_")
    )
    return agg.select(
        KEY, "period", "period_start", "period_end",
        *[f"p_{s}" for s in STATS], *[f"l_{s}" for s in STATS],
        "first_date", "latest_date", "best_distance", "longest_minutes",
    )


def all_period_stats(history: DataFrame, as_of="2026-03-17") -> DataFrame:
    """Bounds and statistics of all nine periods per athlete, from one aggregate."""
    bounds = history.groupBy(KEY).agg(
        F.to_date(F.min("workout_date")).alias("_all_start"),
        F.to_date(F.max("workout_date")).alias("_all_end"),
    )
    framed = history.join(bounds, KEY, "inner")
    aggs, entries = [], []
    for i, p in enumerate(PERIODS):
        if p.first_day is None:
            start_c, end_c = F.col("_all_start"), F.col("_all_end")
        else:
            s, e = p.bounds(as_of)
            start_c, end_c = F.lit(s), F.lit(e)
        cond = (_wd() >= midnight(start_c)) & (_wd() <= midnight(end_c))
        aggs += _stats_aggs(cond, f"p{i}_")
        entries.append(
            F.struct(
                F.lit(p.name).alias("period"),
                start_c.alias("period_start"),
                end_c.alias("period_end"),
                *[F.col(f"p{i}_{s}").alias(s) for s in STATS],
            )
        )
    agg = framed.groupBy(KEY, "_all_start", "_all_end").agg(*aggs)
    return agg.select(KEY, F.inline(F.array(*entries)))


def field_summary(history: DataFrame, fields=None, start="2026-01-01", end="2026-03-17") -> DataFrame:
    """Per athlete and chosen field: rows in range, and mean/min/max of non-null values."""
    chosen = select_fields(fields, "strict")
    cond = in_date_range(start, end)
    aggs = [_count_if(cond).alias("_count")]
    for i, m in enumerate(chosen):
        v = F.when(cond, F.col(m.column))
        aggs += [F.avg(v).alias(f"_mean{i}"), F.min(v).alias(f"_min{i}"), F.max(v).alias(f"_max{i}")]
    agg = history.groupBy(KEY).agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(m.name).alias("field"),
                F.col("_count").alias("count"),
                F.col(f"_mean{i}").alias("mean"),
                F.col(f"_min{i}").alias("min"),
                F.col(f"_max{i}").alias("max"),
            )
            for i, m in enumerate(chosen)
        ]
    )
    return agg.select(KEY, F.inline(entries))


def series_legend_stats(history: DataFrame, fields=("Distance", "Heart_Rate"), start="2026-01-01",
                        end="2026-03-17") -> DataFrame:
    """Per athlete and field: point count, min, max, mean and the latest point's value."""
    chosen = select_fields(fields, "strict")
    cond = in_date_range(start, end)
    order = F.struct(F.col("workout_date"), F.col("seq"))
    aggs = []
    for i, m in enumerate(chosen):
        point = cond & F.col(m.column).isNotNull()
        v = F.when(point, F.col(m.column))
        aggs += [
            F.count(v).alias(f"_n{i}"), F.min(v).alias(f"_min{i}"), F.max(v).alias(f"_max{i}"),
            F.avg(v).alias(f"_mean{i}"), F.max_by(v, F.when(point, order)).alias(f"_last{i}"),
        ]
    agg = history.groupBy(KEY).agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(m.name).alias("field"), F.col(f"_n{i}").alias("points"),
                F.col(f"_min{i}").alias("min"), F.col(f"_max{i}").alias("max"),
                F.col(f"_mean{i}").alias("mean"), F.col(f"_last{i}").alias("last"),
            )
            for i, m in enumerate(chosen)
        ]
    )
    return agg.select(KEY, F.inline(entries)).where(F.col("points") > 0)


# ---------------------------------------------------------------- calendar roll-ups


def _breakdown_aggs(metric, i: int):
    c = F.col(metric.column)
    if metric.rollup == "sum":
        return [F.sum(F.coalesce(c, F.lit(0.0))).alias(f"_v{i}"), F.count(F.lit(1)).alias(f"_n{i}")]
    return [F.avg(c).alias(f"_v{i}"), F.count(c).alias(f"_n{i}")]


def _bucketed(history: DataFrame, period, as_of) -> tuple[DataFrame, str]:
    grain = period_named(period).grain
    rows = with_period(history, period, as_of).where(F.col("in_period"))
    return rows.withColumn("bucket_date", bucket_date("workout_date", grain)), grain


def metric_breakdown(history: DataFrame, metric="Heart_Rate", period="3_months",
                     as_of="2026-03-17") -> DataFrame:
    """Per athlete and bucket: the metric's sum (null as 0) or mean (non-null only) and a count."""
    if metric not in BY_NAME:
        return multi_metric_breakdown(history, [], period, as_of).drop("metric")
    return multi_metric_breakdown(history, [metric], period, as_of).drop("metric")


def multi_metric_breakdown(history: DataFrame, fields=("Distance", "RPM", "Bogus"),
                           period="5_months", as_of="2026-03-17") -> DataFrame:
    """metric_breakdown for every chosen metric from one grouped aggregate."""
    chosen = select_fields(fields, "lenient")
    rows, grain = _bucketed(history, period, as_of)
    if not chosen:
        return rows.select(
            KEY, F.lit(None).cast("string").alias("metric"), "bucket_date",
            F.lit(None).cast("string").alias("label"), F.lit(None).cast("double").alias("value"),
            F.lit(None).cast("bigint").alias("workouts"),
        ).where(F.lit(False))
    aggs = [a for i, m in enumerate(chosen) for a in _breakdown_aggs(m, i)]
    agg = rows.groupBy(KEY, "bucket_date").agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(m.name).alias("metric"),
                F.col(f"_v{i}").alias("value"),
                F.col(f"_n{i}").alias("workouts"),
            )
            for i, m in enumerate(chosen)
        ]
    )
    long = agg.select(KEY, "bucket_date", F.inline(entries)).where(F.col("workouts") > 0)
    return long.select(
        KEY, "metric", "bucket_date", bucket_label(F.col("bucket_date"), grain).alias("label"),
        "value", "workouts",
    )


def weekly_distance_by_athlete(history: DataFrame, as_of="2026-03-17") -> DataFrame:
    """Weekly (Sunday-start) distance per athlete over the last three months."""
    return metric_breakdown(history, "Distance", "3_months", as_of)


def workout_details_page(history: DataFrame, period="3_months", fields=None,
                         as_of="2026-03-17") -> DataFrame:
    """The period details view per athlete: details_report plus every chosen metric's buckets, from one scan.

    Rows are summed up per athlete and bucket, those outside the period as one bucket without a date.  Everything on
    the page follows from these sums, so neither the statistics nor the charts see raw rows.
    """
    grain, chosen = period_named(period).grain, select_fields(fields, "lenient")
    athlete = [KEY, "period", "period_start", "period_end"]
    bucket = F.when(F.col("in_period"), bucket_date("workout_date", grain)).alias("bucket_date")
    sums = with_period(history, period, as_of).groupBy(*athlete, bucket).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(m.column).alias(f"sum_{m.column}") for m in METRICS],
        *[F.count(m.column).alias(f"n_{m.column}") for m in METRICS],
        F.min("workout_date").alias("first"), F.max("workout_date").alias("latest"),
        *[F.max(F.coalesce(F.col(c), F.lit(0.0))).alias(f"most_{c}") for c in ("distance", "workout_time")],
    )

    def point(m) -> Column:
        total, n = F.col(f"sum_{m.column}"), F.col(f"n_{m.column}")
        value, workouts = (F.coalesce(total, F.lit(0.0)), F.col("rows")) if m.rollup == "sum" else (F.try_divide(total, n), n)
        label = bucket_label(F.col("bucket_date"), grain)
        return F.struct(F.lit(m.name).alias("metric"), "bucket_date", label.alias("label"), value.alias("value"), workouts.alias("workouts"))

    def stats(prefix: str, counted: Column) -> list[Column]:
        total = lambda c: F.coalesce(F.sum(F.when(counted, F.col(c))), F.lit(0))
        return [
            total("rows").alias(f"{prefix}workouts"), total("sum_distance").alias(f"{prefix}total_distance"),
            total("sum_workout_time").alias(f"{prefix}total_minutes"), total("sum_total_calories").alias(f"{prefix}total_calories"),
            F.coalesce(F.try_divide(total("sum_avg_speed"), total("n_avg_speed")), F.lit(0.0)).alias(f"{prefix}avg_speed"),
        ]

    in_period = F.col("bucket_date").isNotNull()
    points = F.filter(F.array(*map(point, chosen)), lambda p: p.workouts > 0) if chosen else F.array().cast(CHART_POINTS)
    return sums.groupBy(*athlete).agg(
        *stats("p_", in_period), *stats("l_", F.lit(True)),
        F.to_date(F.min("first")).alias("first_date"), F.to_date(F.max("latest")).alias("latest_date"),
        F.max("most_distance").alias("best_distance"), F.max("most_workout_time").alias("longest_minutes"),
        F.sort_array(F.flatten(F.collect_list(F.when(in_period, points)))).alias("charts"),
    )


# ---------------------------------------------------------------- lists and tables


def facet_values(history: DataFrame) -> DataFrame:
    """Distinct date and metric values per athlete, ranked for filter drop-downs.

    Values are made distinct first, and numbered by month or by whole number, so no task ranks all values of a column.
    """
    entries = F.array(
        F.struct(
            F.lit(DATE_HEADER).alias("column"), F.to_date(_wd()).alias("date_value"), F.lit(None).cast("double").alias("num_value"),
        ),
        *[
            F.struct(F.lit(m.name).alias("column"), F.lit(None).cast("date").alias("date_value"), F.col(m.column).alias("num_value"))
            for m in METRICS
        ],
    )
    distinct = history.select(KEY, F.inline(entries)).distinct()
    months_back = -12.0 * F.year("date_value") - F.month("date_value")
    chunk = F.coalesce(months_back, F.rint("num_value"), F.lit(float("nan")))  # nulls come last, and so does NaN
    order = [F.col("date_value").desc_nulls_last(), F.col("num_value").asc_nulls_last()]
    return number_rows(distinct, [KEY, "column"], chunk, order, "rank").withColumn("rank", F.col("rank").cast("int"))


def _with_counts(kept: DataFrame, history: DataFrame, kept_cond: Column) -> DataFrame:
    counts = history.groupBy(KEY).agg(
        _count_if(kept_cond).alias("shown"), F.count(F.lit(1)).alias("total")
    )
    return kept.join(counts, KEY, "inner")


def history_table(history: DataFrame, start="2025-03-17", end=None) -> DataFrame:
    """Rows of a date range newest first per athlete, with shown and total counts."""
    cond = in_date_range(start, end)
    kept = number_rows(history.where(cond), [KEY], _month(), [_wd().desc(), F.col("seq").asc()], descending=True)
    out = _with_counts(kept, history, cond)
    return out.select(*HISTORY_COLUMNS, "position", "shown", "total")


def performance_page(history: DataFrame, fields=None, as_of="2026-03-17") -> DataFrame:
    """The one-year performance table per athlete, newest first, with shown and total counts."""
    chosen = performance_fields(fields)
    cond = _wd() >= midnight(one_calendar_year_before(as_of))
    cols = ["seq", KEY, "workout_date", *[m.column for m in chosen]]
    kept = number_rows(history.where(cond).select(*cols), [KEY], _month(), [_wd().desc(), F.col("seq").asc()], descending=True)
    out = _with_counts(kept, history, cond)
    return out.select(*cols, "position", "shown", "total")


def recent_workouts(history: DataFrame, as_of="2026-03-17") -> DataFrame:
    """Workouts of the last 30 days per athlete, newest first, as display strings."""
    kept = history.where(_window_cond(30, as_of))
    numbered = number_rows(kept, [KEY], _month(), [_wd().desc(), F.col("seq").desc()], descending=True)
    return numbered.select(
        KEY, "seq", "position",
        F.date_format(_wd(), "yyyy-MM-dd").alias("date"),
        format_minutes("workout_time").alias("time"),
        format_distance("distance").alias("distance"),
        format_distance("avg_speed").alias("average_speed"),
        format_distance("total_calories").alias("total_calories"),
    )


def history_export_rows(history: DataFrame) -> DataFrame:
    """History rows with original header names, numbered oldest first per athlete."""
    numbered = number_rows(history, [KEY], _month(), [_wd().asc(), F.col("seq").asc()])
    return numbered.select(
        KEY, "position", _wd().alias(DATE_HEADER), *[F.col(m.column).alias(m.name) for m in METRICS]
    )
