"""The workout metric catalogue, named reporting periods and field selection.

These are driver-side argument rules: they turn user-facing names into column
lists and literal bounds before any Spark job is planned.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from dataclasses import dataclass


@dataclass(frozen=True)
class Metric:
    name: str  # name in CSV headers, API requests and dashboard series
    column: str  # lower-case column name inside DataFrames
    rollup: str  # "sum" or "mean" when a calendar bucket is summarised
    label: str  # chart legend label
    axis: str  # chart axis title


# The seven workout metrics in their canonical order, with bucket roll-up,
# legend label and axis title.
METRICS: tuple[Metric, ...] = (
    Metric("Distance", "distance", "sum", "Distance", "Distance"),
    Metric("Avg_Speed", "avg_speed", "mean", "Avg Speed", "Avg Speed"),
    Metric("Workout_Time", "workout_time", "sum", "Workout Time", "Minutes"),
    Metric("Total_Calories", "total_calories", "sum", "Total Calories", "Calories"),
    Metric("Heart_Rate", "heart_rate", "mean", "Heart Rate", "BPM"),
    Metric("RPM", "rpm", "mean", "RPM", "RPM"),
    Metric("Level", "level", "mean", "Level", "Level"),
)
BY_NAME = {m.name: m for m in METRICS}
METRIC_COLUMNS = tuple(m.column for m in METRICS)
HISTORY_COLUMNS = ("seq", "athlete_id", "workout_date") + METRIC_COLUMNS
DATE_HEADER = "Workout_Date"
CSV_HEADER = (DATE_HEADER,) + tuple(m.name for m in METRICS)

# Default metrics of the performance chart.
PERFORMANCE_DEFAULT = ("Distance", "Avg_Speed", "Workout_Time")


class UnknownFieldError(ValueError):
    """A strict field selection named a metric that does not exist."""


def _dedupe(names):
    seen, out = set(), []
    for n in names:
        if n not in seen:
            seen.add(n)
            out.append(n)
    return out


def select_fields(fields, mode: str = "strict") -> list[Metric]:
    """Resolve a requested metric list.

    strict: an unknown name raises UnknownFieldError; nothing requested means all seven.
    lenient: unknown names are dropped; None means all seven, an empty list none.
    Double quotes around a name are removed and repeats keep their first place.
    """
    if mode not in ("strict", "lenient"):
        raise ValueError(f"unknown selection mode {mode!r}")
    if fields is None:
        return list(METRICS)
    names = _dedupe(str(f).strip().strip('"') for f in fields)
    if mode == "strict":
        unknown = [n for n in names if n not in BY_NAME]
        if unknown:
            raise UnknownFieldError(f"unknown field(s): {', '.join(unknown)}")
        return [BY_NAME[n] for n in names] if names else list(METRICS)
    return [BY_NAME[n] for n in names if n in BY_NAME]


def performance_fields(fields) -> list[Metric]:
    """Fields of the performance chart: known names in request order, else the defaults."""
    chosen = _dedupe(f for f in (fields or []) if f in BY_NAME)
    if not chosen:
        chosen = list(PERFORMANCE_DEFAULT)
    return [BY_NAME[n] for n in chosen]


def as_date(value) -> dt.date:
    """Accept a date, a datetime or an ISO 'YYYY-MM-DD' string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip()[:10])


@dataclass(frozen=True)
class Period:
    """A named reporting period that ends on the report day.

    Its first day follows from the report day; "all" has none, since it begins with each athlete's first workout.
    """

    name: str
    grain: str
    first_day: Callable[[dt.date], dt.date] | None
    spellings: tuple[str, ...] = ()

    def bounds(self, as_of) -> tuple[dt.date, dt.date]:
        """First and last day."""
        if self.first_day is None:
            raise ValueError(f"{self.name!r} has a first day for each athlete")
        last = as_date(as_of)
        return self.first_day(last), last


def _days(n: int) -> Callable[[dt.date], dt.date]:
    """The first of n days that end on the given one."""
    return lambda last: last - dt.timedelta(days=n - 1)


LAST_YEAR = Period("last_1_year", "weekly", _days(365), ("last_year",))
PERIODS = (
    Period("1_week", "daily", _days(7), ("1week",)),
    Period("2_weeks", "daily", _days(14), ("2weeks",)),
    Period("1_month", "daily", _days(30), ("1month",)),
    Period("begin_month", "daily", lambda last: last.replace(day=1), ("begin_of_month", "beginning_of_month")),
    Period("3_months", "weekly", _days(90), ("3months",)),
    Period("5_months", "weekly", _days(150), ("5months",)),
    Period("current_year", "weekly", lambda last: last.replace(month=1, day=1)),
    LAST_YEAR,
    Period("all", "monthly", None, ("all_time",)),
)
_PERIOD_BY_SPELLING = {spelling: p for p in PERIODS for spelling in (p.name, *p.spellings)}


def period_named(text: str | None) -> Period:
    """The period that a user's spelling means, in any case and with any separator; the last year if none."""
    words = re.split(r"[-_ ]", (text or "").strip().lower())
    return _PERIOD_BY_SPELLING.get("_".join(words), LAST_YEAR)


def one_calendar_year_before(as_of) -> dt.date:
    """as_of minus one calendar year; 29 February maps to 28 February."""
    d = as_date(as_of)
    try:
        return d.replace(year=d.year - 1)
    except ValueError:
        return d.replace(year=d.year - 1, day=28)
