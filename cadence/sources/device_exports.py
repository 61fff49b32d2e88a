"""Device export files: the JSON workout objects embedded in free text.

An export is eight header lines followed by workout objects written one per line, pretty-printed, inside a JSON array
or wrapped in other text.  What makes a whole export invalid is decided here, since a task always holds a whole file.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Iterator

HEADER_LINES = 8
DATE_KEYS = ("Month", "Day", "Year")
TIME_KEYS = ("Hours", "Minutes")
# JSON key of each history metric, in history column order.
METRIC_KEYS = (
    ("distance", "distance"),
    ("averageSpeed", "avg_speed"),
    ("totalCalories", "total_calories"),
    ("avgHeartRate", "heart_rate"),
    ("avgRpm", "rpm"),
    ("avgLevel", "level"),
)

_DECODER = json.JSONDecoder()
_INT_TEXT = re.compile(r"\s*[+-]?[0-9]+\s*")


def body_text(content: bytes) -> str:
    """Decode UTF-8 dropping invalid bytes, drop the first eight lines, join the rest with LF."""
    text = bytes(content or b"").decode("utf-8", errors="ignore")
    return "\n".join(text.splitlines()[HEADER_LINES:])


def embedded_objects(body: str) -> Iterator[tuple[str, dict]]:
    """Yield the source text of every JSON object found by scanning from each '{'.

    A successful decode resumes after the object (nested objects are not
    emitted again); a failure resumes one character after the '{', so a
    truncated outer object lets its intact inner objects through.
    """
    pos = body.find("{")
    while pos != -1:
        try:
            value, end = _DECODER.raw_decode(body, pos)
        except (ValueError, RecursionError):
            pos = body.find("{", pos + 1)
            continue
        if isinstance(value, dict):
            yield body[pos:end], value
            pos = body.find("{", end)
        else:
            pos = body.find("{", pos + 1)


def _as_int(value) -> int | None:
    """A JSON number truncated toward zero, or an integer string; None for others and for more digits than Python reads."""
    if isinstance(value, str) and not _INT_TEXT.fullmatch(value) or not isinstance(value, (int, float, str)) or isinstance(value, bool):
        return None
    try:
        return int(value)
    except (ValueError, OverflowError):  # too long, not a number or infinite
        return None


def _minutes(time_part: dict) -> float | None:
    """The duration in minutes; None if a part is no whole number or the sum is beyond what a double holds."""
    hours, minutes = (_as_int(time_part[k]) for k in TIME_KEYS)
    if hours is None or minutes is None:
        return None
    try:
        return float(hours * 60 + minutes)
    except OverflowError:
        return None


def _day(date_part: dict) -> str | None:
    """The date as yyyy-MM-dd, with years below 100 in this century; None if there is no such day."""
    month, day, year = (_as_int(date_part[k]) for k in DATE_KEYS)
    if month is None or day is None or year is None:
        return None
    try:
        return dt.date(year + 2000 if 0 <= year < 100 else year, month, day).isoformat()
    except (ValueError, OverflowError):
        return None


def _text(value) -> str | None:
    """Numbers as text and strings as they are, to be typed in Spark; anything else counts as missing."""
    if isinstance(value, bool) or not isinstance(value, (int, float, str)):
        return None
    return value if isinstance(value, str) else repr(value)


def export_objects(content: bytes) -> list[tuple[int, str]]:
    """(ordinal, JSON text) of every object in an export."""
    return [(i, text) for i, (text, _) in enumerate(embedded_objects(body_text(content)), 1)]


def export_records(content: bytes) -> list[tuple]:
    """(ordinal, problem, date, minutes, metrics...) of each workout; of a rejected export, one record with its problem."""

    def rejected(problem: str) -> list[tuple]:
        return [(None, problem, *[None] * (2 + len(METRIC_KEYS)))]

    records = []
    for ordinal, (_, workout) in enumerate(embedded_objects(body_text(content)), 1):
        date_part, time_part = workout.get("workoutDate"), workout.get("totalWorkoutTime")
        complete = (isinstance(date_part, dict) and date_part.keys() >= set(DATE_KEYS)
                    and isinstance(time_part, dict) and time_part.keys() >= set(TIME_KEYS)
                    and all(key in workout for key, _ in METRIC_KEYS))
        if not complete:
            return rejected("missing_key")
        minutes = _minutes(time_part)
        if minutes is None:
            return rejected("bad_duration")
        records.append((ordinal, None, _day(date_part), repr(minutes), *(_text(workout[key]) for key, _ in METRIC_KEYS)))
    return records or rejected("no_objects")
