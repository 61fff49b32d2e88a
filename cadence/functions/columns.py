"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadence.functions.catalog import as_date

# White space as Python's str.isspace sees it (Spark's trim removes only spaces).
WS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"

# A finite decimal literal: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  Anything else (NaN, 1d, 1,234.5, n/a) is not a number.
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove surrounding white space."""
    return F.regexp_replace(col_(c), f"^{WS}+|{WS}+$", "")


def parse_decimal(c) -> Column:
    """Trimmed text as a double when it is a finite decimal literal, else null."""
    text = strip_ws(col_(c).cast("string"))
    value = F.when(text.rlike(DECIMAL_LITERAL), text.try_cast("double"))
    # Literals such as 1e999 overflow to infinity: they are not finite numbers.
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def midnight(value) -> Column:
    """A date parameter, or a DATE column, as TIMESTAMP_NTZ at 00:00 (no zone involved)."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    return F.lit(as_date(value)).cast("timestamp_ntz")


def week_start(d) -> Column:
    """The Sunday on or before a date (a Sunday is its own week start)."""
    d = col_(d)
    return F.date_sub(d, F.dayofweek(d) - 1)


def bucket_date(ts, granularity: str) -> Column:
    """Calendar bucket of a timestamp at a daily, weekly or monthly grain."""
    day = F.to_date(col_(ts))
    if granularity == "daily":
        return day
    if granularity == "weekly":
        return week_start(day)
    if granularity == "monthly":
        return F.trunc(day, "month")
    raise ValueError(f"unknown granularity {granularity!r}")


def bucket_label(bucket, granularity) -> Column:
    """Axis label of a bucket: 'Mar 8', 'Mar 8 - Mar 14' or 'Mar 2026'.

    granularity may be a Python string or a string column.
    """
    b = col_(bucket)
    daily = F.date_format(b, "MMM d")
    weekly = F.concat(daily, F.lit(" - "), F.date_format(F.date_add(b, 6), "MMM d"))
    monthly = F.date_format(b, "MMM yyyy")
    if isinstance(granularity, str):
        return {"daily": daily, "weekly": weekly, "monthly": monthly}[granularity]
    g = granularity
    return F.when(g == "daily", daily).when(g == "weekly", weekly).when(g == "monthly", monthly)


def format_distance(c) -> Column:
    """One decimal, ties to even on the exact binary value, no separators, no final '.0'."""
    text = F.regexp_replace(F.format_number(col_(c), 1), ",", "")
    return F.regexp_replace(text, r"\.0$", "")


def format_minutes(c) -> Column:
    """Minutes as '1h 5m', '1h', '45m' or '0m'; truncates first, then floor-divides."""
    t = col_(c).cast("bigint")
    h = F.floor(t / F.lit(60)).cast("bigint")
    m = t - h * 60
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when((h != 0) & (m != 0), F.format_string("%dh %dm", h, m))
        .when(h != 0, F.format_string("%dh", h))
        .otherwise(F.format_string("%dm", m))
    )


def iso_z(ts) -> Column:
    """TIMESTAMP_NTZ as yyyy-MM-ddTHH:mm:ss followed by a literal Z, without zone conversion."""
    return F.date_format(col_(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")
