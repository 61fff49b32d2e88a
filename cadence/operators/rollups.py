"""Request roll-ups: counts and duration sketches for short spans, which answer for any longer window.

Counts add up, and so do sketches.  A quantile from merged sketches is a duration that really occurred, and its rank
is within `RANK_ERROR` of the one asked for, in 99 of 100 cases, however many sketches went into it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.telemetry import dedupe, is_error, window_start
from cadence.sources.part_table import PartTable

SPAN_SECONDS = 300
SKETCH_SIZE = 1_000
RANK_ERROR = 0.005

LABELS = ("method", "endpoint", "status_code")
COLUMNS = "span timestamp_ntz, method string, endpoint string, status_code string, requests long, seconds double, durations binary, arrived timestamp_ntz"


def request_spans(requests: DataFrame) -> DataFrame:
    """Per span and label set: requests, the sum and a sketch of their durations, and when the last of them arrived."""
    rows = dedupe(requests, "request_id").groupBy(window_start("ts", SPAN_SECONDS).alias("span"), *LABELS)
    return rows.agg(
        F.count(F.lit(1)).alias("requests"), F.sum("duration_s").alias("seconds"),
        F.kll_sketch_agg_double("duration_s", F.lit(SKETCH_SIZE)).alias("durations"), F.max("ingested_at").alias("arrived"),
    )


def rollup_table(spark, path: str) -> PartTable:
    """Where roll-ups are kept, in parts by day."""
    return PartTable(spark, path, COLUMNS, F.date_format("span", "yyyy-MM-dd"))


def update_rollup(table: PartTable, requests: DataFrame) -> list[str]:
    """Roll up the days for which requests have arrived since the last update, again or for the first time.

    Returns those days.  Only they are read whole, since a late copy of a request can only be told beside the first.
    A request must arrive later than all that an update has seen; filters on arrival and time reach the scan.
    """
    seen = table.read().agg(F.max("arrived")).first()[0]
    new = requests if seen is None else requests.where(F.col("ingested_at") > F.lit(seen))
    days = sorted(r.day for r in new.select(F.to_date("ts").alias("day")).distinct().collect())
    if days:
        ts = F.col("ts")
        midnights = [F.lit(day).cast("timestamp_ntz") for day in days]
        touched = reduce(or_, ((ts >= start) & (ts < start + F.make_dt_interval(F.lit(1))) for start in midnights))
        table.replace(request_spans(requests.where(touched)), [day.isoformat() for day in days])
    return [day.isoformat() for day in days]


def requests_per_window(spans: DataFrame, seconds: int, by: Sequence[str] = ("endpoint",), quantiles: Sequence[float] = (0.5, 0.95, 0.99)) -> DataFrame:
    """Per window and group: requests, error share, mean duration and duration quantiles (p50, ...), from spans alone.

    A window must be a whole number of spans long.
    """
    if seconds % SPAN_SECONDS:
        raise ValueError(f"windows must be multiples of {SPAN_SECONDS} seconds")
    timed = F.kll_sketch_get_n_double("durations") > 0
    merged = spans.groupBy(window_start("span", seconds).alias("window_start"), *by).agg(
        F.sum("requests").alias("requests"),
        F.coalesce(F.sum(F.when(is_error(F.col("status_code")), F.col("requests"))), F.lit(0)).alias("errors"),
        F.sum("seconds").alias("seconds"), F.kll_merge_agg_double(F.when(timed, F.col("durations"))).alias("sketch"),
    )
    n = F.kll_sketch_get_n_double("sketch")
    return merged.select(
        "window_start", *by, "requests", (F.lit(100.0) * F.col("errors") / F.col("requests")).alias("error_pct"),
        F.try_divide("seconds", n).alias("mean_seconds"),
        *(F.when(n > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias(f"p{100 * q:g}") for q in quantiles),
    )
