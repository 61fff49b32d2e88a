"""Service telemetry: counters, histograms, rates, error shares and latency quantiles.

Two inputs are supported.  Raw request events (one row per request) are counted
directly.  Scraped samples of cumulative counters are first turned into
reset-aware deltas (``counter_delta``); every rate, increase, ratio and
quantile is a grouped sum of those deltas over tumbling windows aligned to
1970-01-01 00:00.  Windows are ``[start, start + w)`` and a delta is credited to
its later sample.  Nothing is extrapolated to window edges.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.ranking import number_rows
from cadence.session import checkpointed

# Default histogram bucket upper bounds in seconds (inclusive), ending with +Inf.
BUCKET_BOUNDS = (0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, float("inf"))
HIGHEST_FINITE_BOUND = 10.0
LABELS = ("method", "endpoint", "status_code", "source", "action", "result", "le")
SERIES = ("instance", "metric") + LABELS
ERROR_STATUS = r"^[45][\s\S]{2}$"  # three characters, starting with 4 or 5
RATIO_FLOOR = 1e-9


def window_start(ts, seconds: int) -> Column:
    """Start of the tumbling window of ``seconds`` holding ts, aligned to the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.window(c, f"{int(seconds)} seconds").start


def dedupe(df: DataFrame, key: str) -> DataFrame:
    """Drop redelivered copies: rows equal in ``key`` are copies, keep one."""
    return df.dropDuplicates([key])


def is_error(status: Column) -> Column:
    return F.coalesce(status.rlike(ERROR_STATUS), F.lit(False))


def ratio(num: Column, den: Column) -> Column:
    """num / max(den, 1e-9); a null denominator counts as the floor."""
    return num / F.greatest(F.coalesce(den, F.lit(RATIO_FLOOR)), F.lit(RATIO_FLOOR))


# ---------------------------------------------------------------- histogram helpers


def cumulative_counts(duration: Column) -> list[Column]:
    """One aggregate per default bound: requests with duration <= bound."""
    return [
        F.count(F.when(duration <= F.lit(b), F.lit(1))) if b != float("inf") else F.count(duration)
        for b in BUCKET_BOUNDS
    ]


def quantile_from_buckets(bounds: Column, counts: Column, q: float) -> Column:
    """Interpolate the q-quantile from ascending cumulative bucket counts.

    rank = q * total, where total is the +Inf count (null when that bucket is missing).  The first bucket whose count
    reaches the rank is interpolated linearly from the previous bound (0 for
    the first bucket); if that bucket is +Inf the highest finite bound is
    returned.  A zero or missing total gives null.
    """
    pairs = F.arrays_zip(bounds.alias("b"), counts.alias("c"))
    total = F.try_element_at(F.filter(pairs, lambda x: x["b"] == F.lit(float("inf"))), F.lit(1))["c"]
    rank = F.lit(q) * total
    indexed = F.transform(pairs, lambda x, i: F.struct(i.alias("i"), x["b"].alias("b"), x["c"].alias("c")))
    hit = F.try_element_at(F.filter(indexed, lambda x: x["c"] >= rank), F.lit(1))
    prev = F.when(hit["i"] > 0, F.try_element_at(pairs, hit["i"]))  # element_at is 1-based: index i is i-1
    lo = F.coalesce(prev["b"], F.lit(0.0))
    below = F.coalesce(prev["c"].cast("double"), F.lit(0.0))
    inside = F.try_divide(rank - below, hit["c"].cast("double") - below)
    value = lo + (hit["b"] - lo) * inside
    return (
        F.when(total.isNull() | (total <= 0), F.lit(None).cast("double"))
        .when(hit["b"] == F.lit(float("inf")), F.lit(HIGHEST_FINITE_BOUND))
        .otherwise(value)
    )


def default_bounds() -> Column:
    return F.array(*[F.lit(b) for b in BUCKET_BOUNDS])


def le_bound(le: Column) -> Column:
    """Bucket bound text ('0.005' ... '10.0', '+Inf') as a double."""
    return F.when(F.trim(le) == "+Inf", F.lit(float("inf"))).otherwise(F.trim(le).try_cast("double"))


# ---------------------------------------------------------------- raw request events


COUNTED = {
    "http_requests_total": ("request_id", ("method", "endpoint", "status_code")),
    "auth_events_total": ("event_id", ("action", "result")),
}
"""For each counter of raw events, the id that copies share, and its labels."""
COUNTER_LABELS = [label for _, labels in COUNTED.values() for label in labels]


def window_counts(events: DataFrame, metric: str, seconds: int = 3600) -> DataFrame:
    """Events of one counter per window and label set; labels of other counters are null."""
    key, labels = COUNTED[metric]
    counts = dedupe(events, key).groupBy(window_start("ts", seconds).alias("window_start"), *labels).agg(F.count(F.lit(1)).alias("count"))
    others = [(F.col(c) if c in labels else F.lit(None).cast("string")).alias(c) for c in COUNTER_LABELS]
    return counts.select(F.lit(metric).alias("metric"), *others, "window_start", "count")


def with_totals(counts: DataFrame) -> DataFrame:
    """Window counts with the running total of their label set; the sum spans windows, not raw events."""
    w = Window.partitionBy("metric", *COUNTER_LABELS).orderBy("window_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("total", F.sum("count").over(w).cast("bigint"))


def event_counters(requests: DataFrame, auth: DataFrame, seconds: int = 3600) -> DataFrame:
    """Per window and label set: events in the window and the running total through it."""
    counts = window_counts(requests, "http_requests_total", seconds).unionByName(window_counts(auth, "auth_events_total", seconds))
    return with_totals(counts)


def latency_histogram(requests: DataFrame, seconds: int = 3600) -> DataFrame:
    """Per window, method and endpoint: cumulative bucket counts, sum and count of durations."""
    ev = dedupe(requests, "request_id").where(F.col("duration_s").isNotNull())
    d = F.col("duration_s")
    agg = ev.groupBy(window_start("ts", seconds).alias("window_start"), "method", "endpoint").agg(
        F.array(*cumulative_counts(d)).alias("buckets"), F.sum(d).alias("sum"), F.count(d).alias("count")
    )
    return agg


def endpoint_health_from_events(requests: DataFrame, seconds: int = 3600) -> DataFrame:
    """Per window and endpoint: requests, rate, error share, mean and p95 latency from raw events."""
    ev = dedupe(requests, "request_id")
    d = F.col("duration_s")
    agg = ev.groupBy(window_start("ts", seconds).alias("window_start"), "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(is_error(F.col("status_code")), F.lit(1))).alias("_errors"),
        F.avg(d).alias("mean_seconds"),
        F.array(*cumulative_counts(d)).alias("_buckets"),
    )
    return agg.select(
        "window_start", "endpoint", "requests",
        (F.col("requests") / F.lit(float(seconds))).alias("rate"),
        (F.lit(100.0) * F.col("_errors") / F.col("requests")).alias("error_pct"),
        "mean_seconds",
        quantile_from_buckets(default_bounds(), F.col("_buckets"), 0.95).alias("p95"),
    )


def approx_latency_quantiles(requests: DataFrame, seconds: int = 3600, accuracy: int = 10000) -> DataFrame:
    """Per window and endpoint: n and approximate p50/p95/p99 of raw durations.

    percentile_approx merges fixed-size quantile summaries, so a hot endpoint is
    pre-aggregated on every partition; its rank error is at most 1/accuracy.
    """
    ev = dedupe(requests, "request_id").where(F.col("duration_s").isNotNull())
    agg = ev.groupBy(window_start("ts", seconds).alias("window_start"), "endpoint").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("duration_s", [0.5, 0.95, 0.99], accuracy).alias("_q"),
    )
    return agg.select("window_start", "endpoint", "n", *[F.col("_q")[i].alias(n) for i, n in
                                                          enumerate(("p50", "p95", "p99"))])


def endpoint_label_cardinality(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact request count and HyperLogLog estimates of distinct endpoints and paths."""
    return requests.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("endpoint", rsd).cast("double").alias("endpoints"),
        F.approx_count_distinct("path", rsd).cast("double").alias("paths"),
    )


# ---------------------------------------------------------------- scraped counters


def _null_safe_join(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Left join on keys where null equals null (label columns are often null)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    joined = left.join(renamed, cond, "left")
    return joined.drop(*[f"_r_{k}" for k in keys])


def counter_delta(samples: DataFrame, chunk: str = "day") -> DataFrame:
    """Reset-aware growth of every counter series between consecutive samples.

    NaN and null values are ignored; samples equal in series and ts keep the
    largest value.  The series is ordered by ts in day chunks so a busy series is
    spread over many tasks; the first sample of a chunk takes its predecessor
    from the previous chunk's last sample (a small per-chunk table).
    """
    clean = samples.where(F.col("value").isNotNull() & ~F.isnan("value"))
    points = clean.groupBy(*SERIES, "ts").agg(F.max("value").alias("value"))
    points = points.withColumn("_chunk", F.date_trunc(chunk, "ts"))
    in_chunk = Window.partitionBy(*SERIES, "_chunk").orderBy("ts")
    points = points.withColumn("_prev", F.lag("value").over(in_chunk))
    last = points.groupBy(*SERIES, "_chunk").agg(F.max_by("value", "ts").alias("_last"))
    by_chunk = Window.partitionBy(*SERIES).orderBy("_chunk")
    carry = last.withColumn("_carry", F.lag("_last").over(by_chunk)).drop("_last")
    joined = _null_safe_join(points, carry, list(SERIES) + ["_chunk"])
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    out = joined.where(prev.isNotNull()).withColumn(
        "delta", F.when(F.col("value") >= prev, F.col("value") - prev).otherwise(F.col("value"))
    )
    return out.select(*SERIES, "ts", "value", "delta")


def summed_deltas(samples: DataFrame, seconds: int = 300) -> DataFrame:
    """Deltas summed over instances and short spans of time, computed now.

    A few rows per counter serve any number of panels whose windows are whole numbers of spans, where each panel
    would otherwise go through all samples again.
    """
    labels = [c for c in SERIES if c != "instance"]
    spans = counter_delta(samples).groupBy(window_start("ts", seconds).alias("ts"), *labels).agg(F.sum("delta").alias("delta"))
    return checkpointed(spans)


def _deltas(samples: DataFrame, metrics, deltas: DataFrame | None = None) -> DataFrame:
    """Deltas of the given metrics, from precomputed ``deltas`` when a caller shares them."""
    if deltas is not None:
        return deltas.where(F.col("metric").isin(list(metrics)))
    return counter_delta(samples.where(F.col("metric").isin(list(metrics))))


def event_rate(samples: DataFrame, metric: str = "http_requests_total", by=("endpoint", "method"),
               seconds: int = 3600, deltas: DataFrame | None = None) -> DataFrame:
    """Per window and label group: summed deltas of one counter per second."""
    d = _deltas(samples, [metric], deltas)
    agg = d.groupBy(window_start("ts", seconds).alias("window_start"), *by).agg(F.sum("delta").alias("_inc"))
    return agg.select("window_start", *by, (F.col("_inc") / F.lit(float(seconds))).alias("rate"))


def error_rate(samples: DataFrame, seconds: int = 3600, deltas: DataFrame | None = None) -> DataFrame:
    """Per window: 100 * (4xx + 5xx request deltas) / max(all deltas, 1e-9)."""
    d = _deltas(samples, ["http_requests_total"], deltas)
    agg = d.groupBy(window_start("ts", seconds).alias("window_start")).agg(
        F.sum(F.when(is_error(F.col("status_code")), F.col("delta")).otherwise(F.lit(0.0))).alias("_err"),
        F.sum("delta").alias("_all"),
    )
    return agg.select("window_start", (F.lit(100.0) * ratio(F.col("_err"), F.col("_all"))).alias("error_pct"))


def latency_quantiles(samples: DataFrame, family: str = "http_request_duration_seconds", by=("endpoint",),
                      seconds: int = 3600, quantiles=(0.5, 0.95, 0.99), deltas: DataFrame | None = None) -> DataFrame:
    """Per window and group: quantiles interpolated from summed bucket deltas."""
    d = _deltas(samples, [f"{family}_bucket"], deltas)
    per_le = d.groupBy(window_start("ts", seconds).alias("window_start"), *by, "le").agg(
        F.sum("delta").alias("_s")
    ).withColumn("_b", le_bound(F.col("le"))).where(F.col("_b").isNotNull())
    # At most one row per bucket bound per group, so the collected array is bounded.
    grouped = per_le.groupBy("window_start", *by).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_b").alias("b"), F.col("_s").alias("c")))).alias("_h")
    )
    bounds, counts = F.col("_h.b"), F.col("_h.c")
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return grouped.select(
        "window_start", *by, *[quantile_from_buckets(bounds, counts, q).alias(n) for q, n in zip(quantiles, names)]
    )


def _mean_from_sum_count(samples: DataFrame, family: str, by, seconds: int, deltas: DataFrame | None = None) -> DataFrame:
    d = _deltas(samples, [f"{family}_sum", f"{family}_count"], deltas)
    agg = d.groupBy(window_start("ts", seconds).alias("window_start"), *by).agg(
        F.sum(F.when(F.col("metric") == f"{family}_sum", F.col("delta"))).alias("_s"),
        F.sum(F.when(F.col("metric") == f"{family}_count", F.col("delta"))).alias("_c"),
    )
    return agg.withColumn("mean_seconds", ratio(F.coalesce(F.col("_s"), F.lit(0.0)), F.col("_c")))


def mean_duration(samples: DataFrame, seconds: int = 3600, deltas: DataFrame | None = None) -> DataFrame:
    """Per window: mean chart generation time, and mean import time per source."""
    charts = _mean_from_sum_count(samples, "chart_generation_duration_seconds", [], seconds, deltas).select(
        "window_start", F.lit("chart_generation_duration_seconds").alias("family"),
        F.lit(None).cast("string").alias("source"), "mean_seconds")
    imports = _mean_from_sum_count(samples, "file_import_duration_seconds", ["source"], seconds, deltas).select(
        "window_start", F.lit("file_import_duration_seconds").alias("family"), "source", "mean_seconds")
    return charts.unionByName(imports)


def workload_volume(samples: DataFrame, seconds: int = 3600, deltas: DataFrame | None = None) -> DataFrame:
    """Per hour: charts generated, and files imported per source (summed deltas)."""
    d = _deltas(samples, ["charts_generated_total", "file_import_duration_seconds_count"], deltas)
    kind = F.when(F.col("metric") == "charts_generated_total", F.lit("charts")).otherwise(F.lit("imports"))
    source = F.when(F.col("metric") == "charts_generated_total", F.lit(None).cast("string")).otherwise(F.col("source"))
    return d.groupBy(window_start("ts", seconds).alias("window_start"), kind.alias("kind"), source.alias("source")).agg(
        F.sum("delta").alias("increase"))


def slowest_endpoints(samples: DataFrame, instant="2026-03-16 00:00:00", width_seconds: int = 86400, deltas: DataFrame | None = None) -> DataFrame:
    """Endpoints by mean latency over [instant - width, instant), slowest first."""
    t = F.lit(str(instant)).cast("timestamp_ntz")
    family = "http_request_duration_seconds"
    d = _deltas(samples.where(F.col("ts") < t), [f"{family}_sum", f"{family}_count"], deltas)
    d = d.where((F.col("ts") >= t - F.make_dt_interval(secs=F.lit(width_seconds))) & (F.col("ts") < t))
    agg = d.groupBy("endpoint").agg(
        F.sum(F.when(F.col("metric") == f"{family}_sum", F.col("delta"))).alias("_s"),
        F.sum(F.when(F.col("metric") == f"{family}_count", F.col("delta"))).alias("_c"),
    ).select("endpoint", ratio(F.coalesce(F.col("_s"), F.lit(0.0)), F.col("_c")).alias("avg_latency_seconds"))
    # Endpoint labels are unbounded (raw paths), so rank without a single-partition window.
    ranked = number_rows(agg, [], F.floor(F.col("avg_latency_seconds") * 1000), [F.col("avg_latency_seconds").desc(), F.col("endpoint").asc()], "rank", descending=True)
    return ranked.select("endpoint", "avg_latency_seconds", F.col("rank").cast("int").alias("rank"))


# Dashboard colour limits per indicator: (orange, red).
THRESHOLDS = {
    "request_rate": (1.0, 2.0),
    "error_pct": (1.0, 5.0),
    "p95_latency": (0.5, 1.0),
    "mean_latency": (0.5, 1.0),
    "chart_rate": (1.0, 2.0),
    "mean_chart_seconds": (1.0, 2.0),
}


def grade(value: Column, indicator: Column) -> Column:
    """green / orange / red against the indicator's limits; null stays null."""
    status = F.lit(None).cast("string")
    for name, (orange, red) in THRESHOLDS.items():
        status = F.when(
            indicator == name,
            F.when(value.isNull(), F.lit(None).cast("string"))
            .when(value >= red, F.lit("red")).when(value >= orange, F.lit("orange")).otherwise(F.lit("green")),
        ).otherwise(status)
    return status


def service_indicators(samples: DataFrame, seconds: int = 3600, deltas: DataFrame | None = None) -> DataFrame:
    """(window_start, indicator, value) for the six graded service indicators."""
    def tag(df, name, col):
        return df.select("window_start", F.lit(name).alias("indicator"), F.col(col).alias("value"))

    parts = [
        tag(event_rate(samples, "http_requests_total", (), seconds, deltas), "request_rate", "rate"),
        tag(error_rate(samples, seconds, deltas), "error_pct", "error_pct"),
        tag(latency_quantiles(samples, "http_request_duration_seconds", (), seconds, (0.95,), deltas), "p95_latency", "p95"),
        tag(_mean_from_sum_count(samples, "http_request_duration_seconds", [], seconds, deltas), "mean_latency",
            "mean_seconds"),
        tag(event_rate(samples, "charts_generated_total", (), seconds, deltas), "chart_rate", "rate"),
        tag(_mean_from_sum_count(samples, "chart_generation_duration_seconds", [], seconds, deltas), "mean_chart_seconds",
            "mean_seconds"),
    ]
    return reduce(DataFrame.unionByName, parts)


def threshold_status(samples: DataFrame, seconds: int = 3600, deltas: DataFrame | None = None) -> DataFrame:
    """Grade each window's indicators against the dashboard limits."""
    ind = service_indicators(samples, seconds, deltas)
    return ind.withColumn("status", grade(F.col("value"), F.col("indicator")))


def stale_series(samples: DataFrame, end="2026-03-16 00:00:00", limit_seconds: int = 7200) -> DataFrame:
    """Counter series not scraped for longer than the limit before ``end``, and whether their whole instance is silent."""
    at = F.lit(str(end)).cast("timestamp_ntz")
    usable = samples.where((F.col("ts") < at) & F.col("value").isNotNull() & ~F.isnan("value"))
    latest = usable.groupBy(*SERIES).agg(F.max(F.struct("ts", "value")).alias("last"))
    stale = F.col("last.ts") < at - F.make_dt_interval(secs=F.lit(limit_seconds))
    series = latest.select(*SERIES, F.col("last.ts").alias("last_seen"), F.col("last.value").alias("last_value"), stale.alias("stale"))
    instances = series.groupBy("instance").agg(F.every("stale").alias("instance_dead"))
    return series.where("stale").join(instances, "instance").select(*SERIES, "last_seen", "last_value", "instance_dead")
