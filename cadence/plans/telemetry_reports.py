"""Service telemetry jobs over request events and scraped metric samples.

Each job reads its tables from a folder and returns a DataFrame.  Windows are
one hour by default; pass ``seconds`` for another width.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import incidents
from cadence.operators import rollups as R
from cadence.operators import telemetry as T
from cadence.session import scratch_dir
from cadence.sources.tables import read_table

HOUR = 3600


def _samples(spark, base_dir):
    return read_table(spark, base_dir, "metric_samples")


def _requests(spark, base_dir):
    return read_table(spark, base_dir, "request_events")


def event_counters(spark: SparkSession, base_dir: str, seconds=HOUR) -> DataFrame:
    """Request and auth-event counts per window and label set, with running totals."""
    return T.event_counters(_requests(spark, base_dir), read_table(spark, base_dir, "auth_events"), seconds)


def latency_histogram(spark: SparkSession, base_dir: str, seconds=HOUR) -> DataFrame:
    """Cumulative request-duration buckets per window, method and endpoint."""
    return T.latency_histogram(_requests(spark, base_dir), seconds)


def counter_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reset-aware growth of every scraped counter series."""
    return T.counter_delta(_samples(spark, base_dir))


def event_rate(spark: SparkSession, base_dir: str, metric="http_requests_total", by=("endpoint", "method"),
               seconds=HOUR) -> DataFrame:
    """Per-second rate of a counter per window and label group."""
    return T.event_rate(_samples(spark, base_dir), metric, tuple(by), seconds)


def error_rate(spark: SparkSession, base_dir: str, seconds=HOUR) -> DataFrame:
    """Share of 4xx/5xx requests per window, in percent."""
    return T.error_rate(_samples(spark, base_dir), seconds)


def latency_quantiles(spark: SparkSession, base_dir: str, family="http_request_duration_seconds",
                      by=("endpoint",), seconds=HOUR) -> DataFrame:
    """p50/p95/p99 from histogram bucket growth per window and group."""
    return T.latency_quantiles(_samples(spark, base_dir), family, tuple(by), seconds)


def mean_duration(spark: SparkSession, base_dir: str, seconds=HOUR) -> DataFrame:
    """Mean chart generation time and mean import time per source, per window."""
    return T.mean_duration(_samples(spark, base_dir), seconds)


def workload_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charts generated and files imported per hour."""
    return T.workload_volume(_samples(spark, base_dir), HOUR)


def slowest_endpoints(spark: SparkSession, base_dir: str, instant="2026-03-16 00:00:00",
                      width_seconds=86400) -> DataFrame:
    """Endpoints ranked by mean latency over the window ending at an instant."""
    return T.slowest_endpoints(_samples(spark, base_dir), instant, width_seconds)


def threshold_status(spark: SparkSession, base_dir: str, seconds=HOUR) -> DataFrame:
    """Green/orange/red grade of each window's service indicators."""
    samples = _samples(spark, base_dir)
    return T.threshold_status(samples, seconds, T.summed_deltas(samples))


def approx_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate hourly latency quantiles per endpoint from raw durations."""
    return T.approx_latency_quantiles(_requests(spark, base_dir), HOUR)


def stale_series(spark: SparkSession, base_dir: str, end="2026-03-16 00:00:00", limit_seconds: int = 2 * HOUR) -> DataFrame:
    """Counter series of the fleet that stopped being scraped, and the instances that are dead."""
    return T.stale_series(read_table(spark, base_dir, "fleet_samples"), end, limit_seconds)


def service_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """When the service was in the red, how badly, and whom it hit."""
    return incidents.service_incidents(_requests(spark, base_dir))


def daily_endpoint_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per day and endpoint: requests, error share, mean duration and duration quantiles, from roll-ups.

    The roll-ups stay in ``out_dir``; a later run with the same folder reads only days with new requests.
    """
    table = R.rollup_table(spark, out_dir or scratch_dir(spark, "request-rollup"))
    R.update_rollup(table, _requests(spark, base_dir))
    return R.requests_per_window(table.read(), 24 * HOUR)


def endpoint_label_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily distinct endpoint labels and raw paths, to watch label growth."""
    return T.endpoint_label_cardinality(_requests(spark, base_dir))


def endpoint_health_from_events(spark: SparkSession, base_dir: str, seconds=HOUR) -> DataFrame:
    """Hourly request count, rate, error share, mean and p95 latency per endpoint."""
    return T.endpoint_health_from_events(_requests(spark, base_dir), seconds)


# ---------------------------------------------------------------- dashboards
# A dashboard is a long table: one row per panel, window and series, where
# ``series`` names the label values of the line ("endpoint=x,method=GET").


def _panel(df: DataFrame, panel: str, labels, value: str) -> DataFrame:
    if labels:
        series = F.concat_ws(",", *[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c), F.lit(""))) for c in labels])
    else:
        series = F.lit("")
    return df.select(F.lit(panel).alias("panel"), "window_start", series.alias("series"),
                     F.col(value).cast("double").alias("value"))


def _quantile_panels(df: DataFrame, panel: str, labels) -> list[DataFrame]:
    return [_panel(df, f"{panel}_{q}", labels, q) for q in ("p50", "p95", "p99")]


def service_overview_dashboard(spark: SparkSession, base_dir: str, seconds=HOUR) -> DataFrame:
    """Service overview panels: request rate overall, by status and by endpoint, error share,
    latency quantiles overall and by endpoint, chart volume and mean chart time."""
    s = _samples(spark, base_dir)
    d = T.summed_deltas(s)
    panels = [
        _panel(T.event_rate(s, "http_requests_total", (), seconds, deltas=d), "request_rate", [], "rate"),
        _panel(T.event_rate(s, "http_requests_total", ("status_code",), seconds, deltas=d), "request_rate_by_status",
               ["status_code"], "rate"),
        _panel(T.event_rate(s, "http_requests_total", ("endpoint",), seconds, deltas=d), "request_rate_by_endpoint",
               ["endpoint"], "rate"),
        _panel(T.error_rate(s, seconds, deltas=d), "error_pct", [], "error_pct"),
        *_quantile_panels(T.latency_quantiles(s, "http_request_duration_seconds", (), seconds, deltas=d), "latency", []),
        *_quantile_panels(T.latency_quantiles(s, "http_request_duration_seconds", ("endpoint",), seconds, deltas=d),
                          "latency_by_endpoint", ["endpoint"]),
        _panel(T.workload_volume(s, HOUR, deltas=d).where(F.col("kind") == "charts"), "charts_last_hour", [], "increase"),
        _panel(T.mean_duration(s, seconds, deltas=d).where(F.col("source").isNull()), "mean_chart_seconds", [],
               "mean_seconds"),
    ]
    return reduce(DataFrame.unionByName, panels)


def endpoint_performance_dashboard(spark: SparkSession, base_dir: str, seconds=HOUR) -> DataFrame:
    """Endpoint performance panels: rate by endpoint and method, by endpoint and status,
    latency quantiles by endpoint, mean latency by endpoint, and the slowest endpoints."""
    s = _samples(spark, base_dir)
    d = T.summed_deltas(s)
    fam = "http_request_duration_seconds"
    mean = T._mean_from_sum_count(s, fam, ["endpoint"], seconds, deltas=d)
    slow = T.slowest_endpoints(s, deltas=d).select(
        F.lit("slowest_endpoints").alias("panel"), F.lit(None).cast("timestamp_ntz").alias("window_start"),
        F.concat(F.lit("endpoint="), F.col("endpoint"), F.lit(",rank="), F.col("rank").cast("string")).alias("series"),
        F.col("avg_latency_seconds").alias("value"))
    panels = [
        _panel(T.event_rate(s, "http_requests_total", ("endpoint", "method"), seconds, deltas=d), "rate_by_endpoint_method",
               ["endpoint", "method"], "rate"),
        _panel(T.event_rate(s, "http_requests_total", ("endpoint", "status_code"), seconds, deltas=d),
               "rate_by_endpoint_status", ["endpoint", "status_code"], "rate"),
        *_quantile_panels(T.latency_quantiles(s, fam, ("endpoint",), seconds, deltas=d), "latency_by_endpoint", ["endpoint"]),
        _panel(mean, "mean_latency_by_endpoint", ["endpoint"], "mean_seconds"),
        slow,
    ]
    return reduce(DataFrame.unionByName, panels)


def import_chart_workload_dashboard(spark: SparkSession, base_dir: str, seconds=HOUR) -> DataFrame:
    """Import and chart workload panels: import rate and mean time per source, chart rate
    and mean time, import latency quantiles per source, and hourly volumes."""
    s = _samples(spark, base_dir)
    d = T.summed_deltas(s)
    means = T.mean_duration(s, seconds, deltas=d)
    volume = T.workload_volume(s, HOUR, deltas=d)
    panels = [
        _panel(T.event_rate(s, "file_import_duration_seconds_count", ("source",), seconds, deltas=d), "import_rate",
               ["source"], "rate"),
        _panel(means.where(F.col("family") == "file_import_duration_seconds"), "mean_import_seconds", ["source"],
               "mean_seconds"),
        *_quantile_panels(T.latency_quantiles(s, "file_import_duration_seconds", ("source",), seconds, deltas=d),
                          "import_latency", ["source"]),
        _panel(T.event_rate(s, "charts_generated_total", (), seconds, deltas=d), "chart_rate", [], "rate"),
        _panel(means.where(F.col("source").isNull()), "mean_chart_seconds", [], "mean_seconds"),
        _panel(volume.where(F.col("kind") == "charts"), "charts_per_hour", [], "increase"),
        _panel(volume.where(F.col("kind") == "imports"), "imports_per_hour", ["source"], "increase"),
    ]
    return reduce(DataFrame.unionByName, panels)


def dashboard_panels_long(spark: SparkSession, base_dir: str, seconds=300) -> DataFrame:
    """Every panel of the three dashboards as rows of panel, window, series and value.

    `series` is the label values of a line, joined by spaces.  Label sets that read alike, such as a missing and an
    empty value, are one line: nulls become empty before anything is summed.
    """
    samples = _samples(spark, base_dir)
    d = T.summed_deltas(samples).fillna("", [c for c in T.LABELS if c != "le"])
    http, imports, charts = "http_request_duration_seconds", "file_import_duration_seconds", "chart_generation_duration_seconds"
    rate = lambda metric, *by: (T.event_rate(samples, metric, by, seconds, d), by, "rate")
    mean = lambda family, *by: (T._mean_from_sum_count(samples, family, list(by), seconds, d), by, "mean_seconds")
    quantiles = {family: T.latency_quantiles(samples, family, by, seconds, deltas=d)
                 for family, by in ((http, ("endpoint",)), (imports, ("source",)))}
    volume = T.workload_volume(samples, HOUR, d)
    panels = {
        "request_rate": rate("http_requests_total"),
        "status_rate": rate("http_requests_total", "status_code"),
        "method_rate": rate("http_requests_total", "method", "endpoint"),
        "endpoint_status_rate": rate("http_requests_total", "endpoint", "status_code"),
        "chart_rate": rate("charts_generated_total"),
        "import_rate": rate(f"{imports}_count", "source"),
        "error_pct": (T.error_rate(samples, seconds, d), (), "error_pct"),
        "latency_p95": (T.latency_quantiles(samples, http, (), seconds, deltas=d), (), "p95"),
        **{f"endpoint_{q}": (quantiles[http], ("endpoint",), q) for q in ("p50", "p95", "p99")},
        "import_p95": (quantiles[imports], ("source",), "p95"),
        "chart_mean": mean(charts),
        "import_mean": mean(imports, "source"),
        "endpoint_mean": mean(http, "endpoint"),
        "charts_1h": (volume.where("kind = 'charts'"), (), "increase"),
        "imports_1h": (volume.where("kind = 'imports'"), ("source",), "increase"),
    }
    series = lambda by: F.concat_ws(" ", *(F.coalesce(F.col(c), F.lit("")) for c in by)) if by else F.lit("")
    rows = [df.select(F.lit(name).alias("panel"), "window_start", series(by).alias("series"), F.col(value).cast("double").alias("value"))
            for name, (df, by, value) in panels.items()]
    return reduce(DataFrame.unionByName, rows)
