"""Incidents of the service: stretches of time in which requests failed or were slow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.telemetry import cumulative_counts, dedupe, default_bounds, is_error, quantile_from_buckets, window_start

WINDOW_SECONDS = 300


def service_incidents(requests: DataFrame, error_pct: float = 5.0, p95: float = 1.0) -> DataFrame:
    """Runs of 5-minute windows with at least this error share or this p95 latency, with their requests and whom they hit.

    Windows are told apart from the calendar's few rows.  Accounts and endpoints are then counted from the errors
    alone, each of which knows its window's incident.
    """
    rows = dedupe(requests, "request_id").select(
        window_start("ts", WINDOW_SECONDS).alias("window"), is_error(F.col("status_code")).alias("error"), "duration_s", "account_id", "endpoint")
    windows = rows.groupBy("window").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("error").alias("errors"), F.array(*cumulative_counts(F.col("duration_s"))).alias("buckets"))
    share = (F.lit(100.0) * F.col("errors") / F.col("requests")).alias("error_pct")
    red = windows.select("window", "requests", "errors", share, quantile_from_buckets(default_bounds(), F.col("buckets"), 0.95).alias("p95"))
    red = red.where((F.col("error_pct") >= error_pct) | (F.col("p95") >= p95))
    # Windows that follow each other are as far apart as their numbers are.
    number = F.unix_seconds(F.col("window").cast("timestamp")) / WINDOW_SECONDS - F.row_number().over(Window.orderBy("window"))
    red = red.withColumn("run", number.cast("long"))

    incidents = red.groupBy("run").agg(
        F.min("window").alias("incident_start"), (F.max("window") + F.make_dt_interval(secs=F.lit(WINDOW_SECONDS))).alias("incident_end"),
        F.count(F.lit(1)).alias("windows"), F.sum("requests").alias("requests"), F.sum("errors").alias("errors"),
        F.max("error_pct").alias("peak_error_pct"), F.max("p95").alias("peak_p95"))
    failed = rows.where("error").join(red.select("window", "run"), "window")
    accounts = failed.groupBy("run").agg(F.count_distinct("account_id").alias("accounts"))
    endpoints = failed.groupBy("run", "endpoint").agg(F.count(F.lit(1)).alias("n"))
    top = endpoints.groupBy("run").agg(F.min(F.struct(-F.col("n"), "endpoint"))["endpoint"].alias("top_endpoint"))
    found = incidents.join(accounts, "run", "left").join(top, "run", "left").fillna(0, ["accounts"])
    return found.drop("run")
