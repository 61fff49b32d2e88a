"""Dashboards agree with the reports their panels come from; event reports with plain sums."""

import datetime as dt
import math

import pytest

from cadence.operators import telemetry as T
from cadence.plans import telemetry_reports as R


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def same(actual, expected):
    assert actual.keys() == expected.keys() and actual
    for key, value in expected.items():
        assert actual[key] == value or math.isclose(actual[key], value, rel_tol=1e-9, abs_tol=1e-12), key


def test_long_panels(spark, folder):
    rows = {}
    for r in R.dashboard_panels_long(spark, folder, 3600).collect():
        assert rows.setdefault((r.panel, r.window_start, r.series), r.value) is r.value, "one row per key"
    panel = lambda name: {k[1:]: v for k, v in rows.items() if k[0] == name}
    text = lambda *labels: " ".join(x or "" for x in labels)
    same(panel("method_rate"), {(r.window_start, text(r.method, r.endpoint)): r.rate for r in R.event_rate(spark, folder).collect()})
    same(panel("error_pct"), {(r.window_start, ""): r.error_pct for r in R.error_rate(spark, folder).collect()})
    means = R.mean_duration(spark, folder).collect()
    same(panel("import_mean"), {(r.window_start, text(r.source)): r.mean_seconds for r in means if r.family.startswith("file")})
    same(panel("chart_mean"), {(r.window_start, ""): r.mean_seconds for r in means if r.family.startswith("chart")})
    same(panel("endpoint_p95"), {(r.window_start, text(r.endpoint)): r.p95 for r in R.latency_quantiles(spark, folder).collect()})
    assert len({k[0] for k in rows}) == 17


@pytest.mark.parametrize("dashboard", [R.service_overview_dashboard, R.endpoint_performance_dashboard, R.import_chart_workload_dashboard])
def test_dashboards_repeat_the_long_panels(spark, folder, dashboard):
    long = {}
    for r in R.dashboard_panels_long(spark, folder, 3600).collect():
        long.setdefault(r.panel, {})[r.window_start, r.series] = r.value
    names = {"request_rate": "request_rate", "error_pct": "error_pct", "latency_p95": "latency_p95", "latency_by_endpoint_p99": "endpoint_p99",
             "rate_by_endpoint_method": None, "mean_latency_by_endpoint": "endpoint_mean", "import_rate": "import_rate", "chart_rate": "chart_rate",
             "mean_import_seconds": "import_mean", "imports_per_hour": "imports_1h"}
    found = {}
    for r in dashboard(spark, folder).collect():
        if names.get(r.panel):
            found.setdefault(r.panel, {})[r.window_start, " ".join(x.partition("=")[2] for x in r.series.split(","))] = r.value
    assert len(found) >= 2
    for panel, values in found.items():
        same(values, long[names[panel]])


def sample(metric, minute, value, instance="a", **labels):
    labels = {c: labels.get(c) for c in T.LABELS}
    return {"ts": dt.datetime(2026, 3, 15, 12, minute), "instance": instance, "metric": metric, "value": float(value), **labels}


def test_slowest_endpoints_and_grades(spark):
    rows = []
    for endpoint, seconds in (("slow", 3.0), ("quick", 0.2), ("even", 0.2)):
        for minute, n in ((0, 0), (2, 4), (4, 10)):
            rows += [sample("http_request_duration_seconds_sum", minute, n * seconds, endpoint=endpoint),
                     sample("http_request_duration_seconds_count", minute, n, endpoint=endpoint)]
    rows += [sample("http_requests_total", m, n, status_code=s) for s, steps in (("200", (0, 90)), ("404", (0, 10))) for m, n in zip((0, 2), steps)]
    schema = "ts timestamp_ntz, instance string, metric string, value double, " + ", ".join(f"{c} string" for c in T.LABELS)
    samples = spark.createDataFrame(rows, schema)
    ranked = T.slowest_endpoints(samples).orderBy("rank").collect()
    assert [(r.endpoint, r["rank"]) for r in ranked] == [("slow", 1), ("even", 2), ("quick", 3)]
    assert ranked[0].avg_latency_seconds == pytest.approx(3.0)
    graded = {r.indicator: (r.value, r.status) for r in T.threshold_status(samples).collect()}
    assert graded["error_pct"] == (pytest.approx(10.0), "red")
    assert graded["request_rate"] == (pytest.approx(100 / 3600), "green")
    assert graded["mean_latency"] == (pytest.approx(3.4 / 3), "red")


def test_reports_from_raw_events(spark, folder):
    events = spark.read.parquet(f"{folder}/request_events.parquet").toPandas()
    days = events.groupby(events.ts.dt.date)
    for r in R.endpoint_label_cardinality(spark, folder).collect():
        own = days.get_group(r.day)
        assert r.requests == len(own)
        assert r.endpoints == pytest.approx(own.endpoint.nunique(), rel=0.05) and r.paths == pytest.approx(own.path.nunique(), rel=0.05)
    once = events.drop_duplicates("request_id")
    hours = once.groupby([once.ts.dt.floor("h"), "endpoint"])
    health = R.endpoint_health_from_events(spark, folder).collect()
    assert len(health) == hours.ngroups
    quantiles = {(r.window_start, r.endpoint): r for r in R.approx_latency_quantiles(spark, folder).collect()}
    for r in health:
        own = hours.get_group((r.window_start, r.endpoint))
        assert (r.requests, r.rate) == (len(own), pytest.approx(len(own) / 3600))
        assert r.error_pct == pytest.approx(100 * own.status_code.str.fullmatch("[45]..").mean())
        assert r.mean_seconds == pytest.approx(own.duration_s.mean())
        near = quantiles[r.window_start, r.endpoint]
        assert own.duration_s.min() <= near.p50 <= near.p95 <= near.p99 <= own.duration_s.max()
