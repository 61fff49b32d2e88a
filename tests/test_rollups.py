"""Request roll-ups against counts and sorted durations of the raw requests."""

import datetime as dt
import os
from collections import defaultdict

import pandas as pd
import pytest

from cadence.operators import rollups as R
from cadence.plans import telemetry_reports
from cadence.sources.tables import read_table


def check(found, requests, by, window):
    """Counts must be exact, and each quantile a duration whose rank is near the one asked for."""
    groups = defaultdict(list)
    for r in requests.drop_duplicates("request_id").to_dict("records"):
        groups[r["ts"].floor(window), *(r[c] for c in by)].append((r["duration_s"], len(r["status_code"]) == 3 and r["status_code"][0] in "45"))
    rows = {(pd.Timestamp(r.window_start), *(r[c] for c in by)): r for r in found.collect()}
    assert rows.keys() == groups.keys()
    for key, members in groups.items():
        row, durations = rows[key], sorted(d for d, _ in members)
        assert row.requests == len(members) and row.error_pct == pytest.approx(100 * sum(e for _, e in members) / len(members))
        assert row.mean_seconds == pytest.approx(sum(durations) / len(durations))
        for q, value in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            first, last = durations.index(value), len(durations) - durations[::-1].index(value)
            assert first / len(durations) - 2 * R.RANK_ERROR <= q <= last / len(durations) + 2 * R.RANK_ERROR


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_any_window_is_answered(spark, data_root, folder, tmp_path):
    tables = os.path.join(data_root, folder)
    requests = pd.read_parquet(os.path.join(tables, "request_events.parquet"))
    check(telemetry_reports.daily_endpoint_report(spark, tables, str(tmp_path)), requests, ["endpoint"], "D")
    spans = R.rollup_table(spark, str(tmp_path)).read()
    check(R.requests_per_window(spans, 3_600, ()), requests, [], "h")
    check(R.requests_per_window(spans, 300, ("method",)), requests, ["method"], "5min")
    with pytest.raises(ValueError, match="multiples of 300"):
        R.requests_per_window(spans, 60)


def test_updates_read_only_days_with_new_requests(spark, data_root, tmp_path):
    requests = read_table(spark, os.path.join(data_root, "sf0.01"), "request_events")
    table, noon = R.rollup_table(spark, str(tmp_path)), dt.datetime(2026, 3, 12, 12)
    days = [f"2026-03-{day:02}" for day in range(9, 16)]
    first = R.update_rollup(table, requests.where(requests.ingested_at < noon))
    assert first == [d for d in days if d <= "2026-03-12"] and table.snapshot()[0] == 1
    late = set(str(r.day) for r in requests.where(requests.ingested_at >= noon).selectExpr("date(ts) AS day").distinct().collect())
    before = table.snapshot()[1]
    assert R.update_rollup(table, requests) == sorted(late) and "2026-03-09" not in late
    assert table.snapshot()[1]["2026-03-09"] == before["2026-03-09"]
    assert R.update_rollup(table, requests) == [] and table.snapshot()[0] == 2
    counts = table.read().groupBy(*R.LABELS).sum("requests")
    assert counts.exceptAll(requests.dropDuplicates(["request_id"]).groupBy(*R.LABELS).count()).count() == 0
