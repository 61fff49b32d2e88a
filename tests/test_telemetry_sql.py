"""Telemetry jobs against their plain-SQL statements in DuckDB."""

import os

import pytest

from cadence.plans import telemetry_reports as R
from cadence.plans import telemetry_sql as S
from tests.compare import assert_same_rows, duckdb_rows, rows_of_spark

CASES = [
    (R.stale_series, S.STALE_SERIES_SQL),
    (R.counter_delta, S.COUNTER_DELTA_SQL),
    (R.error_rate, S.ERROR_RATE_HOURLY_SQL),
    (R.event_rate, S.EVENT_RATE_BY_ENDPOINT_METHOD_SQL),
    (R.event_counters, S.EVENT_COUNTERS_HOURLY_SQL),
    (R.latency_histogram, S.LATENCY_HISTOGRAM_HOURLY_SQL),
    (R.workload_volume, S.WORKLOAD_VOLUME_HOURLY_SQL),
    (R.latency_quantiles, S.LATENCY_QUANTILES_BY_ENDPOINT_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, tables, job, sql):
    folder = os.path.join(data_root, tables)
    assert_same_rows(rows_of_spark(job(spark, folder)), duckdb_rows(sql, folder))
