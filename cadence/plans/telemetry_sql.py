"""Plain-SQL statements of telemetry jobs at their default parameters (one-hour windows).

They run in DuckDB over the same tables and state the expected results
independently of the Spark plans; the test suite compares the two.
"""

_DELTAS = """
WITH points AS (
  SELECT instance, metric, method, endpoint, status_code, source, action, result, le, ts, MAX(value) AS value
  -- the NaN test goes through text: stale markers are NaNs with a payload
  FROM metric_samples WHERE value IS NOT NULL AND lower(CAST(value AS VARCHAR)) NOT LIKE '%nan%'
  GROUP BY instance, metric, method, endpoint, status_code, source, action, result, le, ts
), lagged AS (
  SELECT *, LAG(value) OVER (PARTITION BY instance, metric, method, endpoint, status_code, source, action, result, le
                             ORDER BY ts) AS prev
  FROM points
), deltas AS (
  SELECT instance, metric, method, endpoint, status_code, source, action, result, le, ts, value,
         CASE WHEN value >= prev THEN value - prev ELSE value END AS delta
  FROM lagged WHERE prev IS NOT NULL
)
"""

COUNTER_DELTA_SQL = _DELTAS + "SELECT * FROM deltas"

ERROR_RATE_HOURLY_SQL = _DELTAS + """
SELECT date_trunc('hour', ts) AS window_start,
       100 * SUM(CASE WHEN length(status_code) = 3 AND substr(status_code, 1, 1) IN ('4', '5') THEN delta ELSE 0 END)
           / GREATEST(SUM(delta), 1e-9) AS error_pct
FROM deltas WHERE metric = 'http_requests_total' GROUP BY 1
"""

EVENT_RATE_BY_ENDPOINT_METHOD_SQL = _DELTAS + """
SELECT date_trunc('hour', ts) AS window_start, endpoint, method, SUM(delta) / 3600.0 AS rate
FROM deltas WHERE metric = 'http_requests_total' GROUP BY 1, 2, 3
"""

EVENT_COUNTERS_HOURLY_SQL = """
WITH req AS (SELECT DISTINCT * FROM request_events), au AS (SELECT DISTINCT * FROM auth_events),
counts AS (
  SELECT 'http_requests_total' AS metric, method, endpoint, status_code, NULL::VARCHAR AS action,
         NULL::VARCHAR AS result, date_trunc('hour', ts) AS window_start, COUNT(*) AS count
  FROM req GROUP BY ALL
  UNION ALL
  SELECT 'auth_events_total', NULL, NULL, NULL, action, result, date_trunc('hour', ts), COUNT(*)
  FROM au GROUP BY ALL
)
SELECT *, SUM(count) OVER (PARTITION BY metric, method, endpoint, status_code, action, result
                           ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
FROM counts
"""

LATENCY_HISTOGRAM_HOURLY_SQL = """
WITH req AS (SELECT DISTINCT * FROM request_events WHERE duration_s IS NOT NULL)
SELECT date_trunc('hour', ts) AS window_start, method, endpoint,
       [COUNT(*) FILTER (WHERE duration_s <= 0.005), COUNT(*) FILTER (WHERE duration_s <= 0.01),
        COUNT(*) FILTER (WHERE duration_s <= 0.025), COUNT(*) FILTER (WHERE duration_s <= 0.05),
        COUNT(*) FILTER (WHERE duration_s <= 0.075), COUNT(*) FILTER (WHERE duration_s <= 0.1),
        COUNT(*) FILTER (WHERE duration_s <= 0.25), COUNT(*) FILTER (WHERE duration_s <= 0.5),
        COUNT(*) FILTER (WHERE duration_s <= 0.75), COUNT(*) FILTER (WHERE duration_s <= 1.0),
        COUNT(*) FILTER (WHERE duration_s <= 2.5), COUNT(*) FILTER (WHERE duration_s <= 5.0),
        COUNT(*) FILTER (WHERE duration_s <= 7.5), COUNT(*) FILTER (WHERE duration_s <= 10.0),
        COUNT(*)] AS buckets,
       SUM(duration_s) AS sum, COUNT(*) AS count
FROM req GROUP BY 1, 2, 3
"""

WORKLOAD_VOLUME_HOURLY_SQL = _DELTAS + """
SELECT date_trunc('hour', ts) AS window_start,
       CASE WHEN metric = 'charts_generated_total' THEN 'charts' ELSE 'imports' END AS kind,
       CASE WHEN metric = 'charts_generated_total' THEN NULL ELSE source END AS source,
       SUM(delta) AS increase
FROM deltas WHERE metric IN ('charts_generated_total', 'file_import_duration_seconds_count')
GROUP BY 1, 2, 3
"""

LATENCY_QUANTILES_BY_ENDPOINT_SQL = _DELTAS + """
, per_le AS (
  SELECT date_trunc('hour', ts) AS window_start, endpoint,
         CASE WHEN le = '+Inf' THEN 'inf'::DOUBLE ELSE TRY_CAST(le AS DOUBLE) END AS b, SUM(delta) AS c
  FROM deltas WHERE metric = 'http_request_duration_seconds_bucket' GROUP BY 1, 2, 3
), ordered AS (
  SELECT *, LAG(b) OVER (PARTITION BY window_start, endpoint ORDER BY b) AS lo,
         LAG(c) OVER (PARTITION BY window_start, endpoint ORDER BY b) AS below,
         MAX(CASE WHEN b = 'inf'::DOUBLE THEN c END) OVER (PARTITION BY window_start, endpoint) AS total
  FROM per_le WHERE b IS NOT NULL
), q(q) AS (VALUES (0.5), (0.95), (0.99)),
hits AS (
  SELECT o.window_start, o.endpoint, q.q, o.total,
         arg_min(CASE WHEN o.b = 'inf'::DOUBLE THEN 10.0
                      ELSE COALESCE(o.lo, 0) + (o.b - COALESCE(o.lo, 0)) * (q.q * o.total - COALESCE(o.below, 0))
                           / (o.c - COALESCE(o.below, 0)) END, o.b) AS v
  FROM ordered o CROSS JOIN q WHERE o.c >= q.q * o.total AND o.total > 0
  GROUP BY 1, 2, 3, 4
), groups AS (SELECT DISTINCT window_start, endpoint FROM ordered)
SELECT g.window_start, g.endpoint,
       MAX(v) FILTER (WHERE q = 0.5) AS p50, MAX(v) FILTER (WHERE q = 0.95) AS p95,
       MAX(v) FILTER (WHERE q = 0.99) AS p99
FROM groups g LEFT JOIN hits h
  ON g.window_start = h.window_start AND g.endpoint IS NOT DISTINCT FROM h.endpoint
GROUP BY 1, 2
"""

STALE_SERIES_SQL = """
WITH usable AS (
  SELECT * FROM fleet_samples WHERE ts < TIMESTAMP '2026-03-16 00:00:00' AND value IS NOT NULL
    AND lower(CAST(value AS VARCHAR)) NOT LIKE '%nan%'  -- stale markers are NaNs with a payload
), series AS (
  SELECT instance, metric, method, endpoint, status_code, source, action, result, le, MAX(ts) AS last_seen, arg_max(value, (ts, value)) AS last_value
  FROM usable GROUP BY ALL
)
SELECT *, instance NOT IN (SELECT instance FROM series WHERE last_seen >= TIMESTAMP '2026-03-15 22:00:00') AS instance_dead
FROM series WHERE last_seen < TIMESTAMP '2026-03-15 22:00:00'
"""
