"""Plain-SQL statements of workout reports, at their default parameters.

They run in DuckDB over the same tables (one view per table name) and state
the expected result independently of the Spark plans; the test suite compares
the two.  Report day 2026-03-17.
"""

WEEKLY_DISTANCE_BY_ATHLETE_SQL = """
WITH rows_in AS (
  SELECT athlete_id, CAST(workout_date AS DATE) AS d, distance
  FROM workout_history
  WHERE workout_date >= TIMESTAMP '2025-12-18 00:00:00'
    AND workout_date <= TIMESTAMP '2026-03-17 00:00:00'
), weeks AS (
  SELECT athlete_id, CAST(d - CAST(dayofweek(d) AS INTEGER) AS DATE) AS bucket_date, distance FROM rows_in
)
SELECT athlete_id, bucket_date,
       strftime(bucket_date, '%b %-d') || ' - ' || strftime(CAST(bucket_date + 6 AS DATE), '%b %-d') AS label,
       SUM(COALESCE(distance, 0)) AS value, COUNT(*) AS workouts
FROM weeks GROUP BY athlete_id, bucket_date
"""

WINDOW_SUMMARY_30_DAYS_SQL = """
SELECT athlete_id,
       COUNT(*) FILTER (WHERE w) AS workouts,
       COALESCE(SUM(COALESCE(distance, 0)) FILTER (WHERE w), 0) AS distance,
       CAST(trunc(COALESCE(SUM(COALESCE(workout_time, 0)) FILTER (WHERE w), 0)) AS BIGINT) AS minutes
FROM (SELECT *, workout_date >= TIMESTAMP '2026-02-16 00:00:00'
                AND workout_date <= TIMESTAMP '2026-03-17 00:00:00' AS w FROM workout_history)
GROUP BY athlete_id
"""

HISTORY_OVERVIEW_SQL = """
SELECT athlete_id, COUNT(*) AS workouts,
       CAST(MIN(workout_date) AS DATE) AS first_date, CAST(MAX(workout_date) AS DATE) AS last_date,
       CAST(DATE '2026-03-17' - CAST(MAX(workout_date) AS DATE) AS INTEGER) AS days_since
FROM workout_history GROUP BY athlete_id
"""

LIFETIME_STATS_SQL = """
SELECT athlete_id, COUNT(*) AS workouts,
       SUM(COALESCE(distance, 0)) AS total_distance,
       SUM(COALESCE(workout_time, 0)) AS total_minutes,
       SUM(COALESCE(total_calories, 0)) AS total_calories,
       COALESCE(AVG(avg_speed), 0) AS avg_speed,
       CAST(MIN(workout_date) AS DATE) AS first_date, CAST(MAX(workout_date) AS DATE) AS latest_date,
       MAX(COALESCE(distance, 0)) AS best_distance, MAX(COALESCE(workout_time, 0)) AS longest_minutes
FROM workout_history GROUP BY athlete_id
"""

PERIOD_STATS_ONE_MONTH_SQL = """
SELECT athlete_id,
       COUNT(*) FILTER (WHERE p) AS workouts,
       COALESCE(SUM(COALESCE(distance, 0)) FILTER (WHERE p), 0) AS total_distance,
       COALESCE(SUM(COALESCE(workout_time, 0)) FILTER (WHERE p), 0) AS total_minutes,
       COALESCE(SUM(COALESCE(total_calories, 0)) FILTER (WHERE p), 0) AS total_calories,
       COALESCE(AVG(avg_speed) FILTER (WHERE p), 0) AS avg_speed
FROM (SELECT *, workout_date >= TIMESTAMP '2026-02-16 00:00:00'
                AND workout_date <= TIMESTAMP '2026-03-17 00:00:00' AS p FROM workout_history)
GROUP BY athlete_id
"""

DATE_RANGE_FILTER_SQL = """
SELECT * FROM workout_history
WHERE workout_date >= TIMESTAMP '2025-01-15 00:00:00' AND workout_date <= TIMESTAMP '2026-02-01 00:00:00'
"""

FORMAT_MINUTES_SQL = """
WITH t AS (SELECT seq, CAST(trunc(workout_time) AS BIGINT) AS t FROM workout_history),
hm AS (SELECT seq, t, CAST(floor(t / 60.0) AS BIGINT) AS h FROM t)
SELECT seq,
       CASE WHEN t IS NULL THEN NULL
            WHEN h <> 0 AND t - 60 * h <> 0 THEN h || 'h ' || (t - 60 * h) || 'm'
            WHEN h <> 0 THEN h || 'h'
            ELSE (t - 60 * h) || 'm' END AS time_text
FROM hm
"""

FORMAT_DISTANCE_SQL = """
SELECT seq, regexp_replace(printf('%.1f', distance), '\\.0$', '') AS distance_text FROM workout_history
"""

CALENDAR_BUCKET_THREE_MONTHS_SQL = """
SELECT seq, athlete_id, workout_date, 'weekly' AS granularity,
       CAST(CAST(workout_date AS DATE) - CAST(dayofweek(workout_date) AS INTEGER) AS DATE) AS bucket_date
FROM workout_history
"""

HISTORY_TABLE_SINCE_2025_03_17_SQL = """
WITH kept AS (SELECT * FROM workout_history WHERE workout_date >= TIMESTAMP '2025-03-17 00:00:00'),
counts AS (SELECT athlete_id, COUNT(*) FILTER (WHERE workout_date >= TIMESTAMP '2025-03-17 00:00:00') AS shown,
                  COUNT(*) AS total FROM workout_history GROUP BY athlete_id)
SELECT k.*, ROW_NUMBER() OVER (PARTITION BY k.athlete_id ORDER BY k.workout_date DESC, k.seq) AS position,
       c.shown, c.total
FROM kept k JOIN counts c USING (athlete_id)
"""

SUMMARY_CARDS_SQL = """
WITH a AS (
  SELECT athlete_id,
    COUNT(*) FILTER (WHERE w30) AS workouts_30,
    COALESCE(SUM(COALESCE(distance, 0)) FILTER (WHERE w30), 0) AS d30,
    CAST(trunc(COALESCE(SUM(COALESCE(workout_time, 0)) FILTER (WHERE w30), 0)) AS BIGINT) AS m30,
    COUNT(*) FILTER (WHERE w365) AS workouts_365,
    COALESCE(SUM(COALESCE(distance, 0)) FILTER (WHERE w365), 0) AS d365,
    CAST(trunc(COALESCE(SUM(COALESCE(workout_time, 0)) FILTER (WHERE w365), 0)) AS BIGINT) AS m365
  FROM (SELECT *,
          workout_date >= TIMESTAMP '2026-02-16 00:00:00' AND workout_date <= TIMESTAMP '2026-03-17 00:00:00' AS w30,
          workout_date >= TIMESTAMP '2025-03-18 00:00:00' AND workout_date <= TIMESTAMP '2026-03-17 00:00:00' AS w365
        FROM workout_history)
  GROUP BY athlete_id
)
SELECT athlete_id,
  workouts_30, regexp_replace(printf('%.1f', d30), '\\.0$', '') AS distance_30,
  CASE WHEN m30 >= 60 AND m30 % 60 <> 0 THEN (m30 // 60) || 'h ' || (m30 % 60) || 'm'
       WHEN m30 >= 60 THEN (m30 // 60) || 'h' ELSE m30 || 'm' END AS time_30,
  workouts_365, regexp_replace(printf('%.1f', d365), '\\.0$', '') AS distance_365,
  CASE WHEN m365 >= 60 AND m365 % 60 <> 0 THEN (m365 // 60) || 'h ' || (m365 % 60) || 'm'
       WHEN m365 >= 60 THEN (m365 // 60) || 'h' ELSE m365 || 'm' END AS time_365
FROM a
"""

SERIES_LABELS_SQL = """
WITH days AS (SELECT DISTINCT CAST(workout_date AS DATE) AS d FROM workout_history),
b AS (
  SELECT DISTINCT 'daily' AS granularity, d AS bucket_date FROM days
  UNION SELECT DISTINCT 'weekly', CAST(d - CAST(dayofweek(d) AS INTEGER) AS DATE) FROM days
  UNION SELECT DISTINCT 'monthly', CAST(date_trunc('month', d) AS DATE) FROM days
)
SELECT granularity, bucket_date,
  CASE granularity
    WHEN 'daily' THEN strftime(bucket_date, '%b %-d')
    WHEN 'weekly' THEN strftime(bucket_date, '%b %-d') || ' - ' || strftime(CAST(bucket_date + 6 AS DATE), '%b %-d')
    ELSE strftime(bucket_date, '%b %Y') END AS label
FROM b
"""

HISTORY_MERGE_SQL = """
SELECT seq, athlete_id, workout_date, workout_time, distance, avg_speed, total_calories, heart_rate, rpm, level
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY athlete_id, workout_date, workout_time ORDER BY seq DESC) AS rn
      FROM workout_history)
WHERE rn = 1
"""
