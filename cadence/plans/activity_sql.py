"""Plain-SQL statements of activity reports, at their default parameters, for DuckDB over the same tables."""

GOAL_STREAKS_TWO_WORKOUTS_SQL = """
WITH merged AS (
  SELECT * FROM workout_history
  QUALIFY row_number() OVER (PARTITION BY athlete_id, workout_date, workout_time ORDER BY seq DESC) = 1
), weeks AS (
  SELECT athlete_id, CAST(workout_date AS DATE) - CAST(dayofweek(workout_date) AS INTEGER) AS week, COUNT(*) AS n FROM merged GROUP BY ALL
), breaks AS (
  SELECT *, lag(week) OVER (PARTITION BY athlete_id ORDER BY week) IS DISTINCT FROM week - 7 AS opens FROM weeks WHERE n >= 2
), numbered AS (
  SELECT *, SUM(CAST(opens AS INTEGER)) OVER (PARTITION BY athlete_id ORDER BY week) AS run FROM breaks
), best AS (
  SELECT athlete_id, COUNT(*) AS weeks, MIN(week) AS first_week, MAX(week) AS last_week, SUM(n) AS workouts FROM numbered GROUP BY athlete_id, run
  QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY COUNT(*) DESC, MAX(week) DESC) = 1
)
SELECT athlete_id, COALESCE(weeks, 0) AS weeks, CAST(first_week AS DATE) AS first_week, CAST(last_week AS DATE) AS last_week,
       CAST(COALESCE(workouts, 0) AS BIGINT) AS workouts
FROM (SELECT DISTINCT athlete_id FROM workout_history) LEFT JOIN best USING (athlete_id)
"""

COHORT_RETENTION_SQL = """
WITH members AS (
  SELECT id, CAST(date_trunc('month', created_at) AS DATE) AS cohort FROM accounts WHERE created_at <= TIMESTAMP '2026-03-17 00:00:00'
), frame AS (
  SELECT cohort, accounts, CAST(unnest(generate_series(cohort, DATE '2026-03-01', INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT cohort, COUNT(*) AS accounts FROM members GROUP BY cohort)
)
SELECT cohort, CAST(datediff('month', cohort, month) AS INTEGER) AS months_since, accounts, active, active / accounts AS share
FROM (
  SELECT f.*, (SELECT COUNT(DISTINCT w.athlete_id) FROM workout_history w JOIN members m ON m.id = w.athlete_id
               WHERE m.cohort = f.cohort AND date_trunc('month', w.workout_date) = f.month AND w.workout_date <= TIMESTAMP '2026-03-17 00:00:00') AS active
  FROM frame f
)
"""
