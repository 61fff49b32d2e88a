"""Activity reports against plain loops over the same rows."""

import datetime as dt
import math
import os

import pandas as pd
import pytest

from cadence.operators import activity
from cadence.plans import activity_reports as R
from cadence.plans import activity_sql as S
from cadence.plans import telemetry_reports
from tests.compare import assert_same_rows, duckdb_rows, rows_of_spark


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def stamp(value):
    return None if value is None or pd.isna(value) else pd.Timestamp(value).to_pydatetime()


def test_personal_records(spark, tables):
    names = {"distance": "Distance", "avg_speed": "Avg_Speed", "workout_time": "Workout_Time", "total_calories": "Total_Calories",
             "heart_rate": "Heart_Rate", "rpm": "RPM", "level": "Level"}
    latest = {}
    for row in table(tables, "workout_history").sort_values("seq").to_dict("records"):
        minutes = row["workout_time"]
        latest[row["athlete_id"], row["workout_date"], None if math.isnan(minutes) else minutes] = row
    best, expected = {}, {}
    for row in sorted(latest.values(), key=lambda r: (r["workout_date"], r["seq"])):
        for column, name in names.items():
            value, series = row[column], (row["athlete_id"], name)
            if not math.isnan(value) and value > best.get(series, (-math.inf,))[0]:
                expected[*series, row["seq"]] = (value, best.get(series, (None,))[0])
                best[series] = (value, row["seq"])
    rows = R.personal_records(spark, tables).collect()
    assert {(r.athlete_id, r.metric, r.seq): (r.value, r.previous) for r in rows} == expected
    assert {(r.athlete_id, r.metric): (r.value, r.seq) for r in rows if r.standing} == best


def test_request_sessions(spark, tables):
    events = table(tables, "request_events").drop_duplicates("request_id").dropna(subset="account_id").sort_values(["account_id", "ts", "request_id"])
    visits = []
    for r in events.itertuples():
        if not visits or visits[-1][0].account_id != r.account_id or r.ts - visits[-1][-1].ts > pd.Timedelta(minutes=30):
            visits.append([])
        visits[-1].append(r)
    expected = {
        (int(v[0].account_id), stamp(v[0].ts)): (stamp(v[-1].ts), len(v), sum(len(r.status_code) == 3 and r.status_code[0] in "45" for r in v),
                                                  len({r.endpoint for r in v}), v[0].endpoint)
        for v in visits
    }
    rows = R.request_sessions(spark, tables).collect()
    assert {(r.account_id, r.session_start): (r.session_end, r.requests, r.errors, r.endpoints, r.first_endpoint) for r in rows} == expected


def test_account_activity(spark, tables):
    history, exports, uploads, requests, auth = (
        table(tables, n) for n in ("workout_history", "device_exports", "history_uploads", "request_events", "auth_events"))
    files = pd.concat([exports[exports.source == "upload"], uploads])
    requests, auth = requests.drop_duplicates("request_id"), auth.drop_duplicates("event_id")
    auth = auth[auth.action == "login"].assign(email=auth.email.str.strip().str.lower())
    rows = {r.id: r for r in R.account_activity_report(spark, tables).collect()}
    accounts = table(tables, "accounts")
    assert rows.keys() == set(accounts.id)
    for account in accounts.itertuples():
        row, own = rows[account.id], auth[(auth.email == account.email) & (account.email != "")]
        won = own[own.result == "success"]
        for times, n, last in (
            (history.workout_date[history.athlete_id == account.id], row.workouts, row.last_workout),
            (files.received_at[files.athlete_id == account.id], row.uploads, row.last_upload),
            (requests.ts[requests.account_id == account.id], row.requests, row.last_request),
            (won.ts, row.logins, row.last_login),
        ):
            assert (n, last) == (len(times), stamp(times.max()))
        assert row.failed_logins == (own.result == "failure").sum()
        assert row.last_active == max((t for t in (row.last_upload, row.last_request, row.last_login) if t), default=None, key=lambda t: t or dt.datetime.min)


@pytest.mark.parametrize("job, sql", [(R.goal_streaks, S.GOAL_STREAKS_TWO_WORKOUTS_SQL), (R.cohort_retention, S.COHORT_RETENTION_SQL)])
def test_matches_sql(spark, tables, job, sql):
    assert_same_rows(rows_of_spark(job(spark, tables)), duckdb_rows(sql, tables))


def test_streaks_cross_years_and_prefer_the_latest(spark):
    days = {1: ["2025-12-22", "2025-12-27", "2025-12-28", "2026-01-03", "2026-01-04", "2026-02-01", "2026-02-02"],  # two weeks, a miss, one week
            2: ["2026-01-04", "2026-01-05", "2026-01-18", "2026-01-19"], 3: ["2026-01-04"]}
    rows = [(i * 100 + n, i, dt.datetime.fromisoformat(day), 30.0) for i, own in days.items() for n, day in enumerate(own)]
    history = spark.createDataFrame(rows, "seq long, athlete_id long, workout_date timestamp_ntz, workout_time double")
    history = history.selectExpr("*", *(f"CAST(NULL AS DOUBLE) AS {c}" for c in ("distance", "avg_speed", "total_calories", "heart_rate", "rpm", "level")))
    day = dt.date.fromisoformat
    assert {tuple(r) for r in activity.goal_streaks(history, 2).collect()} == {
        (1, 2, day("2025-12-21"), day("2025-12-28"), 4), (2, 1, day("2026-01-18"), day("2026-01-18"), 2), (3, 0, None, None, 0)}


def test_service_incidents(spark, tables):
    rows = table(tables, "request_events").drop_duplicates("request_id")
    rows["error"] = [len(s) == 3 and s[0] in "45" for s in rows.status_code]
    bounds = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0]
    red = []
    for start, own in rows.groupby(rows.ts.dt.floor("5min")):
        rank, below, p95, low = 0.95 * own.duration_s.count(), 0, 10.0, 0.0
        for bound in bounds:
            count = int((own.duration_s <= bound).sum())
            if count >= rank:
                p95 = low + (bound - low) * (rank - below) / (count - below)
                break
            below, low = count, bound
        share = 100 * own.error.mean()
        if share >= 5 or p95 >= 1:
            if not red or start - red[-1][-1][0] != pd.Timedelta("5min"):
                red.append([])
            red[-1].append((start, own, share, p95))
    want = []
    for incident in red:
        own = pd.concat(w[1] for w in incident)
        failed = own[own.error]
        top = min(((-n, e) for e, n in failed.endpoint.value_counts().items()), default=(0, None))[1]
        want.append((incident[0][0].to_pydatetime(), (incident[-1][0] + pd.Timedelta("5min")).to_pydatetime(), len(incident), len(own), len(failed),
                     max(w[2] for w in incident), max(w[3] for w in incident), failed.account_id.dropna().nunique(), top))
    got = telemetry_reports.service_incidents(spark, tables)
    assert want and got.columns[0] == "incident_start"
    assert_same_rows(rows_of_spark(got), want)
