"""Runs of failed logins against a loop over each email's attempts, as a batch and as a stream in any order."""

import datetime as dt
import os
import random

import pandas as pd
import pytest

from cadence.operators.logins import login_alerts, logins
from cadence.sources.tables import read_table
from cadence.streaming.alerts import run_stream_login_alerts, stream_login_alerts_result


def plainly(events, failures, gap):
    tried = {}
    for e in events:
        email = (e["email"] or "").strip().lower()
        if e["action"] == "login" and e["result"] in ("success", "failure") and email:
            tried.setdefault(email, {})[e["event_id"]] = (e["ts"], e["event_id"], e["result"] == "success")
    found = set()
    for email, own in tried.items():
        run = []
        for attempt in [*sorted(own.values()), None]:
            if attempt and not attempt[2] and run and attempt[0] - run[-1][0] <= gap:
                run.append(attempt)
                continue
            if len(run) >= failures:
                got_in = bool(attempt and attempt[2] and attempt[0] - run[-1][0] <= gap)
                found.add((run[0][1], email, run[0][0], run[-1][0], run[failures - 1][0], len(run), got_in))
            run = [attempt] if attempt and not attempt[2] else []
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("failures, hours", [(3, 24), (2, 5), (1, 100)])
def test_runs_of_failures(spark, data_root, folder, failures, hours):
    tables = os.path.join(data_root, folder)
    events = pd.read_parquet(os.path.join(tables, "auth_events.parquet")).to_dict("records")
    want = plainly([e | {"ts": e["ts"].to_pydatetime()} for e in events], failures, dt.timedelta(hours=hours))
    got = login_alerts(logins(read_table(spark, tables, "auth_events")), failures, hours)
    assert want and {tuple(r) for r in got.collect()} == want


def test_late_events_change_alerts(spark, tmp_path):
    """Made-up logins in shuffled batches, some of them delivered twice."""
    rng, start = random.Random(8), dt.datetime(2026, 3, 9)
    events = [{"event_id": i, "ts": start + dt.timedelta(hours=rng.randrange(300)), "action": "login", "email": rng.choice(["a@x.org", " B@x.org", "c@x.org"]),
               "result": rng.choice(["failure", "failure", "success"])} for i in range(90)]
    schema = "event_id long, ts timestamp_ntz, action string, email string, result string"
    rng.shuffle(events)
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for i in range(3):
        spark.createDataFrame(events[30 * i : 30 * i + 35], schema).coalesce(1).write.mode("append").parquet(source)
        run_stream_login_alerts(spark, source, spark.read.parquet(source).schema, out, str(tmp_path / "progress"))
        want = plainly(events[: 30 * i + 35], 3, dt.timedelta(hours=24))
        assert want and {tuple(r) for r in stream_login_alerts_result(spark, out).select(
            "first_event_id", "email_norm", "run_start", "run_end", "alert_at", "failures", "got_in").collect()} == want
