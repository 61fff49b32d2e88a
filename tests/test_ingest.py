"""Import jobs against a sequential plain-Python replay of the same files."""

import csv
import datetime as dt
import io
import json
import math
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cadence.operators import ingest as I
from cadence.plans import ingest_jobs as J
from cadence.sources.device_exports import body_text, embedded_objects
from cadence.sources.workout_files import scan

METRIC_KEYS = ["distance", "averageSpeed", "totalCalories", "avgHeartRate", "avgRpm", "avgLevel"]
CSV_COLS = ["Workout_Date", "Distance", "Avg_Speed", "Workout_Time", "Total_Calories", "Heart_Rate", "RPM", "Level"]
NUM = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def number(v):
    if v is None or isinstance(v, bool) or isinstance(v, (list, dict)):
        return None
    t = repr(v) if isinstance(v, (int, float)) else str(v).strip()
    if not NUM.fullmatch(t):
        return None
    x = float(t)
    return x if math.isfinite(x) else None


def as_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v) if math.isfinite(v) else None
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
        return int(v)
    return None


def export_rows(content):
    """(accepted, rows) of one export by the import rules, in file order."""
    objs = [o for _, o in embedded_objects(body_text(content))]
    if not objs:
        return False, []
    rows = []
    for o in objs:
        d, t = o.get("workoutDate"), o.get("totalWorkoutTime")
        if not isinstance(d, dict) or not isinstance(t, dict) or any(k not in d for k in ("Month", "Day", "Year")) \
                or any(k not in t for k in ("Hours", "Minutes")) or any(k not in o for k in METRIC_KEYS):
            return False, []
        h, m = as_int(t["Hours"]), as_int(t["Minutes"])
        if h is None or m is None:
            return False, []
        mo, da, yr = (as_int(d[k]) for k in ("Month", "Day", "Year"))
        try:
            day = dt.datetime(yr + 2000 if 0 <= yr < 100 else yr, mo, da)
        except (TypeError, ValueError):
            continue
        rows.append((day, float(h * 60 + m), *[number(o[k]) for k in METRIC_KEYS]))
    return True, rows


def parse_date(s):
    s = (s or "").strip()
    for f in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S"):
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}", s):
            try:
                return dt.datetime.strptime(s, f)
            except ValueError:
                pass
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
        try:
            return dt.datetime.strptime(s, "%Y-%m-%d")
        except ValueError:
            return None
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})", s)
    if m:
        y = int(m.group(3)) + (2000 if len(m.group(3)) == 2 else 0)
        try:
            return dt.datetime(y, int(m.group(1)), int(m.group(2)))
        except ValueError:
            return None
    return None


def upload_rows(text):
    if not text:
        return False, []
    rows = list(csv.reader(io.StringIO(text, newline="")))
    header = rows[0] if rows else []
    if any(c not in header for c in CSV_COLS):
        return False, []
    idx = {c: header.index(c) for c in CSV_COLS}
    out = []
    for r in rows[1:]:
        if not r or r == [""]:
            continue
        def cell(c, r=r):
            return r[idx[c]] if idx[c] < len(r) else None
        d = parse_date(cell("Workout_Date"))
        if d is None:
            continue
        vals = {c: number(cell(c)) for c in CSV_COLS[1:]}
        out.append((d, vals["Workout_Time"], vals["Distance"], vals["Avg_Speed"], vals["Total_Calories"],
                    vals["Heart_Rate"], vals["RPM"], vals["Level"]))
    return True, out


def replay(history, files):
    """Sequential upsert: dict keyed by (athlete, date, minutes), later wins whole."""
    state = {}
    if history is not None:
        for r in history.sort_values("seq").itertuples():
            t = None if pd.isna(r.workout_time) else r.workout_time
            state[(r.athlete_id, r.workout_date.to_pydatetime(), t)] = (
                None if pd.isna(r.distance) else r.distance, None if pd.isna(r.avg_speed) else r.avg_speed,
                None if pd.isna(r.total_calories) else r.total_calories,
                None if pd.isna(r.heart_rate) else r.heart_rate, None if pd.isna(r.rpm) else r.rpm,
                None if pd.isna(r.level) else r.level)
    for athlete, rows in files:
        for row in rows:
            state[(athlete, row[0], row[1])] = tuple(row[2:])
    return state


def export_files(ex):
    out = []
    for r in ex.sort_values(["received_at", "file_id"]).itertuples():
        ok, rows = export_rows(r.content)
        if ok:
            # rows hold (date, minutes, distance, speed, calories, hr, rpm, level)
            out.append((r.athlete_id, rows))
    return out


def upload_files(up):
    out = []
    for r in up.sort_values(["received_at", "upload_id"]).itertuples():
        ok, rows = upload_rows(r.csv_text)
        if ok:
            out.append((r.athlete_id, [(d, t, di, sp, ca, hr, rpm, lv) for d, t, di, sp, ca, hr, rpm, lv in rows]))
    return out


def spark_state(df):
    return {(r.athlete_id, r.workout_date, r.workout_time): (r.distance, r.avg_speed, r.total_calories,
                                                            r.heart_rate, r.rpm, r.level) for r in df.collect()}


def same_state(got, want):
    assert set(got) == set(want)
    for k, v in want.items():
        for a, b in zip(got[k], v):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12), (k, got[k], v)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def pq(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def test_json_extract_matches_scanner(spark, folder):
    got = {(r.file_id, r.ordinal): r.json for r in J.json_extract(spark, folder).collect()}
    want = {}
    for r in pq(folder, "device_exports").itertuples():
        for i, (text, _) in enumerate(embedded_objects(body_text(r.content)), 1):
            want[(r.file_id, i)] = text
            json.loads(text)
    assert got == want


def test_truncated_record_leaks_inner_objects():
    body = '{"a": {"b": 1}, "c": [1, 2\n{"ok": 1} text {not json} {"x": 2}'
    assert [t for t, _ in embedded_objects(body)] == ['{"b": 1}', '{"ok": 1}', '{"x": 2}']


def test_device_export_import_matches_replay(spark, folder):
    ex, hist = pq(folder, "device_exports"), pq(folder, "workout_history")
    want = replay(hist, [(a, [(d, t, *m) for d, t, *m in rows]) for a, rows in export_files(ex)])
    got = spark_state(J.device_export_import(spark, folder))
    same_state(got, want)


def test_history_csv_import_matches_replay(spark, folder):
    up, hist = pq(folder, "history_uploads"), pq(folder, "workout_history")
    want = replay(hist, upload_files(up))
    got = spark_state(J.history_csv_import(spark, folder))
    same_state(got, want)


def test_full_rebuild_matches_replay(spark, folder):
    ex, up = pq(folder, "device_exports"), pq(folder, "history_uploads")
    files = []
    for r in ex.itertuples():
        ok, rows = export_rows(r.content)
        files.append(((r.received_at, 0, r.file_id), r.athlete_id, rows if ok else []))
    for r in up.itertuples():
        ok, rows = upload_rows(r.csv_text)
        files.append(((r.received_at, 1, r.upload_id), r.athlete_id, rows if ok else []))
    files.sort(key=lambda f: f[0])
    want = replay(None, [(a, rows) for _, a, rows in files])
    got = spark_state(J.full_history_rebuild(spark, folder))
    same_state(got, want)


def test_import_report_counts(spark, folder):
    got = {(r.kind, r.file_id): (r.accepted, r.rows) for r in J.import_report(spark, folder).collect()}
    for r in pq(folder, "device_exports").itertuples():
        ok, rows = export_rows(r.content)
        assert got[("device_export", r.file_id)] == (ok, len(rows) if ok else 0)
    for r in pq(folder, "history_uploads").itertuples():
        ok, rows = upload_rows(r.csv_text)
        assert got[("history_csv", r.upload_id)] == (ok, len(rows) if ok else 0)


def test_history_merge_is_idempotent(spark, folder):
    once = J.history_merge(spark, folder)
    twice = I.history_merge(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == once.select("athlete_id", "workout_date", "workout_time").distinct().count()


def files_in_order(folder):
    """((received_at, 0 or 1, id), kind, athlete, accepted, rows) of all files."""
    files = []
    for r in pq(folder, "device_exports").itertuples():
        files.append(((r.received_at, 0, r.file_id), "device_export", r.athlete_id, *export_rows(r.content)))
    for r in pq(folder, "history_uploads").itertuples():
        files.append(((r.received_at, 1, r.upload_id), "history_csv", r.athlete_id, *upload_rows(r.csv_text)))
    return sorted(files, key=lambda f: f[0])


def test_import_effects_match_replay(spark, folder):
    """Every file applied on its own to a dictionary of the history, counting what changes."""
    state, want, last = replay(pq(folder, "workout_history"), []), {}, {}
    starting = len(state)
    for (_, _, file_id), kind, athlete, accepted, rows in files_in_order(folder):
        brought = {(athlete, row[0], row[1]): tuple(row[2:]) for row in rows}
        added = sum(key not in state for key in brought)
        unchanged = sum(state.get(key) == metrics for key, metrics in brought.items())
        want[kind, file_id] = [accepted, len(rows), added, len(brought) - added - unchanged, unchanged, 0]
        state.update(brought)
        last.update(dict.fromkeys(brought, (kind, file_id)))
    for file in last.values():
        want[file][-1] += 1
    got = J.import_effects(spark, folder).collect()
    assert {(r.kind, r.file_id): [*r[2:]] for r in got} == want
    assert starting + sum(r.added for r in got) == len(state)


def test_workout_normalize_matches_plain_rows(spark, folder):
    got = {(r.file_id, r.ordinal): (r.athlete_id, r.workout_date, r.workout_time, r.distance, r.level) for r in J.workout_normalize(spark, folder).collect()}
    want = []
    for r in pq(folder, "device_exports").itertuples():
        want += [(r.file_id, (r.athlete_id, day, minutes, metrics[0], metrics[5])) for day, minutes, *metrics in export_rows(r.content)[1]]
    assert [(file_id, row) for (file_id, _), row in sorted(got.items())] == sorted(want, key=lambda w: w[0])


def test_history_validate_matches_headers(spark, folder):
    got = {r.upload_id: (r.valid, r.missing, r.extra) for r in J.history_validate(spark, folder).collect()}
    for r in pq(folder, "history_uploads").itertuples():
        header = next(csv.reader(io.StringIO(r.csv_text or "", newline="")), [])
        missing = [c for c in CSV_COLS if c not in header]
        assert got.pop(r.upload_id) == (bool(r.csv_text) and not missing, missing, [c for c in header if c not in CSV_COLS])
    assert not got


def test_history_merge_is_written(spark, folder, tmp_path):
    merged = J.history_merge(spark, folder, str(tmp_path))
    assert sorted(map(str, J.store.read_store(spark, str(tmp_path)).collect())) == sorted(map(str, merged.drop("seq").collect()))


def test_import_undo_matches_replay(spark, folder, tmp_path):
    hist, files = pq(folder, "workout_history"), files_in_order(folder)
    undone = {athlete: order for order, _, athlete, accepted, _ in files if accepted}
    before = replay(hist, [(athlete, rows) for _, _, athlete, _, rows in files])
    after = replay(hist, [(athlete, rows) for order, _, athlete, _, rows in files if undone.get(athlete) != order])
    want = {key: ("removed", (None,) * 6) if key not in after else ("restored", after[key]) for key, row in before.items() if after.get(key) != row}
    changes = J.import_undo(spark, folder, out_dir=str(tmp_path)).collect()
    assert {tuple(r[:3]): (r.action, tuple(r[4:])) for r in changes} == want
    assert {a for a, _ in want.values()} == {"removed", "restored"}
    path = str(tmp_path / "history")
    same_state(spark_state(J.store.read_store(spark, path)), after)
    same_state(spark_state(J.store.read_store(spark, path, version=1)), before)


def test_parsed_records_leave_before_the_next_files_are_parsed(spark):
    class Record(tuple):
        alive = 0

        def __new__(cls):
            Record.alive += 1
            return super().__new__(cls, (Record.alive,))

        def __del__(self):
            Record.alive -= 1

    files = spark.range(0, 800, 1, 8).select("id", F.repeat(F.lit("x"), 100_000).alias("text"))
    got = scan(files, "text", lambda text: [Record()], "alive int").agg(F.count_distinct("id").alias("files"), F.max("alive").alias("alive")).first()
    assert got.files == 800
    assert got.alive < 50  # of 100 files in a task
