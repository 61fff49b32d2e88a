"""The persisted history over several imports, and files in a folder as a source."""

import datetime as dt
import json

import pytest

from cadence.operators import ingest as I
from cadence.plans import ingest_jobs as J
from cadence.sources import history_store as store
from cadence.sources.inbox import records_in
from cadence.sources.workout_files import files_in
from cadence.streaming.jobs import run_folder_import

HEADER = "Workout_Date,Distance,Avg_Speed,Workout_Time,Total_Calories,Heart_Rate,RPM,Level"
REGISTER = "kind string, file_id long, athlete_id long, source string, file_name string, received_at timestamp_ntz, ending string"


def rows(df):
    return sorted(map(str, df.collect()))


def test_imports_into_one_store_add_up(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    J.device_export_import(spark, tables, str(tmp_path / "one"))
    after_both = rows(J.history_csv_import(spark, tables, str(tmp_path / "one")))
    J.history_csv_import(spark, tables, str(tmp_path / "one"))
    path = str(tmp_path / "one" / "history")
    assert rows(store.read_store(spark, path)) == after_both
    alone = J.device_export_import(spark, tables, str(tmp_path / "two")).count()
    assert len(after_both) > alone == store.read_store(spark, path, version=2).count()
    with pytest.raises(ValueError, match="already holds a history"):
        J.full_history_rebuild(spark, tables, str(tmp_path / "one"))


def arrival(spark, *workouts):
    """Rows (date, distance) of one athlete, as a file that has just arrived."""
    made = [(I.EXPORT, 1, 7, "disk", "f", dt.datetime(2026, 3, 1), i, None, day, 30.0, distance, *[None] * 5) for i, (day, distance) in enumerate(workouts)]
    types = "kind string, file_id long, athlete_id long, source string, file_name string, received_at timestamp_ntz, ordinal int, problem string, "
    return I.file_arrivals(spark.createDataFrame(made, types + "workout_date timestamp_ntz, " + ", ".join(f"{c} double" for c in I.MERGED_COLUMNS[2:])))


def test_a_stopped_import_changes_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "history")
    table = store.history_table(spark, path)
    assert not store.store_exists(spark, path) and store.read_store(spark, path).count() == 0
    january, march = dt.datetime(2026, 1, 5), dt.datetime(2026, 3, 5)
    store.upsert_into_store(spark, path, arrival(spark, (january, 1.0), (march, 2.0)))
    before = rows(store.read_store(spark, path))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "createDataFrame", stop)  # the months are written by then, but their list isn't
        with pytest.raises(KeyboardInterrupt):
            table.replace(table.read().withColumn("distance", store.F.lit(9.0)))
    assert rows(store.read_store(spark, path)) == before

    store.upsert_into_store(spark, path, arrival(spark, (march, 3.0)))
    assert {r.workout_date: r.distance for r in store.read_store(spark, path).collect()} == {january: 1.0, march: 3.0}
    assert rows(store.read_store(spark, path, version=1)) == before
    first, second = (table.snapshot(v)[1] for v in (1, 2))
    assert first["2026-01"] == second["2026-01"] and first["2026-03"] != second["2026-03"]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):  # as for the later of two imports that began together
        table.publish(table.read(), 2, {})


def export_file(**changes):
    workout = {"workoutDate": {"Month": 2, "Day": 3, "Year": 2026}, "totalWorkoutTime": {"Hours": 0, "Minutes": 30}, "distance": 5, "averageSpeed": 10,
               "totalCalories": 99, "avgHeartRate": None, "avgRpm": 60, "avgLevel": "3"}
    return "header\n" * 8 + json.dumps(workout | changes)


def fill(folder):
    """Made-up files, of which many are damaged on purpose; returns what the report must say of each."""
    (folder / "1.csv").write_text(f"{HEADER}\n2026-02-01,5,15,20,100,,60,3\n\n2026-02-02 10:00:60,5,15,20,100,,60,3\n")
    (folder / "2.csv").write_text("")
    (folder / "3.csv").write_text(HEADER + "\n")
    (folder / "4.csv").write_text(f'{HEADER},Notes\n\n2026-02-03,4,,,,,,,"{"x" * 200_000}"\n')  # longer than a cell may be by default
    (folder / "5.csv").write_bytes(f"{HEADER}\n2026-02-01,5,15,20,100,,60,\xff\n".encode("latin-1"))
    (folder / "6.csv").write_text("Workout_Date,distance\n2026-02-01,5\n")
    (folder / "1.DAT").write_text(export_file())
    (folder / "2.DAT").write_text(export_file(totalWorkoutTime={"Hours": int("9" * 400), "Minutes": 1}))
    (folder / "3.dat").write_text(export_file(totalWorkoutTime={"Hours": "9" * 5_000, "Minutes": 1}))
    (folder / "4.DAT").write_text("")
    (folder / "5.DAT").write_text(export_file(workoutDate={"Month": 2, "Day": 30, "Year": 2026}))
    (folder / "6.DAT").write_text(export_file(workoutDate={"Month": 2}))
    (folder / "99.csv").write_text(f"{HEADER}\n2026-02-01,5,15,20,100,,60,3\n")  # not in the register
    (folder / "notes.csv").write_text("no id")
    (folder / f"{'9' * 30}.csv").write_text("no id either")
    (folder / "readme.txt").write_text("another kind of file")
    uploads = [None, "empty_file", None, None, "not_utf8", "missing_columns: Distance, Avg_Speed, Workout_Time, Total_Calories, Heart_Rate, RPM, Level"]
    exports = [None, "bad_duration", "bad_duration", "no_objects", None, "missing_key"]
    counts = {I.UPLOAD: [1, 0, 0, 1, 0, 0], I.EXPORT: [1, 0, 0, 0, 0, 0]}
    return {(kind, i): (reason, counts[kind][i - 1]) for kind, reasons in ((I.UPLOAD, uploads), (I.EXPORT, exports)) for i, reason in enumerate(reasons, 1)}


@pytest.fixture
def register(spark):
    at = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([(kind, i, 7, "disk", f"{i}", at, ending) for kind, ending in ((I.EXPORT, "dat"), (I.UPLOAD, "csv")) for i in range(1, 7)], REGISTER)


def test_damaged_files_are_rejected_alone(spark, tmp_path, register):
    expected = fill(tmp_path)
    (tmp_path / "link.csv").symlink_to(tmp_path / "nowhere")
    parsed = I.incoming(records_in(spark, str(tmp_path), register))
    assert {(r.kind, r.file_id): (r.reason, r.rows) for r in I.file_outcomes(parsed).collect()} == expected
    taken = {(r.kind, r.file_id, r.ordinal, r.workout_time, r.distance, r.level) for r in I.dated(parsed).collect()}
    assert taken == {(I.UPLOAD, 1, 1, 20.0, 5.0, 3.0), (I.UPLOAD, 4, 2, None, 4.0, None), (I.EXPORT, 1, 1, 30.0, 5.0, 3.0)}
    assert files_in(spark, str(tmp_path / "missing")).count() == 0


def test_files_are_imported_as_they_arrive(spark, tmp_path, register):
    inbox, out = tmp_path / "inbox", tmp_path / "out"
    inbox.mkdir()

    def run():
        run_folder_import(spark, str(inbox), register, str(out / "history"), str(out), str(tmp_path / "progress"))
        report = spark.read.parquet(str(out / "report")).collect()
        return sorted((r.kind, r.file_id, r.accepted, r.rows) for r in report), store.read_store(spark, str(out / "history")).count()

    (inbox / "5.csv").write_text(f"{HEADER}\n2026-01-01,5,15,20,100,,60,3\n")
    assert run() == ([(I.UPLOAD, 5, True, 1)], 1)
    assert run() == ([(I.UPLOAD, 5, True, 1)], 1)
    (inbox / "6.DAT").write_text(export_file())
    (inbox / "6.csv").write_bytes(b"\xff")
    assert run() == ([(I.EXPORT, 6, True, 1), (I.UPLOAD, 5, True, 1), (I.UPLOAD, 6, False, 0)], 2)


def test_files_are_parsed_once_and_where_they_lie(spark, data_root, tmp_path):
    for name in ("device_exports", "history_uploads"):  # as many files as there are cores, so that nothing has to be dealt out
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(4).write.parquet(str(tmp_path / name))
    parsed = I.incoming_files(*(spark.read.parquet(str(tmp_path / name)) for name in ("device_exports", "history_uploads")))
    for report in (parsed, I.file_outcomes(parsed)):
        plan = report._jdf.queryExecution().executedPlan().toString()
        before_parsing = plan.split("MapInArrow", 1)[1]
        assert plan.count("MapInArrow") == 2 and "Exchange" not in before_parsing
