"""Streamed rows count once, whichever batch their copies come in."""

import datetime as dt

from cadence.streaming.jobs import _first_seen, run_stream_counters, stream_counters_result


def test_copies_are_told_across_batches_and_replays(spark, tmp_path):
    day = lambda n: dt.datetime(2026, 3, n, 12)

    def new(batch_id, *rows):
        batch = spark.createDataFrame(rows, "id long, ts timestamp_ntz")
        return sorted(r.id for r in _first_seen(batch, batch_id, "id", "ts", str(tmp_path / "seen")).collect())

    assert new(0, (1, day(1)), (1, day(1)), (2, day(2)), (9, None)) == [1, 2, 9]
    assert new(1, (1, day(1)), (3, day(1)), (4, day(3)), (9, None)) == [3, 4]
    assert new(1, (1, day(1)), (3, day(1)), (4, day(3)), (9, None)) == [3, 4]  # the same batch once more
    assert new(2, (4, day(3)), (5, day(5))) == [5]
    assert new(3, (6, day(6))) == [6]


def test_counters_read_each_batch_once(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / name) for name in ("source", "out", "checkpoint"))
    schema = "request_id long, ts timestamp_ntz, method string, endpoint string, status_code string, duration_s double"
    request = lambda i, day=1: (i, day and dt.datetime(2026, 3, day, 12), None if i % 2 else "GET", "/home", "200", 0.5)
    read = []
    for batch in ([request(1), request(1), request(2), request(7, None)], [request(2), request(3, 2), request(4), request(7, None), request(8, None)]):
        spark.createDataFrame(batch, schema).write.mode("append").parquet(source)
        query = run_stream_counters(spark, source, spark.read.parquet(source).schema, out, checkpoint, files_per_batch=100)
        read += [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]]
    assert read == [4, 5]
    found = {r.method: (r.requests_by_status, r["count"], r["sum"]) for r in stream_counters_result(spark, out).collect()}
    assert found == {None: ({"200": 3}, 3, 1.5), "GET": ({"200": 3}, 3, 1.5)}
