"""Structured Streaming jobs: continuous import, counters and audit trail.

Every job reads Parquet files as they arrive in a folder, keeps its progress
in a checkpoint folder and writes through ``foreachBatch`` into a folder per
micro-batch id.  A batch replayed after a failure overwrites its own folder,
so output is exactly once across restarts.  ``*_result`` functions read the
final state back as a DataFrame.

Timestamps are zone-less in the tables; watermarks need TIMESTAMP, so event
times are cast for the watermark only (the cast does not reorder instants).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import ingest as I
from cadence.operators import telemetry as T
from cadence.operators.accounts import audit_records
from cadence.sources import history_store as store
from cadence.sources.inbox import registered
from cadence.sources.workout_files import WorkoutFiles


def _batch_dir(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id}")


def _run(query_builder, checkpoint: str, available_now: bool = True):
    """Start a stream and, for availableNow, run it until the input present now is consumed."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


# ---------------------------------------------------------------- continuous import


def _apply_batch(rows: DataFrame, batch_id: int, store_path: str, out_dir: str) -> None:
    """Upsert one batch of incoming rows; its report and quarantine list replace those of an earlier attempt."""
    rows = rows.persist()
    store.upsert_into_store(rows.sparkSession, store_path, I.file_arrivals(rows))
    outcomes = I.file_outcomes(rows)
    I.import_report(outcomes).write.mode("overwrite").parquet(_batch_dir(os.path.join(out_dir, "report"), batch_id))
    I.rejected_files(outcomes).write.mode("overwrite").parquet(_batch_dir(os.path.join(out_dir, "quarantine"), batch_id))
    rows.unpersist()


def run_stream_import(spark: SparkSession, source_dir: str, schema, store_path: str, out_dir: str,
                      checkpoint: str, files_per_batch: int = 1, available_now: bool = True):
    """Upsert each micro-batch of newly arrived device exports into the month-partitioned store.

    No watermark: an export holding workouts of any age is applied.  Files must
    arrive in (received_at, file_id) order; within a batch that order decides.
    """
    exports = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
               .parquet(source_dir))

    def apply(batch: DataFrame, batch_id: int):
        _apply_batch(I.incoming_exports(batch), batch_id, store_path, out_dir)

    return _run(exports.writeStream.foreachBatch(apply), checkpoint, available_now)


def run_folder_import(spark: SparkSession, folder: str, register: DataFrame, store_path: str, out_dir: str,
                      checkpoint: str, available_now: bool = True):
    """The same for the device exports and history CSVs that arrive as files in a folder; ``register`` says whose they are."""
    spark.dataSource.register(WorkoutFiles)
    records = spark.readStream.format("workout_files").load(folder)

    def apply(batch: DataFrame, batch_id: int):
        _apply_batch(I.incoming(registered(batch, register)), batch_id, store_path, out_dir)

    return _run(records.writeStream.foreachBatch(apply), checkpoint, available_now)


# ---------------------------------------------------------------- copies of rows


def _first_seen(batch: DataFrame, batch_id: int, id_col: str, ts_col: str, seen_dir: str) -> DataFrame:
    """The batch's rows whose id no other batch has had, one per id.

    Copies share their timestamp, so ids are kept in a folder per day, and only those of the batch's own days are
    listed and read.  Nothing is forgotten and no row is late.  A replayed batch replaces its own ids and ignores what it
    wrote before.

    The batch is read three times, so a caller may want to cache it.  Cache the result only once it is returned: writing
    ids makes Spark drop and recompute cached rows that were told from earlier ids.
    """
    day = F.to_date(ts_col).alias("day")
    days = [str(r.day or "__HIVE_DEFAULT_PARTITION__") for r in batch.select(day).distinct().collect()]
    rows = batch.dropDuplicates([id_col]).select("*", day)
    reader = batch.sparkSession.read.schema(f"{id_col} long, day date, batch long").option("basePath", seen_dir)
    try:
        seen = reader.parquet(os.path.join(seen_dir, f"day={{{','.join(days)}}}")).where(F.col("batch") != batch_id)
        rows = rows.join(seen, id_col, "left_anti")
    except AnalysisException as exc:  # none of these days has come before
        if "PATH_NOT_FOUND" not in str(exc):
            raise
    ids = rows.select(id_col, "day", F.lit(batch_id).alias("batch"))
    ids.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(seen_dir)
    return rows


# ---------------------------------------------------------------- request counters


def _counter_columns(d):
    counts = T.cumulative_counts(d)
    return [F.count(F.lit(1)).alias("requests"), *[c.alias(f"b{i}") for i, c in enumerate(counts)],
            F.sum(d).alias("sum"), F.count(d).alias("count")]


def run_stream_counters(spark: SparkSession, source_dir: str, schema, out_dir: str, checkpoint: str,
                        files_per_batch: int = 1, available_now: bool = True):
    """Request counters per (method, endpoint, status) and duration buckets, one set of increments per batch.

    Every request counts once, however late it or a copy of it arrives.
    """
    requests = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
                .select("request_id", "ts", "method", "endpoint", "status_code", "duration_s"))

    def sink(batch: DataFrame, batch_id: int):
        batch = batch.persist()
        new = _first_seen(batch, batch_id, "request_id", "ts", f"{out_dir}-seen").persist()
        counts = new.groupBy("method", "endpoint", "status_code").agg(*_counter_columns(F.col("duration_s")))
        counts.write.mode("overwrite").parquet(_batch_dir(out_dir, batch_id))
        new.unpersist()
        batch.unpersist()

    return _run(requests.writeStream.foreachBatch(sink), checkpoint, available_now)


def stream_counters_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counters per (method, endpoint): requests by status, buckets, sum and count."""
    n = len(T.BUCKET_BOUNDS)
    sums = [F.sum(c).alias(c) for c in ("requests", *(f"b{i}" for i in range(n)), "sum", "count")]
    latest = spark.read.parquet(out_dir).groupBy("method", "endpoint", "status_code").agg(*sums)
    per = latest.groupBy("method", "endpoint").agg(
        F.map_from_entries(F.collect_list(F.struct("status_code", "requests"))).alias("requests_by_status"),
        *[F.sum(f"b{i}").alias(f"b{i}") for i in range(n)],
        F.sum("sum").alias("sum"), F.sum("count").alias("count"),
    )
    return per.select("method", "endpoint", "requests_by_status",
                      F.array(*[F.col(f"b{i}") for i in range(n)]).alias("buckets"), "sum", "count")


# ---------------------------------------------------------------- audit trail


def run_stream_audit_trail(spark: SparkSession, source_dir: str, schema, out_dir: str, checkpoint: str,
                           secret: str, salt: str, rounds: int, files_per_batch: int = 1, available_now: bool = True):
    """Pseudonymised audit lines for streamed auth events, each event_id written once."""
    events = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def sink(batch: DataFrame, batch_id: int):
        new = _first_seen(batch, batch_id, "event_id", "ts", f"{out_dir}-seen").persist()
        audit_records(new.drop("day"), secret, salt, rounds).write.mode("overwrite").parquet(_batch_dir(out_dir, batch_id))
        new.unpersist()

    return _run(events.writeStream.foreachBatch(sink), checkpoint, available_now)


def stream_audit_trail_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """All audit records written so far, one per event_id."""
    rec = spark.read.parquet(out_dir)
    return rec.select("event_id", "ts", "level", "subject_id", "actor_id", "line")


def running_audit_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Events per action and result so far, from the written records."""
    return spark.read.parquet(out_dir).groupBy("action", "result").count()
