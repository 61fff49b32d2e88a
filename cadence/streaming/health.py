"""Sliding service health from streamed requests, safe from clocks that run ahead.

State expires by a clock that no request can set: the request's own time, but never later than its arrival.  A
request that claims to come from the future still counts in the windows it names.  Its counts leave the state at once,
as a piece of their own that results add to the rest of the window.

Finished windows are appended to a table, each once.  Those still open are read from the stream's state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import telemetry as T
from cadence.streaming.jobs import _batch_dir, _run

WINDOW_SECONDS, STEP_SECONDS = 300, 30
COUNTS = ["requests", "errors", *(f"b{i}" for i in range(len(T.BUCKET_BOUNDS)))]
PIECES = f"window_start timestamp, {', '.join(f'{c} long' for c in COUNTS)}, batch long"


def _step_start(ts: Column) -> Column:
    """The start of the step that holds a time, in whole seconds since the epoch."""
    return F.floor(F.unix_micros(ts) / (STEP_SECONDS * 1_000_000)) * STEP_SECONDS


def run_stream_service_health(spark: SparkSession, source_dir: str, schema, out_dir: str, checkpoint: str,
                              lateness_seconds: int = 600, files_per_batch: int = 1, available_now: bool = True):
    """Count requests, errors and durations in 5-minute windows every 30 seconds, and append windows when they end.

    A request counts if it arrived at most ``lateness_seconds`` after it happened.  Files must arrive in order of
    ingestion: then no request that counts comes after its windows have been closed.
    """
    happened, arrived = F.col("ts").cast("timestamp"), F.col("ingested_at").cast("timestamp")
    requests = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
                .where(F.col("ingested_at") <= F.col("ts") + F.make_dt_interval(secs=F.lit(lateness_seconds)))
                .withColumn("clock", F.least(happened, arrived))
                .withWatermark("clock", f"{lateness_seconds} seconds")
                .dropDuplicates(["request_id", "clock"]))
    timed = requests.withColumn("w", F.window("clock", f"{WINDOW_SECONDS} seconds", f"{STEP_SECONDS} seconds"))
    first_to_end = F.unix_seconds("w.end") == _step_start(F.col("clock")) + STEP_SECONDS
    last = _step_start(happened)
    ahead = F.sequence(last - WINDOW_SECONDS + STEP_SECONDS, last, F.lit(STEP_SECONDS).cast("long"))
    starts = (F.when(happened <= F.col("clock"), F.array(F.unix_seconds("w.start")))
              .when(first_to_end, ahead).otherwise(F.array().cast("array<long>")))
    counts = timed.withColumn("start", F.explode(starts)).groupBy("w", "start").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(T.is_error(F.col("status_code")), F.lit(1))).alias("errors"),
        *[c.alias(f"b{i}") for i, c in enumerate(T.cumulative_counts(F.col("duration_s")))],
    )
    pieces = counts.select(F.timestamp_seconds("start").alias("window_start"), *COUNTS)

    def sink(batch: DataFrame, batch_id: int):
        batch.write.mode("overwrite").parquet(_batch_dir(out_dir, batch_id))

    return _run(pieces.writeStream.outputMode("append").foreachBatch(sink), checkpoint, available_now)


def open_windows(spark: SparkSession, checkpoint: str) -> tuple[DataFrame, int]:
    """Counts of the windows that the stream hasn't finished, from its state, and the batch they were true after."""
    operator = spark.read.format("state-metadata").load(checkpoint).where("operatorName = 'stateStoreSave'").first()
    state = spark.read.format("statestore").option("operatorId", operator.operatorId).option("batchId", operator.maxBatchId).load(checkpoint)
    named = F.col("value").cast(f"struct<{','.join(f'{c}:long' for c in COUNTS)}>")
    return state.select(F.timestamp_seconds("key.start").alias("window_start"), named.alias("counts")).select("window_start", "counts.*"), operator.maxBatchId


def stream_service_health_result(spark: SparkSession, out_dir: str, checkpoint: str, finished_only: bool = False) -> DataFrame:
    """Requests, rate, error share and p95 latency of every window so far, or of the finished ones."""
    pieces = spark.read.schema(PIECES).parquet(out_dir)
    if not finished_only:
        still_open, batch = open_windows(spark, checkpoint)
        pieces = pieces.where(F.col("batch") <= batch).select("window_start", *COUNTS).unionByName(still_open)
    windows = pieces.groupBy("window_start").agg(*(F.sum(c).alias(c) for c in COUNTS))
    buckets = F.array(*[F.col(f"b{i}") for i in range(len(T.BUCKET_BOUNDS))])
    end = F.col("window_start") + F.make_dt_interval(secs=F.lit(WINDOW_SECONDS))
    return windows.select(
        F.col("window_start").cast("timestamp_ntz").alias("window_start"),
        end.cast("timestamp_ntz").alias("window_end"),
        "requests",
        (F.col("requests") / F.lit(float(WINDOW_SECONDS))).alias("rate"),
        (F.lit(100.0) * F.col("errors") / F.col("requests")).alias("error_pct"),
        T.quantile_from_buckets(T.default_bounds(), buckets, 0.95).alias("p95"),
    )
