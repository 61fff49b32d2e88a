"""Alerts for logins that keep failing, while authentication events stream in.

Events may come late and in any order, so an email's runs are told anew from all its attempts whenever one arrives.  A
late success can also take an alert back.  Results name the latest batch that had something to say about an email.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.operators.logins import LOGIN, login_alerts, logins
from cadence.streaming.jobs import _batch_dir, _run

ALERT = "first_event_id long, email_norm string, run_start timestamp_ntz, run_end timestamp_ntz, alert_at timestamp_ntz, failures long, got_in boolean"


def run_stream_login_alerts(spark: SparkSession, source_dir: str, schema, out_dir: str, checkpoint: str, failures: int = 3,
                            gap_hours: int = 24, files_per_batch: int = 1, available_now: bool = True):
    """Write, per batch, its login attempts and the alerts of all emails that they touch.  A repeated batch replaces its own."""
    events = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    attempts_dir, alerts_dir = os.path.join(out_dir, "attempts"), os.path.join(out_dir, "alerts")

    def sink(batch: DataFrame, batch_id: int):
        logins(batch).write.mode("overwrite").parquet(_batch_dir(attempts_dir, batch_id))
        known = spark.read.schema(f"{LOGIN}, batch long").parquet(attempts_dir)
        touched = known.where(F.col("batch") == batch_id).select("email_norm").distinct().persist()
        theirs = known.where(F.col("batch") <= batch_id).join(touched, "email_norm", "left_semi").dropDuplicates(["event_id"])
        alerts = login_alerts(theirs.drop("batch"), failures, gap_hours)
        touched.join(alerts, "email_norm", "left").write.mode("overwrite").parquet(_batch_dir(alerts_dir, batch_id))
        touched.unpersist()

    return _run(events.writeStream.foreachBatch(sink), checkpoint, available_now)


def stream_login_alerts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts that stand after all batches so far."""
    told = spark.read.schema(f"{ALERT}, batch long").parquet(os.path.join(out_dir, "alerts"))
    latest = F.max("batch").over(Window.partitionBy("email_norm"))
    standing = told.withColumn("latest", latest).where("batch = latest AND first_event_id IS NOT NULL")
    return standing.drop("batch", "latest")
