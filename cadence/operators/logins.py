"""Login attempts that keep failing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.text import normalize_email

LOGIN = "event_id long, email_norm string, ts timestamp_ntz, ok boolean"


def logins(events: DataFrame) -> DataFrame:
    """(event_id, email_norm, ts, ok) of each login attempt on an email; copies count once."""
    tried = events.where("action = 'login' AND result IN ('success', 'failure')").dropDuplicates(["event_id"])
    return tried.select("event_id", normalize_email("email").alias("email_norm"), "ts", (F.col("result") == "success").alias("ok")).where("email_norm <> ''")


def login_alerts(attempts: DataFrame, failures: int = 3, gap_hours: int = 24) -> DataFrame:
    """Runs of at least so many failures on one email, each within the gap after the one before.

    `alert_at` is when the run got long enough, and `got_in` whether the next attempt succeeded within the gap.  One email
    may be under attack all the time, so its attempts are put in order day by day.  A small table carries the days' first
    and last attempts and their counts to the days beside them.
    """
    gap = F.make_dt_interval(hours=F.lit(gap_hours))
    rows = attempts.withColumn("day", F.to_date("ts"))
    own, event = ["email_norm", "day"], F.struct("ts", "event_id", "ok")
    in_day, days = Window.partitionBy(*own).orderBy("ts", "event_id"), Window.partitionBy("email_norm").orderBy("day")
    ends = rows.groupBy(*own).agg(F.min(event).alias("first"), F.max(event).alias("last"))
    ends = ends.select(*own, F.lag("last").over(days).alias("day_before"), F.lead("first").over(days).alias("day_after"))
    rows = rows.select("*", F.lag(event).over(in_day).alias("before"), F.lead(event).over(in_day).alias("after")).join(ends, own)
    before, after = F.coalesce("before", "day_before"), F.coalesce("after", "day_after")
    failed = rows.where("NOT ok").select(
        *own, "event_id", "ts", (before.isNull() | before.ok | (F.col("ts") > before.ts + gap)).cast("int").alias("opens"),
        F.coalesce(after.ok & (after.ts <= F.col("ts") + gap), F.lit(False)).alias("got_in"))

    # Each failure's number, and that of its run, are those of earlier days plus its own day's.
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    totals = failed.groupBy(*own).agg(F.sum("opens").alias("runs"), F.count(F.lit(1)).alias("n"))
    totals = totals.select(*own, *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("runs", "n")))
    numbered = failed.select("*", F.sum("opens").over(in_day).alias("run"), F.row_number().over(in_day).alias("number")).join(totals, own)
    numbered = numbered.select("email_norm", "event_id", "ts", "got_in", (F.col("run") + F.col("runs")).alias("run"), (F.col("number") + F.col("n")).alias("number"))
    runs = numbered.groupBy("email_norm", "run").agg(
        F.min_by("event_id", "number").alias("first_event_id"), F.min("ts").alias("run_start"), F.max("ts").alias("run_end"),
        F.count(F.lit(1)).alias("failures"), F.max_by("got_in", "number").alias("got_in"), (F.min("number") + failures - 1).alias("number"),
    ).where(F.col("failures") >= failures)
    found = runs.join(numbered.select("email_norm", "number", F.col("ts").alias("alert_at")), ["email_norm", "number"])
    return found.select("first_event_id", "email_norm", "run_start", "run_end", "alert_at", "failures", "got_in")
