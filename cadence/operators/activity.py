"""What people do over time: visits, personal records, and all their activity side by side.

Ordered work on one person's rows is done per month or day, with a small table that carries what went before into
each, since shared accounts own a large part of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.catalog import METRICS
from cadence.functions.columns import midnight, week_start
from cadence.functions.text import normalize_email
from cadence.operators.ingest import MERGED_COLUMNS, keep_latest
from cadence.operators.telemetry import is_error


def personal_records(history: DataFrame) -> DataFrame:
    """Workouts that beat all earlier ones of their athlete in a metric, with the value beaten.

    Repeated workouts count once, as last recorded.  A null or NaN is no value; the first value is a record.
    """
    rows = keep_latest(history, "seq", columns=("seq", *MERGED_COLUMNS))
    values = F.array(*(F.struct(F.lit(m.name).alias("metric"), F.col(m.column).alias("value")) for m in METRICS))
    rows = rows.select("athlete_id", "seq", "workout_date", F.trunc("workout_date", "month").alias("month"), F.inline(values))
    rows = rows.where("value IS NOT NULL AND NOT isnan(value)")
    series = ["athlete_id", "metric"]
    months = rows.groupBy(*series, "month").agg(F.max("value").alias("top"))
    by_month = Window.partitionBy(*series).orderBy("month")
    carried = months.select(*series, "month", F.max("top").over(by_month.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"),
                            F.max("top").over(Window.partitionBy(*series)).alias("best"))
    earlier = Window.partitionBy(*series, "month").orderBy("workout_date", "seq").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("within", F.max("value").over(earlier)).join(carried, [*series, "month"])
    rows = rows.withColumn("previous", F.greatest("within", "carried")).where("previous IS NULL OR value > previous")
    return rows.select("athlete_id", "metric", "seq", "workout_date", "value", "previous", (F.col("value") == F.col("best")).alias("standing"))


def request_sessions(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits: an account's requests with no more than the gap between one and the next.  Copies count once."""
    rows = requests.where("account_id IS NOT NULL").dropDuplicates(["request_id"])
    rows = rows.select("account_id", "request_id", "ts", "endpoint", is_error(F.col("status_code")).alias("error"), F.to_date("ts").alias("day"))
    in_day = Window.partitionBy("account_id", "day").orderBy("ts", "request_id")
    days = Window.partitionBy("account_id").orderBy("day")
    last = rows.groupBy("account_id", "day").agg(F.max("ts").alias("last"))
    last = last.select("account_id", "day", F.lag("last").over(days).alias("day_before"))
    since = F.coalesce(F.lag("ts").over(in_day), F.col("day_before"))
    opens = since.isNull() | (F.col("ts") > since + F.make_dt_interval(mins=F.lit(gap_minutes)))
    rows = rows.join(last, ["account_id", "day"]).withColumn("opens", opens.cast("int"))
    opened = rows.groupBy("account_id", "day").agg(F.sum("opens").alias("n"))
    before = F.coalesce(F.sum("n").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.withColumn("visit", F.sum("opens").over(in_day)).join(opened.select("account_id", "day", before.alias("before")), ["account_id", "day"])
    return rows.groupBy("account_id", (F.col("visit") + F.col("before")).alias("visit")).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("requests"),
        F.count_if("error").alias("errors"), F.count_distinct("endpoint").alias("endpoints"),
        F.min_by("endpoint", F.struct("ts", "request_id")).alias("first_endpoint"),
    ).drop("visit")


def account_activity(
    accounts: DataFrame, history: DataFrame, exports: DataFrame, uploads: DataFrame, requests: DataFrame, auth_events: DataFrame
) -> DataFrame:
    """Number and latest time of each account's workouts, uploads, requests and logins; 0 and null where it has none."""
    counted = lambda rows, owner, ts, n, last: rows.groupBy(F.col(owner).alias("id")).agg(F.count(F.lit(1)).alias(n), F.max(ts).alias(last))
    files = exports.where("source = 'upload'").select("athlete_id", "received_at").unionByName(uploads.select("athlete_id", "received_at"))
    logins = auth_events.where("action = 'login'").dropDuplicates(["event_id"]).withColumn("email", normalize_email("email")).where("email <> ''")
    won = F.col("result") == "success"
    logins = logins.groupBy("email").agg(F.count_if(won).alias("logins"), F.count_if(F.col("result") == "failure").alias("failed_logins"),
                                         F.max(F.when(won, F.col("ts"))).alias("last_login"))
    out = accounts.select("id", "email")
    for part in (
        counted(history, "athlete_id", "workout_date", "workouts", "last_workout"),
        counted(files, "athlete_id", "received_at", "uploads", "last_upload"),
        counted(requests.where("account_id IS NOT NULL").dropDuplicates(["request_id"]), "account_id", "ts", "requests", "last_request"),
    ):
        out = out.join(part, "id", "left")
    counts = ["workouts", "uploads", "requests", "logins", "failed_logins"]
    return out.join(logins, "email", "left").fillna(0, counts).select(
        "id", "workouts", "last_workout", "uploads", "last_upload", "requests", "last_request", "logins", "failed_logins", "last_login",
        F.greatest("last_upload", "last_request", "last_login").alias("last_active"),
    )


def goal_streaks(history: DataFrame, goal: int = 2) -> DataFrame:
    """Each athlete's longest run of Sunday-start weeks with at least ``goal`` workouts; the latest of equally long ones.

    Repeated workouts count once.  An athlete has at most one row per week when runs are told apart: a run's weeks are
    as far from their own number as from each other.
    """
    rows = keep_latest(history, "seq", columns=("seq", *MERGED_COLUMNS))
    weeks = rows.groupBy("athlete_id", week_start(F.to_date("workout_date")).alias("week")).agg(F.count(F.lit(1)).alias("n"))
    weeks = weeks.withColumn("reached", F.col("n") >= goal)
    number = F.row_number().over(Window.partitionBy("athlete_id", "reached").orderBy("week"))
    runs = weeks.withColumn("run", F.when(F.col("reached"), F.date_sub("week", 7 * number))).groupBy("athlete_id", "run").agg(
        F.count_if("reached").alias("weeks"), F.min(F.when(F.col("reached"), F.col("week"))).alias("first_week"),
        F.max(F.when(F.col("reached"), F.col("week"))).alias("last_week"), F.coalesce(F.sum(F.when(F.col("reached"), F.col("n"))), F.lit(0)).alias("workouts"))
    best = F.max(F.struct("weeks", "last_week", "first_week", "workouts")).alias("best")
    return runs.groupBy("athlete_id").agg(best).select("athlete_id", "best.weeks", "best.first_week", "best.last_week", "best.workouts")


def cohort_retention(accounts: DataFrame, history: DataFrame, as_of="2026-03-17") -> DataFrame:
    """Of the accounts created in each month, how many trained in that month and in every one after, up to ``as_of``."""
    end = midnight(as_of)
    members = accounts.where(F.col("created_at") <= end).select(F.col("id").alias("athlete_id"), F.trunc("created_at", "month").alias("cohort"))
    months = F.sequence("cohort", F.trunc(end.cast("date"), "month"), F.expr("INTERVAL 1 MONTH"))
    frame = members.groupBy("cohort").agg(F.count(F.lit(1)).alias("accounts")).select("cohort", "accounts", F.explode(months).alias("month"))
    trained = history.where(F.col("workout_date") <= end).select("athlete_id", F.trunc("workout_date", "month").alias("month")).distinct()
    active = trained.join(members, "athlete_id").groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"))
    found = frame.join(active, ["cohort", "month"], "left").fillna(0, ["active"])
    since = F.months_between("month", "cohort").cast("int")
    return found.select("cohort", since.alias("months_since"), "accounts", "active", (F.col("active") / F.col("accounts")).alias("share"))
