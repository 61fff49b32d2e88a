"""Import of device exports and history CSV uploads into the workout history.

Files are all-or-nothing: a rejected file contributes no rows and is kept
aside with its reason.  Accepted rows are upserted on (athlete_id,
workout_date, workout_time), null durations equal: the latest arrival wins
whole.  "Latest" is an explicit arrival order (history before files; files by
received time, kind and id; rows by position in the file), and the winner is
picked with a grouped ``max_by``, which pre-aggregates on every partition, so
a key repeated many times never gathers in one task.

Every file is parsed once, into ``incoming`` rows; reports, imports and their effects all follow from those.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadence.functions.catalog import CSV_HEADER
from cadence.functions.columns import parse_decimal, strip_ws
from cadence.sources.workout_files import METRICS, scan_exports, scan_headers, scan_objects, scan_uploads

MERGE_KEY = ("athlete_id", "workout_date", "workout_time")
MERGED_COLUMNS = (*MERGE_KEY, *METRICS)
REQUIRED = list(CSV_HEADER)
EXPORT, UPLOAD = "device_export", "history_csv"
FILE = ("kind", "file_id", "athlete_id", "source", "file_name", "received_at")


# ---------------------------------------------------------------- parsed files


_DATE_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def parse_history_date(c) -> Column:
    """Trimmed text as yyyy-MM-dd[ T]HH:mm:ss, yyyy-MM-dd, M/d/yyyy or M/d/yy (20yy); else null."""
    s = strip_ws(c)

    def part(i):
        return F.regexp_extract(s, _DATE_TIME, i).cast("int")

    with_time = F.when(
        s.rlike(_DATE_TIME) & (part(6).cast("int") < 60),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6).cast("decimal(16,6)")),
    )
    date_only = F.coalesce(
        F.try_to_date(s, "yyyy-MM-dd"), F.try_to_date(s, "M/d/yyyy"), F.try_to_date(s, "M/d/yy")
    )
    return F.coalesce(with_time, date_only.cast("timestamp_ntz"))


def incoming(records: DataFrame) -> DataFrame:
    """Typed rows of parsed files: (*FILE, ordinal, problem, *MERGED_COLUMNS).

    A bad date or number becomes null.  A file without any record has one row, with a null ordinal.
    """
    return records.select(
        *FILE, "ordinal", "problem", parse_history_date("workout_date").alias("workout_date"),
        *(parse_decimal(c).alias(c) for c in ("workout_time", *METRICS)),
    )


def incoming_exports(exports: DataFrame) -> DataFrame:
    """The incoming rows of device exports."""
    files = exports.select(F.lit(EXPORT).alias("kind"), "file_id", "athlete_id", "source", "file_name", "received_at", "content")
    return incoming(scan_exports(files))


def incoming_uploads(uploads: DataFrame) -> DataFrame:
    """The incoming rows of history CSV uploads."""
    files = uploads.select(F.lit(UPLOAD).alias("kind"), F.col("upload_id").alias("file_id"), "athlete_id", F.lit(UPLOAD).alias("source"),
                           "file_name", "received_at", "csv_text")
    return incoming(scan_uploads(files))


def incoming_files(exports: DataFrame, uploads: DataFrame) -> DataFrame:
    """The incoming rows of both."""
    return incoming_exports(exports).unionByName(incoming_uploads(uploads))


def dated(rows: DataFrame) -> DataFrame:
    """The incoming rows that an import takes: those of accepted files that have a date."""
    return rows.where(F.col("problem").isNull() & F.col("workout_date").isNotNull())


# ---------------------------------------------------------------- one kind of file


def json_extract(exports: DataFrame) -> DataFrame:
    """(file_id, ordinal, json) for every object embedded in every export."""
    return scan_objects(exports.select("file_id", "content"))


def workout_normalize(exports: DataFrame) -> DataFrame:
    """Typed workout rows of accepted exports; objects with impossible dates are dropped."""
    return dated(incoming_exports(exports)).select("file_id", "ordinal", *MERGED_COLUMNS)


def history_validate(uploads: DataFrame) -> DataFrame:
    """Per upload: the required columns missing from its header and the extra ones."""
    has_text = F.coalesce(F.length("csv_text"), F.lit(0)) > 0
    headers = scan_headers(uploads.select("upload_id", has_text.alias("_has_text"), "csv_text"))
    required = F.array(*[F.lit(n) for n in REQUIRED])
    missing = F.filter(required, lambda n: ~F.array_contains(F.col("header"), n))
    extra = F.filter(F.col("header"), lambda n: ~F.array_contains(required, n))
    return headers.select("upload_id", (F.col("_has_text") & (F.size(missing) == 0)).alias("valid"), missing.alias("missing"), extra.alias("extra"))


def coerce_clean(uploads: DataFrame) -> DataFrame:
    """Typed rows of valid uploads: a bad date drops the record, a bad number becomes null."""
    rows = dated(incoming_uploads(uploads))
    return rows.select(F.col("file_id").alias("upload_id"), F.col("ordinal").alias("line"), "athlete_id", "workout_date", "distance", "avg_speed",
                       "workout_time", "total_calories", "heart_rate", "rpm", "level")


# ---------------------------------------------------------------- reports


def file_outcomes(rows: DataFrame) -> DataFrame:
    """Every file of the incoming rows with its outcome, the reason for a rejection, and how many rows it brings."""
    per_file = rows.groupBy(*FILE).agg(F.max("problem").alias("reason"), F.count("workout_date").alias("rows"))
    return per_file.select(*FILE, F.col("reason").isNull().alias("accepted"), "reason", "rows")


def import_report(outcomes: DataFrame) -> DataFrame:
    """One row per file: kind, id, source, accepted and incoming rows."""
    return outcomes.select("kind", "file_id", "source", "accepted", "rows")


def rejected_files(outcomes: DataFrame) -> DataFrame:
    """Quarantine list: every rejected file with its reason."""
    return outcomes.where(~F.col("accepted")).select("kind", "file_id", "file_name", "received_at", "reason")


# ---------------------------------------------------------------- merge


def _arrival(stage: int, received: Column, kind: Column, file_id: Column, position: Column) -> Column:
    return F.struct(F.lit(stage).alias("stage"), received.alias("received"), kind.alias("kind"),
                    file_id.cast("bigint").alias("file"), position.cast("bigint").alias("pos"))


def history_arrivals(history: DataFrame) -> DataFrame:
    """Persisted rows in arrival (seq) order, before any file."""
    null_ts = F.lit(None).cast("timestamp_ntz")
    return history.select(*MERGED_COLUMNS, _arrival(0, null_ts, F.lit(0), F.lit(0), F.col("seq")).alias("arrival"))


def file_arrivals(rows: DataFrame) -> DataFrame:
    """The incoming rows that an import takes, in arrival order: exports before uploads of the same time."""
    kind = F.when(F.col("kind") == EXPORT, 0).otherwise(1)
    return dated(rows).select(*MERGED_COLUMNS, _arrival(1, F.col("received_at"), kind, F.col("file_id"), F.col("ordinal")).alias("arrival"))


def keep_latest(rows: DataFrame, order: str = "arrival", key=MERGE_KEY, columns=MERGED_COLUMNS) -> DataFrame:
    """One row per key: the whole row with the greatest ``order``; null keys are equal."""
    winners = rows.groupBy(*key).agg(F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(order)).alias("_w"))
    return winners.select(*[F.col(f"_w.{c}").alias(c) for c in columns])


def history_merge(history: DataFrame) -> DataFrame:
    """Collapse the history to one row per key, keeping the highest seq whole."""
    return keep_latest(history, "seq", MERGE_KEY, ("seq", *MERGED_COLUMNS))


def import_files(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Final history after applying the incoming rows, in arrival order, onto the history."""
    return keep_latest(history_arrivals(history).unionByName(file_arrivals(rows)))


# ---------------------------------------------------------------- effects


def import_effects(rows: DataFrame, history: DataFrame) -> DataFrame:
    """What each file of the incoming rows changes in the history when all are applied in arrival order.

    A file holds a version of each of its keys, its last row for it.  A version is `added` if its key is new,
    `changed` if a metric differs from the version before it, else `unchanged`; it is `final` if none follows.
    Versions of a key are chained by a window, so its length is the number of files that bring one workout, however
    many rows an athlete has.
    """
    metrics, file = F.struct(*METRICS), ["kind", "file_id"]
    start = keep_latest(history_arrivals(history)).select(*MERGE_KEY, metrics.alias("metrics"))
    start = start.select("*", *(F.lit(None).cast(t).alias(c) for c, t in (("kind", "string"), ("file_id", "long"), ("received_at", "timestamp_ntz"))))
    last = dated(rows).groupBy(*file, "received_at", *MERGE_KEY).agg(F.max_by(metrics, "ordinal").alias("metrics"))
    # The history's own version has no time, kind or file, and so comes first; "device_export" comes before "history_csv".
    chain = Window.partitionBy(*MERGE_KEY).orderBy(F.col("received_at").asc_nulls_first(), F.col("kind").asc_nulls_first(), "file_id")
    versions = start.unionByName(last).select(
        *file, "metrics", F.lag("metrics").over(chain).alias("before"), F.row_number().over(chain).alias("n"), F.lead(F.lit(True)).over(chain).alias("replaced"))
    known = F.col("n") > 1
    same = reduce(and_, (F.col(f"metrics.{m}").eqNullSafe(F.col(f"before.{m}")) for m in METRICS))
    counts = {"added": ~known, "changed": known & ~same, "unchanged": known & same, "final": F.col("replaced").isNull()}
    effects = versions.where("kind IS NOT NULL").groupBy(*file).agg(*(F.count_if(which).alias(name) for name, which in counts.items()))
    report = import_report(file_outcomes(rows)).drop("source")
    return report.join(effects, file, "left").fillna(0, list(counts))


def undo_files(rows: DataFrame, history: DataFrame, undone: DataFrame) -> DataFrame:
    """What changes in the history when some files (kind, file_id) of the incoming rows had never been imported.

    One row per key that loses its row (`removed`) or gets back an earlier one with other metrics (`restored`), which
    it then holds.  Both winners of a key, with and without the undone files, come from one grouped aggregate.
    """
    marked = rows.join(undone.select("kind", "file_id", F.lit(True).alias("_undone")), ["kind", "file_id"], "left")
    files = [file_arrivals(marked.where(F.col("_undone").isNull())).withColumn("undone", F.lit(False)),
             file_arrivals(marked.where("_undone")).withColumn("undone", F.lit(True))]
    arrivals = reduce(DataFrame.unionByName, files, history_arrivals(history).withColumn("undone", F.lit(False)))
    metrics, stays = F.struct(*METRICS), F.when(~F.col("undone"), F.col("arrival"))
    winners = arrivals.groupBy(*MERGE_KEY).agg(
        F.max_by(metrics, "arrival").alias("now"), F.max_by(metrics, stays).alias("then"), F.count_if(~F.col("undone")).alias("_left"))
    differs = reduce(or_, (~F.col(f"now.{m}").eqNullSafe(F.col(f"then.{m}")) for m in METRICS))
    action = F.when(F.col("_left") == 0, "removed").when(differs, "restored")
    return winners.withColumn("action", action).where("action IS NOT NULL").select(*MERGE_KEY, "action", "then.*")


def last_files(outcomes: DataFrame) -> DataFrame:
    """(kind, file_id) of each athlete's last accepted file, in arrival order."""
    order = F.struct("received_at", "kind", "file_id")  # "device_export" comes before "history_csv"
    return outcomes.where("accepted").groupBy("athlete_id").agg(F.max(order).alias("last")).select("last.kind", "last.file_id")
