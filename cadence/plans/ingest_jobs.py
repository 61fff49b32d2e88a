"""Import jobs: device exports and history CSV uploads into the month-partitioned history.

The jobs that persist write into a folder given by ``out_dir``; by default a
new folder under the session's checkpoint directory.  Each returns the final
history (or the table it reports) as a DataFrame read back from what it wrote.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import ingest as I
from cadence.operators.workouts import history_export_rows
from cadence.session import checkpointed, scratch_dir
from cadence.sources import history_store as store
from cadence.sources.inbox import records_in
from cadence.sources.tables import read_table


def _exports(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "device_exports")


def _uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "history_uploads")


def _history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "workout_history")


def json_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every JSON object embedded in every device export."""
    return I.json_extract(_exports(spark, base_dir))


def workout_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workout rows of accepted device exports."""
    return I.workout_normalize(_exports(spark, base_dir))


def history_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing and extra columns of every uploaded history CSV."""
    return I.history_validate(_uploads(spark, base_dir))


def coerce_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of valid history CSV uploads."""
    return I.coerce_clean(_uploads(spark, base_dir))


def history_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The history collapsed to one row per athlete, date and duration; the result is also written by month."""
    merged = checkpointed(I.history_merge(_history(spark, base_dir)))
    store.upsert_into_store(spark, out_dir or scratch_dir(spark, "merged-history"), I.history_arrivals(merged))
    return merged


def import_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-file import report for exports and uploads; writes the report and the quarantine list."""
    out_dir = out_dir or scratch_dir(spark, "import-report")
    write_report(I.file_outcomes(I.incoming_files(_exports(spark, base_dir), _uploads(spark, base_dir))), out_dir)
    return I.import_report(spark.read.parquet(os.path.join(out_dir, "report")))


def write_report(outcomes: DataFrame, out_dir: str) -> None:
    """Add every file's outcome to the report, and the rejected ones to the quarantine list."""
    outcomes = checkpointed(outcomes)
    outcomes.write.mode("append").parquet(os.path.join(out_dir, "report"))
    I.rejected_files(outcomes).write.mode("append").parquet(os.path.join(out_dir, "quarantine"))


def import_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each export and upload adds to the persisted history, changes in it or finds there already."""
    rows = I.incoming_files(_exports(spark, base_dir), _uploads(spark, base_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    effects = checkpointed(I.import_effects(rows, _history(spark, base_dir)))
    rows.unpersist()
    return effects


def import_rows(rows: DataFrame, out_dir: str, history: DataFrame | None = None) -> DataFrame:
    """Apply incoming rows to the store in ``out_dir``, which starts from ``history``; returns the final history.

    Files are parsed once: their typed rows are kept for the upsert, the per-file report and the quarantine list.
    """
    spark, path = rows.sparkSession, os.path.join(out_dir, "history")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if history is not None and not store.store_exists(spark, path):
            store.bootstrap_store(spark, history, path)
        store.upsert_into_store(spark, path, I.file_arrivals(rows))
        write_report(I.file_outcomes(rows), out_dir)
    finally:
        rows.unpersist()
    return store.read_store(spark, path)


def device_export_import(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply every device export onto the persisted history; returns the final history."""
    rows = I.incoming_exports(_exports(spark, base_dir))
    return import_rows(rows, out_dir or scratch_dir(spark, "history-import"), _history(spark, base_dir))


def history_csv_import(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply every history CSV upload onto the persisted history; returns the final history."""
    rows = I.incoming_uploads(_uploads(spark, base_dir))
    return import_rows(rows, out_dir or scratch_dir(spark, "history-import"), _history(spark, base_dir))


def file_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owner, arrival and file ending of every export and upload."""
    exports = _exports(spark, base_dir).select(F.lit(I.EXPORT).alias("kind"), "file_id", "athlete_id", "source", "file_name", "received_at", F.lit("dat").alias("ending"))
    uploads = _uploads(spark, base_dir).select(F.lit(I.UPLOAD).alias("kind"), F.col("upload_id").alias("file_id"), "athlete_id", F.lit(I.UPLOAD).alias("source"),
                                               "file_name", "received_at", F.lit("csv").alias("ending"))
    return exports.unionByName(uploads)


def inbox_import(spark: SparkSession, base_dir: str, folder: str, out_dir: str | None = None) -> DataFrame:
    """Apply the export and CSV files in a folder onto the persisted history; returns the final history.

    The tables device_exports and history_uploads serve as the register of owners and arrival times only.
    """
    rows = I.incoming(records_in(spark, folder, file_register(spark, base_dir)))
    return import_rows(rows, out_dir or scratch_dir(spark, "history-import"), _history(spark, base_dir))


def full_history_rebuild(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the history from all exports and uploads alone, written by month; out_dir must not hold a history yet."""
    if out_dir and store.store_exists(spark, os.path.join(out_dir, "history")):
        raise ValueError(f"{out_dir} already holds a history; rebuild into a new folder")
    return import_rows(I.incoming_files(_exports(spark, base_dir), _uploads(spark, base_dir)), out_dir or scratch_dir(spark, "history-import"))


def import_undo(spark: SparkSession, base_dir: str, undone: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Import all files, then take some of them (kind, file_id) back out; by default each athlete's last one.

    Returns the workouts that go and those that come back.  The history in ``out_dir`` ends as if the undone files had
    never come; the snapshot before still has them.
    """
    out_dir, history = out_dir or scratch_dir(spark, "import-undo"), _history(spark, base_dir)
    rows = I.incoming_files(_exports(spark, base_dir), _uploads(spark, base_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    path = os.path.join(out_dir, "history")
    store.upsert_into_store(spark, path, I.history_arrivals(history).unionByName(I.file_arrivals(rows)))
    undone = I.last_files(I.file_outcomes(rows)) if undone is None else undone
    changes = checkpointed(I.undo_files(rows, history, undone))
    rows.unpersist()
    store.change_store(spark, path, changes)
    return changes


def history_export_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one CSV per athlete with the original header, oldest first; returns the numbered rows."""
    rows = history_export_rows(_history(spark, base_dir))
    out_dir = out_dir or scratch_dir(spark, "history-csv")
    rows = checkpointed(rows)
    write_history_csv(rows, out_dir)
    return rows


def write_history_csv(rows: DataFrame, out_dir: str) -> None:
    """One folder per athlete holding one CSV file with the header line, rows in position order.

    A single file per athlete means one task writes each athlete's rows; the
    rows are sorted within that task, so no global sort is needed.
    """
    (rows.repartition("athlete_id").sortWithinPartitions("athlete_id", "position")
         .drop("position")
         .write.mode("overwrite").partitionBy("athlete_id")
         .option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
         .csv(out_dir))
