"""Device exports and history CSV files in a folder, as the records that imports read.

A file is named by its id, with the ending .DAT or .csv.  A register says whose it is and when it came; a file
without an entry there is left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.sources.workout_files import files_in


def registered(files: DataFrame, register: DataFrame) -> DataFrame:
    """The records of files, each with its entry in the register (kind, file_id, athlete_id, source, file_name, received_at, ending)."""
    files = files.withColumnRenamed("file_name", "_name")
    files = files.withColumns({"file_id": F.regexp_extract("_name", r"^([0-9]+)\.[^.]+$", 1).try_cast("long"),
                               "ending": F.lower(F.substring_index("_name", ".", -1))})
    return files.join(register, ["file_id", "ending"]).drop("_name", "ending")


def records_in(spark: SparkSession, folder: str, register: DataFrame) -> DataFrame:
    """The registered records of a folder's files; none if the folder is missing."""
    return registered(files_in(spark, folder), register)
