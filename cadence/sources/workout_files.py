"""Workout files in a table or in a folder, each read once and where it lies.

A file that can't be read or breaks a rule is a row like any other, with its problem in it, so it never stops the
files beside it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from cadence.sources.device_exports import METRIC_KEYS, export_objects, export_records
from cadence.sources.history_csv import header_of, history_records

METRICS = [column for _, column in METRIC_KEYS]
RECORD = f"ordinal int, problem string, workout_date string, workout_time string, {', '.join(f'{m} string' for m in METRICS)}"
"""A record of either kind of file, as text.  A rejected file has one, which holds nothing but its problem."""

PARSERS = {".dat": export_records, ".csv": history_records}
GROUP_FILES, GROUP_BYTES = 250, 64 << 20
"""Files that one task reads from a folder, at most; a larger one goes alone."""
PIECE_CHARS = 1 << 20
"""File content after which a task hands its records on, so that it never holds those of a whole batch of files."""

_ARROW = {"int": pa.int32(), "string": pa.string(), "array<string>": pa.list_(pa.string())}


def _columns(records: list[tuple], fields: str) -> dict[str, pa.Array]:
    named = [field.split(" ") for field in fields.split(", ")]
    return {name: pa.array([r[i] for r in records], _ARROW[kind]) for i, (name, kind) in enumerate(named)}


def _pieces(contents: pa.Array, parse: Callable[..., list[tuple]]) -> Iterator[tuple[list[int], list[tuple]]]:
    """The records of files and the position of each one's file, a few files at a time."""
    origins, records, size = [], [], 0
    for i, value in enumerate(contents):
        content = value.as_py()
        found = parse(content)
        origins += [i] * len(found)
        records += found
        size += len(content or "")
        if size >= PIECE_CHARS:
            yield origins, records
            origins, records, size = [], [], 0
    yield origins, records


def scan(files: DataFrame, content: str, parse: Callable[..., list[tuple]], fields: str) -> DataFrame:
    """The records that `parse` finds in each row's `content`, beside the row's other columns.

    Files are parsed in the tasks that read them.  Only a small table, which fewer tasks read than there are cores, is
    dealt out first.
    """
    others = [c for c in files.columns if c != content]
    schema = StructType([*files.select(others).schema.fields, *StructType.fromDDL(fields).fields])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for origins, found in _pieces(batch.column(content), parse):
                meta = batch.select(others).take(pa.array(origins, pa.int64()))
                new = _columns(found, fields)
                yield pa.RecordBatch.from_arrays([*meta.columns, *new.values()], [*others, *new])

    rows, cores = files.select(*others, content), files.sparkSession.sparkContext.defaultParallelism
    if not files.isStreaming and rows.rdd.getNumPartitions() < cores:
        rows = rows.repartition(cores)
    return rows.mapInArrow(records, schema)


def scan_exports(exports: DataFrame) -> DataFrame:
    """The records of device exports, whose bytes are in `content`."""
    return scan(exports, "content", export_records, RECORD)


def scan_uploads(uploads: DataFrame) -> DataFrame:
    """The records of history CSV files, whose text is in `csv_text`."""
    return scan(uploads, "csv_text", history_records, RECORD)


def scan_objects(exports: DataFrame) -> DataFrame:
    """The JSON objects of device exports as text."""
    return scan(exports, "content", export_objects, "ordinal int, json string")


def scan_headers(uploads: DataFrame) -> DataFrame:
    """The column names of history CSV files."""
    return scan(uploads, "csv_text", lambda text: [(header_of(text),)], "header array<string>")


# ---------------------------------------------------------------- folders


@dataclass
class FileGroup(InputPartition):
    paths: list[str]


class Folder:
    """The .DAT and .csv files of a folder, in any store that Arrow reaches: disks, HDFS, S3, Google Cloud Storage."""

    def __init__(self, uri: str):
        self.uri = uri

    def store(self):
        """The file system, and the folder's path there."""
        from pyarrow.fs import FileSystem  # starts threads, which a process must not have before it forks

        return FileSystem.from_uri(self.uri)

    def files(self) -> list:
        """All files in order of change; none if the folder is missing."""
        from pyarrow import fs

        store, folder = self.store()
        found = store.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        return sorted((f for f in found if f.is_file and f".{f.extension}".lower() in PARSERS), key=lambda f: (f.mtime_ns, f.path))

    def groups(self, files: list) -> list[FileGroup]:
        groups, size = [], 0
        for file in files:
            if not groups or size + file.size > GROUP_BYTES or len(groups[-1].paths) == GROUP_FILES:
                groups.append(FileGroup([]))
                size = 0
            groups[-1].paths.append(file.path)
            size += file.size
        return groups

    def read(self, group: FileGroup) -> Iterator[pa.RecordBatch]:
        store, _ = self.store()
        for path in group.paths:
            name = path.rpartition("/")[2]
            parse = PARSERS["." + name.rpartition(".")[2].lower()]
            try:
                with store.open_input_stream(path) as file:
                    records = parse(file.read())
            except OSError:
                records = [(None, "unreadable", *[None] * (2 + len(METRICS)))]
            columns = {"file_name": pa.array([name] * len(records), pa.string()), **_columns(records, RECORD)}
            yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])


class FolderReader(DataSourceReader):
    def __init__(self, folder: Folder):
        self.folder = folder

    def partitions(self) -> list[FileGroup]:
        return self.folder.groups(self.folder.files()) or [FileGroup([])]

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        return self.folder.read(partition)


class FolderStreamReader(DataSourceStreamReader):
    """New files, in order of change.  An offset names the last file read, so a file must get its time when it arrives."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def initialOffset(self) -> dict:
        return {"mtime_ns": 0, "path": ""}

    def latestOffset(self) -> dict:
        files = self.folder.files()
        return {"mtime_ns": files[-1].mtime_ns, "path": files[-1].path} if files else self.initialOffset()

    def partitions(self, start: dict, end: dict) -> list[FileGroup]:
        after, to = ((o["mtime_ns"], o["path"]) for o in (start, end))
        return self.folder.groups([f for f in self.folder.files() if after < (f.mtime_ns, f.path) <= to])

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        return self.folder.read(partition)


class WorkoutFiles(DataSource):
    """`workout_files`: device exports (.DAT) and history CSVs (.csv) in a folder, as a batch or a stream of records."""

    @classmethod
    def name(cls) -> str:
        return "workout_files"

    def schema(self) -> str:
        return f"file_name string, {RECORD}"

    def reader(self, schema: StructType) -> FolderReader:
        return FolderReader(Folder(self.options["path"]))

    def streamReader(self, schema: StructType) -> FolderStreamReader:
        return FolderStreamReader(Folder(self.options["path"]))


def files_in(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, record) of all workout files in a folder."""
    spark.dataSource.register(WorkoutFiles)
    return spark.read.format("workout_files").load(folder)
