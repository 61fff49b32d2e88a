"""Uploaded history CSV files: header checks and records.

Each upload is a whole RFC 4180 file with its own header and column order.  Every cell stays a string and is bound to
its column by header name, so no file's columns can shift; typing happens in Spark.
"""

from __future__ import annotations

import csv
import io

from cadence.functions.catalog import CSV_HEADER

DATE, DISTANCE, SPEED, MINUTES, *OTHERS = CSV_HEADER
RECORD_ORDER = (DATE, MINUTES, DISTANCE, SPEED, *OTHERS)


def _rows(text: str):
    csv.field_size_limit(2**31 - 1)  # a cell may be as long as its file
    return csv.reader(io.StringIO(text, newline=""))


def header_of(text: str | None) -> list[str]:
    """Column names of the first record; an empty text has none."""
    return next(_rows(text or ""), [])


def history_records(content: str | bytes | None) -> list[tuple]:
    """(line, problem, date, minutes, metrics...) of each record after the header, where a blank line is none but counts.

    A rejected file gives one record with its problem, and one with a header only a record without anything.
    """

    def only(problem: str | None) -> list[tuple]:
        return [(None, problem, *[None] * len(RECORD_ORDER))]

    if not content:
        return only("empty_file")
    try:
        text = content if isinstance(content, str) else bytes(content).decode("utf-8")
        header, *rows = list(_rows(text)) or [[]]
    except UnicodeDecodeError:
        return only("not_utf8")
    except csv.Error:
        return only("not_csv")
    missing = [name for name in CSV_HEADER if name not in header]
    if missing:
        return only(f"missing_columns: {', '.join(missing)}")
    slots = [header.index(name) for name in RECORD_ORDER]
    records = [(line, None, *(row[i] if i < len(row) else None for i in slots)) for line, row in enumerate(rows, 1) if row and row != [""]]
    return records or only(None)
