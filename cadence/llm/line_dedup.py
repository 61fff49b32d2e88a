"""Drops lines that an earlier document has already: what stays of each document is a keep bitmap, not a new text.

Only hashes travel.  They are range-partitioned, so that equal ones lie together, and sorted by document and
position within; a running first value then tells for every line whether another document came first.  What comes
back to each document is its bitmap, compressed to the runs of lines that stay.

A line that makes up a large share of all would fill one range.  A sketch finds such lines, a few at most; their
first documents are aggregated before any shuffle and handed out to all tasks instead.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadence.llm.columns import documents
from cadence.session import checkpointed

LEAST_CHARS = 10
"""Shorter lines always stay: many documents share them for no bad reason."""

HOT_SHARE = 1e-3
"""Lines with a larger share of all lines are settled without a range of their own; so they are a thousand at most."""

SKETCH_SIZE = 8_192
"""Lines that the sketch tracks at a time: enough to miss none of that share."""

BLANK = " \t\n\x0b\x0c\r"
LINE = ["low", "high"]  # the two halves of a line's hash


def lines_of(text: Column) -> Column:
    """The lines of a text; null and empty ones have a single empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """A line without blanks at its ends and with A-Z in lower case."""
    trimmed = F.btrim(line, F.lit(BLANK))
    only_ascii = F.octet_length(trimmed) == F.char_length(trimmed)  # where the fast function changes nothing else
    return F.when(only_ascii, F.lower(trimmed)).otherwise(F.translate(trimmed, ascii_uppercase, ascii_lowercase))


def hot_lines(lines: DataFrame, share: float) -> list[int]:
    """First hash halves of the lines that have more than `share` of all rows."""
    most = min(SKETCH_SIZE // 2, int(1 / share))
    total, top = lines.agg(F.count("*"), F.expr(f"approx_top_k(low, {most}, {SKETCH_SIZE})")).first()
    return [item["item"] for item in top or () if item["count"] > share * total]


def repeats(docs: DataFrame, least_chars: int = LEAST_CHARS, hot_share: float = HOT_SHARE) -> DataFrame:
    """(doc_id, text_hash, position) of each line that a document with a smaller id has as well."""
    split = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(lines_of(F.col("text"))).alias("position", "line"))
    keyed = split.select("doc_id", "text_hash", "position", line_key(F.col("line")).alias("line")).filter(F.char_length("line") >= least_chars)
    lines = checkpointed(keyed.select("doc_id", "text_hash", "position", F.xxhash64("line").alias("low"), F.xxhash64(F.lit(1), "line").alias("high")))
    hot = F.col("low").isin(hot_lines(lines, hot_share))

    in_order = Window.partitionBy(*LINE).orderBy(F.asc_nulls_last("doc_id"), "position")
    streamed = lines.filter(~hot).repartitionByRange(*LINE).withColumn("first_doc", F.first("doc_id").over(in_order))
    first_of_hot = lines.filter(hot).groupBy(*LINE).agg(F.min("doc_id").alias("first_doc"))
    handed_out = lines.filter(hot).join(F.broadcast(first_of_hot), LINE)
    both = streamed.unionByName(handed_out)
    return both.filter(~F.col("doc_id").eqNullSafe(F.col("first_doc"))).select("doc_id", "text_hash", "position")


def with_keep_bitmaps(docs: DataFrame, least_chars: int = LEAST_CHARS, hot_share: float = HOT_SHARE) -> DataFrame:
    """The documents with `n_lines`, `n_dropped` and `kept`, in place of columns of these names.

    `kept` is a bitmap of the lines that stay, as runs from `start` up to but not including `end`; `kept_text`
    applies it.  Rows that repeat a doc_id are one document, even if their texts differ: they don't take lines from
    each other.  Rows without an id are one document that comes after all others.
    """
    dropped = repeats(docs, least_chars, hot_share).groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    dropped = dropped.agg(F.sort_array(F.collect_set("position")).alias("_dropped"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    gaps = F.coalesce("_dropped", F.array().cast("array<int>"))
    n_lines = F.size(lines_of(F.col("text")))
    starts = F.concat(F.array(F.lit(0)), F.transform(gaps, lambda p: p + 1))
    runs = F.arrays_zip(starts.alias("start"), F.concat(gaps, F.array(n_lines)).alias("end"))
    found = docs.drop("n_lines", "n_dropped", "kept").join(dropped, same, "left")
    return found.withColumns({
        "n_lines": n_lines.cast("long"),
        "n_dropped": F.size(gaps).cast("long"),
        "kept": F.filter(runs, lambda run: run["start"] < run["end"]),
    }).drop("_id", "_hash", "_dropped")


def kept_text(text: Column, kept: Column) -> Column:
    """The lines of a text that its keep bitmap names; null counts as an empty text."""

    def stay(lines: Column) -> Column:
        return F.array_join(F.flatten(F.transform(kept, lambda run: F.slice(lines, run["start"] + 1, run["end"] - run["start"]))), "\n")

    return F.transform(F.array(lines_of(text)), stay)[0]  # as an argument, the lines are split once and not for each run


def document_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, its number of lines, how many of them other documents have already, and a digest of what stays."""
    found = with_keep_bitmaps(documents(spark, tables))
    text = F.when(F.col("n_dropped") == 0, F.coalesce("text", F.lit(""))).otherwise(kept_text(F.col("text"), F.col("kept")))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(text.cast("binary"), 256).alias("kept_sha256"))
