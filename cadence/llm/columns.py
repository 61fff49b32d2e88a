"""Small helpers shared by the corpus jobs: reading text columns in Arrow batches, id-based splits."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.sources.tables import read_table


def texts_as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def texts_as_str(texts: pa.Array) -> list[str]:
    """Each text; null counts as empty."""
    return texts.fill_null("").to_pylist()


def id_remainder(doc_id: Column, n: int) -> Column:
    """crc32 of the id written as decimal text, modulo n: a split that stays the same from run to run."""
    return F.crc32(doc_id.cast("string").cast("binary")) % n


def documents(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    """Columns of the documents table; doc_id and text unless others are named."""
    return read_table(spark, tables, "documents").select(*(columns or ("doc_id", "text")))


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """All rows if there are at most `most`, else about nine tenths of so many, chosen by a hash of the key."""
    n = rows.count()
    if n <= most:
        return rows
    return rows.filter(F.pmod(F.xxhash64(key), F.lit(1 << 40)) < int(0.9 * most / n * (1 << 40))).limit(most)
