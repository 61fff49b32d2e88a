from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cadence.llm.line_dedup import document_lines, kept_text, with_keep_bitmaps
from tests.llm.odd import no_documents, odd_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plainly(rows):
    """{doc_id: (lines, dropped lines, text that stays)} by one look at all documents for each line."""

    def keys(text):
        return [line.strip(" \t\n\x0b\x0c\r").translate(LOWER) for line in text.split("\n")]

    first = {}
    for doc_id, text in sorted(rows):
        for key in keys(text or ""):
            first.setdefault(key, doc_id)
    found = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        stay = [line for line, key in zip(lines, keys(text or "")) if len(key) < 10 or first[key] == doc_id]
        found[doc_id] = len(lines), len(lines) - len(stay), "\n".join(stay)
    return found


TEXTS = [
    "a first line of text\nshort\n  A FIRST line of text\t\nonly here, once",
    "a first line of text",
    "short\nshort\n\n",
    "new beginning\na first LINE of text \r\nshort\nsecond shared line\n",
    "second shared line\nsecond shared line\nÀ la fin du texte",
    "à la fin du texte\nÀ la fin du texte",
    None,
    "",
    "exactly 10\nonly nine",
    "EXACTLY 10\nonly nine",
    *["copied page\nsecond shared line\nnothing else"] * 30,
]


@pytest.mark.parametrize("hot_share", [1.0, 0.02, 1e-3])  # no line, some and all of them count as frequent
def test_lines_stay_in_their_first_document(spark, hot_share):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = with_keep_bitmaps(docs, hot_share=hot_share).withColumn("stays", kept_text(F.col("text"), F.col("kept")))
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.stays) for r in found.collect()} == plainly(rows)


def test_rows_of_one_document_do_not_take_lines_from_each_other(spark):
    rows = [(1, "the same long line\nand more"), (1, "the same long line"), (1, "the same long line"), (None, "the same long line\nnameless"), (None, "nameless and long\n")]
    found = with_keep_bitmaps(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.n_lines, r.n_dropped) for r in found.collect()) == [(0, 2, 0), (0, 2, 1), (1, 1, 0), (1, 1, 0), (1, 2, 0)]


def test_odd_and_missing_documents(spark):
    docs = odd_documents(spark).withColumn("kept", F.lit("clash"))
    found = with_keep_bitmaps(docs)
    assert found.count() == docs.count()
    assert set(found.columns) == {*docs.columns, "n_lines", "n_dropped"}
    assert with_keep_bitmaps(no_documents(spark)).count() == 0


def test_report_of_all_documents(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    expected = {i: (n, dropped, sha256(text.encode()).hexdigest()) for i, (n, dropped, text) in plainly(rows).items()}
    assert {r[0]: tuple(r[1:]) for r in document_lines(spark, sf001).collect()} == expected
