"""From raw documents to token ids: a pipeline whose stages can be run, tested and resumed one by one.

Each stage takes (spark, documents, table folder) and returns documents with the same columns; the last one adds
the token ids.  `run` writes what a stage returns as Parquet and reads it again for the next, so a lost executor
costs at most the stage that is running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import bpe, decontamination, pii, quality, simhash
from cadence.session import discard, scratch_dir
from cadence.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.  Null and empty texts are scored like others, as having no words."""
    model = quality.fit_quality(docs, read_table(spark, tables, "labels"))
    return docs.filter(quality.quality_score(model, F.col("text")) >= quality.ACCEPT_FROM)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id.

    Texts without words, null ones among them, are all alike.  Documents without an id all stay, since they can't be told apart.
    """
    copies = simhash.near_duplicates(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item.  Null and empty texts hold none."""
    whole = docs.select("text", F.struct("*").alias("document"))
    found = decontamination.with_leaks(whole, read_table(spark, tables, "benchmark"))
    return found.filter(F.size("leaks") == 0).select("document.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place; n_chars follows the new text.  Null and empty texts stay as they are."""
    found = docs.withColumn("text", pii.redact(F.col("text"), pii.find_pii(pii.fit_pii(docs), F.col("text")).all))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Add each text's token ids (`ids`) and their number (`n_tokens`), in place of columns of these names."""
    coder = bpe.BytePairCoder(docs.select("text"), os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    return docs.withColumn("ids", coder.encode(F.col("text"))).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table.  What a stage has written goes as soon as the next one is done."""
    docs = read_table(spark, tables, "documents")
    folder, before = scratch_dir(spark, "corpus"), None
    for name, stage in STAGES[:-1]:
        stage(spark, docs, tables).write.parquet(path := os.path.join(folder, name))
        docs = spark.read.parquet(path)
        if before:
            discard(spark, folder, before)
        before = name
    return STAGES[-1][1](spark, docs, tables)
