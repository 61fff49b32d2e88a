"""Finds license notices in texts: exact phrases, and an exact set-similarity join with notice templates.

The join asks which stretches of a text hold at least `CONTAINED` of a template's words, in any order.  A stretch
has up to `STRETCH` times as many words as the template, so a notice may have words added.  Template words are
ordered by how many documents of the corpus hold them, the rarest first.  A stretch that qualifies must hold one of
the template's first few words in this order (prefix filter).  A longer stretch never holds less, so only those of
full length (length filter) that begin with a template word and reach such a rare one (positional filter) are
compared in full.  So almost every document is dismissed by one look for rare words, and none that qualifies is missed.

The templates are a parameter of fixed size, so the join needs no shuffle.  Built-in functions only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.columns import documents

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

TEMPLATES = (
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("apache-2", "you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license"),
)
"""Label and wording of common notices."""

CONTAINED = 0.8

STRETCH = 2
"""Length of the longest stretch that counts as one notice, in lengths of the template."""


def plain_words(text: Column) -> Column:
    """The text's words in lower case, joined by single spaces: letters, digits and all beyond ASCII make words.

    Null counts as empty.  Only A to Z need lowering for comparisons with plain phrases; lower() turns one other
    character into a plain letter, the Kelvin sign, which is put out of its way.
    """
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")))
    return F.trim(F.regexp_replace(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))


def count_words(words: Column) -> Column:
    """Number of words that each end with a space."""
    return (F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit("")))).cast("long")


def phrase_places(words: Column, n_words: Column, phrase: str) -> Column:
    """(n, first, last): how often a phrase stands in plain words, and its smallest and largest start; null if it doesn't."""
    padded, wanted = F.concat(F.lit(" "), words, F.lit(" ")), f" {phrase} "
    first = count_words(F.substring_index(padded, wanted, 1))
    last = n_words - count_words(F.substring_index(padded, wanted, -1)) - len(phrase.split())
    places = F.struct(F.regexp_count(padded, F.lit(f" {phrase}(?= )")).cast("long").alias("n"), first.alias("first"), last.alias("last"))
    return F.when(F.contains(padded, F.lit(wanted)), places)


def words_by_rarity(words: DataFrame, templates: Sequence[tuple[str, str]]) -> dict[str, int]:
    """For each template word, the number of documents (column `words`, an array) that hold it."""
    wanted = sorted({w for _, notice in templates for w in notice.split()})
    held = words.select(F.explode(F.array_intersect("words", F.lit(wanted))).alias("word"))
    return dict.fromkeys(wanted, 0) | {r.word: r["count"] for r in held.groupBy("word").count().collect()}


def containment(words: Column, notice: str, frequency: Mapping[str, int], least: float = CONTAINED) -> Column:
    """The largest share of a notice's distinct words in any stretch of up to STRETCH times its length; 0 where it can't reach `least`."""
    length, tokens = STRETCH * len(notice.split()), sorted(set(notice.split()), key=lambda w: (frequency[w], w))
    needed = ceil(least * len(tokens) - 1e-9)
    prefix, every = F.lit(tokens[: len(tokens) - needed + 1]), F.lit(tokens)
    near = F.filter(F.sequence(F.lit(1), F.size(words)), lambda i: F.array_contains(prefix, F.get(words, i - 1)))
    around = F.array_distinct(F.flatten(F.transform(near, lambda i: F.sequence(F.greatest(i - length + 1, F.lit(1)), i))))
    starts = F.filter(around, lambda s: F.array_contains(every, F.get(words, s - 1)))
    common = F.transform(starts, lambda s: F.size(F.array_intersect(F.slice(words, s, length), every)))
    best = F.array_max(common)
    return F.when(F.arrays_overlap(words, prefix) & (best >= needed), best / len(tokens)).otherwise(0.0)


def scan_licenses(
    docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Sequence[tuple[str, str]] = TEMPLATES, least: float = CONTAINED
) -> DataFrame:
    """License findings for each row of docs (doc_id, text).

    n_words; n_base, first_word and last_word: number, smallest and largest start of all phrase places (no place:
    0 and nulls); base_labels: labels of the phrases; labels: those and the labels of templates that some stretch
    contains; score: the largest containment, 1 where a phrase stands.  An empty text has no labels and scores 0.
    """
    plain = docs.select("doc_id", plain_words(F.col("text")).alias("plain"))
    words = F.when(F.col("plain") != "", F.split("plain", " ")).otherwise(F.array().cast("array<string>"))
    split = plain.withColumn("words", words)
    frequency = words_by_rarity(split.select("words"), templates)
    found = split.withColumn("n_words", F.size("words").cast("long"))
    found = found.withColumn("places", F.array(*(phrase_places(F.col("plain"), F.col("n_words"), p) for p in phrases)))
    found = found.withColumn("contained", F.array(*(containment(F.col("words"), notice, frequency, least) for _, notice in templates)))
    pick = lambda labels, holds: F.filter(F.transform(F.lit(labels), lambda label, i: F.when(holds(i), label)), lambda x: x.isNotNull())
    base = pick(list(phrases.values()), lambda i: F.get("places", i).isNotNull())
    more = pick([label for label, _ in templates], lambda i: F.get("contained", i) > 0)
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.aggregate("places", F.lit(0).cast("long"), lambda n, p: n + F.coalesce(p.n, F.lit(0))).alias("n_base"),
        F.array_min("places.first").alias("first_word"),
        F.array_max("places.last").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, more)).alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.array_max("contained")).alias("score"),
    )


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Scan every document for license notices."""
    return scan_licenses(documents(spark, tables))
