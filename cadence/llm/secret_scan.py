"""Finds credentials in texts by fixed patterns and by reading assignments.

Besides the patterns for well-known forms, a small lexer reads source and configuration syntax into pairs of a
name and a literal.  A name that is assigned another name takes over its literal, so a constant is followed to
where it is used.  A literal counts as a secret if the names that receive it are sensitive enough for how random
it looks.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.columns import documents, texts_as_str
from cadence.llm.spans import ARROW_SPANS, SPANS, Span, count_of, digest, span_rows, without_overlap, written

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "literal")

ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

# How much each word of a name says that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "token": 0.9, "credential": 0.9,
    "credentials": 0.9, "apikey": 0.9, "private": 0.6, "auth": 0.6, "access": 0.5, "key": 0.5, "api": 0.4, "session": 0.4,
    "signing": 0.4, "encryption": 0.4, "salt": 0.4,
}
SECRET_FROM = 0.6

# A type as in `name: type = value`: words with at most one number each, so that no random literal passes for one, and
# their arguments in brackets.
TYPE_WORD = r"[A-Za-z_]++\d{0,3}+[A-Za-z_]*+"
TYPE = (
    rf"""(?:&(?:'\w++[ \t]++)?(?:mut[ \t]++)?)?{TYPE_WORD}(?:(?:\.|::){TYPE_WORD})*+"""
    r"""(?:[<\[](?:[^\n=:]|::){0,200}[>\]])?[?!]?"""
)
ANNOTATION = rf"""[?!]?[ \t]*+:[ \t]*+{TYPE}(?:[ \t]*+\|[ \t]*+{TYPE})*+(?:[ \t]++(?==[^=>])|(?==[ \t]*+["']))"""
ASSIGNMENT = re.compile(
    rf"""(?<![\w.$-])["']?(?P<name>[A-Za-z_][\w.-]*+)(?:{ANNOTATION})?["']?[ \t]*+(?::=|=>|[:=])[ \t]*+"""
    r"""(?:"(?P<double>[^"\n]*+)"|'(?P<single>[^'\n]*+)'|(?P<bare>[^\s"',;#)}\]]++))""",
    re.A,
)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
REFERENCE = re.compile(r"\$?\{?([A-Za-z_][\w.-]*)\}?", re.A)


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, each kind leftmost first and without overlap."""
    found = [("hex", *m.span()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    return found


def sensitivity(name: str) -> float:
    """0 to 1: how surely a value with this name is secret."""
    return min(1.0, sum(SENSITIVE.get(part.lower(), 0.0) for part in set(NAME_PART.findall(name))))


def randomness(literal: str) -> float:
    """0 to 1: bits that the literal's characters carry, against those of a random twelve-character word."""
    n = len(literal)
    bits = -sum(c * math.log2(c / n) for c in Counter(literal).values())
    return min(1.0, bits / 36) if n >= 8 and not literal.isalpha() else 0.0


def assigned_secrets(text: str) -> list[Span]:
    """Literals that reach a sensitive name, directly or through other names."""
    if "=" not in text and ":" not in text:
        return []
    literals: dict[str, tuple[int, int]] = {}
    found: list[Span] = []
    for m in ASSIGNMENT.finditer(text):
        group = m.lastgroup
        value, span = m[group], m.span(group)
        reference = REFERENCE.fullmatch(value)
        if reference and reference[1] in literals and (group == "bare" or "$" in value):
            span = literals[reference[1]]
        elif group == "bare" and "(" in value:
            continue  # a call, not a literal
        literals[m["name"]] = span
        if (sure := sensitivity(m["name"])) and sure * randomness(text[slice(*span)]) >= SECRET_FROM:
            found.append(("literal", *span))
    return found


def find_secrets(text: Column) -> Column:
    """Spans of secrets in a text: every pattern match, and assigned literals (`literal`) that no match covers.

    Null counts as an empty text, which has none.  A secret that occurs several times is found each time.
    """

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts_as_str(texts):
            base = pattern_spans(t)
            rows.append(span_rows([*base, *without_overlap(assigned_secrets(t), base)], KINDS))
        return pa.array(rows, ARROW_SPANS)

    return find(text)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, the number of secrets of each pattern, a digest of those, and all spans."""
    found = documents(spark, tables).select("doc_id", find_secrets(F.col("text")).alias("found"))
    return found.select(
        "doc_id",
        *(count_of(F.col("found"), kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        digest(F.filter("found", lambda s: s.kind.isin(*PATTERN_KINDS))).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )
