"""Labelled stretches of a text: their column type and how reports write them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int>>"
"""Positions count code points; the end is exclusive."""

ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

Span = tuple[str, int, int]


def span_rows(spans: Iterable[Span], kinds: Sequence[str]) -> list[dict]:
    """Spans as rows for Arrow, ordered by start, then by their kind's place in `kinds`."""
    ordered = sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))
    return [{"kind": kind, "start": start, "end": end} for kind, start, end in ordered]


def without_overlap(spans: Iterable[Span], fixed: Iterable[Span]) -> list[Span]:
    """The spans that share no position with a fixed one or with an earlier span of their own list."""
    kept: list[Span] = []
    taken = sorted((start, end) for _, start, end in fixed)
    i, free_from = 0, 0
    for span in sorted(set(spans), key=lambda s: (s[1], -s[2])):
        while i < len(taken) and taken[i][0] < span[2]:
            free_from = max(free_from, taken[i][1])
            i += 1
        if span[1] >= free_from:
            kept.append(span)
            free_from = span[2]
    return kept


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def digest(spans: Column) -> Column:
    return F.sha2(written(spans).cast("binary"), 256)
