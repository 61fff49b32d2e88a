"""Document quality as a regularised quadratic discriminant over text statistics.

Every text becomes a short vector of transformed statistics (`text_statistics`).  Each of the two classes is
a Gaussian whose covariance is shrunk towards the pooled one; the score compares the two log densities
through Mahalanobis distances that use Cholesky factors computed once, when the model is fitted.

The fit reads a bounded sample of labelled rows (`max_rows`, chosen by a hash of the id); scoring is one
pass over the texts without a shuffle.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.columns import bounded_sample, documents, id_remainder, texts_as_bytes
from cadence.sources.tables import read_table

ACCEPT_FROM = 0.3
"""Documents that score at least this are kept."""

FIT_ROWS = 20_000
"""Labelled rows that a fit reads at most."""

UPPER, DIGIT, SPACE, STOP, SYMBOL, LETTER = range(6)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, SYMBOL)
    kinds[128:] = LETTER
    for kind, members in (
        (LETTER, b"abcdefghijklmnopqrstuvwxyz"),
        (UPPER, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        (DIGIT, b"0123456789"),
        (SPACE, b" \t\n\r\v\f"),
        (STOP, b".,;:'\"-()?"),
    ):
        kinds[list(members)] = kind
    return kinds


BYTE_KINDS = _byte_kinds()


def text_statistics(text: bytes) -> list[float]:
    """Log-scaled statistics of one UTF-8 text.

    Shares are smoothed by about fifty characters or ten words of ordinary prose, so a text of a few
    words looks ordinary unless something speaks against it.  An empty text has the prior's shares.
    """
    kinds = np.bincount(BYTE_KINDS[np.frombuffer(text, np.uint8)], minlength=6)
    words = text.lower().split()
    counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line]
    n, w = len(text), len(words)
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    return [
        np.log(w + 10),
        np.log((kinds[UPPER] + 1.0) / (n + 50)),
        np.log((kinds[DIGIT] + 0.5) / (n + 50)),
        np.log((kinds[STOP] + 1.5) / (n + 50)),
        np.log((kinds[SYMBOL] + 0.1) / (n + 50)),
        np.log((n + 60) / (w + 10)),
        np.log((len(counts) + 9) / (w + 10)),
        np.log((repeats + 0.1) / (w + 10)),
        np.log((max(counts.values(), default=0) + 1) / (w + 10)),
        np.log((len(set(lines)) + 1) / (len(lines) + 1)),
    ]


STATISTICS = len(text_statistics(b""))


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Per class: mean, inverse Cholesky factor of its covariance, and log prior minus half the log determinant."""

    means: np.ndarray
    whiten: np.ndarray
    offsets: np.ndarray
    prior: float

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, shrinkage: float = 0.05) -> QuadraticDiscriminant:
        """Fit both classes.  Where one has fewer than two rows, every score is the smoothed share of label 1."""
        prior = (np.sum(labels == 1) + 1) / (len(labels) + 2)
        groups = [rows[labels == c] for c in (0, 1)]
        if min(map(len, groups)) < 2:
            return cls(np.empty(0), np.empty(0), np.empty(0), float(prior))
        pooled = np.diag(np.var(rows, axis=0) + 1e-3)
        factors = [np.linalg.cholesky((1 - shrinkage) * np.cov(g.T) + shrinkage * pooled) for g in groups]
        return cls(
            np.array([g.mean(axis=0) for g in groups]),
            np.array([np.linalg.inv(f) for f in factors]),
            np.array([np.log(len(g) / len(rows)) - np.log(np.diag(f)).sum() for g, f in zip(groups, factors)]),
            float(prior),
        )

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        if not len(self.means):
            return np.full(len(rows), self.prior)
        density = [o - 0.5 * np.square((rows - m) @ w.T).sum(axis=1) for m, w, o in zip(self.means, self.whiten, self.offsets)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = FIT_ROWS) -> QuadraticDiscriminant:
    """Learn from labels (doc_id, quality 0 or 1; other values and unknown ids are ignored).

    At most `max_rows` labelled ids are used, the same ones in every run.  A doc_id that is labelled both
    ways counts as 0.
    """
    usable = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = bounded_sample(usable, "doc_id", max_rows)

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.array([text_statistics(t) for t in texts_as_bytes(texts)], pa.list_(pa.float64()))

    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = found.select("doc_id", "quality", statistics("text").alias("x")).groupBy("doc_id", "quality").agg(F.min("x").alias("x")).toPandas()
    return QuadraticDiscriminant.fit(np.array(rows["x"].tolist()).reshape(len(rows), STATISTICS), rows["quality"].to_numpy())


def quality_score(model: QuadraticDiscriminant, text: Column) -> Column:
    """The probability, 0 to 1, that a text is good.  Null counts as an empty text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = [text_statistics(t) for t in texts_as_bytes(texts)]
        return pa.array(model.score(np.array(rows).reshape(len(rows), STATISTICS)), pa.float64())

    return score(text)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document; a fifth of the ids (`held_out`) is never learned from."""
    docs = documents(spark, tables)
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    model = fit_quality(docs, read_table(spark, tables, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT_FROM).cast("int"))
