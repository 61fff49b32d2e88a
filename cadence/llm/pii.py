"""Finds personal data in texts: fixed patterns, and a skip-chain conditional random field that adds to them.

The field's nodes are the tokens that hold a digit or an @.  Neighbouring tokens share a potential, and so do
tokens of one document that repeat the same digits or address, however far apart: what is recognised in one
place is recognised in the others.  Repeats are linked through one of them, so any two are at most two edges apart.
Loopy message passing finds the labels of all documents of a batch at once.
Tokens that a pattern covers have their label given.

The potentials are learned piece by piece from what the patterns find in a bounded sample of documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.columns import bounded_sample, documents, texts_as_str
from cadence.llm.spans import ARROW_SPANS, SPANS, Span, count_of, digest, span_rows, without_overlap, written

KINDS = ("email", "ip", "card", "phone")
LABELS = (*KINDS, "none")
NONE = len(KINDS)

FIT_DOCUMENTS = 5_000
"""Documents that a fit reads at most; longer ones than FIT_CHARS characters are left out of it."""
FIT_CHARS = 20_000

SURE_FROM = 0.8
"""Probability from which a token that no pattern covers counts as personal data."""

MAX_ROUNDS = 20
"""Messages are exchanged until they settle, but so many times at most."""

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A number's first digit never follows another digit, so that a long run of digits is tried once.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?<![0-9][0-9])(?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
EDGE = "\"'.,;:!?()[]{}<>*#$%&|"


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is right for the others, as on payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterable[Span]:
    """Addresses, found from each @ outwards, which reads any text once."""
    free_from, after_at, at = 0, 0, text.find("@")
    while at >= 0:
        before = text[max(free_from, after_at) : at]
        local = len(before) - len(before.rstrip(LOCAL_PART))
        if local and (m := DOMAIN.match(text, at + 1)):
            yield "email", at - local, m.end()
            free_from = m.end()
        after_at = at + 1
        at = text.find("@", after_at)


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, each kind leftmost first and without overlap."""
    found = list(emails(text))
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def token_features(token: str, digits: str) -> list[float]:
    n = len(digits)
    return [
        1.0,
        *(float(low <= n <= high) for low, high in ((1, 2), (3, 3), (4, 6), (7, 8), (9, 11), (12, 19))),
        float("@" in token),
        float("." in token.partition("@")[2]),
        float(token.count(".") == 3 and n >= 4),
        float(token[0] == "+"),
        float(token[0] == "("),
        float("-" in token),
        float(any(map(str.isalpha, token))),
        float(12 <= n <= 19 and passes_luhn(digits)),
    ]


FEATURES = len(token_features("0", "0"))


@dataclass
class Graph:
    """The tokens of several documents and the edges between them."""

    places: list[tuple[int, int, int]]  # document, start, end
    features: np.ndarray
    given: np.ndarray  # label of the pattern that covers the token, else -1
    neighbours: np.ndarray  # pairs of tokens with nothing but white space between them
    repeats: np.ndarray  # pairs of tokens of a document with the same content: one that a pattern covers, else the first, with each other

    @classmethod
    def of(cls, texts: list[str], found: list[list[Span]]) -> Graph:
        places, features, given, neighbours, repeats = [], [], [], [], []
        for doc, (text, spans) in enumerate(zip(texts, found)):
            alike: dict[str, list[int]] = {}
            spans, k, last_end = sorted(spans, key=lambda s: (s[1], s[2])), 0, -1
            for m in TOKEN.finditer(text):
                token = m[0].strip(EDGE.replace("(", "")) or m[0]
                start = m.start() + m[0].find(token)
                end, node = start + len(token), len(places)
                digits = NOT_DIGIT.sub("", token)
                while k < len(spans) and spans[k][2] <= start:
                    k += 1
                label = KINDS.index(spans[k][0]) if k < len(spans) and spans[k][1] < end else -1
                if last_end >= 0 and not text[last_end : m.start()].strip():
                    neighbours.append((node - 1, node))
                same = token.lower() if "@" in token else digits if len(digits) >= 4 else ""
                if same:
                    alike.setdefault(same, []).append(node)
                places.append((doc, start, end))
                features.append(token_features(token, digits))
                given.append(label)
                last_end = m.end()
            for nodes in alike.values():
                hub = next((i for i in nodes if given[i] >= 0), nodes[0])
                repeats += [(hub, i) for i in nodes if i != hub]
        pairs = lambda p: np.array(p, np.int64).reshape(-1, 2)
        return cls(places, np.array(features).reshape(len(places), FEATURES), np.array(given, np.int64), pairs(neighbours), pairs(repeats))


@dataclass(frozen=True)
class SkipChainField:
    """Log potentials: by feature and label, and by the labels at both ends of either kind of edge."""

    weights: np.ndarray
    neighbour: np.ndarray
    repeat: np.ndarray

    @classmethod
    def fit(cls, graph: Graph, steps: int = 400, rate: float = 2.0, decay: float = 1e-4) -> SkipChainField:
        """Fit each piece alone: token weights by logistic regression, edges by how far labels agree beyond chance.

        Without any token, the field finds nothing.
        """
        n, k = len(graph.places), len(LABELS)
        labels = np.where(graph.given < 0, NONE, graph.given)
        if not n:
            return cls(np.zeros((0, k)), np.zeros((k, k)), np.zeros((k, k)))
        x, target = graph.features, np.eye(k)[labels]
        weights = np.zeros((x.shape[1], k))
        for _ in range(steps):
            scores = np.exp(x @ weights - (x @ weights).max(axis=1, keepdims=True))
            weights += rate * (x.T @ (target - scores / scores.sum(axis=1, keepdims=True)) / n - decay * weights)
        share = (np.bincount(labels, minlength=k) + 1) / (n + k)
        chance = np.outer(share, share)

        def potential(pairs: np.ndarray, expected: np.ndarray) -> np.ndarray:
            counts = np.zeros((k, k))
            np.add.at(counts, (labels[pairs[:, 0]], labels[pairs[:, 1]]), 1)
            return np.log((counts + 10 * expected) / (len(pairs) + 10) / chance)

        return cls(weights, potential(graph.neighbours, chance), potential(graph.repeats, 0.95 * np.diag(share) + 0.05 * chance))

    def probabilities(self, graph: Graph) -> np.ndarray:
        """Each token's label probabilities after loopy message passing."""
        n, k = len(graph.places), len(LABELS)
        own = graph.features @ self.weights if n else np.zeros((0, k))
        own = np.where((graph.given >= 0)[:, None], np.where(np.arange(k) == graph.given[:, None], 0.0, -50.0), own)
        one_way = np.concatenate([graph.neighbours, graph.repeats])
        tables = np.concatenate([np.broadcast_to(t, (len(p), k, k)) for t, p in ((self.neighbour, graph.neighbours), (self.repeat, graph.repeats))])
        edges, tables = np.concatenate([one_way, one_way[:, ::-1]]), np.concatenate([tables, tables.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(edges)), len(one_way))
        messages = np.zeros((len(edges), k))
        for _ in range(MAX_ROUNDS if len(edges) else 0):
            belief = own.copy()
            np.add.at(belief, edges[:, 1], messages)
            sent = np.logaddexp.reduce((belief[edges[:, 0]] - messages[back])[:, :, None] + tables, axis=1)
            sent -= np.logaddexp.reduce(sent, axis=1, keepdims=True)
            change, messages = np.abs(sent - messages).max(), (sent + messages) / 2
            if change < 1e-3:
                break
        np.add.at(own, edges[:, 1], messages)
        return np.exp(own - np.logaddexp.reduce(own, axis=1, keepdims=True))

    def find(self, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
        """Per text, all pattern matches, and the tokens beside them that are personal data as well."""
        found = [pattern_spans(t) for t in texts]
        graph = Graph.of(texts, found)
        more: list[list[Span]] = [[] for _ in texts]
        chances = self.probabilities(graph) if len(self.weights) else np.zeros((len(graph.places), len(LABELS)))
        for i in np.flatnonzero((chances[:, :NONE].max(axis=1, initial=0) >= SURE_FROM) & (graph.given < 0)):
            doc, start, end = graph.places[i]
            more[doc].append((KINDS[chances[i, :NONE].argmax()], start, end))
        return [(base, without_overlap(extra, base)) for base, extra in zip(found, more)]


def fit_pii(docs: DataFrame, max_documents: int = FIT_DOCUMENTS) -> SkipChainField:
    """Learn the potentials from a bounded sample of documents (doc_id, text), the same one in every run."""
    sample = bounded_sample(docs.select("doc_id", "text"), "doc_id", max_documents)
    texts = [r.text for r in sample.filter(F.col("text").rlike("[0-9@]") & (F.length("text") <= FIT_CHARS)).collect()]
    return SkipChainField.fit(Graph.of(texts, [pattern_spans(t) for t in texts]))


def find_pii(field: SkipChainField, text: Column) -> Column:
    """Spans of personal data in a text: those `by_pattern`, and `all` with what the field adds.

    Null counts as an empty text, which has none.
    """
    both = pa.struct([("by_pattern", ARROW_SPANS), ("all", ARROW_SPANS)])

    @F.arrow_udf(f"struct<by_pattern:{SPANS},all:{SPANS}>")
    def find(texts: pa.Array) -> pa.Array:
        found = field.find(texts_as_str(texts))
        return pa.array([{"by_pattern": span_rows(base, KINDS), "all": span_rows(base + more, KINDS)} for base, more in found], both)

    return find(text)


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets.

    Spans must be ordered by start.  Those that overlap are replaced together, by the kind of the first.
    """
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(done: Column, span: Column) -> Column:
        kept = F.concat(done.out, F.substring(text, done.at + 1, span.start - done.at), F.lit("["), span.kind, F.lit("]"))
        out = F.when(span.start < done.at, done.out).otherwise(kept)
        return F.struct(out.alias("out"), F.greatest(done.at, span.end).alias("at"))

    finish = lambda done: F.concat(done.out, F.substring(text, done.at + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)


def document_pii(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, the number of personal data of each kind by pattern, a digest of those, and all spans."""
    docs = documents(spark, tables)
    found = docs.select("doc_id", find_pii(fit_pii(docs), F.col("text")).alias("found"))
    by_pattern = F.col("found.by_pattern")
    return found.select(
        "doc_id",
        *(count_of(by_pattern, kind).alias(f"n_{kind}") for kind in KINDS),
        digest(by_pattern).alias("base_sha256"),
        written(F.col("found.all")).alias("spans"),
    )
