"""Scores texts with a smoothed bigram model that is as large as its corpus and never in one place.

The model is a weighted backoff automaton.  Every known word is a state; it has an arc for each word that followed
it, and a failure arc, with a weight, to the root, whose arcs are the single words.  A text is read once from left
to right: each token follows its state's arc or fails over to the root's, adds its log-probability, and becomes the
next state.

Documents are dealt into chunks.  Each chunk lists the words and word pairs it holds, with its own counts; the
lists are summed by hash ranges, and every chunk gets back the totals of just what it listed, in the same order.  So each chunk
scores its texts with the part of the automaton that they can reach, and the model's size is bounded by the
cluster's disks, not by a machine's memory.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cadence.llm.columns import documents, id_remainder

CHUNK_CHARS = 8 << 20
"""Characters of text in a chunk, on average.  A task holds about forty times as many bytes.  There are as many hash
ranges as chunks, so for corpora of many terabytes take chunks as large as the executors' memory allows."""

PRIOR = 100.0
"""Weight of the single word's probability after a state, in words seen there."""

FLOOR = 0.1
"""Added to each word's count for the plain base score."""

END = np.uint64(xxh64_intdigest(b" "))
"""Stands for a text's end, and as a state for its beginning; no word holds a space."""


def token_hashes(text: bytes) -> np.ndarray:
    """Hashes of the lower-cased words between white space, and of the end."""
    words = text.lower().split()
    return np.append(np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)), END)


def pair_hashes(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each token, the hash of it and the one before; a text's first token follows its beginning."""
    before = np.roll(tokens, 1)
    before[starts] = END
    mixed = (before * np.uint64(0x9E3779B97F4A7C15) ^ tokens) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


class Chunk:
    """The tokens of several texts, and the distinct words and pairs among them with their counts in the learned ones."""

    def __init__(self, texts: pa.ChunkedArray, held_out: np.ndarray):
        each = [token_hashes(t) for t in texts.fill_null("").cast(pa.large_binary()).to_pylist()]
        self.sizes = np.array([len(t) for t in each], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)[:-1]]).astype(np.int64)
        tokens = np.concatenate(each)
        learned = np.repeat(~held_out, self.sizes).astype(np.float64)
        words, self.tokens = np.unique(tokens, return_inverse=True)
        pairs, first, places = np.unique(pair_hashes(tokens, self.starts), return_index=True, return_inverse=True)
        self.grams = words, pairs
        self.counts = [np.bincount(p, learned, len(g)).astype(np.int64) for g, p in ((words, self.tokens), (pairs, places))]
        self.start = int(np.searchsorted(words, END))  # the word whose state every text begins in
        before = np.roll(self.tokens, 1)
        before[self.starts] = self.start
        self.arcs = before[first], self.tokens[first]  # of each pair, the place of its words


def chunk_lists(chunk: Chunk, number: int, ranges: int) -> list[dict]:
    """A row for every hash range: the chunk's words and pairs in it, with its own counts."""
    edges = np.array([r * 2**64 // ranges for r in range(1, ranges)], np.uint64)
    parts = [[np.split(x, np.searchsorted(grams, edges)) for x in (grams, counts)] for grams, counts in zip(chunk.grams, chunk.counts)]
    return [
        {"chunk": number, "range": r, "words": w.view(np.int64), "word_counts": wc, "pairs": p.view(np.int64), "pair_counts": pc}
        for r, (w, wc, p, pc) in enumerate(zip(*parts[0], *parts[1]))
    ]


LISTS = "chunk long, range long, words array<long>, word_counts array<long>, pairs array<long>, pair_counts array<long>"
TOTALS = "chunk long, range long, word_counts array<long>, pair_counts array<long>, n_tokens long, n_words long, once long, twice long"


def rows_of(table: pa.Table, name: str, kind: type = np.int64) -> list[np.ndarray]:
    """The arrays of a list column."""
    return [x.values.to_numpy().view(kind) for x in table[name]]


def sum_lists(lists: pa.Table) -> pa.Table:
    """Corpus totals of one hash range: for every chunk, those of the words and pairs that it listed, in its order.

    n_tokens, n_words, once and twice: the range's tokens, distinct words, and words seen once and twice.
    """
    out = {"chunk": lists["chunk"], "range": lists["range"]}
    for grams_name, counts_name in (("words", "word_counts"), ("pairs", "pair_counts")):
        grams, counts = rows_of(lists, grams_name, np.uint64), rows_of(lists, counts_name)
        every, places = np.unique(np.concatenate(grams), return_inverse=True)
        totals = np.bincount(places, np.concatenate(counts), len(every)).astype(np.int64)
        if grams_name == "words":
            summary = {"n_tokens": totals.sum(), "n_words": (totals > 0).sum(), "once": (totals == 1).sum(), "twice": (totals == 2).sum()}
        ends = np.cumsum([0, *map(len, grams)], dtype=np.int32)
        out[counts_name] = pa.ListArray.from_arrays(ends, totals[places])
    return pa.table(out | {k: pa.array(np.full(len(lists), v), pa.int64()) for k, v in summary.items()})


class BackoffAutomaton:
    """The part of the model that a chunk's texts can reach; words and states are numbered as the chunk's words.

    A state's arcs lead to the words that followed it, with their log-probability.  Its failure arc leads to the root,
    with the weight that is left for all others; the root has an arc for every word, and known and unknown ones lead on
    to a state of their own.  `arcs` holds the arcs' states and words as one number each, in ascending order.
    """

    def __init__(self, states: np.ndarray, words: np.ndarray, followed: np.ndarray, left: np.ndarray, single: np.ndarray):
        """From the pairs (state, word) with their counts, how often each state was left, and the words' probabilities."""
        learned = followed > 0
        states, words, followed = states[learned], words[learned], followed[learned]
        keys = states * len(single) + words
        order = np.argsort(keys)
        self.arcs = np.append(keys[order], -1)  # ends with an arc that no state has
        self.weights = np.append(np.log10((followed + PRIOR * single[words]) / (left[states] + PRIOR))[order], 0.0)
        self.failure = np.log10(PRIOR / (left + PRIOR))
        self.root = np.log10(single)

    def walk(self, tokens: np.ndarray, starts: np.ndarray, sizes: np.ndarray, start: int) -> np.ndarray:
        """Log-probability of each text, all read side by side from left to right; they begin in the state `start`."""
        longest = np.argsort(-sizes, kind="stable")
        going, total = np.searchsorted(-sizes[longest], -np.arange(sizes.max(initial=0)), "left"), np.zeros(len(sizes))
        state, at = np.full(len(sizes), start), starts[longest]
        for step, n in enumerate(going.tolist()):
            state, word = state[:n], tokens[at[:n] + step]
            arc = state * len(self.root) + word
            place = np.searchsorted(self.arcs[:-1], arc)
            total[:n] += np.where(self.arcs[place] == arc, self.weights[place], self.failure[state] + self.root[word])
            state = word
        scores = np.empty(len(sizes))
        scores[longest] = total
        return scores


def score_chunk(chunk: Chunk, totals: pa.Table) -> dict[str, np.ndarray]:
    """Per text: tokens, known tokens, tokens learned from, base score and model score."""
    totals = totals.sort_by("range")
    word_counts, pair_counts = (np.concatenate(rows_of(totals, name)) for name in ("word_counts", "pair_counts"))
    n_tokens, n_words, once, twice = (sum(totals[c].to_pylist()) for c in ("n_tokens", "n_words", "once", "twice"))
    base = np.log10((word_counts + FLOOR) / (n_tokens + FLOOR * (n_words + 1)))
    # Known words give up a part of a count each, which all unknown words share.
    discount = (once + 1) / (once + 2 * twice + 2)
    unknown = (discount * n_words + 1) / (n_tokens + 1)
    single = np.where(word_counts > 0, (word_counts - discount) / (n_tokens + 1), unknown)
    # A word's state was left as often as the word occurred, and the beginning as often as a text ended.
    model = BackoffAutomaton(*chunk.arcs, pair_counts, word_counts, single)
    per_text = lambda x: np.add.reduceat(x[chunk.tokens], chunk.starts)
    return {
        "n_tokens": chunk.sizes,
        "n_known": per_text((word_counts > 0).astype(np.int64)),
        "train_tokens": np.full(len(chunk.sizes), n_tokens),
        "base_score": per_text(base),
        "score": model.walk(chunk.tokens, chunk.starts, chunk.sizes, chunk.start),
    }


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every text under a model learned from the rows of docs (doc_id, text) that aren't held out.

    Gives doc_id, held_out, n_tokens (words and the end), n_known (tokens the model has seen), train_tokens,
    base_score (single words, each count raised by a tenth) and score.  Null counts as an empty text, which has only
    the end.  Without anything to learn from, every token is unknown.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    n = max(1, ceil(chars / CHUNK_CHARS))
    chunk = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(n))
    dealt = docs.select(chunk.alias("chunk"), "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text").repartition(n, "chunk")

    def count(rows: pa.Table) -> pa.Table:
        found = chunk_lists(Chunk(rows["text"], rows["held_out"].to_numpy()), rows["chunk"][0].as_py(), n)
        return pa.table({k: pa.array([r[k] for r in found]) for k in found[0]})

    def score(rows: pa.Table, totals: pa.Table) -> pa.Table:
        found = score_chunk(Chunk(rows["text"], rows["held_out"].to_numpy()), totals)
        return pa.table({"doc_id": rows["doc_id"], "held_out": rows["held_out"]} | {k: pa.array(v) for k, v in found.items()})

    totals = dealt.groupBy("chunk").applyInArrow(count, LISTS).groupBy("range").applyInArrow(sum_lists, TOTALS)
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(score, schema)


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document; a tenth of the ids is held out from learning."""
    return score_texts(documents(spark, tables), id_remainder(F.col("doc_id"), 10) == 0)
