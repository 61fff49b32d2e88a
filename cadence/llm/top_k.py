"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to whole numbers.  A block of the index keeps each attribute as bit slices: one bit row per
binary place, 64 vectors to a machine word.  For a few queries at a time, the slices of all attributes are added with
bitmap arithmetic, weighted by each query's own bits, which yields the slices of all scores of the block at once.  The
k best are then selected from the most significant slice downwards; rows that tie at the boundary are resolved by id.

Queries and index are cut into blocks, and each pair of blocks is one unit of work.  A unit returns at most k rows
for each query, which are merged in the end.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.sources.tables import read_table

SCALE = 64
INDEX_BLOCK = 8_192
QUERY_BLOCK = 512
WORDS_AT_ONCE = 1 << 17
"""Words of slices that are added up together, for one query or several: 1 MB, so that they stay in a core's cache."""


def quantised(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of each component; null for a vector that is null or holds a null, a NaN or an infinity."""
    wide = vector.cast("array<double>")
    bad = F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(wide, lambda x: F.floor(x * scale)))


def add_rows(rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The sum of the bits of one binary place, as at most one row, and the carries to the next place.

    Three rows become one and a carry, for many triples at once and in place, so the given rows are overwritten.
    """
    carries = []
    while len(rows) > 2:
        n = len(rows) // 3
        a, b, c = rows[:n], rows[n : 2 * n], rows[2 * n : 3 * n]
        half = a ^ b
        a &= b
        np.bitwise_and(half, c, out=b)
        a |= b
        c ^= half
        carries.append(a)
        rows = rows[2 * n :]
    if len(rows) == 2:
        carries.append(rows[:1] & rows[1:])
        rows = rows[:1] ^ rows[1:]
    return rows, carries


class BitSlicedIndex:
    """The bit slices of one block of vectors; the ids ascend.

    Each attribute has two sets of slices: how far a value is above the block's lowest, and how far below its highest.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.n_words = ids, ceil(len(ids) / 64)
        self.low, self.high = vectors.min(axis=0), vectors.max(axis=0)
        span = (self.high - self.low).astype(np.uint64)
        self.depth = int(span.max(initial=0)).bit_length()
        away = np.zeros((vectors.shape[1], self.n_words * 64), np.uint64)
        away[:, : len(ids)] = (vectors - self.low).T  # slices hold no sign
        above = self.sliced(away)
        np.subtract(span[:, None], away, out=away)
        slices = np.stack([above, self.sliced(away)], axis=1)
        self.rows = np.concatenate([np.zeros((1, self.n_words), np.uint64), slices.reshape(-1, self.n_words)])
        row_numbers = 1 + np.arange(len(self.rows) - 1).reshape(slices.shape[:-1])
        self.row_of = np.where(slices.any(axis=-1), row_numbers, 0)  # by place, set and attribute; 0 for an empty slice
        used = np.zeros(self.n_words * 64, np.uint64)
        used[: len(ids)] = 1
        self.used = pack(used)

    def sliced(self, values: np.ndarray) -> np.ndarray:
        slices = [pack(values >> np.uint64(b) & np.uint64(1)) for b in range(self.depth)]
        return np.array(slices, np.uint64).reshape(self.depth, len(values), self.n_words)

    def scores(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slices of all scores by binary place and query, lowest first, and the number to add to each query's scores.

        A negative component counts how far its attribute is below the highest value, so that only sums occur.
        """
        negative, weights = queries < 0, np.abs(queries)
        offsets = (queries * np.where(negative, self.high, self.low)).sum(axis=1)
        row_of = self.row_of[:, negative.astype(int), np.arange(queries.shape[1])]
        n_bits = int(weights.max(initial=0)).bit_length()
        total, carries = [], []
        while len(total) < self.depth + n_bits or carries:
            pairs = [(len(total) - bit, bit) for bit in range(n_bits) if 0 <= len(total) - bit < self.depth]
            chosen = np.concatenate([np.zeros((len(queries), 0), int), *(row_of[place] * (weights >> bit & 1) for place, bit in pairs)], axis=1)
            chosen.sort(axis=1)  # empty slices come first, and go where no query has another
            rows, carries = add_rows(np.concatenate([self.rows[chosen[:, chosen.any(axis=0)].T], *carries]))
            total.append(rows[0] if len(rows) else np.zeros((len(queries), self.n_words), np.uint64))
        return np.array(total, np.uint64).reshape(-1, len(queries), self.n_words), offsets

    def top_of_each(self, queries: np.ndarray, own_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k best vectors for each query besides its own id: the query's row number, the id and the score.

        Of equal scores, the smaller ids are taken.
        """
        slices, offsets = self.scores(queries)
        open_rows = np.tile(self.used, (len(queries), 1))
        own = np.searchsorted(self.ids, own_ids)
        here = np.flatnonzero(self.ids[np.minimum(own, len(self.ids) - 1)] == own_ids)
        open_rows[here, own[here] // 64] &= ~(np.uint64(1) << (own[here] % 64).astype(np.uint64))
        chosen = np.zeros_like(open_rows)
        wanted = np.full((len(queries), 1), k)
        for row in slices[::-1]:
            ones = open_rows & row
            n = np.bitwise_count(ones).sum(axis=1, keepdims=True, dtype=np.int64)
            many = n > wanted
            chosen |= np.where(many, np.uint64(0), ones)  # all of them are among the best
            wanted -= np.where(many, 0, n)
            open_rows = np.where(many, ones, open_rows & ~row)
        tied = unpack(open_rows)
        first = np.cumsum(tied, axis=1, dtype=np.int32) <= wanted
        query, place = np.nonzero(unpack(chosen) | tied & first)
        bits = slices[:, query, place // 64] >> (place % 64).astype(np.uint64) & np.uint64(1)
        values = (bits.astype(np.int64) << np.arange(len(slices))[:, None]).sum(axis=0) + offsets[query]
        return query, self.ids[place], values

    def top(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors for a single query."""
        return self.top_of_each(query[None], np.array([own_id]), k)[1:]


def pack(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits.astype(np.uint8), axis=-1, bitorder="little").view("<u8")


def unpack(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), axis=-1, bitorder="little")


def equally_long(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row for each vector, with zeros at the end of those that are shorter."""
    rows = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(rows, vectors.to_numpy()):
        row[: len(v)] = v
    return rows


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = SCALE) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest inner products with other vectors.

    `vectors` has vec_id and embedding.  Ties go to the smaller vec_id; fewer than k others are all returned.
    Vectors that are null or hold null or non-finite components take no part.  Of rows that repeat a vec_id, the one
    with the smallest components counts.  Of vectors that aren't equally long, the shorter one's missing components
    count as zero.  Scores must fit 63 bits.
    """
    usable = vectors.select("vec_id", quantised(F.col("embedding"), scale).alias("v")).filter("vec_id IS NOT NULL AND v IS NOT NULL")
    rows = usable.groupBy("vec_id").agg(F.min("v").alias("v"))
    queries = rows.filter(is_query)
    blocks = lambda n, size: max(1, ceil(n / size))
    n_index, n_query = blocks(rows.count(), INDEX_BLOCK), blocks(queries.count(), QUERY_BLOCK)
    block_of = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    index_side = rows.select(block_of(n_index).alias("i"), F.explode(F.sequence(F.lit(0), F.lit(n_query - 1))).alias("q"), "vec_id", "v")
    query_side = queries.select(F.explode(F.sequence(F.lit(0), F.lit(n_index - 1))).alias("i"), block_of(n_query).alias("q"), "vec_id", "v")

    def search(index: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(index) and len(asked):
            index = index.sort_by("vec_id")
            width = max(len(v) for side in (index, asked) for v in side["v"])
            sliced = BitSlicedIndex(index["vec_id"].to_numpy(), equally_long(index["v"], width))
            query_ids, queries = asked["vec_id"].to_numpy(), equally_long(asked["v"], width)
            most_slices = max(1, width, int(np.bitwise_count(queries).sum(axis=1).max()))
            at_once = max(1, WORDS_AT_ONCE // (most_slices * sliced.n_words))
            for start in range(0, len(queries), at_once):
                some = slice(start, start + at_once)
                query, ids, scores = sliced.top_of_each(queries[some], query_ids[some], k)
                found.append((query_ids[some][query], ids, scores))
        columns = [np.concatenate([np.empty(0, np.int64), *c]) for c in zip(*found)] or [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    pairs = index_side.groupBy("i", "q").cogroup(query_side.groupBy("i", "q"))
    best = pairs.applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return top_k(read_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)
