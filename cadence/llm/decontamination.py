"""Finds passages of benchmark items in documents, so that models aren't trained on their own test questions.

Words are compared without regard to case and to punctuation around them, so a passage in capitals or in quotation
marks is still found.  Every window of an item's length gets a SimHash fingerprint of its five-word shingles.  An index over the eight
bytes of the items' fingerprints finds all items of that length within `RADIUS` bits: so few differences leave
some byte with at most two.  The items found are compared exactly, by the multiset of shingles.

Windows with too few shingles of any benchmark item can't reach the similarity that is asked for; a running count
skips them before they are fingerprinted.  A text shorter than an item is one window as a whole, and is compared
exactly at once: it may be an item with its end cut off.  Nothing is shuffled: the items are handed out in parts of bounded
size, and each part is compared with all documents.
"""

from __future__ import annotations

import math
import string
import sys
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cadence.llm.columns import documents, texts_as_str
from cadence.llm.simhash import bits_of, values_of
from cadence.session import checkpointed
from cadence.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8

RADIUS = 23
"""Bits that may differ.  At the least similarity about ten do; more than this happens once in 100,000 times."""

PART_BYTES = 8 << 20
"""Benchmark text that is handed out to the executors at a time; a longer single item goes alone."""

WINDOWS_AT_ONCE = 4_096

PUNCTUATION = string.punctuation + "".join(c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(c)[0] == "P")

LEAKS = "array<struct<item_id:long,start:long,n_words:long,distance:int,similarity:double>>"
ARROW_LEAKS = pa.list_(
    pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("n_words", pa.int64()), ("distance", pa.int32()), ("similarity", pa.float64())])
)

MULTIPLIERS = np.array([pow(0x9E3779B97F4A7C15, i + 1, 2**64) for i in range(SHINGLE_WORDS)], np.uint64)


def words_of(text: str | None) -> list[str]:
    """The case-folded words between white space, without punctuation at their ends; a word of nothing else keeps it."""
    return [w if w.isalnum() else w.strip(PUNCTUATION) or w for w in (text or "").casefold().split()]


def shingle_hashes(words: list[str]) -> np.ndarray:
    """One hash for each run of five words; none for fewer words."""
    n = len(words) - SHINGLE_WORDS + 1
    if n < 1:
        return np.empty(0, np.uint64)
    single = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    mixed = sum((single[i : i + n] * m for i, m in enumerate(MULTIPLIERS)), np.zeros(n, np.uint64))
    return mixed ^ (mixed >> np.uint64(32))


def shingle_counts(words: list[str]) -> Counter:
    return Counter(zip(*(words[i:] for i in range(SHINGLE_WORDS))))


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity: shingles in common by those in either, each as often as it occurs."""
    common = (a & b).total()
    return common / (a.total() + b.total() - common)


def window_fingerprints(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the `size` hashes from each start on; the starts ascend."""
    found = []
    for at in range(0, len(starts), WINDOWS_AT_ONCE):
        part = starts[at : at + WINDOWS_AT_ONCE]
        while len(part):
            near = part[part < part[0] + WINDOWS_AT_ONCE]
            ones = np.zeros((near[-1] - near[0] + size + 1, 64), np.int32)
            np.cumsum(bits_of(hashes[near[0] : near[-1] + size]), axis=0, out=ones[1:])
            found.append(values_of(2 * (ones[near - near[0] + size] - ones[near - near[0]]) > size))
            part = part[len(near) :]
    return np.concatenate(found)


class SameLengthItems:
    """Benchmark items of one number of words, found by fingerprint."""

    def __init__(self, items: list[tuple[int, list[str]]], size: int):
        self.ids = [i for i, _ in items]
        self.counts = [shingle_counts(words) for _, words in items]
        self.prints = np.concatenate([window_fingerprints(shingle_hashes(w), np.zeros(1, np.int64), size) for _, w in items])
        own = self.prints.view(np.uint8).reshape(-1, 8)
        values = np.arange(256, dtype=np.uint8)
        #: [byte's place, its value, item]: whether at most two bits of that byte differ
        self.near = np.bitwise_count(values[None, :, None] ^ own.T[:, None, :]) <= RADIUS // 8

    def within_radius(self, prints: np.ndarray) -> Iterable[tuple[int, int, int]]:
        """(place in prints, place of the item, bits that differ) of all pairs within RADIUS."""
        own = prints.view(np.uint8).reshape(-1, 8)
        near = np.zeros((len(prints), len(self.ids)), bool)
        for place in range(8):
            near |= self.near[place, own[:, place]]
        window, item = np.nonzero(near)
        distance = np.bitwise_count(prints[window] ^ self.prints[item])
        close = distance <= RADIUS
        return zip(window[close].tolist(), item[close].tolist(), distance[close].tolist())

    def all_distances(self, prints: np.ndarray) -> Iterable[tuple[int, int, int]]:
        """(place in prints, place of the item, bits that differ) of all pairs."""
        distance = np.bitwise_count(prints[:, None] ^ self.prints)
        return ((window, item, int(bits)) for (window, item), bits in np.ndenumerate(distance))


class BenchmarkIndex:
    """Finds the given items (item_id, text) in texts.  Items of fewer than five words have no shingle and match nothing."""

    def __init__(self, items: list[tuple[int, str]], least: float = SIMILARITY):
        self.items, self.least = items, least

    @cached_property
    def by_length(self) -> dict[int, SameLengthItems]:
        groups = defaultdict(list)
        for item_id, text in self.items:
            words = words_of(text)
            if len(words) >= SHINGLE_WORDS:
                groups[len(words)].append((item_id, words))
        return {n: SameLengthItems(group, n - SHINGLE_WORDS + 1) for n, group in sorted(groups.items())}

    @cached_property
    def shingles(self) -> np.ndarray:
        own = [shingle_hashes(words_of(text)) for _, text in self.items]
        return np.unique(np.concatenate([np.empty(0, np.uint64), *own]))

    def leaks(self, text: str) -> list[dict]:
        """The best window of each item that the text holds, in order of item_id; of equal ones, the first.

        `n_words` is the window's length: the item's, or the whole text's if that is shorter.
        """
        words = words_of(text)
        hashes = shingle_hashes(words)
        if not len(hashes) or not len(self.shingles):
            return []
        place = np.searchsorted(self.shingles, hashes)
        known = self.shingles[np.minimum(place, len(self.shingles) - 1)] == hashes
        if not known.any():
            return []
        seen = np.concatenate([[0], np.cumsum(known)])
        best: dict[int, dict] = {}
        for n, group in self.by_length.items():
            size = n - SHINGLE_WORDS + 1
            held = min(size, len(hashes))
            needed = math.ceil(self.least / (1 + self.least) * (size + held) - 1e-9)
            starts = np.flatnonzero(seen[held:] - seen[:-held] >= needed)
            if not len(starts):
                continue
            prints = window_fingerprints(hashes, starts, held)
            for window, item, distance in group.within_radius(prints) if held == size else group.all_distances(prints):
                start = int(starts[window])
                alike = similarity(shingle_counts(words[start : start + n]), group.counts[item])
                item_id = group.ids[item]
                if alike >= self.least and (item_id not in best or alike > best[item_id]["similarity"]):
                    best[item_id] = {"item_id": item_id, "start": start, "n_words": min(n, len(words)), "distance": distance, "similarity": alike}
        return [best[i] for i in sorted(best, key=lambda i: (i is None, i or 0))]


def item_parts(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in parts of about PART_BYTES, read one after the other."""
    part, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        part.append((row.item_id, row.text))
        size += len(row.text or "")
        if size >= PART_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def with_leaks(docs: DataFrame, benchmark: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The documents with `leaks`, the benchmark items (item_id, text) that `text` holds a passage of, in place of a column of this name.

    Null counts as an empty text, which holds none; without items, no text does.  A query holds one part of the items:
    if there are more, what has been found so far is stored before the next part is handed out.
    """

    def finder(index: BenchmarkIndex) -> Column:
        @F.arrow_udf(LEAKS)
        def find(texts: pa.Array) -> pa.Array:
            return pa.array([index.leaks(t) for t in texts_as_str(texts)], ARROW_LEAKS)

        return find(F.col("text"))

    found = docs.withColumn("leaks", F.array().cast(LEAKS))
    for number, part in enumerate(item_parts(benchmark)):
        so_far = checkpointed(found) if number else found
        found = so_far.withColumn("leaks", F.concat("leaks", finder(BenchmarkIndex(part, least))))
    return found


def leaked_passages(spark: SparkSession, tables: str) -> DataFrame:
    """One row for each document and each benchmark item that it holds a passage of."""
    found = with_leaks(documents(spark, tables), read_table(spark, tables, "benchmark"))
    # An outer explode, since Spark would search every text once more to find those that a plain one needs.
    return found.select("doc_id", F.explode_outer("leaks").alias("leak")).filter("leak IS NOT NULL").select("doc_id", "leak.*")
