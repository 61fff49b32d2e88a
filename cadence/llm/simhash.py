"""Near-duplicate documents by SimHash, compared in bit slices.

A fingerprint is the majority vote of the hashes of a text's word shingles.  Two of them that differ in at most
`radius` bits agree in at least one of radius + 1 bands, so only fingerprints with a common band are compared.
The comparison stores a group's fingerprints as 64 bit planes, one machine word for 64 of them.  Bitwise counters
add up 64 distances at a time, and words in which all distances exceed the radius are given up.

Equal fingerprints are compared once.  Groups beyond `BLOCK` fingerprints are cut into blocks, and each pair of
blocks is compared on its own, so no task holds more than two blocks and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cadence.llm.columns import documents, texts_as_bytes
from cadence.llm.components import connected_components
from cadence.session import checkpointed

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42

BLOCK = 8_192
"""Fingerprints of a band that are held as one block."""

WORDS_AT_ONCE = 1 << 16
"""Machine words of distances that are counted together."""

ALL = np.uint64(2**64 - 1)


def shingle_hashes(text: bytes, n: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the runs of n words, in lower case; a shorter text is one run, an empty one has none."""
    words = text.lower().split()
    if len(words) > n:
        joined = map(b" ".join, zip(*(words[i:] for i in range(n))))
        return np.fromiter((xxh64_intdigest(s, SEED) for s in joined), np.uint64, len(words) - n + 1)
    return np.array([xxh64_intdigest(b" ".join(words), SEED)] if words else [], np.uint64)


def bits_of(values: np.ndarray) -> np.ndarray:
    """The 64 bits of each value, lowest first, along a new last axis."""
    return np.unpackbits(np.ascontiguousarray(values, "<u8")[..., None].view(np.uint8), axis=-1, bitorder="little")


def values_of(bits: np.ndarray) -> np.ndarray:
    """The reverse of bits_of()."""
    return np.packbits(bits, axis=-1, bitorder="little").view("<u8")[..., 0]


def majority(hashes: np.ndarray) -> int:
    """Has each bit that is set in more than half of the hashes; 0 without hashes."""
    ones = sum((bits_of(part).sum(axis=0, dtype=np.int64) for part in np.split(hashes, range(65_536, len(hashes), 65_536))), np.zeros(64, np.int64))
    return int(values_of((2 * ones > len(hashes))[None])[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text as a 64-bit number.  Texts without words, null among them, have 0."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        found = np.array([majority(shingle_hashes(t, shingle_words)) for t in texts_as_bytes(texts)], np.uint64)
        return pa.array(found.view(np.int64))

    return compute(text)


class BitPlanes:
    """Fingerprints of several blocks, each padded to whole words of 64."""

    def __init__(self, blocks: list[np.ndarray]):
        self.words = np.array([-(-len(b) // 64) for b in blocks], np.int64)
        self.first = np.concatenate([[0], np.cumsum(self.words)[:-1]]).astype(np.int64)
        lanes = np.zeros(self.words.sum() * 64, np.uint64)
        used = np.zeros(len(lanes), np.uint8)
        for start, block in zip(self.first * 64, blocks):
            lanes[start : start + len(block)] = block
            used[start : start + len(block)] = 1
        self.planes = values_of(np.ascontiguousarray(bits_of(lanes.reshape(-1, 64)).transpose(2, 0, 1)))
        self.unused = ~values_of(used.reshape(-1, 64))

    def within(self, radius: int, values: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each value is compared with a word of 64: the pairs (place in `values`, lane) within the radius."""
        places = np.arange(len(values))
        counters = [np.zeros(len(values), np.uint64) for _ in range(radius.bit_length())]
        beyond = self.unused[words]
        over = [k for k in range(radius.bit_length()) if (radius + 1) >> k & 1]
        for bit, plane in enumerate(self.planes):
            carry = plane[words] ^ (np.uint64(0) - (values >> np.uint64(bit) & np.uint64(1)))
            for k, counter in enumerate(counters):
                counters[k], carry = counter ^ carry, counter & carry
            beyond |= carry  # the counters overflowed
            if over:  # or reached radius + 1
                beyond |= np.bitwise_and.reduce([counters[k] for k in over])
            if bit % 8 == 7 and (given_up := beyond == ALL).any():
                rest = ~given_up
                places, values, words, beyond = places[rest], values[rest], words[rest], beyond[rest]
                counters = [c[rest] for c in counters]
        row, lane = np.nonzero(bits_of(~beyond))
        return places[row], words[row] * 64 + lane


def join_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of all pairs in place; each member's root is the smallest of its group."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (above := root[root]).tobytes() != root.tobytes():
            root[:] = above


def near_links(blocks: list[tuple[np.ndarray, np.ndarray]], against: list[int], radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within the radius, for blocks of (fingerprints, their ids).

    Block i is compared with block against[i].  A group of n members gets n - 1 links per comparison, however
    many of its pairs are close.
    """
    planes = BitPlanes([f for f, _ in blocks])
    sizes = np.array([len(f) for f, _ in blocks])
    values = np.concatenate([f for f, _ in blocks])
    lane_of = np.concatenate([start * 64 + np.arange(n) for start, n in zip(planes.first, sizes)])
    root = np.arange(len(planes.unused) * 64)
    wide = np.repeat(planes.words[against], sizes)  # words that each value is compared with
    first = np.repeat(planes.first[against], sizes)
    ends = np.cumsum(wide)
    at = 0
    while at < len(values):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] - wide[at] + WORDS_AT_ONCE, "right")))
        value = np.repeat(np.arange(at, to), wide[at:to])
        word = first[value] + np.arange(len(value)) - np.repeat(ends[at:to] - wide[at:to] - (ends[at] - wide[at]), wide[at:to])
        place, lane = planes.within(radius, values[value], word)
        join_groups(root, lane_of[value[place]], lane)
        at = to
    ids = np.zeros(len(root), np.int64)
    ids[lane_of] = np.concatenate([i for _, i in blocks])
    linked = np.flatnonzero(root != np.arange(len(root)))
    return ids[linked], ids[root[linked]]


def close_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints (fingerprint, id) that connect all within the radius."""
    width = -(-64 // (radius + 1))
    bands = F.array(*(F.shiftrightunsigned("fingerprint", i * width).bitwiseAND((1 << width) - 1) for i in range(radius + 1)))
    keyed = prints.select("fingerprint", "id", F.posexplode(bands).alias("band", "value"))
    large = keyed.groupBy("band", "value").count().filter(F.col("count") > BLOCK)
    large = large.select("band", "value", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    slot = F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1)))
    blocks = (
        keyed.join(large, ["band", "value"], "left")
        .groupBy("band", "value", slot.alias("slot"))
        .agg(F.collect_list(F.struct("fingerprint", "id")).alias("members"), F.max("blocks").alias("blocks"))
    )
    alone = blocks.filter(F.size("members") > 1).select("members", F.lit(None).cast(blocks.schema["members"].dataType).alias("others"))
    one = blocks.filter("blocks > 1").select("band", "value", "slot", "members")
    other = one.select("band", "value", F.col("slot").alias("other_slot"), F.col("members").alias("others"))
    # The pairs of blocks are laid out first, so that joining their members spreads one value's pairs over many tasks.
    pairs = large.select("band", "value", "blocks", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 2)).alias("slot"))
    pairs = pairs.select("band", "value", "slot", F.explode(F.sequence(F.col("slot") + 1, F.col("blocks") - 1)).alias("other_slot"))
    across = pairs.join(one, ["band", "value", "slot"]).join(other, ["band", "value", "other_slot"]).select("members", "others")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, against = [], []
            for members, others in zip(batch.column("members"), batch.column("others")):
                for x in (members, others):
                    if x.is_valid:
                        blocks.append((x.values.field("fingerprint").to_numpy().view(np.uint64), x.values.field("id").to_numpy()))
                against += [len(blocks) - 1] if not others.is_valid else [len(blocks) - 1, len(blocks) - 2]
            if blocks:
                a, b = near_links(blocks, against, radius)
                yield pa.record_batch({"a": pa.array(a), "b": pa.array(b)})

    return alone.unionByName(across).mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents linked by near fingerprints share the smallest doc_id reachable.

    Texts without words are all alike.  Rows that repeat a doc_id are one document's; a null id belongs to a group
    but names none.
    """
    prints = checkpointed(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    groups = connected_components(close_fingerprints(distinct.filter("id IS NOT NULL"), radius))
    named = distinct.join(groups, distinct.id == groups.node, "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal and its group of near duplicates."""
    groups = near_duplicates(documents(spark, tables))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
