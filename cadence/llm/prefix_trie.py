"""The trie of conversations that begin alike: which turns they share, and what storing those once would save.

Conversations are dealt by id into shards of bounded size.  A shard indexes (position, turn) by a bitmap of the
conversations that have this turn there.  From the root down, a node's bitmap is intersected with those of the turns
that come next, which gives its children, their sizes and the conversations that end there.

Shards then agree on their common nodes, which carry the same hash of all turns up to them.  The smallest
conversation of a node owns it, and the owner's shard counts it, so that what the shards add up counts every node
once.  A beginning that many conversations share reaches the later steps once for each shard, not once for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh3_128_digest

SHARD = 4_096
"""Conversations in one index."""

WORD = r"[^\x20\x09-\x0D]+"

LOCAL = "shard long, place int, parent int, nodes int, depth long, node binary, conv_id long, n long, words long, ends array<long>"
SUMMED = "shard long, depth long, node binary, conv_id long, parent_conv_id long, n long, children long, leaves long, saved long, ends array<long>"
TRIE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def arrow_schema(ddl: str) -> pa.Schema:
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, types[kind]) for name, kind in (field.split(" ") for field in ddl.split(", "))])


def gather_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) from one row per turn (conv_id, turn, role, text).

    Turns are ordered by their number, null first, and equal ones by role and text; null role or text becomes empty.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return gathered.select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def shard_trie(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> dict[str, list]:
    """The nodes of one shard's trie, each before those below it; ids ascend, a turn is its hash and number of words.

    `nodes` counts those of a node's subtree, itself included.
    """
    having: dict[tuple[int, bytes], int] = {}
    ending: dict[int, int] = {}
    for i, own in enumerate(turns):
        bit = 1 << i
        ending[len(own)] = ending.get(len(own), 0) | bit
        for at, (turn, _) in enumerate(own):
            having[at, turn] = having.get((at, turn), 0) | bit
    out: dict[str, list] = {k: [] for k in ("place", "parent", "nodes", "depth", "node", "conv_id", "n", "words", "ends")}
    todo = [((1 << len(ids)) - 1, 0, b"", -1, 0)]
    while todo:
        members, depth, node, parent, words = todo.pop()
        place, first = len(out["place"]), (members & -members).bit_length() - 1
        ends, listed = members & ending.get(depth, 0), []
        rest = members ^ ends
        while ends:
            listed.append(ids[(ends & -ends).bit_length() - 1])
            ends &= ends - 1
        for column, value in zip(out.values(), (place, parent, 1, depth, node, ids[first], members.bit_count(), words, listed)):
            column.append(value)
        while rest:
            turn, n_words = turns[(rest & -rest).bit_length() - 1][depth]
            child = rest & having[depth, turn]
            rest ^= child
            todo.append((child, depth + 1, xxh3_128_digest(node + turn), place, n_words))
    for place in range(len(out["place"]) - 1, 0, -1):
        out["nodes"][out["parent"][place]] += out["nodes"][place]
    return out


def local_tries(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tries of one partition's conversations (conv_id, turns), in shards of a size that are numbered in order of id."""
    number = TaskContext.get().partitionId() << 32
    ids, turns = [], []

    def finished() -> pa.RecordBatch:
        nodes = shard_trie(ids, turns)
        return pa.record_batch([pa.array(v, t) for v, t in zip(([number] * len(nodes["place"]), *nodes.values()), SCHEMA_LOCAL.types)], schema=SCHEMA_LOCAL)

    for batch in batches:
        for conv_id, own in zip(batch.column("conv_id").to_pylist(), batch.column("turns")):
            fields = own.values
            hashes = np.stack([fields.field(k).to_numpy(zero_copy_only=False) for k in ("low", "high")], axis=1).astype("<i8").tobytes()
            ids.append(conv_id)
            turns.append([(hashes[16 * i : 16 * i + 16], n) for i, n in enumerate(fields.field("words").to_pylist())])
            if len(ids) == size:
                yield finished()
                number, ids, turns = number + 1, [], []
    if ids:
        yield finished()


def summed_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each shard adds to the sums of its nodes' subtrees; the rows of a shard follow each other, in order of place."""

    def summed(shard: pa.Table) -> pa.RecordBatch:
        of = {k: shard[k].to_numpy() for k in ("parent", "nodes", "n", "words", "owner", "owned", "childless")}
        owned, at = of["owned"].astype(np.int64), np.arange(len(shard))

        def below(values: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(values)])
            return sums[at + of["nodes"]] - sums[at]

        children = np.zeros(len(shard), np.int64)
        np.add.at(children, of["parent"][1:], owned[1:])
        parents = pa.array(of["owner"][of["parent"]], mask=of["parent"] < 0)
        sums = children, below(owned * of["childless"]), below((of["n"] - owned) * of["words"])
        columns = [shard["shard"], shard["depth"], shard["node"], shard["owner"], parents, shard["n"], *map(pa.array, sums), shard["ends"]]
        return pa.Table.from_arrays(columns, schema=SCHEMA_SUMMED).combine_chunks().to_batches()[0]

    held: list[pa.RecordBatch] = []
    for batch in batches:
        starts = [i for i, place in enumerate(batch.column("place").to_pylist()) if place == 0]
        for start, end in zip([0, *starts], [*starts, len(batch)]):
            if start in starts and held:
                yield summed(pa.Table.from_batches(held))
                held = []
            if end > start:
                held.append(batch.slice(start, end - start))
    if held:
        yield summed(pa.Table.from_batches(held))


def whole_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up what the shards know of each node; its rows follow each other, in order of shard and so of ids."""
    node, row, ends, some, out = None, [], sha256(), False, []

    def finished() -> pa.RecordBatch:
        return pa.record_batch([pa.array(v, t) for v, t in zip(zip(*out), SCHEMA_TRIE.types)], schema=SCHEMA_TRIE)

    for batch in batches:
        for _, depth, key, conv_id, parent, *sums, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if key != node:
                if row:
                    out.append((*row, ends.hexdigest()))
                node, row, ends, some = key, [conv_id, depth, parent, 0, 0, 0, 0], sha256(), False
            row[3:] = map(int.__add__, row[3:], sums)
            if ids:
                ends.update(("," * some + ",".join(map(str, ids))).encode())
                some = True
        if out:
            yield finished()
            out = []
    if row:
        out.append((*row, ends.hexdigest()))
        yield finished()


SCHEMA_LOCAL, SCHEMA_SUMMED, SCHEMA_TRIE = map(arrow_schema, (LOCAL, SUMMED, TRIE))


def prefix_trie(conversations: DataFrame, shard: int = SHARD) -> DataFrame:
    """One row for each node: a distinct beginning of the conversations (conv_id, turns), from the empty one on.

    `turns` is an array of (role, text), as gather_turns() makes; null counts as empty.  Rows without a conv_id are no
    conversations; rows that repeat one count as often as they occur.  A node is named by its depth and its smallest
    conversation:

    - n_convs, n_children: conversations that begin so, and different turns that follow
    - n_leaves: ways on to an end from which no conversation goes on
    - saved_tokens: words that needn't be stored again if the node and all below it were stored once
    - ends_sha256: hash of the ids of conversations that end here, ascending and joined by commas
    """
    key = lambda t: (F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit("")))
    hashed = F.transform(
        F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>")),
        lambda t: F.struct(
            F.xxhash64(*key(t)).alias("low"), F.xxhash64(F.lit(1), *key(t)).alias("high"), F.regexp_count(key(t)[1], F.lit(WORD)).cast("long").alias("words")
        ),
    )
    convs = conversations.filter("conv_id IS NOT NULL").select("conv_id", hashed.alias("turns"))
    local = convs.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turns").mapInArrow(partial(local_tries, shard), LOCAL)

    same = Window.partitionBy("node")
    owner = F.min(F.struct("conv_id", "shard")).over(same)
    known = local.select("*", owner.alias("first"), F.max(F.col("nodes") > 1).over(same).alias("inner"))
    known = known.select(
        *local.columns, F.col("first.conv_id").alias("owner"), (F.col("first.shard") == F.col("shard")).alias("owned"), (~F.col("inner")).alias("childless")
    )
    summed = known.repartition("shard").sortWithinPartitions("shard", "place").mapInArrow(summed_tries, SUMMED)
    return summed.repartition("node").sortWithinPartitions("node", "shard").mapInArrow(whole_nodes, TRIE)
