import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from cadence.llm.prefix_trie import gather_turns, prefix_trie

CONVERSATIONS = "conv_id long, turns array<struct<role:string,text:string>>"


def plainly(conversations):
    """The trie's rows, from a dictionary of all beginnings of (conv_id, turns)."""
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv_id, len(turns)))
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, having in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(having) - 1) * words
    return sorted(
        (min(having)[0], len(node), min(members[node[:-1]])[0] if node else -1, len(having), children[node], leaves[node], saved[node],
         sha256(",".join(str(i) for i, n in sorted(having) if n == len(node)).encode()).hexdigest())
        for node, having in members.items()
    )


def rows_of(trie):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in trie.collect())


@pytest.mark.parametrize("shard", [1, 7, 4_096])
def test_trie_equals_all_beginnings(spark, shard):
    rng = random.Random(shard)
    # Made-up turns, few enough that many conversations begin alike.
    said = [("user", "go on"), ("user", "go  on"), ("assistant", "go on"), ("", "one two three"), ("user", ""), ("us", "ergo on")]
    rows = [(rng.getrandbits(40) - 2**39, [said[min(rng.getrandbits(3), 5)] for _ in range(rng.choice((0, 1, 2, 3, 3, 4, 9)))]) for _ in range(400)]
    rows += [(i, [said[0], said[3]]) for i in range(300)] + [(1_000, [said[2]] * 500)]
    convs = spark.createDataFrame(rows, CONVERSATIONS).repartition(6)
    assert rows_of(prefix_trie(convs, shard)) == plainly(rows)


def test_repeated_nameless_and_empty_conversations(spark):
    rows = [(1, [("a", "b c")]), (1, [("a", "b c")]), (1, None), (2, [(None, None)]), (3, [("", "")]), (None, [("x", "y")])]
    expected = plainly([(1, [("a", "b c")]), (1, [("a", "b c")]), (1, []), (2, [("", "")]), (3, [("", "")])])
    assert rows_of(prefix_trie(spark.createDataFrame(rows, CONVERSATIONS), 2)) == expected
    assert prefix_trie(spark.createDataFrame([], CONVERSATIONS)).count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "late"), (1, None, "x", None), (1, 1, "b", "tie"), (1, 1, "a", "tie"), (2, 0, None, "x" * 50_000)]
    found = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found.collect()} == {
        1: [("x", ""), ("a", "tie"), ("b", "tie"), ("b", "late")],
        2: [("", "x" * 50_000)],
    }
