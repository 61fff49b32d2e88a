import random
import re

import numpy as np
import pytest
import xxhash

from cadence.llm import simhash
from cadence.llm.components import connected_components
from tests.llm.odd import no_documents, odd_documents


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    """The smallest place reachable from each, by comparing all pairs."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= radius and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def scattered(rng, n, centres, flips):
    """Fingerprints around a few centres."""
    centres = [rng.getrandbits(64) for _ in range(centres)]
    return sorted({rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, flips))) for _ in range(n)})


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_block_comparison_equals_all_pairs(radius):
    prints = scattered(random.Random(radius), 250, 9, 8)
    ids = np.arange(len(prints))
    a, b = simhash.near_links([(np.array(prints, np.uint64), ids)], [0], radius)
    root = ids.copy()
    simhash.join_groups(root, a, b)
    assert root.tolist() == plain_groups(prints, radius)


def test_large_groups_are_cut_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    prints = scattered(random.Random(1), 300, 3, 5)
    table = spark.createDataFrame([(p - (p >> 63 << 64), i) for i, p in enumerate(prints)], "fingerprint long, id long")
    links = simhash.close_fingerprints(table)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == plain_groups(prints, 3)


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    rows = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert dict(map(tuple, rows)) == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_documents(spark):
    docs = odd_documents(spark)
    texts = [r.text for r in docs.collect()]
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [rows[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    assert [rows[i].component_id for i in range(len(texts))] == plain_groups(prints, 3)
    assert simhash.near_duplicates(no_documents(spark)).count() == 0
