import random
from hashlib import sha256

from pyspark.sql import functions as F

from cadence.llm.manifest import folded, manifest, row_hash
from tests.llm.odd import no_documents, odd_documents


def digest(text):
    return sha256(text.encode()).hexdigest()


def levels_above(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def neighbours(levels, i):
    found = []
    for level in levels[:-1]:
        run = i - i % 3
        found.append(("".join(level[run:i]), "".join(level[i + 1 : run + 3])))
        i //= 3
    return found


def plainly(leaves):
    """{(source, id): (subroot, root, proof)} of leaves {(source, id): hash}, by sorting them all."""
    sources = sorted({s for s, _ in leaves}, key=lambda s: (s is not None, (s or "").encode()))
    ids = {s: sorted(i for t, i in leaves if t == s) for s in sources}
    trees = {s: levels_above([leaves[s, i] for i in ids[s]]) for s in sources}
    top = levels_above([trees[s][-1][0] for s in sources])
    return {
        (s, i): (trees[s][-1][0], top[-1][0], neighbours(trees[s], ids[s].index(i)) + neighbours(top, sources.index(s)))
        for s, i in leaves
    }


def found_in(rows):
    return {(r.source, r.doc_id): (r.subroot, r.root, [tuple(p) for p in r.proof]) for r in rows}


def test_manifest_equals_sorting_all_leaves(spark):
    rng = random.Random(3)
    ids = {
        "one": [7],
        None: range(-5, 5),
        "": [0, 63, 64, 127, 128],
        "large": range(1_000, 1_900),
        "Élan": [rng.getrandbits(63) * rng.choice((-1, 1)) for _ in range(200)],
        "zebra": [-(2**63), 2**63 - 1],
        **{f"s{i}": [i, i + 70_000, i << 41] for i in range(1, 90)},
    }
    leaves = {(s, i): digest(f"{s} {i}") for s, of_source in ids.items() for i in of_source}
    rows = [(s, i, h) for (s, i), h in leaves.items()]
    rng.shuffle(rows)
    found = manifest(spark.createDataFrame(rows, "source string, doc_id long, leaf string").repartition(7))
    assert found_in(found.collect()) == plainly(leaves)
    assert found.filter(folded(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    changed = found.filter(folded(F.sha2(F.lit(b"another row"), 256), F.col("proof")) == F.col("root"))
    assert changed.count() == 0


def test_rows_that_share_an_id_and_rows_without_one(spark):
    rows = [("a", 1, "b"), ("a", 1, "c"), ("a", 1, "b"), ("a", 2, "d"), ("a", None, "e"), (None, None, "f")]
    found = manifest(spark.createDataFrame(rows, "source string, doc_id long, leaf string"))
    expected = plainly({("a", 1): "b", ("a", 2): "d"})
    true = folded(F.col("leaf"), F.col("proof")) == F.col("root")
    got = sorted((r.leaf, r.root, r.true) for r in found.select("leaf", "root", true.alias("true")).collect())
    root = expected["a", 1][1]
    assert got == [("b", root, True), ("b", root, True), ("c", root, False), ("d", root, True), ("e", None, None), ("f", None, None)]


def test_row_hash_tells_values_apart(spark):
    rows = [(None, "b"), ("-", "b"), ("", "b"), ("é", None), ("1:é", None)]
    found = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(row_hash(F.col("a"), F.col("b"))).collect()]
    assert found == [digest(t) for t in ("-1:b", "1:-1:b", "0:1:b", "2:é-", "4:1:é-")]


def test_odd_and_missing_documents(spark):
    docs = odd_documents(spark).withColumns({"source": F.lit("s"), "proof": F.lit("clash"), "id": F.lit(1), "tree": F.lit("x"), "leaf": row_hash(F.col("text"))})
    found = manifest(docs)
    assert found.count() == docs.count() and set(found.columns) == {*docs.columns, "subroot", "root"}
    assert found.filter(folded(F.col("leaf"), F.col("proof")) == F.col("root")).count() == docs.count()
    assert manifest(no_documents(spark).withColumns({"source": F.lit("s"), "leaf": F.lit("h")})).count() == 0
