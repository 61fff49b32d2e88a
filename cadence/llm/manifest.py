"""A Merkle manifest of a dataset: one root hash for all rows, and for each row a short proof that it belongs to it.

Rows are leaves, ordered by id within their source.  `FAN` neighbours at a time are hashed together until one hash
is left for the source, and then the sources' hashes likewise, until one is left for the dataset.

No rows are sorted for this.  The ids of each source form a bitmap, of which only the 64-bit words with an id in them
are stored, with a directory of how many ids lie before each word; a row's place is its rank in that bitmap.  Places
then key the nodes into short arrays, each of which is hashed over several levels at once.  No array, and no run of
the directory, is longer than a constant, however large a source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadence.session import checkpointed

FAN = 3
"""Neighbours that are hashed together."""

LEVELS_AT_ONCE = 4
WIDTH = FAN**LEVELS_AT_ONCE
"""Nodes in one array, and the levels that it is hashed over."""

PROOF = "array<struct<before:string,after:string>>"


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_hash(*columns: Column) -> Column:
    """Hash of a row's values, each written as its length in bytes, a colon and the value; a null as a dash."""

    def written(value: Column) -> Column:
        return F.coalesce(F.concat(F.octet_length(value.cast("string")).cast("string"), F.lit(":"), value.cast("string")), F.lit("-"))

    return sha256(F.concat(*map(written, columns)))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to: the manifest's own if the row is what it was."""
    return F.aggregate(proof, leaf, lambda node, level: sha256(F.concat(level.before, node, level.after)))


def proof_hash(proof: Column) -> Column:
    """One hash for all hashes of a proof, from the leaf's level up."""
    return sha256(F.array_join(F.transform(proof, lambda level: F.concat(level.before, level.after)), ""))


def count_before(group: list[str], order: str) -> Column:
    """The sum of n over the group's earlier rows."""
    earlier = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("n").over(earlier), F.lit(0))


def id_bitmaps(ids: DataFrame) -> DataFrame:
    """The bitmap of each tree's ids (tree, id): (tree, word, bits, before, total) for every 64-bit word that isn't zero.

    `before` counts the ids in earlier words, `total` those in the tree.  Counts are added up in three steps, over
    spans of 2^16 and 2^40 ids, so no more than 2^24 of them are ever numbered in a row.
    """
    bit = F.expr("shiftleft(1L, cast(id & 63 AS int))")
    words = ids.filter("id IS NOT NULL").groupBy("tree", F.shiftright("id", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    words = checkpointed(words.select("*", F.shiftright("word", 10).alias("span"), F.bit_count("bits").cast("long").alias("n")))
    spans = words.groupBy("tree", "span").agg(F.sum("n").alias("n")).withColumn("region", F.shiftright("span", 24))
    regions = spans.groupBy("tree", "region").agg(F.sum("n").alias("n"))
    regions = regions.select("tree", "region", count_before(["tree"], "region").alias("first"), F.sum("n").over(Window.partitionBy("tree")).alias("total"))
    spans = spans.select("tree", "span", "region", count_before(["tree", "region"], "span").alias("within")).join(regions, ["tree", "region"])
    words = words.select("tree", "span", "word", "bits", count_before(["tree", "span"], "word").alias("before"))
    return words.join(spans, ["tree", "span"]).select("tree", "word", "bits", (F.col("before") + F.col("within") + F.col("first")).alias("before"), "total")


def with_places(rows: DataFrame) -> DataFrame:
    """Rows (tree, id, ...) with the `place` of their id in the tree, from 0, and its number of `levels`; null without an id."""
    lower = F.expr("bit_count(bits & ~shiftleft(-1L, cast(id & 63 AS int)))")
    powers = F.array(*(F.lit(FAN**i) for i in range(40)))
    found = rows.withColumn("word", F.shiftright("id", 6)).join(id_bitmaps(rows), ["tree", "word"], "left")
    levels = F.size(F.filter(powers, lambda p: p < F.col("total")))
    return found.withColumns({"place": F.col("before") + lower, "levels": levels}).drop("word", "bits", "before", "total")


def numbered(trees: DataFrame) -> DataFrame:
    """Distinct trees with their `place` in ascending order, from 0.  The order comes from ranges, not from one task."""
    ordered = checkpointed(trees.select("tree", "node").orderBy("tree")).withColumn("row", F.monotonically_increasing_id())
    ordered = ordered.select("tree", "node", F.shiftright("row", 33).alias("part"), F.col("row").bitwiseAND((1 << 33) - 1).alias("within"))
    parts = ordered.groupBy("part").agg(F.count("*").alias("n")).select("part", F.sum("n").over(Window.orderBy("part")).alias("to"), "n")
    return ordered.join(parts, "part").select("tree", "node", (F.col("within") + F.col("to") - F.col("n")).alias("place"))


def hashed_levels(nodes: Column, levels: Column) -> Column:
    """Arrays of the nodes and of the levels above them, as many as are asked for."""

    def above(known: Column, _: Column) -> Column:
        below = F.element_at(known, -1)
        runs = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / FAN).cast("int"))
        return F.concat(known, F.array(F.transform(runs, lambda i: sha256(F.array_join(F.slice(below, FAN * i + 1, FAN), "")))))

    return F.aggregate(F.slice(F.array(*map(F.lit, range(LEVELS_AT_ONCE))), F.lit(1), levels), F.array(nodes), above)


def proof_within(hashes: Column, slot: Column) -> Column:
    """The neighbours of a slot's node, level by level, in the arrays that hashed_levels() gives."""
    powers = F.array(*(F.lit(FAN**i) for i in range(LEVELS_AT_ONCE)))

    def neighbours(level: Column, i: Column) -> Column:
        at = F.floor(slot / F.get(powers, i)).cast("int")
        place = at % FAN
        joined = lambda start, n: F.array_join(F.slice(level, start, n), "")
        return F.struct(joined(at - place + 1, place).alias("before"), joined(at + 2, FAN - 1 - place).alias("after"))

    return F.transform(F.slice(hashes, F.lit(1), F.size(hashes) - 1), neighbours)


def hash_up(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Hash the nodes (tree, place, node, levels) up to one for each tree: the arrays on the way, and (tree, node).

    Of several nodes in one place, the smallest counts.
    """
    most = nodes.agg(F.max("levels")).first()[0] or 0
    nodes = nodes.groupBy("tree", "place").agg(F.min("node").alias("node"), F.max("levels").alias("levels"))
    steps = []
    for done in range(0, max(most, 1), LEVELS_AT_ONCE):
        slots = F.sort_array(F.collect_list(F.struct("place", "node")))["node"]
        arrays = nodes.groupBy("tree", F.floor(F.col("place") / WIDTH).alias("array")).agg(slots.alias("nodes"), F.max("levels").alias("levels"))
        now = F.greatest(F.lit(0), F.least(F.lit(LEVELS_AT_ONCE), F.col("levels") - done))
        steps.append(checkpointed(arrays.select("tree", "array", "levels", hashed_levels(F.col("nodes"), now).alias("hashes"))))
        nodes = steps[-1].select("tree", F.col("array").alias("place"), "levels", F.element_at(F.element_at("hashes", -1), 1).alias("node"))
    return steps, nodes.select("tree", "node")


def hand_down(steps: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """The lowest arrays (tree, array, hashes) with the proof of each one's top and the other columns of `proofs` (tree, proof, ...)."""
    above = proofs.withColumn("array", F.lit(0).cast("long"))
    for step in reversed(steps[1:]):
        arrays = step.drop("levels").join(above, ["tree", "array"])
        each = arrays.select("*", F.posexplode(F.element_at("hashes", 1)).alias("slot", "node"))
        proof = F.concat(proof_within(F.col("hashes"), F.col("slot")), F.col("proof"))
        above = each.withColumns({"proof": proof, "array": F.col("array") * WIDTH + F.col("slot")}).drop("hashes", "slot", "node")
    return steps[0].drop("levels").join(above, ["tree", "array"])


def manifest(rows: DataFrame, source: str = "source", row_id: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """The rows with `subroot`, `root` and `proof`, in place of columns of these names.

    `leaf` names a column with each row's hash, such as row_hash() makes.  Null is a source like any other and comes
    first.  An id has one place in its source: where different rows share it, the one with the smallest hash is in the
    manifest, and the others' proofs lead elsewhere.  Rows without an id have no place: they get nulls.
    """
    rows = rows.drop("subroot", "root", "proof")
    # An equals sign before each name leaves the empty text, which comes first, to the source without one.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    placed = checkpointed(with_places(rows.select(tree.alias("tree"), F.col(row_id).cast("long").alias("id"), F.struct("*").alias("row"))))
    steps, subroots = hash_up(placed.filter("place IS NOT NULL").select("tree", "place", F.col("row")[leaf].alias("node"), "levels"))

    places = checkpointed(numbered(subroots))
    of_all = F.size(F.filter(F.array(*(F.lit(FAN**i) for i in range(40))), lambda p: p < F.lit(places.count())))
    top_steps, root = hash_up(places.select(F.lit("").alias("tree"), "place", "node", of_all.alias("levels")))
    tops = hand_down(top_steps, root.select("tree", F.col("node").alias("root"), F.array().cast(PROOF).alias("proof"))).drop("tree")
    slot = (F.col("place") % WIDTH).cast("int")
    known = places.withColumn("array", F.floor(F.col("place") / WIDTH)).join(tops, "array")
    known = known.select("tree", F.col("node").alias("subroot"), "root", F.concat(proof_within(F.col("hashes"), slot), F.col("proof")).alias("proof"))

    arrays = hand_down(steps, known)
    found = placed.withColumn("array", F.floor(F.col("place") / WIDTH)).join(arrays, ["tree", "array"], "left")
    return found.select("row.*", "subroot", "root", F.concat(proof_within(F.col("hashes"), slot), F.col("proof")).alias("proof"))
