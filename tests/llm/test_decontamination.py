import random

from pyspark.sql import functions as F

from cadence.llm import decontamination as dc
from tests.llm.odd import ODD_TEXTS, no_documents, odd_documents


def test_every_window_that_is_similar_enough_is_found():
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(400)}"
    items = [(i, " ".join(word() for _ in range(rng.randint(3, 40)))) for i in range(30)] + [(90, None), (91, "")]
    index = dc.BenchmarkIndex(items)
    for _ in range(150):
        words = [word() for _ in range(rng.randint(0, 120))]
        for _, text in rng.sample(items[:30], 2):
            passage = text.upper().split()
            for k in range(rng.randint(0, 3)):
                passage[rng.choice([k, -1 - k]) % len(passage)] = word()
            at = rng.randint(0, len(words))
            words[at:at] = passage
        text = " ".join(words)
        expected = set()
        lowered = text.lower().split()
        for item_id, item in items:
            own = (item or "").split()
            counts = dc.shingle_counts(own)
            windows = (dc.shingle_counts(lowered[i : i + len(own)]) for i in range(max(len(lowered) - len(own), 0) + 1))
            if len(own) >= 5 and any(dc.similarity(w, counts) >= 0.8 for w in windows):
                expected.add(item_id)
        assert {leak["item_id"] for leak in index.leaks(text)} == expected


def test_case_and_punctuation_make_no_difference():
    item = "«Où était l'élève» quand la Straße gelée brillait — près du vieux château, hier soir?"
    index = dc.BenchmarkIndex([(1, item), (2, "2 + 2 = 4")])
    for text in (item.upper(), f"Il écrit : “{item.strip('«?')}”...", item.replace("gelée", "(gelée),")):
        assert [(leak["item_id"], leak["similarity"]) for leak in index.leaks(text)] == [(1, 1.0)], text
    assert [leak["item_id"] for leak in index.leaks("so 2 + 2 = 4.")] == [2]


def test_text_that_is_a_trimmed_item():
    words = [f"w{i}" for i in range(40)]
    index = dc.BenchmarkIndex([(1, " ".join(words)), (2, " ".join(words[::-1]))])
    found = lambda part: [(leak["item_id"], leak["start"], leak["n_words"], leak["similarity"]) for leak in index.leaks(" ".join(part))]
    assert found(words[:38]) == [(1, 0, 38, 34 / 36)]
    assert found(words[7:]) == [(1, 0, 33, 29 / 36)]
    assert found(words[8:]) == []


def test_parts_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(dc, "PART_BYTES", 40)  # every item is a part of its own
    passage = "the quick brown fox jumps over the lazy dog"
    items = spark.createDataFrame([(1, passage), (2, "word " * 9), (3, None), (None, "a b")], "item_id long, text string")
    docs = odd_documents(spark).unionByName(odd_documents(spark).limit(1).withColumn("text", F.lit("So " + passage.title() + "!")).withColumn("doc_id", F.lit(50)))
    docs = docs.withColumn("leaks", F.lit("clash"))
    rows = dc.with_leaks(docs, items).select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.start").collect()
    assert sorted(map(tuple, rows)) == [(ODD_TEXTS.index("word " * 20_000), 2, 0), (50, 1, 1)]
    assert dc.with_leaks(no_documents(spark), items).count() == 0
    assert {len(r.leaks) for r in dc.with_leaks(docs, items.filter("false")).collect()} == {0}


def test_report_of_all_documents(spark, sf001):
    """Every item found is one that a text really holds, by the similarity of the window that is named."""
    texts = {r.doc_id: dc.words_of(r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    items = {r.item_id: dc.words_of(r.text) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()}
    found = {(r.doc_id, r.item_id): r for r in dc.leaked_passages(spark, sf001).collect()}
    for (doc_id, item_id), r in found.items():
        window = texts[doc_id][r.start : r.start + r.n_words]
        assert dc.similarity(dc.shingle_counts(window), dc.shingle_counts(items[item_id])) == r.similarity >= 0.8
    held = {(d, i) for i, item in items.items() for d, words in texts.items() if f" {' '.join(item)} " in f" {' '.join(words)} "}
    assert held and held <= found.keys()
