import random

import pytest

import corpus_pipeline
from tests.llm.odd import ODD_TEXTS

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with a few documents, their labels and one benchmark item.  The texts are made up."""
    folder = tmp_path_factory.mktemp("corpus")
    passage = "which of these planets has the longest day and the shortest year of them all"
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("aeioulnrst", k=rng.randint(2, 8)))
    prose = [f"Chapter {i}. " + " ".join(word() for _ in range(90)) + "." for i in range(40)]
    shouting = [("BUY!! NOW!! " * (20 + i)).strip() for i in range(20)]
    special = [prose[0], f"{prose[1]} {passage} {prose[2]}", " ".join(reversed(prose[3].split())) + " Write to jo@mail.example now."]
    texts = [*prose, *shouting, *special]
    rows = [(i, t, "en", "made", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(folder / "documents.parquet"))
    labels = [(i, int(i < 40), 0) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_each_decision_takes_effect(spark, tables):
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, tables).collect()}
    assert not rows.keys() & set(range(40, 60)), "shouted advertising is rejected"
    assert 60 not in rows and 0 in rows, "of two equal documents the first stays"
    assert 61 not in rows, "a document with a benchmark passage goes"
    assert "[email]" in rows[62].text and rows[62].n_chars == len(rows[62].text)
    assert rows.keys() >= set(range(1, 40)), "clean documents stay"
    assert all(r.n_tokens == len(r.ids) > 0 for r in rows.values())


@pytest.mark.parametrize("texts", [ODD_TEXTS, []])
def test_every_stage_takes_odd_and_no_documents(spark, tables, texts):
    rows = [(i, t, None, None, None, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, COLUMNS + ", component_id string")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, tables)
        extra = ["ids", "n_tokens"] if name == "tokens" else []
        assert out.columns == docs.columns + extra
        assert out.count() <= len(texts)
