import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadence.llm import language_model as lm
from tests.llm.odd import no_documents, odd_documents


def tokens(text):
    return [*(text or "").encode().lower().split(), b" "]


@pytest.mark.parametrize("chunk_chars", [4_000, 1 << 24])
def test_scores_equal_plain_counts(spark, monkeypatch, chunk_chars):
    monkeypatch.setattr(lm, "CHUNK_CHARS", chunk_chars)
    more = [(100 + i, "to be or not to be that is the question " * (i % 4) + f"number {i}") for i in range(60)]
    docs = odd_documents(spark).select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    rows = {r.doc_id: r for r in lm.score_texts(docs, F.col("doc_id") % 5 == 0).collect()}
    texts = {r.doc_id: tokens(r.text) for r in docs.collect()}
    words, pairs = Counter(), Counter()
    for i, text in texts.items():
        if i % 5:
            words.update(text)
            pairs.update(zip([b" ", *text], text))
    n, once, twice = words.total(), *(sum(c == k for c in words.values()) for k in (1, 2))
    discount = (once + 1) / (once + 2 * twice + 2)
    single = lambda w: ((words[w] - discount) if words[w] else discount * len(words) + 1) / (n + 1)
    assert sum(map(single, words)) + single(None) == pytest.approx(1)
    for i, text in texts.items():
        base = sum(math.log10((words[w] + 0.1) / (n + 0.1 * (len(words) + 1))) for w in text)
        score = sum(math.log10((pairs[p, w] + lm.PRIOR * single(w)) / (words[p] + lm.PRIOR)) for p, w in zip([b" ", *text], text))
        assert tuple(rows[i])[:5] == (i, i % 5 == 0, len(text), sum(words[w] > 0 for w in text), n)
        assert tuple(rows[i])[5:] == pytest.approx((base, score))


def test_held_out_texts_are_likelier_than_by_single_words(spark, sf001):
    held_out = lm.document_scores(spark, sf001).filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held_out[0] > held_out[1]


def test_without_documents(spark):
    assert lm.score_texts(no_documents(spark).select("doc_id", "text"), F.lit(False)).count() == 0
