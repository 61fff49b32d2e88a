import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.llm import quality
from cadence.sources.tables import read_table
from tests.llm.odd import ODD_TEXTS, no_documents, odd_documents


def test_held_out_accuracy(spark, sf001):
    scored = quality.document_quality(spark, sf001)
    judged = scored.join(read_table(spark, sf001, "labels"), "doc_id").filter("held_out").toPandas()
    assert len(judged) > 50
    assert (judged["predicted"] == judged["quality"]).mean() > 0.95
    assert scored.count() == read_table(spark, sf001, "documents").count()


def test_score_is_the_ratio_of_two_gaussians():
    rng = np.random.default_rng(5)
    rows = np.concatenate([rng.normal(0, 1, (200, 3)), rng.normal(2, 3, (300, 3))])
    labels = np.repeat([0, 1], [200, 300])
    model = quality.QuadraticDiscriminant.fit(rows, labels, shrinkage=0.0)
    density = []
    for c in (0, 1):
        own = rows[labels == c]
        cov, away = np.cov(own.T), rows - own.mean(axis=0)
        distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(cov), away)
        density.append(len(own) / len(rows) * np.exp(-distance / 2) / np.sqrt(np.linalg.det(cov)))
    assert model.score(rows) == pytest.approx(density[1] / (density[0] + density[1]))


def test_odd_rows_get_scores(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(i, i % 2) for i in range(9)] + [(3, 0), (None, 1), (4, None), (77, 1), (5, 9)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    scores = [r[0] for r in docs.select(quality.quality_score(model, F.col("text"))).collect()]
    assert len(scores) == len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores)
    assert scores[0] == scores[1] and scores[3] == scores[4]


def test_without_labels_every_score_is_even(spark):
    model = quality.fit_quality(no_documents(spark), spark.createDataFrame([], "doc_id long, quality int"))
    assert {r[0] for r in odd_documents(spark).select(quality.quality_score(model, F.col("text"))).collect()} == {0.5}
