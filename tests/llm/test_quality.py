import numpy as np
import pytest
from pyspark.sql import functions as F

from tributary.llm import quality

SCHEMA = "doc_id long, text string, label int, score string"


@pytest.fixture(scope="module")
def model(spark):
    good = "The quick brown fox jumps over a lazy dog, and then it sleeps."
    rows = [(i, good[i % 20:] if i % 2 else "BUY!! " * (i % 7 + 2), i % 2, "x") for i in range(400)]
    return quality.fit(spark.createDataFrame(rows, SCHEMA))


def test_scores_separate_and_odd_texts_get_one(spark, model, documents, odd_texts):
    rows = [(1, "The lazy dog sleeps over a brown fox."), (2, "BUY!! BUY!! NOW!! BUY!!")]
    found = dict(quality.score(spark.createDataFrame(rows, "doc_id long, text string"), model).collect())
    assert found[1] > 0.7 > 0.2 > found[2]
    scores = dict(quality.score(documents, model).collect())
    assert scores.keys() == {i for i, _ in odd_texts} and all(0 <= s <= 1 for s in scores.values())
    assert scores[1] == scores[2] == scores[3]


def test_without_labels_or_rows(spark):
    model = quality.fit(spark.createDataFrame([(1, "a", None, "x")], SCHEMA))
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert quality.score(docs, model).first().score == 0.5
    assert quality.score(docs.limit(0), model).count() == 0


def test_held_out_accuracy(spark, folder):
    folder = folder.replace("sf0.001", "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = quality.document_quality(spark, folder).join(labels, "doc_id").where("held_out")
    rows = found.select("score", "predicted", F.col("quality").alias("label")).collect()
    score, label = np.array([r.score for r in rows]), np.array([r.label for r in rows])
    good, bad = score[label == 1], score[label == 0]
    auc = (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2
    assert auc > 0.97
    assert np.mean([r.predicted == r.label for r in rows]) > 0.95
