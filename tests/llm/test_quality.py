"""Quality scores against held-out labels. The small texts are made up for the tests."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareflow.llm import quality


@pytest.mark.parametrize("size, least", [("sf0.1", 0.97)])
def test_held_out_accuracy(spark, data_root, size, least):
    folder = os.path.join(data_root, size)
    scored = quality.quality_scores_job(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scored.join(labels, "doc_id").where("held_out").select("quality", "score", "predicted").collect()
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    ranked = (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2
    right = np.mean([r.quality == r.predicted for r in rows])
    always_good = len(good) / len(rows)
    assert ranked > least and right > (1 + always_good) / 2


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame(
        [(1, "one good line", "a"), (1, "one good line", "a"), (2, None, "b"), (3, "", "c"),
         (None, "x" * 100_000, None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1), (1, None), (2, 0), (9, 1)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        model = quality.fit_quality_model(docs, known)
        rows = quality.score_quality(docs, model).collect()
        assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
        assert len({r.score for r in rows if r.doc_id == 1}) == 1
        assert len({r.score for r in rows if not r.text}) == 1
    assert quality.score_quality(docs.limit(0), model).count() == 0
    kept = quality.keep_good(docs, labels.limit(0), 0.0)
    assert kept.columns == docs.columns
    assert sorted(str(r.score) for r in kept.collect()) == ["None", "a", "a", "b", "c"]


def test_pool_adjacent_is_non_decreasing_and_keeps_the_mean():
    random = np.random.default_rng(1)
    for _ in range(50):
        y, w = random.random(20), random.integers(1, 9, 20)
        fitted = np.array(quality.pool_adjacent(y, w))
        assert (np.diff(fitted) >= 0).all() and np.isclose((fitted * w).sum(), (y * w).sum())
