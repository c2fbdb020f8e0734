"""The quality classifier: held-out accuracy, its gradients' effect, and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from quayline.llm import quality
from tests.llm.made_up import SCHEMA, odd_rows


def test_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = quality.document_quality(spark, folder).join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    right = {r.quality: r.right for r in found.groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()}
    assert right[1] > 0.99 and right[0] > 0.93


def test_chances_are_calibrated():
    rng = np.random.default_rng(3)
    x = rng.standard_normal((6000, 4))
    chance = 1 / (1 + np.exp(-3 * x[:, 0] * np.sign(x[:, 1])))  # no straight line parts these
    model = quality.QualityModel.fit(np.empty(0), x[:5000], (rng.random(5000) < chance[:5000]) * 1.0)
    found = model.probabilities(x[5000:])
    assert np.abs(found - chance[5000:]).mean() < 0.12
    for low in np.arange(0, 1, 0.25):
        part = (found >= low) & (found < low + 0.25)
        assert abs(found[part].mean() - chance[5000:][part].mean()) < 0.1


def test_long_texts_are_read_in_steps(monkeypatch):
    text = "One two, two two! " * 50
    whole = quality.pooled(text, quality.index_vectors())
    monkeypatch.setattr(quality, "_STEP", 7)
    np.testing.assert_allclose(quality.pooled(text, quality.index_vectors()), whole, atol=1e-5)
    assert len(quality.word_slots(" a-b c\t#1 ")) == 5 and not len(quality.word_slots(" \n"))


def test_odd_and_empty_tables(spark):
    odd, empty = spark.createDataFrame(odd_rows(), SCHEMA), spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 1), (10, 1), (11, 0), (4, 0), (5, None), (None, 1)],
                                   "doc_id long, quality int")
    model = quality.fit_quality(odd, labels)
    scores = quality.quality_scores(odd, model, "doc_id").collect()
    assert len(scores) == len(odd_rows()) and all(0 <= r.score <= 1 for r in scores)
    assert len({r.score for r in scores if r.doc_id in (4, 5, 12)}) == 1  # texts without words
    assert quality.quality_scores(empty, model, "doc_id").collect() == []
    assert quality.fit_quality(empty, labels) is None
    assert {r.score for r in quality.quality_scores(odd, None, "doc_id").collect()} == {0.5}
