"""The quality classifier on held-out rows and odd tables."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from plumline.llm import quality_model, queries


def test_held_out_rows_are_told_apart(spark, data_root):
    got = queries.quality_scores(spark, f"{data_root}/sf0.01")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    rows = got.join(labels, "doc_id").where("held_out").collect()
    good = [r.score for r in rows if r.quality == 1]
    bad = [r.score for r in rows if r.quality == 0]
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    assert got.where("score not between 0 and 1 or predicted != int(score >= 0.7)").count() == 0


def test_monotone_matches_a_least_squares_fit():
    share = quality_model.monotone(np.array([1.0, 0, 3, 1]), np.array([2.0, 2, 4, 4]))
    assert share.tolist() == pytest.approx([0.25, 0.25, 0.5, 0.5])


def test_nulls_repeats_and_missing_labels(spark):
    rng = random.Random(1)
    df = spark.createDataFrame([(i % 9, "a b " * rng.randint(0, 9), "x") for i in range(20)]
                               + [(None, None, "x")], "doc_id long, text string, statistics string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1), (3, 1)],
                                   "doc_id long, quality int")
    none = F.lit(False)
    assert quality_model.scored(df, labels, none).count() == 21
    assert {r.score for r in quality_model.scored(df, labels.limit(0), none).collect()} == {0.5}
    assert quality_model.scored(df.limit(0), labels, none).count() == 0
