"""Laws of the fitted models: isolation forest, explanations and k-means segments."""

from __future__ import annotations

import os
import shutil
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridepulse.functions import iforest
from ridepulse.operators import outliers
from ridepulse.sources.tables import RideTables


@pytest.fixture(scope="module")
def forest(spark, sf001):
    ev = RideTables(spark, sf001).ride_events
    codes = outliers.fit_traffic_codes(ev)
    feats = outliers.outlier_features(ev, codes).persist()
    model = outliers.fit_isolation_forest(feats)
    return feats, codes, model


def test_forest_flags_about_one_percent(forest):
    feats, _, model = forest
    s = outliers.isolation_forest_scores(feats, model)
    share = s.agg(F.avg(F.col("is_outlier").cast("double"))).first()[0]
    assert 0.005 <= share <= 0.015
    assert len(model.trees) == 100 and all(t["depth"].max() <= 8 for t in model.trees)


def test_score_ranking_follows_mean_depth(forest):
    feats, _, model = forest
    rows = outliers.score_samples(feats, model).collect()
    by_score = sorted(rows, key=lambda r: (r.score_samples, r.event_id))
    paths = [r.mean_path for r in by_score]
    assert all(a <= b + 1e-12 for a, b in zip(paths, paths[1:]))


def test_row_extreme_in_all_features_is_flagged(spark, forest):
    feats = forest[0]
    target = feats.orderBy("event_id").first().event_id
    extreme = F.array_repeat(F.lit(1e6), len(outliers.OUTLIER_FEATURES))
    planted = feats.withColumn("features", F.when(F.col("event_id") == target, extreme).otherwise(F.col("features")))
    model = outliers.fit_isolation_forest(planted)
    assert outliers.isolation_forest_scores(planted, model).where(F.col("event_id") == target).first().is_outlier


def test_saved_model_scores_identically(spark, forest):
    feats, codes, model = forest
    path = tempfile.mkdtemp(prefix="forest-") + "/model"
    outliers.save_forest(spark, model, codes, path)
    loaded, loaded_codes = outliers.load_forest(spark, path)
    a = outliers.isolation_forest_scores(feats, model)
    b = outliers.isolation_forest_scores(feats, loaded)
    assert a.exceptAll(b).count() == 0
    assert loaded_codes.exceptAll(codes).count() == 0


def test_explanations_sum_to_mean_path(spark, forest):
    feats, _, model = forest
    scores = outliers.isolation_forest_scores(feats, model)
    ex = outliers.outlier_explanations(feats, scores, model)
    per = ex.groupBy("event_id").agg(F.sum("shap_value").alias("s"), F.first("base_value").alias("b"))
    paths = outliers.score_samples(feats, model).select("event_id", "mean_path")
    for r in per.join(paths, "event_id").collect():
        assert r.s + r.b == pytest.approx(r.mean_path, abs=1e-9)


def test_tree_shap_equals_brute_force():
    rng = np.random.default_rng(7)
    X = rng.normal(size=(128, 5))
    tree = iforest.grow_tree(X, np.random.default_rng(3), 7)
    Q = rng.normal(size=(6, 5)) * 3  # some rows fall outside the training ranges
    phi = iforest.tree_shap(tree, Q, 5)
    exact = np.array([iforest.brute_force_shap(tree, q, 5) for q in Q])
    assert np.allclose(phi, exact, atol=1e-10)
    assert np.allclose(phi.sum(axis=1) + iforest.expected_value(tree), iforest.path_lengths(tree, Q))
