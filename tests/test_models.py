"""Model jobs: laws of their outputs on the smallest tables."""

import pytest
from pyspark.sql import functions as F
from churnlab.operators import models as MO
from churnlab.plans import modelling


def test_kmeans_predictions_follow_clusters(spark, sf_small):
    rows = modelling.kmeans_predict(spark, sf_small).collect()
    assert rows
    by_cluster = {}
    for r in rows:
        assert r["own_distance"] <= r["other_distance"]
        by_cluster.setdefault(r["cluster"], set()).add(r["prediction"])
    assert all(len(v) == 1 for v in by_cluster.values())


def test_cluster_profile_sizes(spark, sf_small):
    prof = modelling.kmeans_cluster_profile(spark, sf_small).collect()
    p = modelling.prepare(spark, sf_small)
    assert len(prof) == 2
    assert sum(r["n_train"] for r in prof) == p.train.count()
    assert sum(r["n_test"] for r in prof) == p.test.count()
    assert sorted(r["predicts"] for r in prof) == [0, 1]


def test_comparison_counts_add_up(spark, sf_small):
    rows = modelling.resampler_model_comparison(spark, sf_small).collect()
    assert len(rows) == 12
    n = {r["n_test"] for r in rows}
    assert len(n) == 1
    for r in rows:
        assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == r["n_test"]
        assert r["accuracy"] == pytest.approx((r["tp"] + r["tn"]) / r["n_test"])
        assert (r["auc"] is None) == (r["model"] == "kmeans")


def test_tree_tuning_grid(spark, sf_small):
    rows = modelling.tune_tree(spark, sf_small).collect()
    assert len(rows) == 9 and sum(r["is_best"] for r in rows) == 1
    assert all(0 <= r["min_f1"] <= r["mean_f1"] <= r["max_f1"] <= 1 for r in rows)
    best = [r for r in rows if r["is_best"]][0]
    assert best["mean_f1"] == max(r["mean_f1"] for r in rows)


def test_scores_once_per_surviving_customer(spark, sf_small):
    df = modelling.score_new_customers(spark, sf_small)
    assert df.count() == df.select("customer_id").distinct().count()
    assert df.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0


def test_deep_fits_keep_the_nodes_of_rows_and_give_the_same_trees(spark):
    rows = spark.createDataFrame([(i * 7 % 11 % 2, [float(i % 13), float(i % 7), float(i * i % 17)]) for i in range(300)], "label int, features array<double>")
    for make in (MO.tree_estimator, lambda max_depth: MO.forest_estimator(5, max_depth)):
        assert make(max_depth=10).getCacheNodeIds()
        kept = MO.fit_classifier(make(max_depth=10), rows)
        walked = MO.fit_classifier(make(max_depth=10).setCacheNodeIds(False), rows)
        assert kept.toDebugString.split("\n")[1:] == walked.toDebugString.split("\n")[1:]
