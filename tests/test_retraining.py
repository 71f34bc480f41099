"""Stored models and tuning results, retraining and the choice of a threshold."""

import os
import random

import pytest
from churnlab.plans import modelling


@pytest.fixture(scope="module")
def fitted(spark, sf_small):
    p = modelling.prepare(spark, sf_small)
    return modelling.MO.fit_classifier(modelling.MO.forest_estimator(2, 2), p.train), p.encoder


def test_threshold_is_chosen_on_training_rows(spark, sf_small):
    rows = modelling.tune_decision_threshold(spark, sf_small).orderBy("threshold_pct").collect()
    assert [r["threshold_pct"] for r in rows] == list(range(5, 100, 5))
    assert len({r["tp"] + r["fp"] + r["fn"] + r["tn"] for r in rows}) == 1
    assert all(a["tp"] >= b["tp"] and a["fp"] >= b["fp"] for a, b in zip(rows, rows[1:]))
    best = max(rows, key=lambda r: (r["weighted_f1"], -abs(r["threshold_pct"] - 50), -r["threshold_pct"]))
    assert [r for r in rows if r["is_best"]] == [best]


def test_best_models_use_the_stored_tuning_results(spark, sf_small, monkeypatch):
    monkeypatch.setattr(modelling, "TREE_GRID", [{"max_depth": d, "max_bins": 16} for d in (1, 4)])
    monkeypatch.setattr(modelling, "FOREST_GRID", [{"num_trees": t, "max_depth": 3} for t in (2, 6)])
    results = {"tree": modelling.tune_tree(spark, sf_small), "forest": modelling.tune_forest(spark, sf_small)}
    best = {name: result.where("is_best").first() for name, result in results.items()}
    monkeypatch.setattr(modelling.TU, "cross_validate", None)
    # Other tests may have stored results of the full grids for the same files.
    monkeypatch.setattr(modelling.MS, "stored_result", lambda spark, path, make: results[os.path.basename(os.path.dirname(path))])
    rows = {r["model"]: r for r in modelling.best_model_report(spark, sf_small).collect()}
    assert (rows["tree"]["max_depth"], rows["tree"]["num_trees"]) == (best["tree"]["max_depth"], None)
    assert (rows["forest"]["num_trees"], rows["forest"]["max_bins"]) == (best["forest"]["num_trees"], None)
    assert all(r["tp"] + r["fp"] + r["fn"] + r["tn"] == r["n_test"] for r in rows.values())
