"""Pruned feature lists are fitted on training rows, stored, and used again for later rows."""

import random

from pyspark.sql import functions as F

from churnlab.operators import features as FE
from churnlab.plans import preparation


def test_test_rows_do_not_change_the_kept_features(spark, tmp_path):
    draw = random.Random(8)
    rows = []
    for i in range(400):
        a = draw.random()
        rows.append((f"c{i}", i % 2, "big" if a > 0.5 else "small", a, 2 * a + draw.random() / 10, draw.random()))
    frame = spark.createDataFrame(rows, "customer_id string, churn_value int, size string, a double, b double, c double")
    exclude = ("customer_id", "churn_value")
    noisy = frame.withColumn("b", F.when(FE.is_train(), F.col("b")).otherwise(-F.col("a"))).withColumn(
        "size", F.when(FE.is_train(), F.col("size")).otherwise("unknown")
    )
    binned = FE.fit_encoder(frame, FE.is_train(), ["size"], ["a"])
    lists = []
    for df in (frame, noisy):
        encoder = FE.fit_encoder(df, FE.is_train(), ["size"], ["a"])
        encoded, names = FE.encoded_columns(df.where(FE.is_train()), encoder, exclude)
        matrix = FE.correlation_matrix(spark, encoded, names)
        lists.append(FE.FeatureList(encoder, [tuple(r) for r in FE.prune_correlated(spark, matrix, names).collect()]))
    assert lists[0].kept == lists[1].kept == ["size", "c"]
    assert binned.cuts == lists[1].encoder.cuts
    lists[0].save(spark, str(tmp_path / "list"))
    loaded = FE.FeatureList.load(spark, str(tmp_path / "list"))
    assert loaded.kept == lists[0].kept and loaded.encoder == lists[0].encoder
    assert noisy.where(~FE.is_train()).select(loaded.vector()[0]).distinct().collect() == [(2.0,)]


def test_vectors_hold_exactly_the_kept_features(spark, sf_small):
    rows = preparation.pruned_feature_vectors(spark, sf_small)
    decisions = preparation.prune_correlated(spark, sf_small).where("feature != 'customer_status'").collect()
    assert not any(r["dropped_for"] == "customer_status" for r in decisions)
    kept = [r["feature"] for r in sorted(decisions, key=lambda r: r["position"]) if r["kept"]]
    assert 5 < len(kept) < len(decisions)
    assert [tuple(r) for r in rows.select(F.size("features")).distinct().collect()] == [(len(kept),)]
    assert rows.where(F.exists("features", lambda x: x.isNull())).isEmpty()
    fixed = {(r["customer_id"], r["features"][FE.CATEGORY_FEATURES.index("contract")]) for r in preparation.feature_table(spark, sf_small).collect()}
    assert {(r["customer_id"], r["features"][kept.index("contract")]) for r in rows.collect()} == fixed
