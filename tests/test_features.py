"""Split, folds, encoders, correlation pruning and the imbalance ratio."""

import pytest
from pyspark.sql import functions as F

from churnlab.operators import features as FE
from churnlab.plans import preparation


def test_category_codes_by_frequency_then_value(spark):
    df = spark.createDataFrame([(v,) for v in "bbaacccd"], "c string")
    got = {r["value"]: r["code"] for r in FE.category_codes(df, ["c"], F.lit(True)).collect()}
    assert got == {"c": 0, "a": 1, "b": 2, "d": 3}


def test_unseen_values_share_the_extra_code(spark):
    df = spark.createDataFrame([("a", True), ("b", True), ("z", False), ("y", False)], "c string, t boolean")
    got = {r["value"]: (r["code"], r["n_train"]) for r in FE.category_codes(df, ["c"], F.col("t")).collect()}
    assert got == {"a": (0, 1), "b": (1, 1), "z": (2, 0), "y": (2, 0)}


def test_quartile_cuts_and_bins(spark):
    df = spark.createDataFrame([(str(i), float(i)) for i in range(1, 9)], "customer_id string, x double")
    cuts = FE.bin_cuts(df, ["x"], F.lit(True))
    assert cuts.collect()[0]["cuts"] == [2.0, 4.0, 6.0]
    bins = [r["bin"] for r in FE.quantile_bins(df, ["x"], cuts).orderBy("value").collect()]
    assert bins == [0, 1, 1, 2, 2, 3, 3, 3]


def test_repeated_cuts_merge(spark):
    values = [1.0, 1.0, 1.0, 1.0, 1.0, 5.0, 7.0, 8.0]
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "customer_id string, x double")
    assert FE.bin_cuts(df, ["x"], F.lit(True)).collect()[0]["cuts"] == [1.0, 5.0]


def test_split_is_partition_independent_and_complete(spark, sf_small):
    a = {r["customer_id"]: r["is_train"] for r in preparation.train_test_split(spark, sf_small).collect()}
    df = preparation.clean(spark, sf_small).repartition(5)
    b = {r["customer_id"]: r["is_train"] for r in FE.train_test_split(df).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert 0.6 < share < 0.8


def test_folds_cover_training_customers_only(spark, sf_small):
    split = {r["customer_id"]: r["is_train"] for r in preparation.train_test_split(spark, sf_small).collect()}
    folds = {r["customer_id"]: r["fold"] for r in preparation.cv_folds(spark, sf_small).collect()}
    assert set(folds) == {k for k, v in split.items() if v}
    assert set(folds.values()) <= {0, 1, 2}


@pytest.mark.parametrize("zeros,ones,minority,ratio", [(5, 2, 1, 2), (7, 2, 1, 4), (2, 7, 0, 4), (3, 3, 1, 1)])
def test_imbalance_ratio_half_even(spark, zeros, ones, minority, ratio):
    df = spark.createDataFrame([(0,)] * zeros + [(1,)] * ones, "churn_value int")
    r = FE.imbalance(df).first()
    assert (r["n_zero"], r["n_one"], r["minority_label"], r["ratio"]) == (zeros, ones, minority, ratio)


def test_imbalance_ratio_rejects_a_single_class(spark):
    df = spark.createDataFrame([(0,), (0,)], "churn_value int")
    with pytest.raises(Exception):
        FE.imbalance(df).collect()


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 5.9, 5.0)], "a double, b double, c double")
    r = {(x["col_a"], x["col_b"]): x["r"] for x in FE.correlation_matrix(spark, df, ["a", "b", "c"]).collect()}
    assert r[("a", "a")] == 1.0 and r[("c", "c")] is None and r[("a", "c")] is None
    assert r[("a", "b")] == r[("b", "a")] and 0.99 < r[("a", "b")] <= 1.0


def test_prune_walks_in_order(spark):
    m = spark.createDataFrame(
        [("a", "b", 0.9), ("b", "a", 0.9), ("a", "c", 0.1), ("c", "a", 0.1), ("b", "c", 0.8), ("c", "b", 0.8),
         ("a", "a", 1.0), ("b", "b", 1.0), ("c", "c", None)],
        "col_a string, col_b string, r double",
    )
    got = {r["feature"]: (r["kept"], r["dropped_for"]) for r in FE.prune_correlated(spark, m, ["a", "b", "c"]).collect()}
    assert got == {"a": (True, None), "b": (False, "a"), "c": (True, None)}


def test_prune_on_snapshot_keeps_no_correlated_pair(spark, sf_small):
    rows = preparation.prune_correlated(spark, sf_small).collect()
    kept = [r["feature"] for r in rows if r["kept"]]
    assert rows[0]["kept"]
    encoded, names = preparation.correlation_inputs(spark, sf_small)
    r = {(x["col_a"], x["col_b"]): x["r"] for x in FE.correlation_matrix(spark, encoded, names).collect()}
    for i, a in enumerate(kept):
        for b in kept[i + 1:]:
            assert r[(a, b)] is None or abs(r[(a, b)]) <= 0.7


def test_category_codes_draw_the_split_once_per_row(spark):
    df = spark.createDataFrame([("c1", "a", "x"), ("c2", "b", "x")], "customer_id string, p string, q string")
    plan = FE.category_codes(df, ["p", "q"], FE.is_train())._jdf.queryExecution().optimizedPlan().toString()
    assert "md5" not in plan.split("Generate", 1)[0] and "md5" in plan.split("Generate", 1)[1]
