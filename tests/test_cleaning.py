"""Cleaning and profiling operators on small hand-made frames."""

import math

from churnlab.operators import cleaning as C


def test_drop_incomplete_drops_nan_and_null(spark):
    df = spark.createDataFrame([(float("nan"), "a"), (1.0, "b"), (None, "c"), (2.0, None)], "x double, churn_reason string")
    got = C.drop_incomplete(df).collect()
    assert [(r["x"], r["churn_reason"]) for r in got] == [(1.0, "b"), (2.0, None)]


def test_constant_columns_counts_null_as_a_value(spark):
    df = spark.createDataFrame(
        [(1, "Q3", None, "x", 2.5), (1, "Q3", None, None, 2.5), (1, "Q3", None, "x", 2.5)],
        "a int, b string, c string, d string, e double",
    )
    got = {r["column_name"]: r["value"] for r in C.constant_columns(df).collect()}
    assert got == {"a": "1", "b": "Q3", "c": None, "e": "2.5"}


def test_missing_profile_blank_text_only(spark):
    df = spark.createDataFrame([(" ", 1.0), ("", None), ("a", float("nan")), (None, 2.0)], "t string, x double")
    got = {r["column_name"]: r["n_missing"] for r in C.missing_profile(df).collect()}
    assert got == {"t": 3, "x": 1}


def test_deduplicate_keeps_smallest_key_and_is_idempotent(spark):
    df = spark.createDataFrame([("B", 1, None), ("A", 1, None), ("C", 2, "x"), ("C", 2, "x")], "customer_id string, v int, w string")
    once = C.deduplicate(df)
    assert sorted(tuple(r) for r in once.collect()) == [("A", 1, None), ("C", 2, "x")]
    assert sorted(tuple(r) for r in C.deduplicate(once).collect()) == sorted(tuple(r) for r in once.collect())


def test_conflicting_duplicates_lists_differing_columns(spark):
    # Made-up rows: one exact re-send and one re-export with changed values.
    df = spark.createDataFrame(
        [("K1", 1, "a"), ("K1", 1, "a"), ("K2", 1, "a"), ("K2", 2, None), ("K3", 5, "z")],
        "customer_id string, v int, w string",
    )
    got = {r["customer_id"]: (r["n_rows"], r["n_versions"], list(r["differing_columns"])) for r in C.conflicting_duplicates(df).collect()}
    assert got == {"K1": (2, 1, []), "K2": (2, 2, ["v", "w"])}


def test_lat_long_outcomes(spark):
    df = spark.createDataFrame(
        [("38.5, -118.25", 38.5, -118.25), ("38.5,-118.25", 38.5, -118.25), ("38.5; -118", 38.5, -118.0),
         ("1.0, 2.0", 1.0, 2.5), (None, 1.0, 2.0)],
        "lat_long string, latitude double, longitude double",
    )
    got = {r["outcome"]: r["n_rows"] for r in C.lat_long_check(df).collect()}
    assert got == {"match": 2, "unparseable": 1, "mismatch": 1, "missing": 1}


def test_validate_snapshot_rules_in_order(spark):
    # Made-up customer rows breaking the key, label and charge rules.
    rows = [
        ("1234-ABCDE", "Yes", "Churned", 1, "10.5"),
        ("1234-abcde", "No", "Stayed", 0, " "),
        ("1234-ABCDE", "Yes", "Stayed", 1, "x1"),
        (" 1234-ABCDE", None, "Stayed", 0, None),
    ]
    df = spark.createDataFrame(rows, "customer_id string, churn_label string, customer_status string, churn_value int, total_charges string")
    got = [(list(r["issues"]), r["valid"], r["total_charges"]) for r in C.validate_snapshot(df).collect()]
    assert got[0] == ([], True, 10.5)
    assert got[1] == (["bad_customer_id"], False, None)
    assert got[2] == (["bad_label", "bad_total_charges"], False, None)
    assert got[3] == (["bad_customer_id", "bad_label"], False, None)


def test_cleaning_audit_is_monotone(spark, sf_small):
    from churnlab.sources.tables import read_table

    got = {r["stage"]: r["n_rows"] for r in C.cleaning_audit(read_table(spark, sf_small, "churn_snapshot")).collect()}
    assert got["raw"] >= got["distinct"] >= got["clean"] > 0
    assert not math.isnan(got["clean"])


def test_repeated_keys_are_found_among_many_single_ones(spark, monkeypatch):
    rows = [(f"k{i}", i, "x") for i in range(200)] + [("k3", 3, "x"), ("k5", 5, None), (None, 1, "x"), (None, 2, "x")]
    df = spark.createDataFrame(rows, "customer_id string, a int, b string")
    want = {("k3", 2, 1, ()), ("k5", 2, 2, ("b",)), (None, 2, 2, ("a",))}
    for most in (0, 100):
        monkeypatch.setattr(C, "BROADCAST_KEYS", most)
        found = C.conflicting_duplicates(df).collect()
        assert {(r["customer_id"], r["n_rows"], r["n_versions"], tuple(r["differing_columns"])) for r in found} == want


def test_clean_snapshot_deals_rows_out_before_collapsing_copies(spark):
    df = spark.createDataFrame([("K1", 1.0), ("K1", 1.0), ("K1", 2.0), ("K2", None)], "customer_id string, v double")
    cleaned = C.clean_snapshot(df)
    assert sorted(tuple(r) for r in cleaned.collect()) == [("K1", 1.0), ("K1", 2.0)]
    plan = C.clean_snapshot(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "HashAggregate" not in plan.split("Exchange", 1)[1]
