"""Keyed hash, decimal parsing and rounding helpers."""

import hashlib

from pyspark.sql import functions as F

from churnlab.functions.expressions import is_blank, keyed_hash, parse_decimal, rate_half_up, uniform


def python_hash(salt: str, key: str) -> int:
    return int(hashlib.md5(f"42:{salt}:{key}".encode()).hexdigest()[:13], 16)


def test_keyed_hash_matches_definition(spark):
    df = spark.createDataFrame([("7",), ("0211-UJPND",), ("",)], "k string")
    got = df.select("k", keyed_hash("split", "k").alias("h"), uniform("split", "k").alias("u")).collect()
    for r in got:
        assert r["h"] == python_hash("split", r["k"])
        assert r["u"] == python_hash("split", r["k"]) / 2**52
    seven = [r for r in got if r["k"] == "7"][0]
    assert seven["u"] == 0.9192722001347191


def test_parse_decimal_examples(spark):
    rows = [("1.5",), (" 20 ",), (" ",), ("",), ("  ",), ("n/a",), (None,), ("-3",), (".5",), ("1e5",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(parse_decimal("t")).collect()]
    assert got == [1.5, 20.0, None, None, None, None, None, -3.0, 0.5, None]


def test_is_blank(spark):
    df = spark.createDataFrame([(" ",), ("",), ("  ",), (" a",), (None,), ("\t",)], "t string")
    assert [r[0] for r in df.select(is_blank("t")).collect()] == [True, True, True, False, True, False]


def test_rate_half_up_uses_exact_fraction(spark):
    df = spark.createDataFrame([(29, 200), (7, 13), (1, 3), (0, 5), (3, 0)], "c long, n long")
    got = [r[0] for r in df.select(rate_half_up("c", "n")).collect()]
    assert got == [0.15, 0.54, 0.33, 0.0, None]


def test_hash_of_joined_key_is_partition_independent(spark):
    df = spark.range(200).select(F.col("id").cast("string").alias("k"))
    a = {r["k"]: r["h"] for r in df.select("k", keyed_hash("x", "k").alias("h")).collect()}
    b = {r["k"]: r["h"] for r in df.repartition(7).select("k", keyed_hash("x", "k").alias("h")).collect()}
    assert a == b
