"""Dictionaries of many values: codes in order, hot values, unknown values, and no literal map."""

import random
from collections import Counter

from pyspark.sql import functions as F

from churnlab.operators import categories as C


def test_codes_follow_frequency_over_many_ranges(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(C, "FREQUENT", 7)
    draw = random.Random(10)
    values = ["hot"] * 3000 + [f"v{draw.randrange(900)}" for _ in range(4000)]
    rows = [(i, v, i % 3, i % 2) for i, v in enumerate(values)] + [(-1, "new", None, 1), (-2, None, None, 0)]
    frame = spark.createDataFrame(rows, "row long, value string, fold int, churn_value int").repartition(5)
    counts = C.count_values(frame.where("row >= 0"), "value", F.col("fold"))
    dictionary = C.write_dictionary(counts, "value", str(tmp_path / "codes"))
    held = Counter(values)
    expected = {v: code for code, v in enumerate(sorted(held, key=lambda v: (-held[v], v)))}
    assert {r["value"]: r["code"] for r in dictionary.collect()} == expected
    coded = {r["row"]: r for r in C.encode_values(frame, "value", dictionary, F.col("fold")).collect()}
    assert len(coded) == len(rows)
    assert all(coded[i]["code"] == expected.get(v, len(held)) for i, v, _, _ in rows)
    for i, value, fold, _ in rows[::97] + rows[-2:]:
        others = [y for at, _, f, y in rows if at >= 0 and f != fold]
        own = [y for at, v, f, y in rows if at >= 0 and f != fold and v == value]
        overall = sum(others) / len(others)
        rate = (sum(own) + 20 * overall) / (len(own) + 20) if own else overall
        assert abs(coded[i]["churn_rate"] - rate) < 1e-12


def test_two_million_values(spark, tmp_path):
    frame = spark.range(2_000_000).selectExpr("id", "concat('value ', id) value", "CAST(id % 3 AS INT) fold", "CAST(id % 2 AS INT) churn_value")
    dictionary = C.write_dictionary(C.count_values(frame, "value", F.col("fold")), "value", str(tmp_path / "codes"))
    coded = C.encode_values(frame, "value", dictionary, F.col("fold"))
    assert tuple(coded.agg(F.min("code"), F.max("code"), F.countDistinct("code")).first()) == (0, 1_999_999, 2_000_000)
