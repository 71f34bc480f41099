"""Approximate reports stay within their stated error of the exact answer."""

import math

from pyspark.sql import functions as F

from churnlab.functions.expressions import parse_decimal
from churnlab.plans import reporting
from churnlab.sources.tables import read_table


def test_approx_quantiles_rank_error(spark, sf_mid):
    snap = read_table(spark, sf_mid, "churn_snapshot")
    values = {}
    for r in snap.select("churn_value", "monthly_charges", parse_decimal("total_charges").alias("t")).collect():
        values.setdefault((r[0], "monthly_charges"), []).append(r[1])
        values.setdefault((r[0], "total_charges"), []).append(r[2])
    got = reporting.approx_charge_quantiles(spark, sf_mid).collect()
    assert len(got) == 2 * 2 * 5
    last = {}
    for r in sorted(got, key=lambda r: (r["churn_value"], r["measure"], r["p"])):
        xs = sorted(v for v in values[(r["churn_value"], r["measure"])] if v is not None)
        n = len(xs)
        assert r["value"] in set(xs)
        # With tied values a value covers a range of ranks; the target rank must fall within
        # 1% of n of that range.
        at_most = sum(1 for v in xs if v <= r["value"])
        below = sum(1 for v in xs if v < r["value"])
        target = math.ceil(r["p"] * n)
        assert below - 0.01 * n <= target <= at_most + 0.01 * n
        key = (r["churn_value"], r["measure"])
        assert r["value"] >= last.get(key, -math.inf)
        last[key] = r["value"]


def test_approx_distinct_within_ten_percent(spark, sf_mid):
    snap = read_table(spark, sf_mid, "churn_snapshot")
    exact = {r[0]: r[1] for r in snap.groupBy("city").agg(F.countDistinct("customer_id")).collect()}
    got = {r["city"]: r["customers"] for r in reporting.approx_distinct_customers_by_city(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for city, n in exact.items():
        assert got[city] > 0 and abs(got[city] - n) <= 0.1 * n
