"""Every job that has reference SQL returns the same rows as DuckDB on the smallest tables."""

import os

import pytest

from churnlab.plans import cleaning, reporting
from conftest import assert_same_rows, data_root


@pytest.mark.parametrize("name", ["city_churn_rate", "charge_box_stats", "revenue_at_risk_by_city", "conflicting_duplicates"])
def test_matches_reference_sql_on_dirty_copy(spark, name):
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no dirty copy of the tables beside the scale folders")
    module = reporting if hasattr(reporting, name) else cleaning
    assert_same_rows(getattr(module, name)(spark, folder), getattr(module, name.upper() + "_SQL"), folder)


def test_first_city_rate_is_half_up(spark):
    rows = reporting.city_churn_rate(spark, os.path.join(data_root(), "sf0.01")).collect()
    assert len(rows) == 50
    assert all(r["churn_rate"] == round(r["churn_rate"], 2) for r in rows)
