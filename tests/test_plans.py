"""Physical plans: no Python evaluation, no all-pairs joins, pruned scans."""
from churnlab.plans import reporting


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_city_report_reads_only_needed_columns(spark, sf_small):
    df = reporting.city_churn_rate(spark, sf_small)
    text = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in text.splitlines() if "ReadSchema" in line]
    assert scan and all("monthly_charges" not in line and "churn_reason" not in line for line in scan)
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert node not in text
