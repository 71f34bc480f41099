"""Status feed merge, quarantine and late events on made-up feed rows."""

import datetime as dt

from churnlab.operators import status as ST

FEED = (
    "update_id bigint, customer_id string, quarter string, effective_at timestamp, ingested_at timestamp, "
    "customer_status string, churn_value int, churn_category string, churn_reason string, satisfaction_score int, source string"
)


def t(day, hour=0):
    return dt.datetime(2024, 10, day, hour)


def feed(spark):
    # Made-up feed events: a redelivery, a tie in effective time, a lower-cased key and an unknown customer.
    rows = [
        (1, "0001-AAAAA", "Q4", t(1), t(1, 1), "Stayed", 0, None, None, 3, "crm"),
        (2, " 0001-aaaaa", "Q4", t(5), t(5, 2), "Churned", 1, "Price", "Too dear", None, "billing"),
        (2, " 0001-aaaaa", "Q4", t(5), t(5, 2), "Churned", 1, "Price", "Too dear", None, "billing"),
        (3, "0001-AAAAA", "Q4", t(5), t(9), "Stayed", 0, None, None, 4, "survey"),
        (4, "0002-BBBBB", "Q4", t(2), t(2, 1), None, None, None, None, None, "crm"),
        (5, "9999-ZZZZZ", "Q4", t(3), t(3, 1), "Joined", 1, None, "odd", 2, "crm"),
    ]
    return spark.createDataFrame(rows, FEED)


def snapshot(spark):
    rows = [("0001-AAAAA", "Stayed", 0), ("0002-BBBBB", "Joined", 0), ("0002-BBBBB", "Stayed", 0)]
    return spark.createDataFrame(rows, "customer_id string, customer_status string, churn_value int")


def test_latest_update_breaks_ties_by_update_id(spark):
    got = {r["customer_id"]: (r["customer_status"], r["last_update_id"]) for r in ST.latest_updates(feed(spark)).collect()}
    assert got == {"0001-AAAAA": ("Stayed", 3), "9999-ZZZZZ": ("Joined", 5)}


def test_merge_is_idempotent_and_keeps_snapshot_values(spark):
    table = ST.snapshot_status(snapshot(spark))
    once = ST.merge_status(table, feed(spark))
    twice = ST.merge_status(once, feed(spark))
    a = sorted(tuple(r) for r in once.collect())
    assert a == sorted(tuple(r) for r in twice.collect())
    rows = {r[0]: r for r in a}
    assert rows["0001-AAAAA"][1:4] == ("Stayed", 0, 3)
    assert rows["0002-BBBBB"][1:4] == ("Stayed", 0, None)
    unknown = [r["update_id"] for r in ST.unknown_updates(table, feed(spark)).collect()]
    assert unknown == [5]


def test_quarantine_rules(spark):
    got = {r["update_id"]: list(r["issues"]) for r in ST.quarantine(feed(spark), snapshot(spark)).collect()}
    assert got == {4: ["missing_status"], 5: ["unknown_customer", "bad_churn_value", "reason_without_churn"]}


def test_late_updates_once_each(spark):
    got = [(r["update_id"], r["delay_hours"]) for r in ST.late_updates(feed(spark)).collect()]
    assert got == [(3, 96.0)]
