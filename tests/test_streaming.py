"""Streaming jobs survive a stop and restart and end at the batch result."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from churnlab.operators import status as ST
from churnlab.sources.tables import read_table
from churnlab.streaming import snapshot_streams, status_streams
from churnlab.streaming.tables import KeyedTable


def write_in_parts(df, folder, order, parts, first, last):
    ranked = df.withColumn("_o", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(first, last):
        ranked.where(F.col("_o") == i + 1).drop("_o").coalesce(1).write.mode("append").parquet(folder)


def run(q):
    q.awaitTermination()


def test_latest_status_stream_equals_batch(spark, sf_small):
    base = tempfile.mkdtemp(prefix="stream-")
    src, table, ck = (os.path.join(base, p) for p in ("feed", "table", "ck"))
    feed = read_table(spark, sf_small, "status_updates")
    write_in_parts(feed, src, "ingested_at", 4, 0, 2)
    run(status_streams.latest_status(spark, src, table, ck))
    write_in_parts(feed, src, "ingested_at", 4, 2, 4)
    run(status_streams.latest_status(spark, src, table, ck))
    got = KeyedTable(spark, table, status_streams.LATEST_STATUS_SCHEMA).read()
    batch = ST.latest_updates(feed)
    counts = ST.valid_updates(feed).select("customer_id", "update_id").distinct().groupBy("customer_id").count()
    want = batch.join(counts, "customer_id").select(
        "customer_id", "customer_status", "last_update_id", F.col("count").alias("n_updates")
    )
    g = sorted(tuple(r) for r in got.select("customer_id", "customer_status", "last_update_id", "n_updates").collect())
    assert g == sorted(tuple(r) for r in want.collect())


def test_dedup_stream_delivers_each_event_once(spark, sf_small):
    base = tempfile.mkdtemp(prefix="stream-")
    src, sink, ck = (os.path.join(base, p) for p in ("feed", "sink", "ck"))
    feed = read_table(spark, sf_small, "status_updates")
    write_in_parts(feed, src, "ingested_at", 4, 0, 3)
    run(status_streams.dedup_updates(spark, src, sink, ck))
    write_in_parts(feed, src, "ingested_at", 4, 3, 4)
    run(status_streams.dedup_updates(spark, src, sink, ck))
    out = spark.read.parquet(sink)
    assert out.count() == out.select("update_id").distinct().count() == feed.select("update_id").distinct().count()


def test_daily_counts_within_bounds(spark, sf_small):
    base = tempfile.mkdtemp(prefix="stream-")
    src, table, ck = (os.path.join(base, p) for p in ("feed", "table", "ck"))
    feed = read_table(spark, sf_small, "status_updates")
    write_in_parts(feed, src, "ingested_at", 4, 0, 4)
    run(status_streams.daily_status_counts(spark, src, table, ck))
    got = {(r["day"], r["customer_status"]): r["n_updates"] for r in KeyedTable(spark, table, status_streams.DAILY_COUNTS_SCHEMA).read().collect()}
    valid = feed.where(F.col("customer_status").isNotNull()).dropDuplicates(["update_id"])
    upper = {(r[0], r[1]): r[2] for r in valid.groupBy(F.to_date("effective_at"), "customer_status").count().collect()}
    assert set(got) <= set(upper)
    assert all(got[k] <= upper[k] for k in got)


def test_city_counts_stream_equals_batch(spark, sf_small):
    base = tempfile.mkdtemp(prefix="stream-")
    src, table, ck = (os.path.join(base, p) for p in ("snap", "table", "ck"))
    snap = read_table(spark, sf_small, "churn_snapshot")
    write_in_parts(snap, src, "customer_id", 3, 0, 2)
    run(snapshot_streams.city_churn_counts(spark, src, table, ck))
    write_in_parts(snap, src, "customer_id", 3, 2, 3)
    run(snapshot_streams.city_churn_counts(spark, src, table, ck))
    table_rows = KeyedTable(spark, table, snapshot_streams.CITY_COUNTS_SCHEMA).read()
    got = {r[0]: tuple(r[1:]) for r in table_rows.select("city", "n_rows", "customers", "churned").collect()}
    want = snap.groupBy("city").agg(F.count("*"), F.countDistinct("customer_id"), F.sum("churn_value").cast("long"))
    assert got == {r[0]: tuple(r[1:]) for r in want.collect()}


def test_upserts_touch_only_parts_with_changed_keys(spark, tmp_path):
    path = str(tmp_path / "table")

    def table():
        return KeyedTable(spark, path, "key string, day int, n long", ["key", "day"], parts=8)

    def rows(found):
        return spark.createDataFrame(found, "n long, key string, day int")

    first = table()
    assert first.read().isEmpty()
    start = [(1, f"k{i}", i % 3) for i in range(200)] + [(1, None, 1), (1, None, None)]
    first.upsert(0, rows(start))
    before = dict(first._newest())
    first.upsert(1, rows([(2, None, 1), (2, "k5", 2), (2, "new", 0)]))
    changed = {part for part, version in first._newest().items() if version != before.get(part)}
    assert 0 < len(changed) <= 3
    expected = {(k, d): n for n, k, d in start} | {(None, 1): 2, ("k5", 2): 2, ("new", 0): 2}
    again = table()
    again.upsert(1, rows([(9, "k5", 2)]))  # a replay after a restart
    again.upsert(2, rows([(9, "k5", 2)]).where("false"))
    assert {(r["key"], r["day"]): r["n"] for r in again.read().collect()} == expected
    for batch in (3, 4, 5, 6):
        again.upsert(batch, rows([(batch, "k5", 2)]))
    expected["k5", 2] = 6
    assert {(r["key"], r["day"]): r["n"] for r in again.read().collect()} == expected
    left = [f for f in (tmp_path / "table").glob("batch-*/part=*") if int(f.parent.name[6:18]) >= 3]
    assert len(left) == 2
