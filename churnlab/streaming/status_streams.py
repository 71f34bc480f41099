"""Structured Streaming jobs over the customer status feed.

Each job reads feed files as they arrive in a folder, keeps its progress and state in a
checkpoint folder, and can be stopped and restarted without losing or repeating events.
Redeliveries are dropped by a stateful de-duplication on update_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlab.functions.expressions import normalize_key
from churnlab.schema import STATUS_UPDATE_SCHEMA
from churnlab.streaming.tables import KeyedTable

LATEST_STATUS_SCHEMA = (
    "customer_id string, customer_status string, churn_value int, churn_category string, churn_reason string, "
    "satisfaction_score int, last_update_id bigint, updated_at timestamp, n_updates bigint"
)
DAILY_COUNTS_SCHEMA = "day date, customer_status string, n_updates bigint"


def read_feed(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The feed folder as a stream, by its declared schema, oldest files first."""
    reader = spark.readStream.schema(STATUS_UPDATE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def dedup_updates(spark: SparkSession, source: str, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each event once to a clean feed table; late rows are kept."""
    events = read_feed(spark, source).dropDuplicates(["update_id"])
    writer = events.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now).start()


def latest_status(spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep a latest-status table per customer, upserted from every micro-batch.

    State holds, per customer, the latest valid update and the count of distinct valid
    events, so a late event changes the table only when it is the latest.
    """
    feed = read_feed(spark, source).dropDuplicates(["update_id"])
    valid = feed.withColumn("customer_id", normalize_key("customer_id")).where(F.col("customer_status").isNotNull())
    latest = F.max(
        F.struct(
            "effective_at", "update_id", "customer_status", "churn_value", "churn_category", "churn_reason", "satisfaction_score"
        )
    )
    per_customer = valid.groupBy("customer_id").agg(latest.alias("_l"), F.count(F.lit(1)).alias("n_updates"))
    target = KeyedTable(spark, table, LATEST_STATUS_SCHEMA, ["customer_id"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "customer_id",
            F.col("_l.customer_status").alias("customer_status"),
            F.col("_l.churn_value").alias("churn_value"),
            F.col("_l.churn_category").alias("churn_category"),
            F.col("_l.churn_reason").alias("churn_reason"),
            F.col("_l.satisfaction_score").alias("satisfaction_score"),
            F.col("_l.update_id").alias("last_update_id"),
            F.col("_l.effective_at").alias("updated_at"),
            "n_updates",
        )
        target.upsert(batch_id, rows)

    writer = per_customer.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(apply)
    return _trigger(writer, available_now).start()


def utc_day(at: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86_400).cast("int"))


def daily_status_counts(
    spark: SparkSession, source: str, table: str, checkpoint: str, allowance: str = "48 hours", available_now: bool = True
) -> StreamingQuery:
    """Count valid events per (UTC day of effective_at, status) with a late-row allowance.

    The watermark trails the latest event time by the allowance. A day's state is dropped
    once the watermark passes its end, and rows for a dropped day are ignored. On-time
    rows are always counted. Updated counts are upserted into the counts table.
    """
    feed = read_feed(spark, source).withWatermark("effective_at", allowance)
    events = feed.dropDuplicates(["update_id", "effective_at"]).where(F.col("customer_status").isNotNull())
    counts = events.groupBy(F.window("effective_at", "1 day").alias("w"), "customer_status").agg(
        F.count(F.lit(1)).alias("n_updates")
    )
    target = KeyedTable(spark, table, DAILY_COUNTS_SCHEMA, ["day", "customer_status"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(utc_day(F.col("w.start")).alias("day"), "customer_status", "n_updates")
        target.upsert(batch_id, rows)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(apply)
    return _trigger(writer, available_now).start()


def closed_daily_counts(
    spark: SparkSession, source: str, sink: str, checkpoint: str, allowance: str = "48 hours", available_now: bool = True
) -> StreamingQuery:
    """Append each (day, status) count once, when the watermark closes the day.

    This is the append-only twin of ``daily_status_counts``: a day appears only after the
    latest event time has moved the allowance past its end, and is never rewritten.
    """
    feed = read_feed(spark, source).withWatermark("effective_at", allowance)
    events = feed.dropDuplicates(["update_id", "effective_at"]).where(F.col("customer_status").isNotNull())
    counts = events.groupBy(F.window("effective_at", "1 day").alias("w"), "customer_status").agg(
        F.count(F.lit(1)).alias("n_updates")
    )
    rows = counts.select(utc_day(F.col("w.start")).alias("day"), "customer_status", "n_updates")
    writer = rows.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now).start()


def closed_days(
    spark: SparkSession, source: str, sink: str, checkpoint: str, allowance: str = "48 hours", available_now: bool = True
) -> StreamingQuery:
    """Append each UTC day with its number of valid events once, when the watermark closes it."""
    feed = read_feed(spark, source).where(F.col("customer_status").isNotNull()).withWatermark("effective_at", allowance)
    events = feed.dropDuplicates(["update_id", "effective_at"])
    counts = events.groupBy(F.window("effective_at", "1 day").alias("w")).agg(F.count(F.lit(1)).alias("n_updates"))
    rows = counts.select(utc_day(F.col("w.start")).alias("day"), "n_updates")
    writer = rows.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now).start()
