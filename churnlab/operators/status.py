"""Customer status feed: validation, latest status per customer and merging into a table.

A customer's latest update is the greatest (effective_at, update_id); it is found with a
max over a struct, which combines map-side, so a customer with a large share of the
feed never gathers its rows in one task. Redelivered events repeat the whole row, so they
cannot change a maximum and need no de-duplication there; counts de-duplicate by
update_id first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.functions.expressions import normalize_key

LATE_HOURS = 48
MICROS_PER_HOUR = 3_600_000_000
STATUS_COLUMNS = ["customer_id", "customer_status", "churn_value", "last_update_id", "updated_at"]


def normalized_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with customer_id trimmed and upper-cased for matching."""
    return feed.withColumn("customer_id", normalize_key("customer_id"))


def valid_updates(feed: DataFrame) -> DataFrame:
    """Normalized feed rows that carry a status."""
    return normalized_feed(feed).where(F.col("customer_status").isNotNull())


def latest_updates(feed: DataFrame) -> DataFrame:
    """Per customer, its latest valid update: greatest effective_at, then greatest update_id."""
    valid = valid_updates(feed)
    latest = F.max(
        F.struct(
            "effective_at", "update_id", "customer_status", "churn_value", "churn_category", "churn_reason",
            "satisfaction_score",
        )
    )
    return valid.groupBy("customer_id").agg(latest.alias("_l")).select(
        "customer_id",
        F.col("_l.customer_status").alias("customer_status"),
        F.col("_l.churn_value").alias("churn_value"),
        F.col("_l.churn_category").alias("churn_category"),
        F.col("_l.churn_reason").alias("churn_reason"),
        F.col("_l.satisfaction_score").alias("satisfaction_score"),
        F.col("_l.update_id").alias("last_update_id"),
        F.col("_l.effective_at").alias("updated_at"),
    )


def snapshot_status(snapshot: DataFrame) -> DataFrame:
    """Status table from the snapshot: one row per customer, the greatest status and value."""
    return snapshot.groupBy("customer_id").agg(
        F.max("customer_status").alias("customer_status"),
        F.max("churn_value").alias("churn_value"),
        F.lit(None).cast("long").alias("last_update_id"),
        F.lit(None).cast("timestamp").alias("updated_at"),
    )


def merge_status(table: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the feed's latest updates into a status table keyed by customer_id.

    A row takes the feed's latest update when that is later, by (effective_at, update_id),
    than the update it already holds; merging the same feed twice changes nothing.
    Customers absent from the table are not added (see ``unknown_updates``).
    """
    latest = latest_updates(feed).select(
        "customer_id",
        F.col("customer_status").alias("_s"),
        F.col("churn_value").alias("_v"),
        F.col("last_update_id").alias("_u"),
        F.col("updated_at").alias("_t"),
    )
    joined = table.join(latest, "customer_id", "left")
    newer = F.col("_t").isNotNull() & (
        F.col("updated_at").isNull() | (F.struct("_t", "_u") > F.struct("updated_at", "last_update_id"))
    )
    return joined.select(
        "customer_id",
        F.when(newer, F.col("_s")).otherwise(F.col("customer_status")).alias("customer_status"),
        F.when(newer, F.col("_v")).otherwise(F.col("churn_value")).alias("churn_value"),
        F.when(newer, F.col("_u")).otherwise(F.col("last_update_id")).alias("last_update_id"),
        F.when(newer, F.col("_t")).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def unknown_updates(table: DataFrame, feed: DataFrame) -> DataFrame:
    """Normalized feed rows whose customer is not in the status table."""
    return normalized_feed(feed).join(table.select("customer_id"), "customer_id", "left_anti")


def transitions(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """Customers per (snapshot status, latest feed status) for customers with a valid update."""
    base = snapshot.groupBy("customer_id").agg(F.max("customer_status").alias("from_status"))
    latest = latest_updates(feed).select("customer_id", F.col("customer_status").alias("to_status"))
    return base.join(latest, "customer_id").groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("customers"))


def delay_micros() -> Column:
    return F.unix_micros("ingested_at") - F.unix_micros("effective_at")


def late_updates(feed: DataFrame, hours: int = LATE_HOURS) -> DataFrame:
    """One row per event that arrived more than ``hours`` after it took effect."""
    late = feed.where(delay_micros() > F.lit(hours * MICROS_PER_HOUR))
    return late.dropDuplicates(["update_id"]).select(
        "update_id", "customer_id", "effective_at", "ingested_at",
        (delay_micros() / F.lit(float(MICROS_PER_HOUR))).alias("delay_hours"),
    )


def quarantine(feed: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Events that cannot be applied, with the rules each breaks, one row per update_id."""
    known = snapshot.select("customer_id").distinct().withColumn("_known", F.lit(True))
    rows = normalized_feed(feed).join(known, "customer_id", "left")
    status = F.col("customer_status")
    churned = status == "Churned"
    issues = F.array_compact(
        F.array(
            F.when(F.col("_known").isNull(), F.lit("unknown_customer")),
            F.when(status.isNull(), F.lit("missing_status")),
            F.when(status.isNotNull() & ~F.coalesce(churned == (F.col("churn_value") == 1), F.lit(False)), F.lit("bad_churn_value")),
            F.when(
                (F.col("churn_category").isNotNull() | F.col("churn_reason").isNotNull()) & ~F.coalesce(churned, F.lit(False)),
                F.lit("reason_without_churn"),
            ),
        )
    )
    flagged = rows.select("update_id", "customer_id", issues.alias("issues")).where(F.size("issues") > 0)
    return flagged.dropDuplicates(["update_id"])


def status_history(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per period in which a customer's status stayed the same, from the snapshot on.

    Updates without ``effective_at`` have no place in time and are left out, as are customers
    missing from the snapshot.
    """
    start = snapshot.groupBy("customer_id").agg(F.max("customer_status").alias("customer_status"))
    last_word = F.max(F.struct("update_id", "customer_status")).alias("_u")
    moves = valid_updates(feed).where(F.col("effective_at").isNotNull()).groupBy("customer_id", "effective_at").agg(last_word)
    moves = moves.join(start, "customer_id", "left_semi").select(
        "customer_id", F.col("_u.customer_status").alias("customer_status"), F.col("effective_at").alias("valid_from")
    )
    steps = start.withColumn("valid_from", F.lit(None).cast("timestamp")).unionByName(moves)
    in_time = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("valid_from"))
    before = F.lag("customer_status").over(in_time)
    marked = steps.withColumn("_new", F.col("valid_from").isNull() | ~F.col("customer_status").eqNullSafe(before))
    valid_to = F.lead("valid_from").over(in_time)
    return marked.where("_new").select(
        "customer_id", F.row_number().over(in_time).alias("period"), "customer_status", "valid_from",
        valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"),
    )
