"""Status-feed jobs and snapshot drift, each with DuckDB reference SQL where it is exact."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from churnlab.operators import drift as D
from churnlab.operators import status as ST
from churnlab.session import run_dir
from churnlab.sources.tables import read_table

DRIFT_NUMERIC = ["monthly_charges", "tenure_months", "cltv", "churn_score"]
DRIFT_CATEGORICAL = ["contract", "payment_method", "internet_type", "offer"]


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "status_updates")


def _snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "churn_snapshot")


def write_status_table(spark: SparkSession, table: DataFrame, feed: DataFrame, out_dir: str) -> tuple[str, str]:
    """Merge the feed into ``table`` and write the new table and the unknown-customer rows."""
    merged_path = os.path.join(out_dir, "customer_status")
    unknown_path = os.path.join(out_dir, "unknown_updates")
    ST.merge_status(table, feed).write.mode("overwrite").parquet(merged_path)
    ST.unknown_updates(table, feed).write.mode("overwrite").parquet(unknown_path)
    return merged_path, unknown_path


def apply_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer status table after merging the feed into the snapshot statuses."""
    out = run_dir(spark, "apply_status_updates")
    table = ST.snapshot_status(_snapshot(spark, data_dir))
    merged, _ = write_status_table(spark, table, _feed(spark, data_dir), out)
    return spark.read.parquet(merged).select(*ST.STATUS_COLUMNS)


SQL_NORMALIZED_FEED = (
    "f AS (SELECT update_id, upper(trim(customer_id)) AS customer_id, effective_at, ingested_at, customer_status, "
    "churn_value, churn_category, churn_reason, satisfaction_score FROM status_updates)"
)
SQL_LATEST = (
    "latest AS (SELECT customer_id, x.s, x.v, x.t, x.u FROM (SELECT customer_id, "
    "arg_max({'s': customer_status, 'v': churn_value, 't': effective_at, 'u': update_id}, (effective_at, update_id)) AS x "
    "FROM f WHERE customer_status IS NOT NULL GROUP BY customer_id))"
)

APPLY_STATUS_UPDATES_SQL = (
    f"WITH {SQL_NORMALIZED_FEED}, {SQL_LATEST}, "
    "snap AS (SELECT customer_id, max(customer_status) AS s, max(churn_value) AS v FROM churn_snapshot GROUP BY customer_id) "
    "SELECT snap.customer_id, CASE WHEN latest.t IS NOT NULL THEN latest.s ELSE snap.s END AS customer_status, "
    "CASE WHEN latest.t IS NOT NULL THEN latest.v ELSE snap.v END AS churn_value, "
    "latest.u AS last_update_id, latest.t AS updated_at "
    "FROM snap LEFT JOIN latest ON snap.customer_id = latest.customer_id"
)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers moving from their snapshot status to their latest feed status."""
    return ST.transitions(_snapshot(spark, data_dir), _feed(spark, data_dir))


STATUS_TRANSITIONS_SQL = (
    f"WITH {SQL_NORMALIZED_FEED}, {SQL_LATEST}, "
    "snap AS (SELECT customer_id, max(customer_status) AS s FROM churn_snapshot GROUP BY customer_id) "
    "SELECT snap.s AS from_status, latest.s AS to_status, count(*) AS customers "
    "FROM snap JOIN latest ON snap.customer_id = latest.customer_id GROUP BY snap.s, latest.s"
)


def late_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events ingested more than 48 hours after they took effect."""
    return ST.late_updates(_feed(spark, data_dir))


LATE_STATUS_UPDATES_SQL = (
    "SELECT DISTINCT update_id, customer_id, effective_at, ingested_at, "
    "(epoch_us(ingested_at) - epoch_us(effective_at)) / 3600000000.0 AS delay_hours "
    "FROM status_updates WHERE epoch_us(ingested_at) - epoch_us(effective_at) > 48 * 3600000000"
)


def status_update_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed events that cannot be applied, written to a side table and read back."""
    out = os.path.join(run_dir(spark, "status_update_quarantine"), "quarantine")
    ST.quarantine(_feed(spark, data_dir), _snapshot(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


STATUS_UPDATE_QUARANTINE_SQL = (
    f"WITH {SQL_NORMALIZED_FEED}, known AS (SELECT DISTINCT customer_id FROM churn_snapshot), "
    "q AS (SELECT DISTINCT f.update_id, f.customer_id, list_filter(["
    "CASE WHEN known.customer_id IS NULL THEN 'unknown_customer' END, "
    "CASE WHEN f.customer_status IS NULL THEN 'missing_status' END, "
    "CASE WHEN f.customer_status IS NOT NULL AND NOT coalesce((f.customer_status = 'Churned') = (f.churn_value = 1), false) "
    "THEN 'bad_churn_value' END, "
    "CASE WHEN (f.churn_category IS NOT NULL OR f.churn_reason IS NOT NULL) AND NOT coalesce(f.customer_status = 'Churned', false) "
    "THEN 'reason_without_churn' END], lambda x: x IS NOT NULL) AS issues "
    "FROM f LEFT JOIN known ON f.customer_id = known.customer_id) "
    "SELECT update_id, customer_id, issues FROM q WHERE len(issues) > 0"
)


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of key features from the labelled to the scoring snapshot."""
    base = _snapshot(spark, data_dir)
    new = read_table(spark, data_dir, "scoring_snapshot")
    return D.psi(base, new, DRIFT_NUMERIC, DRIFT_CATEGORICAL)


def _sql_bins(table: str, side: str) -> str:
    parts = [
        f"SELECT '{c}' AS feature, CAST((SELECT count(*) FROM cuts k WHERE k.feature = '{c}' AND k.cut <= CAST(t.{c} AS DOUBLE)) "
        f"AS VARCHAR) AS bin, '{side}' AS side FROM {table} t WHERE t.{c} IS NOT NULL "
        f"UNION ALL SELECT '{c}', NULL, '{side}' FROM {table} t WHERE t.{c} IS NULL"
        for c in DRIFT_NUMERIC
    ]
    parts += [f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS bin, '{side}' AS side FROM {table}" for c in DRIFT_CATEGORICAL]
    return " UNION ALL ".join(parts)


SNAPSHOT_DRIFT_SQL = (
    "WITH l AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM churn_snapshot WHERE {c} IS NOT NULL" for c in DRIFT_NUMERIC
    )
    + "), r AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS rn, "
    "count(*) OVER (PARTITION BY feature) AS n FROM l), "
    "cuts AS (SELECT DISTINCT feature, value AS cut FROM r WHERE "
    + " OR ".join(f"rn = ({k} * n + 9) // 10" for k in range(1, 10))
    + f"), bins AS ({_sql_bins('churn_snapshot', 'b')} UNION ALL {_sql_bins('scoring_snapshot', 's')}), "
    "c AS (SELECT feature, bin, count(*) FILTER (WHERE side = 'b') AS nb, count(*) FILTER (WHERE side = 's') AS ns "
    "FROM bins GROUP BY feature, bin), "
    "t AS (SELECT feature, sum(nb) AS tb, sum(ns) AS ts FROM c GROUP BY feature), "
    "sh AS (SELECT c.feature, greatest(0.0001, nb / tb) AS b, greatest(0.0001, ns / ts) AS s FROM c JOIN t ON c.feature = t.feature) "
    "SELECT feature, sum((s - b) * ln(s / b)) AS psi FROM sh GROUP BY feature"
)


def build_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every customer's status periods, for reports as of any point in time."""
    path = os.path.join(run_dir(spark, "build_status_history"), "status_history")
    ST.status_history(_snapshot(spark, data_dir), _feed(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


BUILD_STATUS_HISTORY_SQL = f"""
WITH {SQL_NORMALIZED_FEED}, snap AS (
  SELECT customer_id, max(customer_status) AS s FROM churn_snapshot GROUP BY customer_id
), steps AS (
  SELECT customer_id, s, NULL AS t FROM snap
  UNION ALL
  SELECT customer_id, arg_max(customer_status, update_id), effective_at FROM f SEMI JOIN snap USING (customer_id)
  WHERE customer_status IS NOT NULL AND effective_at IS NOT NULL GROUP BY customer_id, effective_at
), marked AS (
  SELECT *, lag(s) OVER (PARTITION BY customer_id ORDER BY t NULLS FIRST) AS before FROM steps
)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS period, s AS customer_status, t AS valid_from,
       lead(t) OVER w AS valid_to, lead(t) OVER w IS NULL AS is_current
FROM marked WHERE t IS NULL OR s IS DISTINCT FROM before
WINDOW w AS (PARTITION BY customer_id ORDER BY t NULLS FIRST)
"""
