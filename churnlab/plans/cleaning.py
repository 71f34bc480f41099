"""Profiling, cleaning and ingest jobs over the raw snapshot of a data folder.

Reference SQL for DuckDB sits beside each job; statements that need one clause per
column are generated from the snapshot layout.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.operators import cleaning as C
from churnlab.plans.reporting import SQL_DECIMAL, SQL_TOTAL_CHARGES
from churnlab.schema import SNAPSHOT_COLUMNS, UNINFORMATIVE_COLUMNS
from churnlab.session import run_dir
from churnlab.sources.tables import load_schema, read_csv, read_declared, read_table, save_schema

NAMES = [n for n, _ in SNAPSHOT_COLUMNS]
STRINGS = [n for n, t in SNAPSHOT_COLUMNS if isinstance(t, T.StringType)]
DOUBLES = [n for n, t in SNAPSHOT_COLUMNS if isinstance(t, T.DoubleType)]
SQL_TYPES = {"string": "VARCHAR", "int": "INTEGER", "double": "DOUBLE", "bigint": "BIGINT"}


def _snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "churn_snapshot")


def _sql_blank(c: str) -> str:
    return f"({c} IS NULL OR regexp_full_match({c}, ' *'))"


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (NULL or blank text) per snapshot column."""
    return C.missing_profile(_snapshot(spark, data_dir))


MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_sql_blank(c) if c in STRINGS else c + ' IS NULL'}) AS n_missing "
    "FROM churn_snapshot"
    for c in NAMES
)


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-valued snapshot columns and their value."""
    return C.constant_columns(_snapshot(spark, data_dir))


CONSTANT_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CASE WHEN count({c}) > 0 THEN CAST(min({c}) AS VARCHAR) END AS value "
    f"FROM churn_snapshot HAVING count({c}) = 0 OR (count({c}) = count(*) AND min({c}) = max({c}))"
    for c in NAMES
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, blanks and distinct values per snapshot column."""
    return C.column_profile(_snapshot(spark, data_dir))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t.simpleString()}' AS data_type, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    + (
        f"count(*) FILTER (WHERE regexp_full_match({c}, ' *')) AS n_blank, "
        if isinstance(t, T.StringType)
        else "CAST(NULL AS BIGINT) AS n_blank, "
    )
    + f"count(DISTINCT {c}) AS n_distinct FROM churn_snapshot"
    for c, t in SNAPSHOT_COLUMNS
)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """total_charges text beside its numeric reading."""
    return C.coerce_numeric(_snapshot(spark, data_dir))


COERCE_NUMERIC_SQL = f"""
SELECT customer_id, total_charges AS total_charges_text, {SQL_TOTAL_CHARGES} AS total_charges FROM churn_snapshot
"""


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows equal outside the customer key collapsed to the smallest key."""
    return C.deduplicate(_snapshot(spark, data_dir))


_OTHERS = [c for c in NAMES if c != "customer_id"]
DEDUPLICATE_SQL = (
    f"SELECT min(customer_id) AS customer_id, {', '.join(_OTHERS)} FROM churn_snapshot GROUP BY {', '.join(_OTHERS)}"
)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows with no NULL or NaN outside the churn reason fields."""
    return C.drop_incomplete(_snapshot(spark, data_dir))


DROP_INCOMPLETE_SQL = "SELECT * FROM churn_snapshot WHERE " + " AND ".join(
    [f"{c} IS NOT NULL" for c in NAMES if c not in ("churn_category", "churn_reason")]
    + [f"NOT isnan({c})" for c in DOUBLES]
)

_CLEAN_COLS = [c for c in NAMES if c not in UNINFORMATIVE_COLUMNS]
_CLEAN_DOUBLES = [c for c in _CLEAN_COLS if c in DOUBLES or c == "total_charges"]
SQL_TYPED = "SELECT " + ", ".join(
    f"{SQL_TOTAL_CHARGES} AS total_charges" if c == "total_charges" else c for c in _CLEAN_COLS
) + " FROM churn_snapshot"
SQL_COMPLETE = " AND ".join([f"{c} IS NOT NULL" for c in _CLEAN_COLS] + [f"NOT isnan({c})" for c in _CLEAN_DOUBLES])

CLEAN_SNAPSHOT_SQL = f"SELECT DISTINCT * FROM ({SQL_TYPED}) t WHERE {SQL_COMPLETE}"


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each cleaning stage."""
    return C.cleaning_audit(_snapshot(spark, data_dir))


CLEANING_AUDIT_SQL = f"""
SELECT 'raw' AS stage, count(*) AS n_rows FROM churn_snapshot
UNION ALL SELECT 'distinct', count(*) FROM (SELECT DISTINCT * FROM ({SQL_TYPED}) t) d
UNION ALL SELECT 'clean', count(*) FROM ({CLEAN_SNAPSHOT_SQL}) c
"""


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer keys on several rows, with versions and differing columns."""
    return C.conflicting_duplicates(_snapshot(spark, data_dir))


_SORTED_OTHERS = sorted(_OTHERS)
CONFLICTING_DUPLICATES_SQL = (
    "WITH v AS (SELECT customer_id, "
    + ", ".join(_SORTED_OTHERS)
    + ", count(*) AS n FROM churn_snapshot GROUP BY ALL), "
    "k AS (SELECT customer_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions, ["
    + ", ".join(
        f"CASE WHEN (count({c}) > 0 AND count({c}) < count(*)) OR min({c}) <> max({c}) THEN '{c}' END"
        for c in _SORTED_OTHERS
    )
    + "] AS flags FROM v GROUP BY customer_id) "
    "SELECT customer_id, n_rows, n_versions, list_filter(flags, lambda x: x IS NOT NULL) AS differing_columns "
    "FROM k WHERE n_rows > 1"
)


def lat_long_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of the lat_long text with the coordinate columns."""
    return C.lat_long_check(_snapshot(spark, data_dir))


_SQL_NUMBER = "[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)"
_SQL_LAT_LONG = f"'({_SQL_NUMBER}) *, *({_SQL_NUMBER})'"
LAT_LONG_CHECK_SQL = f"""
WITH o AS (
  SELECT CASE
    WHEN lat_long IS NULL OR latitude IS NULL OR longitude IS NULL THEN 'missing'
    WHEN NOT regexp_full_match(lat_long, {_SQL_LAT_LONG}) THEN 'unparseable'
    WHEN abs(CAST(regexp_extract(lat_long, {_SQL_LAT_LONG}, 1) AS DOUBLE) - latitude) <= 1e-6
     AND abs(CAST(regexp_extract(lat_long, {_SQL_LAT_LONG}, 2) AS DOUBLE) - longitude) <= 1e-6 THEN 'match'
    ELSE 'mismatch' END AS outcome
  FROM churn_snapshot
)
SELECT outcome, count(*) AS n_rows FROM o GROUP BY outcome
"""


def write_clean_snapshot(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the cleaned snapshot and its row-count audit; returns the two table paths."""
    raw = read_declared(spark, data_dir, "churn_snapshot")
    clean_path = os.path.join(out_dir, "clean_snapshot")
    audit_path = os.path.join(out_dir, "cleaning_audit")
    C.clean_snapshot(raw).write.mode("overwrite").parquet(clean_path)
    C.cleaning_audit(raw).write.mode("overwrite").parquet(audit_path)
    return {"clean": clean_path, "audit": audit_path}


def clean_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling-ready customer rows, written to a run folder and read back."""
    paths = write_clean_snapshot(spark, data_dir, run_dir(spark, "clean_snapshot"))
    return spark.read.parquet(paths["clean"])


def write_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Read by the declared schema, flag broken rows, and write typed and quarantined rows.

    One pass writes both tables as partitions of one folder: table=typed holds the valid
    rows, table=quarantine the rows with issues. Returns a (table, n_rows) count report.
    """
    raw = read_declared(spark, data_dir, "churn_snapshot")
    checked = C.validate_snapshot(raw)
    path = os.path.join(out_dir, "snapshot_checked")
    target = F.when(F.col("valid"), F.lit("typed")).otherwise(F.lit("quarantine"))
    checked.withColumn("table", target).write.mode("overwrite").partitionBy("table").parquet(path)
    return spark.read.parquet(path).groupBy("table").agg(F.count(F.lit(1)).alias("n_rows"))


def ingest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """All snapshot rows as written by the ingest job: typed, with issues and validity."""
    out = run_dir(spark, "ingest_snapshot")
    write_ingest(spark, data_dir, out).collect()
    written = spark.read.parquet(os.path.join(out, "snapshot_checked"))
    return written.select(*NAMES, "issues", "valid")


INGEST_SNAPSHOT_SQL = (
    "WITH f AS (SELECT *, list_filter(["
    "CASE WHEN NOT coalesce(regexp_full_match(customer_id, '[0-9]{4}-[A-Z]{5}'), false) THEN 'bad_customer_id' END, "
    "CASE WHEN NOT coalesce(churn_value IN (0, 1), false) "
    "OR NOT coalesce((churn_label = 'Yes') = (churn_value = 1), false) "
    "OR NOT coalesce((customer_status = 'Churned') = (churn_value = 1), false) THEN 'bad_label' END, "
    "CASE WHEN NOT (total_charges IS NULL OR regexp_full_match(total_charges, ' *')) "
    f"AND NOT regexp_full_match(trim(total_charges), {SQL_DECIMAL}) THEN 'bad_total_charges' END"
    "], lambda x: x IS NOT NULL) AS issues FROM churn_snapshot) "
    "SELECT "
    + ", ".join(f"{SQL_TOTAL_CHARGES} AS total_charges" if c == "total_charges" else c for c in NAMES)
    + ", issues, len(issues) = 0 AS valid FROM f"
)


def csv_schema_report(spark: SparkSession, csv_path: str, schema_path: str) -> DataFrame:
    """Infer the types of a CSV export, keep the schema, and list (position, column_name, inferred_type).

    Inference reads the whole export once; the kept schema lets every later read of the
    same export declare its types instead.
    """
    inferred = read_csv(spark, csv_path).schema
    save_schema(spark, inferred, schema_path)
    kept = load_schema(spark, schema_path)
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(kept.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, inferred_type string")


def read_csv_export(spark: SparkSession, csv_path: str, schema_path: str) -> DataFrame:
    """Read a CSV export with the schema kept by ``csv_schema_report``."""
    return read_csv(spark, csv_path, load_schema(spark, schema_path))
