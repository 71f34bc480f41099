"""Profiling and cleaning of the raw customer snapshot.

Profiles are single aggregations over the whole table (one scan, partial aggregation
map-side). Cleaning is a typed projection, one full-row shuffle for de-duplication and a
filter; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.functions.expressions import (
    CUSTOMER_ID_LENGTH,
    CUSTOMER_ID_PATTERN,
    DECIMAL_PATTERN,
    is_blank,
    parse_decimal,
    plain_number_text,
)
from churnlab.schema import UNINFORMATIVE_COLUMNS

BROADCAST_KEYS = 2_000_000  # repeated keys that every task may hold, 8 bytes each


def _is_string(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.StringType)


def _is_fractional(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def missing_profile(df: DataFrame) -> DataFrame:
    """Rows per column that are NULL or, for text, empty or only spaces; NaN is not missing."""
    counts = df.agg(
        *[
            F.count_if(is_blank(c) if _is_string(df, c) else F.col(c).isNull()).alias(c)
            for c in df.columns
        ]
    )
    return counts.unpivot([], df.columns, "column_name", "n_missing")


def _as_text(df: DataFrame, name: str, c: Column) -> Column:
    if _is_string(df, name):
        return c
    if _is_fractional(df, name):
        return plain_number_text(c)
    return c.cast("string")


def constant_columns(df: DataFrame) -> DataFrame:
    """Columns holding one value on every row, NULL counting as a value of its own."""
    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[
            F.struct(
                F.count(c).alias("n"), F.min(c).alias("lo"), F.max(c).alias("hi")
            ).alias(c)
            for c in df.columns
        ],
    )
    entries = []
    for c in df.columns:
        s = F.col(c)
        all_null = s["n"] == 0
        single = all_null | ((s["n"] == F.col("_rows")) & (s["lo"] == s["hi"]))
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.when(~all_null, _as_text(df, c, s["lo"])).alias("value"),
                single.alias("single"),
            )
        )
    exploded = stats.select(F.explode(F.array(*entries)).alias("_e"))
    return exploded.where(F.col("_e.single")).select("_e.column_name", "_e.value")


def column_profile(df: DataFrame) -> DataFrame:
    """Type, rows, NULLs, blanks (text only) and exact distinct non-NULL values per column.

    NULL and blank counts come from one aggregate. Distinct values come from a long
    (column, value) table collapsed map-side, so no row is copied once per distinct
    aggregate. Values are compared as text, and zero and NaN are normalised first, so they
    compare as Spark's grouping compares them.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        blank = F.count_if(F.col(c).rlike("^ *\\z")) if _is_string(df, c) else F.lit(None).cast("long")
        aggs.append(F.struct(F.count_if(F.col(c).isNull()).alias("n_null"), blank.alias("n_blank")).alias(c))
    stats = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("n_rows"),
            F.col(c)["n_null"].alias("n_null"),
            F.col(c)["n_blank"].alias("n_blank"),
        )
        for c in df.columns
    ]
    nulls = stats.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")

    def text(c: str) -> Column:
        v = F.col(c)
        if _is_fractional(df, c):
            v = F.when(v == 0, F.lit(0.0)).otherwise(v)
        return v.cast("string")

    pairs = F.array(*[F.struct(F.lit(c).alias("k"), text(c).alias("v")) for c in df.columns])
    values = df.select(F.explode(pairs).alias("_p")).select("_p.k", "_p.v").where(F.col("v").isNotNull())
    distinct = values.distinct().groupBy("k").agg(F.count(F.lit(1)).alias("n_distinct"))
    joined = nulls.join(distinct, nulls["column_name"] == distinct["k"], "left")
    return joined.select(
        "column_name", "data_type", "n_rows", "n_null", "n_blank",
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
    )


def coerce_numeric(df: DataFrame, column: str = "total_charges", key: str = "customer_id") -> DataFrame:
    """The text column beside its numeric reading; blanks and bad text become NULL."""
    return df.select(key, F.col(column).alias(f"{column}_text"), parse_decimal(column).alias(column))


def deduplicate(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """One row per group of rows equal outside ``key``, keeping the smallest key."""
    others = [c for c in df.columns if c != key]
    return df.groupBy(*others).agg(F.min(key).alias(key)).select(key, *others)


def complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """True when none of ``columns`` is NULL and no double among them is NaN."""
    cond = F.lit(True)
    for c in columns:
        part = F.col(c).isNotNull()
        if _is_fractional(df, c):
            part = part & ~F.isnan(c)
        cond = cond & part
    return cond


def drop_incomplete(df: DataFrame, exempt: Sequence[str] = ("churn_category", "churn_reason")) -> DataFrame:
    """Rows with no NULL (and no NaN) outside the exempt columns; blanks are kept."""
    checked = [c for c in df.columns if c not in exempt]
    return df.na.drop(how="any", subset=checked)


def typed_snapshot(df: DataFrame) -> DataFrame:
    """Snapshot without the uninformative columns and with total_charges as a double."""
    kept = [c for c in df.columns if c not in UNINFORMATIVE_COLUMNS]
    return df.select(*[parse_decimal(c).alias(c) if c == "total_charges" else F.col(c) for c in kept])


def clean_snapshot(df: DataFrame) -> DataFrame:
    """Modelling-ready rows: typed, incomplete rows removed, one copy of equal rows.

    The completeness filter runs before the de-duplication shuffle so that dropped rows
    are never shuffled. Rows are dealt out first: few repeat another, so collapsing them where they
    are read would only hold every row of a large file in one task's memory.
    """
    rows = typed_snapshot(df).na.drop(how="any")
    return rows.repartition(*rows.columns).distinct()


def cleaning_audit(df: DataFrame) -> DataFrame:
    """Row counts raw, after de-duplication and after removing incomplete rows, in one pass."""
    typed = typed_snapshot(df)
    versions = typed.groupBy(*typed.columns).agg(F.count(F.lit(1)).alias("_n"))
    totals = versions.agg(
        F.sum("_n").cast("long").alias("raw"),
        F.count(F.lit(1)).alias("distinct"),
        F.count_if(complete(typed, typed.columns)).alias("clean"),
    )
    return totals.unpivot([], ["raw", "distinct", "clean"], "stage", "n_rows")


def conflicting_duplicates(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Keys on more than one row: rows, distinct versions and the columns that differ.

    Keys are counted first, and only rows whose key repeats are shuffled whole. Whole-row copies are then
    collapsed, so each key's second aggregation sees versions only.
    """
    others = sorted(c for c in df.columns if c != key)
    # A digest stands for the key here; two keys that share one are told apart by the row count below.
    digest = F.xxhash64(key).alias("_key")
    repeated = df.groupBy(digest).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_key").persist()
    if repeated.count() <= BROADCAST_KEYS:
        repeated = F.broadcast(repeated)
    df = df.select("*", digest).join(repeated, "_key", "left_semi").drop("_key").repartition(key)
    versions = df.groupBy(key, *others).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")]
    for c in others:
        aggs.append(
            F.struct(F.count(c).alias("n"), F.min(c).alias("lo"), F.max(c).alias("hi")).alias(c)
        )
    per_key = versions.groupBy(key).agg(*aggs).where(F.col("n_rows") > 1)
    flags = []
    for c in others:
        s = F.col(c)
        mixed_null = (s["n"] > 0) & (s["n"] < F.col("n_versions"))
        flags.append(F.when(mixed_null | (s["lo"] != s["hi"]), F.lit(c)))
    return per_key.select(key, "n_rows", "n_versions", F.array_compact(F.array(*flags)).alias("differing_columns"))


NUMBER = r"[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)"
LAT_LONG_PATTERN = rf"^({NUMBER}) *, *({NUMBER})\z"


def lat_long_check(df: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Rows per outcome of comparing the lat_long text with latitude and longitude."""
    text = F.col("lat_long")
    parsed = text.rlike(LAT_LONG_PATTERN)
    lat = F.regexp_extract(text, LAT_LONG_PATTERN, 1).cast("double")
    lon = F.regexp_extract(text, LAT_LONG_PATTERN, 2).cast("double")
    outcome = (
        F.when(text.isNull() | F.col("latitude").isNull() | F.col("longitude").isNull(), "missing")
        .when(~parsed, "unparseable")
        .when(
            (F.abs(lat - F.col("latitude")) <= tolerance) & (F.abs(lon - F.col("longitude")) <= tolerance),
            "match",
        )
        .otherwise("mismatch")
    )
    return df.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n_rows"))


def validate_snapshot(df: DataFrame) -> DataFrame:
    """Every row with total_charges typed, the rules it breaks in ``issues`` and ``valid``."""
    cid = F.col("customer_id")
    bad_id = ~F.coalesce(cid.rlike(CUSTOMER_ID_PATTERN) & (F.length(cid) == CUSTOMER_ID_LENGTH), F.lit(False))
    churned = F.col("churn_value") == 1
    agrees_label = F.coalesce((F.col("churn_label") == "Yes") == churned, F.lit(False))
    agrees_status = F.coalesce((F.col("customer_status") == "Churned") == churned, F.lit(False))
    bad_value = ~F.coalesce(F.col("churn_value").isin(0, 1), F.lit(False))
    bad_label = bad_value | ~agrees_label | ~agrees_status
    text = F.col("total_charges")
    bad_total = ~is_blank(text) & ~F.trim(text).rlike(DECIMAL_PATTERN)
    issues = F.array_compact(
        F.array(
            F.when(bad_id, F.lit("bad_customer_id")),
            F.when(bad_label, F.lit("bad_label")),
            F.when(bad_total, F.lit("bad_total_charges")),
        )
    )
    cols = [parse_decimal(c).alias(c) if c == "total_charges" else F.col(c) for c in df.columns]
    flagged = df.select(*cols, issues.alias("issues"))
    return flagged.withColumn("valid", F.size("issues") == 0)
