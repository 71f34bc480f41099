"""Readers for the snapshot tables and a CSV export of them."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnlab.schema import SCORING_SCHEMA, SNAPSHOT_SCHEMA, STATUS_UPDATE_SCHEMA, ZIP_POPULATION_SCHEMA

DECLARED_SCHEMAS: dict[str, T.StructType] = {
    "churn_snapshot": SNAPSHOT_SCHEMA,
    "scoring_snapshot": SCORING_SCHEMA,
    "status_updates": STATUS_UPDATE_SCHEMA,
    "zip_population": ZIP_POPULATION_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir`` with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_declared(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table by its declared schema, never by inference."""
    return spark.read.schema(DECLARED_SCHEMAS[name]).parquet(table_path(data_dir, name))


# CSV dialect of the raw export: header line, RFC 4180 quoting with doubled quotes,
# NULL as an empty unquoted field, empty text as "", spaces kept verbatim.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}


# What an empty field stands for differs by direction: Spark writes these values as they are, but when
# reading puts them in place of unquoted and quoted empty fields, and takes the first for NULL.
WRITTEN_EMPTY = {"nullValue": "", "emptyValue": '""'}
READ_EMPTY = {"nullValue": "\0", "emptyValue": ""}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV text, one file with a header per partition; quotes only where needed."""
    options = {k: v for k, v in CSV_OPTIONS.items() if k not in ("multiLine", "encoding")}
    df.write.options(**options, **WRITTEN_EMPTY, quoteAll="false").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV text with a header; infer types only when no schema is given.

    Inference costs a full extra pass; production reads pass the schema kept from a first read.
    """
    reader = spark.read.options(**CSV_OPTIONS, **READ_EMPTY)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)


def save_schema(spark: SparkSession, schema: T.StructType, path: str) -> None:
    """Keep an inferred schema as JSON text on the shared file system for later declared reads."""
    spark.createDataFrame([(schema.json(),)], "schema string").coalesce(1).write.mode(
        "overwrite"
    ).text(path)


def load_schema(spark: SparkSession, path: str) -> T.StructType:
    return T.StructType.fromJson(json.loads(spark.read.text(path).first()[0]))
