"""Structured Streaming jobs over snapshot files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlab.functions.expressions import safe_ratio
from churnlab.operators.cleaning import typed_snapshot
from churnlab.plans.modelling import score_customers
from churnlab.schema import SCORING_SCHEMA, SNAPSHOT_SCHEMA
from churnlab.sources.models import load_forest
from churnlab.streaming.tables import KeyedTable

CITY_COUNTS_SCHEMA = "city string, n_rows bigint, customers bigint, churned bigint, churn_rate double"


def read_snapshot_stream(spark: SparkSession, source: str, schema=SNAPSHOT_SCHEMA, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def city_churn_counts(spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running rows, distinct customers and churn per city; each micro-batch upserts the cities it changed.

    Streaming has no distinct count, so the stream is unioned with its own de-duplicated
    (city, customer) stream: raw rows add to rows and churn, first sightings add one
    customer. State is the set of (city, customer) keys plus one aggregate per city.
    """
    rows = read_snapshot_stream(spark, source)
    raw = rows.select("city", F.lit(1).alias("_r"), F.col("churn_value").cast("long").alias("_c"), F.lit(0).alias("_u"))
    firsts = rows.dropDuplicates(["city", "customer_id"]).select(
        "city", F.lit(0).alias("_r"), F.lit(0).cast("long").alias("_c"), F.lit(1).alias("_u")
    )
    counts = raw.unionByName(firsts).groupBy("city").agg(
        F.sum("_r").cast("long").alias("n_rows"),
        F.sum("_u").cast("long").alias("customers"),
        F.sum("_c").cast("long").alias("churned"),
    )
    target = KeyedTable(spark, table, CITY_COUNTS_SCHEMA, ["city"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("city", "n_rows", "customers", "churned", safe_ratio("churned", "customers").alias("churn_rate"))
        target.upsert(batch_id, changed)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(apply)
    return _trigger(writer, available_now).start()


def score_new_customers(
    spark: SparkSession, source: str, model_dir: str, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Score arriving scoring-snapshot rows with the stored forest and encodings.

    The model is loaded once and never refitted in the stream. Rows are cleaned as the
    batch job cleans them; an exact repeat of a row already seen is dropped, so each
    customer's probability is appended once, also across restarts.
    """
    model, encoder = load_forest(spark, model_dir)
    rows = typed_snapshot(read_snapshot_stream(spark, source, SCORING_SCHEMA))
    clean = rows.na.drop(how="any").dropDuplicates(rows.columns)
    scores = score_customers(model, encoder, clean)
    writer = scores.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now).start()
