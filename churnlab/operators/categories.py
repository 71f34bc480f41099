"""Codes and churn rates for categories with any number of values.

The dictionary is a table and is applied by joins, so neither the driver nor a plan has to hold it. The most
frequent values have the smallest codes; these few are joined as a broadcast of fixed size, which takes every hot
key out of the join of the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.operators.features import N_FOLDS

FREQUENT = 10_000  # values joined by broadcast
SMOOTHING = 20


def count_values(df: DataFrame, value: str, fold: Column, label: str = "churn_value") -> DataFrame:
    """Rows ``m`` and churned rows ``c`` per value, each as a list with one number per fold."""
    each = df.groupBy(value, fold.alias("fold")).agg(F.count("*").alias("m"), F.count_if(F.col(label) == 1).alias("c"))
    folds = [F.sum(F.when(F.col("fold") == f, F.col(n)).otherwise(0)) for n in ("m", "c") for f in range(N_FOLDS)]
    return each.groupBy(value).agg(F.array(*folds[:N_FOLDS]).alias("m"), F.array(*folds[N_FOLDS:]).alias("c"))


def total(numbers: str) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, b: a + b)


def write_dictionary(counts: DataFrame, value: str, path: str) -> DataFrame:
    """Give values the codes 0, 1, ... by falling number of rows, ties by value, and write them to ``path``.

    Values are sorted over all tasks; each task numbers its own range and starts where the ranges before it end.
    """
    spark = counts.sparkSession
    ranged = counts.withColumn("n", total("m")).repartitionByRange(F.desc("n"), F.asc(value))
    ranged.withColumn("part", F.spark_partition_id()).write.parquet(f"{path}/ranges")
    ranges = spark.read.parquet(f"{path}/ranges")
    sizes = ranges.groupBy("part").agg(F.count("*").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("part", before.alias("start"))  # one row per range
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("n"), F.asc(value))) - 1
    coded = ranges.withColumn("place", place).join(F.broadcast(starts), "part")
    coded.select(value, (F.col("start") + F.col("place")).cast("int").alias("code"), "m", "c").write.parquet(f"{path}/dictionary")
    return spark.read.parquet(f"{path}/dictionary")


def with_dictionary(df: DataFrame, value: str, dictionary: DataFrame) -> DataFrame:
    """``df`` with the dictionary's columns, NULL for values that it lacks."""
    frequent = F.broadcast(dictionary.where(F.col("code") < FREQUENT).withColumnsRenamed({"code": "_code", "m": "_m", "c": "_c"}))
    joined = df.join(frequent, value, "left")
    found = joined.where("_code IS NOT NULL").withColumnsRenamed({"_code": "code", "_m": "m", "_c": "c"})
    rest = joined.where("_code IS NULL").select(df.columns)
    return found.unionByName(rest.join(dictionary.where(F.col("code") >= FREQUENT), value, "left"))


def encode_values(df: DataFrame, value: str, dictionary: DataFrame, fold: Column) -> DataFrame:
    """Add ``code`` and ``churn_rate`` of each row's value.

    Values without a code share the next free one. ``fold`` is a training row's fold, NULL for other rows: the rate
    leaves out the rows of that fold, so no row's own label counts. Rates of rare values lean toward the overall rate.
    """
    sums = [F.sum(F.col(n)[f]) for n in ("m", "c") for f in range(N_FOLDS)]
    size, *totals = dictionary.agg(F.count("*"), *sums).first()
    rows, churned = ([n or 0 for n in totals[at : at + N_FOLDS]] for at in (0, N_FOLDS))

    def others(numbers: Column, all_numbers: Column) -> Column:
        return all_numbers - F.coalesce(F.get(numbers, F.col("_fold")), F.lit(0))

    coded = with_dictionary(df.withColumn("_fold", fold), value, dictionary)
    known = [F.coalesce(others(F.col(n), total(n)), F.lit(0)) for n in ("m", "c")]
    overall = [others(F.array(*map(F.lit, ns)), F.lit(sum(ns))) for ns in (rows, churned)]
    rate = F.try_divide(overall[1], overall[0])
    smoothed = F.when(known[0] == 0, rate).otherwise((known[1] + SMOOTHING * rate) / (known[0] + SMOOTHING))
    code = F.coalesce("code", F.lit(size).cast("int"))
    return coded.select(*df.columns, code.alias("code"), smoothed.alias("churn_rate"))
