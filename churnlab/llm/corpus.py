"""Shared helpers of the corpus jobs: table reading, written intermediate tables, Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from churnlab.session import shared_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def work_folder(spark: SparkSession, job: str) -> str:
    """URI of a new folder for one run of ``job``, below the checkpoint folder all machines share."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = "file:///" + base[len("file:") :].lstrip("/")
    return f"{base.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: cuts the lineage, survives lost executors."""
    spark = df.sparkSession
    path = work_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stream_rows(
    df: DataFrame, columns: list[str], schema: str, rows: Callable[[Iterator[list[list]]], Iterator[tuple]], batch: int
) -> DataFrame:
    """Run ``rows`` over a partition's Arrow batches, one list per column; it yields output tuples.

    Output is sent on every ``batch`` rows, so that a task which yields many rows stays small in memory.
    """
    out_schema = df.sparkSession.createDataFrame([], schema).schema
    arrow = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = rows([c.to_pylist() for c in b.columns] for b in batches)
        while part := list(islice(found, batch)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), arrow)], schema=arrow)

    return df.select(*columns).mapInArrow(run, out_schema)


def map_rows(
    df: DataFrame, columns: list[str], schema: str, rows: Callable[[list[list]], Iterator[tuple]], batch: int = 20_000
) -> DataFrame:
    """Run ``rows`` over each Arrow batch of ``columns``; it gets one list per column."""
    return stream_rows(df, columns, schema, lambda batches: chain.from_iterable(map(rows, batches)), batch)


def map_groups(
    df: DataFrame, keys: list[str], schema: str, rows: Callable[[tuple, dict[str, list]], Iterator[tuple]]
) -> DataFrame:
    """Run ``rows`` per group of equal ``keys``, which must be small enough for one task's memory.

    Rows are sorted within partitions and groups are cut while streaming, which costs much less per
    group than a grouped pandas function.
    """
    names = df.columns

    def run(columns: Iterator[list[list]]) -> Iterator[tuple]:
        at = [names.index(k) for k in keys]
        current, held = None, []
        for batch in columns:
            for row in zip(*batch):
                key = tuple(row[i] for i in at)
                if key != current and held:
                    yield from rows(current, dict(zip(names, map(list, zip(*held)))))
                    held = []
                current = key
                held.append(row)
        if held:
            yield from rows(current, dict(zip(names, map(list, zip(*held)))))

    ordered = df.repartition(*keys).sortWithinPartitions(*keys)
    return stream_rows(ordered, names, schema, run, 20_000)
