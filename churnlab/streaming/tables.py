"""A Parquet table that a stream upserts by key, rewriting only what a micro-batch touches.

Plain Parquet has no MERGE. Rows are dealt into parts by a hash of their keys. A micro-batch writes the parts that
hold its keys to a new folder and then logs them; readers take the newest logged folder of every part. A batch
that is replayed after a failure finds itself in the log and changes nothing. With a table format that supports
MERGE INTO, ``upsert`` would be that statement.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTS = 32


class KeyedTable:
    """Table with one row per ``keys`` below ``path``. Keys may be NULL.

    Folders that this object wrote are deleted once newer ones have replaced them twice, so that readers can finish.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: Sequence[str] = (), parts: int = PARTS):
        self.spark, self.path, self.schema, self.keys, self.parts = spark, path, schema, list(keys), parts
        self.log = os.path.join(path, "_commits")
        self._written: dict[int, list[str]] = {}

    def _newest(self) -> dict[int, tuple[int, str]]:
        """Batch and folder of every part's newest version."""
        try:
            rows = self.spark.read.parquet(self.log).groupBy("part").agg(F.max(F.struct("batch_id", "folder")).alias("v")).collect()
        except AnalysisException:
            return {}
        return {row["part"]: tuple(row["v"]) for row in rows}

    def _read(self, folders: list[str]) -> DataFrame:
        empty = self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(empty.schema).parquet(*folders) if folders else empty

    def read(self) -> DataFrame:
        return self._read([folder for _, folder in self._newest().values()])

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Put ``rows``, with one row per key, in place of those with the same keys."""
        newest = self._newest()
        if any(batch >= batch_id for batch, _ in newest.values()):
            return
        part = F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int").alias("part")
        rows = rows.select(part, *self.spark.createDataFrame([], self.schema).columns).persist()
        touched = sorted(row["part"] for row in rows.select("part").distinct().collect())
        if touched:
            base = self._read([newest[p][1] for p in touched if p in newest]).select(part, "*")
            same = [F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in self.keys]
            kept = base.alias("old").join(rows.select(*self.keys).alias("new"), same, "left_anti")
            folder = os.path.join(self.path, f"batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}")
            kept.unionByName(rows).repartition(len(touched), "part").write.partitionBy("part").parquet(folder)
            places = [(batch_id, p, os.path.join(folder, f"part={p}")) for p in touched]
            logged = self.spark.createDataFrame(places, "batch_id long, part int, folder string")
            logged.coalesce(1).write.mode("append").parquet(self.log)
            for _, p, place in places:
                self._replace(p, place)
        rows.unpersist()

    def _replace(self, part: int, folder: str) -> None:
        written = self._written.setdefault(part, [])
        written.append(folder)
        if len(written) > 2:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(written.pop(0))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
