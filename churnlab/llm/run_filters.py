"""Exact tests that rule out similar texts by their sets of word runs, without comparing all pairs.

Both take texts that belong to groups (``label``) and look only for similar texts in different groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.llm.corpus import map_rows, saved


def run_sets(docs: DataFrame, ids: DataFrame, word_runs: Callable[[str | None], np.ndarray]) -> DataFrame:
    """The distinct runs of the texts with the given ids, one row each."""

    def rows(columns: list[list]) -> Iterator[tuple]:
        for key, text in zip(*columns):
            grams = word_runs(text)
            yield key, len(grams), grams.view(np.int64)

    texts = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    return map_rows(texts, ["doc_id", "text"], "doc_id long, n long, runs array<long>", rows, 2000)


def linkable(labels: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Texts (doc_id, label, n, runs) that share enough runs with other groups to be similar to a text there.

    Similar sets have at least ``similarity`` of either in common.
    """
    texts = labels.join(sets, "doc_id")
    runs_of = texts.select("doc_id", "label", "n", F.explode("runs").alias("run"))
    holders = runs_of.groupBy("run").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    elsewhere = runs_of.join(holders.where("low < high"), "run").groupBy("doc_id", "n").count()
    able = elsewhere.where(F.col("count") * 100 >= F.col("n") * round(100 * similarity))
    return texts.join(able.select("doc_id"), "doc_id", "left_semi")


def rare_run_pairs(texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of texts in different groups whose rarest runs leave room for ``similarity``.

    All texts list their runs in one order, rarest first. If the first common run comes late in either list, the
    runs behind it are too few. A similar text lacks so few runs that its first ones suffice.
    """
    percent = round(100 * similarity)
    runs_of = texts.select("doc_id", "label", "n", F.explode("runs").alias("run"))
    known = runs_of.join(runs_of.groupBy("run").agg(F.count("*").alias("holders")), "run")
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("holders", "run"))
    lacking = F.floor(F.col("n") * (100 - percent) / 100)
    rare = known.withColumn("place", place).where((F.col("place") <= lacking + 1) & (F.col("holders") > 1))
    rare = saved(rare.select("run", "doc_id", "label", "n", (F.col("n") - F.col("place") + 1).alias("left")), "rare")
    x, y = rare.toDF("run", "a", "x", "n", "left"), rare.toDF("run", "b", "y", "m", "rest")
    room = F.least("left", "rest") * (100 + percent) >= (F.col("n") + F.col("m")) * percent
    return x.join(y, "run").where(room & F.expr("a < b AND x != y")).select("a", "b").distinct()
