"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.corpus import saved


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node it is connected to, for the nodes of ``edges`` (a, b).

    Each pass takes the smallest label among the neighbours, then that label's own label, so long
    chains shrink quickly. Every pass is written to the shared folder.
    """
    pairs = edges.where("a != b").select("a", "b")
    pairs = saved(pairs.union(pairs.select("b", "a")).distinct(), "edges")
    labels = saved(pairs.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a node", "least(a, m) label"), "labels")
    while True:
        seen = pairs.join(labels.selectExpr("node b", "label"), "b").groupBy("a").agg(F.min("label").alias("near"))
        jumped = labels.selectExpr("node label", "label far")
        new = (
            labels.join(seen.withColumnRenamed("a", "node"), "node")
            .join(jumped, "label")
            .selectExpr("node", "least(label, near, far) new", "label")
        )
        new = saved(new, "labels")
        if new.where("new != label").isEmpty():
            return new.selectExpr("node", "label")
        labels = new.selectExpr("node", "new label")
