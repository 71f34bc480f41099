"""Population stability index between a base snapshot and a new one.

Numeric features are binned at exact base deciles; categorical features bin by value. Both
tables become one long (feature, bin, side) table, counted map-side, so the work is a
scan of each table and an aggregate the size of the bin list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.operators.reports import bin_of, exact_cuts

SHARE_FLOOR = 0.0001


def _numeric_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
    return df.select(F.explode(pairs).alias("_p")).select("_p.feature", "_p.value")


def psi(
    base: DataFrame,
    new: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    parts: int = 10,
) -> DataFrame:
    """(feature, psi) with PSI = Σ (s − b)·ln(s / b) over bins, shares floored at 0.0001."""
    cuts = exact_cuts(_numeric_long(base, numeric), ["feature"], parts).withColumnRenamed("feature", "_f")

    def binned(df: DataFrame, side: str) -> DataFrame:
        # The cut table has one row per numeric feature.
        num = _numeric_long(df, numeric).join(F.broadcast(cuts), F.col("feature") == F.col("_f"), "left").select(
            "feature", bin_of("value", F.coalesce("cuts", F.array().cast("array<double>"))).cast("string").alias("bin")
        )
        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("bin")) for c in categorical])
        cat = df.select(F.explode(pairs).alias("_p")).select("_p.feature", "_p.bin")
        return num.unionByName(cat).withColumn("side", F.lit(side))

    counts = binned(base, "b").unionByName(binned(new, "s")).groupBy("feature", "bin").agg(
        F.count_if(F.col("side") == "b").alias("nb"), F.count_if(F.col("side") == "s").alias("ns")
    )
    totals = counts.groupBy("feature").agg(F.sum("nb").alias("tb"), F.sum("ns").alias("ts"))
    shares = counts.join(totals, "feature").select(
        "feature",
        F.greatest(F.lit(SHARE_FLOOR), F.col("nb") / F.col("tb")).alias("b"),
        F.greatest(F.lit(SHARE_FLOOR), F.col("ns") / F.col("ts")).alias("s"),
    )
    return shares.groupBy("feature").agg(F.sum((F.col("s") - F.col("b")) * F.log(F.col("s") / F.col("b"))).alias("psi"))
