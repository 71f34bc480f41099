"""Near-duplicate texts by a multi-index Hamming join of b-bit MinHash signatures.

1. A text is the set of its three-word runs, in lower case. Its signature has 64 symbols of 8 bits, one per hash
   function. Texts with equal sets go on as one.
2. Two sets at the wanted similarity differ in at most ``radius`` symbols, but for a stated tail. The symbols are cut
   into ``chunks``, so few that such signatures must agree in one chunk up to a single error. Every chunk is indexed
   once per place of that error, so all pairs within the radius share a key.
3. Under a key, texts meet the smallest one there and are confirmed on their full sets. That links most copies.
4. Texts whose keys still hold several groups meet all others within the radius, but for those that are in one
   group already or cannot be similar: texts that share too few runs with all other groups together, and pairs
   that differ in too many of their rarest runs.

Texts with fewer than three words are one run. Null and empty texts have no runs and are linked with nothing.
Repeated rows get equal results. Should an id name several texts, a link of one counts for all. Long texts are hashed
whole. Other columns are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.llm.corpus import map_rows, read, saved, stream_rows
from churnlab.llm.graphs import components
from churnlab.llm.run_filters import linkable, rare_run_pairs, run_sets
from churnlab.llm.shingles import mixed, runs, word_hashes

WORDS = 3
SIMILARITY = 0.85
SYMBOLS = 64
BITS = 8
SLOTS = 64  # tasks that may share the comparisons with one text


def radius_for(similarity: float, recall: float = 0.9999) -> int:
    """The number of differing symbols that sets at ``similarity`` keep to with probability ``recall``."""
    share, total = 1 - similarity, 0.0
    for radius in range(SYMBOLS):
        total += math.comb(SYMBOLS, radius) * share**radius * similarity ** (SYMBOLS - radius)
        if total >= recall:
            return radius
    return SYMBOLS


def word_runs(text: str | None) -> np.ndarray:
    """Hashes of the distinct three-word runs, A to Z in lower case."""
    return np.unique(runs(word_hashes((text or "").encode().lower().decode()), WORDS))


def sketches(docs: DataFrame, similarity: float) -> DataFrame:
    """Per row the number of runs, a digest of the set, the signature's bit planes and its index keys."""
    draw = np.random.Generator(np.random.PCG64(11))
    factors, weights, salt = draw.integers(0, 2**64, (3, SYMBOLS), dtype=np.uint64) | np.uint64(1)
    chunks = radius_for(similarity) // 2 + 1
    chunk = np.arange(SYMBOLS) * chunks // SYMBOLS
    starts = np.searchsorted(chunk, np.arange(chunks))

    def rows(columns: list[list]) -> Iterator[tuple]:
        for key, text in zip(*columns):
            grams = word_runs(text)
            if not len(grams):
                yield key, 0, None, None, None
                continue
            least = np.full(SYMBOLS, np.iinfo(np.uint64).max, np.uint64)
            for i in range(0, len(grams), 1024):
                least = np.minimum(least, (grams[i : i + 1024, None] * factors).min(axis=0))
            symbols = (mixed(least) & np.uint64(2**BITS - 1)).astype(np.uint8)
            planes = np.packbits(np.unpackbits(symbols[:, None], axis=1).T).view(np.int64)
            parts = (symbols + np.uint64(1)) * weights
            keys = mixed(np.add.reduceat(parts, starts)[chunk] - parts + salt)  # each leaves one symbol out
            digest = np.array([grams.sum(dtype=np.uint64), mixed(grams ^ salt[0]).sum(dtype=np.uint64)]).tobytes()
            yield key, len(grams), digest, planes.tolist(), keys.view(np.int64).tolist()

    schema = "doc_id long, n_shingles long, digest binary, planes array<long>, keys array<long>"
    return map_rows(docs, ["doc_id", "text"], schema, rows, 2000)


def distance(x: str, y: str) -> Column:
    """Number of differing symbols of two signatures."""
    planes = [F.col(x)[i].bitwiseXOR(F.col(y)[i]) for i in range(BITS)]
    return F.bit_count(reduce(Column.bitwiseOR, planes))


def confirmed(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full sets reach ``similarity``.

    Each text a is sent along with those it is compared with, to at most SLOTS tasks.
    """
    ids = saved(pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "doc_id"), "ids")
    texts = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    slotted = pairs.withColumn("slot", F.pmod(F.xxhash64("b"), F.lit(SLOTS)))
    members = slotted.join(texts.withColumnRenamed("doc_id", "b"), "b")
    heads = slotted.select("a", "slot").distinct().join(texts.withColumnRenamed("doc_id", "a"), "a")
    both = heads.unionByName(members, allowMissingColumns=True).repartition("a", "slot")
    percent = round(100 * similarity)

    def run(batches: Iterator[list[list]]) -> Iterator[tuple]:
        group, sets = None, []
        for columns in batches:
            for a, slot, b, text in zip(*columns):
                if (a, slot) != group:
                    group, sets = (a, slot), []
                grams = word_runs(text)
                if b is None:
                    sets.append(grams)
                    continue
                for other in sets:
                    shared = len(np.intersect1d(other, grams, assume_unique=True))
                    if 100 * shared >= percent * (len(other) + len(grams) - shared):
                        yield a, b
                        break

    return stream_rows(both.sortWithinPartitions("a", "slot", "b"), ["a", "slot", "b", "text"], "a long, b long", run, 20_000)


def joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (doc_id, label) with the groups joined that ``links`` (a, b) connect."""
    left = links.join(labels.toDF("a", "x"), "a").join(labels.toDF("b", "y"), "b")
    merged = components(left.selectExpr("x a", "y b")).toDF("label", "to")
    return labels.join(merged, "label", "left").select("doc_id", F.coalesce("to", "label").alias("label"))


def linked_groups(docs: DataFrame, rows: DataFrame, similarity: float) -> DataFrame:
    """``doc_id`` and ``label``, the smallest id linked with it, for texts that share a key with others."""
    near = radius_for(similarity)
    key = Window.partitionBy("key")
    met = rows.select("doc_id", F.explode("keys").alias("key"))
    met = met.withColumn("low", F.min("doc_id").over(key)).withColumn("high", F.max("doc_id").over(key))
    met = saved(met.where("low < high").select("key", "doc_id", "low"), "met")
    labels = saved(met.select("doc_id").distinct().withColumn("label", F.col("doc_id")), "labels")
    planes = saved(rows.join(labels.select("doc_id"), "doc_id", "left_semi").select("doc_id", "planes"), "planes")

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = pairs.join(planes.toDF("a", "x"), "a").join(planes.toDF("b", "y"), "b")
        close = saved(pairs.where(distance("x", "y") <= near).select("a", "b"), "pairs")
        return saved(joined(labels, saved(confirmed(close, docs, similarity), "links")), "labels")

    labels = linked(met.where("low < doc_id").selectExpr("low a", "doc_id b").distinct())
    # The smallest text has met all others under the key; only those others are left to meet each other.
    rest = met.where("low < doc_id").join(labels, "doc_id")
    groups = rest.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most"))
    waiting = rest.join(groups.where("least < most"), "key").select("doc_id", "label").distinct()
    waiting = saved(waiting, "waiting")
    able = saved(linkable(waiting, run_sets(docs, waiting.select("doc_id"), word_runs), similarity), "linkable")
    return linked(rare_run_pairs(able, similarity))


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id (the smallest id linked with it) and kept.

    Links chain: a group may hold texts that are not similar themselves.
    """
    rows = saved(sketches(docs, similarity), "sketches")
    equal = saved(rows.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first")), "equal")
    labels = linked_groups(docs, rows.join(equal.select(F.col("first").alias("doc_id")), "doc_id", "left_semi"), similarity)
    groups = equal.join(labels.toDF("first", "label"), "first", "left").select("digest", F.coalesce("label", "first").alias("label"))
    found = rows.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left")
    found = found.select("doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate ``documents``."""
    return near_duplicate_groups(read(spark, data_dir, "documents"))
