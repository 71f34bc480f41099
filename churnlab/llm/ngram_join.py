"""Similarity join of texts on their sets of five-word runs, by MinHash banding.

1. Every text gets a MinHash signature. Texts with equal sets form one group and go on as one row.
2. Signatures are cut into bands; texts that share a band hash meet. Each links to the smallest id under that
   hash if their signatures agree well enough. Hashes that still hold several groups are searched for similar texts
   of different groups by their rarest runs, so a text is never lost to the first one it resembles.
3. The linked texts form clusters. Within a cluster all pairs are compared on their full sets, in
   blocks of bounded size, as matrix products. Only counts and one edge per text leave a task.

Texts shorter than five words are one run. Null and empty texts have no runs and match nothing.
Repeated rows are copies of each other. An id should name one text; texts that share one are told apart
by their sets but end up under one id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.llm.corpus import map_groups, map_rows, read, saved
from churnlab.llm.graphs import components
from churnlab.llm.run_filters import linkable, rare_run_pairs, run_sets
from churnlab.llm.shingles import mixed, runs, word_hashes

WORDS = 5
SIMILARITY = 0.8
COMPARED = 512  # texts of a cluster in one block
COLUMNS = 4096  # runs in one matrix product


def bands_for(similarity: float, recall: float = 0.999, hashes: int = 140) -> tuple[int, int]:
    """Bands and rows per band: as many rows as the hashes allow while pairs at ``similarity`` still
    share a band with probability ``recall``."""
    best = (math.ceil(math.log(1 - recall) / math.log(1 - similarity)), 1)
    for rows in range(2, hashes):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows > hashes:
            break
        best = bands, rows
    return best


def signature(grams: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the set."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(grams), 1024):
        least = np.minimum(least, (grams[i : i + 1024, None] * factors).min(axis=0))
    return least


def sketches(docs: DataFrame, similarity: float) -> DataFrame:
    """Per document: a 128-bit digest of its set, band hashes and the signature; none for empty texts."""
    bands, rows_each = bands_for(similarity)
    factors = np.random.Generator(np.random.PCG64(5)).integers(0, 2**64, bands * rows_each, dtype=np.uint64) | 1
    salt = np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def rows(columns: list[list]) -> Iterator[tuple]:
        for key, text in zip(*columns):
            grams = word_runs(text)
            if not len(grams):
                continue
            least = signature(grams, factors)
            groups = least.reshape(bands, rows_each)
            weights = factors[:rows_each]
            hashes = mixed((mixed(groups) * weights).sum(axis=1, dtype=np.uint64) + salt)
            digest = np.array([grams.sum(dtype=np.uint64), mixed(grams ^ salt[0]).sum(dtype=np.uint64)]).tobytes()
            yield key, digest, hashes.view(np.int64).tolist(), (least >> np.uint64(32)).astype(np.uint32).tobytes()

    return map_rows(docs, ["doc_id", "text"], "doc_id long, digest binary, bands array<long>, least binary", rows, 2000)


def agreement(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the share of equal signature values."""

    @F.pandas_udf("double")
    def share(x, y):
        equal = [(np.frombuffer(a, "<u4") == np.frombuffer(b, "<u4")).mean() for a, b in zip(x, y)]
        return pd.Series(equal, dtype=float)

    x, y = sets.selectExpr("doc_id a", "least x"), sets.selectExpr("doc_id b", "least y")
    return pairs.join(x, "a").join(y, "b").select("a", "b", share("x", "y").alias("share"))


def word_runs(text: str | None) -> np.ndarray:
    """Hashes of the distinct five-word runs."""
    return np.unique(runs(word_hashes(text), WORDS))


def candidate_links(docs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Edges (a, b) that connect all similar texts with a common band hash.

    Most come from the smallest text under a hash. Where a hash still holds several groups, their texts are
    searched for pairs whose rarest runs leave room for the similarity.
    """
    bands, rows_each = bands_for(similarity)
    error = math.sqrt(similarity * (1 - similarity) / (bands * rows_each))
    band = Window.partitionBy("band")
    met = sets.select("doc_id", F.explode("bands").alias("band"))
    met = met.withColumn("low", F.min("doc_id").over(band)).withColumn("high", F.max("doc_id").over(band))
    met = saved(met.where("low < high").select("band", "doc_id", "low"), "met")
    first = saved(met.where("low < doc_id").selectExpr("low a", "doc_id b").distinct(), "pairs")
    alike = saved(agreement(first, sets).where(F.col("share") >= similarity - 4 * error).select("a", "b"), "alike")
    clusters = components(alike).withColumnRenamed("node", "doc_id")
    # The smallest text has met all others under the hash; only those others are left to meet each other.
    rest = met.where("low < doc_id").join(clusters, "doc_id", "left")
    rest = saved(rest.select("band", "doc_id", F.coalesce("label", "doc_id").alias("label")), "rest")
    several = rest.groupBy("band").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least < most")
    waiting = saved(rest.join(several, "band").select("doc_id", "label").distinct(), "waiting")
    texts = saved(linkable(waiting, run_sets(docs, waiting.select("doc_id"), word_runs), similarity), "linkable")
    return alike.union(rare_run_pairs(texts, similarity))


def compare(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs reach ``similarity``, as a square matrix."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    grams, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    shared = np.cumsum(count > 1) - 1
    keep = count[place] > 1
    owner, column = owner[keep], shared[place[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        part = np.zeros((n, int(column[b - 1]) - start + 1), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    alike = common * (1 + similarity) >= similarity * (sizes[:, None] + sizes) - 1e-3
    np.fill_diagonal(alike, False)
    return alike


def roots(alike: np.ndarray) -> np.ndarray:
    """Per row the smallest row it is connected to."""
    label = np.arange(len(alike))
    while True:
        near = np.where(alike, label, len(label)).min(axis=1, initial=len(label))
        new = np.minimum(label, near)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def verified(members: DataFrame, similarity: float) -> DataFrame:
    """Per text and block pair: its number of links there and the smallest text it is connected to.

    ``members`` has doc_id, text, cluster and the cluster's number of blocks.
    """
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    first, second = F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")
    dealt = members.withColumn("own", block).withColumn("other", others)
    dealt = dealt.select("doc_id", "text", "blocks", "own", "cluster", first, second)

    def rows(key: tuple, columns: dict[str, list]) -> Iterator[tuple]:
        ids, order = np.unique(columns["doc_id"], return_index=True)
        own = np.array(columns["own"])[order]
        alike = compare([word_runs(columns["text"][i]) for i in order], similarity)
        if key[1] != key[2]:
            alike &= own[:, None] != own
        yield from zip(ids.tolist(), ids[roots(alike)].tolist(), alike.sum(axis=1).tolist(), columns["blocks"])

    return map_groups(dealt, ["cluster", "i", "j"], "doc_id long, root long, links long, blocks long", rows)


def similar_texts(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Per document: ``class_id``, the smallest id it is connected to by links of at least ``similarity``;
    ``links``, the number of other different texts it is linked to; ``copies``, of other rows with its set."""
    docs = docs.select("doc_id", "text")
    made = saved(sketches(docs, similarity), "sketches")
    sets = made.groupBy("digest").agg(
        F.min(F.struct("doc_id", "bands", "least")).alias("first"), F.count("*").alias("rows")
    )
    sets = saved(sets.select("digest", "rows", "first.*"), "sets")
    clusters = components(candidate_links(docs, sets, similarity)).withColumnRenamed("label", "cluster")
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / COMPARED).alias("blocks"))
    members = saved(clusters.withColumnRenamed("node", "doc_id").join(sizes, "cluster"), "members")
    texts = docs.join(members, "doc_id")
    found = saved(verified(texts, similarity), "verified")
    split = components(found.where("blocks > 1").selectExpr("doc_id a", "root b"))
    classes = (
        found.groupBy("doc_id")
        .agg(F.sum("links").alias("links"), F.min("root").alias("root"))
        .join(split.selectExpr("node doc_id", "label"), "doc_id", "left")
        .selectExpr("doc_id first_id", "coalesce(label, root) class_id", "links")
    )
    groups = sets.selectExpr("digest", "rows", "doc_id first_id").join(classes, "first_id", "left")
    groups = groups.selectExpr(
        "digest", "coalesce(class_id, first_id) class_id", "coalesce(links, 0L) links", "rows - 1 copies"
    )
    matched = made.select("doc_id", "digest").join(groups, "digest").drop("digest")
    others = docs.select("doc_id").join(matched, "doc_id", "left_anti")
    return matched.unionByName(others.selectExpr("doc_id", "doc_id class_id", "0L links", "0L copies"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document."""
    return similar_texts(read(spark, data_dir, "documents"))
