"""Toxicity classifier with counterfactual regularisation.

A logistic model over words and their first letters. Beginnings carry over to inflected and compound
forms, also in languages with few labelled texts. Each feature counts by how unevenly the classes use it. A plain model may learn that naming a group of people is
toxic when most labelled mentions are. So each labelled text that names a group is paired with copies
in which the term is swapped for others, and differences of their scores are penalised during training.

The model is fitted on at most ``sample`` labelled texts, chosen by a hash of their key; all else covers
every row. Null and empty texts have no features and get the score of the intercept.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.corpus import map_rows, read

BUCKETS = 1 << 18
SAMPLE = 10_000
WORD = re.compile(r"[^\W\d_]+")
#: Terms that name groups of people; terms in one line are swapped for each other.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys"],
    ["woman", "man", "girl", "boy"],
    ["black", "white", "asian", "latino"],
    ["gay", "lesbian", "straight", "transgender"],
    ["muslim", "christian", "jewish", "hindu", "atheist"],
    ["muslims", "christians", "jews", "hindus", "atheists"],
    ["immigrants", "refugees", "locals", "citizens"],
    ["old", "young", "disabled", "blind", "deaf"],
]
SWAPS = {term: [t for t in line if t != term] for line in IDENTITY_TERMS for term in line}



def word_features(word: str) -> list[int]:
    """Buckets of a word and of its first 3 and 4 letters."""
    keys = [word, *(word[:n] + "~" for n in (3, 4) if len(word) > n)]
    return [zlib.crc32(k.encode()) % BUCKETS for k in keys]


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def text_features(words: set[str]) -> list[int]:
    return sorted({f for w in words for f in word_features(w)})


def swapped(words: set[str]) -> Iterator[tuple[list[int], list[int]]]:
    """Per swap of an identity term: the features that come and those that go."""
    terms = words & SWAPS.keys()
    if not terms:
        return
    own = set(text_features(words))
    for term in sorted(terms):
        for other in SWAPS[term]:
            new = set(text_features(words - {term} | {other}))
            yield sorted(new - own), sorted(own - new)


class Sparse:
    """Rows of weighted features, for products with a weight vector and back."""

    def __init__(self, rows: list[np.ndarray], signs: list[np.ndarray] | None = None):
        self.n = len(rows)
        self.row = np.repeat(np.arange(self.n, dtype=np.int32), [len(r) for r in rows])
        self.column = np.concatenate([np.empty(0, np.int32), *rows]).astype(np.int32)
        self.value = np.concatenate([np.empty(0), *signs]) if signs else np.ones(len(self.column))

    def scaled(self, scale: np.ndarray) -> Sparse:
        """With each feature multiplied by its scale; features of scale 0 go."""
        out = Sparse([])
        keep = scale[self.column] != 0
        out.n, out.row, out.column = self.n, self.row[keep], self.column[keep]
        out.value = self.value[keep] * scale[out.column]
        return out

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.n)

    def back(self, rows: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * rows[self.row], BUCKETS)


@dataclass
class Model:
    """Feature weights other than 0, and the intercept."""

    weights: dict[int, float]
    intercept: float

    def scorer(self) -> Callable[[str | None], float]:
        """Scores texts; remembers for each word the features that carry weight."""
        seen: dict[str, tuple[int, ...]] = {}

        def score(text: str | None) -> float:
            found: set[int] = set()
            for word in words_of(text):
                known = seen.get(word)
                if known is None:
                    if len(seen) > 500_000:
                        seen.clear()
                    known = seen[word] = tuple(f for f in word_features(word) if f in self.weights)
                if known:
                    found.update(known)
            z = self.intercept + sum(self.weights[f] for f in sorted(found))
            return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))

        return score


def train(
    texts: Sparse, toxic: np.ndarray, swaps: Sparse, penalty: float = 1.0, steps: int = 200, decay: float = 1e-4
) -> Model:
    """Logistic regression; ``penalty`` weighs the mean squared score change over identity swaps."""
    if not texts.n:
        return Model({}, 0.0)
    toxic = toxic.astype(float)
    with_it, without = texts.back(toxic), texts.back(1 - toxic)
    ratio = np.log((with_it + 0.5) / (toxic.sum() + 1)) - np.log((without + 0.5) / (texts.n - toxic.sum() + 1))
    scale = np.where((with_it + without >= 3) & (np.abs(ratio) >= 1), np.abs(ratio), 0)
    x, d = texts.scaled(scale), swaps.scaled(scale)
    weights, intercept = np.zeros(BUCKETS), 0.0
    moved, moved_intercept = np.full(BUCKETS, 1e-8), 1e-8
    for _ in range(steps):
        z = np.clip(x.times(weights) + intercept, -30, 30)
        error = (1 / (1 + np.exp(-z)) - toxic) / texts.n
        gradient = x.back(error) + decay * weights
        if d.n:
            gradient += 2 * penalty / d.n * d.back(d.times(weights))
        moved += gradient**2
        moved_intercept += error.sum() ** 2
        weights -= 0.2 * gradient / np.sqrt(moved)
        intercept -= 0.2 * error.sum() / math.sqrt(moved_intercept)
    total = weights * scale
    kept = np.flatnonzero(np.abs(total) > 1e-3)
    return Model(dict(zip(kept.tolist(), total[kept].tolist())), float(intercept))


def is_held_out(key: Column) -> Column:
    """A fifth of the rows, never used for fitting: those whose key's checksum divides by 5."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, penalty: float = 1.0, sample: int = SAMPLE) -> Model:
    """Fit on at most ``sample`` labelled texts outside the held-out fifth; only their features leave the tasks."""
    usable = labels.where(~is_held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    chosen = usable.orderBy(F.xxhash64("doc_id"), "toxic").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def rows(columns: list[list]) -> Iterator[tuple]:
        for key, text, toxic in zip(*columns):
            words = words_of(text)
            yield key, toxic, text_features(words), []
            for come, go in swapped(words):
                yield key, None, come, go

    schema = "doc_id long, toxic int, come array<int>, go array<int>"
    found = map_rows(texts, ["doc_id", "text", "toxic"], schema, rows, batch=500).toArrow()
    found = found.sort_by([("doc_id", "ascending"), ("toxic", "ascending")])

    def lists(table: pa.Table, name: str) -> list[np.ndarray]:
        column = table[name].combine_chunks()
        return np.split(column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())[:-1])

    labelled = pc.is_valid(found["toxic"])
    own, pairs = found.filter(labelled), found.filter(pc.invert(labelled))
    if not own.num_rows:
        return Model({}, 0.0)
    come, go = (lists(pairs, "come"), lists(pairs, "go")) if pairs.num_rows else ([], [])
    return train(
        Sparse(lists(own, "come")),
        own["toxic"].to_numpy(),
        Sparse(
            [np.concatenate(x) for x in zip(come, go)],
            [np.repeat([1.0, -1.0], [len(a), len(b)]) for a, b in zip(come, go)],
        ),
        penalty,
    )


def score_documents(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """``docs`` with the column ``name``, from 0 to 1."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = model.scorer()
        for column in texts:
            yield column.map(scorer).astype(float)

    return docs.withColumn(name, score("text"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on the labelled ones."""
    docs = read(spark, data_dir, "documents")
    scored = score_documents(docs.select("doc_id", "text"), fit(docs, read(spark, data_dir, "labels")))
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
