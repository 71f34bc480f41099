"""Train/test split, cross-validation folds and feature encoding.

Split and folds are keyed hashes of the customer key, so they are plain column
expressions: reproducible, independent of partitioning, and free of joins. Encoders are
fitted on training rows only. A fitted encoder is model-sized state (one code per category
value, three cuts per binned column) and is applied as literal expressions, as MLlib
applies its fitted models.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.functions.expressions import keyed_hash
from churnlab.operators.reports import bin_of, exact_cuts
from churnlab.schema import BINNED_FEATURES, CATEGORY_FEATURES, RAW_FEATURES

TRAIN_SHARE_PERCENT = 70
N_FOLDS = 3
# Largest category dictionary an encoder accepts; it is held on the driver like any fitted model.
MAX_DICTIONARY_ENTRIES = 1_000_000
DECISION_SCHEMA = "feature string, position int, kept boolean, dropped_for string, r double"


def split_bucket(key: str = "customer_id") -> Column:
    return (keyed_hash("split", key) % F.lit(100)).cast("int")


def is_train(key: str = "customer_id") -> Column:
    """True for training customers: split bucket below 70; all rows of a customer agree."""
    return split_bucket(key) < F.lit(TRAIN_SHARE_PERCENT)


def fold_of(key: str = "customer_id", folds: int = N_FOLDS) -> Column:
    return (keyed_hash("fold", key) % F.lit(folds)).cast("int")


def train_test_split(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """One row per distinct customer: its split bucket and side."""
    return df.select(key).distinct().select(key, split_bucket(key).alias("bucket"), is_train(key).alias("is_train"))


def cv_folds(df: DataFrame, key: str = "customer_id", folds: int = N_FOLDS) -> DataFrame:
    """One row per distinct training customer with its fold."""
    train = df.select(key).where(is_train(key)).distinct()
    return train.select(key, fold_of(key, folds).alias("fold"))


def string_columns(df: DataFrame, exclude: Sequence[str] = ("customer_id",)) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def category_codes(df: DataFrame, columns: Sequence[str], train: Column) -> DataFrame:
    """Code table: (column_name, value, code, n_train) for every value in any row.

    Codes run 0, 1, … by training frequency descending, ties by value; values never seen in
    training share the code equal to the number of values seen. One pass over the rows,
    collapsed map-side to one row per (column, value).
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    # ``train`` may cost a digest: it is computed once per row, before the row becomes one per column.
    rows = df.select(train.alias("_train"), pairs.alias("_pairs"))
    long = rows.select("_train", F.explode("_pairs").alias("_p")).select("_train", "_p.column_name", "_p.value")
    counts = long.groupBy("column_name", "value").agg(F.count_if("_train").alias("n_train"))
    seen = F.col("n_train") > 0
    w = Window.partitionBy("column_name").orderBy(F.desc("n_train"), F.asc("value"))
    ranked = counts.withColumn("_rank", F.row_number().over(w) - 1)
    n_seen = F.count_if(seen).over(Window.partitionBy("column_name"))
    return ranked.select(
        "column_name", "value", F.when(seen, F.col("_rank")).otherwise(n_seen).cast("int").alias("code"), "n_train"
    )


def bin_cuts(df: DataFrame, columns: Sequence[str], train: Column, parts: int = 4) -> DataFrame:
    """Cut table (column_name, cuts): the ⌈k·n/parts⌉-th smallest training value, k = 1 … parts−1."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    long = df.where(train).select(F.explode(pairs).alias("_p")).select("_p.column_name", "_p.value")
    return exact_cuts(long, ["column_name"], parts)


def quantile_bins(df: DataFrame, columns: Sequence[str], cuts: DataFrame, key: str = "customer_id") -> DataFrame:
    """One row per input row and column: its value as a double and its bin under ``cuts``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    long = df.select(key, F.explode(pairs).alias("_p")).select(key, "_p.column_name", "_p.value")
    # The cut table has one row per binned column.
    joined = long.join(F.broadcast(cuts), "column_name", "left")
    return joined.select(key, "column_name", "value", bin_of("value", F.coalesce("cuts", F.array().cast("array<double>"))).alias("bin"))


@dataclass
class Encoder:
    """Fitted encodings: a code per category value and sorted cuts per binned column."""

    codes: dict[str, dict[str, int]]
    unseen: dict[str, int]
    cuts: dict[str, list[float]]

    def code(self, column: str) -> Column:
        mapping = self.codes.get(column, {})
        unseen = F.lit(self.unseen.get(column, 0))
        if not mapping:
            return unseen.cast("double")
        literal = F.create_map(*[x for k, v in sorted(mapping.items()) for x in (F.lit(k), F.lit(v))])
        return F.coalesce(F.try_element_at(literal, F.col(column)), unseen).cast("double")

    def bin(self, column: str) -> Column:
        cuts = self.cuts.get(column, [])
        c = F.col(column).cast("double")
        expr = F.lit(0)
        for cut in cuts:
            expr = expr + F.when(c >= F.lit(float(cut)), 1).otherwise(0)
        return F.when(c.isNotNull(), expr).cast("double")

    def features(
        self,
        categories: Sequence[str] = tuple(CATEGORY_FEATURES),
        binned: Sequence[str] = tuple(BINNED_FEATURES),
        raw: Sequence[str] = tuple(RAW_FEATURES),
    ) -> Column:
        """The feature array: codes, then bins, then raw values, as doubles."""
        parts = [self.code(c) for c in categories] + [self.bin(c) for c in binned]
        parts += [F.col(c).cast("double") for c in raw]
        return F.array(*parts)

    def to_tables(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        codes = [(c, v, k) for c, m in self.codes.items() for v, k in m.items()]
        unseen = [(c, None, k) for c, k in self.unseen.items()]
        code_df = spark.createDataFrame(codes + unseen, "column_name string, value string, code int")
        cut_df = spark.createDataFrame([(c, v) for c, v in self.cuts.items()], "column_name string, cuts array<double>")
        return code_df, cut_df

    @classmethod
    def from_tables(cls, code_df: DataFrame, cut_df: DataFrame) -> Encoder:
        codes: dict[str, dict[str, int]] = {}
        unseen: dict[str, int] = {}
        for row in code_df.toLocalIterator():
            if row["value"] is None:
                unseen[row["column_name"]] = row["code"]
            else:
                codes.setdefault(row["column_name"], {})[row["value"]] = row["code"]
        cuts = {row["column_name"]: list(row["cuts"]) for row in cut_df.collect()}
        return cls(codes, unseen, cuts)


def fit_encoder(
    df: DataFrame,
    train: Column,
    categories: Sequence[str] = tuple(CATEGORY_FEATURES),
    binned: Sequence[str] = tuple(BINNED_FEATURES),
) -> Encoder:
    """Fit category codes and quartile cuts on the training rows of ``df``."""
    table = category_codes(df, categories, train)
    seen = table.where(F.col("n_train") > 0).select("column_name", "value", "code")
    fetched = seen.limit(MAX_DICTIONARY_ENTRIES + 1).collect()
    if len(fetched) > MAX_DICTIONARY_ENTRIES:
        raise ValueError(f"category dictionary of more than {MAX_DICTIONARY_ENTRIES} entries is too large to hold as a model")
    codes: dict[str, dict[str, int]] = {c: {} for c in categories}
    for row in fetched:
        codes[row["column_name"]][row["value"]] = row["code"]
    unseen = {c: len(m) for c, m in codes.items()}
    cuts: dict[str, list[float]] = {}
    if binned:
        cuts = {row["column_name"]: list(row["cuts"]) for row in bin_cuts(df, binned, train).collect()}
    return Encoder(codes, unseen, cuts)


def feature_table(df: DataFrame, encoder: Encoder, key: str = "customer_id", label: str = "churn_value") -> DataFrame:
    """(customer_id, label, is_train, features) for every row of ``df``."""
    return df.select(
        key, F.col(label).cast("int").alias("label"), is_train(key).alias("is_train"), encoder.features().alias("features")
    )


def encoded_columns(df: DataFrame, encoder: Encoder, exclude: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Every column but ``exclude`` as a double: text by its code, numbers as they are."""
    names = [c for c in df.columns if c not in exclude]
    cols = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        if isinstance(f.dataType, T.StringType):
            cols.append(encoder.code(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name).cast("double").alias(f.name))
    return df.select(*cols), names


def correlation_matrix(spark: SparkSession, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``columns``, in one distributed pass.

    MLlib folds the rows into a d × d Gramian with a tree aggregation; only that
    feature-sized matrix reaches the driver. r is NULL when a column is constant, exactly 1
    on the diagonal otherwise, and clamped to [−1, 1] against rounding.
    """
    cols = list(columns)
    spread = df.agg(*[F.stddev_pop(F.col(c).cast("double")).alias(f"_{i}") for i, c in enumerate(cols)]).first()
    varies = [bool(spread[i]) and spread[i] > 0 for i in range(len(cols))]
    vectors = df.select(array_to_vector(F.array(*[F.col(c).cast("double") for c in cols])).alias("v"))
    matrix = Correlation.corr(vectors, "v", "pearson").head()[0].toArray()
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            v = float(matrix[i, j])
            if not (varies[i] and varies[j]) or math.isnan(v):
                r = None
            elif i == j:
                r = 1.0
            else:
                r = max(-1.0, min(1.0, v))
            rows.append((a, b, r))
    return spark.createDataFrame(rows, "col_a string, col_b string, r double")


def prune_correlated(spark: SparkSession, matrix: DataFrame, order: Sequence[str], threshold: float = 0.7) -> DataFrame:
    """Walk features in order and keep each unless |r| > threshold with one already kept.

    The matrix has one row per feature pair, so it is collected like a fitted model.
    """
    r = {(row["col_a"], row["col_b"]): row["r"] for row in matrix.collect()}
    kept: list[str] = []
    out = []
    for pos, feat in enumerate(order, start=1):
        culprit = next(
            (k for k in kept if r.get((feat, k)) is not None and abs(r[(feat, k)]) > threshold),
            None,
        )
        if culprit is None:
            kept.append(feat)
            out.append((feat, pos, True, None, None))
        else:
            out.append((feat, pos, False, culprit, float(r[(feat, culprit)])))
    return spark.createDataFrame(out, DECISION_SCHEMA)


@dataclass
class FeatureList:
    """The features that pruning kept, in table order, with the encodings of all columns."""

    encoder: Encoder
    decisions: list[tuple[str, int, bool, str | None, float | None]]

    @property
    def kept(self) -> list[str]:
        return [feature for feature, _, kept, _, _ in sorted(self.decisions, key=lambda d: d[1]) if kept]

    def vector(self) -> Column:
        """The feature array: codes for text, bins for binned columns, other values as they are."""

        def encoded(name: str) -> Column:
            if name in self.encoder.codes:
                return self.encoder.code(name)
            return self.encoder.bin(name) if name in self.encoder.cuts else F.col(name).cast("double")

        return F.array(*map(encoded, self.kept))

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.decisions, DECISION_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the decisions and encodings below ``path``, for scoring rows that come later."""
        codes, cuts = self.encoder.to_tables(spark)
        for name, table in (("features", self.table(spark)), ("codes", codes), ("cuts", cuts)):
            table.write.parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureList:
        encoder = Encoder.from_tables(spark.read.parquet(f"{path}/codes"), spark.read.parquet(f"{path}/cuts"))
        return cls(encoder, [tuple(row) for row in spark.read.parquet(f"{path}/features").collect()])


def fit_feature_list(
    spark: SparkSession, df: DataFrame, train: Column, exclude: Sequence[str], threshold: float = 0.7
) -> FeatureList:
    """Fit encodings and prune correlated features, both on the training rows of ``df`` only.

    ``exclude`` names the key, the label and columns that repeat the label.
    """
    encoder = fit_encoder(df, train, categories=string_columns(df, exclude))
    encoded, names = encoded_columns(df.where(train), encoder, exclude)
    decisions = prune_correlated(spark, correlation_matrix(spark, encoded, names), names, threshold)
    return FeatureList(encoder, [tuple(row) for row in decisions.collect()])


def imbalance(df: DataFrame, label: str = "churn_value") -> DataFrame:
    """One row: class sizes, the minority class (1 on a tie) and majority/minority rounded half-even."""
    counts = df.agg(
        F.count_if(F.col(label) == 0).alias("n_zero"), F.count_if(F.col(label) == 1).alias("n_one")
    )
    minority = F.when(F.col("n_one") <= F.col("n_zero"), 1).otherwise(0)
    small = F.least("n_zero", "n_one")
    large = F.greatest("n_zero", "n_one")
    ratio = F.greatest(F.lit(1), F.bround(large / small, 0).cast("int"))
    checked = F.when(small == 0, F.raise_error(F.lit("imbalance ratio needs rows of both classes"))).otherwise(ratio)
    return counts.select("n_zero", "n_one", minority.cast("int").alias("minority_label"), checked.cast("int").alias("ratio"))
