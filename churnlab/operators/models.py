"""Model fitting and scoring with MLlib: k-means, decision tree and random forest.

Features arrive as array<double> and become MLlib vectors without attribute metadata, so
every position is treated as continuous, whatever sampler produced the rows. Scoring is a
projection over the rows; the fitted model is shipped to the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VECTOR = "_vec"
SEED = 42
SHALLOW = 5  # Deeper fits keep every row's tree nodes, as walking down from the root for each level costs more.


def with_vectors(df: DataFrame, features: str = "features") -> DataFrame:
    return df.withColumn(VECTOR, array_to_vector(features))


def tree_estimator(max_depth: int = 5, max_bins: int = 32, seed: int = SEED) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        featuresCol=VECTOR, labelCol="label", impurity="gini", maxDepth=max_depth, maxBins=max_bins, seed=seed,
        cacheNodeIds=max_depth > SHALLOW,
    )


def forest_estimator(num_trees: int = 20, max_depth: int = 5, max_bins: int = 32, seed: int = SEED) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol=VECTOR,
        labelCol="label",
        impurity="gini",
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        bootstrap=True,
        seed=seed,
        cacheNodeIds=max_depth > SHALLOW,
    )


def fit_classifier(estimator, train: DataFrame):
    """Fit on (label, features) rows; labels are cast to double for MLlib."""
    rows = with_vectors(train).select(F.col("label").cast("double").alias("label"), VECTOR)
    return estimator.fit(rows)


def score(model, df: DataFrame, key: str = "customer_id") -> DataFrame:
    """(key, label, probability of class 1, prediction) for every row."""
    scored = model.setProbabilityCol("_prob").setPredictionCol("_pred").setRawPredictionCol("_raw").transform(
        with_vectors(df)
    )
    p = vector_to_array("_prob")[1]
    return scored.select(
        key, F.col("label").cast("int").alias("label"), p.alias("probability"), (p > F.lit(0.5)).cast("int").alias("prediction")
    )


def fit_kmeans(train: DataFrame, k: int = 2, seed: int = SEED, max_iter: int = 20, tol: float = 1e-4) -> KMeansModel:
    km = KMeans(featuresCol=VECTOR, predictionCol="_cluster", k=k, seed=seed, maxIter=max_iter, tol=tol, distanceMeasure="euclidean")
    return km.fit(with_vectors(train).select(VECTOR))


def _distance_to(centre: Sequence[float], features: str = "features") -> Column:
    total = None
    for i, c in enumerate(centre):
        d = F.col(features)[i] - F.lit(float(c))
        total = d * d if total is None else total + d * d
    return F.sqrt(total)


def assign_clusters(model: KMeansModel, df: DataFrame, features: str = "features") -> DataFrame:
    """Rows with ``cluster`` (nearest centre, ties to the lower id) and distances to every centre."""
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    dists = [_distance_to(c, features).alias(f"_d{i}") for i, c in enumerate(centres)]
    with_d = df.select("*", *dists)
    nearest = F.lit(0)
    best = F.col("_d0")
    for i in range(1, len(centres)):
        nearest = F.when(F.col(f"_d{i}") < best, F.lit(i)).otherwise(nearest)
        best = F.least(best, F.col(f"_d{i}"))
    return with_d.withColumn("cluster", nearest.cast("int"))


def cluster_labels(assigned_train: DataFrame, k: int = 2) -> dict[int, int]:
    """Map clusters to labels: the cluster with the highest training churn rate predicts 1.

    Ties go to the lower cluster id. One aggregate row per cluster is read on the driver.
    """
    rates = {r["cluster"]: r["rate"] for r in assigned_train.groupBy("cluster").agg(F.avg("label").alias("rate")).collect()}
    ordered = sorted(range(k), key=lambda c: (-(rates.get(c) if rates.get(c) is not None else -1.0), c))
    return {c: (1 if c == ordered[0] else 0) for c in range(k)}


def mapped_prediction(mapping: dict[int, int]) -> Column:
    expr = F.lit(0)
    for c, lab in mapping.items():
        expr = F.when(F.col("cluster") == c, F.lit(lab)).otherwise(expr)
    return expr.cast("int")


def kmeans_scores(model: KMeansModel, mapping: dict[int, int], df: DataFrame, key: str = "customer_id") -> DataFrame:
    """(key, label, cluster, prediction, own_distance, other_distance) for two clusters."""
    assigned = assign_clusters(model, df)
    own = F.when(F.col("cluster") == 0, F.col("_d0")).otherwise(F.col("_d1"))
    other = F.when(F.col("cluster") == 0, F.col("_d1")).otherwise(F.col("_d0"))
    return assigned.select(
        key, F.col("label").cast("int").alias("label"), "cluster", mapped_prediction(mapping).alias("prediction"),
        own.alias("own_distance"), other.alias("other_distance"),
    )
