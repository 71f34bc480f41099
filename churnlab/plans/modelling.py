"""Modelling jobs: fit, score, evaluate, compare and tune churn models.

Every job encodes the cleaned snapshot with encoders fitted on training rows, and keeps
the encoded training and test sets persisted while it fits several models on them.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from churnlab.operators import bootstrap as BO
from churnlab.operators import cleaning as C
from churnlab.operators import features as FE
from churnlab.operators import importance as IM
from churnlab.operators import metrics as M
from churnlab.operators import models as MO
from churnlab.operators import neighbours as N
from churnlab.operators import sampling as S
from churnlab.operators import smote as SM
from churnlab.operators import status as ST
from churnlab.operators import tuning as TU
from churnlab.plans.preparation import CLEAN_CTE, clean, sql_hash
from churnlab.schema import FEATURE_NAMES
from churnlab.session import run_dir, shared_dir
from churnlab.sources import models as MS
from churnlab.sources.tables import read_table

TREE_GRID = [{"max_depth": d, "max_bins": b} for d in (2, 5, 10) for b in (10, 20, 30)]
FOREST_GRID = [{"num_trees": t, "max_depth": d} for t in (10, 20, 30) for d in (2, 5, 10)]


@dataclass
class Prepared:
    """Encoded training and test vectors of one snapshot, persisted for repeated fits."""

    train: DataFrame
    test: DataFrame
    encoder: FE.Encoder

    def release(self) -> None:
        self.train.unpersist()
        self.test.unpersist()


def prepare(spark: SparkSession, data_dir: str) -> Prepared:
    df, enc = _clean_and_encoder(spark, data_dir)
    return divide(FE.feature_table(df, enc), enc)


def divide(table: DataFrame, enc: FE.Encoder) -> Prepared:
    """Training and test rows of a feature table, persisted."""
    train = table.where("is_train").select("customer_id", "label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    test = table.where(~F.col("is_train")).select("customer_id", "label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    return Prepared(train, test, enc)


def _clean_and_encoder(spark: SparkSession, data_dir: str) -> tuple[DataFrame, FE.Encoder]:
    df = clean(spark, data_dir)
    return df, FE.fit_encoder(df, FE.is_train())


def kmeans_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-cluster k-means fitted on training vectors, used as a churn prediction on test rows."""
    p = prepare(spark, data_dir)
    model = MO.fit_kmeans(p.train)
    mapping = MO.cluster_labels(MO.assign_clusters(model, p.train))
    return MO.kmeans_scores(model, mapping, p.test)


def kmeans_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes, centres and churn rates of the two k-means clusters."""
    p = prepare(spark, data_dir)
    model = MO.fit_kmeans(p.train)
    train_a = MO.assign_clusters(model, p.train)
    mapping = MO.cluster_labels(train_a)
    test_a = MO.assign_clusters(model, p.test)
    tr = train_a.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_train"), F.avg("label").alias("train_churn_rate"))
    te = test_a.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_test"), F.avg("label").alias("test_churn_rate"))
    centres = [(i, [float(x) for x in c], mapping[i]) for i, c in enumerate(model.clusterCenters())]
    base = spark.createDataFrame(centres, "cluster int, centre array<double>, predicts int")
    joined = base.join(tr, "cluster", "left").join(te, "cluster", "left")
    return joined.select(
        "cluster",
        F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"),
        F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
        "train_churn_rate", "test_churn_rate", "centre", "predicts",
    )


def tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision tree (gini, depth 5, 32 bins) fitted on training vectors, scored on test rows."""
    p = prepare(spark, data_dir)
    return MO.score(MO.fit_classifier(MO.tree_estimator(), p.train), p.test)


def forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (20 trees, depth 5, seed 42) fitted on training vectors, scored on test rows."""
    p = prepare(spark, data_dir)
    return MO.score(MO.fit_classifier(MO.forest_estimator(), p.train), p.test)


def churn_driver_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer attributes ranked by how much the forest's ranking of test rows suffers when they are shuffled."""
    p = prepare(spark, data_dir)
    model = MO.fit_classifier(MO.forest_estimator(), p.train)
    used = [int(i) for i in model.featureImportances.indices]
    out = IM.permutation_importance(spark, partial(MO.score, model), p.test, FEATURE_NAMES, used)
    p.release()
    return out


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest probabilities against observed churn by probability decile."""
    return M.calibration(forest_predict(spark, data_dir))


def _score_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows of the cleaned snapshot scored by the supplied churn score (≥ 50 predicts churn)."""
    df = clean(spark, data_dir).where(~FE.is_train())
    return df.select(
        "contract", F.col("churn_value").alias("label"), F.col("churn_score").cast("double").alias("score"),
        (F.col("churn_score") >= 50).cast("int").alias("prediction"),
    )


def _overall_and_by(df: DataFrame, fn, by: str) -> DataFrame:
    per = fn(df, [by])
    overall = fn(df.withColumn(by, F.lit(None).cast("string")), [by])
    return per.unionByName(overall)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score AUC and hard AUC of the supplied churn score, overall and per contract."""
    rows = _score_rule(spark, data_dir)
    auc = _overall_and_by(rows, lambda d, b: M.score_auc(d, b, "label", "score"), "contract")
    hard = _overall_and_by(rows, lambda d, b: M.classification_metrics(d, b), "contract").select("contract", "auc_hard")
    return auc.join(hard, auc["contract"].eqNullSafe(hard["contract"])).select(
        auc["contract"], "n_pos", "n_neg", "auc", "auc_hard"
    )


SCORED_TEST_CTE = (
    f"WITH {CLEAN_CTE}, t AS (SELECT contract, churn_value AS label, CAST(churn_score AS DOUBLE) AS score, "
    f"CASE WHEN churn_score >= 50 THEN 1 ELSE 0 END AS prediction FROM clean "
    f"WHERE {sql_hash('split', 'customer_id')} % 100 >= 70), "
    "g AS (SELECT contract, label, score, prediction FROM t UNION ALL "
    "SELECT CAST(NULL AS VARCHAR), label, score, prediction FROM t), "
    "c AS (SELECT contract, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, "
    "count(*) FILTER (WHERE label <> 1 AND prediction = 1) AS fp, "
    "count(*) FILTER (WHERE label = 1 AND prediction <> 1) AS fn, "
    "count(*) FILTER (WHERE label <> 1 AND prediction <> 1) AS tn FROM g GROUP BY contract)"
)

ROC_AUC_SQL = (
    SCORED_TEST_CTE
    + ", s AS (SELECT contract, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg "
    "FROM g GROUP BY contract, score), "
    "w AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY contract ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s), "
    "a AS (SELECT contract, CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg, "
    "sum(pos * (below + neg * 0.5)) AS wins FROM w GROUP BY contract) "
    "SELECT a.contract, n_pos, n_neg, CASE WHEN n_pos > 0 AND n_neg > 0 THEN CAST(wins AS DOUBLE) / (CAST(n_pos AS DOUBLE) * n_neg) END AS auc, "
    "CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (CAST(tp AS DOUBLE) / (tp + fn) + CAST(tn AS DOUBLE) / (tn + fp)) / 2 END AS auc_hard "
    "FROM a JOIN c ON a.contract IS NOT DISTINCT FROM c.contract"
)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and metrics of the churn-score threshold rule, overall and per contract."""
    rows = _score_rule(spark, data_dir)
    out = _overall_and_by(rows, lambda d, b: M.classification_metrics(d, b), "contract")
    return out.select("contract", "tp", "fp", "fn", "tn", "accuracy", "weighted_f1", "auc_hard")


CLASSIFICATION_METRICS_SQL = (
    SCORED_TEST_CTE
    + " SELECT contract, tp, fp, fn, tn, CAST(tp + tn AS DOUBLE) / (tp + fp + fn + tn) AS accuracy, "
    "((tp + fn) * (CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0 END) "
    "+ (tn + fp) * (CASE WHEN 2 * tn + fn + fp > 0 THEN 2.0 * tn / (2 * tn + fn + fp) ELSE 0 END)) / (tp + fp + fn + tn) AS weighted_f1, "
    "CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (CAST(tp AS DOUBLE) / (tp + fn) + CAST(tn AS DOUBLE) / (tn + fp)) / 2 END AS auc_hard "
    "FROM c"
)


def training_sets(spark: SparkSession, p: Prepared) -> dict[str, DataFrame]:
    """The four training sets compared: original, ROS, RUS and SMOTE (exact neighbours)."""
    balance = S.measure_balance(p.train)
    points = N.anchors(p.train)
    picks = N.pick_neighbour(N.knn_exact(spark, points, 4, keep_vectors=True))
    smoted = SM.smote(p.train, picks, points).select("customer_id", "label", "features")
    return {
        "original": p.train,
        "ros": S.oversample(p.train, balance).select("customer_id", "label", "features"),
        "rus": S.undersample(p.train, balance),
        "smote": smoted.persist(StorageLevel.MEMORY_AND_DISK),
    }


def fitted_pairs(spark: SparkSession, p: Prepared) -> dict[tuple[str, str], Callable[..., DataFrame]]:
    """k-means, tree and forest fitted on each of the four training sets: a scoring function per (model, sampler)."""
    pairs = {}
    for sampler, train in training_sets(spark, p).items():
        km = MO.fit_kmeans(train)
        pairs["kmeans", sampler] = partial(MO.kmeans_scores, km, MO.cluster_labels(MO.assign_clusters(km, train)))
        for name, est in (("tree", MO.tree_estimator()), ("forest", MO.forest_estimator())):
            pairs[name, sampler] = partial(MO.score, MO.fit_classifier(est, train))
    return pairs


def resampler_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of k-means, tree and forest fitted on each of four training sets."""
    p = prepare(spark, data_dir)
    scored = []
    for (name, sampler), scorer in fitted_pairs(spark, p).items():
        s = scorer(p.test)
        if name == "kmeans":
            s = s.withColumn("probability", F.lit(None).cast("double"))
        s = s.select("label", "prediction", "probability")
        scored.append(s.withColumns({"model": F.lit(name), "sampler": F.lit(sampler)}))
    allrows = scored[0]
    for s in scored[1:]:
        allrows = allrows.unionByName(s)
    allrows = allrows.persist(StorageLevel.MEMORY_AND_DISK)
    counts = M.classification_metrics(allrows, ["model", "sampler"])
    auc = M.score_auc(allrows.where(F.col("probability").isNotNull()), ["model", "sampler"], "label", "probability")
    out = counts.join(auc.select("model", "sampler", "auc"), ["model", "sampler"], "left").select(
        "model", "sampler", (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n_test"),
        "tp", "fp", "fn", "tn", "accuracy", "auc_hard", "weighted_f1", "auc",
    )
    path = os.path.join(run_dir(spark, "resampler_model_comparison"), "comparison")
    out.write.mode("overwrite").parquet(path)
    allrows.unpersist()
    p.release()
    return spark.read.parquet(path)


def resampler_gain_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain of each resampled training set over the original one per model and metric, with 95 % intervals.

    The test customers are drawn anew 1,000 times; all models are judged on the same draws.
    """
    p = prepare(spark, data_dir)
    pairs = fitted_pairs(spark, p)
    names = list(pairs)
    patterns = BO.customer_patterns(BO.with_predictions(p.test, list(pairs.values())))
    base = {at: names.index((model, "original")) for at, (model, sampler) in enumerate(names) if sampler != "original"}
    rows = [(*names[model], *rest) for model, *rest in BO.gain_intervals(patterns, base)]
    p.release()
    values = "base double, value double, gain double, lower double, upper double"
    out = spark.createDataFrame(rows, f"model string, sampler string, metric string, {values}")
    verdict = F.when(F.col("lower") > 0, "better").when(F.col("upper") < 0, "worse").otherwise("unclear")
    return out.withColumn("verdict", verdict)


def _folded(p: Prepared) -> DataFrame:
    return p.train.withColumn("fold", FE.fold_of("customer_id"))


def _tuning_path(spark: SparkSession, data_dir: str, model: str) -> str:
    """Where the tuning results for the snapshot's current files are stored."""
    return os.path.join(shared_dir(spark), "tuning", model, MS.file_digest(read_table(spark, data_dir, "churn_snapshot")))


def tune_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold tuning of the tree over depth and bins on unresampled training rows. The result is stored."""
    p = prepare(spark, data_dir)
    per_fold = TU.cross_validate(spark, _folded(p), TREE_GRID, MO.tree_estimator)
    result = TU.summarize(spark, per_fold, TREE_GRID, ["max_depth", "max_bins"])
    return MS.store_result(result, _tuning_path(spark, data_dir, "tree"))


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold tuning of the forest over tree count and depth on unresampled training rows. The result is stored."""
    p = prepare(spark, data_dir)
    per_fold = TU.cross_validate(spark, _folded(p), FOREST_GRID, MO.forest_estimator)
    result = TU.summarize(spark, per_fold, FOREST_GRID, ["num_trees", "max_depth"])
    return MS.store_result(result, _tuning_path(spark, data_dir, "forest"))


def tune_decision_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and weighted F1 for 19 probability thresholds, from forests that did not see the rows they score.

    The best threshold is chosen on training rows alone; test rows only show what it is worth.
    """
    percents = range(5, 100, 5)
    p = prepare(spark, data_dir)
    folded = _folded(p)
    parts = []
    for fold in range(FE.N_FOLDS):
        model = MO.fit_classifier(MO.forest_estimator(), folded.where(F.col("fold") != fold))
        parts.append(MO.score(model, folded.where(F.col("fold") == fold)))
    held_out = M.derived_metrics(M.threshold_counts(reduce(DataFrame.unionByName, parts), percents))
    final = MO.score(MO.fit_classifier(MO.forest_estimator(), p.train), p.test)
    tested = M.derived_metrics(M.threshold_counts(final, percents)).selectExpr("threshold_pct", "weighted_f1 test_weighted_f1")
    best = held_out.orderBy(F.desc("weighted_f1"), F.abs(F.col("threshold_pct") - 50), "threshold_pct").first()
    p.release()
    chosen = F.col("threshold_pct") == (best["threshold_pct"] if best else None)
    return held_out.join(tested, "threshold_pct").select(
        "threshold_pct", "tp", "fp", "fn", "tn", "weighted_f1", "test_weighted_f1", chosen.alias("is_best")
    )


def retrain(spark: SparkSession, data_dir: str, store: MS.ModelStore, run: str) -> DataFrame:
    """Fit a new forest on labels refreshed by the status feed and promote it if it ranks test rows better.

    The model in use is loaded from the store. The new one is stored as version ``run`` with its encodings. Both are
    judged by the refreshed labels, each with its own encodings. Repeating a run promotes nothing again.
    """
    merged = ST.merge_status(ST.snapshot_status(read_table(spark, data_dir, "churn_snapshot")), read_table(spark, data_dir, "status_updates"))
    labels = merged.where("churn_value IN (0, 1)").select("customer_id", F.col("churn_value").alias("label"))
    p = prepare(spark, data_dir)
    in_use = store.in_use(before=run)
    train = p.train.drop("label").join(labels, "customer_id")
    store.save(run, MO.fit_classifier(MO.forest_estimator(), train), p.encoder)
    test = clean(spark, data_dir).where(~FE.is_train()).join(labels, "customer_id")
    scored = []
    for name, version in (("old", in_use), ("new", run)):
        model, encoder = store.load(version)
        vectors = test.select("customer_id", "label", encoder.features().alias("features"))
        scored.append(MO.score(model, vectors).withColumn("model", F.lit(name)))
    rows = scored[0].unionByName(scored[1]).persist(StorageLevel.MEMORY_AND_DISK)
    areas = M.score_auc(rows, ["model"], score="probability").select("model", "auc")
    found = M.classification_metrics(rows, ["model"]).join(areas, "model").collect()
    auc = {row["model"]: row["auc"] or 0.0 for row in found}
    promoted = "new" if auc and auc["new"] > auc["old"] else "old"
    store.promote({"old": in_use, "new": run}[promoted], run)
    rows.unpersist()
    p.release()
    names = ("model", "tp", "fp", "fn", "tn", "weighted_f1", "auc")
    out = spark.createDataFrame(
        [tuple(row[n] for n in names) for row in found],
        "model string, tp long, fp long, fn long, tn long, weighted_f1 double, auc double",
    )
    n_test = (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n_test")
    return out.select("model", n_test, *names[1:], (F.col("model") == promoted).alias("promoted"))


def retrain_with_status_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and promote the snapshot's forest, then retrain it with the status feed's labels."""
    store = MS.ModelStore(spark, os.path.join(run_dir(spark, "retrain_with_status_feed"), "store"))
    p = prepare(spark, data_dir)
    store.save("snapshot", MO.fit_classifier(MO.forest_estimator(), p.train), p.encoder)
    store.promote("snapshot", "snapshot")
    return retrain(spark, data_dir, store, "status-feed")


def _tune_resampled(
    spark: SparkSession, data_dir: str, grid: list[dict], estimator: Callable[..., object], order: list[str]
) -> DataFrame:
    """Tune once per sampler; only the fitting folds are rebalanced, never the held-out one."""
    folded = _folded(prepare(spark, data_dir))
    parts = []
    for sampler, rebalance in (("ros", S.oversample), ("rus", S.undersample)):

        def resample(rows: DataFrame, rebalance: Callable[..., DataFrame] = rebalance) -> DataFrame:
            return rebalance(rows, S.measure_balance(rows)).select(rows.columns)

        per_fold = TU.cross_validate(spark, folded, grid, estimator, resample=resample)
        parts.append(TU.summarize(spark, per_fold, grid, order).select(F.lit(sampler).alias("sampler"), "*"))
    return parts[0].unionByName(parts[1])


def tune_forest_resampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest tuning with ROS or RUS applied inside each fold to the fitting folds only."""
    return _tune_resampled(spark, data_dir, FOREST_GRID, MO.forest_estimator, ["num_trees", "max_depth"])


def resampled_tree_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree tuning with ROS or RUS applied inside each fold to the fitting folds only."""
    return _tune_resampled(spark, data_dir, TREE_GRID, MO.tree_estimator, ["max_depth", "max_bins"])


def best_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the best tuned tree and forest on all training rows and report test metrics.

    Settings come from the stored tuning results of the same snapshot files; tuning runs only where there are none.
    """

    def best(model: str, tune: Callable[..., DataFrame]) -> Row:
        path = _tuning_path(spark, data_dir, model)
        return MS.stored_result(spark, path, lambda: tune(spark, data_dir)).where("is_best").first()

    tree_best, forest_best = best("tree", tune_tree), best("forest", tune_forest)
    p = prepare(spark, data_dir)
    tree = MO.fit_classifier(MO.tree_estimator(tree_best["max_depth"], tree_best["max_bins"]), p.train)
    forest = MO.fit_classifier(MO.forest_estimator(forest_best["num_trees"], forest_best["max_depth"]), p.train)
    rows = MO.score(tree, p.test).withColumns(
        {"model": F.lit("tree"), "max_depth": F.lit(tree_best["max_depth"]), "max_bins": F.lit(tree_best["max_bins"]),
         "num_trees": F.lit(None).cast("int")}
    ).unionByName(
        MO.score(forest, p.test).withColumns(
            {"model": F.lit("forest"), "max_depth": F.lit(forest_best["max_depth"]), "max_bins": F.lit(None).cast("int"),
             "num_trees": F.lit(forest_best["num_trees"])}
        )
    )
    m = M.classification_metrics(rows, ["model", "max_depth", "max_bins", "num_trees"])
    return m.select(
        "model", F.col("max_depth").cast("int"), F.col("max_bins").cast("int"), F.col("num_trees").cast("int"),
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n_test"),
        "tp", "fp", "fn", "tn", "accuracy", "auc_hard", "weighted_f1",
    )


def clean_scoring(df: DataFrame) -> DataFrame:
    """Next quarter's rows cleaned by the snapshot rules (its label columns are absent)."""
    return C.clean_snapshot(df)


def train_scoring_model(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Fit the forest on the original training set and write it with its encodings."""
    p = prepare(spark, data_dir)
    MS.save_forest(spark, MO.fit_classifier(MO.forest_estimator(), p.train), p.encoder, out_dir)
    p.release()


def score_customers(model, enc: FE.Encoder, rows: DataFrame) -> DataFrame:
    """(customer_id, churn_probability, prediction) for cleaned, not yet encoded rows."""
    encoded = rows.select("customer_id", F.lit(0).alias("label"), enc.features().alias("features"))
    scored = MO.score(model, encoded)
    return scored.select("customer_id", F.col("probability").alias("churn_probability"), "prediction")


def score_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score next quarter's customers with the persisted forest and write the scores table."""
    out = run_dir(spark, "score_new_customers")
    train_scoring_model(spark, data_dir, out)
    model, enc = MS.load_forest(spark, out)
    rows = clean_scoring(read_table(spark, data_dir, "scoring_snapshot"))
    scores = score_customers(model, enc, rows)
    one_each = scores.groupBy("customer_id").agg(F.max("churn_probability").alias("churn_probability"))
    final = one_each.select(
        "customer_id", "churn_probability", (F.col("churn_probability") > 0.5).cast("int").alias("prediction")
    )
    path = os.path.join(out, "scores")
    final.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


