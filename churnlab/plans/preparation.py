"""Feature preparation jobs: split, folds, encodings, feature vectors and correlations.

Every job starts from the cleaned snapshot and fits encoders on training rows only.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators import categories as CA
from churnlab.operators import cleaning as C
from churnlab.operators import features as FE
from churnlab.plans.cleaning import CLEAN_SNAPSHOT_SQL, NAMES, STRINGS
from churnlab.schema import BINNED_FEATURES, CATEGORY_FEATURES, RAW_FEATURES, UNINFORMATIVE_COLUMNS
from churnlab.session import run_dir
from churnlab.sources.tables import read_table


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned snapshot, persisted: encoders and jobs read it several times."""
    return C.clean_snapshot(read_table(spark, data_dir, "churn_snapshot")).persist(StorageLevel.MEMORY_AND_DISK)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/30 customer split by keyed hash."""
    return FE.train_test_split(clean(spark, data_dir))


def sql_hash(salt: str, key: str) -> str:
    return f"CAST(('0x' || substr(md5('42:{salt}:' || {key}), 1, 13)) AS BIGINT)"


CLEAN_CTE = f"clean AS ({CLEAN_SNAPSHOT_SQL})"
TRAIN_CTE = f"train AS (SELECT * FROM clean WHERE {sql_hash('split', 'customer_id')} % 100 < 70)"

TRAIN_TEST_SPLIT_SQL = f"""
WITH {CLEAN_CTE}
SELECT DISTINCT customer_id, CAST({sql_hash('split', 'customer_id')} % 100 AS INTEGER) AS bucket,
       {sql_hash('split', 'customer_id')} % 100 < 70 AS is_train
FROM clean
"""


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three cross-validation folds of the training customers."""
    return FE.cv_folds(clean(spark, data_dir))


CV_FOLDS_SQL = f"""
WITH {CLEAN_CTE}, {TRAIN_CTE}
SELECT DISTINCT customer_id, CAST({sql_hash('fold', 'customer_id')} % 3 AS INTEGER) AS fold FROM train
"""


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of every text value, most frequent in training first."""
    df = clean(spark, data_dir)
    return FE.category_codes(df, FE.string_columns(df), FE.is_train())


_CLEAN_COLUMNS = [c for c in NAMES if c not in UNINFORMATIVE_COLUMNS]
_CLEAN_STRINGS = [c for c in STRINGS if c not in UNINFORMATIVE_COLUMNS and c not in ("customer_id", "total_charges")]

CODES_SQL = (
    "codes AS (WITH l AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value, "
        f"{sql_hash('split', 'customer_id')} % 100 < 70 AS tr FROM clean"
        for c in _CLEAN_STRINGS
    )
    + "), n AS (SELECT column_name, value, count(*) FILTER (WHERE tr) AS n_train FROM l GROUP BY ALL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n_train DESC, value) - 1 AS rk, "
    "count(*) FILTER (WHERE n_train > 0) OVER (PARTITION BY column_name) AS n_seen FROM n) "
    "SELECT column_name, value, CAST(CASE WHEN n_train > 0 THEN rk ELSE n_seen END AS INTEGER) AS code, n_train FROM r)"
)

INDEX_CATEGORIES_SQL = f"WITH {CLEAN_CTE}, {CODES_SQL} SELECT * FROM codes"


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile bin of five numeric columns, cuts from training rows."""
    df = clean(spark, data_dir)
    cuts = FE.bin_cuts(df, BINNED_FEATURES, FE.is_train())
    return FE.quantile_bins(df, BINNED_FEATURES, cuts)


CUTS_SQL = (
    "cuts AS (WITH l AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM train" for c in BINNED_FEATURES)
    + "), r AS (SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) AS rn, "
    "count(*) OVER (PARTITION BY column_name) AS n FROM l) "
    "SELECT DISTINCT column_name, value AS cut FROM r "
    "WHERE rn IN ((n + 3) // 4, (2 * n + 3) // 4, (3 * n + 3) // 4))"
)

QUANTILE_BINS_SQL = (
    f"WITH {CLEAN_CTE}, {TRAIN_CTE}, {CUTS_SQL}, l AS ("
    + " UNION ALL ".join(
        f"SELECT customer_id, '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM clean" for c in BINNED_FEATURES
    )
    + ") SELECT customer_id, column_name, value, "
    "CAST((SELECT count(*) FROM cuts k WHERE k.column_name = l.column_name AND k.cut <= l.value) AS INTEGER) AS bin FROM l"
)


def encoder(spark: SparkSession, data_dir: str) -> tuple[DataFrame, FE.Encoder]:
    df = clean(spark, data_dir)
    return df, FE.fit_encoder(df, FE.is_train())


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled feature vectors of every clean row, encoders fitted on training rows."""
    df, enc = encoder(spark, data_dir)
    return FE.feature_table(df, enc)


def _sql_code(c: str) -> str:
    return f"CAST((SELECT code FROM codes k WHERE k.column_name = '{c}' AND k.value = clean.{c}) AS DOUBLE)"


def _sql_bin(c: str) -> str:
    return f"CAST((SELECT count(*) FROM cuts k WHERE k.column_name = '{c}' AND k.cut <= CAST(clean.{c} AS DOUBLE)) AS DOUBLE)"


SQL_FEATURES = (
    "["
    + ", ".join([_sql_code(c) for c in CATEGORY_FEATURES] + [_sql_bin(c) for c in BINNED_FEATURES]
                + [f"CAST(clean.{c} AS DOUBLE)" for c in RAW_FEATURES])
    + "]"
)

FEATURE_TABLE_SQL = (
    f"WITH {CLEAN_CTE}, {TRAIN_CTE}, {CODES_SQL}, {CUTS_SQL} "
    f"SELECT customer_id, churn_value AS label, {sql_hash('split', 'customer_id')} % 100 < 70 AS is_train, "
    f"{SQL_FEATURES} AS features FROM clean"
)


def correlation_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Training rows with every column but the key and label as a double."""
    df = clean(spark, data_dir)
    enc = FE.fit_encoder(df, FE.is_train(), categories=FE.string_columns(df), binned=())
    return FE.encoded_columns(df.where(FE.is_train()), enc, ("customer_id", "churn_value"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of encoded features on training rows."""
    encoded, names = correlation_inputs(spark, data_dir)
    return FE.correlation_matrix(spark, encoded, names)


_CORR_COLUMNS = [c for c in _CLEAN_COLUMNS if c not in ("customer_id", "churn_value")]


def _sql_encoded(c: str) -> str:
    if c in _CLEAN_STRINGS:
        return f"CAST((SELECT code FROM codes k WHERE k.column_name = '{c}' AND k.value = train.{c}) AS DOUBLE) AS {c}"
    return f"CAST({c} AS DOUBLE) AS {c}"


def _sql_r(a: str, b: str) -> str:
    if a == b:
        return f"CASE WHEN stddev_pop({a}) > 0 THEN 1.0::DOUBLE END"
    return (
        f"CASE WHEN stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 THEN "
        f"greatest(-1.0, least(1.0, covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b})))) END"
    )


CORRELATION_MATRIX_SQL = (
    f"WITH {CLEAN_CTE}, {TRAIN_CTE}, {CODES_SQL}, enc AS (SELECT "
    + ", ".join(_sql_encoded(c) for c in _CORR_COLUMNS)
    + " FROM train), m AS (SELECT ["
    + ", ".join(
        f"{{'col_a': '{a}', 'col_b': '{b}', 'r': CAST({_sql_r(a, b)} AS DOUBLE)}}" for a in _CORR_COLUMNS for b in _CORR_COLUMNS
    )
    + "] AS e FROM enc) SELECT x.col_a, x.col_b, x.r FROM (SELECT unnest(e) AS x FROM m)"
)


def prune_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy pruning of features correlated above 0.7, in table order."""
    encoded, names = correlation_inputs(spark, data_dir)
    return FE.prune_correlated(spark, FE.correlation_matrix(spark, encoded, names), names, 0.7)


def pruned_table(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, FE.FeatureList]:
    """Vectors (customer_id, label, is_train, features) of the features that pruning keeps on the training rows.

    The kept and dropped features and the encodings are written below ``out_dir``.
    """
    df = clean(spark, data_dir)
    features = FE.fit_feature_list(spark, df, FE.is_train(), ("customer_id", "churn_value", "customer_status"))
    features.save(spark, out_dir)
    label = F.col("churn_value").cast("int").alias("label")
    return df.select("customer_id", label, FE.is_train().alias("is_train"), features.vector().alias("features")), features


def pruned_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled vectors of the features kept by correlation pruning, written beside the list of features."""
    out = run_dir(spark, "pruned_feature_vectors")
    table, _ = pruned_table(spark, data_dir, out)
    table.write.parquet(f"{out}/vectors")
    return spark.read.parquet(f"{out}/vectors")


SEGMENT_COLUMNS = ["zip_code", "tenure_months", "contract", "internet_type", "offer"]


def encode_micro_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and churn rate of every customer's mix of place, tenure, contract, internet type and offer."""
    segment = F.concat_ws("|", *[F.col(c).cast("string") for c in SEGMENT_COLUMNS]).alias("segment")
    rows = clean(spark, data_dir).select("customer_id", FE.is_train().alias("is_train"), segment, "churn_value")
    fold = F.when(F.col("is_train"), FE.fold_of())
    counts = CA.count_values(rows.where("is_train"), "segment", fold)
    dictionary = CA.write_dictionary(counts, "segment", run_dir(spark, "encode_micro_segments"))
    coded = CA.encode_values(rows, "segment", dictionary, fold)
    return coded.select("customer_id", "is_train", "segment", "code", "churn_rate")


ENCODE_MICRO_SEGMENTS_SQL = f"""
WITH {CLEAN_CTE}, r AS (
  SELECT customer_id, {sql_hash('split', 'customer_id')} % 100 < 70 AS is_train, churn_value AS y,
         concat_ws('|', zip_code, tenure_months, contract, internet_type, offer) AS segment,
         CASE WHEN {sql_hash('split', 'customer_id')} % 100 < 70 THEN {sql_hash('fold', 'customer_id')} % 3 ELSE -1 END AS fold FROM clean
), t AS (SELECT * FROM r WHERE is_train),
codes AS (SELECT segment, row_number() OVER (ORDER BY count(*) DESC, segment) - 1 AS code FROM t GROUP BY segment),
folds AS (SELECT DISTINCT fold FROM r),
rates AS (SELECT f.fold, sum(y) / CAST(count(*) AS DOUBLE) AS r FROM folds f JOIN t ON t.fold <> f.fold GROUP BY f.fold),
known AS (SELECT f.fold, segment, count(*) AS m, sum(y) AS c FROM folds f JOIN t ON t.fold <> f.fold GROUP BY f.fold, segment)
SELECT r.customer_id, r.is_train, r.segment, CAST(coalesce(code, (SELECT count(*) FROM codes)) AS INTEGER) AS code,
       CASE WHEN m IS NULL THEN rates.r ELSE (c + 20 * rates.r) / (m + 20) END AS churn_rate
FROM r JOIN rates USING (fold) LEFT JOIN codes USING (segment) LEFT JOIN known ON known.fold = r.fold AND known.segment = r.segment
"""


def imbalance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class sizes of the training rows and their rounded ratio."""
    return FE.imbalance(clean(spark, data_dir).where(FE.is_train()))


IMBALANCE_RATIO_SQL = f"""
WITH {CLEAN_CTE}, {TRAIN_CTE},
c AS (SELECT count(*) FILTER (WHERE churn_value = 0) AS n_zero, count(*) FILTER (WHERE churn_value = 1) AS n_one FROM train)
SELECT n_zero, n_one, CAST(CASE WHEN n_one <= n_zero THEN 1 ELSE 0 END AS INTEGER) AS minority_label,
       CAST(greatest(1, round_even(greatest(n_zero, n_one) / least(n_zero, n_one), 0)) AS INTEGER) AS ratio
FROM c
"""
