"""Column layout of the customer snapshot and the status feed."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw snapshot export, in file order: (name, Spark type).
SNAPSHOT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("customer_id", T.StringType()),
    ("customer_count", T.IntegerType()),
    ("country", T.StringType()),
    ("state", T.StringType()),
    ("city", T.StringType()),
    ("zip_code", T.IntegerType()),
    ("lat_long", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("gender", T.StringType()),
    ("age", T.IntegerType()),
    ("senior_citizen", T.StringType()),
    ("married", T.StringType()),
    ("dependents", T.StringType()),
    ("n_dependents", T.IntegerType()),
    ("quarter", T.StringType()),
    ("referred_friend", T.StringType()),
    ("n_referrals", T.IntegerType()),
    ("tenure_months", T.IntegerType()),
    ("offer", T.StringType()),
    ("phone_service", T.StringType()),
    ("avg_long_distance", T.DoubleType()),
    ("multiple_lines", T.StringType()),
    ("internet_service", T.StringType()),
    ("internet_type", T.StringType()),
    ("avg_gb_download", T.IntegerType()),
    ("online_security", T.StringType()),
    ("online_backup", T.StringType()),
    ("device_protection", T.StringType()),
    ("tech_support", T.StringType()),
    ("streaming_tv", T.StringType()),
    ("streaming_movies", T.StringType()),
    ("streaming_music", T.StringType()),
    ("unlimited_data", T.StringType()),
    ("contract", T.StringType()),
    ("paperless_billing", T.StringType()),
    ("payment_method", T.StringType()),
    ("monthly_charges", T.DoubleType()),
    ("total_charges", T.StringType()),
    ("total_refunds", T.DoubleType()),
    ("total_extra_data", T.IntegerType()),
    ("total_long_distance", T.DoubleType()),
    ("satisfaction_score", T.IntegerType()),
    ("customer_status", T.StringType()),
    ("churn_label", T.StringType()),
    ("churn_value", T.IntegerType()),
    ("churn_score", T.IntegerType()),
    ("cltv", T.IntegerType()),
    ("churn_category", T.StringType()),
    ("churn_reason", T.StringType()),
]

SNAPSHOT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SNAPSHOT_COLUMNS])

# Columns only the labelled snapshot has; next quarter's scoring snapshot lacks them.
LABEL_COLUMNS = ["customer_status", "churn_label", "churn_value", "churn_category", "churn_reason"]

SCORING_SCHEMA = T.StructType([f for f in SNAPSHOT_SCHEMA.fields if f.name not in LABEL_COLUMNS])

# Dropped before modelling: a constant count, single-valued location fields, the quarter,
# the combined coordinate text, and label copies or label explanations.
UNINFORMATIVE_COLUMNS = [
    "customer_count",
    "country",
    "state",
    "quarter",
    "lat_long",
    "churn_label",
    "churn_category",
    "churn_reason",
]

STATUS_UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType(), True),
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("quarter", T.StringType(), True),
        T.StructField("effective_at", T.TimestampType(), True),
        T.StructField("ingested_at", T.TimestampType(), True),
        T.StructField("customer_status", T.StringType(), True),
        T.StructField("churn_value", T.IntegerType(), True),
        T.StructField("churn_category", T.StringType(), True),
        T.StructField("churn_reason", T.StringType(), True),
        T.StructField("satisfaction_score", T.IntegerType(), True),
        T.StructField("source", T.StringType(), True),
    ]
)

ZIP_POPULATION_SCHEMA = T.StructType(
    [
        T.StructField("pop_id", T.LongType(), True),
        T.StructField("zip_code", T.IntegerType(), True),
        T.StructField("population", T.LongType(), True),
    ]
)

# Feature order of the model vectors: category codes, quartile bins, then raw numbers.
CATEGORY_FEATURES = [
    "gender",
    "senior_citizen",
    "married",
    "dependents",
    "referred_friend",
    "offer",
    "phone_service",
    "multiple_lines",
    "internet_type",
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
    "streaming_music",
    "unlimited_data",
    "contract",
    "paperless_billing",
    "payment_method",
]
BINNED_FEATURES = ["zip_code", "monthly_charges", "total_charges", "churn_score", "cltv"]
RAW_FEATURES = [
    "age",
    "n_dependents",
    "n_referrals",
    "avg_long_distance",
    "avg_gb_download",
    "total_refunds",
    "total_extra_data",
    "total_long_distance",
    "satisfaction_score",
]
FEATURE_NAMES = CATEGORY_FEATURES + BINNED_FEATURES + RAW_FEATURES
