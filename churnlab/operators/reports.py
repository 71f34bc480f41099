"""Churn reports over the customer snapshot.

Every report that counts distinct customers first collapses rows to one per
(group, customer) and only then aggregates per group. Both steps combine map-side, so a
city holding a large share of all rows never gathers its raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.functions.expressions import parse_decimal, rate_half_up, safe_ratio


def customer_counts(
    df: DataFrame,
    by: Sequence[str],
    key: str = "customer_id",
    label: str = "churn_value",
) -> DataFrame:
    """Distinct customers and distinct churned customers per group.

    A customer counts as churned in a group when any of its rows there has label 1.
    """
    per_customer = df.groupBy(*by, key).agg(
        F.max(F.when(F.col(label) == 1, F.lit(1)).otherwise(F.lit(0))).alias("_churned")
    )
    return per_customer.groupBy(*by).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_churned").cast("long").alias("churned"),
    )


def class_distribution(df: DataFrame, label: str = "churn_value", key: str = "customer_id") -> DataFrame:
    """Distinct customers per class and their share of the summed class counts."""
    per_class = (
        df.select(label, key)
        .distinct()
        .groupBy(label)
        .agg(F.count(key).alias("customers"))
    )
    total = F.sum("customers").over(Window.partitionBy())
    return per_class.select(
        F.col(label).alias(label),
        "customers",
        (F.lit(100.0) * F.col("customers") / total).alias("percentage"),
    )


def top_segments(df: DataFrame, by: str = "city", key: str = "customer_id", n: int = 50) -> DataFrame:
    """The ``n`` groups with the most rows holding a key (repeats count); ties by group, NULL first."""
    counts = df.groupBy(by).agg(F.count(key).alias("n_customers"))
    return counts.orderBy(F.desc("n_customers"), F.asc_nulls_first(by)).limit(n)


def segment_rate(
    df: DataFrame,
    by: str = "city",
    label: str = "churn_value",
    key: str = "customer_id",
    n: int = 50,
    digits: int = 2,
) -> DataFrame:
    """Label sum over rows divided by distinct keys, for the ``n`` groups with most keys.

    The numerator counts repeated rows, so the rate can pass 1; the rate is rounded half-up
    from the exact fraction.
    """
    per_customer = df.groupBy(by, key).agg(F.sum(label).alias("_label_sum"))
    per_group = per_customer.groupBy(by).agg(
        F.sum("_label_sum").cast("long").alias("churned"),
        F.count(F.lit(1)).alias("customers"),
    )
    top = per_group.orderBy(F.desc("customers"), F.asc_nulls_first(by)).limit(n)
    return top.select(by, "churned", "customers", rate_half_up("churned", "customers", digits).alias("churn_rate"))


def geo_rate(
    df: DataFrame,
    lat: str = "latitude",
    lon: str = "longitude",
    label: str = "churn_value",
    key: str = "customer_id",
) -> DataFrame:
    """Customers, label sum over rows and their unrounded ratio per exact coordinate pair."""
    per_customer = df.groupBy(lat, lon, key).agg(F.sum(label).alias("_label_sum"))
    per_point = per_customer.groupBy(lat, lon).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_label_sum").cast("long").alias("churned"),
    )
    return per_point.select(lat, lon, "customers", "churned", safe_ratio("churned", "customers").alias("churn_rate"))


def charge_measures(df: DataFrame, label: str = "churn_value", key: str | None = None) -> DataFrame:
    """Long table of the two charge measures: total charges parsed and rounded, monthly as is."""
    total = F.round(parse_decimal("total_charges"), 0)
    keep = [label] + ([key] if key else [])
    stacked = df.select(
        *keep,
        F.explode(
            F.array(
                F.struct(F.lit("total_charges").alias("measure"), total.alias("value")),
                F.struct(F.lit("monthly_charges").alias("measure"), F.col("monthly_charges").cast("double").alias("value")),
            )
        ).alias("_m"),
    )
    return stacked.select(*keep, F.col("_m.measure").alias("measure"), F.col("_m.value").alias("value")).where(
        F.col("value").isNotNull()
    )


def box_fences(measures: DataFrame, by: Sequence[str]) -> DataFrame:
    """n, min, exact quartiles (linear interpolation at p·(n−1)), max and 1.5·IQR fences per group.

    ``percentile`` keeps a value→count map per group, so its memory grows with the distinct
    values of the measure (bounded for money amounts), not with rows.
    """
    q = F.percentile("value", [0.25, 0.5, 0.75])
    stats = measures.groupBy(*by).agg(
        F.count("value").alias("n"),
        F.min("value").alias("min"),
        q.alias("_q"),
        F.max("value").alias("max"),
    )
    iqr = F.col("_q")[2] - F.col("_q")[0]
    return stats.select(
        *by,
        "n",
        "min",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
        "max",
        (F.col("_q")[0] - F.lit(1.5) * iqr).alias("lower_fence"),
        (F.col("_q")[2] + F.lit(1.5) * iqr).alias("upper_fence"),
    )


def box_stats(df: DataFrame, label: str = "churn_value") -> DataFrame:
    """Box-plot statistics of both charge measures per class: quartiles, whiskers, outliers."""
    measures = charge_measures(df, label)
    fences = box_fences(measures, [label, "measure"])
    inside = (F.col("value") >= F.col("lower_fence")) & (F.col("value") <= F.col("upper_fence"))
    # One row per group: the join side has as many rows as (class, measure) groups.
    tails = (
        measures.join(F.broadcast(fences.select(label, "measure", "lower_fence", "upper_fence")), [label, "measure"])
        .groupBy(label, "measure")
        .agg(
            F.min(F.when(inside, F.col("value"))).alias("lower_whisker"),
            F.max(F.when(inside, F.col("value"))).alias("upper_whisker"),
            F.count_if(~inside).alias("n_outliers"),
        )
    )
    return fences.join(tails, [label, "measure"]).select(
        label, "measure", "n", "min", "q1", "median", "q3", "max", "lower_whisker", "upper_whisker", "n_outliers"
    )


def charge_outliers(df: DataFrame, label: str = "churn_value", key: str = "customer_id") -> DataFrame:
    """Distinct (customer, class, measure, value) outside the box-plot fences of the class."""
    measures = charge_measures(df, label, key)
    fences = box_fences(measures, [label, "measure"]).select(label, "measure", "lower_fence", "upper_fence")
    joined = measures.join(F.broadcast(fences), [label, "measure"])
    outside = (F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))
    return (
        joined.where(outside)
        .select(key, label, "measure", "value", "lower_fence", "upper_fence")
        .distinct()
    )


def approx_quantiles(
    df: DataFrame,
    label: str = "churn_value",
    probabilities: Sequence[float] = (0.05, 0.25, 0.5, 0.75, 0.95),
    accuracy: int = 10000,
) -> DataFrame:
    """One-pass approximate percentiles of both charges per class (rank error ≈ n / accuracy)."""
    total = parse_decimal("total_charges")
    stacked = df.select(
        label,
        F.explode(
            F.array(
                F.struct(F.lit("monthly_charges").alias("measure"), F.col("monthly_charges").cast("double").alias("value")),
                F.struct(F.lit("total_charges").alias("measure"), total.alias("value")),
            )
        ).alias("_m"),
    ).select(label, "_m.measure", "_m.value")
    probs = list(probabilities)
    agg = stacked.where(F.col("value").isNotNull()).groupBy(label, "measure").agg(
        F.percentile_approx("value", probs, accuracy).alias("_values")
    )
    return agg.select(
        label,
        "measure",
        F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_values").alias("value"))).alias("_z"),
    ).select(label, "measure", F.col("_z.p").alias("p"), F.col("_z.value").alias("value"))


def approx_distinct(df: DataFrame, by: str = "city", key: str = "customer_id", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per group; fixed memory per group."""
    return df.groupBy(by).agg(F.approx_count_distinct(key, rsd).alias("customers"))


def rollup_rates(df: DataFrame, outer: str = "contract", inner: str = "internet_type", key: str = "customer_id") -> DataFrame:
    """Distinct customers and churners per (outer, inner), per outer, and overall, with a level.

    The grouping sets keep the customer in every set, so a customer counts once per subtotal.
    """
    per_customer = df.groupingSets(
        [[outer, inner, key], [outer, key], [key]], outer, inner, key
    ).agg(
        (F.grouping(outer) + F.grouping(inner)).alias("_level"),
        F.max(F.when(F.col("churn_value") == 1, 1).otherwise(0)).alias("_churned"),
    )
    grouped = per_customer.groupBy(outer, inner, F.col("_level").alias("level")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_churned").cast("long").alias("churned")
    )
    return grouped.select(
        outer, inner, F.col("level").cast("int").alias("level"), "customers", "churned",
        safe_ratio("churned", "customers").alias("churn_rate"),
    )


WHITESPACE_RUN = r"\s+"


def normalized_reason(c: str | Column) -> Column:
    """Reason text trimmed, inner white space collapsed and lower-cased; NULL when empty."""
    col = F.col(c) if isinstance(c, str) else c
    squashed = F.lower(F.trim(F.regexp_replace(col, WHITESPACE_RUN, " ")))
    return F.when(squashed != "", squashed)


def reason_breakdown(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Churned customers per (category, normalized reason) and their share of the category."""
    churned = df.where(F.col("churn_value") == 1).select(
        key, "churn_category", normalized_reason("churn_reason").alias("reason")
    )
    cells = churned.select("churn_category", "reason", key).distinct().groupBy("churn_category", "reason").agg(
        F.count(F.lit(1)).alias("customers")
    )
    categories = churned.select("churn_category", key).distinct().groupBy("churn_category").agg(
        F.count(F.lit(1)).alias("_category_customers")
    )
    return cells.join(categories, cells["churn_category"].eqNullSafe(categories["churn_category"])).select(
        cells["churn_category"], "reason", "customers", safe_ratio("customers", "_category_customers").alias("share")
    )


def revenue_at_risk(df: DataFrame, by: str = "city", key: str = "customer_id") -> DataFrame:
    """Monthly revenue and lifetime value of churned customers per city."""
    per_customer = df.groupBy(by, key).agg(
        F.max("monthly_charges").alias("monthly"),
        F.max("cltv").alias("cltv"),
        F.max("churn_value").alias("churn"),
    )
    lost = F.col("churn") == 1
    # Money is summed in whole cents: exact, and independent of summation order.
    cents = F.round(F.col("monthly") * F.lit(100)).cast("long")
    per_city = per_customer.groupBy(by).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(lost).alias("churned"),
        F.coalesce(F.sum(F.when(lost, cents)), F.lit(0)).alias("_cents_lost"),
        F.coalesce(F.sum(F.when(lost, F.col("cltv"))), F.lit(0)).cast("long").alias("cltv_lost"),
        F.sum(cents).alias("_cents"),
    )
    return per_city.select(
        by, "customers", "churned",
        (F.col("_cents_lost") / F.lit(100.0)).alias("revenue_lost"),
        "cltv_lost",
        F.try_divide(F.col("_cents_lost").cast("double"), F.when(F.col("_cents") != 0, F.col("_cents").cast("double"))).alias(
            "revenue_share"
        ),
    )


def zip_population(pop: DataFrame) -> DataFrame:
    """One population per zip: the row with the greatest pop_id among rows with a population."""
    return (
        pop.where(F.col("population").isNotNull())
        .groupBy("zip_code")
        .agg(F.max_by("population", "pop_id").alias("population"))
    )


def zip_churn_per_capita(df: DataFrame, pop: DataFrame) -> DataFrame:
    """Distinct and churned customers per zip, with churners per 10,000 residents."""
    counts = customer_counts(df.where(F.col("zip_code").isNotNull()), ["zip_code"])
    joined = counts.join(zip_population(pop), "zip_code", "left")
    per_10k = F.try_divide(F.lit(10000.0) * F.col("churned"), F.when(F.col("population") != 0, F.col("population").cast("double")))
    return joined.select("zip_code", "customers", "churned", "population", per_10k.alias("churn_per_10k"))


def exact_cuts(values: DataFrame, by: Sequence[str], parts: int) -> DataFrame:
    """Exact order-statistic cuts per group as one sorted array of distinct cut values.

    The k-th cut (k = 1 … parts − 1) is the ⌈k·n/parts⌉-th smallest value, counted in
    integers so no fraction is rounded. Rows are first collapsed map-side to
    (group, value, count), so the ordered scan per group runs over distinct values only.
    Returns one row per group: (group..., cuts).
    """
    counted = values.where(F.col("value").isNotNull()).groupBy(*by, "value").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*by).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = counted.select(
        *by, "value", F.sum("_n").over(w).alias("_cum"), F.sum("_n").over(Window.partitionBy(*by)).alias("_total")
    )
    ks = F.array(*[F.lit(k) for k in range(1, parts)])
    exploded = cumulative.select(*by, "value", "_cum", "_total", F.explode(ks).alias("_k"))
    target = F.floor((F.col("_k") * F.col("_total") + F.lit(parts - 1)) / F.lit(parts))
    per_k = exploded.where(F.col("_cum") >= target).groupBy(*by, "_k").agg(F.min("value").alias("cut"))
    return per_k.groupBy(*by).agg(F.array_sort(F.collect_set("cut")).alias("cuts"))


def bin_of(value: str | Column, cuts: str | Column) -> Column:
    """Number of cuts ≤ value, so bins are [lo, hi); NULL for a NULL value."""
    v = F.col(value) if isinstance(value, str) else value
    c = F.col(cuts) if isinstance(cuts, str) else cuts
    return F.when(v.isNotNull(), F.size(F.filter(c, lambda x: x <= v)).cast("int"))


def with_constant_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(1))


def population_band_churn(df: DataFrame, pop: DataFrame) -> DataFrame:
    """Churn rate by quartile band of the customer's zip population."""
    zips = zip_population(pop)
    cuts = exact_cuts(zips.select(F.col("population").cast("double").alias("value")), [], 4)
    # The cut table is one row of at most three values: a one-row broadcast.
    banded_zips = with_constant_key(zips).join(F.broadcast(with_constant_key(cuts)), "_one", "left").select(
        "zip_code", bin_of(F.col("population").cast("double"), F.coalesce("cuts", F.array().cast("array<double>"))).alias("band")
    )
    rows = df.select("customer_id", "churn_value", "zip_code").join(banded_zips.select("zip_code", "band"), "zip_code", "left")
    counts = customer_counts(rows, ["band"])
    return counts.select("band", "customers", "churned", safe_ratio("churned", "customers").alias("churn_rate"))


def score_band(c: str | Column) -> Column:
    """Score bands 0–10 → 1, 11–20 → 2, …, 91–100 → 10; NULL outside 0–100."""
    s = F.col(c) if isinstance(c, str) else c
    return F.when((s >= 0) & (s <= 100), F.greatest(F.lit(1), F.ceil(s / F.lit(10))).cast("int"))


def score_lift(df: DataFrame, score: str = "churn_score") -> DataFrame:
    """Churn rate per score band and its lift over the rate of all banded rows."""
    banded = df.select("customer_id", "churn_value", score_band(score).alias("band")).where(F.col("band").isNotNull())
    counts = customer_counts(banded, ["band"])
    overall = banded.agg(
        F.count_distinct("customer_id").alias("_all"),
        F.count_distinct(F.when(F.col("churn_value") == 1, F.col("customer_id"))).alias("_all_churned"),
    )
    rate = safe_ratio("churned", "customers")
    # The overall figures are one aggregate row; a constant key makes it a one-row broadcast.
    joined = counts.withColumn("_one", F.lit(1)).join(F.broadcast(overall.withColumn("_one", F.lit(1))), "_one")
    return joined.select(
        "band", "customers", "churned", rate.alias("churn_rate"),
        F.try_divide(rate, safe_ratio("_all_churned", "_all")).alias("lift"),
    )


def satisfaction_matrix(df: DataFrame) -> DataFrame:
    """Distinct customers per (satisfaction score, class) and their share of the score's customers."""
    cells = df.select("satisfaction_score", "churn_value", "customer_id").distinct().groupBy(
        "satisfaction_score", "churn_value"
    ).agg(F.count(F.lit(1)).alias("customers"))
    rows = df.select("satisfaction_score", "customer_id").distinct().groupBy("satisfaction_score").agg(
        F.count(F.lit(1)).alias("_row_customers")
    )
    return cells.join(rows, cells["satisfaction_score"].eqNullSafe(rows["satisfaction_score"])).select(
        cells["satisfaction_score"], "churn_value", "customers", safe_ratio("customers", "_row_customers").alias("row_share")
    )


def tenure_cohorts(df: DataFrame) -> DataFrame:
    """Churn rate per (contract, tenure year); tenure year = ceil(months / 12)."""
    rows = df.select("customer_id", "churn_value", "contract", F.ceil(F.col("tenure_months") / F.lit(12)).cast("int").alias("tenure_year"))
    counts = customer_counts(rows, ["contract", "tenure_year"])
    return counts.select("contract", "tenure_year", "customers", "churned", safe_ratio("churned", "customers").alias("churn_rate"))


SEGMENT_ATTRIBUTES = [
    "gender",
    "senior_citizen",
    "married",
    "offer",
    "internet_type",
    "contract",
    "paperless_billing",
    "payment_method",
]


def segment_rates(df: DataFrame, attributes: Sequence[str] = tuple(SEGMENT_ATTRIBUTES)) -> DataFrame:
    """Churn rate for every value of each attribute, as one long (attribute, value) table."""
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attributes])
    long = df.select("customer_id", "churn_value", F.explode(pairs).alias("_a")).select(
        "customer_id", "churn_value", "_a.attribute", "_a.value"
    )
    counts = customer_counts(long, ["attribute", "value"])
    return counts.select("attribute", "value", "customers", "churned", safe_ratio("churned", "customers").alias("churn_rate"))


def top_risk(df: DataFrame, n: int = 100) -> DataFrame:
    """Retained customers with the highest churn score, then highest value; a top-n report."""
    per_customer = df.where(F.col("churn_value") == 0).groupBy("customer_id").agg(
        F.max("churn_score").alias("churn_score"), F.max("cltv").alias("cltv"), F.max("monthly_charges").alias("monthly_charges")
    )
    order = [F.desc_nulls_last("churn_score"), F.desc_nulls_last("cltv"), F.asc("customer_id")]
    top = per_customer.orderBy(*order).limit(n)
    # At most n rows reach this window, so ranking them in one partition is cheap.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id", "churn_score", "cltv", "monthly_charges",
    )


def city_rank(df: DataFrame, min_customers: int = 30) -> DataFrame:
    """Cities with enough customers ranked by churn rate, equal rates sharing a rank."""
    counts = customer_counts(df.where(F.col("city").isNotNull()), ["city"]).where(F.col("customers") >= min_customers)
    rated = counts.withColumn("churn_rate", safe_ratio("churned", "customers"))
    # One row per qualifying city reaches the ranking window.
    return rated.select(
        "city", "customers", "churned", "churn_rate",
        F.rank().over(Window.orderBy(F.desc("churn_rate"))).cast("int").alias("rank"),
    )


def survival_curve(df: DataFrame, by: str = "contract", key: str = "customer_id") -> DataFrame:
    """Share of customers still there after each month of tenure (Kaplan-Meier), per ``by``.

    A customer who has not churned counts as at risk until its tenure and drops out unharmed.
    """
    customers = df.groupBy(key).agg(
        F.max(by).alias(by),
        F.max("tenure_months").alias("tenure_months"),
        F.max(F.when(F.col("churn_value") == 1, 1).otherwise(0)).alias("_churned"),
    )
    ends = customers.where(F.col("tenure_months").isNotNull()).groupBy(by, "tenure_months").agg(
        F.count(F.lit(1)).alias("_ended"), F.sum("_churned").alias("churned")
    )
    # The windows see one row per group and month, not customers.
    longest_first = Window.partitionBy(by).orderBy(F.desc("tenure_months"))
    shortest_first = Window.partitionBy(by).orderBy("tenure_months")
    at_risk = ends.withColumn("at_risk", F.sum("_ended").over(longest_first))
    survival = F.product(1 - F.col("churned") / F.col("at_risk")).over(shortest_first)
    return at_risk.select(by, "tenure_months", "at_risk", "churned", survival.alias("survival"))
