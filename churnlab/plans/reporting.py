"""Report jobs: each reads the snapshot tables of a data folder and returns one report.

Each job has a reference SQL statement beside it, written for DuckDB over the same tables
registered as views under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlab.operators import areas
from churnlab.operators import reports as R
from churnlab.sources.tables import read_table

# Decimal text as the snapshot writes it, for the SQL statements below.
SQL_DECIMAL = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"
SQL_TOTAL_CHARGES = (
    f"CASE WHEN regexp_full_match(trim(total_charges), {SQL_DECIMAL}) THEN CAST(trim(total_charges) AS DOUBLE) END"
)
SQL_CHURNED_FLAG = "max(CASE WHEN churn_value = 1 THEN 1 ELSE 0 END)"


def _snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "churn_snapshot")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per churn class and their share."""
    return R.class_distribution(_snapshot(spark, data_dir))


CLASS_DISTRIBUTION_SQL = """
WITH c AS (SELECT churn_value, count(DISTINCT customer_id) AS customers FROM churn_snapshot GROUP BY churn_value)
SELECT churn_value, customers, CAST(100 AS DOUBLE) * customers / sum(customers) OVER () AS percentage FROM c
"""


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 cities with the most customer rows."""
    return R.top_segments(_snapshot(spark, data_dir), "city", "customer_id", 50)


TOP_CITIES_SQL = """
SELECT city, count(customer_id) AS n_customers FROM churn_snapshot GROUP BY city
ORDER BY n_customers DESC, city ASC NULLS FIRST LIMIT 50
"""


def city_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate of the 50 cities with the most distinct customers."""
    return R.segment_rate(_snapshot(spark, data_dir), "city", "churn_value", "customer_id", 50, 2)


CITY_CHURN_RATE_SQL = """
WITH pc AS (SELECT city, customer_id, sum(churn_value) AS s FROM churn_snapshot GROUP BY city, customer_id),
g AS (SELECT city, CAST(sum(s) AS BIGINT) AS churned, count(*) AS customers FROM pc GROUP BY city)
SELECT city, churned, customers,
       CAST((200 * churned + customers) // (2 * customers) AS DOUBLE) / 100 AS churn_rate
FROM g ORDER BY customers DESC, city ASC NULLS FIRST LIMIT 50
"""


def geo_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churners and churn rate per coordinate pair."""
    return R.geo_rate(_snapshot(spark, data_dir))


GEO_CHURN_RATE_SQL = """
WITH pc AS (SELECT latitude, longitude, customer_id, sum(churn_value) AS s FROM churn_snapshot GROUP BY ALL)
SELECT latitude, longitude, count(*) AS customers, CAST(sum(s) AS BIGINT) AS churned,
       CAST(sum(s) AS DOUBLE) / count(*) AS churn_rate
FROM pc GROUP BY latitude, longitude
"""


def charge_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of total and monthly charges per churn class."""
    return R.box_stats(_snapshot(spark, data_dir))


CHARGE_MEASURES_SQL = f"""
m AS (
  SELECT customer_id, churn_value, 'total_charges' AS measure, round({SQL_TOTAL_CHARGES}) AS value FROM churn_snapshot
  UNION ALL
  SELECT customer_id, churn_value, 'monthly_charges' AS measure, monthly_charges AS value FROM churn_snapshot
),
v AS (SELECT * FROM m WHERE value IS NOT NULL),
f AS (
  SELECT churn_value, measure, count(*) AS n, min(value) AS mn, quantile_cont(value, 0.25) AS q1,
         quantile_cont(value, 0.5) AS med, quantile_cont(value, 0.75) AS q3, max(value) AS mx
  FROM v GROUP BY churn_value, measure
),
fe AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM f)
"""

CHARGE_BOX_STATS_SQL = f"""
WITH {CHARGE_MEASURES_SQL}
SELECT fe.churn_value, fe.measure, n, mn AS min, q1, med AS median, q3, mx AS max,
       min(value) FILTER (WHERE value >= lf AND value <= uf) AS lower_whisker,
       max(value) FILTER (WHERE value >= lf AND value <= uf) AS upper_whisker,
       count(*) FILTER (WHERE value < lf OR value > uf) AS n_outliers
FROM fe JOIN v ON fe.churn_value = v.churn_value AND fe.measure = v.measure
GROUP BY fe.churn_value, fe.measure, n, mn, q1, med, q3, mx
"""


def charge_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose charges fall outside the box-plot fences of their class."""
    return R.charge_outliers(_snapshot(spark, data_dir))


CHARGE_OUTLIERS_SQL = f"""
WITH {CHARGE_MEASURES_SQL}
SELECT DISTINCT v.customer_id, v.churn_value, v.measure, v.value, lf AS lower_fence, uf AS upper_fence
FROM v JOIN fe ON fe.churn_value = v.churn_value AND fe.measure = v.measure
WHERE v.value < lf OR v.value > uf
"""


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate charge percentiles per churn class in one pass."""
    return R.approx_quantiles(_snapshot(spark, data_dir))


def approx_distinct_customers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per city."""
    return R.approx_distinct(_snapshot(spark, data_dir))


def churn_rate_by_service_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by contract and internet type with subtotals and a grand total."""
    return R.rollup_rates(_snapshot(spark, data_dir))


CHURN_RATE_BY_SERVICE_MIX_SQL = f"""
WITH pc AS (
  SELECT contract, internet_type, customer_id, GROUPING(contract, internet_type) AS gid, {SQL_CHURNED_FLAG} AS ch
  FROM churn_snapshot
  GROUP BY GROUPING SETS ((contract, internet_type, customer_id), (contract, customer_id), (customer_id))
)
SELECT contract, internet_type, CAST(CASE gid WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       count(*) AS customers, CAST(sum(ch) AS BIGINT) AS churned, CAST(sum(ch) AS DOUBLE) / count(*) AS churn_rate
FROM pc GROUP BY contract, internet_type, gid
"""


def churn_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churned customers by category and normalized reason."""
    return R.reason_breakdown(_snapshot(spark, data_dir))


CHURN_REASON_BREAKDOWN_SQL = r"""
WITH c AS (
  SELECT customer_id, churn_category,
         NULLIF(lower(trim(regexp_replace(churn_reason, '\s+', ' ', 'g'))), '') AS reason
  FROM churn_snapshot WHERE churn_value = 1
),
cells AS (SELECT churn_category, reason, count(DISTINCT customer_id) AS customers FROM c GROUP BY ALL),
cats AS (SELECT churn_category, count(DISTINCT customer_id) AS n FROM c GROUP BY ALL)
SELECT cells.churn_category, reason, customers, CAST(customers AS DOUBLE) / n AS share
FROM cells JOIN cats ON cells.churn_category IS NOT DISTINCT FROM cats.churn_category
"""


def revenue_at_risk_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue and lifetime value lost to churn per city."""
    return R.revenue_at_risk(_snapshot(spark, data_dir))


REVENUE_AT_RISK_BY_CITY_SQL = """
WITH pc AS (
  SELECT city, customer_id, max(monthly_charges) AS m, max(cltv) AS v, max(churn_value) AS ch
  FROM churn_snapshot GROUP BY city, customer_id
),
g AS (
  SELECT city, count(*) AS customers, count(*) FILTER (WHERE ch = 1) AS churned,
         coalesce(sum(CAST(round(m * 100) AS BIGINT)) FILTER (WHERE ch = 1), 0) AS cents_lost,
         CAST(coalesce(sum(v) FILTER (WHERE ch = 1), 0) AS BIGINT) AS cltv_lost,
         sum(CAST(round(m * 100) AS BIGINT)) AS cents
  FROM pc GROUP BY city
)
SELECT city, customers, churned, CAST(cents_lost AS DOUBLE) / 100 AS revenue_lost, cltv_lost,
       CASE WHEN cents <> 0 THEN CAST(cents_lost AS DOUBLE) / CAST(cents AS DOUBLE) END AS revenue_share
FROM g
"""

SQL_ZIP_POPULATION = """
pop AS (
  SELECT zip_code, arg_max(population, pop_id) AS population FROM zip_population
  WHERE population IS NOT NULL GROUP BY zip_code
)"""


def zip_churn_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churned customers per 10,000 residents of each zip code."""
    return R.zip_churn_per_capita(_snapshot(spark, data_dir), read_table(spark, data_dir, "zip_population"))


ZIP_CHURN_PER_CAPITA_SQL = f"""
WITH {SQL_ZIP_POPULATION},
pc AS (SELECT zip_code, customer_id, {SQL_CHURNED_FLAG} AS ch FROM churn_snapshot WHERE zip_code IS NOT NULL GROUP BY ALL),
z AS (SELECT zip_code, count(*) AS customers, CAST(sum(ch) AS BIGINT) AS churned FROM pc GROUP BY zip_code)
SELECT z.zip_code, customers, churned, pop.population,
       CASE WHEN pop.population <> 0 THEN CAST(10000 AS DOUBLE) * churned / pop.population END AS churn_per_10k
FROM z LEFT JOIN pop ON z.zip_code = pop.zip_code
"""


def population_band_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by quartile band of zip population."""
    return R.population_band_churn(_snapshot(spark, data_dir), read_table(spark, data_dir, "zip_population"))


POPULATION_BAND_CHURN_SQL = f"""
WITH {SQL_ZIP_POPULATION},
zp AS (SELECT population, row_number() OVER (ORDER BY population) AS rn, count(*) OVER () AS n FROM pop),
cuts AS (SELECT DISTINCT population AS cut FROM zp
         WHERE rn IN ((n + 3) // 4, (2 * n + 3) // 4, (3 * n + 3) // 4)),
bz AS (SELECT zip_code, (SELECT count(*) FROM cuts WHERE cut <= pop.population) AS band FROM pop),
r AS (SELECT s.customer_id, s.churn_value, bz.band FROM churn_snapshot s LEFT JOIN bz ON s.zip_code = bz.zip_code),
pc AS (SELECT band, customer_id, {SQL_CHURNED_FLAG} AS ch FROM r GROUP BY ALL)
SELECT CAST(band AS INTEGER) AS band, count(*) AS customers, CAST(sum(ch) AS BIGINT) AS churned,
       CAST(sum(ch) AS DOUBLE) / count(*) AS churn_rate
FROM pc GROUP BY band
"""


def churn_score_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and lift per churn-score band."""
    return R.score_lift(_snapshot(spark, data_dir))


CHURN_SCORE_LIFT_SQL = f"""
WITH b AS (
  SELECT customer_id, churn_value,
         CASE WHEN churn_score BETWEEN 0 AND 100 THEN greatest(1, CAST(ceil(churn_score / 10) AS INTEGER)) END AS band
  FROM churn_snapshot
),
bb AS (SELECT * FROM b WHERE band IS NOT NULL),
pc AS (SELECT band, customer_id, {SQL_CHURNED_FLAG} AS ch FROM bb GROUP BY ALL),
g AS (SELECT band, count(*) AS customers, CAST(sum(ch) AS BIGINT) AS churned FROM pc GROUP BY band),
o AS (SELECT count(DISTINCT customer_id) AS a, count(DISTINCT customer_id) FILTER (WHERE churn_value = 1) AS c FROM bb)
SELECT band, customers, churned, CAST(churned AS DOUBLE) / customers AS churn_rate,
       (CAST(churned AS DOUBLE) / customers) / (CAST(o.c AS DOUBLE) / o.a) AS lift
FROM g, o
"""


def satisfaction_churn_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per satisfaction score and churn class."""
    return R.satisfaction_matrix(_snapshot(spark, data_dir))


SATISFACTION_CHURN_MATRIX_SQL = """
WITH cells AS (SELECT satisfaction_score, churn_value, count(DISTINCT customer_id) AS customers FROM churn_snapshot GROUP BY ALL),
r AS (SELECT satisfaction_score, count(DISTINCT customer_id) AS n FROM churn_snapshot GROUP BY ALL)
SELECT cells.satisfaction_score, churn_value, customers, CAST(customers AS DOUBLE) / n AS row_share
FROM cells JOIN r ON cells.satisfaction_score IS NOT DISTINCT FROM r.satisfaction_score
"""


def tenure_cohort_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by contract and tenure year."""
    return R.tenure_cohorts(_snapshot(spark, data_dir))


TENURE_COHORT_CHURN_SQL = f"""
WITH pc AS (
  SELECT contract, CAST(ceil(tenure_months / 12) AS INTEGER) AS tenure_year, customer_id, {SQL_CHURNED_FLAG} AS ch
  FROM churn_snapshot GROUP BY ALL
)
SELECT contract, tenure_year, count(*) AS customers, CAST(sum(ch) AS BIGINT) AS churned,
       CAST(sum(ch) AS DOUBLE) / count(*) AS churn_rate
FROM pc GROUP BY contract, tenure_year
"""


def segment_churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate for every value of the main customer attributes."""
    return R.segment_rates(_snapshot(spark, data_dir))


SEGMENT_CHURN_RATES_SQL = (
    "WITH l AS ("
    + " UNION ALL ".join(
        f"SELECT '{a}' AS attribute, CAST({a} AS VARCHAR) AS value, customer_id, churn_value FROM churn_snapshot"
        for a in R.SEGMENT_ATTRIBUTES
    )
    + f"""),
pc AS (SELECT attribute, value, customer_id, {SQL_CHURNED_FLAG} AS ch FROM l GROUP BY ALL)
SELECT attribute, value, count(*) AS customers, CAST(sum(ch) AS BIGINT) AS churned,
       CAST(sum(ch) AS DOUBLE) / count(*) AS churn_rate
FROM pc GROUP BY attribute, value
"""
)


def top_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 retained customers with the highest churn score."""
    return R.top_risk(_snapshot(spark, data_dir), 100)


TOP_RISK_CUSTOMERS_SQL = """
WITH pc AS (
  SELECT customer_id, max(churn_score) AS churn_score, max(cltv) AS cltv, max(monthly_charges) AS monthly_charges
  FROM churn_snapshot WHERE churn_value = 0 GROUP BY customer_id
),
r AS (
  SELECT CAST(row_number() OVER (ORDER BY churn_score DESC NULLS LAST, cltv DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
         customer_id, churn_score, cltv, monthly_charges
  FROM pc
)
SELECT * FROM r WHERE rank <= 100
"""


def city_churn_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities with at least 30 customers ranked by churn rate."""
    return R.city_rank(_snapshot(spark, data_dir), 30)


CITY_CHURN_RANK_SQL = f"""
WITH pc AS (SELECT city, customer_id, {SQL_CHURNED_FLAG} AS ch FROM churn_snapshot WHERE city IS NOT NULL GROUP BY ALL),
g AS (SELECT city, count(*) AS customers, CAST(sum(ch) AS BIGINT) AS churned FROM pc GROUP BY city HAVING count(*) >= 30)
SELECT city, customers, churned, CAST(churned AS DOUBLE) / customers AS churn_rate,
       CAST(rank() OVER (ORDER BY CAST(churned AS DOUBLE) / customers DESC) AS INTEGER) AS rank
FROM g
"""


def tenure_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers still with the company after each month of tenure, per contract."""
    return R.survival_curve(_snapshot(spark, data_dir))


TENURE_SURVIVAL_CURVE_SQL = f"""
WITH pc AS (
  SELECT customer_id, max(contract) AS contract, max(tenure_months) AS tenure_months, {SQL_CHURNED_FLAG} AS ch
  FROM churn_snapshot GROUP BY customer_id
), ends AS (
  SELECT contract, tenure_months, count(*) AS n, sum(ch) AS churned
  FROM pc WHERE tenure_months IS NOT NULL GROUP BY ALL
), risk AS (
  SELECT *, sum(n) OVER (PARTITION BY contract ORDER BY tenure_months DESC) AS at_risk FROM ends
)
SELECT contract, tenure_months, CAST(at_risk AS BIGINT) AS at_risk, CAST(churned AS BIGINT) AS churned,
       product(1 - churned / at_risk) OVER (PARTITION BY contract ORDER BY tenure_months) AS survival
FROM risk
"""


def churn_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and churners within 25 km of every place, and how many churners exceed the company average."""
    return areas.churn_hotspots(_snapshot(spark, data_dir))


CHURN_HOTSPOTS_SQL = """
WITH pc AS (
  SELECT latitude, longitude, customer_id, max(CASE WHEN churn_value = 1 THEN 1 ELSE 0 END) AS c FROM churn_snapshot
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL
), p AS (SELECT latitude, longitude, count(*) AS n, sum(c) AS c FROM pc GROUP BY latitude, longitude),
overall AS (SELECT sum(c) / CAST(sum(n) AS DOUBLE) AS r FROM p),
near AS (
  SELECT a.latitude, a.longitude, b.n, b.c FROM p a JOIN p b
  ON 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
     + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 25.0
), s AS (SELECT latitude, longitude, CAST(sum(n) AS BIGINT) AS customers, CAST(sum(c) AS BIGINT) AS churned FROM near GROUP BY ALL)
SELECT latitude, longitude, customers, churned, churned / CAST(customers AS DOUBLE) AS churn_rate,
       churned - customers * r AS excess_churned FROM s, overall
"""
