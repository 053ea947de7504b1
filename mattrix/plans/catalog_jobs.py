"""Jobs over the flat variant catalog (``catalog_variants``): cleaning
steps, audits, serving helpers and profiling.  Each job takes
``(spark, base_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mattrix.operators import catalog as cat
from mattrix.operators import profile as prof
from mattrix.session import new_output_dir, table
from mattrix.sources.catalog_csv import read_catalog_csv, write_catalog_csv
from mattrix.sources.schemas import CATALOG_COLUMNS, NUMERIC_COLUMNS


def _catalog(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "catalog_variants")


def fill_defaults(spark: SparkSession, base: str) -> DataFrame:
    return cat.fill_defaults(_catalog(spark, base)).select(
        "variant_id", "firmness", "rating", "reviews", "product_sold_number")


def drop_incomplete(spark: SparkSession, base: str) -> DataFrame:
    return cat.drop_incomplete(_catalog(spark, base)).select("variant_id")


def cap_ratings(spark: SparkSession, base: str) -> DataFrame:
    return cat.cap_values(_catalog(spark, base), "rating", 5.0).select("variant_id", "rating")


def range_violations(spark: SparkSession, base: str) -> DataFrame:
    return cat.range_violations(_catalog(spark, base))


def size_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return cat.size_anomalies(_catalog(spark, base))


def label_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return cat.label_conflicts(_catalog(spark, base))


def override_by_pattern(spark: SparkSession, base: str) -> DataFrame:
    return cat.override_by_pattern(_catalog(spark, base)).select("variant_id", "category", "material_type")


def dedup_variants(spark: SparkSession, base: str) -> DataFrame:
    return cat.dedup_variants(_catalog(spark, base)).select("variant_id")


def keep_top_brands(spark: SparkSession, base: str) -> DataFrame:
    priced = _catalog(spark, base).filter(F.col("price") > 0)
    return prof.keep_top_groups(priced, "brand", 10).select("variant_id", "brand")


def price_band_filter(spark: SparkSession, base: str) -> DataFrame:
    return cat.price_bands(_catalog(spark, base)).select("variant_id", "band")


def price_band_summary(spark: SparkSession, base: str) -> DataFrame:
    return cat.price_band_summary(_catalog(spark, base))


def facet_values(spark: SparkSession, base: str) -> DataFrame:
    return cat.facet_values(_catalog(spark, base))


def display_columns(spark: SparkSession, base: str) -> DataFrame:
    return cat.display_columns(_catalog(spark, base))


def audit_catalog(spark: SparkSession, base: str) -> DataFrame:
    return cat.audit_catalog(_catalog(spark, base))


def sample_n(spark: SparkSession, base: str) -> DataFrame:
    return cat.sample_n(_catalog(spark, base), "category", 5).select("category", "variant_id")


def publish_catalog_csv(spark: SparkSession, base: str) -> DataFrame:
    """Write the catalog as a headed CSV folder and read it back."""
    path = new_output_dir(spark, "catalog_csv")
    df = _catalog(spark, base).select(*CATALOG_COLUMNS)
    cols = ["variant_id", "product_name", "description", "price"]
    if not write_catalog_csv(df, path):
        return df.select(*cols).limit(0)
    return read_catalog_csv(spark, path).select(*cols)


def load_catalog_csv_from(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog CSV (byte-order mark allowed) with the declared schema."""
    return read_catalog_csv(spark, path).select("variant_id", "product_name", "description", "rating", "price")


def null_profile(spark: SparkSession, base: str) -> DataFrame:
    return prof.null_profile(_catalog(spark, base))


def distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    return prof.distinct_counts(_catalog(spark, base))


def distinct_counts_approx(spark: SparkSession, base: str) -> DataFrame:
    return prof.distinct_counts_approx(_catalog(spark, base))


def value_counts(spark: SparkSession, base: str) -> DataFrame:
    return prof.value_counts(_catalog(spark, base))


def top_values(spark: SparkSession, base: str) -> DataFrame:
    return prof.top_values(_catalog(spark, base))


def combination_counts(spark: SparkSession, base: str) -> DataFrame:
    return prof.combination_counts(_catalog(spark, base))


def group_counts(spark: SparkSession, base: str) -> DataFrame:
    return prof.group_counts(_catalog(spark, base))


def describe_numeric(spark: SparkSession, base: str) -> DataFrame:
    return prof.describe_numeric(_catalog(spark, base))


def shape_moments(spark: SparkSession, base: str) -> DataFrame:
    return prof.shape_moments(_catalog(spark, base))


def histogram(spark: SparkSession, base: str) -> DataFrame:
    return prof.histogram(_catalog(spark, base))


def density_curve(spark: SparkSession, base: str) -> DataFrame:
    return prof.density_curve(_catalog(spark, base))


def box_stats(spark: SparkSession, base: str) -> DataFrame:
    return prof.box_stats(_catalog(spark, base))


def grouped_box_stats(spark: SparkSession, base: str) -> DataFrame:
    return prof.grouped_box_stats(_catalog(spark, base))


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    return prof.correlation_matrix(_catalog(spark, base))


def chi_square(spark: SparkSession, base: str) -> DataFrame:
    return prof.chi_square(_catalog(spark, base))


def cramers_v_matrix(spark: SparkSession, base: str) -> DataFrame:
    return prof.cramers_v_matrix(_catalog(spark, base))


def text_length_profile(spark: SparkSession, base: str) -> DataFrame:
    """Word-count summary of descriptions; the 50-bin histogram is written aside."""
    summary, hist = prof.text_length_profile(_catalog(spark, base))
    hist.write.parquet(os.path.join(new_output_dir(spark, "text_length"), "histogram"))
    return summary


QUANTILE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def numeric_quantiles_approx(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles per numeric column (rank error about
    1/accuracy of n), each an actual value of the column, from mergeable
    per-partition sketches."""
    long = prof.numeric_long(_catalog(spark, base), NUMERIC_COLUMNS)
    q = long.groupBy("column_name").agg(
        F.percentile_approx("value", QUANTILE_PROBS, accuracy).alias("_q"))
    return q.select("column_name", F.posexplode("_q").alias("_i", "value")).select(
        "column_name", F.element_at(F.array(*[F.lit(p) for p in QUANTILE_PROBS]), F.col("_i") + 1).alias("p"),
        "value")


# DuckDB SQL stating what the jobs above return; the tests compare each job with it.
KEPT_ROWS_SQL = """
SELECT * FROM catalog_variants
WHERE description IS NOT NULL AND description <> '' AND brand IS NOT NULL AND width IS NOT NULL
  AND length IS NOT NULL AND thickness IS NOT NULL AND price IS NOT NULL AND origin IS NOT NULL
"""

FILL_DEFAULTS_SQL = """
SELECT variant_id, COALESCE(firmness, 'Không xác định') AS firmness, COALESCE(rating, 0.0) AS rating,
       COALESCE(reviews, 0) AS reviews, COALESCE(product_sold_number, 0) AS product_sold_number
FROM catalog_variants
"""

DROP_INCOMPLETE_SQL = "SELECT variant_id FROM (" + KEPT_ROWS_SQL + ")"

CAP_RATINGS_SQL = """
SELECT variant_id, CASE WHEN rating > 5 THEN 5.0 ELSE rating END AS rating FROM catalog_variants
"""

RANGE_VIOLATIONS_SQL = """
SELECT variant_id, 'price' AS rule, CAST(price AS DOUBLE) AS value FROM catalog_variants WHERE price > 50000000
UNION ALL SELECT variant_id, 'rating', rating FROM catalog_variants WHERE rating > 5
UNION ALL SELECT variant_id, 'length', length FROM catalog_variants WHERE length < 100
UNION ALL SELECT variant_id, 'width', width FROM catalog_variants WHERE width < 90
UNION ALL SELECT variant_id, 'thickness', thickness FROM catalog_variants WHERE thickness > 40
"""

SIZE_ANOMALIES_SQL = """
SELECT variant_id,
       CASE WHEN lower(product_name) LIKE '%em bé%' OR lower(product_name) LIKE '%trẻ em%'
              OR lower(product_name) LIKE '%bambino%' OR lower(product_name) LIKE '%cũi%'
              OR lower(product_name) LIKE '%nôi%' OR lower(product_name) LIKE '%baby%'
            THEN 'baby' ELSE 'anomaly' END AS kind,
       width, length, thickness
FROM catalog_variants
WHERE COALESCE(width < 70, false) OR COALESCE(length < 150, false) OR COALESCE(thickness < 2, false)
"""

LABEL_CONFLICTS_SQL = """
SELECT variant_id, product_name, material_type FROM catalog_variants
WHERE lower(product_name) LIKE '%cao su thiên nhiên%' AND lower(material_type) LIKE '%cao su tổng hợp%'
"""

OVERRIDE_BY_PATTERN_SQL = """
SELECT variant_id,
       CASE WHEN lower(product_name) LIKE '%cao su thiên nhiên%' THEN 'Cao su' ELSE category END AS category,
       CASE WHEN lower(product_name) LIKE '%cao su thiên nhiên%' THEN 'Cao su thiên nhiên' ELSE material_type END
           AS material_type
FROM catalog_variants
"""

DEDUP_VARIANTS_SQL = """
SELECT variant_id FROM (
  SELECT variant_id, row_number() OVER (PARTITION BY product_name, brand, width, length, thickness
                                        ORDER BY source_rank, product_pos, variant_pos, variant_id) AS rn
  FROM catalog_variants) t
WHERE rn = 1
"""

KEEP_TOP_BRANDS_SQL = """
WITH priced AS (SELECT * FROM catalog_variants WHERE price > 0),
top AS (SELECT brand FROM priced WHERE brand IS NOT NULL GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 10)
SELECT variant_id, brand FROM priced WHERE brand IN (SELECT brand FROM top)
"""

PRICE_BAND_FILTER_SQL = """
SELECT variant_id, band FROM catalog_variants JOIN (VALUES
  ('under_5m', 0, 5000000), ('5m_10m', 5000000, 10000000), ('10m_15m', 10000000, 15000000),
  ('15m_30m', 15000000, 30000000), ('over_30m', 30000000, NULL)) AS b(band, lo, hi)
ON price >= lo AND (hi IS NULL OR price <= hi)
"""

PRICE_BAND_SUMMARY_SQL = """
SELECT category, band, count(*) AS variants, count(DISTINCT product_name) AS products
FROM catalog_variants JOIN (VALUES
  ('under_5m', 0, 5000000), ('5m_10m', 5000000, 10000000), ('10m_15m', 10000000, 15000000),
  ('15m_30m', 15000000, 30000000), ('over_30m', 30000000, NULL)) AS b(band, lo, hi)
ON price >= lo AND (hi IS NULL OR price <= hi)
GROUP BY category, band
"""

CATEGORICAL_LONG_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM catalog_variants WHERE {c} IS NOT NULL"
    for c in ["brand", "material_type", "category", "origin", "firmness"])

VALUE_COUNTS_SQL = "SELECT column_name, value, count(*) AS n FROM (" + CATEGORICAL_LONG_SQL + ") GROUP BY ALL"

TOP_VALUES_SQL = """
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, n FROM (
  SELECT column_name, value, n, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rank
  FROM (""" + VALUE_COUNTS_SQL + """)) t WHERE rank <= 15
"""

COMBINATION_COUNTS_SQL = """
SELECT category, firmness, count(*) AS n FROM catalog_variants
WHERE category IS NOT NULL AND firmness IS NOT NULL GROUP BY ALL
"""

GROUP_COUNTS_SQL = """
SELECT 'category' AS grouping, category AS group_value, count(product_name) AS n FROM catalog_variants
WHERE category IS NOT NULL GROUP BY category
UNION ALL
SELECT 'brand', brand, count(product_name) FROM catalog_variants WHERE brand IS NOT NULL GROUP BY brand
"""

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count, "
    f"round(100.0 * (count(*) - count({c})) / count(*), 1) AS null_pct, "
    f"CASE WHEN 100.0 * (count(*) - count({c})) / count(*) > 30 THEN 'high' "
    f"WHEN 100.0 * (count(*) - count({c})) / count(*) > 5 THEN 'medium' ELSE 'low' END AS severity "
    f"FROM catalog_variants" for c in CATALOG_COLUMNS)

DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct FROM catalog_variants" for c in CATALOG_COLUMNS)

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, "
    f"quantile_cont({c}, 0.75) AS q3, CAST(max({c}) AS DOUBLE) AS max FROM catalog_variants"
    for c in NUMERIC_COLUMNS)

NUMERIC_LONG_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM catalog_variants WHERE {c} IS NOT NULL"
    for c in NUMERIC_COLUMNS)

BOX_STATS_SQL = """
WITH long AS (""" + NUMERIC_LONG_SQL + """),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM long GROUP BY column_name)
SELECT q.column_name, q1, median, q3,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers
FROM long JOIN q USING (column_name) GROUP BY q.column_name, q1, median, q3
"""

CORRELATION_PAIRS = [(a, b) for a in prof.CORRELATION_COLUMNS for b in prof.CORRELATION_COLUMNS]

CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count({a}, {b}) AS n, "
    f"CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 "
    f"THEN least(1.0, greatest(-1.0, regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})))) END AS r "
    f"FROM catalog_variants WHERE price > 0 AND rating <= 5" for a, b in CORRELATION_PAIRS)

SHAPE_MOMENTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    f"CASE WHEN count({c}) < 3 THEN NULL WHEN stddev_pop({c}) = 0 THEN 0.0 ELSE skewness({c}) END AS skewness, "
    f"CASE WHEN count({c}) < 4 THEN NULL WHEN stddev_pop({c}) = 0 THEN 0.0 ELSE kurtosis({c}) END AS kurtosis "
    f"FROM catalog_variants" for c in NUMERIC_COLUMNS)

CHI_SQUARE_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, n, r, k,
       CASE WHEN r <= 1 OR k <= 1 THEN 0.0
            WHEN r = 2 AND k = 2 THEN n * pow(greatest(d - n / 2.0, 0.0), 2) / pp
            ELSE n * (s - 1) END AS chi2
FROM (SELECT max(n) AS n, count(DISTINCT x) AS r, count(DISTINCT y) AS k, sum(o * o / (rt * ct)) AS s,
             max(abs(o * n - rt * ct)) AS d, max(rt * (n - rt) * ct * (n - ct)) AS pp
      FROM (SELECT x, y, o, sum(o) OVER (PARTITION BY x) AS rt, sum(o) OVER (PARTITION BY y) AS ct,
                   sum(o) OVER () AS n
            FROM (SELECT CAST({a} AS VARCHAR) AS x, CAST({b} AS VARCHAR) AS y, CAST(count(*) AS DOUBLE) AS o
                  FROM catalog_variants WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY ALL)))"""
    for a, b in [(x, y) for i, x in enumerate(sorted(prof.CATEGORICAL_COLUMNS))
                 for y in sorted(prof.CATEGORICAL_COLUMNS)[i + 1:]])
