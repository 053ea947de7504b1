"""Jobs over the crawled product feeds (``feed_products``) and the brand
registry.  Each job takes ``(spark, base_dir)``, reads the tables below
``base_dir`` and returns a DataFrame; the work is in ``mattrix.operators``
and ``mattrix.functions``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mattrix.functions import fields, rules
from mattrix.functions.text import collapse_ws
from mattrix.operators import catalog as cat
from mattrix.operators import enrich
from mattrix.session import new_output_dir, table
from mattrix.sources import feeds
from mattrix.sources.schemas import FEED_SCHEMA


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "feed_products")


def _registry(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "brand_registry")


def clean_sold_counts(spark: SparkSession, base: str) -> DataFrame:
    """Sold-count text to an integer by joining its digits (0 when none)."""
    return _feed(spark, base).select("record_id", fields.sold_count("product_sold_number").alias("sold"))


def expand_compact_counts(spark: SparkSession, base: str) -> DataFrame:
    """Compact sold counts ('bán 1.2k') of the shop that writes them."""
    return (_feed(spark, base).filter(F.col("shop") == "giuongviet")
            .select("record_id", fields.compact_count("product_sold_number").alias("sold")))


def warranty_months(spark: SparkSession, base: str) -> DataFrame:
    return _feed(spark, base).select(
        "record_id", fields.warranty_months(F.col("specifications.warranty")).alias("warranty"))


def _elements(spark: SparkSession, base: str) -> DataFrame:
    return _feed(spark, base).select(
        "record_id", F.posexplode("variations").alias("variant_pos", "v")
    ).withColumn("variant_pos", F.col("variant_pos").cast("int"))


def split_size(spark: SparkSession, base: str) -> DataFrame:
    w, l = fields.size_parts(F.col("v.size"))
    return _elements(spark, base).select("record_id", "variant_pos", w.alias("width"), l.alias("length"))


def repair_thickness(spark: SparkSession, base: str) -> DataFrame:
    return _elements(spark, base).select(
        "record_id", "variant_pos", fields.thickness_cm(F.col("v.thickness")).alias("thickness"))


def collapse_whitespace(spark: SparkSession, base: str) -> DataFrame:
    return _feed(spark, base).select(
        "record_id", collapse_ws("product_name").alias("product_name"),
        collapse_ws("description").alias("description"))


def clean_lines(spark: SparkSession, base: str) -> DataFrame:
    return _feed(spark, base).select(
        "record_id", fields.clean_lines("description", "shop").alias("description"))


def absolutize_urls(spark: SparkSession, base: str) -> DataFrame:
    return _feed(spark, base).select(
        "record_id", fields.absolutize("image_url").alias("image_url"), fields.absolutize("link").alias("link"))


def find_warranty_mentions(spark: SparkSession, base: str) -> DataFrame:
    return _feed(spark, base).select("record_id", fields.warranty_mention("description").alias("mention"))


def _material_text():
    return F.lower(F.concat_ws(" ", "product_name", "description", "specifications.layer_composition"))


def detect_materials(spark: SparkSession, base: str) -> DataFrame:
    """Material label and category from tags found in the product's text."""
    material, category = rules.detect_material(_material_text())
    return _feed(spark, base).select("record_id", material.alias("material_type"), category.alias("category"))


def normalize_materials(spark: SparkSession, base: str) -> DataFrame:
    return _feed(spark, base).select("record_id", rules.normalize_material("material_type").alias("material_type"))


def derive_category(spark: SparkSession, base: str) -> DataFrame:
    return _feed(spark, base).select(
        "record_id", rules.derive_category(rules.normalize_material("material_type")).alias("category"))


def normalize_brands(spark: SparkSession, base: str) -> DataFrame:
    feed = _feed(spark, base).select("record_id", "shop", "brand")
    return enrich.normalize_brands(feed, _registry(spark, base)).select("record_id", "brand")


def detect_brands(spark: SparkSession, base: str) -> DataFrame:
    feed = _feed(spark, base).select("record_id", "shop", "brand", "product_name")
    return enrich.detect_brands(feed, _registry(spark, base)).select("record_id", "brand")


def normalize_firmness(spark: SparkSession, base: str) -> DataFrame:
    return _feed(spark, base).select(
        "record_id", rules.normalize_firmness(F.col("specifications.firmness")).alias("firmness"))


def infer_firmness(spark: SparkSession, base: str) -> DataFrame:
    """Firmness from detected material and category, for the shop without one."""
    material, category = rules.detect_material(_material_text())
    return (_feed(spark, base).filter(F.col("shop") == "demngon")
            .select("record_id", rules.infer_firmness(material, category).alias("firmness")))


def standardize_origin(spark: SparkSession, base: str) -> DataFrame:
    return _feed(spark, base).select(
        "record_id", rules.standardize_origin(F.col("specifications.origin")).alias("origin"))


def conform_feed_columns(spark: SparkSession, base: str) -> DataFrame:
    return cat.conform_columns(_feed(spark, base)).select(
        "record_id", "shop", "product_name", "reviews", "product_sold_number", "origin", "warranty", "firmness")


def flatten_variants(spark: SparkSession, base: str) -> DataFrame:
    return cat.flatten_variants(_feed(spark, base)).select(
        "record_id", "variant_pos", "product_name", "brand", "origin", "warranty", "firmness",
        "size", "thickness", "price")


def type_variant_fields(spark: SparkSession, base: str) -> DataFrame:
    return cat.type_variant_fields(cat.flatten_variants(_feed(spark, base))).select(
        "record_id", "variant_pos", "product_name", "description", "warranty", "firmness", "origin",
        "width", "length", "thickness", "price")


def drop_empty_variants(spark: SparkSession, base: str) -> DataFrame:
    return cat.drop_empty_variants(_feed(spark, base)).select("record_id", "shop")


def union_sources(spark: SparkSession, base: str) -> DataFrame:
    parts = cat.split_by_shop(_feed(spark, base).drop("shop"))
    return cat.union_sources(*parts).select("record_id", "source_rank", "product_pos")


def latest_crawl_per_link(spark: SparkSession, base: str) -> DataFrame:
    """Most recent crawl per (shop, link), merged into a stored feed table.

    The merge unions the stored table with the new batch and keeps the
    latest crawl per key, so a late, older crawl never replaces a newer one.
    """
    batch = (_feed(spark, base).withColumn("link", F.trim("link"))
             .filter(F.col("link").isNotNull() & (F.col("link") != "")))
    store = new_output_dir(spark, "feed_latest")
    merged = merge_latest(batch, None)
    merged.write.parquet(store)
    return spark.read.parquet(store).select("shop", "link", "record_id", "crawled_at")


def merge_latest(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Latest crawl per (shop, link) over a stored table and a new batch;
    ties go to the higher record_id.  A batch that arrives again changes
    nothing, and records without a link stand for themselves."""
    rows = batch if stored is None else stored.unionByName(batch, allowMissingColumns=True)
    no_link = F.coalesce(F.trim("link"), F.lit("")) == ""
    newest = Window.partitionBy("shop", F.trim("link"), F.when(no_link, F.col("record_id"))).orderBy(
        F.desc("crawled_at"), F.desc("record_id"))
    return rows.withColumn("_newest", F.row_number().over(newest)).where("_newest = 1").drop("_newest")


def load_product_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Read feeds with the declared schema, write valid records to a nested
    table and the rest to a quarantine table with the failed check."""
    raw = feeds.read_product_feed(spark, os.path.join(base, "feed_products.parquet"), fmt="parquet",
                                  schema=FEED_SCHEMA)
    checked = feeds.validate_feed(raw)
    out = new_output_dir(spark, "feeds")
    checked.filter("valid").drop("valid", "reason", "n_variations").write.parquet(os.path.join(out, "valid"))
    checked.filter("NOT valid").drop("valid", "n_variations").write.parquet(os.path.join(out, "quarantine"))
    return checked.select("record_id", "shop", "valid", "reason", "n_variations")


def publish_product_feed(spark: SparkSession, base: str) -> DataFrame:
    """Write valid records as UTF-8 JSON and read them back with the schema."""
    raw = feeds.read_product_feed(spark, os.path.join(base, "feed_products.parquet"), fmt="parquet")
    valid, _ = feeds.split_valid(raw)
    path = new_output_dir(spark, "feed_json")
    cols = ["record_id", "shop", "product_name", "description", "specifications", "variations"]
    if not feeds.write_product_feed(valid, path):
        return spark.createDataFrame([], FEED_SCHEMA).select(*cols)
    return feeds.read_product_feed(spark, path).select(*cols)


def empty_variant_report(spark: SparkSession, base: str) -> DataFrame:
    """Per shop, products without variations; offenders are written aside."""
    report, offenders = cat.empty_variant_report(_feed(spark, base))
    offenders.write.parquet(new_output_dir(spark, "empty_variations"))
    return report.select("shop", "products", "empty", "empty_pct")


def lookup_origin(spark: SparkSession, base: str) -> DataFrame:
    feed = _feed(spark, base).select("record_id", "shop", "brand")
    return enrich.lookup_origin(feed, _registry(spark, base)).select("record_id", "origin")


def match_brand_origin(spark: SparkSession, base: str) -> DataFrame:
    feed = _feed(spark, base).select("record_id", "shop", "brand")
    return enrich.match_brand_origin(feed, _registry(spark, base)).select("record_id", "brand", "origin")


def resolve_warranty(spark: SparkSession, base: str) -> DataFrame:
    out = enrich.resolve_warranty(_feed(spark, base))
    return out.select("record_id", "warranty", F.col("warranty_source").alias("source"))


def clean_catalog(spark: SparkSession, base: str) -> DataFrame:
    """All shops' raw feeds to the clean variant catalog, from the latest crawl
    of each product."""
    return cat.clean_catalog(merge_latest(_feed(spark, base), None), _registry(spark, base))


# DuckDB SQL stating what the jobs above return; the tests compare each job with it.
CLEAN_SOLD_COUNTS_SQL = """
SELECT record_id,
       COALESCE(TRY_CAST(NULLIF(regexp_replace(product_sold_number, '[^0-9]', '', 'g'), '') AS BIGINT), 0) AS sold
FROM feed_products
"""

ABSOLUTIZE_URLS_SQL = """
SELECT record_id,
       CASE WHEN starts_with(image_url, '//') THEN 'https:' || image_url ELSE image_url END AS image_url,
       CASE WHEN starts_with(link, '//') THEN 'https:' || link ELSE link END AS link
FROM feed_products
"""

DROP_EMPTY_VARIANTS_SQL = """
SELECT record_id, shop FROM feed_products
WHERE NOT (shop = 'demngon' AND COALESCE(len(variations), 0) = 0)
"""

CONFORM_FEED_COLUMNS_SQL = """
SELECT record_id, shop, product_name, reviews, CAST(product_sold_number AS VARCHAR) AS product_sold_number,
       specifications.origin AS origin, specifications.warranty AS warranty, specifications.firmness AS firmness
FROM feed_products
"""

UNION_SOURCES_SQL = """
SELECT record_id,
       CAST(CASE shop WHEN 'nemxanh' THEN 1 WHEN 'giuongviet' THEN 2 WHEN 'khoemdem' THEN 3 ELSE 4 END AS INTEGER)
           AS source_rank,
       CAST(row_number() OVER (PARTITION BY shop ORDER BY record_id) - 1 AS BIGINT) AS product_pos
FROM feed_products
WHERE shop IN ('nemxanh', 'giuongviet', 'khoemdem', 'demngon')
"""

LATEST_CRAWL_PER_LINK_SQL = """
SELECT shop, link, record_id, crawled_at FROM (
  SELECT shop, trim(link) AS link, record_id, crawled_at,
         row_number() OVER (PARTITION BY shop, trim(link) ORDER BY crawled_at DESC, record_id DESC) AS rn
  FROM feed_products WHERE link IS NOT NULL AND trim(link) <> '') t
WHERE rn = 1
"""

EMPTY_VARIANT_REPORT_SQL = """
SELECT shop, count(*) AS products,
       count(*) FILTER (WHERE COALESCE(len(variations), 0) = 0) AS empty,
       round(100.0 * count(*) FILTER (WHERE COALESCE(len(variations), 0) = 0) / count(*), 2) AS empty_pct
FROM feed_products GROUP BY shop
"""

SPLIT_SIZE_SQL = """
WITH e AS (
  SELECT record_id, CAST(i - 1 AS INTEGER) AS variant_pos, variations[i].size AS size
  FROM (SELECT record_id, variations, generate_subscripts(variations, 1) AS i FROM feed_products))
SELECT record_id, variant_pos,
       CASE WHEN len(regexp_extract_all(size, '[0-9]+(\\.[0-9]+)?')) >= 2
            THEN CAST(regexp_extract_all(size, '[0-9]+(\\.[0-9]+)?')[1] AS DOUBLE) END AS width,
       CASE WHEN len(regexp_extract_all(size, '[0-9]+(\\.[0-9]+)?')) >= 2
            THEN CAST(regexp_extract_all(size, '[0-9]+(\\.[0-9]+)?')[2] AS DOUBLE) END AS length
FROM e
"""
