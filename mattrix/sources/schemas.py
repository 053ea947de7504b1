"""Declared schemas of the tables the jobs read and write (no inference)."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SPEC_FIELDS = ["origin", "warranty", "layer_composition", "technology", "firmness"]

SPEC_TYPE = StructType([StructField(f, StringType()) for f in SPEC_FIELDS])

VARIATION_TYPE = StructType([
    StructField("size", StringType()),
    StructField("thickness", StringType()),
    StructField("price", LongType()),
    StructField("sku", StringType()),
])

# A raw nested product as the crawl saves it.  Warranty is text, so a numeric
# warranty in JSON loads as its text.
PRODUCT_FIELDS = [
    StructField("product_name", StringType()),
    StructField("image_url", StringType()),
    StructField("link", StringType()),
    StructField("brand", StringType()),
    StructField("product_sold_number", StringType()),
    StructField("rating", DoubleType()),
    StructField("reviews", LongType()),
    StructField("description", StringType()),
    StructField("material_type", StringType()),
    StructField("category", StringType()),
    StructField("specifications", SPEC_TYPE),
    StructField("variations", ArrayType(VARIATION_TYPE)),
]

FEED_SCHEMA = StructType([
    StructField("record_id", LongType()),
    StructField("shop", StringType()),
    StructField("crawled_at", TimestampType()),
    *PRODUCT_FIELDS,
])

CATALOG_SCHEMA = StructType([
    StructField("variant_id", LongType()),
    StructField("source_rank", IntegerType()),
    StructField("product_pos", LongType()),
    StructField("variant_pos", IntegerType()),
    StructField("product_name", StringType()),
    StructField("brand", StringType()),
    StructField("material_type", StringType()),
    StructField("category", StringType()),
    StructField("description", StringType()),
    StructField("rating", DoubleType()),
    StructField("reviews", LongType()),
    StructField("product_sold_number", LongType()),
    StructField("image_url", StringType()),
    StructField("link", StringType()),
    StructField("origin", StringType()),
    StructField("warranty", DoubleType()),
    StructField("firmness", StringType()),
    StructField("thickness", DoubleType()),
    StructField("price", LongType()),
    StructField("width", DoubleType()),
    StructField("length", DoubleType()),
])

CATALOG_COLUMNS = [f.name for f in CATALOG_SCHEMA.fields]
NUMERIC_COLUMNS = ["rating", "reviews", "product_sold_number", "warranty",
                   "thickness", "price", "width", "length"]
CATEGORICAL_COLUMNS = ["brand", "material_type", "category", "origin", "firmness"]


FEATURE_SCHEMA = StructType([
    StructField("variant_id", LongType()),
    StructField("product_name", StringType()),
    StructField("brand", StringType()),
    StructField("category", StringType()),
    StructField("material_type", StringType()),
    StructField("firmness", StringType()),
    StructField("price", DoubleType()),
    StructField("width", DoubleType()),
    StructField("length", DoubleType()),
    StructField("thickness", DoubleType()),
    StructField("image_url", StringType()),
    StructField("link", StringType()),
    StructField("popularity_score", DoubleType()),
    StructField("sparse", MapType(IntegerType(), DoubleType())),
    StructField("dense", ArrayType(DoubleType())),
    StructField("norm", DoubleType()),
])

# Fitted feature state: one row per (block, item).
STATE_SCHEMA = StructType([
    StructField("block", StringType()),
    StructField("item", StringType()),
    StructField("idx", IntegerType()),
    StructField("weight", DoubleType()),
    StructField("mean", DoubleType()),
])
