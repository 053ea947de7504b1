"""Nested product feeds: declared-schema reads, validation with quarantine,
and unescaped UTF-8 JSON output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mattrix.functions.text import is_blank
from mattrix.sources.schemas import FEED_SCHEMA


def read_product_feed(spark: SparkSession, path: str, fmt: str = "json",
                      multiline: bool = False, schema=FEED_SCHEMA) -> DataFrame:
    """Read feeds with the declared nested schema.  ``fmt='json'`` reads JSON
    Lines (or a pretty-printed array with ``multiline=True``); ``'parquet'``
    reads stored feed tables."""
    reader = spark.read.schema(schema)
    if fmt == "json":
        return reader.option("multiLine", multiline).option("mode", "PERMISSIVE").json(path)
    return reader.format(fmt).load(path)


def validate_feed(feed: DataFrame) -> DataFrame:
    """Add ``valid``, ``reason`` (first failing check) and ``n_variations``."""
    reason = (F.when(is_blank("product_name"), F.lit("no_name"))
              .when(is_blank("link"), F.lit("no_link")))
    return feed.withColumns({
        "reason": reason,
        "valid": reason.isNull(),
        "n_variations": F.when(F.col("variations").isNotNull(), F.size("variations")).cast("int"),
    })


def split_valid(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid records, quarantined records with their reason)."""
    checked = validate_feed(feed)
    valid = checked.filter("valid").drop("valid", "reason", "n_variations")
    bad = checked.filter("NOT valid").drop("valid", "n_variations")
    return valid, bad


def write_product_feed(df: DataFrame, path: str, mode: str = "errorifexists") -> bool:
    """Write nested records as UTF-8 JSON Lines with explicit nulls; an empty
    input writes nothing.  Returns whether anything was written."""
    if df.isEmpty():
        return False
    (df.write.mode(mode).option("ignoreNullFields", False).option("encoding", "UTF-8")
     .json(path))
    return True
