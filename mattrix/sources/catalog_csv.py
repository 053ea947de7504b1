"""Headed UTF-8 CSV for the clean catalog: quoted multi-line fields,
doubled inner quotes, nulls and empty text as empty fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mattrix.sources.schemas import CATALOG_SCHEMA

_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}


def read_catalog_csv(spark: SparkSession, path: str, schema=CATALOG_SCHEMA) -> DataFrame:
    """Read a headed catalog CSV with declared types.  A leading byte-order
    mark is skipped by the reader; empty fields read as null."""
    return (spark.read.schema(schema).options(**_CSV_OPTIONS)
            .option("multiLine", "true").option("mode", "FAILFAST")
            .option("nullValue", "").csv(path))


def write_catalog_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> bool:
    """Write the catalog as a headed CSV folder with no index column; an empty
    input writes nothing.  Returns whether anything was written."""
    if df.isEmpty():
        return False
    (df.write.mode(mode).options(**_CSV_OPTIONS)
     .option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    return True
