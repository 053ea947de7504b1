"""Feature store and fitted-state store: Parquet tables keyed by id, so that
reloading never depends on row position."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from mattrix.sources.schemas import FEATURE_SCHEMA, STATE_SCHEMA


def save_features(features: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write vectors and serving columns as one table keyed by ``variant_id``."""
    features.write.mode(mode).parquet(path)
    return path


def load_features(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FEATURE_SCHEMA).parquet(path)


def append_features(features: DataFrame, path: str) -> str:
    """Add newly encoded variants to an existing store."""
    features.write.mode("append").parquet(path)
    return path


def save_state(state: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write fitted vocabularies, levels and moments, one folder per block."""
    state.write.mode(mode).partitionBy("block").parquet(path)
    return path


def load_state(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*[c.name for c in STATE_SCHEMA.fields])
