"""Session helpers: table loading and a shared work folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_WORK_KEY = "spark.checkpoint.dir"
_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables (feature stores, fitted state, stream
    checkpoints) below it so that lineage is cut by a durable table that
    survives executor loss.  Only a local-mode session without the setting
    gets a fresh private folder of its own.
    """
    sc = spark.sparkContext
    path = spark.conf.get(_WORK_KEY, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError(
                f"set {_WORK_KEY} to a folder shared by the cluster before running jobs"
            )
        path = tempfile.mkdtemp(prefix="mattrix-work-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder below the work folder for one run's output."""
    return os.path.join(work_dir(spark), "mattrix", f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers: zip it once per
    application into the driver's own temporary space and add it with
    ``addPyFile``, which copies it to every executor.  Jobs whose Arrow UDFs
    call package functions do this before planning."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="mattrix-py-"), "mattrix.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of a query that runs in this block go when it ends, not
    when the driver next collects its garbage.  For queries that run once: their
    results are written, and later jobs need the disk."""
    before = spark.conf.get(_CLEANUP_KEY)
    spark.conf.set(_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_KEY, before)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the work folder and read it back.  Used where
    an expensive intermediate feeds several branches of a plan: the written
    table is computed once, survives executor loss and cuts the lineage."""
    path = new_output_dir(df.sparkSession, name)
    with short_lived_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
