"""The most picked products of each day, kept up to date as picks arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mattrix.operators.offers import day_number
from mattrix.streaming.serving import FILES_PER_BATCH, read_sink


def count_picks(spark: SparkSession, picks_path: str, schema, sink: str, checkpoint: str, max_files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Count the picks of each day and link that arrived in ``picks_path`` since
    the last run and write the counts that grew to ``sink``.

    The state store holds one count per day and link and no pick is too late
    for it.  A batch that is repeated after a failure replaces what it wrote;
    the checkpoint makes the next run go on after the last whole batch."""
    picks = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(picks_path)
    counts = picks.groupBy(F.date_from_unix_date(day_number("picked_at")).alias("day"), "link").agg(F.count(F.lit(1)).alias("picks"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(sink, f"batch_id={batch_id}"))

    (counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def trending(spark: SparkSession, sink: str, n: int = 10) -> DataFrame:
    """(day, rank, link, picks): each day's ``n`` most picked links as of the
    last batch, ties by link.  Counts only grow, so the highest is the latest."""
    counts = read_sink(spark, sink, "day date, link string, picks bigint").groupBy("day", "link").agg(F.max("picks").alias("picks"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("picks"), "link"))
    return counts.withColumn("rank", rank).where(F.col("rank") <= n).select("day", "rank", "link", "picks")
