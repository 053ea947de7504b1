"""Global shuffle of a corpus into equal shards, in two passes.

The first pass scatters records into memory-sized buckets by a seeded hash.
The second shuffles each bucket in memory (Spark's ``shuffle`` is a
Fisher-Yates shuffle) and writes it.  Buckets are laid end to end, so every
record has one position in a random order of the whole corpus, and shards are
equal slices of that order.  Everything is a built-in Spark expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mattrix.session import new_output_dir


def shuffle_into_shards(docs: DataFrame, shards: int = 8, seed: int = 17, bucket_bytes: int = 32 << 20,
                        text: str = "text", out: str | None = None) -> DataFrame:
    """Write ``docs`` as Parquet below ``out`` (default: a new folder in the
    work folder), one subfolder per shard, and return the written table with
    ``shard`` (from 0) and ``slot`` (the place in the shard, gapless from 0).

    Row counts of shards differ by at most one.  Every row is written once,
    repeats, null texts and null keys included; an empty table gives an empty
    result.  Input columns named shard or slot are replaced.  The order
    depends on ``seed``, the rows and how the input is split into partitions:
    the partition number is part of the hash so that repeated rows spread too.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    size = F.coalesce(F.octet_length(text), F.lit(0)) + 1
    total = docs.agg(F.sum(size.cast("bigint"))).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))

    hashable = [c for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    scatter = F.xxhash64(F.lit(seed), F.spark_partition_id(), *hashable)
    scattered = docs.select(F.pmod(scatter, F.lit(buckets)).cast("int").alias("bucket"),
                            F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record"))

    # One row per bucket: 16 bytes for each bucket_bytes of text.
    sizes = scattered.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    n = docs.count()

    shuffled = (scattered.repartitionById(buckets, F.col("bucket"))
                .groupBy("bucket").agg(F.collect_list("record").alias("records"))
                .join(F.broadcast(starts), "bucket")
                .select("start", F.posexplode(F.shuffle("records", seed)).alias("place", "record")))
    path = out or new_output_dir(spark, "shards")
    # Shard s holds the positions from ceil(s * n / shards) on.
    (shuffled.withColumn("position", F.col("start") + F.col("place"))
     .withColumn("shard", F.expr(f"int(position * {shards}L div {max(n, 1)}L)"))
     .withColumn("slot", F.expr(f"position - (shard * {n}L + {shards - 1}L) div {shards}L"))
     .select("record.*", "shard", "slot")
     .sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
    schema = docs.schema.add("slot", "long").add("shard", "integer")
    return spark.read.schema(schema).parquet(path)
