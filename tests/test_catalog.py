"""Catalog operators on small invented rows, including odd ones."""

from pyspark.sql import functions as F

from mattrix.operators import catalog as cat


def test_flatten_counts_empty_and_null_lists(spark):
    df = spark.createDataFrame(
        [(1, [("160x200", "10cm", 100, "a"), ("160x200", "10cm", 100, "a")]), (2, []), (3, None)],
        "record_id long, variations array<struct<size:string,thickness:string,price:bigint,sku:string>>")
    rows = cat.flatten_variants(df).orderBy("record_id", "variant_pos").collect()
    assert [(r["record_id"], r["variant_pos"]) for r in rows] == [(1, 0), (1, 1), (2, None), (3, None)]


def test_dense_position_matches_row_number(spark):
    df = spark.range(0, 3000).withColumn("g", (F.col("id") % 3).cast("int")).withColumn("k", (F.col("id") * 7919) % 3001)
    got = cat.dense_position(df, ["g"], ["k"], name="pos", partitions=7)
    from pyspark.sql import Window
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("k")) - 1)
    assert got.select("id", "pos").exceptAll(want.select("id", F.col("pos").cast("bigint"))).count() == 0
    assert got.count() == 3000


def test_price_bands_edges(spark):
    df = spark.createDataFrame([(1, 5_000_000), (2, 0), (3, None), (4, 40_000_000)], "variant_id long, price long")
    got = sorted((r["variant_id"], r["band"]) for r in cat.price_bands(df).collect())
    assert got == [(1, "5m_10m"), (1, "under_5m"), (2, "under_5m"), (4, "over_30m")]


def test_dedup_keeps_first_with_null_keys(spark):
    df = spark.createDataFrame(
        [(10, 2, 0, 0, "A", None, None, None, 1.0), (11, 1, 5, 0, "A", None, None, None, 1.0),
         (12, 1, 5, 1, "A", "b", 1.0, 2.0, 1.0)],
        "variant_id long, source_rank int, product_pos long, variant_pos int, product_name string, brand string, "
        "width double, length double, thickness double")
    assert sorted(r[0] for r in cat.dedup_variants(df).select("variant_id").collect()) == [11, 12]


def test_size_anomalies_baby_exempt(spark):
    df = spark.createDataFrame([(1, "Nệm em bé", 60.0, 120.0, 5.0), (2, "Nệm", 60.0, 120.0, 5.0),
                                (3, "Nệm", None, None, None)],
                               "variant_id long, product_name string, width double, length double, thickness double")
    assert sorted((r[0], r[1]) for r in cat.size_anomalies(df).collect()) == [(1, "baby"), (2, "anomaly")]


def test_dense_position_joins_back_null_keys_and_wide_rows(spark):
    from pyspark.sql import Window
    rows = [(g, None if i == 0 else float(i * 37 % 101), f"text-{g}-{i}" * 3) for g in ("a", "b") for i in range(60)]
    df = spark.createDataFrame(rows, "g string, k double, payload string")
    got = cat.dense_position(df, ["g"], ["k"], name="pos", partitions=5)
    want = df.withColumn("pos", (F.row_number().over(Window.partitionBy("g").orderBy("k")) - 1).cast("bigint"))
    assert got.columns == ["g", "k", "payload", "pos"]
    assert got.count() == len(rows)
    assert got.exceptAll(want).count() == 0
