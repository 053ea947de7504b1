"""Round trips through the catalog CSV, the JSON feed and the feature store."""

import os
import tempfile
import time

from mattrix.session import materialize
from mattrix.sources import catalog_csv, feeds, stores
from mattrix.sources.schemas import CATALOG_SCHEMA, FEED_SCHEMA


def test_catalog_csv_round_trip_keeps_odd_text(spark):
    # Invented rows for the test: padded, quoted, multi-line and empty text.
    rows = [(1, 1, 0, 0, "  Nệm \"Á\", 1m6  ", None, "Foam", "Foam", "dòng 1\ndòng 2, \"x\"", 4.5, 3, 7, None,
             "l", "Việt Nam", 12.0, None, 10.0, 100, 160.0, 200.0),
            (2, 1, 0, 1, "b", "B", "Foam", "Foam", "", None, None, None, "i", "l2", None, None, "Mềm", None, 0,
             None, None)]
    df = spark.createDataFrame(rows, CATALOG_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="run-csv-"), "out")
    assert catalog_csv.write_catalog_csv(df, path)
    back = {r["variant_id"]: r for r in catalog_csv.read_catalog_csv(spark, path).collect()}
    assert back[1]["product_name"] == "  Nệm \"Á\", 1m6  "
    assert back[1]["description"] == "dòng 1\ndòng 2, \"x\""
    assert back[2]["description"] is None and back[2]["price"] == 0
    assert not catalog_csv.write_catalog_csv(df.limit(0), path + "-empty")
    assert not os.path.exists(path + "-empty")


def test_feed_json_round_trip(spark):
    rows = [(7, "nemxanh", None, "Nệm Á", None, "l", None, "1.2k", None, None, "mô tả", None, None,
             ("Việt Nam", "120", None, None, None), [("160x200", "10cm", 5, None)]),
            (8, "demngon", None, "  ", None, None, None, None, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    valid, bad = feeds.split_valid(df)
    assert [r["reason"] for r in bad.collect()] == ["no_name"]
    path = os.path.join(tempfile.mkdtemp(prefix="run-json-"), "feed")
    assert feeds.write_product_feed(valid, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".json"))
    assert "Nệm Á" in text and '"brand":null' in text
    back = feeds.read_product_feed(spark, path).collect()
    assert back[0]["specifications"]["warranty"] == "120" and back[0]["variations"][0]["size"] == "160x200"


def test_feature_store_round_trip(spark):
    df = spark.createDataFrame([(1, "a", "b", "c", "m", "f", 1.0, 1.0, 1.0, 1.0, "i", "l", 2.0, {0: 1.0}, [0.0] * 9, 1.0)],
                               "variant_id long, product_name string, brand string, category string, material_type "
                               "string, firmness string, price double, width double, length double, thickness double, "
                               "image_url string, link string, popularity_score double, sparse map<int,double>, "
                               "dense array<double>, norm double")
    path = os.path.join(tempfile.mkdtemp(prefix="run-store-"), "features")
    stores.save_features(df, path)
    assert stores.load_features(spark, path).collect() == df.collect()


def test_a_written_table_leaves_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def files():
        return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}
    before = files()
    counts = materialize(spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count(), "counts")
    until = time.monotonic() + 10
    while files() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not files() - before
    assert counts.count() == 7
