"""Prices and shoppers' behaviour against plain scans of the same rows."""

import datetime as dt
import itertools
import math
import os

import pytest
from pyspark.sql import functions as F

from mattrix.operators import extract, offers
from mattrix.plans import page_jobs
from mattrix.streaming import trending

FEED = ("record_id bigint, shop string, link string, crawled_at timestamp, "
        "variations array<struct<size string, thickness string, price bigint, sku string>>")


def crawl(record, link, day, *variations, shop="a"):
    return record, shop, link, dt.datetime(2026, 1, day, 12), list(variations)


def test_price_changes_of_odd_crawls(spark):
    rows = [
        crawl(1, "/x", 1, ("160x200", "10cm", 100, "S"), ("160x200", "10cm", 90, "S ")),  # the lowest counts
        crawl(2, "/x ", 9, ("160x200", "10cm", 120, "S")),
        crawl(3, "/x", 5, ("1x1", None, 90, "S")),                                         # late: stands between the two
        crawl(4, "/x", 7, ("160x200", "10cm", 0, "S"), (None, None, None, "S")),           # failed prices
        crawl(5, "/x", 2, ("160 x 200", "10cm", 50, " "), (None, None, 7, None)),
        crawl(6, "/x", 3, ("160x200", "100", 40, None), (None, None, 7, "")),
        crawl(7, "", 3, ("160x200", "10", 1, "S")), crawl(8, None, 4, ("160x200", "10", 2, "S")),
        crawl(9, "/x", 9, ("160x200", "10cm", 60, "S"), shop="b"), (10, "a", "/x", dt.datetime(2026, 1, 9), None),
    ]
    found = offers.price_changes(offers.offer_prices(spark.createDataFrame(rows, FEED)))
    got = {(r.record_id, r.shop, r.sku, r.width, r.length, r.thickness, r.previous_price, r.price): r.change for r in found.collect()}
    assert got == {(2, "a", "S", None, None, None, 90, 120): pytest.approx(1 / 3), (6, "a", None, 160.0, 200.0, 10.0, 50, 40): pytest.approx(-0.2)}


def test_late_picks_and_restarts_count_once(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), tmp_path / "out"
    schema = "picked_at timestamp, link string"

    def arrive(*rows):
        spark.createDataFrame([(dt.datetime(2026, 1, day, 23, 59), link) for day, link in rows], schema).coalesce(1).write.mode("append").parquet(landing)

    def run():
        trending.count_picks(spark, landing, schema, str(out / "counts"), str(out / "checkpoint"))
        return [tuple(r) for r in trending.trending(spark, str(out / "counts"), 2).orderBy("day", "rank").collect()]

    first, second = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    arrive((1, "b"), (1, "a"), (1, "c"), (2, "a"))
    assert run() == [(first, 1, "a", 1), (first, 2, "b", 1), (second, 1, "a", 1)]
    assert run() == run()
    arrive((2, "a"), (1, "c"), (1, "c"))
    assert run() == [(first, 1, "c", 3), (first, 2, "a", 1), (second, 1, "a", 2)]


def test_pending_products_know_their_attempts(spark):
    at = dt.datetime(2026, 1, 1)
    tiles = spark.createDataFrame([("a", " /new"), ("a", "/new"), ("a", "/done"), ("a", "/failed"), ("a", "/empty"), ("a", " "), ("a", None)], "shop string, link string")
    pages = [(1, "/done", 503, None, at), (2, "/done", 200, "x", at), (3, "/done", 404, "x", at + dt.timedelta(1)),
             (4, "/failed", 503, None, at), (5, "/failed", 404, "x", at), (6, "/empty", 200, None, at)]
    stored = spark.createDataFrame(pages, "page_id bigint, url string, http_status int, html string, fetched_at timestamp")
    got = sorted(tuple(r) for r in extract.pending_products(tiles, stored).collect())
    assert got == [("a", "/empty", 1, 200), ("a", "/failed", 2, 404), ("a", "/new", 0, None)]


def test_a_refetched_page_changes_the_catalog_only_by_what_it_says(spark, sf001, tmp_path):
    tables = {n: spark.read.parquet(os.path.join(sf001, f"{n}.parquet")) for n in ("category_pages", "brand_registry", "warranty_policies")}
    pages = tables["category_pages"]
    later = F.col("fetched_at") + F.expr("interval 300 days")
    again = pages.where("page_kind = 'detail'").withColumns({"page_id": F.col("page_id") + 10**6, "fetched_at": later})
    failed = again.withColumns({"http_status": F.lit(503), "html": F.lit(None).cast("string"), "page_id": F.col("page_id") + 10**6})
    tables["category_pages"] = pages.unionByName(again.where("http_status = 200")).unionByName(failed)
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    once, twice = (sorted(map(repr, page_jobs.catalog_from_pages(spark, base).collect())) for base in (sf001, str(tmp_path)))
    assert once and once == twice


def test_waiting_files_are_counted_in_one_batch(spark, tmp_path):
    landing, counts = tmp_path / "landing", tmp_path / "counts"
    picks = spark.range(50).selectExpr("timestamp'2026-01-01 12:00:00' picked_at", "concat('link', id % 2) link")
    picks.repartition(5).write.parquet(str(landing))
    trending.count_picks(spark, str(landing), picks.schema, str(counts), str(tmp_path / "checkpoint"))
    assert [p.name for p in counts.iterdir() if p.name.startswith("batch_id")] == ["batch_id=0"]
    assert [r.picks for r in trending.trending(spark, str(counts)).collect()] == [25, 25]
