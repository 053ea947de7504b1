"""Merging crawls of the same products, on invented rows."""

from mattrix.plans.feed_jobs import merge_latest


def test_latest_crawl_survives_repeats_and_late_arrivals(spark):
    schema = "record_id long, shop string, link string, crawled_at long"
    batch = spark.createDataFrame([(1, "a", "x", 5), (2, "a", "x", 7), (3, "b", "x", 1), (4, "a", None, 1), (5, "a", " ", 1)], schema)
    once = merge_latest(batch, None)
    late = spark.createDataFrame([(9, "a", "x", 6)], schema)
    for rows in (once, merge_latest(batch, once), merge_latest(late, once)):
        assert sorted(r.record_id for r in rows.collect()) == [2, 3, 4, 5]
