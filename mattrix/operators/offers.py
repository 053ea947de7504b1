"""Prices of offers over time and between shops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mattrix.functions import fields

#: What tells one offer from another; nulls equal nulls.
OFFER = ["shop", "link", "sku", "width", "length", "thickness"]


def day_number(time: str | Column) -> Column:
    """Days from 1970-01-01 to a time, in UTC whatever the session's zone."""
    return F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int")


def offer_prices(feed: DataFrame) -> DataFrame:
    """(offer..., record_id, crawled_at, price): what each crawled record asks
    for each of its offers, the lowest price where it repeats one.

    A ``sku`` names an offer of a shop and link; without one its sizes do.
    Missing and zero prices are failed reads and left out."""
    sku = F.trim("v.sku")
    known = F.coalesce(sku != "", F.lit(False))
    width, length = fields.size_parts(F.col("v.size"))
    sizes = {"width": width, "length": length, "thickness": fields.thickness_cm(F.col("v.thickness"))}
    rows = (feed.select("record_id", "crawled_at", F.trim("shop").alias("shop"), F.trim("link").alias("link"), F.explode("variations").alias("v"))
            .where("link <> '' and v.price > 0"))
    return (rows.select("record_id", "crawled_at", "shop", "link", F.when(known, sku).alias("sku"),
                        *[F.when(~known, c).alias(n) for n, c in sizes.items()], F.col("v.price").alias("price"))
            .groupBy("record_id", "crawled_at", *OFFER).agg(F.min("price").alias("price")))


def price_changes(prices: DataFrame) -> DataFrame:
    """The rows of ``offer_prices`` that differ from the crawl before, with
    ``previous_price`` and ``change``, its share.  A crawl that arrives late
    stands where its time puts it."""
    history = Window.partitionBy(*OFFER).orderBy("crawled_at", "record_id")
    return (prices.withColumn("previous_price", F.lag("price").over(history)).where("price <> previous_price")
            .select("record_id", *OFFER, "crawled_at", "previous_price", "price", (F.col("price") / F.col("previous_price") - 1).alias("change")))


def price_index(prices: DataFrame) -> DataFrame:
    """(shop, week, offers, ratio, price_index): how each shop's prices move
    from week to week, 100 in its first.

    ``ratio`` is the geometric mean over the ``offers`` that had a price in the
    week before; an offer keeps its price through weeks without a crawl.  Only
    weeks in which an offer was crawled are held for it: in all others its
    logarithm adds nothing."""
    day = day_number("crawled_at")
    weekly = (prices.withColumn("monday", day - F.pmod(day + 3, F.lit(7))).groupBy("monday", *OFFER)
              .agg(F.max_by("price", F.struct("crawled_at", "record_id")).alias("price")))
    before = F.lag("price").over(Window.partitionBy(*OFFER).orderBy("monday"))
    moved = weekly.withColumn("before", before).groupBy("shop", "monday").agg(
        F.sum(F.log(F.col("price") / F.col("before"))).alias("moved"), F.count_if(F.col("before").isNull()).alias("new"))
    weeks = moved.groupBy("shop").agg(F.explode(F.sequence(F.min("monday"), F.max("monday"), F.lit(7))).alias("monday"))
    so_far = Window.partitionBy("shop").orderBy("monday").rowsBetween(Window.unboundedPreceding, 0)
    rows = weeks.join(moved, ["shop", "monday"], "left").fillna(0, ["moved", "new"])
    rows = rows.withColumn("offers", F.sum("new").over(so_far) - F.col("new"))
    step = F.when(F.col("offers") > 0, F.col("moved") / F.col("offers")).otherwise(0.0)
    return rows.withColumn("step", step).select(
        "shop", F.date_from_unix_date("monday").alias("week"), "offers", F.exp("step").alias("ratio"),
        (100 * F.exp(F.sum("step").over(so_far))).alias("price_index"))


def compare_shops(variants: DataFrame, highest: int = 50_000_000, no_brand: str = "Khác") -> DataFrame:
    """What the shops ask for the same brand, material and size, where two or
    more sell it: lowest and highest of their prices and the cheapest shop
    (``source_rank``, the lower one on a tie).  Prices above ``highest`` are
    taken for errors."""
    kind = ["brand", "material_type", "width", "length", "thickness"]
    rows = variants.where(F.col("price").between(1, highest) & (F.col("brand") != no_brand)).dropna(subset=["width", "length", "thickness"])
    shops = rows.groupBy(*kind, "source_rank").agg(F.min("price").alias("price"))
    return (shops.groupBy(*kind).agg(
        F.count("price").alias("shops"), F.min(F.struct("price", "source_rank")).alias("best"), F.max("price").alias("high_price"))
        .where("shops >= 2").select(*kind, "shops", F.col("best.source_rank").alias("cheapest_rank"), F.col("best.price").alias("low_price"),
                                    "high_price", (F.col("high_price") - F.col("best.price")).alias("saving")))
