"""Jobs over stored shop pages (``shop_pages``): tiles, page fields, specs,
options, variant grids, crawl bookkeeping and the pages-to-feed job.

Pages are parsed once (``extract.parse_pages``); everything after that is
DataFrame work.  Detail pages are taken at their latest successful fetch.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mattrix.functions import fields, rules
from mattrix.functions.text import first_match, strip_ws
from mattrix.operators import catalog as cat
from mattrix.operators import enrich, extract
from mattrix.session import materialize, table, work_dir
from mattrix.streaming.serving import read_sink


def _pages(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "shop_pages")


def _parsed(spark: SparkSession, base: str, kind: str, latest: bool = False, shop: str | None = None) -> DataFrame:
    pages = _pages(spark, base)
    if shop:
        pages = pages.where(F.col("shop") == shop)
    src = extract.latest_pages(pages) if latest else pages
    return extract.parse_pages(extract.usable(src, kind))


def _parsed_once(spark: SparkSession, base: str, kind: str, latest: bool = False) -> DataFrame:
    """Parsed pages written once below the work folder and read back.  Jobs
    that use the parse in several branches (specs, grids, offers, link
    dedup) read this table, so each page's HTML is parsed exactly once."""
    return materialize(_parsed(spark, base, kind, latest), f"parsed_{kind}")


def _tiles(spark: SparkSession, base: str, once: bool = False) -> DataFrame:
    parsed = _parsed_once(spark, base, "listing") if once else _parsed(spark, base, "listing")
    return extract.cards(parsed)


def extract_cards(spark: SparkSession, base: str) -> DataFrame:
    """Product tiles of stored listing pages with their raw texts."""
    return _tiles(spark, base).select("page_id", "card_pos", "shop", "product_name", "link", "image_url",
                                      "sold_text", "rating_text", "review_text")


def clean_review_counts(spark: SparkSession, base: str) -> DataFrame:
    return _tiles(spark, base).select("page_id", "card_pos",
                                      fields.review_count("review_text", "shop").alias("reviews"))


def clean_ratings(spark: SparkSession, base: str) -> DataFrame:
    return _tiles(spark, base).select("page_id", "card_pos", fields.rating_value("rating_text", "shop").alias("rating"))


def clean_prices(spark: SparkSession, base: str) -> DataFrame:
    """Shown price of each detail page as integer VND."""
    det = _parsed(spark, base, "detail")
    return det.select("page_id", fields.price_value("price_text", "shop").alias("price"))


def _options(parsed: DataFrame) -> DataFrame:
    return parsed.select("page_id", "shop", "url", "fetched_at", F.col("price_text").alias("page_price_text"),
                         F.explode("options").alias("o")).select(
        "page_id", "shop", "url", "fetched_at", "page_price_text", "o.*")


def split_dimension_label(spark: SparkSession, base: str) -> DataFrame:
    det = _parsed(spark, base, "detail", shop="demngon")
    opts = _options(det).filter(F.col("kind") == "option")
    size, thick = fields.dimension_label(F.col("label"))
    return opts.select("page_id", F.col("pos").alias("option_pos"), size.alias("size"), thick.alias("thickness"))


def extract_paragraphs(spark: SparkSession, base: str) -> DataFrame:
    det = _parsed(spark, base, "detail", shop="demngon")
    return det.select("page_id", F.coalesce("description", F.lit("")).alias("description"))


def dedup_links(spark: SparkSession, base: str) -> DataFrame:
    return extract.dedup_links(_tiles(spark, base, once=True)).select("page_id", "card_pos", "shop", "link")


def latest_page_per_url(spark: SparkSession, base: str) -> DataFrame:
    return extract.latest_pages(_pages(spark, base)).select("url", "page_id", "shop", "fetched_at")


def fetch_failures(spark: SparkSession, base: str) -> DataFrame:
    return extract.fetch_failures(_pages(spark, base))


def crawl_frontier(spark: SparkSession, base: str) -> DataFrame:
    """Listing pages linked from stored pages but not stored yet, appended to
    a queue table that a restarted crawl reads."""
    out = extract.frontier(_pages(spark, base), _parsed(spark, base, "listing"))
    result = materialize(out, "frontier")
    queue = os.path.join(work_dir(spark), "mattrix", "crawl_queue")
    new = result.withColumn("queued_from", F.lit(os.path.abspath(base)))
    queued = read_sink(spark, queue, "shop string, url string, queued_from string")
    new.join(queued, ["shop", "url", "queued_from"], "left_anti").write.mode("append").parquet(queue)
    return result


def pending_product_pages(spark: SparkSession, base: str) -> DataFrame:
    """Product pages that a stopped crawl still has to fetch."""
    pages = table(spark, base, "category_pages")
    tiles = extract.cards(extract.parse_pages(extract.usable(pages, "listing")))
    return extract.pending_products(tiles, pages)


# Spec labels routed to fields: (field, label keywords), first rule wins,
# matched on the lower-cased label.
SPEC_LABELS = [
    ("origin", ["xuất xứ"]),
    ("warranty", ["bảo hành"]),
    ("layer_composition", ["cấu tạo"]),
    ("technology", ["công nghệ"]),
    ("firmness", ["độ cứng"]),
    ("category", ["loại sản phẩm"]),
    ("material", ["chất liệu"]),
    ("brand", ["thương hiệu"]),
]
# One shop names its layer composition more loosely.
SHOP_SPEC_LABELS = {
    "giuongviet": [("layer_composition", ["cấu", "chất liệu", "ruột"])] + SPEC_LABELS,
}
SPEC_FIELDS_OUT = ["origin", "warranty", "layer_composition", "technology", "firmness", "category", "material",
                   "brand"]


def _route(label: Column, shop: Column) -> Column:
    low = F.lower(strip_ws(label))
    default = first_match(low, [(kw, f) for f, kw in SPEC_LABELS], None)
    expr = None
    for s, rules_ in SHOP_SPEC_LABELS.items():
        cond = shop == s
        m = first_match(low, [(kw, f) for f, kw in rules_], None)
        expr = F.when(cond, m) if expr is None else expr.when(cond, m)
    return expr.otherwise(default) if expr is not None else default


def routed_specs(parsed: DataFrame) -> DataFrame:
    """One row per detail page with spec values routed to fields; the first
    matching row wins, except in khoemdem where the last one does."""
    rows = parsed.select("page_id", "shop", F.explode("specs").alias("s")).select(
        "page_id", "shop", F.col("s.pos").alias("pos"), F.col("s.value").alias("value"),
        _route(F.col("s.label"), F.col("shop")).alias("field"))
    last = F.col("shop") == "khoemdem"
    key = F.when(last, -F.col("pos")).otherwise(F.col("pos"))
    agg = [F.min(F.when(F.col("field") == f, F.struct(key.alias("k"), F.col("value").alias("v")))).alias(f)
           for f in SPEC_FIELDS_OUT]
    out = rows.groupBy("page_id").agg(*agg)
    pages = parsed.select("page_id")
    return pages.join(out, "page_id", "left").select("page_id", *[F.col(f"{f}.v").alias(f) for f in SPEC_FIELDS_OUT])


def extract_specs(spark: SparkSession, base: str) -> DataFrame:
    return routed_specs(_parsed_once(spark, base, "detail"))


PAGE_FIELD_DEFAULTS = {"title": "", "description": "", "brand": enrich.MISSING_BRAND.capitalize(), "sold_text": "0"}


def page_fields(parsed: DataFrame, defaults: dict = PAGE_FIELD_DEFAULTS) -> DataFrame:
    return parsed.select(
        "page_id", "shop", "url",
        F.coalesce("title", F.lit(defaults["title"])).alias("title"),
        F.coalesce("description", F.lit(defaults["description"])).alias("description"),
        F.coalesce("brand_text", F.lit(defaults["brand"])).alias("brand"),
        F.coalesce("sold_text", F.lit(defaults["sold_text"])).alias("sold_text"))


def extract_page_fields(spark: SparkSession, base: str) -> DataFrame:
    """Title, description, brand and sold text of each detail page, with defaults."""
    return page_fields(_parsed(spark, base, "detail"))


def extract_variant_options(spark: SparkSession, base: str) -> DataFrame:
    """Enabled size and thickness options and priced offers of each detail page."""
    return _options(_parsed(spark, base, "detail")).select(
        "page_id", "shop", "kind", "pos", "option_id", "label", "size_id", "thickness_id",
        fields.price_value("price_text").alias("price"), "sku")


def variant_grid_of(parsed: DataFrame) -> DataFrame:
    """One row per purchasable variant of each detail page: size × thickness
    within the page (null thickness when there is no thickness axis); where
    offers are listed, only pairs with an offer, priced by it; elsewhere the
    page price.  Combined option labels are split into size and thickness."""
    opts = _options(parsed)
    page_price = fields.price_value(F.col("page_price_text"), F.col("shop"))
    sizes = opts.filter(F.col("kind") == "size").select(
        "page_id", "shop", F.col("pos").alias("spos"), F.col("option_id").alias("size_id"),
        F.col("label").alias("size"), page_price.alias("page_price"))
    thick = opts.filter(F.col("kind") == "thickness").select(
        "page_id", F.col("pos").alias("tpos"), F.col("option_id").alias("thickness_id"),
        F.col("label").alias("thickness"))
    grid = sizes.join(thick, "page_id", "left")
    offers = opts.filter(F.col("kind") == "offer").select(
        F.col("page_id").alias("o_page"), F.col("size_id").alias("o_size"), F.col("thickness_id").alias("o_thick"),
        fields.price_value("price_text").alias("o_price"), F.col("sku").alias("o_sku"))
    has_offers = offers.select(F.col("o_page").alias("page_id")).distinct().withColumn("_offers", F.lit(True))
    grid = grid.join(has_offers, "page_id", "left")
    with_offer = grid.join(offers, (F.col("page_id") == F.col("o_page")) & F.col("size_id").eqNullSafe(F.col("o_size"))
                           & F.col("thickness_id").eqNullSafe(F.col("o_thick")), "left").drop("o_page")
    priced = with_offer.filter(F.col("_offers").isNull() | F.col("o_price").isNotNull()).select(
        "page_id", "spos", "tpos", "size", "thickness",
        F.coalesce("o_price", "page_price").alias("price"), F.col("o_sku").alias("sku"))
    size_l, thick_l = fields.dimension_label(F.col("label"))
    combined = opts.filter(F.col("kind") == "option").select(
        "page_id", F.col("pos").alias("spos"), F.lit(None).cast("int").alias("tpos"), size_l.alias("size"),
        thick_l.alias("thickness"), page_price.alias("price"), F.lit(None).cast("string").alias("sku"))
    allrows = priced.unionByName(combined)
    w = Window.partitionBy("page_id").orderBy("spos", F.col("tpos").asc_nulls_first())
    return allrows.withColumn("variant_pos", (F.row_number().over(w) - 1).cast("int")).drop("spos", "tpos")


def variant_grid(spark: SparkSession, base: str) -> DataFrame:
    return variant_grid_of(_parsed_once(spark, base, "detail", latest=True)).select(
        "page_id", "variant_pos", "size", "thickness", "price", "sku")


def details_of(parsed: DataFrame) -> DataFrame:
    """Detail fields keyed by URL: text, brand, sold text, routed specs and
    the variations array."""
    specs = routed_specs(parsed)
    grid = variant_grid_of(parsed)
    variations = grid.groupBy("page_id").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("variant_pos", "size", "thickness", "price", "sku"))),
        lambda v: F.struct(v["size"].alias("size"), v["thickness"].alias("thickness"), v["price"].alias("price"),
                           v["sku"].alias("sku"))).alias("variations"))
    return (parsed.select("page_id", F.col("url").alias("detail_url"), F.col("fetched_at").alias("detail_fetched_at"),
                          "description", "brand_text", F.col("sold_text").alias("detail_sold"))
            .join(specs, "page_id", "left").join(variations, "page_id", "left")
            .withColumnRenamed("page_id", "detail_page_id"))


def attach_details_of(tiles: DataFrame, details: DataFrame) -> DataFrame:
    """Each tile with its detail page fields by link (left join: a failed
    detail page keeps the tile with no variations).  In khoemdem the category
    falls back to that of the listing, and the material to the category."""
    joined = tiles.join(details, F.trim(tiles["link"]) == F.trim(details["detail_url"]), "left")
    khoemdem = F.col("shop") == "khoemdem"
    joined = joined.withColumn("category", F.when(khoemdem, F.coalesce("category", "shelf")).otherwise(F.col("category")))
    return joined.withColumn("material_spec", F.when(khoemdem, F.coalesce("material", "category")))


def attach_details(spark: SparkSession, base: str) -> DataFrame:
    tiles = extract.dedup_links(_tiles(spark, base, once=True))
    out = attach_details_of(tiles, details_of(_parsed_once(spark, base, "detail", latest=True)))
    return out.select("page_id", "card_pos", "shop", "product_name", "link", "detail_page_id", "brand_text",
                      "description", "origin", "warranty", "firmness", "material_spec", "variations")


def build_product_feed_of(tiles: DataFrame, details: DataFrame, registry: DataFrame, policies: DataFrame) -> DataFrame:
    """Nested product records, one per kept tile, as a crawl would save them."""
    t = attach_details_of(tiles, details)
    shop = F.col("shop")
    text = F.lower(F.concat_ws(" ", "product_name", "description", "layer_composition"))
    material, category = rules.detect_material(text)
    t = t.withColumns({
        "record_id": (F.col("page_id") * 10_000 + F.col("card_pos")).cast("bigint"),
        "crawled_at": F.coalesce("detail_fetched_at", "fetched_at"),
        "brand": F.when(shop == "khoemdem", F.col("brand")).otherwise(F.col("brand_text")),
        "product_sold_number": F.when(F.col("shop") == "demngon", F.col("detail_sold")).otherwise(F.col("sold_text")),
        "rating": fields.rating_value("rating_text", "shop"),
        "reviews": fields.review_count("review_text", "shop"),
        "description": F.when(F.col("shop").isin("giuongviet", "demngon"),
                              fields.clean_lines("description", "shop")).otherwise(F.col("description")),
        "material_type": F.when(F.col("shop") == "khoemdem", F.col("material_spec")).otherwise(material),
        "category": F.when(F.col("shop") == "khoemdem", F.col("category")).when(F.col("shop") == "nemxanh",
                                                                              F.lit(None)).otherwise(category),
    })
    t = enrich.detect_brands(t, registry)
    # nemxanh states an origin; the other shops' follows from the brand, which
    # khoemdem writes with words around it.
    t = enrich.lookup_origin(t.withColumnRenamed("origin", "spec_origin"), registry, out="brand_origin")
    t = enrich.match_brand_origin(t.withColumn("found_brand", F.col("brand")), registry, col="found_brand", out="found_origin")
    t = t.withColumns({
        "brand": F.when(shop == "khoemdem", F.col("found_brand")).otherwise(F.col("brand")),
        "origin": F.when(shop == "nemxanh", F.col("spec_origin")).when(shop == "khoemdem", F.col("found_origin"))
        .otherwise(F.col("brand_origin")),
        "spec_warranty": F.col("warranty"),
    })
    t = enrich.resolve_warranty(t, policies, spec=F.col("spec_warranty"))
    t = t.withColumns({
        "warranty": F.when(shop.isin("giuongviet", "demngon"), F.col("warranty")).otherwise(F.col("spec_warranty")),
        "firmness": F.when(shop == "demngon", rules.infer_firmness(F.col("material_type"), F.col("category")))
        .otherwise(F.col("firmness")),
    })
    specs = F.when(F.col("detail_page_id").isNotNull(), F.struct(
        "origin", "warranty", "layer_composition", "technology", "firmness"))
    return t.select("record_id", "shop", "crawled_at", "product_name", "image_url", "link", "brand",
                    "product_sold_number", "rating", "reviews", "description", "material_type", "category",
                    specs.alias("specifications"), "variations")


def product_feed(pages: DataFrame, registry: DataFrame, policies: DataFrame) -> DataFrame:
    """Nested product records from stored pages; each page is parsed once."""
    tiles = extract.cards(materialize(extract.parse_pages(extract.usable(pages, "listing")), "parsed_listing"))
    details = materialize(extract.parse_pages(extract.usable(extract.latest_pages(pages), "detail")), "parsed_detail")
    return build_product_feed_of(extract.dedup_links(tiles), details_of(details), registry, policies)


def build_product_feed(spark: SparkSession, base: str) -> DataFrame:
    """Stored listing and detail pages to one nested record per listed product."""
    return product_feed(_pages(spark, base), table(spark, base, "brand_registry"), table(spark, base, "warranty_policies"))


def catalog_from_pages(spark: SparkSession, base: str) -> DataFrame:
    """A whole refresh: stored category pages to the nested feed and on to the
    clean catalog, both written.  A product that is listed several times comes
    from its first tile."""
    registry = table(spark, base, "brand_registry")
    feed = product_feed(table(spark, base, "category_pages"), registry, table(spark, base, "warranty_policies"))
    feed = feed.withColumn("link", F.trim("link")).join(
        table(spark, base, "category_pages").select(F.col("page_id").alias("listed_on"), F.col("fetched_at").alias("listed_at")),
        F.expr("record_id div 10000 = listed_on"))
    first = feed.groupBy("shop", "link").agg(F.min_by("record_id", F.struct("listed_at", "record_id")).alias("record_id"))
    feed = materialize(feed.join(first.select("record_id"), "record_id", "left_semi").drop("listed_on", "listed_at"), "product_feed")
    shops = F.create_map(*[F.lit(x) for shop, rank in cat.SHOP_RANK.items() for x in (rank, shop)])
    catalog = materialize(cat.clean_catalog(feed, registry), "catalog")
    return catalog.select(shops[F.col("source_rank")].alias("shop"), "link", "variant_pos", "source_rank", "product_name", "brand",
                          "material_type", "category", "description", "image_url", "rating", "reviews", "product_sold_number", "origin",
                          "warranty", "firmness", "width", "length", "thickness", "price")


# DuckDB SQL stating what the jobs above return; the tests compare each job with it.
LATEST_PAGE_PER_URL_SQL = """
SELECT url, page_id, shop, fetched_at FROM (
  SELECT url, page_id, shop, fetched_at,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM shop_pages WHERE http_status = 200 AND html IS NOT NULL) t
WHERE rn = 1
"""

FETCH_FAILURES_SQL = """
WITH u AS (SELECT shop, page_kind, url, bool_or(http_status = 200 AND html IS NOT NULL) AS ok
           FROM shop_pages GROUP BY ALL)
SELECT p.shop, p.page_kind, count(*) AS fetches,
       count(*) FILTER (WHERE http_status <> 200 OR html IS NULL) AS failed,
       count(*) FILTER (WHERE http_status = 200 AND html IS NOT NULL AND NOT contains(lower(html), '</html>'))
           AS truncated,
       (SELECT count(*) FROM u WHERE u.shop = p.shop AND u.page_kind = p.page_kind AND NOT u.ok) AS urls_never_ok
FROM shop_pages p GROUP BY p.shop, p.page_kind
"""
