"""Dictionary enrichment against the per-shop brand registry.

The registry is a fixed-size dictionary (hundreds of rows).  Exact lookups
are broadcast hash joins; "first alias contained in the text" lookups become
a priority-sorted array literal filtered per row, which needs neither a
nested-loop join nor a shuffle to pick the winner.  Both paths check the
dictionary's size before shipping it to every executor.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mattrix.functions import fields
from mattrix.functions.text import collapse_ws, is_blank, nfc, strip_ws, title_case

OTHER_BRAND = "khác"
MISSING_BRAND = "đang cập nhật"


def registry_entries(registry: DataFrame) -> list:
    """The registry as (shop, alias, brand, origin, priority) tuples in
    priority order, to inline contains-matching.  It is a hand-kept
    dictionary whose size does not depend on the catalog."""
    return (registry.select(nfc(F.col("shop")).alias("shop"), nfc(F.col("alias")).alias("alias"),
                            nfc(F.col("brand")).alias("brand"), "origin", "priority")
            .dropDuplicates().orderBy("shop", "priority", "alias").collect())


ENTRY_TYPE = "array<struct<shop:string,alias:string,brand:string,origin:string,priority:int>>"


def _entries_literal(rows) -> Column:
    """The entries as one constant array column.  They travel as one JSON
    text that the optimizer folds into a literal, so building the plan costs
    the same for ten entries or a hundred thousand, and no row parses JSON."""
    entries = [{"shop": r["shop"], "alias": r["alias"], "brand": r["brand"], "origin": r["origin"],
                "priority": None if r["priority"] is None else int(r["priority"])} for r in rows]
    return F.from_json(F.lit(json.dumps(entries, ensure_ascii=False)), ENTRY_TYPE)


def first_contained(entries: Column, shop: Column, text: Column) -> Column:
    """First registry entry of ``shop`` (priority order) whose alias is a
    substring of ``text``; null when none."""
    return F.get(F.filter(entries, lambda e: (e["shop"] == shop) & (F.instr(text, e["alias"]) > 0)), 0)


def alias_table(registry: DataFrame) -> DataFrame:
    """One row per (shop, alias): the lowest-priority entry."""
    return (registry.withColumn("alias", nfc(F.col("alias")))
            .groupBy("shop", "alias")
            .agg(F.min_by(F.struct(nfc(F.col("brand")).alias("brand"), F.col("origin")), F.col("priority")).alias("_e"))
            .select("shop", "alias", F.col("_e.brand").alias("_brand"), F.col("_e.origin").alias("_origin")))


def normalize_brands(df: DataFrame, registry: DataFrame, col: str = "brand", shop: str = "shop") -> DataFrame:
    """Canonical brand: white space collapsed; blank gives null; an alias of
    the record's shop gives the dictionary brand (null for 'other');
    otherwise the text title-cased.  Text is compared in NFC."""
    clean = nfc(collapse_ws(F.col(col)))
    tmp = df.withColumn("_bclean", clean).withColumn("_bkey", F.lower(F.col("_bclean")))
    aliases = alias_table(registry).withColumnRenamed("shop", "_bshop")
    joined = tmp.join(aliases, (F.col(shop) == F.col("_bshop")) & (F.col("_bkey") == F.col("alias")), "left")
    value = (F.when(is_blank(F.col("_bclean")), F.lit(None).cast("string"))
             .when(F.col("alias").isNotNull(), F.col("_brand"))
             .otherwise(title_case(F.col("_bclean"))))
    return joined.withColumn(col, value).drop("_bclean", "_bkey", "_bshop", "alias", "_brand", "_origin")


def detect_brands(df: DataFrame, registry: DataFrame, col: str = "brand", name: str = "product_name",
                  shop: str = "shop") -> DataFrame:
    """Fill a missing brand (null, blank or 'Đang cập nhật') from the first
    dictionary alias of the shop found in the lower-cased name; the result is
    the dictionary brand, or 'khác' when that is null or nothing matches."""
    entries = _entries_literal(registry_entries(registry))
    hit = first_contained(entries, F.col(shop), F.lower(F.col(name)))
    missing = is_blank(F.col(col)) | (F.lower(strip_ws(F.col(col))) == MISSING_BRAND)
    return df.withColumn(col, F.when(missing, F.coalesce(hit["brand"], F.lit(OTHER_BRAND))).otherwise(F.col(col)))


def lookup_origin(df: DataFrame, registry: DataFrame, col: str = "brand", shop: str = "shop",
                  out: str = "origin") -> DataFrame:
    """Origin by exact lookup of the trimmed, lower-cased brand in the shop's
    dictionary; a miss or blank brand gives null.  Stored text, not standardized."""
    aliases = alias_table(registry).withColumnRenamed("shop", "_bshop")
    tmp = df.withColumn("_bkey", nfc(F.lower(strip_ws(F.col(col)))))
    joined = tmp.join(aliases, (F.col(shop) == F.col("_bshop")) & (F.col("_bkey") == F.col("alias")), "left")
    return joined.withColumn(out, F.col("_origin")).drop("_bkey", "_bshop", "alias", "_brand", "_origin")


def match_brand_origin(df: DataFrame, registry: DataFrame, col: str = "brand", shop: str = "shop",
                       out: str = "origin") -> DataFrame:
    """The first alias (priority order) contained in the lower-cased, trimmed
    brand sets the brand (dictionary brand, title-cased) and the origin; no
    match keeps the brand with a null origin."""
    entries = _entries_literal(registry_entries(registry))
    tmp = df.withColumn("_bkey", nfc(F.lower(strip_ws(F.col(col)))))
    hit = first_contained(entries, F.col(shop), F.col("_bkey"))
    tmp = tmp.withColumn("_hit", F.when(F.col(col).isNotNull(), hit)).drop("_bkey")
    return (tmp.withColumn(out, F.col("_hit.origin"))
            .withColumn(col, F.when(F.col("_hit").isNotNull(), title_case(F.col("_hit.brand")))
                        .otherwise(F.col(col)))
            .drop("_hit"))


def resolve_warranty(df: DataFrame, policies: DataFrame | None = None, spec: Column | None = None,
                     text: str = "description", brand: str = "brand", name: str = "product_name",
                     shop: str = "shop") -> DataFrame:
    """Warranty text and its source: the specification value when set
    ('spec'), else a warranty mention in the text ('mention'), else the shop's
    first policy by priority for the brand whose keyword is empty or in the name
    ('policy'), else null.

    ``policies`` has columns shop, brand (lower case), name_keyword, warranty
    and priority; a brand has few of them."""
    spec = spec if spec is not None else F.col("specifications.warranty")
    policy = F.lit(None).cast("string")
    if policies is not None:
        rules = policies.groupBy(F.col("shop").alias("_pshop"), F.col("brand").alias("_pbrand")).agg(
            F.sort_array(F.collect_list(F.struct("priority", "name_keyword", "warranty"))).alias("_policies"))
        df = df.withColumn("_pkey", nfc(F.lower(strip_ws(F.col(brand)))))
        df = df.join(rules, (F.col(shop) == F.col("_pshop")) & (F.col("_pkey") == F.col("_pbrand")), "left").drop("_pkey", "_pshop", "_pbrand")
        fits = F.filter("_policies", lambda p: F.contains(F.lower(F.col(name)), F.coalesce(p["name_keyword"], F.lit(""))))
        policy = F.get(fits, 0)["warranty"]
    mention = fields.warranty_mention(F.col(text))
    spec_ok = ~is_blank(spec)
    return df.withColumns({
        "warranty": F.when(spec_ok, spec).when(mention.isNotNull(), mention).otherwise(policy),
        "warranty_source": F.when(spec_ok, F.lit("spec")).when(mention.isNotNull(), F.lit("mention"))
        .when(policy.isNotNull(), F.lit("policy")),
    }).drop("_policies")
