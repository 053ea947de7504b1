"""Feed and catalog table operators: conform, union, flatten, type, dedup,
audit and the feeds-to-catalog job.

Everything here is narrow (per-row) except the explicitly keyed steps:
positions within a source (a range sort plus per-partition offsets, never a
single-task window), and first-row-per-key deduplication (a partial
aggregation of ``min(struct(order))``, so a hot key is pre-aggregated on the
map side).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mattrix.functions import fields, rules
from mattrix.functions.text import collapse_ws, contains_any
from mattrix.operators.enrich import normalize_brands
from mattrix.sources.schemas import CATALOG_COLUMNS, SPEC_FIELDS

SHOP_ORDER = ["nemxanh", "giuongviet", "khoemdem", "demngon"]
SHOP_RANK = {s: i + 1 for i, s in enumerate(SHOP_ORDER)}


def conform_columns(df: DataFrame, rename: dict[str, str] | None = None,
                    drop: Sequence[str] = ("layer_composition", "technology")) -> DataFrame:
    """One column set for every feed: a ``review`` column becomes ``reviews``,
    missing metric columns are added as null, sold counts stay text, the
    specification fields are lifted and the sparse ones dropped."""
    rename = rename if rename is not None else {"review": "reviews"}
    for old, new in rename.items():
        if old in df.columns:
            df = df.withColumn(new, F.coalesce(F.col(new), F.col(old)) if new in df.columns else F.col(old))
            df = df.drop(old)
    for name, typ in [("reviews", "bigint"), ("rating", "double"), ("product_sold_number", "string")]:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(typ))
    df = df.withColumn("product_sold_number", F.col("product_sold_number").cast("string"))
    if "specifications" in df.columns:
        df = df.withColumns({f: F.col(f"specifications.{f}") for f in SPEC_FIELDS if f not in df.columns})
    return df.drop(*[c for c in drop if c in df.columns])


def dense_position(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                   name: str = "pos", partitions: int | None = None) -> DataFrame:
    """0-based position of each row within ``group`` by ``order``.

    A range sort spreads even a huge group over many tasks.  Inside a sorted
    partition ``monotonically_increasing_id`` counts rows in order, so a row's
    position is its index minus the index of its group's first row in that
    partition, plus the rows of the group in earlier partitions, read from a
    small per-partition count table.  The numbered rows are checkpointed
    once, because a range exchange evaluated twice may sample different
    boundaries; counts and positions then come from the same rows.  No group
    ever sits in one task.  ``group`` should have few values (the count
    table is broadcast).

    When ``df`` carries columns beyond the keys, only the narrow key
    projection is sorted, numbered and checkpointed, and the positions are
    joined back on the keys: wide rows are then shuffled once by hash and
    never written to the checkpoint, and the expressions that produce them
    run once, in the final job.  ``order`` must then be a total order (end
    it in a unique key) and name columns; without extra columns any order
    works."""
    group = list(group)
    order = list(order)
    key_names = group + [o for o in order if isinstance(o, str)]
    extra = [c for c in df.columns if c not in key_names]
    if not extra or len(key_names) < len(group) + len(order):
        return _number_rows(df, group, order, name, partitions)
    numbered = _number_rows(df.select(*key_names), group, order, name, partitions)
    renamed = numbered.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(key_names)], name)
    left = df.alias("_rows")
    cond = [F.col(f"_rows.{c}").eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(key_names)]
    return (left.join(renamed, cond, "inner")
            .select(*[F.col(f"_rows.{c}") for c in df.columns], F.col(name)))


def _number_rows(df: DataFrame, group: list[str], order: list[str | Column], name: str,
                 partitions: int | None) -> DataFrame:
    from mattrix.session import work_dir

    work_dir(df.sparkSession)
    keys = [F.col(g) for g in group] + [F.col(o) if isinstance(o, str) else o for o in order]
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_i", F.monotonically_increasing_id())
              .withColumn("_pid", F.shiftright("_i", 33))).checkpoint(eager=True)
    counts = ranged.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_i").alias("_first"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(
            Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_n")
    return (ranged.join(F.broadcast(offsets), ["_pid", *group], "left")
            .withColumn(name, (F.col("_off") + F.col("_i") - F.col("_first")).cast("bigint"))
            .drop("_pid", "_i", "_off", "_first"))


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name in argument order; absent columns are null.
    ``source_rank`` is the 1-based input position and ``product_pos`` the
    record's position within its input by ``record_id``."""
    out = None
    for i, df in enumerate(dfs):
        df = df.withColumn("source_rank", F.lit(i + 1).cast("int"))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return dense_position(out, ["source_rank"], ["record_id"], name="product_pos")


def split_by_shop(feed: DataFrame, shops: Sequence[str] = SHOP_ORDER) -> list[DataFrame]:
    return [feed.filter(F.col("shop") == s) for s in shops]


def drop_empty_variants(feed: DataFrame, shops: Sequence[str] = ("demngon",)) -> DataFrame:
    """Drop records of ``shops`` whose variation list is null or empty."""
    empty = F.coalesce(F.size("variations"), F.lit(0)) <= 0
    return feed.filter(~(F.col("shop").isin(list(shops)) & empty))


def flatten_variants(df: DataFrame, keep_empty: bool = True) -> DataFrame:
    """One row per variation with ``variant_pos``; an empty or null list gives
    one row of null variant fields (none with ``keep_empty=False``).  Product
    and specification fields are carried, ``sku`` is not."""
    explode = F.posexplode_outer if keep_empty else F.posexplode
    base = [c for c in df.columns if c not in ("variations", "specifications")]
    specs = []
    if "specifications" in df.columns:
        specs = [F.col(f"specifications.{f}").alias(f) for f in SPEC_FIELDS if f not in base]
    out = df.select(*base, *specs, explode("variations").alias("variant_pos", "_v"))
    return out.withColumns({
        "variant_pos": F.col("variant_pos").cast("int"),
        "size": F.col("_v.size"),
        "thickness": F.col("_v.thickness"),
        "price": F.col("_v.price"),
    }).drop("_v")


def type_variant_fields(variants: DataFrame) -> DataFrame:
    """Typed variant fields: warranty months, width/length, thickness in cm,
    canonical firmness and origin, white-space-collapsed name and text."""
    width, length = fields.size_parts("size")
    return variants.withColumns({
        "product_name": collapse_ws("product_name"),
        "description": collapse_ws("description"),
        "warranty": fields.warranty_months("warranty"),
        "firmness": rules.normalize_firmness("firmness"),
        "origin": rules.standardize_origin("origin"),
        "width": width,
        "length": length,
        "thickness": fields.thickness_cm("thickness"),
    })


def sold_by_shop(c: str = "product_sold_number", shop: str = "shop") -> Column:
    """Sold-count text to a long: compact counts for giuongviet, digit
    concatenation elsewhere; null stays null (no metric published)."""
    col = F.col(c)
    return (F.when(col.isNull(), F.lit(None).cast("bigint"))
            .when(F.col(shop) == "giuongviet", fields.compact_count(col))
            .otherwise(fields.sold_count(col)))


def override_by_pattern(df: DataFrame, patterns: Sequence[str] = rules.NATURAL_LATEX_PATTERNS,
                        category: str = rules.NATURAL_LATEX_CATEGORY,
                        material: str = rules.NATURAL_LATEX_MATERIAL) -> DataFrame:
    """Rows whose name contains a pattern (any case) get the forced category
    and material, hybrids included."""
    hit = contains_any(F.lower("product_name"), [p.lower() for p in patterns])
    return df.withColumns({
        "category": F.when(hit, F.lit(category)).otherwise(F.col("category")),
        "material_type": F.when(hit, F.lit(material)).otherwise(F.col("material_type")),
    })


def variant_key(source_rank: Column, product_pos: Column, variant_pos: Column) -> Column:
    """Stable variant id packed from (source, product, variant) positions."""
    return (source_rank.cast("bigint") * F.lit(1 << 55)
            + product_pos.cast("bigint") * F.lit(1 << 20)
            + F.coalesce(variant_pos, F.lit(0)).cast("bigint"))


def clean_catalog(feed: DataFrame, registry: DataFrame, dedup: bool = False) -> DataFrame:
    """Raw nested feeds of all shops to the clean catalog: one typed,
    normalized row per variant.  Products are normalized before they are
    exploded, so each text rule runs once per product."""
    feed = drop_empty_variants(conform_columns(feed, drop=()))
    feed = feed.drop(*[f for f in SPEC_FIELDS if f in feed.columns])
    feed = feed.withColumns({
        "product_sold_number": sold_by_shop(),
        "image_url": fields.absolutize("image_url"),
        "link": fields.absolutize("link"),
        "material_type": rules.normalize_material("material_type"),
        "source_rank": F.coalesce(
            *[F.when(F.col("shop") == s, F.lit(r)) for s, r in SHOP_RANK.items()],
            F.lit(len(SHOP_RANK) + 1)).cast("int"),
    })
    feed = dense_position(feed, ["source_rank"], ["record_id"], name="product_pos")
    feed = normalize_brands(feed, registry)
    feed = feed.withColumn("category", rules.derive_category("material_type"))
    typed = override_by_pattern(type_variant_fields(flatten_variants(feed)))
    typed = typed.withColumns({
        "description": nullif_blank_text("description"),
        "variant_id": variant_key(F.col("source_rank"), F.col("product_pos"), F.col("variant_pos")),
    })
    out = typed.select(*[F.col(c) for c in CATALOG_COLUMNS])
    return dedup_variants(out) if dedup else out


def nullif_blank_text(c: str) -> Column:
    """Empty text becomes null, as a CSV round trip would make it."""
    return F.when(F.col(c) != "", F.col(c))


def dedup_variants(df: DataFrame, keys: Sequence[str] = ("product_name", "brand", "width", "length", "thickness"),
                   order: Sequence[str] = ("source_rank", "product_pos", "variant_pos", "variant_id")) -> DataFrame:
    """Keep the first row of each group of equal keys (nulls equal).  The
    first row is found by a partial aggregation of ``min(struct(order))``
    and joined back on its unique ``variant_id``."""
    firsts = (df.groupBy(*keys).agg(F.min(F.struct(*order)).alias("_first"))
              .select(F.col("_first.variant_id").alias("variant_id")))
    return df.join(firsts, "variant_id", "left_semi")


# Plausible ranges: rule name, column, comparison, bound.
RANGE_RULES = [
    ("price", "price", ">", 50_000_000),
    ("rating", "rating", ">", 5),
    ("length", "length", "<", 100),
    ("width", "width", "<", 90),
    ("thickness", "thickness", ">", 40),
]
# Undersize bounds for the size audit.
UNDERSIZE = {"width": 70, "length": 150, "thickness": 2}


def range_violations(df: DataFrame, bounds=RANGE_RULES) -> DataFrame:
    """One row per (variant, violated rule) with the offending value, in one scan."""
    hits = []
    for name, col, op, bound in bounds:
        c = F.col(col)
        cond = (c > bound) if op == ">" else (c < bound)
        hits.append(F.when(cond, F.struct(F.lit(name).alias("rule"), c.cast("double").alias("value"))))
    return (df.select("variant_id", F.explode(F.array_compact(F.array(*hits))).alias("_h"))
            .select("variant_id", "_h.rule", "_h.value"))


def size_anomalies(df: DataFrame, bounds=UNDERSIZE, exempt=rules.BABY_KEYWORDS) -> DataFrame:
    """Undersized variants, split into baby products and true anomalies;
    nothing is deleted."""
    under = F.lit(False)
    for col, bound in bounds.items():
        under = under | F.coalesce(F.col(col) < bound, F.lit(False))
    kind = F.when(contains_any(F.lower("product_name"), exempt), F.lit("baby")).otherwise(F.lit("anomaly"))
    return df.filter(under).select("variant_id", kind.alias("kind"), "width", "length", "thickness")


def label_conflicts(df: DataFrame, claim=rules.NATURAL_LATEX_PATTERNS[0],
                    material=rules.SYNTHETIC_LATEX) -> DataFrame:
    """Names that claim natural latex while the material says synthetic."""
    cond = (F.instr(F.lower("product_name"), claim) > 0) & (F.instr(F.lower("material_type"), material) > 0)
    return df.filter(F.coalesce(cond, F.lit(False))).select("variant_id", "product_name", "material_type")


def audit_catalog(df: DataFrame) -> DataFrame:
    """One audit row per source: rows, distinct violating variants, anomalies,
    baby products, label conflicts and zero prices — one pass per check,
    each pre-aggregated per source."""
    base = df.groupBy("source_rank").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("price") == 0).alias("zero_price"))
    ranked = df.select("variant_id", "source_rank")
    viol = (range_violations(df).select("variant_id").distinct().join(ranked, "variant_id")
            .groupBy("source_rank").agg(F.count(F.lit(1)).alias("violations")))
    anom = (size_anomalies(df).join(ranked, "variant_id").groupBy("source_rank").agg(
        F.count_if(F.col("kind") == "anomaly").alias("anomalies"),
        F.count_if(F.col("kind") == "baby").alias("baby")))
    conf = (label_conflicts(df).join(ranked, "variant_id")
            .groupBy("source_rank").agg(F.count(F.lit(1)).alias("conflicts")))
    out = base.join(viol, "source_rank", "left").join(anom, "source_rank", "left").join(conf, "source_rank", "left")
    return out.select(
        "source_rank", "rows",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["violations", "anomalies", "baby", "conflicts"]],
        "zero_price")


def fill_defaults(df: DataFrame, values: dict | None = None) -> DataFrame:
    """Null firmness becomes the unknown level; null engagement metrics 0."""
    values = values if values is not None else {
        "firmness": rules.FIRMNESS_UNKNOWN, "rating": 0.0, "reviews": 0, "product_sold_number": 0}
    return df.fillna(values)


REQUIRED = ("description", "brand", "width", "length", "thickness", "price", "origin")


def drop_incomplete(df: DataFrame, required: Sequence[str] = REQUIRED) -> DataFrame:
    """Drop rows missing a field needed for features; empty description counts
    as missing, placeholder text does not."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
        if c == "description":
            cond = cond & (F.col(c) != "")
    return df.filter(cond)


def cap_values(df: DataFrame, col: str = "rating", hi: float = 5.0) -> DataFrame:
    """Values above ``hi`` are lowered to it; null stays null."""
    return df.withColumn(col, F.when(F.col(col) > hi, F.lit(hi)).otherwise(F.col(col)))


def empty_variant_report(feed: DataFrame, by: str = "shop") -> tuple[DataFrame, DataFrame]:
    """(per-source counts of products without variations, the offending
    names and brands)."""
    empty = F.coalesce(F.size("variations"), F.lit(0)) <= 0
    report = feed.groupBy(by).agg(
        F.count(F.lit(1)).alias("products"), F.count_if(empty).alias("empty"))
    report = report.withColumn(
        "empty_pct", F.round(F.col("empty") * 100.0 / F.col("products"), 2))
    offenders = feed.filter(empty).select("record_id", by, "product_name", "brand")
    return report, offenders


# Named price bands in VND, both ends inclusive: (name, low, high or None).
PRICE_BANDS = [
    ("under_5m", 0, 5_000_000),
    ("5m_10m", 5_000_000, 10_000_000),
    ("10m_15m", 10_000_000, 15_000_000),
    ("15m_30m", 15_000_000, 30_000_000),
    ("over_30m", 30_000_000, None),
]


def price_bands(df: DataFrame, bands=PRICE_BANDS, price: str = "price") -> DataFrame:
    """One row per (row, band containing its price); an edge price is in two
    bands.  The band table is an inline literal, so there is no join."""
    p = F.col(price)
    hits = [F.when((p >= lo) & (p <= hi if hi is not None else F.lit(True)), F.lit(name)) for name, lo, hi in bands]
    return df.withColumn("band", F.explode(F.array_compact(F.array(*hits))))


def price_band_summary(df: DataFrame, bands=PRICE_BANDS) -> DataFrame:
    """Variants and distinct product names per (category, band)."""
    return (price_bands(df, bands).groupBy("category", "band")
            .agg(F.count(F.lit(1)).alias("variants"), F.count_distinct("product_name").alias("products")))


FACETS_TEXT = ["category", "firmness"]
FACETS_NUMBER = ["thickness", "width", "length"]


def facet_values(df: DataFrame, text=FACETS_TEXT, numbers=FACETS_NUMBER) -> DataFrame:
    """Sorted distinct non-null choices per search facet: text by code point,
    numbers numerically (shown in their shortest decimal form)."""
    parts = [df.select(F.lit(c).alias("facet"), F.col(c).cast("string").alias("value"),
                       F.lit(None).cast("double").alias("_num")) for c in text]
    parts += [df.select(F.lit(c).alias("facet"), fields.shortest_number(F.col(c)).alias("value"),
                        F.col(c).cast("double").alias("_num")) for c in numbers]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    distinct = (long.filter(F.col("value").isNotNull()).groupBy("facet", "value")
                .agg(F.min("_num").alias("_num")))
    ranked = dense_position(distinct, ["facet"], ["_num", "value"], name="position")
    return ranked.select("facet", "value", F.col("position").cast("int"))


def display_columns(df: DataFrame) -> DataFrame:
    """Display text: price label, firmness label, size label and subtitle."""
    return df.select(
        "variant_id",
        fields.price_label(F.col("price")).alias("price_label"),
        fields.firmness_label(F.col("firmness")).alias("firmness_label"),
        fields.size_label(F.col("width"), F.col("length"), F.col("thickness")).alias("size_label"),
        fields.subtitle(F.col("brand"), F.col("material_type")).alias("subtitle"))


def sample_n(df: DataFrame, by: str, n: int = 5, seed: int = 42, key: str = "variant_id") -> DataFrame:
    """Exactly min(n, group size) rows per group without replacement: rows
    are ordered by a seeded hash of their key, so every row is equally
    likely and the draw is repeatable.  The per-group limit is applied on
    the map side before the shuffle."""
    w = Window.partitionBy(by).orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key))
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).drop("_r")
