"""Feature vectors for similarity search, with separate fit and encode steps.

A variant's vector is ``sparse`` (description TF-IDF, then material TF-IDF,
then brand one-hot, indices offset block by block) plus ``dense`` (firmness
code and eight z-scores), with its Euclidean ``norm`` stored beside it.

Descriptions repeat across the variants of a product, so every text is
tokenized once per distinct value (keyed by its MD5) and its term counts are
weighted by how many rows carry it; this gives exactly the per-row result.
Fitted state — vocabularies with idf, brand levels, firmness levels and
scaling moments — is small by construction (bounded by ``max_features`` and
the number of brands) and is the only thing that is broadcast or brought to
the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mattrix.functions import rules
from mattrix.operators import catalog as cat

# Tokens: maximal runs of two or more word characters (letters, digits, _).
TOKEN = r"[\p{L}\p{N}_]{2,}"
#: Characters of text whose term counts one task holds at most; they take some thirty times as much memory.
PART_CHARS = 8_000_000
SCALE_FEATURES = ["log_price", "log_reviews", "log_sold", "rating", "warranty", "thickness", "width", "length"]


@dataclass(frozen=True)
class FeatureConfig:
    description_terms: int = 1000
    description_min_df: int = 2
    material_terms: int = 50
    material_min_df: int = 1
    popularity_weights: tuple[float, float, float] = (40.0, 30.0, 30.0)


def terms(text: Column) -> Column:
    """Unigrams and neighbouring-token bigrams of lower-cased text.  Bigrams
    zip the token array with itself shifted by one, so the text is tokenized
    once per use, not once per token."""
    toks = F.regexp_extract_all(F.lower(text), F.lit(TOKEN), 0)
    return F.when(text.isNull(), F.array().cast("array<string>")).otherwise(with_bigrams(toks))


def with_bigrams(toks: Column) -> Column:
    m = F.greatest(F.size(toks) - 1, F.lit(0))
    bigrams = F.zip_with(F.slice(toks, 1, m), F.slice(toks, 2, m), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(toks, bigrams)


def text_keys(rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, _key)`` with the MD5 key of the row's text."""
    return rows.select(id_col, F.md5(F.col(text_col)).alias("_key"))


def doc_term_counts(rows: DataFrame, text_col: str) -> DataFrame:
    """Per distinct text: ``(_key, _mult, term, tf)``, where ``_mult`` is the
    number of rows carrying that text.  Texts are dealt over more tasks the
    more there is of them, because their terms take far more room than they do."""
    chars = rows.agg(F.sum(F.length(text_col))).first()[0] or 0
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(chars / PART_CHARS))
    # Spark drops a repartition into the number that the grouping has anyway, and then merges parts by the size of their texts.
    parts += parts == int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = (rows.filter(F.col(text_col).isNotNull())
             .groupBy(F.md5(F.col(text_col)).alias("_key"))
             .agg(F.first(text_col).alias("_text"), F.count(F.lit(1)).alias("_mult")).repartition(parts, "_key"))
    toks = texts.select("_key", "_mult", F.regexp_extract_all(F.lower("_text"), F.lit(TOKEN), 0).alias("_toks"))
    return (toks.select("_key", "_mult", F.explode(with_bigrams(F.col("_toks"))).alias("term"))
            .groupBy("_key", "_mult", "term").agg(F.count(F.lit(1)).alias("tf")))


def fit_vocabulary(tf: DataFrame, n_docs: int, max_features: int, min_df: int) -> DataFrame:
    """Kept terms with their column index (term order) and smooth idf."""
    stats = tf.groupBy("term").agg(F.sum("_mult").alias("df"), F.sum(F.col("tf") * F.col("_mult")).alias("total"))
    top = (stats.filter(F.col("df") >= min_df).orderBy(F.desc("total"), F.asc("term")).limit(max_features))
    idx = F.row_number().over(Window.orderBy("term")) - 1
    return top.select(
        "term", idx.cast("int").alias("idx"),
        (F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0).alias("idf"))


def doc_weights(tf: DataFrame, vocab: DataFrame) -> DataFrame:
    """L2-normalized TF-IDF weights per distinct text: ``(_key, idx, term, weight)``."""
    w = tf.join(F.broadcast(vocab), "term").withColumn("_w", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy("_key")))
    return w.select("_key", "idx", "term", (F.col("_w") / norm).alias("weight"))


def doc_maps(weights: DataFrame, offset: int) -> DataFrame:
    """Per distinct text, its weights as a map from offset index to weight."""
    return weights.groupBy("_key").agg(F.map_from_entries(F.collect_list(
        F.struct((F.col("idx") + offset).cast("int"), F.col("weight")))).alias("_m"))


def prepare_rows(catalog: DataFrame) -> DataFrame:
    """Default fill, then drop rows missing a field needed for features; an
    empty description is missing, one of white space is not."""
    return cat.drop_incomplete(cat.fill_defaults(catalog))


def warranty_median(rows: DataFrame) -> float | None:
    """Exact median of non-null warranty, linearly interpolated between the
    middle order statistics.  Warranty is a small domain (whole months), so
    Spark's exact ``percentile`` fits: each task keeps one count per distinct
    value and merges them, a value repeated in most rows is one counter, and
    it takes one job instead of a distributed sort.  Wide-domain columns use
    ``profile.exact_quantiles`` instead."""
    q = rows.agg(F.percentile(F.col("warranty").cast("double"), F.lit(0.5)).alias("q")).first()
    return q["q"] if q is not None else None


def impute_warranty(rows: DataFrame, median: float | None) -> DataFrame:
    if median is None:
        return rows
    return rows.withColumn("warranty", F.coalesce(F.col("warranty"), F.lit(float(median))))


def with_logs(rows: DataFrame) -> DataFrame:
    """ln(1 + x) of price, reviews and sold count; null stays null."""
    return rows.withColumns({
        "log_price": F.log1p(F.col("price").cast("double")),
        "log_reviews": F.log1p(F.col("reviews").cast("double")),
        "log_sold": F.log1p(F.col("product_sold_number").cast("double")),
    })


def popularity(rating: Column, reviews: Column, sold: Column,
               weights: Sequence[float] = (40.0, 30.0, 30.0)) -> Column:
    """w1·rating/5 + w2·ln(1+reviews) + w3·ln(1+sold), each counted only when
    its input is positive; an unbounded sum."""
    w1, w2, w3 = weights
    return (F.when(rating > 0, w1 * rating / 5.0).otherwise(0.0)
            + F.when(reviews > 0, w2 * F.log1p(reviews.cast("double"))).otherwise(0.0)
            + F.when(sold > 0, w3 * F.log1p(sold.cast("double"))).otherwise(0.0))


def fit_moments(rows: DataFrame, cols: Sequence[str] = SCALE_FEATURES) -> DataFrame:
    """Mean and population standard deviation of each scaled input, one row each."""
    row = rows.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
                   *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("item"), F.lit(i + 1).alias("idx"), F.col(f"s{i}").alias("weight"),
                 F.col(f"m{i}").alias("mean")) for i, c in enumerate(cols)])).alias("_s")).select("_s.*")


def zscore(x: Column, mean: float | None, sd: float | None) -> Column:
    if mean is None or sd is None or sd == 0:
        return F.lit(0.0)
    return (x.cast("double") - F.lit(mean)) / F.lit(sd)


STATE_DDL = "block string, item string, idx int, weight double, mean double"
STATE_BLOCKS = ["description", "material", "brand", "firmness", "scale"]


def fit_state(rows: DataFrame, config: FeatureConfig = FeatureConfig(), desc_tf: DataFrame | None = None,
              mat_tf: DataFrame | None = None, median: float | None = None) -> DataFrame:
    """Fit vocabularies, brand levels, firmness levels and moments on
    prepared rows (after imputation).  The state table has one row per
    (block, item) with ``idx``, ``weight`` (idf or deviation) and ``mean``;
    an 'impute' row keeps the warranty median of the fit rows."""
    spark = rows.sparkSession
    n = rows.count()
    desc_tf = desc_tf if desc_tf is not None else doc_term_counts(rows, "description")
    mat_tf = mat_tf if mat_tf is not None else doc_term_counts(rows, "material_type")
    desc_vocab = fit_vocabulary(desc_tf, n, config.description_terms, config.description_min_df)
    mat_vocab = fit_vocabulary(mat_tf, n, config.material_terms, config.material_min_df)
    brands = rows.select("brand").filter(F.col("brand").isNotNull()).distinct().withColumn("_all", F.lit(0))
    brand_levels = cat.dense_position(brands, ["_all"], ["brand"], name="idx").select(
        "brand", F.col("idx").cast("int").alias("idx"))
    firm = spark.createDataFrame([(v, i) for i, v in enumerate(rules.FIRMNESS_LEVELS)], "item string, idx int")
    moments = fit_moments(with_logs(rows))
    none = F.lit(None).cast("double")
    table = (desc_vocab.select(F.lit("description").alias("block"), F.col("term").alias("item"), "idx",
                               F.col("idf").alias("weight"), none.alias("mean"))
             .unionByName(mat_vocab.select(F.lit("material").alias("block"), F.col("term").alias("item"), "idx",
                                           F.col("idf").alias("weight"), none.alias("mean")))
             .unionByName(brand_levels.select(F.lit("brand").alias("block"), F.col("brand").alias("item"), "idx",
                                              none.alias("weight"), none.alias("mean")))
             .unionByName(firm.select(F.lit("firmness").alias("block"), "item", "idx",
                                      none.alias("weight"), none.alias("mean")))
             .unionByName(moments.select(F.lit("scale").alias("block"), "item", F.col("idx").cast("int"),
                                         "weight", "mean"))
             .unionByName(spark.createDataFrame([("impute", "warranty", 0, None, median)], STATE_DDL)))
    return table


@dataclass
class Encoder:
    """Everything needed to encode rows, read from a state table."""
    desc_vocab: DataFrame
    mat_vocab: DataFrame
    brands: DataFrame
    levels: list[str]
    moments: dict[str, tuple[float | None, float | None]]
    widths: tuple[int, int, int]
    median: float | None = None

    @property
    def sparse_width(self) -> int:
        return sum(self.widths)


def encoder_from_state(state: DataFrame) -> Encoder:
    """Small, bounded parts of the state come to the driver (widths, seven
    levels, eight moments); vocabularies and brands stay tables that
    Spark joins by their size."""
    desc = state.filter(F.col("block") == "description").select(F.col("item").alias("term"), "idx",
                                                                 F.col("weight").alias("idf"))
    mat = state.filter(F.col("block") == "material").select(F.col("item").alias("term"), "idx",
                                                            F.col("weight").alias("idf"))
    brands = state.filter(F.col("block") == "brand").select(F.col("item").alias("brand"), "idx")
    small = state.filter(F.col("block").isin("firmness", "scale", "impute")).collect()
    counts = {r["block"]: r["n"] for r in state.groupBy("block").agg(F.count(F.lit(1)).alias("n")).collect()}
    levels = [r["item"] for r in sorted((r for r in small if r["block"] == "firmness"), key=lambda r: r["idx"])]
    moments = {r["item"]: (r["mean"], r["weight"]) for r in small if r["block"] == "scale"}
    imp = [r["mean"] for r in small if r["block"] == "impute"]
    widths = (counts.get("description", 0), counts.get("material", 0), counts.get("brand", 0))
    return Encoder(desc, mat, brands, levels, moments, widths, imp[0] if imp else None)


def tfidf_long(rows: DataFrame, text_col: str, vocab: DataFrame, id_col: str = "variant_id") -> DataFrame:
    """``(id, idx, term, weight)`` per row and kept term, non-zero weights only."""
    w = doc_weights(doc_term_counts(rows, text_col), vocab)
    return text_keys(rows, id_col, text_col).join(w, "_key").select(id_col, "idx", "term", "weight")


def encode(rows: DataFrame, enc: Encoder, weights: Sequence[float] = (40.0, 30.0, 30.0),
           desc_tf: DataFrame | None = None, mat_tf: DataFrame | None = None) -> DataFrame:
    """Feature rows for prepared, imputed rows using fitted state; terms
    outside the vocabularies and unseen brands contribute nothing."""
    d, m, _ = enc.widths
    desc_tf = desc_tf if desc_tf is not None else doc_term_counts(rows, "description")
    mat_tf = mat_tf if mat_tf is not None else doc_term_counts(rows, "material_type")
    desc = doc_maps(doc_weights(desc_tf, enc.desc_vocab), 0)
    mat = doc_maps(doc_weights(mat_tf, enc.mat_vocab), d)
    base = with_logs(rows).withColumns({
        "_dkey": F.md5("description"), "_mkey": F.md5("material_type"),
        "popularity_score": popularity(F.col("rating"), F.col("reviews"), F.col("product_sold_number"), weights),
    })
    joined = (base.join(desc.withColumnRenamed("_key", "_dkey").withColumnRenamed("_m", "_dm"), "_dkey", "left")
              .join(mat.withColumnRenamed("_key", "_mkey").withColumnRenamed("_m", "_mm"), "_mkey", "left")
              .join(enc.brands.withColumnRenamed("idx", "_bidx"), "brand", "left"))
    empty = F.create_map().cast("map<int,double>")
    brand_map = F.when(F.col("_bidx").isNotNull(),
                       F.create_map((F.col("_bidx") + d + m).cast("int"), F.lit(1.0))).otherwise(empty)
    sparse = F.map_concat(F.coalesce("_dm", empty), F.coalesce("_mm", empty), brand_map)
    dense = F.array(rules.firmness_code("firmness", enc.levels).cast("double"),
                    *[zscore(F.col(c), *enc.moments.get(c, (None, None))) for c in SCALE_FEATURES])
    out = joined.withColumns({"sparse": sparse, "dense": dense})
    sq = (F.aggregate(F.map_values("sparse"), F.lit(0.0), lambda acc, x: acc + x * x)
          + F.aggregate("dense", F.lit(0.0), lambda acc, x: acc + x * x))
    return out.withColumn("norm", F.sqrt(sq)).select(
        "variant_id", "product_name", "brand", "category", "material_type", "firmness",
        F.col("price").cast("double").alias("price"), "width", "length", "thickness", "image_url", "link",
        "popularity_score", "sparse", "dense", "norm")


def fit_rows(catalog: DataFrame) -> tuple[DataFrame, float | None]:
    """Prepared rows with warranty imputed by their exact median, and the median."""
    rows = prepare_rows(catalog)
    median = warranty_median(rows)
    return impute_warranty(rows, median), median


def persisted(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)
