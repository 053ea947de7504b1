"""Jobs over the corpus tables: each takes ``(spark, base_dir)``, applies one
operator to a whole table below ``base_dir`` and returns a compact result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mattrix.llm import (chat_format, decontamination, embedding_dedup, language_id, minhash_dedup, packing, piece_tokens, quality,
                         sharding, source_audit, toxicity, url_filter)
from mattrix.session import table

#: The crawl's rules: host, path, verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def judge_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every stored page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = table(spark, base_dir, "pages").select("page_id", "url")
    return url_filter.apply_url_rules(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document in eight shuffled shards of equal row counts."""
    shards = sharding.shuffle_into_shards(table(spark, base_dir, "documents"), shards=8)
    text = F.coalesce("text", F.lit(""))
    return shards.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def render_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation rendered from each participant's perspective."""
    return chat_format.rotate_perspectives(table(spark, base_dir, "conversations"))


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept out of training: a fixed share of all ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters."""
    docs = table(spark, base_dir, "documents")
    profiles = language_id.fit_languages(docs.where(~_held_out(4, 2)))
    return language_id.identify_languages(docs.select("doc_id", "text"), profiles).select(
        "doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score", "accepted")


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labels."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text", "n_chars")
    labels = table(spark, base_dir, "labels").where(~_held_out(3, 1))
    model = quality.fit_quality(docs, labels, metadata=["n_chars"])
    return quality.score_quality(docs, model, metadata=["n_chars"]).select(
        "doc_id", _held_out(3, 1).alias("held_out"), "score", "predicted")


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from four fifths of the labels."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    labels = table(spark, base_dir, "labels").where(~_held_out(5, 0))
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).select(
        "doc_id", _held_out(5, 0).alias("held_out"), "score", "predicted")


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of every document in sequences of at most 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(table(spark, base_dir, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def find_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the match."""
    return decontamination.find_contamination(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Component of near-duplicates of every document, and the one to keep."""
    return minhash_dedup.near_duplicates(table(spark, base_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and component of every embedding among those of its label."""
    return embedding_dedup.linked_embeddings(table(spark, base_dir, "embeddings"))


def audit_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every source of a language differs from the others, and the terms
    that set it apart."""
    return source_audit.source_divergence(table(spark, base_dir, "documents"))


def summarize_runs(found: DataFrame) -> DataFrame:
    """Number of runs, the longest one and digests of all runs and of the
    collapsed text, for each row that ``periodic_runs`` returned."""
    runs = F.array_join(F.expr("transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n'))"), "")
    # Among equal lengths the first start and then the smallest period wins.
    best = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start as start, -r.period as period)))")
    found = found.withColumn("best", best)
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(runs, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of every document's piece ids, and a digest of the
    text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = piece_tokens.encode_pieces(table(spark, base_dir, "documents"), path)
    return found.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
