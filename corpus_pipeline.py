"""From raw documents to packed training sequences.

``run(spark, base_dir)`` reads ``<base_dir>/documents.parquet`` and applies the
stages in turn.  Each stage's result is written to the work folder and read
again, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mattrix.llm import decontamination, language_id, minhash_dedup, packing, quality
from mattrix.session import materialize, table


def _beside(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs`` with the whole row as ``document``, so that no
    column that an operator adds replaces one of the documents' own."""
    return docs.select(*columns, F.struct(*docs.columns).alias("document"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in a language that the corpus itself labels; texts without a
    letter or far from every language go.  Without labels or documents, none
    stay."""
    found = language_id.identify_languages(_beside(docs, "doc_id", "text"), language_id.fit_languages(docs))
    return found.where("accepted").select("document.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit_quality(docs, table(spark, base_dir, "labels"), metadata=["n_chars"])
    found = quality.score_quality(_beside(docs, "doc_id", "text", "n_chars"), model, metadata=["n_chars"])
    return found.where("predicted = 1").select("document.*")


def _rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_id`` made from id and text: a doc_id may be null or
    repeated, and rows that agree in both deserve the same decision.  Nothing
    is written for it, and a retried task finds the same ids."""
    return _beside(docs, "text").withColumn("row_id", F.xxhash64("document.doc_id", "text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; repeated rows count as
    one document."""
    rows = _rows(docs)
    found = minhash_dedup.near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "text"))
    kept = found.where("kept").select(F.col("doc_id").alias("row_id"))
    # Both steps use the join's one shuffle of the documents.
    return rows.select("row_id", "document").join(kept, "row_id", "left_semi").dropDuplicates(["row_id"]).select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = _rows(docs)
    found = decontamination.find_contamination(rows.select(F.col("row_id").alias("doc_id"), "text"),
                                               table(spark, base_dir, "benchmark"))
    found = found.select(F.col("doc_id").alias("row_id")).distinct()
    return rows.select("row_id", "document").join(found, "row_id", "left_anti").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of at most 4096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The packed sequences of all documents that pass every stage."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), f"corpus-{name}")
    return docs
