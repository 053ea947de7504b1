"""Stages of the corpus pipeline on odd rows; all texts are made up for the tests."""

import os
import random

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_contaminated, drop_near_duplicates, run


def test_rows_without_an_id_of_their_own_are_judged_one_by_one(spark, tmp_path):
    rng = random.Random(9)
    item, copied, *clean = [" ".join(f"w{rng.randrange(3000)}x" for _ in range(40)) for _ in range(6)]
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, item), (None, clean[0]), (7, item), (7, clean[1]), (None, copied), (None, copied + " end"), (8, clean[2])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert sorted(map(str, left)) == sorted(map(str, docs.where(docs.text != item).collect()))
    single = drop_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert {r.text for r in single} >= set(clean[:3]) and len(single) == 5


def test_stages_keep_the_documents_columns(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(base, "documents.parquet"))
    for clash in ("row_id", "score", "accepted", "lang_pred", "predicted", "document", "label"):
        docs = docs.withColumn(clash, F.concat(F.lit(f"{clash} of "), "doc_id"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    whole = {r.doc_id: r for r in docs.collect()}
    for name, stage in STAGES[:-1]:
        left = stage(spark, docs, base).collect()
        assert 0 < len(left) <= len(whole) and all(r == whole[r.doc_id] for r in left), name
        assert stage(spark, docs.limit(0), base).count() == 0, name


def test_from_documents_to_sequences(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    pieces = run(spark, base).toPandas()
    texts = spark.read.parquet(os.path.join(base, "documents.parquet")).toPandas().set_index("doc_id")["text"]
    assert 0 < pieces["doc_id"].nunique() < len(texts) and set(pieces["doc_id"]) <= set(texts.index)
    assert (pieces.groupby("doc_id")["length"].sum() == pieces.groupby("doc_id")["doc_tokens"].first()).all()
    assert pieces.groupby("sequence_id")["length"].sum().max() <= 4096
