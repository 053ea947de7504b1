"""Text features over growing catalogs."""

import os

from mattrix.operators import features as feat


def test_more_text_is_dealt_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(feat, "PART_CHARS", 1000)
    rows = spark.range(400).selectExpr("id", "concat('soft foam number ', id) text")
    counts = feat.doc_term_counts(rows, "text")
    assert counts.rdd.getNumPartitions() >= 8
    assert counts.where("term = 'soft foam'").count() == 400
