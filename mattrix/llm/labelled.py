"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, seed: int = 17
                    ) -> tuple[DataFrame, float]:
    """About ``rows`` documents with their 0/1 ``label``, half of each class as
    far as there are enough, and the share of ones among all labelled rows.

    The sample of ``labels`` (doc_id and label) is drawn first; as it is
    bounded by ``rows`` it is broadcast, and ``docs`` are not shuffled.
    Conflicting labels of one document count as 1.
    """
    labels = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1))
    sizes = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    fractions = {k: min(1.0, rows / 2 / n) for k, n in sizes.items()}
    drawn = labels.sampleBy("label", fractions, seed).limit(2 * rows).groupBy("doc_id").agg(F.max("label").alias("label"))
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    return docs.join(F.broadcast(drawn), "doc_id").limit(4 * rows), share


def prior_shift(drawn_ones: float, share: float) -> float:
    """What to add to a log-odds fitted on a sample with a share of
    ``drawn_ones`` so that it holds where ``share`` of the rows are ones."""
    from math import log

    def logit(p: float) -> float:
        p = min(max(p, 1e-3), 1 - 1e-3)
        return log(p / (1 - p))

    return logit(share) - logit(drawn_ones)
