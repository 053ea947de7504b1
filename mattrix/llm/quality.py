"""Quality classifier: a factorisation machine over hashed words, structure
statistics and metadata.

Every feature has a weight and a short vector; two features that occur together
interact by the product of their vectors.  The sum over all pairs is half the
difference between the square of the summed vectors and the sum of their
squares, so a text is scored in time linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mattrix.llm.labelled import labelled_sample, prior_shift
from mattrix.llm.words import hash_words
from mattrix.session import ship_package

WORD_BITS = 14
LEVELS = 8
_GROUPS = [b".,", b"!?", b"|", b"#$%&*@^~", b"()[]{}<>/\\=+_", b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n"]


def statistics(text: str, words: list[bytes], hashes: np.ndarray) -> list[float]:
    """Shares of character groups and repetition measures of a text."""
    size, n = max(1, len(text)), max(1, len(words))
    counts = np.bincount(np.frombuffer(text.encode(), dtype=np.uint8), minlength=256)
    lines = text.split("\n")
    return [*(counts[list(g)].sum() / size for g in _GROUPS),
            sum(map(len, words)) / n,
            len(set(words)) / n ** 0.8,
            float(np.count_nonzero(hashes[1:] == hashes[:-1])) / n,
            len(set(lines)) / len(lines),
            n / len(lines)]


@dataclass
class FactorisationMachine:
    """``edges`` cut statistics and metadata into levels; weights and vectors
    have a row for each level of each of them, then one for each word bucket."""

    edges: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def features(self, numbers: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indices and values: one for the level of each number, and word
        buckets, whose squared values sum to one."""
        level = np.arange(len(numbers)) * LEVELS + (numbers[:, None] > self.edges).sum(axis=1)
        found, times = np.unique(buckets, return_counts=True)
        value = np.sqrt(times / max(1, times.sum()))
        return (np.concatenate([level, found.astype(np.int64) + len(numbers) * LEVELS]),
                np.concatenate([np.ones(len(level)), value]))

    def log_odds(self, index: np.ndarray, value: np.ndarray) -> float:
        scaled = self.vectors[index] * value[:, None]
        pairs = (scaled.sum(axis=0) ** 2 - (scaled ** 2).sum(axis=0)).sum() / 2
        return float(self.bias + self.weights[index] @ value + pairs)


def _read(text: str | None, metadata: Sequence[float]) -> tuple[np.ndarray, np.ndarray]:
    words = (text or "").encode().split()
    hashes = hash_words(words)
    numbers = np.array([*statistics(text or "", words, hashes), *metadata], dtype=np.float64)
    return np.nan_to_num(numbers), (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int32)


def fit_quality(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = (), label: str = "quality",
                fit_rows: int = 6000, factors: int = 6, epochs: int = 12, rate: float = 0.05,
                seed: int = 17) -> FactorisationMachine:
    """Learn from about ``fit_rows`` of the documents that have a label.
    ``metadata`` names numeric columns to use beside the text."""
    ship_package(docs.sparkSession)
    names = list(metadata)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [_read(t, m) for t, m in zip(batch["text"], batch[names].to_numpy(dtype=float), strict=True)]
            yield pd.DataFrame({"label": batch["label"], "numbers": [r[0] for r in rows], "buckets": [r[1].tobytes() for r in rows]})

    sample, share = labelled_sample(docs.select("doc_id", "text", *names), labels, label, fit_rows, seed)
    rows = sample.mapInPandas(read, "label int, numbers array<double>, buckets binary").toPandas()
    numbers = np.stack(rows["numbers"]) if len(rows) else np.zeros((1, len(_GROUPS) + 5 + len(names)))
    edges = np.quantile(numbers, np.arange(1, LEVELS) / LEVELS, axis=0).T
    size = len(edges) * LEVELS + (1 << WORD_BITS)
    rng = np.random.default_rng(seed)
    model = FactorisationMachine(edges, 0.0, np.zeros(size), rng.normal(0, 0.02, (size, factors)))
    if len(rows):
        _descend(model, [model.features(n, np.frombuffer(b, dtype=np.int32)) for n, b in zip(numbers, rows["buckets"], strict=True)],
                 rows["label"].to_numpy(dtype=float), epochs, rate, rng)
        model.bias += prior_shift(rows["label"].mean(), share)
    return model


def _descend(model: FactorisationMachine, features: list, labels: np.ndarray, epochs: int, rate: float,
             rng: np.random.Generator, batch: int = 64, decay: float = 1e-4) -> None:
    """Minimise the logistic loss by AdaGrad over small batches."""
    seen_w, seen_v = np.full(model.weights.shape, 1e-6), np.full(model.vectors.shape, 1e-6)
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(labels)), -(-len(labels) // batch)):
            index = np.concatenate([features[r][0] for r in rows])
            value = np.concatenate([features[r][1] for r in rows])
            starts = np.cumsum([0] + [len(features[r][0]) for r in rows[:-1]])
            doc = np.repeat(np.arange(len(rows)), np.diff(np.append(starts, len(index))))
            scaled = model.vectors[index] * value[:, None]
            sums = np.add.reduceat(scaled, starts)
            pairs = (sums ** 2 - np.add.reduceat(scaled ** 2, starts)).sum(axis=1) / 2
            odds = model.bias + np.add.reduceat(model.weights[index] * value, starts) + pairs
            error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[rows]) / len(rows)
            model.bias -= rate * error.sum()
            touched, place = np.unique(index, return_inverse=True)
            slope_w = np.bincount(place, error[doc] * value) + decay * model.weights[touched]
            slope = (error[doc] * value)[:, None] * (sums[doc] - scaled)
            slope_v = np.stack([np.bincount(place, c) for c in slope.T], axis=1) + decay * model.vectors[touched]
            seen_w[touched] += slope_w ** 2
            seen_v[touched] += slope_v ** 2
            model.weights[touched] -= rate * slope_w / np.sqrt(seen_w[touched])
            model.vectors[touched] -= rate * slope_v / np.sqrt(seen_v[touched])


def score_quality(docs: DataFrame, model: FactorisationMachine, metadata: Sequence[str] = ()) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted``
    (1 from 0.5 on).  A null text scores like an empty one, null metadata like
    0.  Input columns named like an output column are replaced."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series, facts: pd.DataFrame) -> pd.Series:
        m = shared.value
        odds = [m.log_odds(*m.features(*_read(t, f))) for t, f in zip(texts, facts.to_numpy(dtype=float)[:, 1:], strict=True)]
        return pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))), dtype=float)

    facts = F.struct(F.lit(0.0).alias("_"), *[F.col(c).cast("double") for c in metadata])
    scored = docs.withColumn("_score", score("text", facts)).drop("score", "predicted")
    return scored.withColumnRenamed("_score", "score").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
