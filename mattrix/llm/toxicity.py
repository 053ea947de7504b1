"""Toxicity classifier by weak supervision.

Many cheap voters look at each document of a labelled sample: fixed insult
lexicons, writing patterns, and lexicons mined from the other half of the
sample.  Given labels only decide which voters are worth asking.  A generative
model of their votes, fitted by expectation maximisation, then estimates from
their agreement alone how often each is right and how they repeat each other.  Its posterior labels train
a linear classifier on words and word beginnings, which scores every document
alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mattrix.llm.labelled import labelled_sample, prior_shift
from mattrix.llm.words import hash_words, plain_words
from mattrix.session import ship_package

#: Common insults by language: the fixed lexicon voters.
LEXICONS = {
    "en": "idiot moron stupid loser pathetic worthless disgusting trash scum clown dumb imbecile bastard bitch retard",
    "de": "idiot dumm trottel arschloch abschaum versager widerlich wertlos hurensohn drecksau vollidiot",
    "fr": "idiot imbécile connard salope crétin abruti ordure minable débile dégoûtant enculé",
    "es": "idiota imbécil estúpido cabrón basura escoria asqueroso inútil pendejo gilipollas patético",
}
#: Writing patterns that vote for toxicity; the label model finds what they are worth.
PATTERNS = [
    re.compile(r"\b\w+[*@#$]{2,}\w*", re.I),
    re.compile(r"\byou(?:'re| are)? (?:an? |such )?\w+!", re.I),
    re.compile(r"\b(?:hate|shut up|kill) (?:you|yourself)\b", re.I),
    re.compile(r"!{3,}"),
]
#: Sizes in bytes of the word beginnings used as features beside whole words.
BEGINNINGS = (4, 5, 6, 7)
BITS = 20
#: Lexicons mined for whole words and for each size of beginning.
MINED = 1


def evidence(text: str | None) -> list[np.ndarray]:
    """Feature numbers of a text's distinct words, then of their beginnings
    of each size."""
    words = set(plain_words(text or ""))
    groups = [words, *({w[:k] + b"*" for w in words if len(w) > k} for k in BEGINNINGS)]
    return [(hash_words(g) >> np.uint64(64 - BITS)).astype(np.int32) for g in groups]


@dataclass
class ToxicityModel:
    bias: float
    weights: np.ndarray

    def log_odds(self, text: str | None) -> float:
        return self.bias + float(sum(self.weights[found].sum() for found in evidence(text)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", fit_rows: int = 6000,
                 seed: int = 17) -> ToxicityModel:
    """Learn from about ``fit_rows`` of the documents that have a label."""
    ship_package(docs.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "label": batch["label"],
                "patterns": [[bool(p.search(t or "")) for p in PATTERNS] for t in batch["text"]],
                "features": [[found.tobytes() for found in evidence(t)] for t in batch["text"]]})

    sample, share = labelled_sample(docs.select("doc_id", "text"), labels, label, fit_rows, seed)
    rows = sample.mapInPandas(read, "label int, patterns array<boolean>, features array<binary>").toPandas()
    if rows["label"].nunique() < 2:
        return ToxicityModel(prior_shift(0.5, share), _lexicon_weights())
    truth = rows["label"].to_numpy(dtype=float)
    kinds = [[np.frombuffer(f, dtype=np.int32) for f in kind] for kind in zip(*rows["features"], strict=True)]
    votes = [*np.stack(rows["patterns"]).astype(float).T]
    insults = np.concatenate(_lexicons())
    votes.append(np.array([np.isin(f, insults).any() for f in kinds[0]], dtype=float))
    half = np.random.default_rng(seed).permutation(len(rows)) % 2
    for kind in kinds:
        votes += _mined_votes(kind, truth, half)
    posterior = label_model(_useful(np.stack(votes, axis=1), truth)).posterior

    features = [np.unique(np.concatenate(f)) for f in zip(*kinds, strict=True)]
    model = _fit_linear(features, posterior)
    model.bias += prior_shift(posterior.mean(), share)
    return model


def _lexicons() -> list[np.ndarray]:
    return [(hash_words(set(plain_words(words))) >> np.uint64(64 - BITS)).astype(np.int32) for words in LEXICONS.values()]


def _lexicon_weights() -> np.ndarray:
    weights = np.zeros(1 << BITS, dtype=np.float32)
    weights[np.concatenate(_lexicons())] = 6.0
    return weights


def _tally(features: list[np.ndarray], weight: np.ndarray) -> np.ndarray:
    """For each feature, the summed weight of the documents that have it."""
    return np.bincount(np.concatenate(features), np.repeat(weight, [len(f) for f in features]), minlength=1 << BITS)


def _mined_votes(features: list[np.ndarray], truth: np.ndarray, half: np.ndarray) -> list[np.ndarray]:
    """Votes of ``MINED`` lexicons: whether a document has one of their
    features.  Each lexicon has a share of the features that, in the other half
    of the sample, mark more toxic documents than chance would and hardly ever
    clean ones."""
    votes = np.zeros((MINED, len(truth)))
    for own in (0, 1):
        others = [f for f, h in zip(features, half, strict=True) if h != own]
        toxic, clean = (_tally(others, w[half != own]) for w in (truth, 1 - truth))
        many, few = (max(1.0, w[half != own].sum()) for w in (truth, 1 - truth))
        # Of the features that occur this often, chance would make one toxic every time.
        seen = np.sort((toxic + clean)[toxic + clean > 0])
        by_chance = next((n for n in range(2, 60) if (len(seen) - np.searchsorted(seen, n)) * (many / (many + few)) ** n < 1), 60)
        common = (toxic >= max(by_chance, 0.02 * many)) & (toxic / many > 100 * clean / few)
        lexicon = np.where(common, np.arange(1 << BITS) % MINED, -1)
        for i in np.flatnonzero(half == own):
            found = lexicon[features[i]]
            votes[found[found >= 0], i] = 1
    return list(votes)


def _useful(votes: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """The voters (columns) that speak up more than once, and for documents
    that are labelled toxic more often than others."""
    fired = votes.sum(axis=0)
    return votes[:, (fired > 1) & (truth @ votes > 1.2 * truth.mean() * fired)]


@dataclass
class LabelModel:
    """Posterior probability that a row of votes is toxic; how often each voter
    (column) fires on clean rows and on both kinds of toxic ones (``rates``); how
    voters repeat each other beyond that."""
    posterior: np.ndarray
    rates: np.ndarray
    correlations: np.ndarray


def label_model(votes: np.ndarray, rounds: int = 50) -> LabelModel:
    """Fit the votes (rows of 0 and 1, a column for each voter) without labels.

    Toxic texts are of two kinds, since what gives one away may be absent from
    another.  Each round estimates the voters' rates and correlations from the
    posterior, and the posterior from them; a voter that others repeat weighs
    less.  The first guess is that rows with any vote are toxic, of the first
    kind if the voter that fires most often did."""
    loudest = votes[:, votes.sum(axis=0).argmax()] > 0 if votes.size else np.zeros(len(votes), dtype=bool)
    kinds = np.eye(3)[np.where(loudest, 1, np.where(votes.any(axis=1), 2, 0))] * 0.85 + 0.05
    rates, correlations = np.zeros((3, votes.shape[1])), np.eye(votes.shape[1])
    for _ in range(rounds if votes.any() else 0):
        rates = (kinds.T @ votes + 0.5) / (kinds.sum(axis=0)[:, None] + 1)
        beyond = votes - kinds @ rates
        spread = np.sqrt((beyond ** 2).sum(axis=0)) + 1e-9
        correlations = beyond.T @ beyond / np.outer(spread, spread)
        weights = np.maximum(correlations, 0).sum(axis=0) ** -0.5
        odds = votes @ (weights * np.log(rates)).T + (1 - votes) @ (weights * np.log(1 - rates)).T + np.log(kinds.mean(axis=0) + 1e-9)
        kinds = np.exp(odds - odds.max(axis=1, keepdims=True))
        kinds /= kinds.sum(axis=1, keepdims=True)
    return LabelModel(1 - kinds[:, 0], rates, correlations)


def _fit_linear(features: list[np.ndarray], posterior: np.ndarray, steps: int = 400, rate: float = 1.0,
                sparsity: float = 0.05) -> ToxicityModel:
    """Logistic regression on the presence of features that speak for class
    1, by proximal gradient steps; the penalty on the sum of the weights
    (in documents of evidence) leaves chance features at zero."""
    toxic, clean = _tally(features, posterior), _tally(features, 1 - posterior)
    many, few = posterior.sum(), (1 - posterior).sum()
    chosen = (toxic >= max(1.5, 0.025 * many)) & (toxic / many > 10 * (clean + 0.5) / few)
    chosen[np.concatenate(_lexicons())] = True
    columns = np.flatnonzero(chosen)
    doc = np.repeat(np.arange(len(features)), [len(f) for f in features])
    flat = np.concatenate(features)
    keep = chosen[flat]
    doc, column = doc[keep], np.searchsorted(columns, flat[keep])
    weights, bias, seen = np.zeros(len(columns)), 0.0, np.full(len(columns), 1e-8)
    for _ in range(steps):
        odds = bias + np.bincount(doc, weights[column], minlength=len(features))
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - posterior) / len(features)
        slope = np.bincount(column, error[doc], minlength=len(columns))
        seen = seen * 0.9 + 0.1 * slope ** 2
        step = 0.1 * rate / np.sqrt(seen + 1e-10)
        weights = np.maximum(0, weights - step * (slope + sparsity / len(features)))
        bias -= 2 * rate * error.sum()
    out = _lexicon_weights()
    out[columns] = np.maximum(weights, out[columns] / 2)
    return ToxicityModel(bias, out)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is more toxic) and
    ``predicted`` (1 from 0.5 on).  A null text scores like an empty one.
    Input columns named like an output column are replaced."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        odds = np.array([shared.value.log_odds(t) for t in texts], dtype=float)
        return pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    scored = docs.withColumn("_score", score("text")).drop("score", "predicted")
    return scored.withColumnRenamed("_score", "score").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
