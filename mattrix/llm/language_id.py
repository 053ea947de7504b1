"""Language identification by nearest centroid.

A text becomes a normalised TF-IDF vector of hashed three-byte grams.  Each
language is described by several centroids, found by clustering its training
vectors; a text takes the language of the most similar centroid (cosine).  It
is rejected when it is much further away than that language's own texts of its
length are: short texts share fewer grams with a centroid than long ones do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mattrix.llm.words import NON_LETTERS_TO_SPACE
from mattrix.session import materialize, ship_package

UNDETERMINED = "und"


@dataclass
class LanguageProfiles:
    """Centroids (one column each) with their languages, the weight of each
    n-gram bucket, and the median cosine that unseen texts of a centroid's
    language reach, by length class (0 where unknown)."""

    languages: np.ndarray
    centroids: np.ndarray
    idf: np.ndarray
    typical: np.ndarray


def gram_counts(text: str, buckets: int) -> np.ndarray:
    """Occurrences of the hashed three-byte grams of a text, with letters
    lower-cased and everything between words taken as one space.  ``buckets``
    is a power of two."""
    words = text.lower().encode().translate(NON_LETTERS_TO_SPACE).split()
    code = np.frombuffer(b" %b " % b" ".join(words), dtype=np.uint8).astype(np.uint32)
    grams = (code[:-2] << np.uint32(16)) + (code[1:-1] << np.uint32(8)) + code[2:] if len(words) else code[:0]
    return np.bincount((grams * np.uint32(2654435761)) >> np.uint32(33 - buckets.bit_length()), minlength=buckets)


def _weights(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    there = np.flatnonzero(counts)
    weight = np.log1p(counts[there]) * idf[there]
    norm = np.linalg.norm(weight)
    return there, weight / norm if norm else weight


def _length_class(there: np.ndarray) -> int:
    """Class of a text by its number of different grams, in powers of two."""
    return len(there).bit_length()


def _document_frequencies(texts: DataFrame, buckets: int) -> np.ndarray:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, n = np.zeros(buckets, dtype=np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen += gram_counts(text, buckets) > 0
                n += 1
        yield pd.DataFrame({"seen": [np.append(seen, n)]})

    rows = (texts.mapInPandas(count, "seen array<bigint>").select(F.posexplode("seen"))
            .groupBy("pos").agg(F.sum("col").alias("n")).collect())
    out = np.zeros(buckets + 1)
    for row in rows:
        out[row.pos] = row.n
    return out


def fit_languages(labelled: DataFrame, buckets: int = 8192, centroids: int = 4, fit_rows: int = 3000,
                  seed: int = 17) -> LanguageProfiles:
    """Learn profiles from columns text and lang; rows without either are
    skipped.  Gram weights count every row; centroids are clustered on about
    ``fit_rows`` rows, in equal parts of each language.  How near a language's
    texts come is measured on the same rows, each against centroids of the
    half that it is not in."""
    ship_package(labelled.sparkSession)
    labelled = labelled.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    frequencies = _document_frequencies(labelled.select("text"), buckets)
    idf = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1

    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = fit_rows / max(1, len(sizes))

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                dense = np.zeros(buckets, dtype=np.float16)
                there, weight = _weights(gram_counts(text, buckets), idf)
                dense[there] = weight
                rows.append(dense.tobytes())
            yield pd.DataFrame({"lang": batch["lang"], "half": batch["half"], "vector": rows})

    sample = labelled.sampleBy("lang", {k: min(1.0, share / n) for k, n in sizes.items()}, seed).limit(2 * fit_rows)
    # Copies of a text fall in the same half.
    sample = materialize(sample.withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int")), "language-sample")
    sample = sample.repartition(labelled.sparkSession.sparkContext.defaultParallelism)
    rows = sample.mapInPandas(vectors, "lang string, half int, vector binary").toPandas()
    languages, columns, halves = [], [], {}
    for lang, own in rows.sort_values(["lang", "vector"]).groupby("lang"):
        table = np.stack([np.frombuffer(v, dtype=np.float16) for v in own["vector"]]).astype(np.float32)
        found = _cluster(table, centroids, seed)
        languages += [lang] * len(found)
        columns.append(found)
        for half in own["half"].unique():
            halves[lang, half] = _cluster(table[own["half"] == half], centroids, seed)
    table = np.concatenate(columns) if columns else np.zeros((0, buckets), dtype=np.float32)
    typical = _typical_cosines(sample, halves, idf).reindex(languages).to_numpy(dtype=np.float64, na_value=0.0)
    return LanguageProfiles(np.array(languages, dtype=object), np.ascontiguousarray(table.T), idf, typical)


def _typical_cosines(sample: DataFrame, halves: dict[tuple[str, int], np.ndarray], idf: np.ndarray) -> pd.DataFrame:
    """Median cosine by language (rows) and length class (columns).  Each text
    counts whole and by its beginnings of 2, 4, 8... characters, so short
    classes are known even where all texts are long."""
    other = sample.sparkSession.sparkContext.broadcast(halves)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for lang, half, text in zip(batch["lang"], batch["half"], batch["text"], strict=True):
                centers = other.value.get((lang, 1 - half))
                if centers is None:
                    continue
                for power in range(1, len(text).bit_length() + 1):
                    there, weight = _weights(gram_counts(text[:1 << power], len(idf)), idf)
                    if len(there):
                        found.append((lang, _length_class(there), float(np.max(centers[:, there] @ weight))))
            yield pd.DataFrame(found, columns=["lang", "size", "cosine"])

    medians = (sample.mapInPandas(measure, "lang string, size int, cosine double")
               .groupBy("lang", "size").agg(F.median("cosine").alias("cosine")).toPandas())
    table = medians.pivot(index="lang", columns="size", values="cosine")
    # Texts longer than any seen are held to the longest class.
    return table.reindex(columns=range(len(idf).bit_length() + 1)).ffill(axis=1)


def _cluster(vectors: np.ndarray, k: int, seed: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means: at most ``k`` unit vectors."""
    start = np.random.default_rng(seed).permutation(len(vectors))[:k]
    centers = vectors[start]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centers.T, axis=1)
        sums = np.stack([vectors[nearest == i].sum(axis=0) for i in np.unique(nearest)])
        centers = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centers


def identify_languages(docs: DataFrame, profiles: LanguageProfiles, max_distance: float = 0.96,
                       min_share: float = 0.5) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (cosine with the nearest
    centroid, 0 to 1) and ``accepted``.

    A null text or one without a letter is ``und``, scores 0 and is not
    accepted.  Nor is a text whose score is below ``min_share`` of what texts
    of its nearest language and its length typically reach, or one further than
    ``max_distance`` (1 - cosine) from every centroid; both keep their nearest
    language.  Input columns named like an output column are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("lang_pred", "score", "accepted")
    model = docs.sparkSession.sparkContext.broadcast(profiles)

    @F.pandas_udf("struct<lang_pred string, score double, accepted boolean>")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        p, langs, scores, accepted = model.value, [], [], []
        for text in texts:
            if text is None or not len(p.languages) or not any(map(str.isalpha, text)):
                langs.append(UNDETERMINED)
                scores.append(0.0)
                accepted.append(False)
                continue
            there, weight = _weights(gram_counts(text, len(p.idf)), p.idf)
            cosines = weight @ p.centroids[there]
            best = int(np.argmax(cosines))
            langs.append(p.languages[best])
            scores.append(float(min(1.0, max(0.0, cosines[best]))))
            accepted.append(scores[-1] >= max(1 - max_distance, min_share * p.typical[best, _length_class(there)]))
        return pd.DataFrame({"lang_pred": langs, "score": scores, "accepted": accepted})

    return docs.withColumn("_nearest", nearest("text")).select(*docs.columns, "_nearest.*")
