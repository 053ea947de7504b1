"""How the wording of a corpus's sources differs, language by language.

Each source of a language is held against the others and against the language
as a whole: smoothed term shares are compared by a triangular divergence, in
whole numbers, so results do not depend on the order of summation.

The terms that set a source apart most are found with a dominance skyband.  A
term's divergence grows with its count in the source and falls with its count
in the language, and equal values rank by the term's bytes.  So a term that
``top`` others beat or equal in all three cannot be among the first ``top``:
every partition keeps only the terms that fewer others dominate, the bands of
all partitions are merged the same way, and what is left is ranked exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mattrix.llm.words import NON_LETTERS_TO_SPACE
from mattrix.session import materialize, ship_package

#: Terms a task counts before it hands its counts on.
HELD_TERMS = 500_000


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """One row per (lang, source, part, item) with ``value`` and ``rank``.

    Terms are runs of letters and non-ASCII characters, with A-Z lower-cased; a
    language keeps those in at least ``min_docs`` of its documents.  Part
    ``pair`` holds a source's divergence from every other source of its
    language, summed over the kept terms.  Part ``term`` holds the ``top`` kept
    terms that are more frequent in the source than in its language.

    Null texts, languages and sources count as empty strings.  A source without
    kept terms still has its pairs; a language without any has pairs of value
    0.  Repeated rows count as often as they stand there.  Ties rank by the
    item's UTF-8 bytes.  An empty table gives no rows.  Columns other than
    text, lang and source are ignored.

    The counts of all sources of a language are held by each task, and the
    result has a row for every pair of them: ``source`` should tell apart
    collections (up to some thousands), not pages.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = materialize(_kept_terms(docs, min_docs), "source-terms")
    groups = docs.select("lang", "source").distinct()
    sizes = _sizes(groups, terms)

    shares = terms.select("lang", "counts.source", "counts.n").mapInPandas(
        lambda b: _pair_sums(b, sizes), "lang string, source string, item string, value bigint")
    others = groups.groupBy("lang").agg(F.collect_list("source").alias("items"))
    zeros = (groups.join(others, "lang").select("lang", "source", F.explode("items").alias("item"))
             .where("source <> item").withColumn("value", F.lit(0).cast("bigint")))
    pairs = shares.union(zeros).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    counts = terms.select("lang", F.explode("counts").alias("c"), "term", "total").select(
        "lang", "c.source", "term", "c.n", "total")
    bands = counts.mapInPandas(lambda b: _skybands(b, top), counts.schema)
    merged = bands.repartition("lang", "source").mapInPandas(lambda b: _skybands(b, top), counts.schema)
    words = merged.mapInPandas(lambda b: _raised(b, sizes), "lang string, source string, item string, value bigint")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.select("lang", "source", F.lit(name).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
              for name, part in (("pair", pairs), ("term", words))]
    return ranked[0].union(ranked[1].where(F.col("rank") <= top))


def _kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """(lang, term, total, counts) of the terms that enough documents hold;
    ``counts`` has the occurrences by source."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"], strict=True):
                words = text.lower().translate(NON_LETTERS_TO_SPACE).split()
                occurrences, documents = held[lang, source]
                occurrences.update(words)
                documents.update(set(words))
            if sum(len(c) for c, _ in held.values()) > HELD_TERMS:
                yield from frames(held)
                held.clear()
        yield from frames(held)

    def frames(held: dict) -> Iterator[pd.DataFrame]:
        for (lang, source), (occurrences, documents) in held.items():
            yield pd.DataFrame({"lang": lang, "source": source, "term": list(occurrences), "n": list(occurrences.values()),
                                "docs": [documents[t] for t in occurrences]})

    # Tasks hand on one row per term and source.  Both aggregations use the one shuffle.
    return (docs.select("lang", "source", F.col("text").cast("binary"))
            .mapInPandas(count, "lang string, source string, term binary, n bigint, docs bigint")
            .repartition("lang", "term")
            .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"),
                                         F.collect_list(F.struct("source", "n")).alias("counts"))
            .where(F.col("docs") >= min_docs).drop("docs"))


def _sizes(groups: DataFrame, terms: DataFrame) -> dict[str, pd.Series]:
    """For each language, the denominator of a share in each source, and under
    None in the language as a whole."""
    counted = terms.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("n"))
    kept = {r["lang"]: r["count"] for r in terms.groupBy("lang").count().collect()}
    sizes: dict = defaultdict(dict)
    for r in groups.join(counted, ["lang", "source"], "left").collect():
        sizes[r["lang"]][r["source"]] = r["n"] or 0
    return {lang: pd.Series([*n.values(), sum(n.values())], index=[*n, None], dtype="int64") + 2 * kept.get(lang, 0)
            for lang, n in sizes.items()}


def share(count: np.ndarray, size: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * (count + 2) / size), digit by digit in base 1000 so
    that no product leaves 64 bits."""
    value, rest = np.zeros_like(count + size), count + 2
    for _ in range(3):
        value = value * 1000 + rest * 1000 // size
        rest = rest * 1000 % size
    return value + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _pair_sums(batches: Iterator[pd.DataFrame], sizes: dict[str, pd.Series]) -> Iterator[pd.DataFrame]:
    """Divergence of each two sources of a language over a partition's terms."""
    sums = {}
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            size = sizes[lang].iloc[:-1]
            column = {source: k for k, source in enumerate(size.index)}
            total = sums.setdefault(lang, np.zeros((len(size), len(size)), dtype=np.int64))
            for part in np.array_split(np.arange(len(rows)), -(-len(rows) * len(size) // 1_000_000)):
                found = rows.iloc[part]
                row = np.repeat(np.arange(len(part)), found["source"].map(len))
                counts = np.zeros((len(part), len(size)), dtype=np.int64)
                counts[row, [column[s] for s in np.concatenate(found["source"].to_numpy())]] = np.concatenate(found["n"].to_numpy())
                p = share(counts, size.to_numpy())
                for k in range(len(size)):
                    total[k] += divergence(p[:, [k]], p).sum(axis=0)
    for lang, total in sums.items():
        names = sizes[lang].index[:-1].to_numpy()
        for k, source in enumerate(names):
            other = np.arange(len(names)) != k
            yield pd.DataFrame({"lang": lang, "source": source, "item": names[other], "value": total[k][other]})


def _skybands(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """The rows of each (lang, source) that fewer than ``k`` others dominate."""
    bands: dict = {}
    for batch in batches:
        for group, rows in batch.groupby(["lang", "source"]):
            bands[group] = skyband(pd.concat([bands[group], rows]) if group in bands else rows, k)
    yield from bands.values()


def skyband(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Those of ``rows`` (distinct terms) that fewer than ``k`` others dominate:
    by a count ``n`` as high, a ``total`` as low and an earlier ``term``."""
    rows = rows.sort_values(["n", "total", "term"], ascending=[False, True, True])
    total, term = rows["total"].to_numpy(), pd.factorize(rows["term"], sort=True)[0]
    band = np.empty(0, dtype=np.int64)
    # All that dominate a row stand before it, and k of them are in the band.
    for at in range(0, len(rows), 256):
        block = np.arange(at, min(at + 256, len(rows)))
        before = np.concatenate([band, block])
        beaten = (total[before] <= total[block, None]) & (term[before] < term[block, None]) & (before < block[:, None])
        band = np.concatenate([band, block[beaten.sum(axis=1) < k]])
    return rows.iloc[band]


def _raised(batches: Iterator[pd.DataFrame], sizes: dict[str, pd.Series]) -> Iterator[pd.DataFrame]:
    """The terms more frequent in their source than in its language, with
    their divergence from it."""
    for batch in batches:
        own = np.array([sizes[lang][source] for lang, source in zip(batch["lang"], batch["source"], strict=True)], dtype=np.int64)
        whole = np.array([sizes[lang].iloc[-1] for lang in batch["lang"]], dtype=np.int64)
        p, q = share(batch["n"].to_numpy(), own), share(batch["total"].to_numpy(), whole)
        out = pd.DataFrame({"lang": batch["lang"], "source": batch["source"],
                            "item": [t.decode(errors="replace") for t in batch["term"]], "value": divergence(p, q)})
        yield out[p > q]
