"""Finds benchmark items, whole, edited or paraphrased, in training documents.

Word trigrams of the benchmark that chance would hardly produce are the seeds.
Passages of documents around a shared seed are joined to the items that have
it, and each pair is scored by Smith-Waterman alignment of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mattrix.llm.words import hash_words, plain_words, shingles
from mattrix.session import materialize, ship_package

SEED_WORDS = 3
#: Bits of the filter that documents are scanned with: 8 MB at any size of the benchmark.
FILTER_BITS = 26
FOUND = "doc_id bigint, item_id bigint, score double, start bigint, end bigint"


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def _word_rows(texts: DataFrame, key: str) -> DataFrame:
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes = [hash_words(plain_words(t or "")) for t in batch["text"]]
            yield pd.DataFrame({key: batch[key].astype("Int64"), "words": [_signed(h) for h in hashes],
                                "grams": [_signed(shingles(h, SEED_WORDS)) for h in hashes]})

    return texts.select(F.col(key).cast("bigint"), "text").mapInPandas(
        read, f"{key} bigint, words array<bigint>, grams array<bigint>")


def _bitmap(hashes: np.ndarray) -> np.ndarray:
    bits = np.zeros(1 << FILTER_BITS, dtype=bool)
    bits[hashes] = True
    return np.packbits(bits)


def _in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bitmap[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool)


def _bitmap_of(column: DataFrame) -> np.ndarray:
    """Filter over a column of signed hashes, gathered as distinct places."""
    name = column.columns[0]
    place = F.shiftrightunsigned(F.col(name), 64 - FILTER_BITS)
    return _bitmap(column.select(place.alias("place")).distinct().toPandas()["place"].to_numpy(dtype=np.int64))


def word_frequencies(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(word, share) of the benchmark's words among all words of ``docs``."""
    wanted = docs.sparkSession.sparkContext.broadcast(_bitmap_of(items.select(F.explode("words").alias("word"))))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, n = [np.empty(0, dtype=np.uint64)], 0
            for text in batch["text"]:
                hashes = hash_words(plain_words(text or ""))
                n += len(hashes)
                found.append(hashes[_in_bitmap(wanted.value, hashes)])
            words, times = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"word": pd.array([*_signed(words), None], dtype="Int64"), "times": [*times, n]})

    counts = (docs.select("text").mapInPandas(count, "word bigint, times bigint")
              .groupBy("word").agg(F.sum("times").alias("times")))
    counts = materialize(counts, "word-counts")
    total = counts.where("word is null").agg(F.max("times")).first()[0] or 1
    return counts.where("word is not null").select("word", (F.col("times") / total).alias("share"))


def rare_seeds(items: DataFrame, frequencies: DataFrame, rarity: float) -> DataFrame:
    """(item_id, gram): the trigrams whose words would meet by chance in less
    than ``rarity`` of all places; all trigrams of an item that has none."""
    words = items.select("item_id", F.posexplode("grams").alias("place", "gram"), "words")
    parts = words.select("item_id", "gram", "place", F.explode(F.slice("words", F.col("place") + 1, SEED_WORDS)).alias("word"))
    chance = (parts.join(frequencies, "word", "left").groupBy("item_id", "place", "gram")
              .agg(F.sum(F.log(F.coalesce("share", F.lit(1e-12)))).alias("chance")))
    least = chance.groupBy("item_id").agg(F.min("chance").alias("least"))
    limit = F.greatest(F.lit(float(np.log(rarity))), F.when(F.col("least") > float(np.log(rarity)), 0.0))
    return chance.join(least, "item_id").where(F.col("chance") <= limit).select("item_id", "gram").distinct()


def align(item: np.ndarray, passage: np.ndarray, gap: float = 0.5, miss: float = 0.5) -> tuple[float, int]:
    """Best Smith-Waterman score of two word sequences, 1 for a match, and
    the place in ``passage`` after its last word."""
    slide = gap * np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        step = np.maximum(row - gap, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(passage == word, 1.0, -miss))
        row = np.maximum.accumulate(step + slide) - slide
        top = int(np.argmax(row))
        if row[top] > best:
            best, end = float(row[top]), top
    return best, end


def find_contamination(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5, rarity: float = 1e-6,
                       min_words: int = 30) -> DataFrame:
    """One row per (doc_id, item_id) found: ``score`` (alignment score over
    the item's words, 1 for a verbatim copy) and the best match's word range
    ``start`` to ``end`` in the document.  A pair counts as found from a score
    of ``min_score``, or from an alignment score of ``min_words``: an excerpt
    that long is no chance, however small a part of its item it is.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored.  Null or empty texts, and items of fewer than three words,
    match nothing, so without a longer item the result is empty.  Repeated rows count once.  Words are compared lower-cased
    and without ASCII punctuation.
    """
    ship_package(docs.sparkSession)
    items = materialize(_word_rows(benchmark, "item_id").where(F.size("words") >= SEED_WORDS).distinct(), "items")
    longest = items.agg(F.max(F.size("words"))).first()[0]
    if longest is None:
        return docs.sparkSession.createDataFrame([], FOUND)
    reach = longest * 3 // 2
    seeds = materialize(rare_seeds(items, word_frequencies(docs, items), rarity), "seeds")
    wanted = docs.sparkSession.sparkContext.broadcast(_bitmap_of(seeds.select("gram")))

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                words = hash_words(plain_words(text or ""))
                if len(words) < SEED_WORDS:
                    continue
                grams = shingles(words, SEED_WORDS)
                hits = np.flatnonzero(_in_bitmap(wanted.value, grams))
                for group in np.split(hits, np.flatnonzero(np.diff(hits) > reach) + 1):
                    # Long runs of hits are cut into overlapping pieces.
                    for at in range(0, len(group) and group[-1] - group[0] + 1, 2 * reach):
                        part = group[(group >= group[0] + at) & (group < group[0] + at + 2 * reach)]
                        if len(part):
                            start = max(0, part[0] - reach)
                            rows.append((doc_id, start, _signed(words[start:part[-1] + SEED_WORDS + reach]),
                                         _signed(np.unique(grams[part]))))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "passage", "grams"]).astype({"doc_id": "Int64"})

    found = docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(
        passages, "doc_id bigint, start bigint, passage array<bigint>, grams array<bigint>")
    pairs = (found.select("doc_id", "start", "passage", F.explode("grams").alias("gram")).join(seeds, "gram")
             .select("doc_id", "start", "passage", "item_id").distinct()
             .join(items.select("item_id", "words"), "item_id"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples():
                best, end = align(r.words, r.passage)
                if best >= min(min_score * len(r.words), min_words):
                    _, back = align(r.words[::-1], r.passage[:end][::-1])
                    rows.append((r.doc_id, r.item_id, best / len(r.words), r.start + end - back, r.start + end))
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "start", "end"]).astype(
                {"doc_id": "Int64", "item_id": "Int64"})

    scored = pairs.mapInPandas(score, FOUND)
    best = F.max(F.struct("score", -F.col("start"), "end")).alias("best")
    return scored.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.score", (-F.col("best.col2")).alias("start"), "best.end")
