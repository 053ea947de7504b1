"""Near-duplicate documents by MinHash signatures and a multi-index join.

A signature has 72 short MinHash values in 12 chunks of six.  Two documents
land in one bucket when some chunk differs in at most one value: each chunk is
stored under six keys, each leaving out one value.  By the pigeonhole principle
that finds every pair of signatures with fewer than 24 differing values, and
nearly every other pair of documents with a similarity of 0.75 (all 12 chunks
differ twice or more for one in 10,000).  Candidates are confirmed on their
full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from mattrix.llm.components import connected_components
from mattrix.llm.words import hash_words, mix, shingles
from mattrix.session import materialize, ship_package

CHUNKS, CHUNK_VALUES = 12, 6
VALUES = CHUNKS * CHUNK_VALUES
#: Signatures that differ in more values are not compared in full: at a
#: similarity of 0.75, 18 differ on average, and over 34 in one of 100,000 pairs.
MOST_DIFFERENT = 34

_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 1 << 32, (VALUES, 1), dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, (VALUES, 1), dtype=np.uint32)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Distinct hashed runs of ``words`` words, sorted.  Words are what stands
    between ASCII white space, with A-Z lower-cased."""
    return np.unique(shingles(hash_words((text or "").encode().lower().split()), words))


def signature(members: np.ndarray) -> np.ndarray:
    """16-bit MinHash values of a non-empty set."""
    short = (members >> np.uint64(32)).astype(np.uint32)
    least = np.full(VALUES, np.iinfo(np.uint32).max)
    for at in range(0, len(short), 4096):
        least = np.minimum(least, (short[at:at + 4096] * _FACTORS + _SHIFTS).min(axis=1))
    return (mix(least.astype(np.uint64)) & np.uint64(0xFFFF)).astype(np.uint16)


def bucket_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature (row), a key for each chunk and value left out."""
    chunks = signatures.reshape(-1, CHUNKS, CHUNK_VALUES).astype(np.uint64)
    keys = np.empty(chunks.shape, dtype=np.uint64)
    for left_out in range(CHUNK_VALUES):
        key = np.arange(CHUNKS, dtype=np.uint64)[None] * np.uint64(CHUNK_VALUES) + np.uint64(left_out + 1)
        for k in range(CHUNK_VALUES):
            if k != left_out:
                key = mix(key + chunks[:, :, k])
            else:
                key = np.broadcast_to(key, chunks.shape[:2])
        keys[:, :, left_out] = key
    return keys.reshape(len(signatures), VALUES).view(np.int64)


def _read_sets(docs: DataFrame, words: int) -> DataFrame:
    """A numbered row for each document: its set's size, digest, signature and
    members (as sorted 32-bit hashes)."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            # A part at a time, so that a task holds few sets at once.
            for part in (batch.iloc[at:at + 500] for at in range(0, len(batch), 500)):
                sets = [shingle_set(t, words) for t in part["text"]]
                yield pd.DataFrame({
                    "row": np.arange(row, row + len(part)), "doc_id": part["doc_id"].astype("Int64"),
                    "n_shingles": [len(s) for s in sets], "digest": [xxh3_128_digest(s.tobytes()) for s in sets],
                    "signature": [signature(s).tobytes() if len(s) else None for s in sets],
                    "members": [(s >> np.uint64(32)).astype(np.uint32).tobytes() for s in sets]})
                row += len(part)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(
        read, "row bigint, doc_id bigint, n_shingles bigint, digest binary, signature binary, members binary")


def _shared_buckets(classes: DataFrame) -> DataFrame:
    """(key, node) for the buckets that hold more than one class."""
    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in np.array_split(np.arange(len(batch)), -(-len(batch) // 1000)):
                rows = batch.iloc[part]
                keys = bucket_keys(np.frombuffer(b"".join(rows["signature"]), dtype=np.uint16).reshape(-1, VALUES))
                yield pd.DataFrame({"key": keys.ravel(), "node": np.repeat(rows["node"].to_numpy(), VALUES)})

    entries = classes.select("node", "signature").mapInPandas(spread, "key bigint, node bigint")
    shared = entries.groupBy("key").agg(F.count("node").alias("n")).where("n > 1").select("key")
    return entries.join(shared, "key")


def _confirmed(pairs: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) whose sets are similar enough."""
    @F.pandas_udf("int")
    def differing(left: pd.Series, right: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(x), dtype=np.uint16).reshape(-1, VALUES) for x in (left, right))
        return pd.Series((a != b).sum(axis=1))

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        def test(a: bytes, b: bytes) -> bool:
            x, y = np.frombuffer(a, dtype=np.uint32), np.frombuffer(b, dtype=np.uint32)
            both = len(np.intersect1d(x, y))
            return 100 * both >= percent * (len(x) + len(y) - both)
        return pd.Series([test(a, b) for a, b in zip(left, right, strict=True)], dtype=bool)

    def beside(pairs: DataFrame, table: DataFrame, key: str, value: str) -> DataFrame:
        for end in ("a", "b"):
            pairs = pairs.join(table.select(F.col(key).alias(end), F.col(value).alias(f"{value}_{end}")), end)
        return pairs

    near = beside(pairs, classes, "node", "signature").where(
        differing("signature_a", "signature_b") <= MOST_DIFFERENT).select("a", "b")
    return beside(near, sets, "row", "members").where(similar("members_a", "members_b")).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: doc_id, ``n_shingles``, ``component_id`` (the
    smallest doc_id that links lead to, its own included) and ``kept``.

    Documents link when their sets of ``words``-word shingles share at least
    ``percent`` hundredths of their union.  A text with fewer words is one
    shingle; a null or blank one has none and links with nothing.  Repeated
    rows are rows of equal sets; rows with a null doc_id take part in links and
    are kept only where no linked row has a doc_id.  Other columns of ``docs``
    are ignored.

    Documents with equal sets form one class.  Each bucket first links its
    classes to its smallest class and then to its best connected one, which
    joins large groups of near copies at the cost of two comparisons a member.
    Only classes that a bucket still holds apart are then compared, where they
    share a shingle rare enough.
    """
    ship_package(docs.sparkSession)
    sets = materialize(_read_sets(docs, words), "shingle-sets")
    classes = materialize(
        sets.where("n_shingles > 0").groupBy("digest").agg(F.min(F.struct("row", "signature")).alias("first"))
        .select("digest", F.col("first.row").alias("node"), "first.signature"), "set-classes")
    shared = materialize(_shared_buckets(classes), "shared-buckets")

    leaders = shared.groupBy("key").agg(F.min("node").alias("b"))
    stars = shared.join(leaders, "key").where("node <> b").select(F.col("node").alias("a"), "b").distinct()
    links = materialize(_confirmed(stars, classes, sets, percent), "star-links")
    apart = materialize(_buckets_apart(shared, connected_components(links)), "buckets-apart")
    more = materialize(_confirmed(_central_stars(apart), classes, sets, percent), "central-links")
    apart = _buckets_apart(apart.select("key", "node"), connected_components(links.union(more)))
    last = materialize(_confirmed(_pairs_apart(apart, sets, percent), classes, sets, percent), "other-links")
    groups = connected_components(links.union(more).union(last))

    rows = (sets.select("row", "doc_id", "n_shingles", "digest")
            .join(classes.select("digest", "node"), "digest", "left")
            .join(groups, "node", "left")
            .withColumn("group", F.coalesce("component", "node", "row")))
    first = rows.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    alone = F.col("n_shingles") == 0
    out = rows.join(first, "group").withColumn("component_id", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")))
    return out.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def _buckets_apart(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """(key, node, component) for the buckets that hold several components."""
    marked = shared.join(groups, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    several = marked.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return marked.join(several.select("key"), "key")


def _central_stars(apart: DataFrame) -> DataFrame:
    """Distinct pairs of each bucket's nodes with its best connected node, where
    their components differ.  A group of near copies mostly has a member that
    resembles all others, but the first leader need not be that one."""
    sizes = apart.groupBy("key").agg(F.count("node").alias("n"))
    degrees = apart.join(sizes, "key").groupBy("node").agg(F.sum("n").alias("degree"))
    leaders = apart.join(degrees, "node").groupBy("key").agg(F.max(F.struct("degree", "node", "component")).alias("leader"))
    pairs = apart.join(leaders, "key").where("component <> leader.component")
    return pairs.select(F.greatest("node", "leader.node").alias("a"), F.least("node", "leader.node").alias("b")).distinct()


def _pairs_apart(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs of nodes from buckets that hold several components whose
    sets may still be similar enough, though their components differ.

    Shingles are put in order from the rarest to the most frequent.  What two
    sets share starts at their first common shingle, so it must have enough
    shingles after it in both.  In a group of copies with many edits each, the
    rare shingles differ, and most of its pairs are never made."""
    nodes = apart.select("node", "component").distinct()
    members = materialize(_members(nodes.join(sets.select(F.col("row").alias("node"), "members"), "node")), "members")

    counts = members.groupBy("key").agg(F.count("node").alias("n")).where("n > 1")
    after = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("n"), "key"))
    early = members.join(counts, "key").withColumn("after", after).where(F.col("after") * 100 >= F.col("size") * percent)
    early = materialize(early.select("key", "node", "component", "size", "after"), "rare-members")

    # The component with the most nodes is set aside for each shingle: only the
    # other nodes are paired, with each other and with its nodes.
    sizes = early.groupBy("key", "component").agg(F.count("node").alias("n"))
    split = (sizes.groupBy("key").agg(F.max(F.struct("n", "component")).alias("top"), F.count("n").alias("parts"))
             .where("parts > 1").select("key", F.col("top.component").alias("main")))
    early = early.join(split, "key")
    minor = early.where("component <> main").select(
        "key", F.col("node").alias("a"), F.col("component").alias("own"), F.col("size").alias("own_size"), F.col("after").alias("own_after"))
    enough = F.least("after", "own_after") * (100 + percent) >= (F.col("size") + F.col("own_size")) * percent
    return (minor.join(early, "key").where(enough & F.expr("own <> component and (a > node or component = main)"))
            .select(F.greatest("a", "node").alias("a"), F.least("a", "node").alias("b")).distinct())


def _members(nodes: DataFrame) -> DataFrame:
    """A row for each member (``key``) of each node's set, with the set's size."""
    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                keys = np.frombuffer(r.members, dtype=np.uint32).astype(np.int64)
                yield pd.DataFrame({"key": keys, "node": r.node, "component": r.component, "size": len(keys)})

    return nodes.select("node", "component", "members").mapInPandas(spread, "key bigint, node bigint, component bigint, size bigint")
