"""Near-duplicate vectors by iterative quantisation and multi-index Hamming
tables.

A rotation learnt on a bounded sample turns vectors into balanced binary codes
of up to 64 bits.  Codes are cut into chunks, one table each; vectors whose
codes differ in at most one bit of some chunk are candidates, and candidates are
reranked by their exact cosine.

Angles obey the triangle inequality, so a group of near copies need not be
compared pair by pair: vectors within half the allowed angle of a common centre
are all linked to each other.  Such balls, not vectors, are searched for.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, cos

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mattrix.llm.components import connected_components
from mattrix.session import materialize, ship_package

#: Vectors of a ball that are compared at a time.
BLOCK = 256


def fit_rotation(sample: np.ndarray, bits: int, rounds: int = 30, seed: int = 17) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection whose signs are the code: principal directions,
    rotated until they lie close to the corners of the cube."""
    mean = sample.mean(axis=0)
    directions = np.linalg.svd(sample - mean, full_matrices=False)[2][:bits].T
    flat = (sample - mean) @ directions
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(flat.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    return mean, directions @ turn


def _unit(vectors: pd.Series) -> np.ndarray:
    table = np.stack(vectors.to_numpy()).astype(np.float64)
    return table / np.linalg.norm(table, axis=1, keepdims=True)


def _codes(classes: DataFrame, fit_rows: int, bits: int, seed: int) -> DataFrame:
    """``classes`` with a ``code``, learnt on about ``fit_rows`` vectors."""
    n = classes.count()
    sample = classes.select("vector").sample(min(1.0, fit_rows / max(1, n)), seed).limit(2 * fit_rows).toPandas()
    sizes = sample["vector"].map(len)
    fitted = {int(k): fit_rotation(_unit(v), min(bits, 64)) for k, v in sample["vector"].groupby(sizes)}

    @F.pandas_udf("bigint")
    def encode(vectors: pd.Series) -> pd.Series:
        out = np.zeros(len(vectors), dtype=np.uint64)
        for size, rows in vectors.groupby(vectors.map(len)).indices.items():
            if size in fitted:
                mean, projection = fitted[size]
                ones = (_unit(vectors.iloc[rows]) - mean) @ projection > 0
                out[rows] = ones @ (np.uint64(1) << np.arange(ones.shape[1], dtype=np.uint64))
        return pd.Series(out.view(np.int64))

    return classes.withColumn("code", encode("vector"))


def _chunks(tables: int, bits: int) -> list[tuple[int, int]]:
    edges = [bits * t // tables for t in range(tables + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def _cosine(left: str, right: str) -> Column:
    """Cosine in double precision; vectors of different sizes get -1."""
    def one(a: np.ndarray, b: np.ndarray) -> float:
        if len(a) != len(b):
            return -1.0
        a, b = np.asarray(a, dtype=np.float64), np.asarray(b, dtype=np.float64)
        return float(a @ b / np.sqrt((a @ a) * (b @ b)))

    @F.pandas_udf("double")
    def cosine(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([one(x, y) for x, y in zip(a, b, strict=True)], dtype=float)

    return cosine(left, right)


def linked_embeddings(embeddings: DataFrame, min_cosine: float = 0.93, bits: int = 64, tables: int = 5,
                      fit_rows: int = 20_000, seed: int = 17) -> DataFrame:
    """One row per vector: vec_id, ``n_links`` (other vectors linked to it),
    ``component_id`` (the smallest vec_id that links lead to, its own included)
    and ``kept``.

    ``embeddings`` has vec_id, embedding and label; other columns are ignored.
    Vectors with equal, non-null labels link from ``min_cosine`` on.  Vectors
    that are null, empty or zero, or hold null or non-finite parts, link with
    nothing.  Repeated rows are linked to each other.  A null vec_id has the
    component of its links and is kept only without any.

    All vectors are indexed.  The rotation is fitted on ``fit_rows`` of them.
    A pair that only just links is found in about 97 of 100 cases, closer
    ones nearly always.
    """
    ship_package(embeddings.sparkSession)
    rows = materialize(embeddings.select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("bigint"), "label",
        F.col("embedding").cast("array<float>").alias("vector")), "vectors")
    valid = rows.where(F.col("label").isNotNull() & F.expr(
        "size(vector) > 0 and exists(vector, x -> x <> 0) "
        "and forall(vector, x -> x is not null and not isnan(x) and abs(x) < float('infinity'))"))
    # Equal vectors form one class, named by its first row.
    classes = valid.groupBy("label", "vector").agg(F.min("row").alias("node"), F.count("row").alias("copies"))
    classes = materialize(_codes(classes, fit_rows, bits, seed), "vector-codes")

    chunks = F.array(*[F.struct(F.lit(t).alias("t"), F.expr(f"shiftrightunsigned(code, {at}) & {(1 << size) - 1}L").alias("chunk"),
                                F.lit(size).alias("size")) for t, (at, size) in enumerate(_chunks(tables, bits))])
    entries = classes.select("label", "node", F.inline(chunks))
    balls = materialize(_balls(entries, classes, min_cosine), "balls")
    near = materialize(_near_balls(entries, balls, classes, min_cosine), "near-balls")
    counted = materialize(_count_links(near, balls, classes, min_cosine), "links")

    links = counted.select(F.col("ball").alias("a"), F.col("other").alias("b")).distinct()
    groups = connected_components(links)
    across = counted.groupBy("node").agg(F.sum("links").alias("across"))
    sizes = balls.groupBy("ball").agg(F.sum("copies").alias("size"))
    known = (balls.join(sizes, "ball").join(across, "node", "left").join(groups.withColumnRenamed("node", "ball"), "ball", "left")
             .select("node", (F.col("size") - 1 + F.coalesce("across", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "ball").alias("group")))
    members = valid.select("row", "label", "vector").join(classes.select("label", "vector", "node"), ["label", "vector"])
    found = members.select("row", "node").join(known, "node").drop("node")
    out = rows.select("row", "vec_id").join(found, "row", "left").withColumn("group", F.coalesce("group", "row"))
    first = out.groupBy("group").agg(F.min("vec_id").alias("component_id"))
    return out.join(first, "group").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def _balls(entries: DataFrame, classes: DataFrame, min_cosine: float) -> DataFrame:
    """(node, copies, ball, angle): each class with the smallest class of its
    buckets that lies within half the allowed angle, or with itself."""
    leaders = entries.groupBy("label", "t", "chunk").agg(F.min("node").alias("ball"), F.count("node").alias("n")).where("n > 1")
    pairs = entries.join(leaders, ["label", "t", "chunk"]).where("node <> ball").select("node", "ball").distinct()
    vectors = classes.select("node", "vector")
    measured = (pairs.join(vectors, "node")
                .join(vectors.select(F.col("node").alias("ball"), F.col("vector").alias("centre")), "ball")
                .withColumn("cosine", _cosine("vector", "centre")).where(F.col("cosine") >= cos(acos(min_cosine) / 2) + 1e-9))
    nearest = measured.groupBy("node").agg(F.min(F.struct("ball", "cosine")).alias("best"))
    return classes.select("node", "copies").join(nearest, "node", "left").select(
        "node", "copies", F.coalesce("best.ball", "node").alias("ball"),
        F.acos(F.least(F.coalesce("best.cosine", F.lit(1.0)), F.lit(1.0))).alias("angle"))


def _near_balls(entries: DataFrame, balls: DataFrame, classes: DataFrame, min_cosine: float) -> DataFrame:
    """Pairs of balls (a > b) that share a candidate pair and whose centres
    are close enough for members to link."""
    listed = materialize(entries.join(balls.select("node", "ball"), "node").select("label", "t", "chunk", "size", "ball").distinct(),
                         "ball-index")
    flips = F.transform(F.sequence(F.lit(0), F.col("size") - 1), lambda i: F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), i).bitwiseXOR(F.col("chunk")))
    probes = listed.select("label", "t", F.explode(F.concat(F.array("chunk"), flips)).alias("chunk"), F.col("ball").alias("a")).distinct()
    pairs = probes.join(listed.select("label", "t", "chunk", F.col("ball").alias("b")), ["label", "t", "chunk"]).where("a > b")
    pairs = pairs.select("a", "b").distinct()
    radius = balls.groupBy("ball").agg(F.max("angle").alias("radius"))
    centres = classes.select(F.col("node").alias("ball"), "vector", "code").join(radius, "ball")
    for end in ("a", "b"):
        side = centres.select(F.col("ball").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in ("vector", "code", "radius")])
        pairs = pairs.join(side, end)
    reach = acos(min_cosine) + F.col("radius_a") + F.col("radius_b") + 1e-9
    return pairs.where(F.acos(_cosine("vector_a", "vector_b")) <= reach).select("a", "b")


def _count_links(near: DataFrame, balls: DataFrame, classes: DataFrame, min_cosine: float) -> DataFrame:
    """(node, ball, links, other): how often a class links into the other one
    of the two balls ``ball`` and ``other``."""
    blocks = balls.groupBy("ball").agg(F.ceil(F.count("node") / BLOCK).alias("blocks"))
    blocks = (balls.join(blocks, "ball").join(classes.select("node", "vector"), "node")
              .withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).groupBy("ball", "block")
              .agg(F.collect_list(F.struct("node", "copies", "vector")).alias("members")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                left, right = pd.DataFrame(list(r.left)), pd.DataFrame(list(r.right))
                linked = _unit(left["vector"]) @ _unit(right["vector"]).T >= min_cosine
                for own, other, table in ((left, right, linked), (right, left, linked.T)):
                    counts = table @ other["copies"].to_numpy()
                    yield pd.DataFrame({"node": own["node"], "ball": r.a, "links": counts, "other": r.b})[counts > 0]

    sides = [blocks.select(F.col("ball").alias(end), F.col("members").alias(name)) for end, name in (("a", "left"), ("b", "right"))]
    return near.join(sides[0], "a").join(sides[1], "b").mapInPandas(
        compare, "node bigint, ball bigint, links bigint, other bigint")
