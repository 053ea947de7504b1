"""Catalog profiling: null rates, distinct and value counts, numeric
summaries, shape moments, histograms, kernel densities, box statistics,
correlation and categorical association.

Results are long tables (one row per column, pair or bin).  Wide inputs are
unpivoted into ``(column_name, value)`` so that one grouped aggregation with
map-side partial aggregation serves every column.  Exact quantiles never
sort a column or gather it into one task: counts by range of values lead to
the values at the needed ranks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mattrix.session import materialize
from mattrix.sources.schemas import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS


def unpivot_values(df: DataFrame, cols: Sequence[str], as_type: str = "string",
                   drop_nulls: bool = True) -> DataFrame:
    """``(column_name, value)`` rows, one per input cell."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast(as_type).alias("value")) for c in cols
    ])).alias("_kv")).select("_kv.column_name", "_kv.value")
    return long.filter(F.col("value").isNotNull()) if drop_nulls else long


def null_profile(df: DataFrame, high: float = 30.0, medium: float = 5.0) -> DataFrame:
    """Null count, percent (one decimal, half up) and severity of every column."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    long = row.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(cols)])).alias("_kv")).select("_rows", "_kv.*")
    pct = F.round(F.try_divide(F.col("null_count") * 100.0, F.col("_rows")), 1)
    return long.select(
        "column_name", F.col("null_count").cast("bigint"), F.coalesce(pct, F.lit(0.0)).alias("null_pct"),
    ).withColumn("severity", F.when(F.col("null_pct") > high, "high")
                 .when(F.col("null_pct") > medium, "medium").otherwise("low"))


def _value_key(df: DataFrame, c: str) -> Column:
    """A string key comparing values exactly: text as is, doubles by value
    (-0.0 and 0.0 together)."""
    t = dict(df.dtypes)[c]
    col = F.col(c)
    if t in ("double", "float"):
        return (col + F.lit(0.0)).cast("string")
    return col.cast("string")


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct non-null values per column, by one partially aggregated
    group-by over (column, value) pairs."""
    cols = list(cols or df.columns)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _value_key(df, c).alias("value")) for c in cols
    ])).alias("_kv")).select("_kv.*")
    counts = (long.filter(F.col("value").isNotNull()).select("column_name", "value").distinct()
              .groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct")))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(counts, "column_name", "left")
            .select("column_name", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct")))


def distinct_counts_approx(df: DataFrame, cols: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts per column: one sketch per column group
    of the unpivoted values, merged across partitions."""
    cols = list(cols or df.columns)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _value_key(df, c).alias("value")) for c in cols
    ])).alias("_kv")).select("_kv.*")
    counts = long.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).alias("n_distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(counts, "column_name", "left")
            .select("column_name", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct")))


def value_counts(df: DataFrame, cols: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Row count of each non-null value of each column."""
    return (unpivot_values(df, cols).groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("n")))


def top_values(df: DataFrame, cols: Sequence[str] = CATEGORICAL_COLUMNS, n: int = 15) -> DataFrame:
    """The ``n`` most frequent values per column (ties by value)."""
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return (value_counts(df, cols).withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n).select("column_name", "rank", "value", "n"))


def combination_counts(df: DataFrame, cols: Sequence[str] = ("category", "firmness")) -> DataFrame:
    """Count of each value tuple; tuples with a null are dropped."""
    return df.dropna(subset=list(cols)).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))


def group_counts(df: DataFrame, by: Sequence[str] = ("category", "brand"), col: str = "product_name") -> DataFrame:
    """Non-null ``col`` values per group of each grouping; null groups dropped."""
    long = df.select(col, F.explode(F.array(*[
        F.struct(F.lit(b).alias("grouping"), F.col(b).cast("string").alias("group_value")) for b in by
    ])).alias("_g")).select("_g.*", col)
    return (long.filter(F.col("group_value").isNotNull()).groupBy("grouping", "group_value")
            .agg(F.count(col).alias("n")))


#: Parts into which one pass of a selection divides a range of values.
RANGE_PARTS = 4096


def exact_quantiles(long: DataFrame, probs: Sequence[float], group: Sequence[str] = ("column_name",)) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics
    (position p·(n−1)) per group of ``(group..., value)`` rows."""
    group = list(group)
    counts = long.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    targets = counts.select(*group, F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"), "_n")
    targets = targets.withColumn("_h", F.col("p") * (F.col("_n") - 1)).withColumns({
        "_lo": F.floor("_h").cast("bigint"), "_hi": F.ceil("_h").cast("bigint")})
    need = targets.select(*group, F.explode(F.array("_lo", "_hi")).alias("rank")).distinct()
    at = select_ranks(long, need, group)
    lo = at.withColumnRenamed("rank", "_lo").withColumnRenamed("value", "_vlo")
    hi = at.withColumnRenamed("rank", "_hi").withColumnRenamed("value", "_vhi")
    out = targets.join(lo, [*group, "_lo"]).join(hi, [*group, "_hi"])
    val = F.col("_vlo") + (F.col("_h") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))
    return out.select(*group, "p", val.alias("q"))


def select_ranks(long: DataFrame, ranks: DataFrame, group: Sequence[str]) -> DataFrame:
    """``(group..., rank, value)``: the value at each 0-based ``rank`` of its
    group's sorted values, without sorting them.

    Each pass counts the values in equal parts of the ranges that are still in
    question and goes on with the part that holds the rank, from its smallest to
    its greatest value.  A few passes leave a single value.  Only counts are
    shuffled, so a value that fills a third of the rows costs no more than any
    other.  NaN counts as infinite."""
    group = list(group)
    values = long.select(*group, F.nanvl("value", F.lit(math.inf)).alias("value"))
    ends = values.groupBy(*group).agg(F.min("value").alias("low"), F.max("value").alias("high"))
    open_ = materialize(ranks.join(ends, group).withColumn("before", F.lit(0).cast("bigint")), "rank-ranges")
    done = []
    while True:
        done.append(open_.where("low = high").select(*group, "rank", F.col("low").alias("value")))
        open_ = open_.where("low < high")
        if open_.isEmpty():
            return reduce(DataFrame.union, done)
        spans = open_.select(*group, "low", "high").distinct()
        # Halves, since the difference of two huge values may have no number.
        share = F.expr("(value / 2 - low / 2) / (high / 2 - low / 2)")
        part = F.when(F.col("value") == F.col("high"), RANGE_PARTS - 1).otherwise(
            F.least(F.floor(share * RANGE_PARTS), F.lit(RANGE_PARTS - 2)))
        cells = (values.join(spans, group).where("value between low and high")
                 .groupBy(*group, "low", "high", part.alias("part"))
                 .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("least"), F.max("value").alias("most")))
        up_to = F.sum("n").over(Window.partitionBy(*group, "low", "high").orderBy("part"))
        cells = cells.withColumn("below", up_to - F.col("n"))
        open_ = materialize(
            open_.join(cells, [*group, "low", "high"]).where("rank - before >= below and rank - before < below + n")
            .select(*group, "rank", F.col("least").alias("low"), F.col("most").alias("high"), (F.col("before") + F.col("below")).alias("before")),
            "rank-ranges")


def _pivot_quantiles(q: DataFrame, group: Sequence[str], names: dict[float, str]) -> DataFrame:
    return q.groupBy(*group).agg(*[
        F.max(F.when(F.col("p") == F.lit(p), F.col("q"))).alias(n) for p, n in names.items()])


QUARTILES = {0.25: "q1", 0.5: "median", 0.75: "q3"}


def numeric_long(df: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    return unpivot_values(df, cols, as_type="double")


def describe_numeric(df: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """n, mean, sample deviation, min, interpolated quartiles and max per column."""
    long = numeric_long(df, cols)
    return describe_long(long, df.sparkSession, cols)


def describe_long(long: DataFrame, spark, cols: Sequence[str], group: Sequence[str] = ("column_name",)) -> DataFrame:
    group = list(group)
    stats = long.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.when(F.count(F.lit(1)) >= 2, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quart = _pivot_quantiles(exact_quantiles(long, list(QUARTILES), group), group, QUARTILES)
    out = stats.join(quart, group, "left")
    if group == ["column_name"]:
        names = spark.createDataFrame([(c,) for c in cols], "column_name string")
        out = names.join(out, "column_name", "left")
    return out.select(*group, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean", "std", "min",
                      "q1", "median", "q3", "max")


def shape_moments(df: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis (0 for a constant column)."""
    long = numeric_long(df, cols)
    m = long.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.skewness("value").alias("g1"),
        F.kurtosis("value").alias("g2"), F.stddev_pop("value").alias("sd"))
    n = F.col("n")
    const = F.col("sd") == 0
    skew = (F.when(n < 3, F.lit(None)).when(const, F.lit(0.0))
            .otherwise(F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)))
    kurt = (F.when(n < 4, F.lit(None)).when(const, F.lit(0.0))
            .otherwise(((n + 1) * F.col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3))))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(m.select("column_name", skew.cast("double").alias("skewness"),
                               kurt.cast("double").alias("kurtosis")), "column_name", "left")


def _bounds(long: DataFrame, bins: int) -> DataFrame:
    b = long.groupBy("column_name").agg(F.min("value").alias("_min"), F.max("value").alias("_max"),
                                        F.count(F.lit(1)).alias("_cnt"))
    return b.withColumns({
        "_lo0": F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")),
        "_hi0": F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")),
    }).withColumn("_w", (F.col("_hi0") - F.col("_lo0")) / bins)


def _edge(i: Column, bins: int) -> Column:
    return F.col("_lo0") + i * (F.col("_hi0") - F.col("_lo0")) / bins


def histogram_long(long: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width bin counts from min to max per column; last bin closed,
    empty bins kept; a constant column spans min ± 0.5."""
    bounds = _bounds(long, bins)
    raw = F.floor((F.col("value") - F.col("_lo0")) / F.col("_w")).cast("int")
    b0 = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    binned = long.join(F.broadcast(bounds), "column_name").withColumn("_b", b0)
    binned = binned.withColumn("_b", F.when(F.col("value") < _edge(F.col("_b"), bins), F.col("_b") - 1)
                               .when((F.col("_b") < bins - 1) & (F.col("value") >= _edge(F.col("_b") + 1, bins)),
                                     F.col("_b") + 1).otherwise(F.col("_b")))
    binned = binned.withColumn("_b", F.least(F.greatest(F.col("_b"), F.lit(0)), F.lit(bins - 1)))
    counts = binned.groupBy("column_name", F.col("_b").alias("bin")).agg(F.count(F.lit(1)).alias("_c"))
    grid = bounds.select("column_name", "_lo0", "_hi0", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select("column_name", F.col("bin").cast("int"), _edge(F.col("bin"), bins).alias("lo"),
                    _edge(F.col("bin") + 1, bins).alias("hi"), F.coalesce("_c", F.lit(0)).cast("bigint").alias("n")))


def histogram(df: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS, bins: int = 30) -> DataFrame:
    return histogram_long(numeric_long(df, cols), bins)


def density_curve(df: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS, points: int = 200) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth on an even grid from
    min to max.  Distinct values are weighted by multiplicity and paired with
    the small broadcast grid; sums are partially aggregated."""
    long = numeric_long(df, cols)
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp("value").alias("_s"),
        F.min("value").alias("_min"), F.max("value").alias("_max"))
    stats = stats.filter((F.col("_n") >= 2) & (F.col("_s") > 0)).withColumn(
        "_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    grid = stats.select("column_name", "_n", "_h", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(points - 1)),
        lambda i: F.col("_min") + i * (F.col("_max") - F.col("_min")) / (points - 1))).alias("point", "x"))
    weights = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_m"))
    z = (F.col("x") - F.col("value")) / F.col("_h")
    phi = F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    dens = (weights.join(F.broadcast(grid), "column_name")
            .groupBy("column_name", "point", "x", "_n", "_h")
            .agg(F.sum(F.col("_m") * phi).alias("_s")))
    return dens.select("column_name", F.col("point").cast("int"), "x",
                       (F.col("_s") / (F.col("_n") * F.col("_h"))).alias("density"))


def box_long(long: DataFrame, group: Sequence[str] = ("column_name",)) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR of the box) and
    outlier counts per group of ``(group..., value)`` rows."""
    group = list(group)
    quart = _pivot_quantiles(exact_quantiles(long, list(QUARTILES), group), group, QUARTILES)
    iqr = F.col("q3") - F.col("q1")
    fences = quart.withColumns({"_lf": F.col("q1") - 1.5 * iqr, "_uf": F.col("q3") + 1.5 * iqr})
    v = F.col("value")
    agg = (long.join(F.broadcast(fences) if len(group) == 1 else fences, group)
           .groupBy(*group).agg(
               F.count(F.lit(1)).alias("n"),
               F.min(F.when(v >= F.col("_lf"), v)).alias("lower_whisker"),
               F.max(F.when(v <= F.col("_uf"), v)).alias("upper_whisker"),
               F.count_if((v < F.col("_lf")) | (v > F.col("_uf"))).alias("outliers")))
    return quart.join(agg, group).select(*group, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                                         F.col("outliers").cast("bigint"))


def box_stats(df: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    return box_long(numeric_long(df, cols)).drop("n")


def top_groups(df: DataFrame, col: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent non-null values of ``col`` (ties by value)."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
            .orderBy(F.desc("_c"), F.asc(col)).limit(n).select(col))


def keep_top_groups(df: DataFrame, col: str = "brand", n: int = 10) -> DataFrame:
    """Rows of the ``n`` most frequent values of ``col``; the kept set has at
    most ``n`` rows, so it is broadcast."""
    return df.join(F.broadcast(top_groups(df, col, n)), col, "left_semi")


def grouped_box_stats(df: DataFrame, value: str = "price", by: Sequence[str] = ("category", "origin"),
                      top_by: str = "brand", top_n: int = 10) -> DataFrame:
    """Box statistics of positive ``value`` per group of each grouping, and
    per each of the ``top_n`` largest groups of ``top_by``."""
    pos = df.filter(F.col(value) > 0)
    top = keep_top_groups(pos, top_by, top_n)
    parts = [pos.select(F.lit(b).alias("grouping"), F.col(b).cast("string").alias("group_value"),
                        F.col(value).cast("double").alias("value")) for b in by]
    parts.append(top.select(F.lit(top_by).alias("grouping"), F.col(top_by).cast("string").alias("group_value"),
                            F.col(value).cast("double").alias("value")))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    long = long.filter(F.col("group_value").isNotNull())
    return box_long(long, ("grouping", "group_value"))


CORRELATION_COLUMNS = ["rating", "reviews", "product_sold_number", "thickness", "price", "width", "length"]


def correlation_matrix(df: DataFrame, cols: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pairwise-complete Pearson correlation over rows with a positive price
    and a rating of at most 5, from numerically stable co-moments in one
    aggregation; null for fewer than two pairs or a constant side."""
    rows = df.filter((F.col("price") > 0) & (F.col("rating") <= 5))
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        ya, xb = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [F.regr_count(ya, xb).alias(f"n{i}"), F.regr_sxy(ya, xb).alias(f"sxy{i}"),
                 F.regr_sxx(ya, xb).alias(f"sxx{i}"), F.regr_syy(ya, xb).alias(f"syy{i}")]
    row = rows.agg(*aggs)
    structs = []
    for i, (a, b) in enumerate(pairs):
        r = F.when((F.col(f"n{i}") >= 2) & (F.col(f"sxx{i}") > 0) & (F.col(f"syy{i}") > 0),
                   F.col(f"sxy{i}") / F.sqrt(F.col(f"sxx{i}") * F.col(f"syy{i}")))
        r = F.when(r > 1, F.lit(1.0)).when(r < -1, F.lit(-1.0)).otherwise(r)
        for x, y in {(a, b), (b, a)}:
            structs.append(F.struct(F.lit(x).alias("col_a"), F.lit(y).alias("col_b"),
                                    F.col(f"n{i}").cast("bigint").alias("n"), r.alias("r")))
    return row.select(F.explode(F.array(*structs)).alias("_p")).select("_p.*")


def contingency(df: DataFrame, cols: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Cells of every unordered column pair's contingency table: one row per
    (col_a, col_b, x, y) with its count and row/column totals."""
    pairs = list(combinations(sorted(cols), 2))
    cells = df.select(F.explode(F.array(*[
        F.when(F.col(a).isNotNull() & F.col(b).isNotNull(),
               F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                        F.col(a).cast("string").alias("x"), F.col(b).cast("string").alias("y")))
        for a, b in pairs])).alias("_c")).filter(F.col("_c").isNotNull()).select("_c.*")
    obs = cells.groupBy("col_a", "col_b", "x", "y").agg(F.count(F.lit(1)).cast("double").alias("o"))
    # Totals are partial aggregations joined back by key, not windows, so
    # the cells of one column pair never have to sit in one task.
    rows = obs.groupBy("col_a", "col_b", "x").agg(F.sum("o").alias("rt"))
    cols_ = obs.groupBy("col_a", "col_b", "y").agg(F.sum("o").alias("ct"))
    totals = obs.groupBy("col_a", "col_b").agg(F.sum("o").alias("n"))
    return (obs.join(rows, ["col_a", "col_b", "x"]).join(cols_, ["col_a", "col_b", "y"])
            .join(F.broadcast(totals), ["col_a", "col_b"]))


def chi_square(df: DataFrame, cols: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """χ² of each unordered pair's observed-level table, with Yates'
    correction for 2×2 tables.  For a 2×2 table |ad − bc| equals
    |O·n − R·C| of any cell, and R1·R2 = R·(n − R), so every cell carries
    what the correction needs."""
    c = contingency(df, cols)
    per = c.groupBy("col_a", "col_b").agg(
        F.first("n").alias("n"), F.count_distinct("x").alias("r"), F.count_distinct("y").alias("k"),
        F.sum(F.col("o") * F.col("o") / (F.col("rt") * F.col("ct"))).alias("_s"),
        F.max(F.abs(F.col("o") * F.col("n") - F.col("rt") * F.col("ct"))).alias("_d"),
        F.max(F.col("rt") * (F.col("n") - F.col("rt")) * F.col("ct") * (F.col("n") - F.col("ct"))).alias("_pp"))
    n = F.col("n")
    yates = n * F.pow(F.greatest(F.col("_d") - n / 2, F.lit(0.0)), 2) / F.col("_pp")
    chi2 = (F.when((F.col("r") <= 1) | (F.col("k") <= 1), F.lit(0.0))
            .when((F.col("r") == 2) & (F.col("k") == 2), yates)
            .otherwise(n * (F.col("_s") - 1)))
    pairs = df.sparkSession.createDataFrame(list(combinations(sorted(cols), 2)), "col_a string, col_b string")
    out = pairs.join(per, ["col_a", "col_b"], "left")
    return out.select("col_a", "col_b", F.coalesce(n, F.lit(0.0)).cast("bigint").alias("n"),
                      F.coalesce("r", F.lit(0)).cast("int").alias("r"),
                      F.coalesce("k", F.lit(0)).cast("int").alias("k"),
                      F.coalesce(F.greatest(chi2, F.lit(0.0)), F.lit(0.0)).alias("chi2"))


def cramers_v_matrix(df: DataFrame, cols: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Bias-corrected Cramér's V for all ordered pairs, diagonal 1; a zero or
    negative denominator gives 0."""
    chi = chi_square(df, cols)
    n, r, k = F.col("n").cast("double"), F.col("r").cast("double"), F.col("k").cast("double")
    phi2 = F.greatest(F.lit(0.0), F.try_divide(F.col("chi2"), n) - F.try_divide((k - 1) * (r - 1), n - 1))
    rr = r - F.try_divide((r - 1) * (r - 1), n - 1)
    kk = k - F.try_divide((k - 1) * (k - 1), n - 1)
    den = F.least(kk - 1, rr - 1)
    v = F.when(den > 0, F.sqrt(phi2 / den)).otherwise(F.lit(0.0))
    v = F.coalesce(F.least(v, F.lit(1.0)), F.lit(0.0))
    sym = chi.select("col_a", "col_b", v.alias("v"))
    mirrored = sym.select(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "v")
    diag = df.sparkSession.createDataFrame([(c, c, 1.0) for c in cols], "col_a string, col_b string, v double")
    return sym.unionByName(mirrored).unionByName(diag)


WORD_RUN = r"(?U)[^\s\x1c-\x1f]+"


def word_counts(df: DataFrame, col: str = "description") -> DataFrame:
    """Whitespace-separated word count per row (null text gives 0)."""
    return df.withColumn("words", F.coalesce(F.regexp_count(F.col(col), F.lit(WORD_RUN)), F.lit(0)))


def text_length_profile(df: DataFrame, col: str = "description", bins: int = 50) -> tuple[DataFrame, DataFrame]:
    """(summary of word counts, ``bins``-bin histogram of word counts)."""
    long = word_counts(df, col).select(F.lit("words").alias("column_name"),
                                       F.col("words").cast("double").alias("value"))
    summary = describe_long(long, df.sparkSession, ["words"]).drop("column_name")
    return summary, histogram_long(long, bins)
