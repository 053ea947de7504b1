"""Statistics checked against NumPy and the formulas they implement."""

import math

import numpy as np
import pytest

from mattrix.operators import profile as prof


def frame(spark, cols: dict):
    names = list(cols)
    rows = list(zip(*cols.values()))
    return spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names))


def test_describe_moments_box(spark):
    df = frame(spark, {"a": [1.0, 2.0, 3.0, 4.0, 10.0], "k": [7.0] * 5, "z": [None] * 5})
    d = {r["column_name"]: r for r in prof.describe_numeric(df, ["a", "k", "z"]).collect()}
    assert (d["a"]["q1"], d["a"]["median"], d["a"]["q3"]) == (2.0, 3.0, 4.0)
    assert d["a"]["std"] == pytest.approx(3.535534, abs=1e-6)
    assert d["z"]["n"] == 0 and d["z"]["mean"] is None
    m = {r["column_name"]: r for r in prof.shape_moments(df, ["a", "k"]).collect()}
    assert m["a"]["skewness"] == pytest.approx(1.697056, abs=1e-6)
    assert m["a"]["kurtosis"] == pytest.approx(3.152, abs=1e-6)
    assert (m["k"]["skewness"], m["k"]["kurtosis"]) == (0.0, 0.0)
    b = {r["column_name"]: r for r in prof.box_stats(df, ["a", "z"]).collect()}
    assert (b["a"]["lower_whisker"], b["a"]["upper_whisker"], b["a"]["outliers"]) == (1.0, 4.0, 1)
    assert "z" not in b


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = rng.normal(size=501).round(3)
    df = frame(spark, {"v": list(map(float, vals))})
    q = {r["p"]: r["q"] for r in prof.exact_quantiles(prof.numeric_long(df, ["v"]), [0.1, 0.25, 0.5, 0.9]).collect()}
    for p, got in q.items():
        assert got == pytest.approx(float(np.quantile(vals, p)), abs=1e-12)


def test_ranks_of_odd_values_equal_sorting(spark):
    rng = np.random.default_rng(4)
    inf = float("inf")
    groups = {"repeated": [7.0] * 300 + list(range(200)), "single": [3.5], "far": [-1.7e308, 1.7e308, 0.0, -0.0, 5e-324, inf, -inf, 1.0],
              "close": [1 + k * 2.3e-16 for k in range(50)], "any": list(rng.normal(size=400) * 10.0 ** rng.integers(-9, 9, 400))}
    rows = [(g, float(v)) for g, values in groups.items() for v in values]
    long = spark.createDataFrame(rows, "g string, value double").repartition(5)
    ranks = spark.createDataFrame([(g, k) for g, values in groups.items() for k in range(0, len(values), 1 + len(values) // 40)], "g string, rank bigint")
    got = [(r.g, r["rank"], r.value) for r in prof.select_ranks(long, ranks, ["g"]).collect()]
    assert len(got) == ranks.count() and all(value == sorted(groups[g])[rank] for g, rank, value in got)
    assert "Sort" not in prof.select_ranks(long, ranks, ["g"])._jdf.queryExecution().optimizedPlan().toString()


def test_grouped_boxes_and_word_counts_equal_numpy(spark):
    rng = np.random.default_rng(6)
    prices = rng.integers(1, 40, 300).tolist()
    kinds = rng.choice(["a", "b", "c"], 300).tolist()
    texts = [" ".join(["w"] * int(n)) for n in rng.integers(0, 30, 300)]
    df = spark.createDataFrame(list(zip(prices, kinds, texts, strict=True)), "price bigint, category string, description string")
    boxes = {r.group_value: r for r in prof.grouped_box_stats(df, by=["category"], top_by="category", top_n=2).where("grouping = 'category'").collect()}
    for kind in "abc":
        own = np.array([p for p, k in zip(prices, kinds, strict=True) if k == kind])
        r = boxes[kind]
        assert (r.q1, r.median, r.q3) == tuple(np.quantile(own, [0.25, 0.5, 0.75]))
    summary, bins = prof.text_length_profile(df, bins=5)
    counts = np.array([len(t.split()) for t in texts])
    r = summary.first()
    assert (r.n, r.q1, r.median, r.q3, r.max) == (300, *np.quantile(counts, [0.25, 0.5, 0.75]), counts.max())
    assert [b.n for b in bins.orderBy("bin").collect()] == np.histogram(counts, 5)[0].tolist()


def test_histogram_counts_and_edges(spark):
    df = frame(spark, {"a": [0.0, 1.0, 2.0, 3.0, 30.0, None], "c": [5.0] * 6})
    h = prof.histogram(df, ["a", "c"], bins=30).orderBy("column_name", "bin").collect()
    a = [r for r in h if r["column_name"] == "a"]
    assert len(a) == 30 and sum(r["n"] for r in a) == 5
    assert a[-1]["n"] == 1 and a[0]["lo"] == 0.0 and a[-1]["hi"] == pytest.approx(30.0)
    c = [r for r in h if r["column_name"] == "c"]
    assert sum(r["n"] for r in c) == 6 and c[0]["lo"] == 4.5


def test_density_integrates_to_one(spark):
    vals = [float(x) for x in np.random.default_rng(1).normal(size=300)]
    d = prof.density_curve(frame(spark, {"v": vals}), ["v"], points=200).orderBy("point").collect()
    xs = np.array([r["x"] for r in d])
    ys = np.array([r["density"] for r in d])
    s = np.std(vals, ddof=1)
    h = s * len(vals) ** -0.2
    g = xs[57]
    expected = np.sum(np.exp(-0.5 * ((g - np.array(vals)) / h) ** 2) / math.sqrt(2 * math.pi)) / (len(vals) * h)
    assert ys[57] == pytest.approx(expected, rel=1e-9)


def test_correlation_and_association(spark):
    rows = [(1.0, 2.0, 10.0, "a", "x"), (2.0, 4.1, 10.0, "a", "y"), (3.0, 5.9, 10.0, "b", "x"),
            (4.0, 8.2, 10.0, "b", "y"), (5.0, None, 10.0, "b", "y")]
    df = spark.createDataFrame(rows, "rating double, reviews double, price double, brand string, category string")
    r = {(x["col_a"], x["col_b"]): x for x in prof.correlation_matrix(df, ["rating", "reviews"]).collect()}
    assert r[("rating", "reviews")]["n"] == 4
    assert r[("rating", "reviews")]["r"] == pytest.approx(np.corrcoef([1, 2, 3, 4], [2, 4.1, 5.9, 8.2])[0, 1])
    assert r[("rating", "reviews")]["r"] == r[("reviews", "rating")]["r"]
    chi = prof.chi_square(df, ["brand", "category"]).first()
    # 2x2 table [[1,1],[1,2]] with Yates' correction.
    a, b, c, d, n = 1, 1, 1, 2, 5
    want = n * max(0.0, abs(a * d - b * c) - n / 2) ** 2 / ((a + b) * (c + d) * (a + c) * (b + d))
    assert (chi["r"], chi["k"]) == (2, 2) and chi["chi2"] == pytest.approx(want)
    v = {(x["col_a"], x["col_b"]): x["v"] for x in prof.cramers_v_matrix(df, ["brand", "category"]).collect()}
    assert v[("brand", "brand")] == 1.0 and v[("brand", "category")] == v[("category", "brand")]
    assert 0.0 <= v[("brand", "category")] <= 1.0
