"""Source divergence against plain loops.  All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd

from mattrix.llm.source_audit import share, skyband, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def apart(a, b):
    return (a - b) ** 2 // (a + b)


def by_hand(rows, min_docs, top):
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = TERM.findall((text or "").translate(LOWER))
        documents[lang or ""].update(set(found))
        counts[lang or "", source or ""].update(found)
    out = set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= min_docs]
        own = {s: c for (g, s), c in counts.items() if g == lang}

        def shares(c, kept=kept):
            size = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 2) // size for t in kept}

        p = {s: shares(c) for s, c in own.items()}
        q = shares(sum(own.values(), Counter()))
        for s in own:
            pairs = [(-sum(apart(p[s][t], p[o][t]) for t in kept), o.encode()) for o in own if o != s]
            terms = [(-apart(p[s][t], q[t]), t.encode()) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -v, k + 1) for k, (v, item) in enumerate(found)}
    return out


def test_divergence_equals_plain_loops(spark):
    rng = random.Random(3)
    vocabulary = ["Der", "der", "é", "É", "z", "a", "ß1x", "ñ_y", "word", "Z", "日本", "b", "c", "d", "e", "f", "g"]
    rows = [(rng.choice(["x", "y", None]), rng.choice(["s", "t", "u", None, ""]),
             None if rng.random() < 0.1 else " ".join(rng.choices(vocabulary, k=rng.randrange(30)))) for _ in range(400)]
    rows += [("few", "s", "once"), ("few", "t", None), ("alone", "s", "a")] + [("x", "s", "word a a")] * 50
    docs = spark.createDataFrame([(*r, "other") for r in rows], "lang string, source string, text string, term string").repartition(7)
    for top in (2, 10):
        got = [tuple(r) for r in source_divergence(docs, 10, top).collect()]
        assert len(got) == len(set(got)) and set(got) == by_hand(rows, 10, top)
    assert source_divergence(docs.limit(0)).count() == 0


def test_skyband_keeps_rows_with_few_dominators():
    rng = np.random.default_rng(1)
    rows = pd.DataFrame({"n": rng.integers(1, 30, 900), "total": rng.integers(1, 30, 900),
                         "term": [f"{k:03}".encode() for k in rng.permutation(900)]})
    beaten = [((rows.n >= r.n) & (rows.total <= r.total) & (rows.term < r.term)).sum() for r in rows.itertuples()]
    assert set(skyband(rows, 4).term) == set(rows.term[np.array(beaten) < 4])


def test_shares_of_huge_counts():
    counts, size = [0, 7, 10**14, 3 * 10**14 + 1], 4 * 10**14 + 3
    assert share(np.array(counts), np.array(size)).tolist() == [1 + 10**9 * (c + 2) // size for c in counts]
