"""Periodic runs against trying every period.  All texts are made up for the tests."""

import random
import re

import numpy as np

from mattrix.llm import periodic_runs as module
from mattrix.llm.periodic_runs import find_runs, periodic_runs


def by_hand(words, copies, min_words=1):
    found = {}
    for period in range(1, len(words) // copies + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(min_words, copies * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def periodic(rng, words):
    """``words`` with a periodic ending."""
    if not words:
        return words
    a = rng.randrange(len(words))
    p = 1 + rng.randrange((len(words) - a) // 2 + 1)
    return [words[i] if i < a else words[min(a + (i - a) % p, len(words) - 1)] for i in range(len(words))]


def test_runs_of_short_sequences():
    rng = random.Random(5)
    for _ in range(1500):
        letters = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(60))]
        letters = periodic(rng, letters) if rng.random() < 0.6 else letters
        copies = rng.choice([2, 3, 4])
        got = [x.tolist() for x in find_runs(np.array(letters, dtype=np.int64), copies)]
        assert list(zip(*got, strict=True)) == by_hand(letters, copies)


def test_long_runs_take_no_quadratic_time():
    start, length, period = find_runs(np.tile(np.arange(3), 100_000), 4)
    assert (start.tolist(), length.tolist(), period.tolist()) == ([0], [300_000], [3])


def test_runs_and_collapsed_texts(spark, monkeypatch):
    monkeypatch.setattr(module, "WORDS_AT_ONCE", 500)
    rng = random.Random(8)
    texts = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "x a b a b a b a b a y", "é É é É é É é É", "a a " * 9, "b " * 3000]
    texts += [" ".join(periodic(rng, [rng.choice("abcdefgh") for _ in range(rng.randrange(120))])) for _ in range(120)]
    rows = [(None if i == 3 else i // 2, t, "z") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string").coalesce(2)

    want = []
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = by_hand(words, 4, 6)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        want.append((doc_id, tuple(runs), " ".join(w for i, w in enumerate(words) if i not in dropped)))
    got = [(r.doc_id, tuple(tuple(x) for x in r.runs), r.collapsed) for r in periodic_runs(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert periodic_runs(docs.limit(0)).count() == 0
