"""Word runs that repeat with a fixed period, and texts without the repeats.

Stuck generators, broken scrapers and spam repeat a word, a line or a paragraph
over and over.  Such runs are found in a suffix array of words.  An interval of
suffixes that share their first ``d`` words holds every repeat of these words;
one that stands ``d`` words before or after another gives a square.  Only
squares whose next word breaks the period are looked for, and for these it is
enough to test the suffixes outside the interval's largest child, which keeps
the work near n log n.  Moving such a square to the left word by word gives its
whole run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mattrix.session import ship_package

#: Words that share a suffix array; a longer text has one of its own.
WORDS_AT_ONCE = 250_000
#: Suffixes tested at once.
TESTED_AT_ONCE = 1_000_000


def periodic_runs(docs: DataFrame, copies: int = 4, min_words: int = 6) -> DataFrame:
    """One row per row of ``docs``: doc_id, ``runs`` (array of start, length and
    period, in words, by start and then period) and ``collapsed``.

    Words are what stands between ASCII white space.  A run is a stretch of at
    least ``min_words`` words and ``copies`` (two or more) times its smallest
    period, which neither neighbouring word continues.  ``collapsed`` has the
    text's words joined by single spaces, without those that any run holds
    after its first period.

    Null, empty and blank texts have no runs and an empty ``collapsed``.  Texts
    of any length are read whole.  Repeated rows give repeated results; columns
    other than doc_id and text are ignored.
    """
    ship_package(docs.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [(t or b"").split() for t in batch["text"]]
            ends = np.cumsum([len(t) for t in texts])
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends // WORDS_AT_ONCE)) + 1):
                if len(part):
                    yield _read(batch["doc_id"].iloc[part], [texts[k] for k in part], copies, min_words)

    found = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(
        read, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start array<bigint>, length array<bigint>, "
              "period array<bigint>, collapsed binary")
    return found.select("doc_id", F.arrays_zip("start", "length", "period").alias("runs"), F.col("collapsed").cast("string"))


def _read(doc_ids: pd.Series, texts: list[list[bytes]], copies: int, min_words: int) -> pd.DataFrame:
    # Words of different texts get different numbers, so no run leaves its text.
    number = count()
    letters = []
    for words in texts:
        letters.extend(map(defaultdict(number.__next__).__getitem__, words))
    start, length, period = find_runs(np.array(letters, dtype=np.int64), copies)
    first = np.cumsum([0, *map(len, texts)])
    long_enough = length >= min_words
    start, length, period = start[long_enough], length[long_enough], period[long_enough]

    text = np.searchsorted(first, start, side="right") - 1
    spans = np.searchsorted(text, np.arange(len(texts) + 1))
    out = {"doc_id": doc_ids, "start": [], "length": [], "period": [], "collapsed": []}
    for k, words in enumerate(texts):
        own = slice(spans[k], spans[k + 1])
        starts = start[own] - first[k]
        out["start"].append(starts)
        out["length"].append(length[own])
        out["period"].append(period[own])
        if len(starts):
            keep = np.ones(len(words), dtype=bool)
            for s, n, p in zip(starts, length[own], period[own], strict=True):
                keep[s + p:s + n] = False
            words = [words[i] for i in np.flatnonzero(keep)]
        out["collapsed"].append(b" ".join(words))
    return pd.DataFrame(out)


def find_runs(letters: np.ndarray, copies: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run of at least ``copies``
    periods in a sequence of small numbers, by start and then period."""
    order, rank, shared = suffix_array(letters, copies)
    ends, periods = _last_squares(letters, order, rank, np.array(_intervals(shared, copies), dtype=np.int64).reshape(-1, 5), copies)
    runs = []
    last_end, length = -1, 0
    for end, period in sorted(set(zip(ends.tolist(), periods.tolist(), strict=True))):
        if end != last_end:
            last_end, length = end, 0
        # Otherwise the period is a multiple of that of the run just found.
        if copies * period > length:
            start = _leftmost(letters, end - copies * period, period)
            length = end - start
            runs.append((start, length, period))
    start, length, period = np.array(sorted(runs, key=lambda r: (r[0], r[2])), dtype=np.int64).reshape(-1, 3).T
    return start, length, period


def suffix_array(letters: np.ndarray, copies: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes in order, the place of each (with one for the end), and how many
    letters neighbours in that order share.

    A letter that occurs fewer than ``copies`` times can't be in a run.  Each of
    its places counts as a letter of its own, and its suffixes are left out:
    their places lie behind all others."""
    n = len(letters)
    often = np.bincount(letters)[letters] >= copies if n else np.zeros(0, dtype=bool)
    order = np.flatnonzero(often)
    order = order[np.argsort(letters[order], kind="stable")]
    rank = np.append(len(order) + np.arange(n), -1)
    rank[order] = _first_of_equal(letters[order])

    levels, open_, reach = [rank.astype(np.int32)], order, 1
    while len(open_):
        group = rank[open_]
        key = group << 32 | rank[np.minimum(open_ + reach, n)] + 1
        by_key = np.argsort(key, kind="stable")
        open_, group, key = open_[by_key], group[by_key], key[by_key]
        place = group + np.arange(len(open_)) - _first_of_equal(group)
        order[place] = open_
        first = _first_of_equal(key)
        rank[open_] = place[first]
        levels.append(rank.astype(np.int32))
        single = np.bincount(first, minlength=len(open_))[first] == 1
        open_, reach = open_[~single], reach * 2

    a, b = order[:-1], order[1:]
    shared = np.zeros(len(a), dtype=np.int64)
    for step in range(len(levels) - 1, -1, -1):
        equal = levels[step][np.minimum(a + shared, n)] == levels[step][np.minimum(b + shared, n)]
        shared += equal.astype(np.int64) << step
    return order, rank, shared


def _first_of_equal(values: np.ndarray) -> np.ndarray:
    """For each of some grouped values, the index of the first one of its group."""
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(values)), 0))


def _intervals(shared: np.ndarray, size: int) -> list[tuple[int, int, int, int, int]]:
    """Every interval of at least ``size`` suffixes that share some letters:
    their number, its first and last place, and those of its largest child."""
    found = []
    # Open intervals: shared letters, first place, largest child.
    depths, firsts, children = [0], [0], [(0, 0)]
    for place, depth in enumerate([*shared.tolist(), 0]):
        first, child = place, (place, place)
        while depths[-1] > depth:
            first, inner = firsts.pop(), children.pop()
            if place - first + 1 >= size:
                found.append((depths[-1], first, place, *inner))
            depths.pop()
            child = (first, place)
            if depths[-1] >= depth:
                widest = children[-1]
                if child[1] - child[0] > widest[1] - widest[0]:
                    children[-1] = child
        if depths[-1] < depth:
            depths.append(depth)
            firsts.append(first)
            children.append(child)
    return found


def _last_squares(letters: np.ndarray, order: np.ndarray, rank: np.ndarray, intervals: np.ndarray, copies: int
                  ) -> tuple[np.ndarray, np.ndarray]:
    """End and period of the stretches of ``copies`` equal parts whose next
    letter breaks the period."""
    n = len(letters)
    after = np.append(letters, -1)
    depth, first, last, child_first, child_last = intervals.T
    # Two stretches of suffixes lie beside the largest child of an interval.
    begin = np.concatenate([first, child_last + 1])
    size = np.concatenate([child_first, last + 1]) - begin
    depth, first, last = (np.tile(x, 2) for x in (depth, first, last))
    ends, periods = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    total = np.cumsum(size)
    for part in np.split(np.arange(len(size)), np.flatnonzero(np.diff(total // TESTED_AT_ONCE)) + 1):
        which = np.repeat(part, size[part])
        offset = np.arange(len(which)) - np.repeat(np.cumsum(size[part]) - size[part], size[part])
        suffix = order[begin[which] + offset]
        for at in (suffix, suffix + depth[which]):
            # ``at`` is where the last part would begin.
            inside, found = which, at
            for back in range(copies):
                place = found - back * depth[inside]
                place = rank[np.where((place < 0) | (place > n), n, place)]
                fits = (place >= first[inside]) & (place <= last[inside])
                inside, found = inside[fits], found[fits]
            end = found + depth[inside]
            breaks = after[end] != after[end - depth[inside]]
            ends.append(end[breaks])
            periods.append(depth[inside][breaks])
    return np.concatenate(ends), np.concatenate(periods)


def _leftmost(letters: np.ndarray, start: int, period: int) -> int:
    """How far to the left a stretch with this period reaches."""
    step = 64
    while start:
        low = max(0, start - step)
        breaks = np.flatnonzero(letters[low:start] != letters[low + period:start + period])
        if len(breaks):
            return low + int(breaks[-1]) + 1
        start, step = low, 2 * step
    return start
