"""Packs tokenised documents into fixed-length training sequences, in order.

The documents of a partition form one stream of tokens.  Where to cut it is
chosen by dynamic programming: the cost of a sequence is its padding plus a
penalty for cutting through a document at a sentence end, and a greater one for
cutting through a sentence.
The best predecessor of each cut lies in a sliding window, and a monotone queue
keeps it at hand, so the work is linear.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mattrix.session import ship_package

#: Sequences decided at a time; the last one of a block stays open for the next.
BLOCK_SEQUENCES = 64
#: Tokens between the places where a sentence may be cut.
GRID = 32


class WordCache(dict):
    """Token ids (little-endian 32-bit) by white-space separated word, with
    A-Z lower-cased.

    The tokenizer lower-cases too and never joins words over white space, nor
    letters with punctuation, so ids of a text are those of its parts in turn.
    A word of plain letters goes straight to the tokenizer's model.  The cache
    starts anew when it is full."""

    def __init__(self, tokenizer: Tokenizer, limit: int = 1_000_000):
        super().__init__()
        self.tokenizer, self.model, self.limit = tokenizer, tokenizer.model, limit

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha():
            ids = _packed([token.id for token in self.model.tokenize(word.decode())])
        elif word[:-1].isalpha() and word[-1:] in (b".", b","):
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = _packed(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if "<|" in text:  # special tokens are told apart by case
            return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.__getitem__, text.encode().lower().split()))


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


@cache
def _word_cache(tokenizer_json: str) -> WordCache:
    """One cache for all tasks of a Python worker."""
    return WordCache(Tokenizer.from_str(tokenizer_json))


def choose_cuts(ends: np.ndarray, penalties: np.ndarray, size: int) -> list[int]:
    """Indices into ``ends`` of the cuts that split a stream into runs of at
    most ``size`` at the least padding plus penalties.  ``ends`` rises in steps
    of at most ``size``.  The last run, of ``size`` at most, stays open."""
    at, fee = [0, *ends.tolist()], [0, *penalties.tolist()]
    # The cost up to cut i by way of cut j is held[j] + size + fee[i] - at[i], where held is cost plus place.
    held, before, queue = [0.0] * len(at), [0] * len(at), deque([0])
    for i in range(1, len(at)):
        while at[i] - at[queue[0]] > size:
            queue.popleft()
        before[i] = queue[0]
        held[i] = held[queue[0]] + size + fee[i]
        while queue and held[queue[-1]] >= held[i]:
            queue.pop()
        queue.append(i)
    last = range(int(np.searchsorted(at, at[-1] - size)), len(at))
    i, cuts = min(last, key=lambda i: (held[i] - at[i], -i)), []
    while i:
        cuts.append(i - 1)
        i = before[i]
    return cuts[::-1]


def _candidates(sentence_ends: np.ndarray, document_ends: np.ndarray, sentence_fee: float, word_fee: float
                ) -> tuple[np.ndarray, np.ndarray]:
    """Places to cut, rising, with their penalties: ends of documents and
    sentences and, dearer, every ``GRID`` tokens."""
    ends = np.concatenate([document_ends, sentence_ends, np.arange(GRID, document_ends[-1], GRID)])
    fees = np.repeat([0.0, sentence_fee, word_fee], [len(document_ends), len(sentence_ends),
                                                     len(ends) - len(document_ends) - len(sentence_ends)])
    ends, first = np.unique(ends, return_index=True)
    return ends, fees[first]


def _tail_cuts(start: int, end: int, size: int, fee: float) -> list[int]:
    """Ends of the sequences that hold a last, short run: it is cut into
    powers of two, which need no padding, unless padding costs less."""
    length = end - start
    parts = [1 << b for b in range(length.bit_length()) if length >> b & 1][::-1]
    if (len(parts) - 1) * fee >= size - length:
        return [end]
    return (start + np.cumsum(parts)).tolist()


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 4096, end_id: int = 2,
                   sentence_fee: float = 2.0, word_fee: float = 8.0, tail_fee: float = 64.0) -> DataFrame:
    """One row per piece of a document: doc_id, ``start`` (ids of the document
    before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens`` (ids of the document with its end token), ``sequence_id``
    and ``offset`` (the piece's place in the sequence).

    ``docs`` has doc_id and text; other columns are ignored.  Documents keep
    the order in which they are stored.  A null text is empty and yields its
    end token only; repeated rows are packed each by itself.  A partition is
    read as a stream and packed alone, so nothing is shuffled and at most
    ``BLOCK_SEQUENCES`` sequences and one document are held at a time.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words = _word_cache(vocabulary.value)
        tokens = words.tokenizer.get_vocab()
        ends_sentence = np.zeros(max(tokens.values()) + 1, dtype=bool)
        for token, i in tokens.items():
            mark = token.removesuffix("</w>")
            ends_sentence[i] = not any(map(str.isalnum, mark)) and any(c in mark for c in ".!?")
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []  # doc_id, ids, ids already packed

        def cut(last: bool) -> pd.DataFrame:
            nonlocal sequence, waiting
            sizes = np.array([len(ids) - done for _, ids, done in waiting])
            document_ends = np.cumsum(sizes)
            stream = np.concatenate([ids[done:] for _, ids, done in waiting])
            marks = np.flatnonzero(ends_sentence[np.minimum(stream, len(ends_sentence) - 1)]) + 1
            ends, fees = _candidates(marks, document_ends, sentence_fee, word_fee)
            cuts = ends[choose_cuts(ends, fees, size)].tolist()
            begin, end = cuts[-1] if cuts else 0, int(document_ends[-1])
            if last and begin < end:
                cuts += _tail_cuts(begin, end, size, tail_fee)
            bounds = np.union1d(np.concatenate([[0], cuts]), document_ends[document_ends < (cuts[-1] if cuts else 0)])
            bounds = bounds.astype(np.int64)
            starts, stops = bounds[:-1], bounds[1:]
            owner = np.searchsorted(document_ends, starts, side="right")
            holder = np.searchsorted(cuts, starts, side="right")
            opened = np.concatenate([[0], cuts]).astype(np.int64)[holder]
            inside = starts - (document_ends - sizes)[owner] + np.array([done for *_, done in waiting])[owner]
            out = pd.DataFrame({
                "doc_id": pd.array([waiting[i][0] for i in owner], dtype="Int64"), "start": inside,
                "length": stops - starts, "ids": [stream[a:b].tobytes() for a, b in zip(starts, stops, strict=True)],
                "doc_tokens": [len(waiting[i][1]) for i in owner], "sequence_id": sequence + holder,
                "offset": starts - opened})
            sequence += len(cuts)
            packed = cuts[-1] if cuts else 0
            first = int(np.searchsorted(document_ends, packed, side="right"))
            rest = waiting[first:]
            if rest:
                doc_id, ids, done = rest[0]
                rest[0] = (doc_id, ids, done + max(0, packed - int(document_ends[first] - sizes[first])))
            waiting = rest
            return out

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                ids = np.frombuffer(words.encode(text or "") + _packed([end_id]), dtype="<u4")
                waiting.append((doc_id, ids, 0))
                held += len(ids)
                if held >= BLOCK_SEQUENCES * size:
                    yield cut(last=False)
                    held = sum(len(ids) - done for _, ids, done in waiting)
        if waiting:
            yield cut(last=True)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(
        pack, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
              "offset bigint")
