"""Token ids of texts under a SentencePiece vocabulary of the merge type.

A text's letters are merged pair by pair: an agenda holds every two neighbours
that form a piece, best score first and leftmost among equals.  Merges never
cross a place where no piece of the vocabulary reaches over, so texts are cut
there and the ids of each stretch are kept for the next time it occurs.  The
stretches that a batch brings for the first time are merged side by side, one
pair of each at a time.  They are also encoded by the sentencepiece library, and
must come out the same.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from mattrix.session import ship_package

SPACE = "▁"
#: Stretches after which a worker forgets those that it has not met again, and
#: the greatest length of one that it keeps.
KEPT_STRETCHES, KEPT_LETTERS = 400_000, 40
#: Texts encoded at once, and stretches merged side by side.
TEXTS_AT_ONCE, STRETCHES_AT_ONCE = 250, 4096


class PieceMerger(dict):
    """Ids (as 32-bit numbers in bytes) by stretch of text; texts add the
    stretches that are missing, from an older generation if it knows them.

    Takes vocabularies of the merge type that leave texts as they are, but for
    a space in front, and write unknown letters byte by byte."""

    def __init__(self, model: bytes):
        super().__init__()
        self.library = SentencePieceProcessor(model_proto=model)
        every = range(self.library.vocab_size())
        self.bytes = [k for k in every if self.library.is_byte(k)]
        pieces = {self.library.id_to_piece(k): k for k in every
                  if not (self.library.is_byte(k) or self.library.is_control(k) or self.library.is_unknown(k))}
        self.ids = pieces
        self.ranks = {piece: -self.library.get_score(k) for piece, k in pieces.items()}
        joined = {letter for piece in pieces if len(piece) > 1 for letter in piece}
        if len(self.bytes) != 256 or "\n" in joined or any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("not a vocabulary with byte pieces and pieces within words and lines")
        # A stretch ends where a letter is followed by a sign that follows none in any piece.
        follow = {b for piece in pieces for a, b in zip(piece, piece[1:], strict=False) if a.isalnum()}
        signs = {letter for letter in joined if not letter.isalnum()} - {SPACE}
        letter, sign, inner = ("[" + "".join(map(re.escape, sorted(s))) + "]" for s in (joined - signs - {SPACE}, signs, signs & follow))
        self.stretches = re.compile(
            f"{SPACE}*(?:{sign}*(?:{letter}++(?:{inner}{sign}*+)?+)++|{sign}++)|{SPACE}++|.", re.DOTALL).findall
        self.fresh: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        # Pieces are numbered from 1; 0 is a place without one, or a letter that is none.
        number = {piece: k for k, piece in enumerate(pieces, 1)}
        self.letters = np.zeros(0x110000, dtype=np.int64)
        for piece in pieces:
            if len(piece) == 1:
                self.letters[ord(piece)] = number[piece]
        order = {rank: k for k, rank in enumerate(sorted(set(self.ranks.values())))}
        pairs = sorted((number[piece[:k]] * (len(pieces) + 1) + number[piece[k:]], number[piece], order[self.ranks[piece]])
                       for piece in pieces for k in range(1, len(piece)) if piece[:k] in number and piece[k:] in number)
        # The last entry stands for pairs that form no piece.
        self.pairs, self.formed, self.order = np.array([*pairs, (np.iinfo(np.int64).max, 0, len(order))], dtype=np.int64).T.copy()

    def _learn(self, stretches: set[str]) -> dict[str, bytes]:
        """Ids of ``stretches``, of which those of usual length are kept."""
        ids = {stretch: self.older[stretch] for stretch in stretches if stretch in self.older}
        new = sorted(stretches - ids.keys(), key=len)
        short = bisect_right(new, KEPT_LETTERS, key=len)
        fresh = {stretch: self._merge_long(stretch) for stretch in new[short:]}
        for at in range(0, short, STRETCHES_AT_ONCE):
            part = new[at:min(at + STRETCHES_AT_ONCE, short)]
            merged = dict(zip(part, self._merge_short(part), strict=True))
            self.update(merged)
            fresh |= merged
        self.update(ids)
        self.fresh |= fresh
        return ids | fresh

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where ``pairs`` has each pair of pieces, its last place if nowhere."""
        pair = left * (len(self.ids) + 1) + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, at, len(self.pairs) - 1)

    def _merge_short(self, stretches: Sequence[str]) -> list[bytes]:
        """Ids of short stretches: each has a row of places, and every round
        merges the best pair of each row that has one left."""
        lengths = np.fromiter(map(len, stretches), dtype=np.int64, count=len(stretches))
        width = lengths.max() + 2  # an empty place at both ends
        column = np.arange(width)
        parts = np.zeros((len(stretches), width), dtype=np.int64)
        parts[(column > 0) & (column <= lengths[:, None])] = self.letters[
            np.frombuffer("".join(stretches).encode("utf-32-le"), dtype=np.uint32)]
        unknown = ((parts > 0).sum(axis=1) < lengths).nonzero()[0]
        parts = parts.ravel()
        after, before = np.arange(1, len(parts) + 1), np.arange(-1, len(parts) - 1)
        pairs = self._pair(parts, np.append(parts[1:], 0))
        agenda = self.order[pairs]
        rows, never = np.arange(len(stretches)), self.order[-1]
        while True:
            left = rows * width + agenda.reshape(-1, width)[rows].argmin(axis=1)
            open_ = agenda[left] < never
            rows, left = rows[open_], left[open_]
            if not len(rows):
                break
            right = after[left]
            parts[left], parts[right], agenda[right] = self.formed[pairs[left]], 0, never
            after[left] = end = after[right]
            before[end] = left
            start = before[left]
            for first, second in ((left, end), (start, left)):
                pairs[first] = found = self._pair(parts[first], parts[second])
                agenda[first] = self.order[found]
        ids = np.fromiter(self.ids.values(), dtype=np.int32, count=len(self.ids))[parts[parts > 0] - 1].tobytes()
        ends = (4 * np.cumsum((parts.reshape(-1, width) > 0).sum(axis=1))).tolist()
        merged = [ids[start:end] for start, end in zip([0, *ends], ends, strict=False)]
        for k in unknown:
            merged[k] = self._merge_long(stretches[k])
        return merged

    def _merge_long(self, text: str) -> bytes:
        """Ids of a stretch of any length and any letters: its agenda is a heap."""
        parts, ranks = list(text), self.ranks
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        agenda = [(ranks[pair], k, pair) for k, pair in enumerate(map(str.__add__, parts, parts[1:])) if pair in ranks]
        heapify(agenda)
        while agenda:
            _, left, piece = heappop(agenda)
            right = after[left]
            # Skip pairs of which a part has been merged since.
            if not parts[left] or right == len(parts) or parts[left] + parts[right] != piece:
                continue
            parts[left], parts[right] = piece, ""
            after[left] = end = after[right]
            if end < len(parts):
                before[end] = left
                if (pair := piece + parts[end]) in ranks:
                    heappush(agenda, (ranks[pair], left, pair))
            if (start := before[left]) >= 0 and (pair := parts[start] + piece) in ranks:
                heappush(agenda, (ranks[pair], start, pair))
        ids = array("i")
        for part in filter(None, parts):
            ids.extend([self.ids[part]] if part in self.ids else [self.bytes[b] for b in part.encode()])
        return ids.tobytes()

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def encode_all(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Ids of each text."""
        split = [self.stretches(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        known = [list(map(self.get, stretches)) for stretches in split]
        new = self._learn({stretch for stretches, ids in zip(split, known, strict=True)
                           for stretch, found in zip(stretches, ids, strict=True) if found is None})
        return [np.frombuffer(b"".join([new[stretch] if found is None else found for stretch, found in zip(stretches, ids, strict=True)]),
                              dtype=np.int32) for stretches, ids in zip(split, known, strict=True)]

    def check(self) -> None:
        """Hold the stretches encoded since the last check against the library."""
        # A line feed never merges, so it sets the stretches apart.
        want = self.library.encode("".join("\n" + s.replace(SPACE, " ") for s in self.fresh))
        line = np.array([self.bytes[10]], dtype=np.int32).tobytes()
        got = np.frombuffer(b"".join(line + ids for ids in self.fresh.values()), dtype=np.int32)
        if want[1:] != got.tolist():
            raise ValueError("the sentencepiece library encodes these texts differently: not a merge-type vocabulary")
        self.fresh.clear()
        if len(self) > KEPT_STRETCHES:
            self.older = dict(self)
            self.clear()


_MERGERS: dict[bytes, PieceMerger] = {}


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """One row per row of ``docs``: doc_id, ``ids`` (array of int) and
    ``decoded``, the text that the ids stand for.

    Ids are those of the sentencepiece library for the model at ``model_path``,
    without marks for the beginning and end.  A null or empty text has no ids
    and decodes to an empty one.  Texts of any length are read whole.  Repeated
    rows give repeated results; columns other than doc_id and text are ignored.
    """
    ship_package(docs.sparkSession)
    with open(model_path, "rb") as file:
        model = file.read()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A worker serves many tasks; what it has seen stays with it.
        merger = _MERGERS.get(model) or _MERGERS.setdefault(model, PieceMerger(model))
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[at:at + TEXTS_AT_ONCE]
                ids = merger.encode_all(part["text"])
                merger.check()
                yield pd.DataFrame({"doc_id": part["doc_id"], "ids": ids,
                                    "decoded": [merger.library.decode(i.tolist()) for i in ids]})

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        read, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")
