"""Piece ids against the sentencepiece library.  All texts are made up for the tests."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from mattrix.llm import piece_tokens
from mattrix.llm.piece_tokens import PieceMerger, encode_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = "abc de  ▁\n\t\r\x00é🙂中文0129.,-<>s/k한́�‍﻿"


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def odd_texts(library, n):
    rng = random.Random(1)
    pieces = [library.id_to_piece(k) for k in range(library.vocab_size())]
    return ["".join(rng.choice(ODD) if rng.random() < 0.6 else rng.choice(pieces) for _ in range(rng.randrange(25))) for _ in range(n)]


@pytest.mark.parametrize("kept_letters", [2, 40])
def test_ids_equal_the_library(library, monkeypatch, kept_letters):
    monkeypatch.setattr(piece_tokens, "KEPT_STRETCHES", 100)
    monkeypatch.setattr(piece_tokens, "KEPT_LETTERS", kept_letters)
    with open(MODEL, "rb") as file:
        merger = PieceMerger(file.read())
    for text in odd_texts(library, 5000):
        assert merger.encode(text).tolist() == library.encode(text), text
        if len(merger.fresh) > 500:
            merger.check()


def test_a_wrong_id_is_noticed():
    with open(MODEL, "rb") as file:
        merger = PieceMerger(file.read())
    merger.ids["▁a"] += 1
    merger.encode("a b")
    with pytest.raises(ValueError, match="differently"):
        merger.check()


def test_table_of_texts(spark, library):
    texts = [None, "", " ", "same", "same", "x" * 50_000, "long words " * 20_000, *odd_texts(library, 200)]
    rows = [(None if i == 2 else i // 3, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids int")
    want = [(i, tuple(library.encode(t or "")), library.decode(library.encode(t or ""))) for i, t, _ in rows]
    got = [(r.doc_id, tuple(r.ids), r.decoded) for r in encode_pieces(docs, MODEL).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert encode_pieces(docs.limit(0), MODEL).count() == 0


def test_texts_are_merged_side_by_side(library, monkeypatch):
    """New stretches of many texts take a few rounds together, in blocks that
    split them anywhere, and equal the library's ids."""
    monkeypatch.setattr(piece_tokens, "STRETCHES_AT_ONCE", 700)
    with open(MODEL, "rb") as file:
        merger = PieceMerger(file.read())
    rounds, pair = [], merger._pair
    monkeypatch.setattr(merger, "_pair", lambda left, right: rounds.append(len(left)) or pair(left, right))
    texts = ["", *odd_texts(library, 3000), "x" * 500, "words and words"]
    assert [ids.tolist() for ids in merger.encode_all(texts)] == library.encode(texts)
    assert len(rounds) < len(merger.fresh) / 5
    merger.check()
    rounds.clear()
    assert merger.encode_all(texts[-1:])[0].tolist() == library.encode(texts[-1]) and not rounds
