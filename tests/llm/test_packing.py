"""Packing: the word cache equals the tokenizer, and pieces restore documents."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from mattrix.llm.packing import WordCache, pack_documents

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="needs TOKENIZER_DIR")

# Made-up texts: accents, punctuation, contractions, odd white space, special tokens, a very long word.
TEXTS = ["Hello, World. It's (fine)... 42nd!", "Élan naïve straße Éa ΣΑΣ İx", "a\x1cb\tc\n\nd e", "", None,
         "<|ENDOFTEXT|> x<|endoftext|>y", "x" * 9000, "can't. don't, we'll", "漢字 кот! \U0001f600"]


def test_word_cache_equals_tokenizer():
    tokenizer = Tokenizer.from_file(PATH)
    cache, rng = WordCache(tokenizer, limit=50), random.Random(3)
    alphabet = "abcXYZ .,'’!?éÉß́\n\t\x1f 09<|>-_"
    texts = [t for t in TEXTS if t] + ["".join(rng.choices(alphabet, k=60)) for _ in range(2000)]
    for text in texts:
        got = np.frombuffer(cache.encode(text), dtype="<u4").tolist()
        assert got == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_pieces_restore_documents(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS * 30)] + [(None, "no id"), (3, "again"), (3, "again")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1).selectExpr("*", "1 as length")
    pieces = pack_documents(docs, PATH, size=512).toPandas()
    tokenizer = Tokenizer.from_file(PATH)
    want = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for _, t in rows]
    pieces = pieces.sort_values(["sequence_id", "offset"])
    assert np.frombuffer(b"".join(pieces["ids"]), dtype="<u4").tolist() == sum(want, [])
    totals = pieces.groupby("sequence_id")["length"].sum()
    assert totals.max() <= 512
    assert (pieces["offset"] == pieces.groupby("sequence_id")["length"].cumsum() - pieces["length"]).all()
    assert (512 - totals).sum() < 0.1 * totals.sum()


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id bigint, text string"), PATH).count() == 0
