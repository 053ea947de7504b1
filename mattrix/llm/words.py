"""Words of a text and their 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from xxhash import xxh3_64_intdigest

#: Maps every ASCII byte that is neither letter nor digit to a space.
PUNCTUATION_TO_SPACE = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: As above, and digits too.
NON_LETTERS_TO_SPACE = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def plain_words(text: str) -> list[bytes]:
    """Lower-cased words, free of ASCII punctuation."""
    return text.lower().encode().translate(PUNCTUATION_TO_SPACE).split()


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    return np.array([xxh3_64_intdigest(w) for w in words], dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers by shifts and odd multipliers."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` neighbouring words; of all words
    together where there are fewer."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    out = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        out = mix(out + hashes[k:k + len(out)])
    return out
