"""Word shingle (n-gram) hashing."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
from xxhash import xxh64_intdigest

_HASH_SEED = 42


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the XXH64 hash of each space-joined shingle of `shingle_words` words.

    The text is lowercased (A-Z only) and split on ASCII whitespace. If there are fewer than
    `shingle_words` words, they form a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
