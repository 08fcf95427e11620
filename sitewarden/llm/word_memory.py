"""A memory-bounded cache of each word's token ids, reused across batches."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sitewarden.llm.batches import WordEncoder, flatten_to_bytes

_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class WordIdCache:
    """Caches token ids for the first words seen, up to about `max_bytes`, without eviction.

    The first words seen include the frequent ones. The cache is direct-mapped: each word hashes to
    one slot and is compared in full with the word stored there. Lookup cost is therefore
    independent of cache size, and a word that collides with a cached one is simply re-encoded.
    """

    def __init__(self, max_bytes: int = 32 * 2**20, slot_bits: int = 22):
        self._most_bytes = max_bytes
        self._slot_bits = slot_bits
        # Unused slots point to the empty word at index 0.
        self._words = pa.array([b""], pa.large_binary())
        self._ids = pa.array([[]], pa.list_(pa.int32()))

    @cached_property
    def _places(self) -> np.ndarray:
        return np.zeros(2**self._slot_bits, np.int32)

    def ids_of(self, words: pa.Array, encode: WordEncoder) -> pa.ListArray:
        """Return each word's token ids, calling `encode` on the distinct cache misses."""
        indices = self._places[self._slots(words)]
        is_miss = pc.not_equal(self._words.take(indices), words)
        misses = words.filter(is_miss).dictionary_encode()
        indices[is_miss.to_numpy(zero_copy_only=False)] = (
            len(self._words) + misses.indices.to_numpy()
        )
        new_ids = encode(misses.dictionary)
        token_ids = pa.concat_arrays([self._ids, new_ids]).take(indices)
        self._remember(misses.dictionary, new_ids)
        return token_ids

    def _remember(self, words: pa.Array, ids: pa.ListArray) -> None:
        if (
            sum(array.nbytes for array in (self._words, self._ids, words, ids))
            > self._most_bytes
        ):
            return
        slots, first_indices = np.unique(self._slots(words), return_index=True)
        to_insert = np.sort(first_indices[self._places[slots] == 0])
        self._places[self._slots(words.take(to_insert))] = len(self._words) + np.arange(
            len(to_insert)
        )
        self._words = pa.concat_arrays([self._words, words.take(to_insert)])
        self._ids = pa.concat_arrays([self._ids, ids.take(to_insert)])

    def _slots(self, words: pa.Array) -> np.ndarray:
        """Compute each word's slot by hashing its first and last eight bytes and its length."""
        data, offsets = flatten_to_bytes(words)
        padded = np.pad(data, (0, 8))
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        windows = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
        hashes = (
            windows[starts] & _LOW_BYTE_MASKS[lengths.clip(max=8)]
        ) * _HASH_MULTIPLIERS[0]
        long_word_indices = np.flatnonzero(lengths > 8)
        hashes[long_word_indices] += windows[offsets[long_word_indices + 1] - 8]
        hashes ^= (hashes >> 32) + lengths.view(np.uint64)
        return (hashes * _HASH_MULTIPLIERS[1] >> 64 - self._slot_bits).view(np.int64)
