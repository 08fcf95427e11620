"""Vectorised byte-level BPE merges for batches of short words."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

_NO_TOKEN = -1


def byte_level_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, else one from U+0100 onwards."""
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


class ByteMerges:
    """Ranked BPE merge rules for a vocabulary that has a token for every byte."""

    def __init__(self, vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]]):
        self._size = max(vocabulary.values()) + 1
        self._byte_ids = np.array(
            [vocabulary[char] for char in byte_level_alphabet()], np.int32
        )
        # Deduplicate the merge pairs, keeping the last occurrence of each.
        merges = list(dict.fromkeys(map(tuple, reversed(merges))))[::-1]
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        pair_keys = [
            vocabulary[left] * self._size + vocabulary[right] for left, right in merges
        ]
        self._pairs = pd.Index(pair_keys, np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the concatenated token ids of the words in `data`, delimited by `offsets`.

        Words are batched by token count, longest first. Each word merges its leftmost lowest-rank
        pair and moves to the batch that is one token shorter, or is done if no pair can merge.
        """
        ids = self._byte_ids[data]
        lengths = np.diff(offsets)
        initial_ranks = np.append(self._ranks(ids[:-1], ids[1:]), np.int32(0))
        max_length = lengths.max(initial=0)
        starts = np.empty(0, np.int64)
        tokens = ranks = np.empty((0, max_length), np.int32)
        for width in range(max_length, 0, -1):
            byte_indices = offsets[:-1][lengths == width, None] + np.arange(width)
            starts = np.concatenate([starts, byte_indices[:, 0]])
            tokens = np.vstack([tokens, ids[byte_indices]])
            ranks = np.vstack([ranks, initial_ranks[byte_indices]])
            ids[byte_indices], ranks[:, -1] = _NO_TOKEN, len(self._pairs)

            merge_indices = ranks.argmin(axis=1)
            is_done = ranks[np.arange(len(merge_indices)), merge_indices] == len(
                self._pairs
            )
            ids[starts[is_done, None] + np.arange(width)] = tokens[is_done]
            starts, tokens, ranks, merge_indices = (
                values.compress(~is_done, axis=0)
                for values in (starts, tokens, ranks, merge_indices)
            )
            tokens, ranks = self._merge(tokens, ranks, merge_indices)
        return ids[ids != _NO_TOKEN]

    def _merge(
        self, tokens: np.ndarray, ranks: np.ndarray, merge_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge one token pair in each row and recompute the ranks of the adjacent pairs."""
        rows = np.arange(len(merge_indices))
        width = tokens.shape[1] - 1
        tokens[rows, merge_indices] = self._merged[ranks[rows, merge_indices]]
        keep_mask = np.ones(tokens.shape, bool)
        keep_mask[rows, merge_indices + 1] = False
        tokens, ranks = (
            values[keep_mask].reshape(len(rows), width) for values in (tokens, ranks)
        )
        left_idx = np.stack([(merge_indices - 1).clip(min=0), merge_indices])
        right_idx = (left_idx + 1).clip(max=width - 1)
        ranks[rows, left_idx] = self._ranks(
            tokens[rows, left_idx], tokens[rows, right_idx]
        )
        return tokens, ranks

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or one past the last rank if it has no merge rule."""
        ranks = self._pairs.get_indexer(
            (left_ids.astype(np.int64) * self._size + right_ids).ravel()
        )
        return (
            np.where(ranks < 0, len(self._pairs), ranks)
            .astype(np.int32)
            .reshape(left_ids.shape)
        )
