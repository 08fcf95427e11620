"""Vectorized Viterbi segmentation of batches of equal-length words into pieces.

For a unigram model, a transition scores the log probability of its piece. BPE scores are merge
priorities, so maximizing their sum does not reproduce BPE. However, the BPE result is the unique
segmentation in which every adjacent pair of pieces is unchanged when encoded in isolation. A BPE
transition therefore scores 0 if its piece does not merge with the previous one and negative
infinity otherwise, which makes the same search exact for both model types.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from sitewarden.llm.piece_model import NORMAL, UNKNOWN, PieceModel

_NO_PIECE = -1
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNKNOWN_PENALTY = 10.0
_LATTICE_WINDOW = 4096
_PAIR_CACHE_SIZE = 1_048_573


class Lattice:
    """A segmentation lattice backed by hash-sorted piece lookup tables and a transition scorer."""

    def __init__(self, model: PieceModel):
        self.unknown = model.kinds.index(UNKNOWN)
        self._steps = (
            _BpeTransitionScorer(model)
            if model.is_bpe
            else _UnigramTransitionScorer(model)
        )
        self._lengths = np.array([len(piece) for piece in model.pieces])
        self._lengths[self.unknown] = 1
        self._tables = {}
        usable_ids = np.array(self._steps.usable, np.int32)
        for length in np.unique(self._lengths[usable_ids]).tolist():
            ids = usable_ids[self._lengths[usable_ids] == length]
            chars = code_points("".join(model.pieces[i] for i in ids)).reshape(
                -1, length
            )
            keys = np.zeros(len(ids), np.uint64)
            for column in chars.T:
                keys = keys * _HASH_BASE + column
            order = keys.argsort()
            self._tables[length] = keys[order], ids[order], chars[order]

    def best_paths(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Segment rows of code points, returning a piece-end mask and piece IDs in row order."""
        num_words, length = words.shape
        rows = np.arange(num_words)
        max_piece_len = min(length, max(self._tables, default=1))
        # Column `max_piece_len + pos` holds the best path ending at character `pos`.
        best_scores = np.full((num_words, max_piece_len + length), -np.inf)
        best_scores[:, max_piece_len - 1] = 0
        last_piece = np.full(best_scores.shape, self.unknown, np.int32)
        for pos, pieces in enumerate(self._pieces_by_end(words, max_piece_len)):
            previous = slice(pos, pos + max_piece_len)
            totals = best_scores[:, previous] + self._steps.scores(
                last_piece[:, previous], pieces
            )
            best_indices = totals.argmax(axis=1)
            best_scores[:, max_piece_len + pos] = totals[rows, best_indices]
            last_piece[:, max_piece_len + pos] = pieces[rows, best_indices]

        backpointers = last_piece[:, max_piece_len:]
        is_end = np.zeros(words.shape, bool)
        ends = np.full(num_words, length - 1)
        while len(rows):
            is_end[rows, ends] = True
            ends = ends - self._lengths[backpointers[rows, ends]]
            rows, ends = rows[ends >= 0], ends[ends >= 0]
        return is_end, backpointers[is_end]

    def _pieces_by_end(
        self, words: np.ndarray, max_piece_len: int
    ) -> Iterator[np.ndarray]:
        """For each position, yield every word's candidate pieces ending there, longest first."""
        for start in range(0, words.shape[1], _LATTICE_WINDOW):
            overlap = min(start, max_piece_len)
            chars = words[:, start - overlap : start + _LATTICE_WINDOW]
            candidates = np.full(
                (chars.shape[1], len(words), max_piece_len), _NO_PIECE, np.int32
            )
            candidates[:, :, -1] = self.unknown
            hashes = np.zeros((len(words), chars.shape[1] + 1), np.uint64)
            for length in range(1, max_piece_len + 1):
                hashes = hashes[:, :-1] * _HASH_BASE + chars[:, length - 1 :]
                if length in self._tables:
                    rows, offsets, ids = self._probe(chars, hashes, length)
                    candidates[offsets + length - 1, rows, max_piece_len - length] = ids
            yield from candidates[overlap:]

    def _probe(self, chars: np.ndarray, hashes: np.ndarray, length: int) -> tuple:
        """Return rows, start offsets and IDs of pieces of `length`, rejecting hash collisions."""
        keys, ids, piece_chars = self._tables[length]
        slots = keys.searchsorted(hashes).clip(max=len(keys) - 1)
        rows, offsets = np.nonzero(keys[slots] == hashes)
        slots = slots[rows, offsets]
        substrings = chars[rows[:, None], offsets[:, None] + np.arange(length)]
        is_match = (substrings == piece_chars[slots]).all(axis=1)
        return rows[is_match], offsets[is_match], ids[slots[is_match]]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class _UnigramTransitionScorer:
    def __init__(self, model: PieceModel):
        self.usable = list(model.ids_of(NORMAL).values())
        self._scores = np.array([*model.scores, -np.inf])
        min_score = self._scores[self.usable].min(initial=0)
        self._scores[model.kinds.index(UNKNOWN)] = min_score - _UNKNOWN_PENALTY

    def scores(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return self._scores[pieces]


class _BpeTransitionScorer:
    """Checks whether adjacent pieces remain separate by replaying each piece's BPE merges."""

    def __init__(self, model: PieceModel):
        ids = model.ids_of(NORMAL)
        self._size = len(model.pieces)
        priorities = {piece: model.scores[piece_id] for piece, piece_id in ids.items()}
        shape = self._size, max(map(len, ids), default=1)
        # Indexed by (piece ID, merge step): first symbol, last symbol and next merge priority.
        self._first, self._last = np.full(
            (2, *shape), model.kinds.index(UNKNOWN), np.int32
        )
        self._next = np.full(shape, -np.inf, np.float32)
        self.usable, merges = [], {self._size**2: -np.inf}
        for piece, piece_id in ids.items():
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    merges[ids[piece[:split]] * self._size + ids[piece[split:]]] = (
                        priorities[piece]
                    )
            for step, (symbols, priority) in enumerate(
                _replay_merges(piece, priorities)
            ):
                self._first[piece_id, step], self._last[piece_id, step] = (
                    ids[symbols[0]],
                    ids[symbols[-1]],
                )
                self._next[piece_id, step] = priority
                if len(symbols) == 1:
                    self.usable.append(piece_id)
        self._merge_keys = np.array(sorted(merges))
        self._merge_priorities = np.array(
            [merges[key] for key in sorted(merges)], np.float32
        )
        self._remembered = None

    def scores(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if self._remembered is None:
            self._remembered = np.full(_PAIR_CACHE_SIZE, -1)
        has_piece = pieces != _NO_PIECE
        pair_keys = (
            prev_pieces[has_piece].astype(np.int64) * self._size + pieces[has_piece]
        )
        # Each cache entry is 2 * pair key, plus 1 if the two pieces remain separate.
        entries = self._remembered[pair_keys % _PAIR_CACHE_SIZE]
        is_miss = entries >> 1 != pair_keys
        if is_miss.any():
            new_keys, inverse = np.unique(pair_keys[is_miss], return_inverse=True)
            new_entries = 2 * new_keys + self._stay_apart(
                *np.divmod(new_keys, self._size)
            )
            self._remembered[new_keys % _PAIR_CACHE_SIZE], entries[is_miss] = (
                new_entries,
                new_entries[inverse],
            )
        scores = np.full(pieces.shape, -np.inf)
        scores[has_piece] = np.where(entries & 1, 0, -np.inf)
        return scores

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of pairs where no cross-boundary merge wins. Ties go to the leftmost."""
        is_separate = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left_steps, right_steps = np.zeros((2, len(left)), int)
        while len(pending):
            left_state = left[pending], left_steps[pending]
            right_state = right[pending], right_steps[pending]
            left_next = self._next[left_state]
            right_next = self._next[right_state]
            boundary_keys = (
                self._last[left_state].astype(np.int64) * self._size
                + self._first[right_state]
            )
            slots = self._merge_keys.searchsorted(boundary_keys)
            can_merge = self._merge_keys[slots] == boundary_keys
            cross_priority = np.where(can_merge, self._merge_priorities[slots], -np.inf)
            is_separate[pending] = (cross_priority <= left_next) | (
                cross_priority < right_next
            )
            left_steps[pending] += left_next >= right_next
            right_steps[pending] += left_next < right_next
            pending = pending[
                is_separate[pending] & (np.maximum(left_next, right_next) > -np.inf)
            ]
        return is_separate


def _replay_merges(
    piece: str, priorities: dict[str, float]
) -> Iterator[tuple[list[str], float]]:
    """Yield (symbols, next merge priority) at each step of encoding `piece` in isolation."""
    symbols = list(piece)
    while True:
        pair_scores = [
            priorities.get(left + right, -np.inf) for left, right in pairwise(symbols)
        ]
        priority = max(pair_scores, default=-np.inf)
        yield symbols, priority
        if priority == -np.inf:
            return
        pos = pair_scores.index(priority)
        symbols = [*symbols[:pos], symbols[pos] + symbols[pos + 1], *symbols[pos + 2 :]]
