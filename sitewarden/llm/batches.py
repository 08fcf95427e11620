"""Helpers for processing Arrow batches within a task, sliced by data size rather than row count."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 * 2**20

WordEncoder = Callable[[pa.Array], pa.ListArray]


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of about `target_bytes` without splitting a text. Nulls become empty strings."""
    texts = texts.fill_null("") if texts.null_count else texts
    return _slice_by_size(texts, pc.binary_length(texts).to_numpy(), target_bytes)


def iter_list_slices(
    lists: pa.Array, target_size: int = 2**20
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield flattened list values and their offsets, about `target_size` elements at a time."""
    lengths = pc.list_value_length(lists).fill_null(0)
    for chunk in _slice_by_size(lists, lengths.to_numpy(), target_size):
        yield chunk.flatten(), lengths_to_offsets(
            pc.list_value_length(chunk).fill_null(0).to_numpy()
        )


def _slice_by_size(
    values: pa.Array, sizes: np.ndarray, target_size: int
) -> Iterator[pa.Array]:
    boundaries = (
        np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // target_size)) + 1
    )
    return (values[start:end] for start, end in pairwise([0, *boundaries, len(values)]))


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a flat array and its offsets, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _encode_distinct_words(words: pa.Array, encode_words: WordEncoder) -> pa.ListArray:
    dict_encoded = words.dictionary_encode()
    return encode_words(dict_encoded.dictionary).take(dict_encoded.indices)


def encode_by_word(
    data: np.ndarray,
    text_offsets: np.ndarray,
    is_word_break: np.ndarray,
    encode_words: WordEncoder,
    lookup_ids: Callable[
        [pa.Array, WordEncoder], pa.ListArray
    ] = _encode_distinct_words,
) -> pa.ListArray:
    """Return the token ids of each text, encoding each distinct word only once.

    `data` holds the concatenated texts, and `is_word_break[i]` marks a word boundary between
    `data[i]` and `data[i + 1]`. `lookup_ids` decides which words need encoding.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_break
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    ids = lookup_ids(to_binary_array(data, word_offsets), encode_words)
    return pa.ListArray.from_arrays(
        ids.offsets.take(word_offsets.searchsorted(text_offsets)), ids.values
    )


def iter_record_batches(
    rows: Iterable[dict], schema: pa.Schema, bulk: str
) -> Iterator[pa.RecordBatch]:
    """Yield record batches, flushing when the size estimated from column `bulk` fills a slice."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += len(row[bulk]) + 1024
        if buffer_size >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
