"""Incrementally updatable document fingerprints, based on a homomorphic multiset hash.

Each paragraph is hashed to a wide vector, and a text's fingerprint is the lane-wise sum of these
vectors modulo 2**32 (Bellare and Micciancio, "A new paradigm for collision-free hashing", 1997).
It is therefore independent of paragraph order and can be updated without the full text.

Each lane of a paragraph vector has 16 bits and zero mean, so the sums rarely overflow. They are
also random projections of the paragraph counts, which `estimate_similarity` uses to approximate
cosine similarity.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import shake_128

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.llm.batches import to_binary_array, flatten_to_bytes, iter_text_slices

NUM_LANES = 128

_LANE_TYPE = np.dtype(">i4")
_PARAGRAPH_BATCH_SIZE = 2**14


def fingerprint(text: Column | str) -> Column:
    """Compute the 512-byte fingerprint of a text's paragraphs (its non-empty lines).

    Duplicate paragraphs count once per occurrence. Null and empty texts hash to all zeros.
    """

    @F.arrow_udf("binary")
    def paragraph_sum(texts: pa.Array) -> pa.Array:
        return _encode_fingerprints(_sum_paragraph_vectors(texts))

    return paragraph_sum(text)


def update_fingerprint(
    stored: Column | str, inserted: Column | str, deleted: Column | str
) -> Column:
    """Update a stored fingerprint by adding `inserted` paragraphs and subtracting `deleted` ones.

    A null in any argument is treated as having no paragraphs.
    """

    @F.arrow_udf("binary")
    def edited_sum(
        fingerprints: pa.Array, added: pa.Array, removed: pa.Array
    ) -> pa.Array:
        return _encode_fingerprints(
            _decode_fingerprints(fingerprints)
            + _sum_paragraph_vectors(added)
            - _sum_paragraph_vectors(removed)
        )

    return edited_sum(stored, inserted, deleted)


def estimate_similarity(left_col: Column | str, right_col: Column | str) -> Column:
    """Estimate paragraph overlap, from 0 to 1, as the cosine similarity of two fingerprints.

    The result is 1 if and only if the fingerprints are equal. Otherwise its standard error is at
    most 0.09. A null fingerprint is treated as that of an empty text.
    """

    @F.arrow_udf("double")
    def cosine(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        left = _decode_fingerprints(left_batch).astype(float)
        right = _decode_fingerprints(right_batch).astype(float)
        norms = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
        similarity = (np.einsum("ij,ij->i", left, right) / norms.clip(min=1)).clip(
            0, 1 - 1e-9
        )
        return pa.array(np.where((left == right).all(axis=1), 1.0, similarity))

    return cosine(left_col, right_col)


def aggregate_fingerprints(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Combine the fingerprints in `column` into one per non-empty group, keeping the column name.

    The result is independent of how the corpus is ordered, split or sharded. Lanes are aggregated
    map-side, so groups can be any size. Null fingerprints are ignored.
    """
    lane_bytes = [F.substring(column, 4 * lane + 1, 4) for lane in range(NUM_LANES)]
    lane_values = [F.conv(F.hex(raw), 16, 10).cast("decimal(18)") for raw in lane_bytes]
    sums = F.array(*[F.coalesce(F.sum(value), F.lit(0)) for value in lane_values])
    hex_sums = F.transform(
        sums, lambda total: F.lpad(F.hex((total % 2**32).cast("long")), 8, "0")
    )
    return df.groupBy(*by).agg(F.unhex(F.array_join(hex_sums, "")).alias(column))


def _sum_paragraph_vectors(texts: pa.Array) -> np.ndarray:
    sums = np.zeros((len(texts), NUM_LANES), np.int32)
    row_offset = 0
    for chunk in iter_text_slices(texts):
        lines = pc.split_pattern(chunk.cast(pa.binary()), "\n")
        is_paragraph = pc.greater(pc.binary_length(lines.flatten()), 0)
        paragraphs = lines.flatten().filter(is_paragraph)
        parent_indices = (
            row_offset + pc.list_parent_indices(lines).filter(is_paragraph).to_numpy()
        )
        for start in range(0, len(paragraphs), _PARAGRAPH_BATCH_SIZE):
            batch = slice(start, start + _PARAGRAPH_BATCH_SIZE)
            rows, row_starts = np.unique(parent_indices[batch], return_index=True)
            sums[rows] += np.add.reduceat(
                _hash_paragraphs(paragraphs[batch]), row_starts, dtype=np.int32
            )
        row_offset += len(chunk)
    return sums


def _hash_paragraphs(paragraphs: pa.Array) -> np.ndarray:
    """Hash each paragraph with SHAKE128 to a vector of odd integers in [-65535, 65535]."""
    digests = b"".join(
        shake_128(line).digest(2 * NUM_LANES) for line in paragraphs.to_pylist()
    )
    return 2 * np.frombuffer(digests, "<i2").reshape(-1, NUM_LANES).astype(np.int32) + 1


def _decode_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    data, _ = flatten_to_bytes(
        fingerprints.fill_null(bytes(NUM_LANES * _LANE_TYPE.itemsize))
    )
    return data.view(_LANE_TYPE).reshape(len(fingerprints), NUM_LANES)


def _encode_fingerprints(sums: np.ndarray) -> pa.Array:
    offsets = NUM_LANES * np.arange(len(sums) + 1)
    return to_binary_array(sums.astype(_LANE_TYPE).ravel(), offsets).cast(pa.binary())
