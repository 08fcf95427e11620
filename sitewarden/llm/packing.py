"""Pack documents into training sequences so that similar documents share a context window.

Each document's tokens are feature-hashed into a vector and projected to a low-dimensional space.
Documents are then range-partitioned and sorted by Hilbert curve index, and concatenated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sitewarden.llm.batches import (
    to_binary_array,
    offsets_to_parent_indices,
    iter_record_batches,
    iter_text_slices,
)
from sitewarden.llm.byte_bpe import WordTokenizer
from sitewarden.llm.hilbert import hilbert_keys
from sitewarden.llm.sharing import share
from sitewarden.sources.workspace import materialize

SEQUENCE_TOKENS = 1024

_HASH_BUCKETS = 256
_ID_TYPE = np.dtype("<u4")
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
    }
)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    *,
    end_id: int = 0,
    dimensions: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Pack (`doc_id`, `text`) rows into sequences: `sequence_id`, `n_tokens`, `ids` and `pieces`.

    Each document is tokenized, terminated with `end_id` and split at sequence boundaries. `ids` is
    encoded as little-endian uint32. Each piece records its `doc_id`, its `start` within the
    document's `doc_tokens`, its `length` and its `offset` in the sequence. Sequence IDs increase in
    Hilbert order, with gaps between partitions. Only a partition's last sequence can be short; it
    is padded with `end_id` unless its length is a power of two.

    Texts are tokenized once and their token IDs are shuffled once. Hilbert key ties are broken by
    `doc_id`, so a large group of duplicates spans several partitions. A null or empty text yields
    only `end_id`. All rows are packed, even duplicates and null IDs. Other columns are ignored.
    """
    tokenizer = WordTokenizer(tokenizer_path)
    projector = _TokenProjector(tokenizer.size, dimensions, seed)
    storage_dtype = np.min_scalar_type(max(tokenizer.size - 1, end_id)).newbyteorder(
        "<"
    )
    shared = share(documents.sparkSession, (tokenizer, projector))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, projector = shared.value
        for batch in batches:
            start = 0
            for texts in iter_text_slices(batch["text"]):
                token_lists = tokenizer.encode(texts)
                ids = token_lists.values.to_numpy()
                offsets = token_lists.offsets.to_numpy()
                terminated_ids = np.insert(
                    ids.astype(storage_dtype), offsets[1:], end_id
                )
                binary_ids = to_binary_array(
                    terminated_ids, offsets + np.arange(len(offsets))
                ).cast(pa.binary())
                keys = projector.keys(ids, offsets)
                doc_ids = batch["doc_id"][start : start + len(texts)]
                yield pa.record_batch(
                    {"key": keys, "doc_id": doc_ids, "ids": binary_ids}
                )
                start += len(texts)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_documents = (
            (row["doc_id"], np.frombuffer(row["ids"], storage_dtype))
            for batch in batches
            for row in batch.to_pylist()
        )
        first_id = TaskContext.get().partitionId() << 32
        sequences = _iter_packed_sequences(
            sorted_documents, first_id, sequence_tokens, end_id
        )
        return iter_record_batches(sequences, _SEQUENCE_SCHEMA, bulk="ids")

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    # Materialize so that sampling the range boundaries does not tokenize everything a second time.
    tokenized = materialize(
        texts.mapInArrow(tokenize, "key long, doc_id long, ids binary")
    )
    partitioned = tokenized.repartitionByRange("key", "doc_id")
    sorted_df = partitioned.sortWithinPartitions("key", "doc_id", "ids")
    return sorted_df.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))


def build_piece_index(sequences: DataFrame, *, with_ids: bool = False) -> DataFrame:
    """Return one row per piece, with the CRC-32 of its token IDs as stored in the sequence."""
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    byte_offset, byte_length = (
        (_ID_TYPE.itemsize * F.col(name)).cast("int") for name in ("offset", "length")
    )
    ids = F.substring("ids", byte_offset + 1, byte_length)
    piece_columns = [
        "doc_id",
        "start",
        "length",
        F.crc32(ids).alias("ids_crc32"),
        "doc_tokens",
    ]
    return pieces.select(
        *piece_columns, "sequence_id", "offset", *[ids.alias("ids")] * with_ids
    )


class _TokenProjector:
    """Computes Hilbert keys using seeded feature hashing and a random projection of the counts."""

    def __init__(self, vocabulary_size: int, dimensions: int, seed: int):
        rng = np.random.default_rng(seed)
        self._buckets = rng.integers(
            _HASH_BUCKETS, size=vocabulary_size, dtype=np.int16
        )
        self._projection = rng.standard_normal((_HASH_BUCKETS, dimensions))
        self._bits = min(16, 63 // dimensions)

    def keys(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        flat_indices = (
            offsets_to_parent_indices(offsets) * _HASH_BUCKETS + self._buckets[ids]
        )
        counts = np.bincount(flat_indices, minlength=(len(offsets) - 1) * _HASH_BUCKETS)
        # The square root dampens frequent tokens; centering keeps document length from dominating.
        vectors = np.sqrt(counts.reshape(-1, _HASH_BUCKETS))
        vectors -= vectors.mean(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-9)
        coordinates = (1 + np.tanh(vectors @ self._projection)) / 2
        return hilbert_keys(coordinates * (2**self._bits - 1), self._bits)


def _iter_packed_sequences(
    documents: Iterable[tuple[int, np.ndarray]],
    sequence_id: int,
    capacity: int,
    pad_id: int,
) -> Iterator[dict]:
    buffer, pieces, n_tokens = np.empty(capacity, _ID_TYPE), [], 0

    def finalize_sequence() -> dict:
        buffer[n_tokens:] = pad_id
        ids = (buffer[:n_tokens] if n_tokens.bit_count() == 1 else buffer).tobytes()
        return {
            "sequence_id": sequence_id,
            "n_tokens": n_tokens,
            "ids": ids,
            "pieces": pieces,
        }

    for doc_id, ids in documents:
        start = 0
        while start < len(ids):
            length = min(capacity - n_tokens, len(ids) - start)
            buffer[n_tokens : n_tokens + length] = ids[start : start + length]
            pieces.append((doc_id, start, length, len(ids), n_tokens))
            start, n_tokens = start + length, n_tokens + length
            if n_tokens == capacity:
                yield finalize_sequence()
                sequence_id, pieces, n_tokens = sequence_id + 1, [], 0
    if n_tokens:
        yield finalize_sequence()
