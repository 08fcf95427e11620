"""SentencePiece encoding and decoding as column functions, without a shuffle."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sitewarden.llm.batches import (
    encode_by_word,
    flatten_to_bytes,
    iter_list_slices,
    lengths_to_offsets,
    iter_text_slices,
)
from sitewarden.llm.piece_lattice import Lattice, code_points
from sitewarden.llm.piece_model import BYTE, NORMAL, UNKNOWN, PieceModel
from sitewarden.llm.sharing import share

_SPACE_SYMBOL = "▁"
_CHAR_BATCH_SIZE = 2**16
_PAIR_HASH_BITS = 22
_INVALID_BYTE_PATTERN = re.compile(r"[\udc80-\udcff]")


class SentencePieceTokenizer:
    """A tokenizer loaded from a SentencePiece model file and broadcast to the executors."""

    def __init__(self, spark: SparkSession, model_path: str):
        content = Path(model_path).read_bytes()
        model = PieceModel.parse(content)
        self._encoder = share(spark, _Encoder(model, content))
        self._decoder = share(spark, _Decoder(model))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, without BOS/EOS. Null or empty text yields no ids.

        Texts are split into words at boundaries that no piece can span. The distinct words in a
        batch are grouped by length, and each group is encoded with a vectorised Viterbi search.
        """
        encoder = self._encoder

        @F.arrow_udf("array<int>")
        def encode_udf(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [encoder.value.encode(batch) for batch in iter_text_slices(texts)]
            )

        return encode_udf(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. A null or empty array yields an empty string.

        Control tokens are skipped, null and out-of-vocabulary ids decode to the model's unknown
        token text, and each invalid UTF-8 byte becomes U+FFFD. The model's normalisation is
        lossy: for example, U+2581 in the original text decodes to a space.
        """
        decoder = self._decoder

        @F.arrow_udf("string")
        def decode_udf(id_lists: pa.Array) -> pa.Array:
            texts = (
                text
                for batch in iter_list_slices(id_lists)
                for text in decoder.value.decode(*batch)
            )
            return pa.array(texts, pa.string(), size=len(id_lists))

        return decode_udf(ids)

    def encode_verified(self, text: Column | str) -> Column:
        """Return token `ids` and a `round_trips` flag for whether they decode to the input text.

        Composing `encode` and `decode` instead would make Spark encode every text twice.
        """
        encoder, decoder = self._encoder, self._decoder

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            ids = encoder.value.encode(texts)
            decoded = pa.array(
                decoder.value.decode(ids.values, ids.offsets.to_numpy()), texts.type
            )
            return pc.make_struct(
                ids, pc.equal(decoded, texts), field_names=["ids", "round_trips"]
            )

        @F.arrow_udf("ids array<int>, round_trips boolean")
        def encode_verified_udf(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [encode_and_verify(batch) for batch in iter_text_slices(texts)]
            )

        return encode_verified_udf(text)


class _Encoder:
    def __init__(self, model: PieceModel, content: bytes):
        self._lattice = Lattice(model)
        # The library is used only to apply the model's precompiled normalisation map.
        self._normalizer = SentencePieceProcessor(model_proto=content)
        self._byte_ids = np.array(
            [piece_id for _, piece_id in sorted(model.ids_of(BYTE).items())], np.int32
        )
        self._occurs_in_piece = np.zeros(2**_PAIR_HASH_BITS, bool)
        pieces = list(model.ids_of(NORMAL))
        boundary_indices = (
            lengths_to_offsets([len(piece) for piece in pieces])[1:-1] - 1
        )
        pair_hashes = _hash_char_pairs(code_points("".join(pieces)))
        self._occurs_in_piece[np.delete(pair_hashes, boundary_indices)] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = [self._normalizer.normalize(text) for text in texts.to_pylist()]
        chars = code_points("".join(normalized))
        offsets = lengths_to_offsets([len(text) for text in normalized])
        is_boundary = ~self._occurs_in_piece[_hash_char_pairs(chars)]
        ids = encode_by_word(chars, offsets, is_boundary, self._encode_words)
        return ids if len(self._byte_ids) else self._fuse_unknowns(ids)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_to_bytes(words)
        chars = data.view("<u4")
        starts = offsets[:-1] // 4
        lengths = np.diff(offsets) // 4
        order = lengths.argsort(kind="stable")
        encoded = [pa.array([], pa.list_(pa.int32()))]
        n_processed = 0
        for length, count in zip(*np.unique(lengths, return_counts=True), strict=True):
            group_starts = starts[order[n_processed : n_processed + count]]
            batch_size = max(1, _CHAR_BATCH_SIZE // length)
            for batch_start in range(0, count, batch_size):
                batch = chars[
                    group_starts[batch_start : batch_start + batch_size, None]
                    + np.arange(length)
                ]
                encoded.append(self._encode_equally_long(batch))
            n_processed += count
        return pa.concat_arrays(encoded).take(order.argsort())

    def _encode_equally_long(self, words: np.ndarray) -> pa.ListArray:
        is_end, ids = self._lattice.best_paths(words)
        offsets = lengths_to_offsets(is_end.sum(axis=1))
        is_unknown = ids == self._lattice.unknown
        if len(self._byte_ids) and is_unknown.any():
            unknown_chars = words[is_end][is_unknown]
            widths = np.ones(len(ids), int)
            widths[is_unknown] = 1 + np.searchsorted(
                [0x80, 0x800, 0x10000], unknown_chars, "right"
            )
            utf8_bytes = np.frombuffer(
                unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            ids = ids.repeat(widths)
            offsets = lengths_to_offsets(widths)[offsets]
            ids[is_unknown.repeat(widths)] = self._byte_ids[utf8_bytes]
        return pa.ListArray.from_arrays(offsets, ids)

    def _fuse_unknowns(self, id_lists: pa.ListArray) -> pa.ListArray:
        """Merge consecutive unknown tokens into one, for models without byte fallback."""
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self._lattice.unknown) | (ids[1:] != ids[:-1])
        keep_mask[offsets] = True
        return pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask)[offsets], ids[keep_mask[:-1]]
        )


def _hash_char_pairs(chars: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent characters. A collision only causes a missed word split."""
    hashes = (chars[:-1] * np.uint32(0x110003) + chars[1:]) * np.uint32(0x9E3779B1)
    return hashes >> np.uint32(32 - _PAIR_HASH_BITS)


class _Decoder:
    def __init__(self, model: PieceModel):
        self._unknown = model.kinds.index(UNKNOWN)
        prefix = b" " * model.adds_space
        surfaces = [b""] * len(model.pieces)
        surfaces[self._unknown] = model.unknown_text.encode()
        for piece, piece_id in model.ids_of(NORMAL).items():
            surfaces[piece_id] = piece.replace(_SPACE_SYMBOL, " ").encode()
        for piece, piece_id in model.ids_of(BYTE).items():
            surfaces[piece_id] = bytes.fromhex(piece[3:5])
        self._is_silent = np.array([not surface for surface in surfaces])
        # The second half of the lookup table holds start-of-text forms, without the dummy prefix.
        initial_surfaces = [
            surface.removeprefix(prefix) if piece.startswith(_SPACE_SYMBOL) else surface
            for piece, surface in zip(model.pieces, surfaces, strict=True)
        ]
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.binary())

    def decode(self, values: pa.Array, offsets: np.ndarray) -> Iterator[str]:
        ids = values.fill_null(self._unknown).to_numpy()
        vocab_size = len(self._is_silent)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        is_empty = self._is_silent[ids]
        ids = ids[~is_empty]
        positions = lengths_to_offsets(~is_empty)
        offsets = positions[offsets]
        ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        # Split at control tokens so bytes on either side are not decoded as one character.
        bounds = np.union1d(offsets, positions[:-1][is_empty])
        segments = pc.binary_join(
            pa.ListArray.from_arrays(bounds, self._surfaces.take(ids)), b""
        )
        texts = list(map(_decode_utf8, segments.to_pylist()))
        return (
            "".join(texts[start:end])
            for start, end in pairwise(bounds.searchsorted(offsets))
        )


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub(
            "\ufffd", content.decode(errors="surrogateescape")
        )
