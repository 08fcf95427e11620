"""Tokenization from a `tokenizers` file, with word-level caching to avoid repeated encoding."""

from __future__ import annotations

import json
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sitewarden.llm.batches import (
    to_binary_array,
    encode_by_word,
    flatten_to_bytes,
    lengths_to_offsets,
)
from sitewarden.llm.byte_merges import ByteMerges, byte_level_alphabet
from sitewarden.llm.word_memory import WordIdCache

_WORD_BATCH_SIZE = 2048
_ID_LIST_TYPE = pa.list_(pa.int32())

# In a simple word, BPE merges occur only within the letters and their leading space. Letters are
# limited to code points below U+0800, which every regex engine classifies the same way.
_PUNCTUATION = ".,;:!?"
_SIMPLE_WORD_PATTERN = (
    rf"\A(?:\n\n|\n| )?[^\PL\x{{800}}-\x{{10FFFF}}]+[{_PUNCTUATION}]?\z"
)
_MAX_SIMPLE_WORD_BYTES = 32


class WordTokenizer:
    """Produces the same token ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    With a plain byte-level tokenizer, no token crosses from non-whitespace into whitespace. Texts
    are split at those boundaries, and the first words seen, including the frequent ones, are
    cached. Uncached simple words use vectorised BPE merges, and the tokenizer encodes the rest.
    Any other kind of tokenizer receives each text unchanged.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        self._merges = None
        if _is_plain_byte_level(config):
            self._merges = ByteMerges(
                config["model"]["vocab"], config["model"]["merges"]
            )
        vocabulary = self._tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.size, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._ends_in_space = _build_whitespace_suffix_table()
        self._memory = WordIdCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. `texts` must not contain nulls."""
        if self._merges is None:
            return pa.array(
                [self._ids_of(text) for text in texts.to_pylist()], _ID_LIST_TYPE
            )
        data, offsets = flatten_to_bytes(texts)
        is_word_break = self._cuts(data)
        return encode_by_word(
            data, offsets, is_word_break, self._encode_words, self._memory.ids_of
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        is_word_break = (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
        ends = np.flatnonzero(is_word_break)
        is_word_break[ends[self._ends_in_space[data[ends - 1], data[ends]]]] = False
        return is_word_break

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode the concatenated words, then split the ids per word using token byte lengths."""
        is_short = pc.less_equal(pc.binary_length(words), _MAX_SIMPLE_WORD_BYTES)
        is_match = pc.match_substring_regex(
            words.cast(pa.large_string()), _SIMPLE_WORD_PATTERN
        )
        is_simple = pc.and_(is_short, is_match).to_numpy(zero_copy_only=False)
        order = (~is_simple).argsort(kind="stable")
        num_simple = is_simple.sum()
        words = words.take(order)
        ids = np.concatenate(
            [self._by_merging(words[:num_simple]), self._in_runs(words[num_simple:])]
        )
        id_offsets = lengths_to_offsets(self._token_bytes[ids]).searchsorted(
            flatten_to_bytes(words)[1]
        )
        return pa.ListArray.from_arrays(id_offsets, ids).take(
            order.argsort(kind="stable")
        )

    def _by_merging(self, words: pa.Array) -> np.ndarray:
        data, offsets = flatten_to_bytes(words)
        is_boundary = np.append(np.isin(data, list(_PUNCTUATION.encode())), True)
        is_boundary[1:] |= data == ord("\n")
        is_boundary[offsets] = True
        return self._merges.encode(data, np.flatnonzero(is_boundary))

    def _in_runs(self, words: pa.Array) -> np.ndarray:
        data, offsets = flatten_to_bytes(words)
        is_batch_boundary = np.ones(len(offsets), bool)
        is_batch_boundary[1:-1] = ~self._cuts(data)[offsets[1:-1] - 1]
        is_batch_boundary[::_WORD_BATCH_SIZE] = True
        batches = (
            to_binary_array(data, offsets[is_batch_boundary])
            .cast(pa.large_string())
            .to_pylist()
        )
        return np.fromiter(chain.from_iterable(map(self._ids_of, batches)), np.int32)

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "dropout",
        "ignore_merges",
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and model["vocab"].keys() >= set(byte_level_alphabet())
        and all(
            all("!" <= char <= "~" for char in token["content"])
            and token["content"].strip(ascii_letters + _PUNCTUATION)
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table flagging possible whitespace by a character's last two UTF-8 bytes."""
    table = np.zeros((256, 256), bool)
    for char in filter(str.isspace, map(chr, range(0x3001))):
        *leading_bytes, last_byte = char.encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table
