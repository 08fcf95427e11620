"""Vectorized term counting over words and their prefixes, which approximate stems."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sitewarden.llm.batches import lengths_to_offsets

_STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
_MAX_WORD_LENGTH = 64


class TermCounts(NamedTuple):
    """A sparse document-term matrix in COO format, sorted by row. Columns index into `terms`."""

    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    terms: pa.Array
    words_per_text: np.ndarray


def count_terms(texts: pa.Array, vocabulary: pa.Array | None = None) -> TermCounts:
    """Count term occurrences in each text, restricted to `vocabulary` if one is given.

    A term is a lowercased run of letters and digits, or a proper prefix of one followed by `*`.
    """
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    words = pc.split_pattern_regex(pc.utf8_lower(encoded.dictionary), r"[^\pL\pM\pN]+")
    is_word = pc.greater(pc.binary_length(words.flatten()), 0)
    word_to_token = pc.list_parent_indices(words).filter(is_word).to_numpy()
    term_to_word, terms = _extract_terms(words.flatten().filter(is_word))

    vocabulary = terms.unique() if vocabulary is None else vocabulary
    columns = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    token_ids = word_to_token[term_to_word[columns >= 0]]
    columns = columns[columns >= 0]
    columns_by_token = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(token_ids, minlength=len(words))),
        columns[token_ids.argsort()],
    )
    occurrences = columns_by_token.take(encoded.indices)
    token_to_text = pc.list_parent_indices(tokens)
    rows = token_to_text.take(pc.list_parent_indices(occurrences)).to_numpy()
    cells, counts = np.unique(
        rows << 32 | occurrences.values.to_numpy(), return_counts=True
    )
    words_per_token = np.bincount(word_to_token, minlength=len(words))[
        encoded.indices.to_numpy()
    ]
    words_per_text = np.bincount(token_to_text.to_numpy(), words_per_token, len(texts))
    return TermCounts(
        cells >> 32, cells.astype(np.int32), counts, vocabulary, words_per_text
    )


def _extract_terms(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each term's source word index and the terms. Overlong words yield only stems."""
    lengths = pc.utf8_length(words).to_numpy()
    word_indices = [np.flatnonzero(lengths <= _MAX_WORD_LENGTH)]
    terms = [words.take(word_indices[0])]
    for length in _STEM_LENGTHS:
        word_indices.append(np.flatnonzero(lengths > length))
        stems = pc.utf8_slice_codeunits(words.take(word_indices[-1]), 0, length)
        terms.append(pc.utf8_replace_slice(stems, length, length, "*"))
    return np.concatenate(word_indices), pa.concat_arrays(terms)
