"""Generate counterfactual sentences by substituting identity terms."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc

# Identity terms by category. Terms in the same tuple are grammatically interchangeable.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("gay", "lesbian", "bisexual", "straight", "queer", "transgender", "homosexual"),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "arab",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "german",
        "french",
        "nigerian",
        "russian",
    ),
    (
        "americans",
        "mexicans",
        "asians",
        "africans",
        "europeans",
        "arabs",
        "immigrants",
        "refugees",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "nonbinary"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)


class IdentityTermSwapper:
    """Replaces each identity term in a sentence with alternatives from the same group."""

    def __init__(
        self, groups: Sequence[Sequence[str]] = IDENTITY_TERMS, per_sentence: int = 3
    ):
        self._others = {
            term.lower(): [other for other in group if other != term]
            for group in groups
            for term in group
        }
        self._pattern = rf"\b(?:{'|'.join(map(re.escape, self._others))})\b"
        self._per_sentence = per_sentence

    def pairs(self, texts: pa.Array) -> Iterator[tuple[str, str]]:
        """Yield lowercase (sentence, counterfactual) pairs for sentences with an identity term."""
        sentences = pc.split_pattern_regex(pc.utf8_lower(texts), r"[.!?\n]").flatten()
        matched_sentences = sentences.filter(
            pc.match_substring_regex(sentences, self._pattern)
        )
        for sentence in matched_sentences.to_pylist() if self._others else ():
            sentence_hash = zlib.crc32(sentence.encode())
            for variant_index in range(
                sentence_hash, sentence_hash + self._per_sentence
            ):
                yield sentence, self._swapped(sentence, variant_index)

    def _swapped(self, sentence: str, variant_index: int) -> str:
        def replace_term(match: re.Match) -> str:
            alternatives = self._others[match[0]]
            return alternatives[variant_index % len(alternatives)]

        return re.sub(self._pattern, replace_term, sentence)
