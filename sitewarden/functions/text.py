"""Text normalization for comparing names, codes and notes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: str) -> Column:
    """Return whether the text is null, empty or only spaces. Tabs do not count as spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def folded_code(code: str) -> Column:
    """Lowercase a code and trim leading and trailing spaces."""
    return F.lower(F.trim(code))


def folded_name(name: str) -> Column:
    """Lowercase a name and keep only letters and decimal digits. Accents are preserved."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", "")


def folded_note(note: str) -> Column:
    """Lowercase a note, collapse whitespace to single spaces and trim it."""
    return F.trim(F.regexp_replace(F.lower(note), r"[ \t\r\n]+", " "))


def words(text: Column | str) -> Column:
    """Tokenize text into ordered lowercase words, dropping numbers. Null gives an empty array."""
    word_pattern = F.lit(r"[\p{L}\p{M}]+")
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), word_pattern, 0)
