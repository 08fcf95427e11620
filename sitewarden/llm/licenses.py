"""Detect licenses by hashing their normalized text, using only native Spark expressions.

Two texts match if they differ only in case, punctuation, layout, copyright lines and equivalent
spellings. Any other change, such as an added "not", produces a different digest.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewarden.llm.expressions import bind, empty_if_null
from sitewarden.llm.license_texts import built_in_texts

# Matches at the start of a line, after any comment markers: either a copyright statement (up to
# the end of the line or "all rights reserved") or a list item number.
_COPYRIGHT_OR_NUMBER_PATTERN = (
    r"\n[^\p{L}\p{N}\n©(]*+(?:(?:copyright *+(?:\(c\)|[©0-9\[<{])|©|\(c\) *+[0-9]{4})"
    r"(?:(?!all rights reserved)[^\n])*+|\(?[0-9a-z][.)] )"
)
_NON_ALPHANUMERIC_PATTERN = r"[^a-z0-9\n\p{L}\p{N}]++"

# Equivalent spellings, applied after spaces are removed. These rules also alter unrelated words,
# which is harmless because licenses and documents are normalized the same way.
_SPELLING_REPLACEMENTS = (
    ("icenc", "icens"),
    ("iz", "is"),
    ("yz", "ys"),
    ("our", "or"),
    ("entre", "enter"),
    ("fence", "fense"),
    ("dgement", "dgment"),
    ("logue", "log"),
    ("programme", "program"),
    ("whilst", "while"),
    ("https", "http"),
    ("copyrightowner", "copyrightholder"),
    ("ll", "l"),
)
# Phrases that precede the license name in a notice.
_NOTICE_PREFIX_PATTERN = (
    r"^(?:th(?:is|e)(?:work|file|code|software|project|program|library|document|content)is)?"
    r"(?:licensed|released|distributed|published|available)under"
    r"(?:thetermsof)?(?:the|a(?=creative))?"
)
_RIGHTS_RESERVED_PREFIX_PATTERN = r"^alrightsreserved(?=.)"


def scan_licenses(documents: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return each `doc_id` with the sorted `licenses` in its `text` and an `is_license_text` flag.

    `is_license_text` is true when the entire text matches a catalog entry. Otherwise, licenses come
    from whole paragraphs or lines that match, such as notices. `catalog` has one `license_id` and
    `text` row per variant. If omitted, the few hundred built-in entries are used and broadcast.

    Null, empty and unmatched texts have no licenses. Rows with the same ID, including a null ID,
    are aggregated together. Other columns are ignored.
    """
    if catalog is None:
        license_digests = F.broadcast(
            _catalog_digests(built_in_catalog(documents.sparkSession))
        )
    else:
        license_digests = _catalog_digests(catalog)
    digests = bind(_normalize_lines(F.col("text")), _compute_part_digests)
    parts = documents.select("doc_id", F.posexplode(digests).alias("part", "digest"))
    full_text_matches = F.collect_set(F.when(F.col("part") == 0, F.col("license_id")))
    is_license_text = F.size(full_text_matches) > 0
    licenses = F.when(is_license_text, full_text_matches).otherwise(
        F.collect_set("license_id")
    )
    return (
        parts.join(license_digests, "digest", "left")
        .groupBy("doc_id")
        .agg(
            F.sort_array(licenses).alias("licenses"),
            is_license_text.alias("is_license_text"),
        )
    )


def built_in_catalog(spark: SparkSession) -> DataFrame:
    """Return the built-in license catalog with `license_id` and `text` columns."""
    entries = [
        {"license_id": license_id, "text": text}
        for license_id, text in built_in_texts()
    ]
    schema = "array<struct<license_id: string, text: string>>"
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(entries)), schema))
    )


def read_catalog(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory of license texts as a catalog, using file names without `.txt` as IDs."""
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    files = spark.read.text(directory, wholetext=True)
    return files.select(license_id.alias("license_id"), F.col("value").alias("text"))


def _catalog_digests(catalog: DataFrame) -> DataFrame:
    digest = _digest(_normalize_lines(F.col("text")))
    license_digests = catalog.select(digest.alias("digest"), "license_id").distinct()
    return license_digests.where(F.col("digest") != _digest(F.lit("")))


def _normalize_lines(text: Column) -> Column:
    """Lowercase, strip copyrights and list numbers, and keep only letters, digits and newlines."""
    lowercased = F.replace(F.lower(empty_if_null(text)), F.lit("&"), F.lit("and"))
    body = F.regexp_replace(
        F.concat(F.lit("\n"), lowercased), _COPYRIGHT_OR_NUMBER_PATTERN, "\n"
    )
    return F.regexp_replace(body, _NON_ALPHANUMERIC_PATTERN, "")


def _compute_part_digests(lines: Column) -> Column:
    """Return the full-text digest, followed by the digests of distinct paragraphs and lines."""
    paragraphs = F.split(lines, "\n\n")
    parts = F.concat(F.array(lines), paragraphs, F.split(lines, "\n"))
    return F.transform(F.array_distinct(parts), lambda part: _digest(part))


def _digest(lines: Column) -> Column:
    normalized = F.replace(lines, F.lit("\n"))
    for variant, canonical in _SPELLING_REPLACEMENTS:
        normalized = F.replace(normalized, F.lit(variant), F.lit(canonical))
    normalized = F.regexp_replace(normalized, _RIGHTS_RESERVED_PREFIX_PATTERN, "")
    return F.sha2(
        F.regexp_replace(normalized, _NOTICE_PREFIX_PATTERN, "licensedunder"), 256
    )
