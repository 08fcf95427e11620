import pytest
from pyspark.sql import functions as F

from sitewarden.llm import queries
from sitewarden.llm.fingerprints import (
    NUM_LANES,
    aggregate_fingerprints,
    fingerprint,
    estimate_similarity,
    update_fingerprint,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, stored, collect_column
from tests.support import collect_sorted_rows

EMPTY_FINGERPRINT = bytes(4 * NUM_LANES)


def make_paragraphs(numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


def test_fingerprint_depends_only_on_paragraph_multiset(documents):
    texts = ["a\nb\nb", "b\n\na\nb\n", "a\nb", "a\nb\nB", "ab\nb", None, "", "\n\n"]
    fingerprints = collect_column(documents(texts), fingerprint("text"))
    assert fingerprints[0] == fingerprints[1]
    assert len(set(fingerprints[1:6])) == 5
    assert fingerprints[5:] == [EMPTY_FINGERPRINT] * 3


def test_incremental_update_matches_full_recompute(documents):
    before = make_paragraphs(range(40_000))
    after = make_paragraphs([*range(3, 40_000), 7, -1])
    updated = update_fingerprint(
        fingerprint("text"),
        F.lit(make_paragraphs([-1, 7])),
        F.lit(make_paragraphs(range(3))),
    )
    df = documents([before, after])
    assert collect_column(df, updated)[0] == collect_column(df, fingerprint("text"))[1]


def test_update_treats_null_as_empty(documents):
    df = documents(EDGE_CASE_TEXTS)
    null_text = F.lit(None).cast("string")
    updated = update_fingerprint(null_text.cast("binary"), "text", null_text)
    assert collect_column(df, updated) == collect_column(df, fingerprint("text"))
    assert set(
        collect_column(df, update_fingerprint(fingerprint("text"), null_text, "text"))
    ) == {EMPTY_FINGERPRINT}


def test_aggregate_matches_fingerprint_of_concatenated_texts(odd_documents, documents):
    combined_text = "\n".join(
        text or "" for text, in collect_sorted_rows(odd_documents, "text")
    )
    [expected] = collect_column(documents([combined_text]), fingerprint("text"))
    fingerprinted_df = odd_documents.withColumn("fingerprint", fingerprint("text"))
    assert collect_sorted_rows(
        aggregate_fingerprints(fingerprinted_df, "fingerprint", ["key"])
    ) == [("extra", expected)]
    assert collect_sorted_rows(
        aggregate_fingerprints(fingerprinted_df.limit(0), "fingerprint")
    ) == [(EMPTY_FINGERPRINT,)]


def test_similarity_approximates_paragraph_overlap(documents):
    texts = [
        make_paragraphs(range(offset, offset + 100)) for offset in (0, 10, 50, 100)
    ] + [None]
    similarity_to_first = estimate_similarity(
        fingerprint("text"), fingerprint(F.lit(texts[0]))
    )
    scores = collect_column(documents(texts), similarity_to_first)
    assert scores == pytest.approx([1, 0.9, 0.5, 0, 0], abs=0.2)
    assert (scores[0], scores[-1]) == (1, 0)
    assert collect_column(
        documents([None]),
        estimate_similarity(fingerprint("text"), F.lit(EMPTY_FINGERPRINT)),
    ) == [1]


def test_sample_fingerprints_match_iff_paragraph_multisets_match(spark, sample):
    texts = [text for _, text in stored(sample, "documents", "doc_id", "text")]
    multisets = [tuple(sorted(filter(None, text.split("\n")))) for text in texts]
    fingerprints = collect_column(
        queries.fingerprint_documents(spark, sample), "fingerprint"
    )
    assert (
        len({*zip(multisets, fingerprints, strict=True)})
        == len({*fingerprints})
        == len({*multisets})
    )
