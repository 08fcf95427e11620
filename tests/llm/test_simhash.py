import itertools
import random
import re

import pytest
from xxhash import xxh64_intdigest

from sitewarden.llm import queries
from sitewarden.llm.simhash import (
    find_near_duplicate_pairs,
    build_covering_masks,
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, stored, collect_column
from tests.support import reference_connected_components, collect_sorted_rows


def plain_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_simhash_matches_reference_on_edge_case_texts(documents):
    texts = [*EDGE_CASE_TEXTS, "Two\vWords", "a b c d", "a\x1cb\x85c"]
    actual = collect_column(documents(texts), simhash("text"))
    assert [value % 2**64 for value in actual] == list(map(plain_simhash, texts))


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    for fixed_bits in (0, build_covering_masks(radius)[0]):
        masks = build_covering_masks(radius, fixed_bits)
        assert all(
            mask & fixed_bits == fixed_bits and -(2**63) <= mask < 2**63
            for mask in masks
        )
        free_bits = [1 << bit for bit in range(64) if not fixed_bits >> bit & 1]
        for flipped_bits in itertools.combinations(free_bits, radius):
            assert any(mask & sum(flipped_bits) == 0 for mask in masks)


@pytest.mark.parametrize("bucket_size", [1, 1000])
def test_pairs_preserve_connected_components_in_dense_cluster(spark, bucket_size):
    rng = random.Random(0)
    variable_bits = [1 << bit for bit in rng.sample(range(63), 11)]
    cluster = {
        -1 ^ sum(rng.sample(variable_bits, rng.randrange(7))) for _ in range(250)
    }
    chain = itertools.accumulate([3 << bit for bit in range(0, 40, 2)], int.__xor__)
    fingerprints = sorted(
        {*cluster, *chain, *(rng.getrandbits(63) for _ in range(100))}
    )
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    edges = collect_sorted_rows(find_near_duplicate_pairs(df, 2, bucket_size))
    expected = {
        pair
        for pair in itertools.combinations(fingerprints, 2)
        if hamming_distance(*pair) <= 2
    }
    assert {tuple(sorted(edge)) for edge in edges} <= expected
    assert reference_connected_components(edges) == reference_connected_components(
        expected
    )


def test_sample_groups_match_brute_force_comparison(
    spark, sample, out, many_partitions
):
    rows = stored(sample, "documents", "doc_id", "text")
    rows += [
        (-1000 * n - doc_id, text + " more" * n)
        for doc_id, text in rows
        for n in (1, 2)
    ]
    spark.createDataFrame(rows, ["doc_id", "text"]).write.parquet(
        f"{out}/documents.parquet"
    )
    fingerprints = {doc_id: plain_simhash(text) for doc_id, text in sorted(rows)}
    pairs = itertools.combinations(fingerprints, 2)
    components = reference_connected_components(
        pair for pair in pairs if hamming_distance(*map(fingerprints.get, pair)) <= 2
    )
    assert any(
        fingerprints[doc_id] != fingerprints[component_id]
        for doc_id, component_id in components.items()
    )
    assert collect_sorted_rows(queries.group_near_duplicates(spark, out)) == [
        (doc_id, f"{value:016x}", components.get(doc_id, doc_id))
        for doc_id, value in fingerprints.items()
    ]


def test_edge_case_rows_are_grouped_and_deduplicated(odd_documents):
    groups = collect_sorted_rows(
        near_duplicate_groups(odd_documents), "doc_id", "component_id"
    )
    self_mapped = [(doc_id, doc_id) for doc_id in (3, 4, 5, 6, 100, 100, 100)]
    assert groups == [(None, None), (0, 0), (1, 0), (2, 0), *self_mapped]
    expected_df = odd_documents.where(
        "doc_id IS NULL OR doc_id NOT IN (1, 2)"
    ).distinct()
    assert collect_sorted_rows(
        drop_near_duplicates(odd_documents)
    ) == collect_sorted_rows(expected_df)


def test_drop_near_duplicates_handles_empty_input(documents):
    deduplicated_df = drop_near_duplicates(documents([]))
    assert (deduplicated_df.columns, deduplicated_df.count()) == (
        documents([]).columns,
        0,
    )
