"""Near-duplicate detection with SimHash and covering locality-sensitive hashing (LSH).

A covering family of bit masks has no false negatives: for any `radius` bit positions, at least one
mask excludes all of them, so two fingerprints within that Hamming distance collide under it (Pagh,
"Locality-sensitive hashing without false negatives", SODA 2016).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.llm.batches import (
    iter_list_slices,
    offsets_to_parent_indices,
    iter_text_slices,
)
from sitewarden.llm.shingles import shingle_hashes
from sitewarden.operators.components import connected_components
from sitewarden.operators.frames import union_by_name
from sitewarden.operators.groups import top_k_per_group
from sitewarden.operators.salting import salted_join
from sitewarden.sources.workspace import materialize

SHINGLE_WORDS = 3
RADIUS = 2
BUCKET_SIZE = 1024

_BITS = 64


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Every occurrence of a shingle
    counts. A text with too few words forms one shingle; a null text or one with no words gives 0.
    """

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        chunks = (
            chunk.cast(pa.binary()).to_pylist() for chunk in iter_text_slices(texts)
        )
        hashes = (
            [shingle_hashes(text, shingle_words) for text in chunk] for chunk in chunks
        )
        return pa.array(np.concatenate([_majority_bits(chunk) for chunk in hashes]))

    return simhash_udf(text)


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `doc_id` and `text`.

    `component_id` is the lowest id in the row's connected component, where edges link fingerprints
    within Hamming distance `radius`. Exact duplicates share a fingerprint, which is searched only
    once. Texts with no words are duplicates of each other. Duplicate rows are preserved. A row with
    a null id is linked normally but never supplies the component id. Other columns are ignored.
    """
    grouped = _assign_duplicate_groups(documents, shingle_words, radius)
    return grouped.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return the row with the lowest id in each group of `near_duplicate_groups`, unchanged."""

    # A flat key lets the final deduplication reuse the join's shuffle.
    def to_join_key(row_key: Column) -> Column:
        return F.concat_ws(":", row_key["doc_id"], row_key["content"]).alias("key")

    canonical = _assign_duplicate_groups(documents, shingle_words, radius).where(
        "identity = first"
    )
    rows = documents.select(to_join_key(_row_key()), F.struct("*").alias("row"))
    canonical_rows = rows.join(
        materialize(canonical.select(to_join_key(F.col("first")))), "key", "left_semi"
    )
    return top_k_per_group(canonical_rows, ["key"], ["key"], 1, "copy").select("row.*")


def build_covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Build masks that all include `fixed_bits`, such that one excludes any `radius` other bits.

    The free bits are assigned the non-zero binary vectors of length `radius + 1` round-robin. Each
    such vector defines a mask of the bits whose vector has an odd dot product with it. Any `radius`
    vectors are all orthogonal to some non-zero vector. Masks are signed to match Spark's integers.
    """
    free_bits = [bit for bit in range(_BITS) if not fixed_bits >> bit & 1]
    # Unit vectors go first so that every mask gains a bit while more than `radius` bits are free.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    masks = set()
    for vector in vectors:
        is_odd = [(vector & other).bit_count() % 2 for other in vectors]
        mask = sum(
            1 << bit for i, bit in enumerate(free_bits) if is_odd[i % len(vectors)]
        )
        masks.add(fixed_bits | (mask + 2 ** (_BITS - 1)) % 2**_BITS - 2 ** (_BITS - 1))
    return sorted(masks)


def find_near_duplicate_pairs(
    fingerprints: DataFrame, radius: int = RADIUS, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Find all pairs of the distinct `fingerprint`s within `radius` bits, as `node`, `neighbour`.

    A pair may appear more than once. Fingerprints are compared within the task that holds their
    bucket. A bucket larger than `bucket_size` is instead split with a new covering family over the
    bits in which its members can still differ, so no pair is missed. Each level fixes about half
    of the remaining bits, so only a few levels are needed.
    """
    # A bucket with only `radius` free bits cannot be split, and has at most 2**radius members.
    bucket_size = max(bucket_size, 2**radius)
    members, parent_masks, edge_dfs = (
        fingerprints.select("fingerprint", F.lit(0).alias("mask")),
        [0],
        [],
    )
    while parent_masks:
        families = {
            parent: build_covering_masks(radius, parent) for parent in parent_masks
        }
        family_map = F.map_from_arrays(
            _long_array_literal(families),
            F.array(*map(_long_array_literal, families.values())),
        )
        members = members.withColumn("mask", F.explode(family_map[F.col("mask")]))
        if len(parent_masks) > 1:
            # Two families can share a mask, so deduplicate to count each fingerprint once per mask.
            members = members.distinct()
        members = members.withColumn(
            "bucket", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        keys = ["mask", "bucket"]
        oversized = materialize(
            members.groupBy(keys).count().where(F.col("count") > bucket_size)
        )
        grouped = members.join(oversized, keys, "left_anti").groupBy(keys)
        buckets = grouped.agg(F.collect_list("fingerprint").alias("members")).select(
            "members"
        )
        edge_dfs.append(
            buckets.where(F.size("members") > 1).mapInArrow(
                lambda batches: _find_pairs_within_radius(batches, radius),
                "node long, neighbour long",
            )
        )
        if parent_masks := oversized.agg(F.collect_set("mask")).first()[0]:
            members = materialize(
                members.join(oversized, keys, "left_semi").drop("bucket")
            )
    return union_by_name(edge_dfs)


def _row_key() -> Column:
    """Build a key that sorts by id, nulls last, and distinguishes texts that share an id."""
    return F.struct(
        F.isnull("doc_id").alias("is_unnamed"),
        "doc_id",
        F.xxhash64("text").alias("content"),
    )


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's `identity` and `fingerprint`, and its group's lowest identity as `first`."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    rows = materialize(
        documents.select("doc_id", _row_key().alias("identity"), fingerprint)
    )
    distinct = materialize(
        rows.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    components = connected_components(find_near_duplicate_pairs(distinct, radius))
    nodes = components.withColumnRenamed("node", "fingerprint")
    linked = materialize(distinct.join(nodes, "fingerprint"))
    canonical = linked.groupBy("component").agg(F.min("first").alias("first"))
    clustered = salted_join(linked.drop("first"), canonical, ["component"]).drop(
        "component"
    )
    singletons = distinct.join(linked, "fingerprint", "left_anti")
    return salted_join(rows, singletons.unionByName(clustered), ["fingerprint"])


def _long_array_literal(values: list[int] | dict[int, object]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


def _majority_bits(hashes: list[np.ndarray]) -> np.ndarray:
    is_set = np.zeros((len(hashes), _BITS), bool)
    for row, row_hashes in enumerate(hashes):
        bits = np.unpackbits(row_hashes.view(np.uint8)).reshape(-1, _BITS)
        is_set[row] = bits.sum(axis=0, dtype=np.uint32) > len(row_hashes) // 2
    return np.packbits(is_set).view("<i8")


def _find_pairs_within_radius(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare each bucket's members pairwise, vectorized across buckets, at shifts 1, 2, 3..."""
    for batch in batches:
        for members, offsets in iter_list_slices(batch["members"]):
            values = members.to_numpy()
            ends = offsets[1:][offsets_to_parent_indices(offsets)]
            indices, shift = np.arange(len(values)), 1
            while len(indices := indices[indices + shift < ends[indices]]):
                left = values[indices]
                right = values[indices + shift]
                is_close = np.bitwise_count((left ^ right).view(np.uint64)) <= radius
                if is_close.any():
                    yield pa.record_batch(
                        {"node": left[is_close], "neighbour": right[is_close]}
                    )
                shift += 1
