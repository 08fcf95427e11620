import math

import numpy as np
import pyarrow as pa
import pytest

from sitewarden.llm import queries
from sitewarden.llm.neighbours import build_index, exact_search, search
from sitewarden.llm.proximity_graph import NO_NODE, robust_prune
from tests.llm.corpus import make_df, stored
from tests.support import assert_same_rows, collect_sorted_rows


def embeddings(spark, rows):
    return make_df(
        spark,
        vec_id=pa.array([row[0] for row in rows], pa.int64()),
        embedding=pa.array([row[1] for row in rows], pa.list_(pa.float32())),
    )


def brute_force_neighbours(rows, k=5):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query_idx in np.flatnonzero(ids % 50 == 0):
        scores = (unit_vectors * unit_vectors[query_idx]).sum(axis=1)
        nearest = [
            idx for idx in np.lexsort((ids, -scores))[: k + 1] if idx != query_idx
        ][:k]
        yield from (
            (ids[query_idx], rank, ids[idx], scores[idx])
            for rank, idx in enumerate(nearest, 1)
        )


def assert_high_recall(results, rows):
    exact = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_neighbours(rows)
    }
    hits = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in results
        if (query_id, vec_id) in exact
    }
    assert len(results) == len(exact)
    assert len(hits) >= 0.95 * len(exact)
    assert hits == pytest.approx({pair: exact[pair] for pair in hits}, abs=1e-14)


def test_search_has_high_recall_on_sample_embeddings(spark, larger_sample):
    rows = stored(larger_sample, "embeddings", "vec_id", "embedding")
    assert_high_recall(
        collect_sorted_rows(queries.nearest_neighbours(spark, larger_sample)), rows
    )
    assert queries.neighbour_recall(spark, larger_sample).first().recall >= 0.95


def test_search_has_high_recall_with_dense_cluster_and_duplicates(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((6000, 32)).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors[1::3] = vectors[1] + 0.02 * vectors[1::3]
    rows = list(enumerate(vectors.tolist()))
    df = embeddings(spark, rows)
    index = build_index(df, shard_rows=2000)
    query_df = df.where("vec_id % 50 = 0")
    assert sorted(
        vec_id for ids, in collect_sorted_rows(index, "vec_ids") for vec_id in ids
    ) == list(range(6000))
    assert_high_recall(collect_sorted_rows(search(index, query_df, 5, block=50)), rows)
    assert_same_rows(
        collect_sorted_rows(exact_search(index, query_df, 5, block=50)),
        list(brute_force_neighbours(rows)),
    )


def test_search_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    valid_rows = [(1, [1, 0]), (3, [0, 2]), (2, [0, 5]), (2, [0, 5]), (4, [1, 1, 1])]
    df = embeddings(
        spark, [*enumerate(invalid_vectors, 10), (None, [1, 0]), *valid_rows]
    )
    assert collect_sorted_rows(search(build_index(df), df, 5)) == [
        (1, 1, 2, 0.0),
        (1, 2, 3, 0.0),
        (2, 1, 3, 1.0),
        (2, 2, 1, 0.0),
        (3, 1, 2, 1.0),
        (3, 2, 1, 0.0),
    ]
    assert search(build_index(df.limit(0)), df, 5).isEmpty()


@pytest.mark.parametrize(("alpha", "kept"), [(1.0, [1, 3, NO_NODE]), (2.5, [1, 3, 2])])
def test_robust_prune_prefers_diverse_directions_over_nearer_points(alpha, kept):
    points = np.array([[0, 0], [0.1, 0], [0.2, 0], [-0.3, 0]], np.float32)
    assert robust_prune(
        points, np.array([0]), np.array([[3, 2, 1]]), 3, alpha
    ).tolist() == [kept]
