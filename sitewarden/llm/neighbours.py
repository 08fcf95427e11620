"""Approximate nearest neighbour search by cosine similarity, with a proximity graph per shard.

Rows are hash-partitioned by ID, so shards stay balanced regardless of how the vectors cluster.
Each task holds one shard and one block of queries, and only each query's top-k hits are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.llm.batches import lengths_to_offsets, offsets_to_parent_indices
from sitewarden.llm.proximity_graph import NO_NODE, beam_search, build_graph
from sitewarden.operators.groups import top_k_per_group
from sitewarden.session import shuffle_partitions
from sitewarden.sources.workspace import materialize

SHARD_ROWS = 8192
BLOCK_QUERIES = 8192

_QUERY_BATCH_SIZE = 256
_MAX_TASKS_PER_PARTITION = 4
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Maps (shard unit vectors, graph edges, query unit vectors) to a row of candidate nodes per query.
_CandidateGenerator = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def build_index(
    embeddings: DataFrame,
    *,
    shard_rows: int = SHARD_ROWS,
    degree: int = 32,
    beam: int = 64,
    alpha: float = 1.2,
) -> DataFrame:
    """Build an index table from `vec_id` and `embedding` that can be persisted and searched.

    Each index row is a `node` in a `shard`, with its `vector`, its `edges`, and the `vec_ids` in
    that shard sharing this exact vector. Rows with a null ID are dropped, as are vectors that are
    null, all zero or contain a null or non-finite component. Duplicate rows are indexed once.
    Vectors with different `dimensions` get separate graphs. Other columns are ignored.
    """
    valid_df = _filter_valid_embeddings(embeddings)
    num_shards = max(1, -(-valid_df.count() // shard_rows))

    def build_shard_graph(key: tuple, shard: pa.Table) -> pa.Table:
        vectors, row_to_node = np.unique(
            _to_matrix(shard["vector"]), axis=0, return_inverse=True
        )
        order = np.random.default_rng(0).permutation(len(vectors))
        vectors = vectors[order]
        row_to_node = order.argsort()[row_to_node]
        nodes, ids = np.unique([row_to_node, shard["vec_id"].to_numpy()], axis=1)
        edges = build_graph(
            _l2_normalize(vectors).astype(np.float32), degree, beam, alpha
        )
        return pa.table(
            {
                "shard": pa.repeat(key[0], len(vectors)),
                "dimensions": pa.repeat(key[1], len(vectors)),
                "node": np.arange(len(vectors), dtype=np.int32),
                "vec_ids": pa.ListArray.from_arrays(
                    lengths_to_offsets(np.bincount(nodes)), ids
                ),
                "vector": _to_list_array(vectors),
                "edges": _to_list_array(edges),
            }
        )

    sharded = _repartition_by_group(
        valid_df.withColumn("shard", _hash_bucket(num_shards)), "shard", num_shards
    )
    schema = (
        "shard long, dimensions int, node int, "
        f"vec_ids array<long>, vector {dict(valid_df.dtypes)['vector']}, edges array<int>"
    )
    return materialize(
        sharded.groupBy("shard", "dimensions").applyInArrow(build_shard_graph, schema)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    beam: int = 96,
    block: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours, using beam search on every shard.

    Queries have `vec_id` and `embedding` columns and follow the same rules as `build_index`. A
    query never matches its own ID. The result has `query_id`, a 1-based `rank`, `vec_id` and
    `score`, the double-precision cosine similarity of the original vectors. The lower ID wins ties.
    """

    def search_graph(
        vectors: np.ndarray, edges: np.ndarray, query_vecs: np.ndarray
    ) -> np.ndarray:
        width = max(beam, k + 1)
        return beam_search(
            vectors.astype(np.float32), edges, query_vecs.astype(np.float32), width
        )

    return _search_top_k(index, queries, k, block, search_graph)


def exact_search(
    index: DataFrame, queries: DataFrame, k: int, *, block: int = BLOCK_QUERIES
) -> DataFrame:
    """Return exact neighbours by brute force, with the same query blocks and schema as `search`."""

    def scan_shard(
        vectors: np.ndarray, edges: np.ndarray, query_vecs: np.ndarray
    ) -> np.ndarray:
        return (-query_vecs @ vectors.T).argsort(axis=1)[:, : 2 * k + 2]

    return _search_top_k(index, queries, k, block, scan_shard)


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Return one row with the count of true `neighbours` and the fraction retrieved (`recall`)."""
    join_keys = ["query_id", "vec_id"]
    hits = ground_truth.join(
        retrieved.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    total_count = F.count("*")
    return hits.agg(
        total_count.alias("neighbours"),
        F.try_divide(F.count("hit"), total_count).alias("recall"),
    )


def _search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block: int,
    get_candidates: _CandidateGenerator,
) -> DataFrame:
    queries = materialize(_filter_valid_embeddings(queries).distinct())
    num_shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    num_blocks = max(1, -(-queries.count() // block))

    def replicate_to_cells(
        df: DataFrame, start: Column, count: int, step: int
    ) -> DataFrame:
        cells = F.explode(
            F.sequence(start, start + (count - 1) * step, F.lit(step).cast("long"))
        )
        return _repartition_by_group(
            df.withColumn("cell", cells), "cell", num_shards * num_blocks
        )

    def search_cell(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        if not (shard.num_rows and query_block.num_rows):
            return _RESULT_SCHEMA.empty_table()
        return _Shard(shard.sort_by("node"), k).answer(query_block, get_candidates)

    index_groups = replicate_to_cells(
        index, F.col("shard") * num_blocks, num_blocks, 1
    ).groupBy("cell", "dimensions")
    query_groups = replicate_to_cells(
        queries, _hash_bucket(num_blocks), num_shards, num_blocks
    ).groupBy("cell", "dimensions")
    candidates = index_groups.cogroup(query_groups).applyInArrow(
        search_cell, "query_id long, vec_id long, score double"
    )
    ranked = top_k_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


class _Shard:
    """An in-memory shard graph that reranks candidate nodes by exact cosine similarity."""

    def __init__(self, nodes: pa.Table, k: int):
        self._k = k
        self._points = _l2_normalize(_to_matrix(nodes["vector"]))
        self._edges = _to_matrix(nodes["edges"])
        # Only the lowest IDs of identical vectors can reach the top k; one may be the query itself.
        self._ids = pc.list_slice(nodes["vec_ids"].combine_chunks(), 0, k + 1)

    def answer(
        self, queries: pa.Table, get_candidates: _CandidateGenerator
    ) -> pa.Table:
        results = []
        for start in range(0, queries.num_rows, _QUERY_BATCH_SIZE):
            batch = queries.slice(start, _QUERY_BATCH_SIZE)
            query_vecs = _l2_normalize(_to_matrix(batch["vector"]))
            nodes = get_candidates(self._points, self._edges, query_vecs)
            results.append(self._best(batch["vec_id"].to_numpy(), query_vecs, nodes))
        return pa.concat_tables(results)

    def _best(
        self, query_ids: np.ndarray, query_vecs: np.ndarray, nodes: np.ndarray
    ) -> pa.Table:
        scores = np.column_stack(
            [(self._points[idx] * query_vecs).sum(axis=1) for idx in nodes.T]
        )
        rows, columns = np.nonzero(nodes != NO_NODE)
        id_lists = self._ids.take(nodes[rows, columns])
        ids = id_lists.values.to_numpy()
        pair_indices = offsets_to_parent_indices(id_lists.offsets.to_numpy())
        rows, scores = rows[pair_indices], scores[rows, columns][pair_indices]
        order = np.lexsort((ids, -scores, rows))
        order = order[ids[order] != query_ids[rows[order]]]
        top_k = order[
            np.arange(len(order)) - rows[order].searchsorted(rows[order]) < self._k
        ]
        return pa.table(
            [query_ids[rows[top_k]], ids[top_k], scores[top_k]], _RESULT_SCHEMA
        )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    return embeddings.where(is_valid).select(
        F.col("vec_id").cast("long"),
        vector.alias("vector"),
        F.size(vector).alias("dimensions"),
    )


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets))


def _repartition_by_group(df: DataFrame, key: str, num_keys: int) -> DataFrame:
    """Repartition explicitly so Spark does not coalesce these small but compute-heavy groups."""
    max_partitions = _MAX_TASKS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    return df.repartition(min(4 * num_keys, max_partitions), key, "dimensions")


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        matrix.shape[1] * np.arange(len(matrix) + 1), matrix.ravel()
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(float) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
