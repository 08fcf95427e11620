"""Connected components by randomised contraction.

Every node merges into the member of its neighbourhood that has the lowest hash. Each step
removes at least a quarter of the remaining nodes in expectation, regardless of topology, so
even a long chain converges in O(log n) steps and the total work stays linear
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewarden.operators.frames import explode_rows
from sitewarden.operators.salting import SaltedJoin, salted_join
from sitewarden.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by the minimum node ID.

    `edges` has the columns `node` and `neighbour`. Direction and duplicate edges are ignored.
    """
    edges = _normalize_edges(edges)
    mappings = []
    while not edges.isEmpty():
        mappings.append(_choose_merge_targets(edges, step=len(mappings)))
        edges = _normalize_edges(_contract_edges(edges, mappings[-1]))

    # Resolve the mappings in reverse, so each join is only as large as that step's graph.
    roots = mappings.pop() if mappings else edges.toDF("node", "target")
    for mapping in reversed(mappings):
        roots = salted_join(
            mapping, roots.toDF("target", "root"), ["target"], "left"
        ).select("node", F.coalesce("root", "target").alias("target"))
        roots = materialize(roots)
    component_ids = roots.groupBy("target").agg(F.min("node").alias("component"))
    return salted_join(roots, component_ids, ["target"]).drop("target")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("node", "neighbour")
    undirected = edges.select(
        F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("neighbour")
    )
    return materialize(undirected.where(F.col("node") != F.col("neighbour")).distinct())


def _choose_merge_targets(edges: DataFrame, step: int) -> DataFrame:
    endpoints = F.col("node"), F.col("neighbour")
    candidates = edges.select(
        explode_rows(
            *[
                {"node": node, "candidate": other}
                for node in endpoints
                for other in endpoints
            ]
        )
    )
    priority = F.xxhash64(F.lit(step), "candidate")
    return materialize(
        candidates.groupBy("node").agg(F.min_by("candidate", priority).alias("target"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map endpoints to their merge targets, salting high-degree nodes by the other endpoint."""
    contracted = edges
    for endpoint, other_endpoint in permutations(edges.columns):
        join = SaltedJoin(edges.select(other_endpoint, endpoint), [endpoint])
        contracted = join(contracted, mapping.toDF(endpoint, f"{endpoint}_target"))
    return contracted.select("node_target", "neighbour_target").toDF(
        "node", "neighbour"
    )
