"""Vectorised construction and search of a directed proximity graph over one shard's unit vectors.

Points are inserted in batches of increasing size. Greedy search finds candidate neighbours, robust
pruning selects a directionally diverse subset, and reverse edges are added from those neighbours
(Subramanya et al., "DiskANN: fast accurate billion-point nearest neighbor search", 2019).
"""

from __future__ import annotations

import numpy as np

NO_NODE = -1

_NUM_ENTRY_POINTS = 32
_INSERT_BATCH_SIZE = 512
_PRUNE_BATCH_SIZE = 96
_EMPTY_SLOT = np.iinfo(np.int64).max

# Candidate states during pruning: eligible (0), deferred (1) or dropped (2).
_DROPPED = 2


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build an adjacency list with one row per point. The points should be in random order.

    Each row ends with an edge to the next point to keep the graph strongly connected, even when
    pruning removes all outgoing edges from a dense cluster.
    """
    edges = np.full((len(points), degree), NO_NODE, np.int32)
    n_inserted = 1
    while n_inserted < len(points):
        new_nodes = np.arange(
            n_inserted,
            min(n_inserted + min(n_inserted // 4 + 1, _INSERT_BATCH_SIZE), len(points)),
        )
        candidates = beam_search(
            points[:n_inserted], edges[:n_inserted], points[new_nodes], beam_width
        )
        _prune_and_set_edges(points, edges, new_nodes, candidates, alpha)
        _add_reverse_edges(points, edges, new_nodes, alpha)
        n_inserted += len(new_nodes)
    successors = np.roll(np.arange(len(points), dtype=np.int32), -1)[:, None]
    is_linked = (edges == successors).any(axis=1, keepdims=True)
    return np.hstack([edges, np.where(is_linked, NO_NODE, successors)])


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the `beam_width` nearest visited nodes for each query, sorted by distance.

    Each step expands the nearest unexpanded node in the beam. A beam slot packs the distance,
    node id and expanded flag into one sortable integer.
    """
    is_visited = np.zeros((len(queries), len(points) + 1), bool)
    is_visited[:, NO_NODE] = True
    beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
    active = np.arange(len(queries))
    candidates = np.tile(
        np.arange(min(_NUM_ENTRY_POINTS, len(points))), (len(queries), 1)
    )
    while len(active):
        flat_indices = active[:, None] * is_visited.shape[1] + candidates
        unvisited = np.flatnonzero(~is_visited.take(flat_indices))
        is_visited.put(flat_indices.take(unvisited), True)
        nodes = candidates.take(unvisited)
        deltas = points.take(nodes, axis=0)
        deltas -= queries.take(active[unvisited // candidates.shape[1]], axis=0)
        distances = (
            np.einsum("ij,ij->i", deltas, deltas).view(np.int32).astype(np.int64)
        )
        new_slots = np.full(candidates.shape, _EMPTY_SLOT)
        new_slots.put(unvisited, distances << 32 | nodes << 1)
        best = np.sort(np.hstack([beams[active], new_slots]), axis=1)[:, :beam_width]

        nearest_unexpanded = np.arange(len(active)), (best & 1).argmin(axis=1)
        selected = best[nearest_unexpanded]
        best[nearest_unexpanded] |= 1
        beams[active] = best
        active = active[selected & 1 == 0]
        selected = selected[selected & 1 == 0]
        candidates = edges[selected.astype(np.int32) >> 1]
    return beams.astype(np.int32) >> 1


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to `degree` neighbours from each node's candidates, nearest first.

    A candidate that is `alpha` times closer to a selected neighbour than to the node is dropped,
    since it is reachable through that neighbour. A candidate that is closer by a smaller factor
    is deferred until no eligible candidates remain.
    """
    deltas = points.take(candidates, axis=0)
    deltas -= points[nodes, None]
    sq_distances = np.einsum("ijk,ijk->ij", deltas, deltas)
    # Each candidate's squared distance to every other one, minus its squared distance to the node.
    sq_distance_diffs = deltas @ (-2 * deltas).transpose(0, 2, 1)
    sq_distance_diffs += sq_distances[:, :, None]
    is_occluded = sq_distance_diffs < (alpha**-2 - 1) * sq_distances[:, None, :]
    state_updates = (sq_distance_diffs < 0).view(np.uint8) + is_occluded

    rows = np.arange(len(nodes))
    distance_ranks = sq_distances.argsort().argsort().astype(np.int32)
    states = np.where(candidates == NO_NODE, _DROPPED, 0).astype(np.uint8)
    selected = np.empty((len(nodes), degree), np.int32)
    for slot in range(degree):
        best = (states * np.int32(candidates.shape[1]) + distance_ranks).argmin(axis=1)
        selected[:, slot] = np.where(
            states[rows, best] == _DROPPED, NO_NODE, candidates[rows, best]
        )
        np.maximum(states, state_updates[rows, best], out=states)
        states[rows, best] = _DROPPED
    return selected


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, new_nodes: np.ndarray, alpha: float
) -> None:
    """Add reverse edges to the new nodes and prune neighbours that exceed the maximum degree."""
    degree = edges.shape[1]
    rows, columns = np.nonzero(edges[new_nodes] != NO_NODE)
    order = edges[new_nodes[rows], columns].argsort(kind="stable")
    sources = new_nodes[rows[order]]
    targets = edges[new_nodes[rows], columns][order]
    batch_ids, slots = np.divmod(
        np.arange(len(targets)) - targets.searchsorted(targets), degree
    )
    for batch_id in np.unique(batch_ids):
        nodes, node_indices = np.unique(
            targets[batch_ids == batch_id], return_inverse=True
        )
        incoming = np.full((len(nodes), degree), NO_NODE, np.int32)
        incoming[node_indices, slots[batch_ids == batch_id]] = sources[
            batch_ids == batch_id
        ]
        merged = -np.sort(-np.hstack([edges[nodes], incoming]), axis=1)
        edges[nodes], out_degrees = merged[:, :degree], (merged != NO_NODE).sum(axis=1)
        overflow_rows = out_degrees.argsort()[np.count_nonzero(out_degrees <= degree) :]
        _prune_and_set_edges(
            points, edges, nodes[overflow_rows], merged[overflow_rows], alpha
        )


def _prune_and_set_edges(
    points: np.ndarray,
    edges: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    alpha: float,
) -> None:
    """Prune candidates and update `edges`, in batches whose distances fit in the CPU cache."""
    for start in range(0, len(nodes), _PRUNE_BATCH_SIZE):
        batch_nodes, batch_candidates = (
            rows[start : start + _PRUNE_BATCH_SIZE] for rows in (nodes, candidates)
        )
        batch_candidates = batch_candidates[
            :, (batch_candidates != NO_NODE).any(axis=0)
        ]
        edges[batch_nodes] = robust_prune(
            points, batch_nodes, batch_candidates, edges.shape[1], alpha
        )
