"""Scan a slice of an inverted list for a batch of queries, pruning candidates early by partial distance.

After a random rotation, the first d of D dimensions account for about d / D of any squared distance. A candidate is
pruned as soon as its partial distance is too large for a nearest neighbour. See Gao and Long, "High-Dimensional
Approximate Nearest Neighbor Search: with Reliable and Efficient Distance Comparison Operations", SIGMOD 2023.

Inner product search is reduced to distance search on the unit sphere: vectors are divided by the maximum norm and
padded to unit length with an extra dimension, while queries are normalised and have 0 in that dimension.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Absorbs float32 rounding error in distances, so that it never affects which candidate is selected.
_TOLERANCE = 1e-5

# Below this fraction of active pairs, computing distances per pair is faster than a matrix product.
_SPARSE_THRESHOLD = 0.03
_PAIR_BATCH_SIZE = 4096


def norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=1)


@dataclass(frozen=True)
class SphereTransform:
    """Maps vectors of size ``dimensions`` and norm at most ``max_norm`` onto the rotated unit sphere."""

    max_norm: float
    rotation: np.ndarray
    block_dimensions: int

    @classmethod
    def random(
        cls, dimensions: int, max_norm: float, block_dimensions: int, seed: int
    ) -> SphereTransform:
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal(
                (dimensions + 1, dimensions + 1)
            )
        )
        return cls(max_norm, rotation, block_dimensions)

    @property
    def dimensions(self) -> int:
        return len(self.rotation) - 1

    def place_vectors(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.max_norm
        padding = np.sqrt(np.maximum(1 - norms(scaled) ** 2, 0))
        return (np.column_stack([scaled, padding]) @ self.rotation).astype(np.float32)

    def place_queries(self, queries: np.ndarray) -> np.ndarray:
        return (queries / norms(queries)[:, None] @ self.rotation[:-1]).astype(
            np.float32
        )

    def column_blocks(self, points: np.ndarray) -> list[np.ndarray]:
        blocks = np.array_split(
            points, max(len(self.rotation) // self.block_dimensions, 1), axis=1
        )
        return [np.ascontiguousarray(block) for block in blocks]


class IndexSlice(NamedTuple):
    """Rows of one inverted list, sorted by id. ``earlier_copies`` counts each vector's preceding duplicates."""

    ids: np.ndarray
    earlier_copies: np.ndarray
    vectors: np.ndarray
    blocks: list[np.ndarray]


def prune_candidate_pairs(
    query_blocks: list[np.ndarray],
    candidate_blocks: list[np.ndarray],
    radii: np.ndarray,
    confidence: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate index and squared distance of each unpruned pair within the query's radius.

    After d dimensions, a pair is pruned if its partial distance exceeds ``radius * d / D`` by the factor
    ``(1 + confidence / sqrt(d)) ** 2``. The probability of missing a true neighbour decays exponentially with the
    square of ``confidence``. At infinity, only pairs already outside the radius are pruned.
    """
    total_dims = sum(block.shape[1] for block in candidate_blocks)
    cumulative_dims = np.cumsum([block.shape[1] for block in candidate_blocks]).tolist()
    thresholds = [
        radii * min(d / total_dims * (1 + confidence / math.sqrt(d)) ** 2, 1.0)
        for d in cumulative_dims
    ]
    steps = zip(query_blocks, candidate_blocks, thresholds)

    partial_distances = np.zeros((len(radii), len(candidate_blocks[0])), np.float32)
    is_active = np.ones(partial_distances.shape, bool)
    for queries, candidates, threshold in steps:
        partial_distances += (-2 * queries) @ candidates.T
        partial_distances += np.square(queries).sum(axis=1)[:, None]
        partial_distances += np.square(candidates).sum(axis=1)
        is_active &= partial_distances <= threshold.astype(np.float32)[:, None]
        if np.count_nonzero(is_active) <= _SPARSE_THRESHOLD * is_active.size:
            break

    rows, columns = np.nonzero(is_active)
    distances = partial_distances[rows, columns]
    for queries, candidates, threshold in steps:
        distances += np.square(queries[rows] - candidates[columns]).sum(axis=1)
        passed = distances <= threshold[rows]
        rows = rows[passed]
        columns = columns[passed]
        distances = distances[passed]
    return rows, columns, distances


def scan_slice(
    transform: SphereTransform,
    index_slice: IndexSlice,
    query_ids: np.ndarray,
    queries: np.ndarray,
    min_scores: np.ndarray,
    k: int,
    confidence: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's top ``k`` vectors in the slice that reach its minimum score, excluding self-matches.

    Returns arrays of query row indices, vector ids and scores.
    """
    # Ties go to the smaller id, so only the first k + 1 identical vectors can qualify (one may be the query itself).
    eligible = np.flatnonzero(index_slice.earlier_copies <= k)
    radii = 2 - 2 * min_scores / (norms(queries) * transform.max_norm) + _TOLERANCE
    query_blocks = transform.column_blocks(transform.place_queries(queries))
    rows, columns, distances = prune_candidate_pairs(
        query_blocks, [b[eligible] for b in index_slice.blocks], radii, confidence
    )

    if len(eligible) > k and len(rows) > k * len(query_ids):
        distance_matrix = np.full((len(query_ids), len(eligible)), np.inf, np.float32)
        distance_matrix[rows, columns] = distances
        distance_matrix.partition(k, axis=1)
        within_cutoff = distances <= distance_matrix[rows, k] + _TOLERANCE
        rows = rows[within_cutoff]
        columns = columns[within_cutoff]
    columns = eligible[columns]

    scores = np.empty(len(rows))
    for start in range(0, len(rows), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        # Sum strictly left to right so that identical vectors get identical scores regardless of position.
        scores[batch] = np.cumsum(
            queries[rows[batch]] * index_slice.vectors[columns[batch]], axis=1
        )[:, -1]
    valid = np.flatnonzero(
        (index_slice.ids[columns] != query_ids[rows]) & (scores >= min_scores[rows])
    )
    ranked = valid[np.lexsort((columns[valid], -scores[valid], rows[valid]))]
    top_k = ranked[
        np.arange(len(ranked)) - np.searchsorted(rows[ranked], rows[ranked]) < k
    ]
    return rows[top_k], index_slice.ids[columns[top_k]], scores[top_k]
