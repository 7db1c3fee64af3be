"""Assign vectors to shards and find the shards that may contain their neighbours.

Each vector belongs to the Voronoi cell of its nearest vantage point. Cells are ordered so that nearby cells are
adjacent, then range-partitioned into equal-sized shards. A vector's position within its cell is a hash of its id, so
a skewed cell is spread across many shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from shelfledger.llm import arrays, vptree


def order_by_nearest_neighbour(unit_vectors: np.ndarray) -> np.ndarray:
    """Deduplicate unit vectors and order them greedily, so each is followed by its nearest unvisited neighbour."""
    unit_vectors = np.unique(unit_vectors, axis=0)
    order = [0]
    visited_penalty = np.zeros(len(unit_vectors))
    while len(order) < len(unit_vectors):
        visited_penalty[order[-1]] = np.inf
        order.append(
            np.argmax(unit_vectors @ unit_vectors[order[-1]] - visited_penalty)
        )
    return unit_vectors[order]


def distances_to_cells(
    unit_vectors: np.ndarray, vantage_points: np.ndarray
) -> np.ndarray:
    """Return the distance from each unit vector to each cell's vantage point.

    The last column is a fallback cell for vectors whose dimension differs from that of the vantage points.
    """
    distances = np.full((len(unit_vectors), len(vantage_points) + 1), np.inf)
    if unit_vectors.shape[1] == vantage_points.shape[1]:
        distances[:, :-1] = vptree.cosine_to_euclidean(unit_vectors @ vantage_points.T)
    else:
        distances[:, -1] = 0
    return distances


class ShardMap:
    """Range-partitions cells into `shards` by size. Sizes affect only load balancing, so estimates are sufficient."""

    def __init__(self, vantage_points: np.ndarray, sizes: np.ndarray, shards: int):
        self.vantage_points = vantage_points
        self.sizes = np.maximum(sizes, 1)
        self.shards = shards
        self.offsets = arrays.lengths_to_offsets(self.sizes)
        self.capacity = -(-self.offsets[-1] // shards)

    def homes(self, unit_vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the shard assigned to each unit vector."""
        cell_ids = distances_to_cells(unit_vectors, self.vantage_points).argmin(axis=1)
        offsets_in_cell = arrays.mix64(ids.astype(np.uint64)) % self.sizes[
            cell_ids
        ].astype(np.uint64)
        return (
            self.offsets[cell_ids] + offsets_in_cell.astype(np.int64)
        ) // self.capacity

    def within(
        self, unit_vectors: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each shard with a mask of the query vectors that may have a neighbour in it within their radius.

        A NaN radius is unbounded. A point in another cell is no farther from that cell's vantage point than from the
        query's vantage point. By the triangle inequality, its distance to the query is therefore at least half the
        difference between the query's distances to those two vantage points.
        """
        distances = distances_to_cells(unit_vectors, self.vantage_points)
        lower_bounds = (
            distances - distances.min(axis=1, keepdims=True)
        ) / 2 - vptree.PRUNING_TOLERANCE
        is_candidate = np.isfinite(lower_bounds) & ~(lower_bounds > radii[:, None])
        for shard in range(self.shards):
            shard_bounds = shard * self.capacity, (shard + 1) * self.capacity - 1
            first_cell, last_cell = (
                np.searchsorted(self.offsets, shard_bounds, side="right") - 1
            )
            yield shard, is_candidate[:, first_cell : last_cell + 1].any(axis=1)
