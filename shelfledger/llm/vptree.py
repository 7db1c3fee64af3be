"""Vantage-point tree (Yianilos 1993) for batched nearest-neighbour search over unit vectors.

The tree is stored implicitly in the order of its points. Each node is an index range containing the vantage point,
then the nearer half of the remaining points, then the farther half. For unit vectors, Euclidean distance gives the
same neighbour ranking as cosine similarity and satisfies the triangle inequality.
"""

from __future__ import annotations

import numpy as np

# Treat similarities within this tolerance as ties, since floating-point rounding varies between matrix products.
_TIE_TOLERANCE = 1e-12
# Allowance for the error that the same rounding can cause in distances near zero.
PRUNING_TOLERANCE = 1e-6


def _split_index(start: int, end: int) -> int:
    return (start + 1 + end) // 2


def cosine_to_euclidean(similarities: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * similarities, 0))


def build(points: np.ndarray, leaf_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Build the tree and return the point permutation and the split radius at each vantage point (NaN in leaves)."""
    order = np.arange(len(points))
    radii = np.full(len(points), np.nan)
    stack = [(0, len(points))]
    while stack:
        start, end = stack.pop()
        if end - start > max(leaf_size, 2):
            # Pick the point farthest from the parent's vantage point: boundary points give a good spread of distances.
            order[[start, end - 1]] = order[[end - 1, start]]
            remaining_idx = order[start + 1 : end]
            distances = cosine_to_euclidean(
                points[remaining_idx] @ points[order[start]]
            )
            sort_idx = np.argsort(distances, kind="stable")
            mid = _split_index(start, end)
            order[start + 1 : end], radii[start] = (
                remaining_idx[sort_idx],
                distances[sort_idx[mid - start - 1]],
            )
            stack += [(start + 1, mid), (mid, end)]
    return order, radii


def search(
    points: np.ndarray,
    radii: np.ndarray,
    queries: np.ndarray,
    k: int,
    relaxation: float,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Find each query's `k` nearest neighbours, including ties. Returns (query indices, point indices, comparison count).

    The distance to a node's split boundary is a lower bound on the distance to any point on the far side. That
    subtree is pruned if the bound times `relaxation` exceeds the current k-th nearest distance, so a `relaxation`
    of 1 gives exact results.
    """
    top_k, candidates, num_comparisons = np.full((len(queries), k), -np.inf), [], 0

    def update_top_k(start: int, end: int, query_idx: np.ndarray) -> np.ndarray:
        nonlocal num_comparisons
        similarities = queries[query_idx] @ points[start:end].T
        num_comparisons += similarities.size
        has_candidate = similarities.max(axis=1) >= top_k[query_idx, 0] - _TIE_TOLERANCE
        update_idx, new_similarities = (
            query_idx[has_candidate],
            similarities[has_candidate],
        )
        top_k[update_idx] = np.partition(
            np.hstack([top_k[update_idx], new_similarities]), -k, axis=1
        )[:, -k:]
        rows, columns = np.nonzero(
            new_similarities >= top_k[update_idx, :1] - _TIE_TOLERANCE
        )
        candidates.append(
            (update_idx[rows], start + columns, new_similarities[rows, columns])
        )
        return similarities

    def visit(
        start: int,
        end: int,
        query_idx: np.ndarray,
        on_greedy_path: np.ndarray,
        backtracking: bool,
    ) -> None:
        if not len(query_idx):
            return
        is_leaf = np.isnan(radii[start])
        update_top_k(
            start,
            end if is_leaf else start + 1,
            query_idx[on_greedy_path != backtracking],
        )
        if not is_leaf:
            signed_distance = (
                cosine_to_euclidean(queries[query_idx] @ points[start]) - radii[start]
            )
            mid = _split_index(start, end)
            for child, is_near_side in (
                ((start + 1, mid), signed_distance < 0),
                ((mid, end), signed_distance >= 0),
            ):
                within_bound = (
                    np.abs(signed_distance) - PRUNING_TOLERANCE
                ) * relaxation <= cosine_to_euclidean(top_k[query_idx, 0])
                should_visit = is_near_side | (within_bound & backtracking)
                visit(
                    *child,
                    query_idx[should_visit],
                    (on_greedy_path & is_near_side)[should_visit],
                    backtracking,
                )

    # Descend greedily to each query's leaf first, so the backtracking pass starts with a tight pruning bound.
    for backtracking in (False, True):
        visit(
            0,
            len(points),
            np.arange(len(queries)),
            np.ones(len(queries), bool),
            backtracking,
        )
    query_idx, point_idx, similarities = map(np.concatenate, zip(*candidates))
    in_top_k = similarities >= top_k[query_idx, 0] - _TIE_TOLERANCE
    return query_idx[in_top_k], point_idx[in_top_k], num_comparisons
