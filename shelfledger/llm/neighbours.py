"""Cosine k-nearest-neighbour search, using one vantage-point tree (VP-tree) per shard.

Vectors are sharded by proximity. Each query first searches its primary shard to get an upper bound on neighbour
distance, then searches only the shards that the triangle inequality cannot prune. Queries are shuffled in blocks, and
each shard returns its local top k. A task holds one tree and one block in memory, regardless of either input's size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnull,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from shelfledger.llm import arrays, cells, vptree
from shelfledger.llm.corpus import checkpoint_to_storage
from shelfledger.session import release, get_shuffle_partitions

NUM_NEIGHBOURS = 5
RELAXATION = 2.0

# Target number of vector components per shard and per query block.
FLOATS_PER_SHARD = 2_000_000
FLOATS_PER_BLOCK = 250_000

LEAF_SIZE = 128

# Below this shard size, merge overhead outweighs the extra parallelism.
_SMALL_SHARD_ROWS = 2_000

# Size of the sample used to shard the vectors. Reduced if its total components would exceed `FLOATS_PER_SHARD`.
NUM_VANTAGE_POINTS = 1_024

# Caps the size of the distance matrix between a block of low-dimensional vectors and the vantage points.
_BLOCK_ROWS = 4_000

# Maps a batch of queries and their unit vectors to (shard, mask of the queries routed to it) pairs.
QueryRouter = Callable[[pa.RecordBatch, np.ndarray], Iterator[tuple[int, np.ndarray]]]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = NUM_NEIGHBOURS,
    *,
    relaxation: float = RELAXATION,
    shard_numbers: int = FLOATS_PER_SHARD,
    leaf_size: int = LEAF_SIZE,
    vantage_points: int = NUM_VANTAGE_POINTS,
) -> DataFrame:
    """Return each query's `k` nearest vectors as `query_id`, 1-based `rank`, `vec_id` and cosine similarity `score`.

    Both inputs need `vec_id` and `embedding` columns. `relaxation` trades recall for speed; 1 gives exact results.
    Scores always use double precision, and ties are broken by the lower id. A query never matches its own id. Shard
    boundaries come from a sample of at most `vantage_points` vectors, but all vectors are indexed.

    Rows with a null id are ignored, as are vectors that are null, empty, zero or contain a null or non-finite
    component. Only vectors of the same dimension are compared. Duplicate ids are deduplicated, keeping the best score.
    The result is empty if either input is empty.
    """
    if k < 1 or relaxation < 1:
        raise ValueError(
            f"k and the relaxation are at least 1, not {k} and {relaxation}"
        )
    vectors = _filter_valid_vectors(vectors)
    shard_map = _build_shard_map(vectors, shard_numbers, vantage_points)

    def build_tree(shard: pa.Table) -> pa.Table:
        return _build_shard_tree(shard, leaf_size)

    sharded_vectors = _assign_shards(vectors, shard_map).repartitionById(
        shard_map.shards, "shard"
    )
    tree_schema = "shard int, dimensions int, ids array<array<long>>, numbers binary, radii binary"
    trees = checkpoint_to_storage(
        sharded_vectors.groupBy("shard", "dimensions").applyInArrow(
            build_tree, tree_schema
        )
    )

    def search_shards(query_blocks: DataFrame) -> DataFrame:
        search_input = trees.unionByName(
            query_blocks, allowMissingColumns=True
        ).repartitionById(shard_map.shards, "shard")
        return search_input.sortWithinPartitions(
            "dimensions", isnull("radii")
        ).mapInArrow(
            partial(_search_shard, k=k, relaxation=relaxation),
            "query_id long, vec_id long, score double",
        )

    sharded_queries = checkpoint_to_storage(
        _assign_shards(_filter_valid_vectors(queries), shard_map)
    )
    primary_matches = checkpoint_to_storage(
        _rank_neighbours(
            search_shards(_visits(sharded_queries, _route_to_primary_shard)), k
        )
    )
    kth_scores = primary_matches.filter(col("rank") == k).selectExpr(
        "query_id as vec_id", "score as floor"
    )
    secondary_router = partial(
        _route_to_other_shards, shard_map=shard_map, relaxation=relaxation
    )
    secondary_matches = search_shards(
        _visits(sharded_queries.join(kth_scores, "vec_id", "left"), secondary_router)
    )
    nearest = checkpoint_to_storage(
        _rank_neighbours(primary_matches.drop("rank").unionByName(secondary_matches), k)
    )
    release(trees, sharded_queries, primary_matches)
    return nearest


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of `exact` neighbours that also appear in `approximate`, or 1 if `exact` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(join_keys).join(
        approximate.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    total, hits = joined.agg(count("*"), count("hit")).first()
    return hits / total if total else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.selectExpr(
        "cast(vec_id as bigint) as vec_id",
        "cast(embedding as array<double>) as embedding",
    )
    vectors = vectors.withColumn("dimensions", F.size("embedding"))
    # Spark orders NaN above infinity, so the upper bound excludes both.
    return vectors.filter(
        """vec_id is not null and size(array_compact(embedding)) = dimensions
        and array_min(embedding) > double('-inf') and array_max(embedding) < double('inf')
        and (array_min(embedding) < 0 or array_max(embedding) > 0)"""
    )


def _to_scaled_matrix(embeddings: arrays.RaggedArray) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two to avoid overflow without changing cosines."""
    matrix = embeddings.values.reshape(len(embeddings.lengths), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / _norms(matrix)[:, None]


def _iter_matrix_blocks(
    batches: arrays.Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield blocks of rows with the same dimension, each with its matrix from `_to_scaled_matrix`."""
    for batch in batches:
        lengths = batch["dimensions"].to_numpy()
        for dimensions in np.unique(lengths):
            group, block_size = batch.filter(lengths == dimensions), np.clip(
                FLOATS_PER_BLOCK // dimensions, 1, _BLOCK_ROWS
            )
            for block in (
                group[start : start + block_size]
                for start in range(0, len(group), block_size)
            ):
                yield block, _to_scaled_matrix(
                    arrays.to_ragged_numbers(block["embedding"])
                )


def _build_shard_map(
    vectors: DataFrame, shard_numbers: int, vantage_points: int
) -> cells.ShardMap:
    """Sample vantage points and compute their cell sizes. Only the sample and sizes are collected to the driver."""
    num_rows, num_floats, max_dimensions = vectors.agg(
        count("*"), F.sum("dimensions"), F.max("dimensions")
    ).first()
    parallelism = min(
        get_shuffle_partitions(vectors.sparkSession), num_rows // _SMALL_SHARD_ROWS
    )
    num_shards = max(1, parallelism, math.ceil((num_floats or 0) / shard_numbers))
    points = _sample_vantage_points(
        vectors,
        num_rows,
        max(1, min(vantage_points, FLOATS_PER_SHARD // (max_dimensions or 1))),
    )

    def count_floats_per_cell(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
        for _, matrix in _iter_matrix_blocks(batches):
            cell_ids, counts = np.unique(
                cells.distances_to_cells(_l2_normalize(matrix), points).argmin(axis=1),
                return_counts=True,
            )
            yield pa.record_batch(
                {"cell": cell_ids, "numbers": counts * matrix.shape[1]}
            )

    cell_sizes = np.zeros(len(points) + 1, np.int64)
    for cell, size in (
        vectors.mapInArrow(count_floats_per_cell, "cell long, numbers long")
        .groupBy("cell")
        .sum("numbers")
        .collect()
    ):
        cell_sizes[cell] = size
    return cells.ShardMap(points, cell_sizes, num_shards)


def _sample_vantage_points(
    vectors: DataFrame, rows: int, sample_size: int
) -> np.ndarray:
    """Sample vectors by id hash and return those with the sample's most common dimension as vantage points."""
    id_hash = xxhash64("vec_id")
    sample = vectors.filter(pmod(id_hash, lit(max(1, rows // (2 * sample_size)))) == 0)
    sample = sample.orderBy(id_hash, "embedding").limit(sample_size).toArrow()
    if not len(sample):
        return np.zeros((0, 0))
    lengths = sample["dimensions"].to_numpy()
    selected = sample.filter(lengths == np.bincount(lengths).argmax())
    return cells.order_by_nearest_neighbour(
        _l2_normalize(
            _to_scaled_matrix(arrays.to_ragged_numbers(selected["embedding"]))
        )
    )


def _assign_shards(vectors: DataFrame, shard_map: cells.ShardMap) -> DataFrame:
    def add_shard_column(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
        for block, matrix in _iter_matrix_blocks(batches):
            primary_shards = shard_map.homes(
                _l2_normalize(matrix), block["vec_id"].to_numpy()
            )
            yield block.append_column("shard", pa.array(primary_shards, pa.int32()))

    return vectors.mapInArrow(
        add_shard_column,
        "vec_id long, embedding array<double>, dimensions int, shard int",
    )


def _build_shard_tree(shard: pa.Table, leaf_size: int) -> pa.Table:
    """Serialise the shard's VP-tree as one row: distinct vectors in tree order, each with its ids sorted ascending."""
    points, point_idx = np.unique(
        _to_scaled_matrix(arrays.to_ragged_numbers(shard["embedding"])),
        axis=0,
        return_inverse=True,
    )
    order, radii = vptree.build(_l2_normalize(points), leaf_size)
    tree_idx, ids = np.unique(
        np.column_stack([np.argsort(order)[point_idx], shard["vec_id"].to_numpy()]),
        axis=0,
    ).T
    ids = pa.ListArray.from_arrays(
        [0, len(points)], arrays.from_row_ids(ids, tree_idx, len(points)).as_lists()
    )
    keys = {name: shard[name][:1] for name in ("shard", "dimensions")}
    return pa.table(
        {
            **keys,
            "ids": ids,
            "numbers": [points[order].tobytes()],
            "radii": [radii.tobytes()],
        }
    )


def _visits(asking: DataFrame, route: QueryRouter) -> DataFrame:
    """Pack queries into blocks keyed by target shard, grouping by primary shard as those queries route similarly."""

    def pack_queries(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
        for block, matrix in _iter_matrix_blocks(batches):
            ids = block["vec_id"].to_numpy()
            dimensions = block["dimensions"][:1]
            for shard, mask in route(block, _l2_normalize(matrix)):
                if mask.any():
                    keys = {
                        "shard": pa.array([shard], pa.int32()),
                        "dimensions": dimensions,
                    }
                    yield pa.record_batch(
                        {
                            **keys,
                            "asking": [ids[mask]],
                            "numbers": [matrix[mask].tobytes()],
                        }
                    )

    clustered = asking.hint("rebalance", "shard").sortWithinPartitions("shard")
    return clustered.mapInArrow(
        pack_queries, "shard int, dimensions int, asking array<long>, numbers binary"
    )


def _route_to_primary_shard(
    queries: pa.RecordBatch, units: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    primary_shards = queries["shard"].to_numpy()
    return ((shard, primary_shards == shard) for shard in np.unique(primary_shards))


def _route_to_other_shards(
    queries: pa.RecordBatch,
    units: np.ndarray,
    shard_map: cells.ShardMap,
    relaxation: float,
) -> Iterator[tuple[int, np.ndarray]]:
    """Route each query to the other shards that could beat its k-th best score, `floor`.

    `floor` is null if the primary shard returned fewer than k neighbours.
    """
    primary_shards = queries["shard"].to_numpy()
    kth_scores = queries["floor"].to_numpy(zero_copy_only=False)
    candidate_shards = shard_map.within(
        units, vptree.cosine_to_euclidean(kth_scores) / relaxation
    )
    return (
        (shard, in_range & (primary_shards != shard))
        for shard, in_range in candidate_shards
    )


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    best_scores = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_shard(
    batches: arrays.Batches, k: int, relaxation: float
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` in this shard. Each tree row must precede the query blocks of the same dimension."""
    points = np.zeros((0, 0))
    for row in (
        batch[index : index + 1] for batch in batches for index in range(len(batch))
    ):
        matrix = np.frombuffer(row["numbers"][0].as_py()).reshape(
            -1, row["dimensions"][0].as_py()
        )
        if row["radii"][0].is_valid:
            points, norms, radii = (
                matrix,
                _norms(matrix),
                np.frombuffer(row["radii"][0].as_py()),
            )
            unit_vectors = points / norms[:, None]
            ids = arrays.to_ragged_numbers(row["ids"].flatten())
            # Over-fetch, because the nearest points may map only to the query's own id or to duplicate ids.
            num_candidates = min(
                len(points),
                (k + 1) * np.unique(ids.values, return_counts=True)[1].max(),
            )
        elif matrix.shape[1] == points.shape[1]:
            query_norms = _norms(matrix)
            query_idx, point_idx, _ = vptree.search(
                unit_vectors,
                radii,
                matrix / query_norms[:, None],
                num_candidates,
                relaxation,
            )
            chunks = arrays.split_by_weight(
                np.full(len(query_idx), matrix.shape[1]), FLOATS_PER_BLOCK
            )
            dot_products = np.concatenate(
                [
                    (matrix[query_idx[chunk]] * points[point_idx[chunk]]).sum(axis=1)
                    for chunk in chunks
                ]
            )
            scores = dot_products / (query_norms[query_idx] * norms[point_idx])
            lowest_ids = arrays.gather_spans(
                ids.values,
                ids.offsets[point_idx],
                np.minimum(ids.lengths[point_idx], k + 1),
            )
            yield _select_top_k(
                row["asking"].flatten().to_numpy()[query_idx], lowest_ids, scores, k
            )


def _select_top_k(
    query_ids: np.ndarray, vec_ids: arrays.RaggedArray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return each query's top `k` distinct ids, excluding its own, from (query id, ids of one point, score) rows."""
    query_ids = query_ids[vec_ids.owners]
    scores = scores[vec_ids.owners]
    vec_ids = vec_ids.values
    indices = np.lexsort((-scores, vec_ids, query_ids))
    indices = indices[
        arrays.run_start_mask(query_ids[indices], vec_ids[indices])
        & (query_ids != vec_ids)[indices]
    ]
    indices = indices[np.lexsort((-scores[indices], query_ids[indices]))]
    indices = indices[
        arrays.concat_ranges(0, arrays.find_runs(query_ids[indices])[1]) < k
    ]
    return pa.record_batch(
        {
            "query_id": query_ids[indices],
            "vec_id": vec_ids[indices],
            "score": scores[indices],
        }
    )
