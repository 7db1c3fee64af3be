import math

import numpy as np
import pytest

from shelfledger.llm import cells, neighbours, queries, vptree
from shelfledger.llm.neighbours import RELAXATION, nearest_neighbours, recall
from tests.llm.support import create_df

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(rows, query_rows, k=5):
    for query_id, query in query_rows:
        max_cosine = {}
        for vec_id, vector in rows:
            if vec_id != query_id and len(vector) == len(query):
                cosine = math.fsum(a * b for a, b in zip(query, vector)) / (
                    math.hypot(*query) * math.hypot(*vector)
                )
                max_cosine[vec_id] = max(cosine, max_cosine.get(vec_id, -2))
        for rank, vec_id in enumerate(
            sorted(max_cosine, key=lambda other_id: (-max_cosine[other_id], other_id))[
                :k
            ],
            start=1,
        ):
            yield query_id, rank, vec_id, pytest.approx(max_cosine[vec_id], abs=1e-14)


def test_unrelaxed_search_matches_brute_force(spread):
    vectors = np.random.default_rng(0).normal(size=(600, 4)).tolist()
    rows = [
        *enumerate(vectors + [vectors[10]] * 300),
        (7, vectors[7]),
        (11, vectors[20]),
    ]
    rows += [(1000, [1.0]), (1001, [-2.0])]
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        *([1.0, 1.0, 1.0, value] for value in (None, math.nan, math.inf, -math.inf)),
    ]
    vectors_df = create_df(
        spread,
        [*rows, (None, vectors[0]), *zip(range(2000, 3000, 10), invalid_vectors)],
        VECTOR_SCHEMA,
    )
    result_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 10 = 0"),
        relaxation=1,
        shard_numbers=900,
        leaf_size=8,
    )
    query_rows = [row for row in rows if row[0] % 10 == 0]
    assert sorted(map(tuple, result_df.collect())) == list(
        brute_force_neighbours(rows, query_rows)
    )


@pytest.mark.parametrize("dimensions", [3, 8, 16])
def test_relaxation_reduces_comparisons_with_high_recall(dimensions):
    points = np.random.default_rng(1).normal(size=(20_200, dimensions))
    query_vectors, points = np.split(
        points / np.linalg.norm(points, axis=1, keepdims=True), [200]
    )
    order, radii = vptree.build(points, 128)
    nearest = np.argsort(-query_vectors @ points[order].T)[:, :5]
    ground_truth = {
        (query, point)
        for query, neighbour_ids in enumerate(nearest)
        for point in neighbour_ids
    }
    *exact, exact_cost = vptree.search(points[order], radii, query_vectors, 5, 1)
    *relaxed, relaxed_cost = vptree.search(
        points[order], radii, query_vectors, 5, RELAXATION
    )
    assert set(zip(*exact)) == ground_truth
    assert len(set(zip(*relaxed)) & ground_truth) >= 0.9 * len(ground_truth)
    assert relaxed_cost < exact_cost <= len(query_vectors) * len(points)


def normalize_vectors(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize("relaxation, least_recall", [(1, 1), (RELAXATION, 0.9)])
def test_search_prunes_most_shards_for_clustered_vectors(
    spark, monkeypatch, relaxation, least_recall
):
    rng, num_shards = np.random.default_rng(2), 16
    points = normalize_vectors(
        rng.normal(size=(40, 64))[rng.integers(40, size=8000)]
        + rng.normal(0, 0.2, (8000, 64))
    )
    vectors_df = create_df(spark, list(enumerate(points.tolist())), VECTOR_SCHEMA)
    original_visits = neighbours._visits
    probe_counts = []

    def visits_spy(*args):
        blocks_df = original_visits(*args)
        probe_counts.append(
            blocks_df.selectExpr("coalesce(sum(size(asking)), 0)").first()[0]
        )
        return blocks_df

    monkeypatch.setattr(neighbours, "_visits", visits_spy)
    options = {"relaxation": relaxation, "shard_numbers": points.size // num_shards}
    actual = (
        nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 50 = 0"), **options)
        .select("query_id", "vec_id")
        .collect()
    )
    nearest = np.argsort(-points[::50] @ points.T)[:, 1:6]
    ground_truth = {
        (50 * query, point)
        for query, neighbour_ids in enumerate(nearest)
        for point in neighbour_ids
    }
    assert len(set(map(tuple, actual)) & ground_truth) >= least_recall * len(
        ground_truth
    )
    assert len(nearest) <= sum(probe_counts) < len(nearest) * num_shards / 8


@pytest.mark.parametrize("dimensions", [2, 5, 64])
def test_shards_are_balanced_and_never_pruned_within_search_radius(dimensions):
    rng = np.random.default_rng(dimensions)
    points = normalize_vectors(rng.normal(size=(6000, dimensions)))
    points[::3] = points[0]
    vantage_points = cells.order_by_nearest_neighbour(points[:100])
    nearest_cells = cells.distances_to_cells(points, vantage_points).argmin(axis=1)
    shard_map = cells.ShardMap(
        vantage_points,
        np.bincount(nearest_cells, minlength=len(vantage_points) + 1),
        20,
    )
    shard_ids = shard_map.homes(points, np.arange(-10, len(points) - 10))
    assert np.bincount(shard_ids).max() < 1.25 * len(points) / 20
    distances = vptree.cosine_to_euclidean(points[-200:] @ points.T)
    radii = np.sort(distances)[np.arange(200), rng.integers(30, size=200)]
    for shard, in_range in shard_map.within(points[-200:], radii):
        assert in_range[
            (distances[:, shard_ids == shard] <= radii[:, None]).any(axis=1)
        ].all()
    assert all(
        in_range.all()
        for _, in_range in shard_map.within(points[:5], np.full(5, np.nan))
    )


def test_empty_input_or_single_vector_returns_no_neighbours(spark):
    empty_df = create_df(spark, [], VECTOR_SCHEMA)
    single_vector_df = create_df(spark, [(0, [1.0, 2.0])], VECTOR_SCHEMA)
    for vectors_df, queries_df in (
        (empty_df, single_vector_df),
        (single_vector_df, empty_df),
        (single_vector_df, single_vector_df),
    ):
        assert nearest_neighbours(vectors_df, queries_df).collect() == []


def test_query_has_high_recall_against_brute_force(spark, test_data):
    rows = (
        queries.table(spark, f"{test_data}/sf0.1", "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    ground_truth = [
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(
            rows, [row for row in rows if row[0] % 50 == 0]
        )
    ]
    exact_df = spark.createDataFrame(ground_truth, "query_id long, vec_id long")
    assert (
        recall(queries.embedding_neighbours(spark, f"{test_data}/sf0.1"), exact_df)
        >= 0.95
    )
    assert recall(exact_df.filter("query_id = 0"), exact_df) == 5 / len(ground_truth)
