"""Compare the generic operators with brute-force results, lowering thresholds so small inputs hit the hot-key paths."""

import math
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from shelfledger.functions.columns import differs
from shelfledger.operators import (
    bindings,
    changes,
    clustering,
    dedupe,
    graph,
    matrix,
    neighbors,
    nesting,
    sequencing,
)
from shelfledger.operators.rejects import split_rejects
from tests.support import assert_converged_clusters, frame, rows


def random_skewed_key(rng, num_cold_keys):
    return (
        "hot"
        if rng.random() < 0.5
        else rng.choice([None, *map(str, range(num_cold_keys))])
    )


def test_split_rejects_keeps_every_row_and_reports_first_failed_check(spark):
    df = frame(spark, [(1,), (-1,), (-2,), (4,), (None,)], "x int")
    accepted_df, rejected_df = split_rejects(
        df, {"negative": "x < 0", "even": "x % 2 = 0"}
    )
    assert rows(accepted_df) == [(None,), (1,)]
    assert rows(rejected_df) == [(-2, "negative"), (-1, "negative"), (4, "even")]


def test_deduplication_keeps_entire_row_including_nulls(spark):
    versions_df = frame(
        spark,
        [("k", "old", 1), ("k", None, 2), (None, "x", 3)],
        "key string, value string, seq int",
    )
    latest_df = dedupe.keep_last(versions_df, "key", versions=F.count("*"))
    assert rows(latest_df) == [(None, "x", 3, 1), ("k", None, 2, 2)]
    assert rows(dedupe.keep_first(versions_df, "key"), "value") == [("old",), ("x",)]
    assert rows(dedupe.superseded(versions_df, latest_df), "seq", "reason") == [
        (1, "superseded")
    ]


def test_nest_children_orders_children_and_ignores_orphans(spread):
    parents_df = frame(spread, [("a",), ("b",)], "id string")
    child_rows = [("a", "y", 3), ("a", None, 2), ("a", "y", 1), ("?", "z", 4)]
    children_df = frame(spread, child_rows, "id string, v string, n int")
    assert rows(
        nesting.nest_children(parents_df, children_df, "id", "all", "v", "n")
    ) == [("a", ["y", None, "y"]), ("b", [])]


def test_applying_diff_leaves_no_pending_changes(spread):
    rng = Random(1)

    def make_random_df(keys):
        records = [
            (key, rng.choice([None, "a", "b"]), rng.choice([None, 1])) for key in keys
        ]
        return frame(spread, records, "key int, name string, size int")

    source_df = make_random_df(range(60))
    target_df = make_random_df(range(30, 90))
    comparators = {"name": differs, "size": differs}
    applied_df = changes.apply_changes(
        target_df,
        changes.diff(source_df, target_df, "key", comparators),
        "key",
        list(comparators),
    )
    updated_df = applied_df.select(target_df.columns)
    assert rows(updated_df) == rows(source_df.union(target_df.filter("key >= 60")))
    assert rows(
        changes.diff(source_df, updated_df, "key", comparators)
        .select("action")
        .distinct()
    ) == [("keep",)]


def test_put_upserts_entire_rows(spark):
    target_df = frame(spark, [("b", 9), ("c", 3)], "key string, value int")
    incoming_df = frame(spark, [("a", 1), ("b", None)], "key string, value int")
    assert rows(changes.put(target_df, incoming_df, "key")) == [
        ("a", 1, "added"),
        ("b", None, "replaced"),
        ("c", 3, "kept"),
    ]


def test_row_numbers_follow_code_point_order_across_partitions(spread):
    names = [f"{prefix}{n}" for prefix in ("a", "B", "～", "😀") for n in range(100)]
    shuffled_df = frame(
        spread, [(name,) for name in Random(2).sample(names, len(names))], "name string"
    ).repartition(5)
    assert rows(
        sequencing.with_row_number(shuffled_df, "name"), "position", "name"
    ) == list(enumerate(sorted(names)))


def test_running_totals_handle_groups_spanning_partitions(spread):
    rng = Random(3)
    entries = [
        (random_skewed_key(rng, 9), seq, rng.choice([None, -5, 1, 20]))
        for seq in range(500)
    ]
    expected = []
    preceding_amounts = defaultdict(list)
    for key, seq, amount in reversed(entries):
        amounts = [value for value in preceding_amounts[key] if value is not None]
        expected.append(
            (
                seq,
                sum(amounts) if amounts else None,
                len(preceding_amounts[key]) or None,
            )
        )
        preceding_amounts[key].append(amount)
    df = frame(spread, entries, "key string, seq int, amount int")
    totals_df = sequencing.preceding(
        df, "key", desc("seq"), total=(F.sum, "amount"), count=(F.sum, "1")
    )
    assert rows(totals_df, "seq", "total", "count") == expected[::-1]


@pytest.mark.parametrize("part_rows", [1000, 100, 7])
def test_prior_bindings_are_independent_of_chunk_size(spread, part_rows):
    rng = Random(part_rows)

    def random_state():
        return [rng.choice([None, "a", "b", "c"]), rng.choice([None, "x", "y"])]

    events = []
    expected = []
    initial_states = defaultdict(random_state)
    current_states = {}
    for seq in range(600):
        key = random_skewed_key(rng, 30) or "warm"
        requested_state = random_state()
        new_state = rng.choice([None, requested_state, requested_state, random_state()])
        prior_state = current_states.setdefault(key, initial_states[key])
        events.append((key, seq * seq, initial_states[key], requested_state, new_state))
        expected.append((seq * seq, prior_state))
        if new_state and all(
            value is None or value == requested
            for value, requested in zip(prior_state, requested_state)
        ):
            current_states[key] = new_state
    schema = "key string, seq bigint, initial array<string>, wants array<string>, binds array<string>"
    result_df = bindings.with_prior_bindings(
        frame(spread, rng.sample(events, 600), schema),
        "key",
        "seq",
        part_rows=part_rows,
    )
    assert rows(result_df, "seq", "bound") == expected


def test_find_chain_roots_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain_edges = [(f"n{depth}", f"n{depth - 1}") for depth in range(1, 201)]
    cycle_edges = [("self", "self"), ("a", "b"), ("b", "c"), ("c", "a"), ("tail", "a")]
    roots_df = graph.find_chain_roots(
        frame(spark, chain_edges + cycle_edges, "node string, parent string")
    )
    expected = [(node, "n0", int(node[1:])) for node, _ in chain_edges] + [
        (node, None, None) for node, _ in cycle_edges
    ]
    assert rows(roots_df, "node", "root", "depth") == sorted(expected)


def test_connected_components_handle_long_chain_hub_and_random_edges(spread):
    rng = Random(4)
    nodes = [f"{n:04d}" for n in rng.sample(range(1000), 1000)]
    edges = [
        *zip(nodes[:400], nodes[1:400]),
        *((nodes[400], leaf) for leaf in nodes[400:700]),
    ]
    edges += [tuple(rng.choices(nodes[700:], k=2)) for _ in range(150)]
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    )
    assert (
        rows(graph.connected_components(frame(spread, edges, "a string, b string")))
        == expected
    )


@pytest.mark.parametrize("block_edges", [1000, 25])
def test_nearest_origins_match_bellman_ford_across_areas_and_blocks(spark, block_edges):
    rng = Random(5)
    nodes = [f"n{n:02d}" for n in range(60)]
    edges = [(*rng.choices(nodes, k=2), rng.choice([0, 1, 1, 5])) for _ in range(150)]
    best_routes = {origin: (0, origin) for origin in nodes[:4]}
    for _ in nodes:
        for source, destination, cost in edges:
            if source in best_routes:
                route = (best_routes[source][0] + cost, best_routes[source][1])
                best_routes[destination] = min(
                    route, best_routes.get(destination, route)
                )
    areas = {node: rng.choice([None, "north", "south"]) for node in nodes}
    schema = "source string, destination string, cost bigint, area string, locality int"
    edges_df = frame(spark, [(*edge, areas[edge[0]], None) for edge in edges], schema)
    result_df = graph.nearest_origins(
        edges_df,
        frame(spark, [(node,) for node in nodes[:4]], "node string"),
        block_edges,
    )
    assert rows(result_df, "node", "cost", "origin") == sorted(
        (node, *route) for node, route in best_routes.items()
    )


def test_tiles_cover_each_matrix_cell_exactly_once(spread):
    members = [("large" if n < 40 else "small", n) for n in range(43)]
    cells_df = matrix.matrix_cells(
        frame(spread, members, "region string, id int"), "region", "id", tile_side=6
    )
    assert rows(cells_df, "row.id", "column.id") == [
        (a, b)
        for region_a, a in members
        for region_b, b in members
        if region_a == region_b
    ]


def haversine(a, b):
    lat, lng, other_lat, other_lng = map(math.radians, (*a, *b))
    lng_term = (
        math.cos(lat) * math.cos(other_lat) * math.sin((other_lng - lng) / 2) ** 2
    )
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((other_lat - lat) / 2) ** 2 + lng_term)))
    )


@pytest.mark.parametrize("count", [1, 3, 400])
def test_nearest_neighbors_handle_dense_polar_and_isolated_points(spread, count):
    rng = Random(6)
    point_generators = [
        lambda: (17.0, 78.0),
        lambda: (17 + rng.gauss(0, 1e-5), 78 + rng.gauss(0, 1e-5)),
        lambda: (float(rng.randrange(5)), float(rng.randrange(5))),
        lambda: (rng.uniform(89, 90), rng.uniform(-180, 180)),
        lambda: (rng.uniform(-1, 1), rng.choice([-1, 1]) * rng.uniform(179.5, 180)),
        lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
    ]
    points = {f"s{n:03d}": rng.choice(point_generators)() for n in range(count)}
    expected = []
    for name, point in points.items():
        candidates = sorted(
            (round(haversine(point, points[other]), 6), other)
            for other in points
            if other != name
        )
        expected += [
            (name, rank, other) for rank, (_, other) in enumerate(candidates[:5], 1)
        ]
    points_df = frame(
        spread,
        [(name, *point) for name, point in points.items()],
        "name string, lat double, lng double",
    )
    assert (
        rows(
            neighbors.nearest_neighbors(points_df, 5),
            "name",
            "neighbor_rank",
            "neighbor",
        )
        == expected
    )


@pytest.mark.parametrize("tile_points", [1000, 60])
def test_clusters_converge_with_and_without_tiling(spark, tile_points):
    rng = Random(7)
    points = [("wide", rng.gauss(17, 0.1), rng.gauss(78, 0.1)) for _ in range(200)]
    points += (
        [("wide", 17.0, 78.0)] * 100
        + [("stacked", 1.0, 1.0)] * 70
        + [("stacked", 2.0, 2.0), ("lone", 0.0, 0.0)]
    )
    points_df = frame(spark, points, "group string, x double, y double")
    clustered_df = points_df.join(
        clustering.cluster_groups(points_df, 25, 0.009, tile_points), points_df.columns
    )
    assert_converged_clusters(
        rows(clustered_df, "group", "x", "y", "cluster", "center_x", "center_y"),
        len(points),
    )


@pytest.mark.parametrize("size", [500, 5000])
def test_clusters_converge_at_and_above_tiling_threshold(spark, size):
    rng = Random(8)
    counts = (clustering.TILE_POINTS, clustering.TILE_POINTS + 1)
    points = [
        (str(count), rng.gauss(17, 0.1), rng.gauss(78, 0.1))
        for count in counts
        for _ in range(count)
    ]
    points_df = frame(spark, points, "group string, x double, y double")
    clustered_df = points_df.join(
        clustering.cluster_groups(points_df, size, 0.009), points_df.columns
    )
    assert_converged_clusters(
        rows(clustered_df, "group", "x", "y", "cluster", "center_x", "center_y"),
        len(points),
        size,
    )
