"""Tests for shortest-path costs computed from hub labels."""

import heapq
from collections import defaultdict
from itertools import product
from random import Random

import pytest
from shelfledger.operators.hub_labels import (
    build_hub_labels,
    label_size_stats,
    shortest_path_costs,
)
from tests.support import frame, rows

EDGES = "source string, destination string, cost long"
PLACES = "node string, area string, locality int"


def compute_expected_costs(edges, start):
    adjacency = defaultdict(list)
    costs = {}
    queue = [(0, start)]
    for source, destination, cost in edges:
        adjacency[source].append((cost, destination))
    while queue:
        cost, node = heapq.heappop(queue)
        if node not in costs:
            costs[node] = cost
            for edge_cost, neighbor in adjacency[node]:
                heapq.heappush(queue, (cost + edge_cost, neighbor))
    return costs


def build_mixed_graph():
    """Build sparsely linked subgraphs: random regions with zero-cost edges, a grid, a directed path, a clique, a hub."""
    rng, edges = Random(4), []
    for region in "abc":
        edges += [
            (*(f"{region}{rng.randrange(20)}" for _ in range(2)), rng.randrange(4))
            for _ in range(45)
        ]
    for x, y, (dx, dy) in product(range(6), range(6), [(0, 1), (1, 0)]):
        endpoints = [f"g{x * 7 + y}", f"g{(x + dx) * 7 + y + dy}"]
        edges += [
            (*endpoints, rng.randint(1, 9)),
            (*endpoints[::-1], rng.randint(1, 9)),
        ]
    edges += [(f"l{n}", f"l{n + 1}", 10**14) for n in range(30)]
    edges += [
        (f"k{m}", f"k{n}", rng.randint(5, 12)) for m, n in product(range(12), repeat=2)
    ]
    nodes = sorted({node for edge in edges for node in edge[:2]})
    edges += [
        (*rng.sample(["h0", node], 2), rng.randint(3, 30))
        for node in rng.sample(nodes, 80)
    ]
    return edges + [(*rng.sample(nodes, 2), rng.randrange(9)) for _ in range(12)]


@pytest.mark.parametrize("block_edges", [60, 10_000])
def test_all_pairs_costs_match_dijkstra(spread, block_edges):
    edges = build_mixed_graph()
    nodes = sorted({node for edge in edges for node in edge[:2]} | {"x0"})
    places_df = frame(
        spread,
        [(node, node[0], int(node[1:])) for node in nodes if node[0] != "c"],
        PLACES,
    )
    labels = build_hub_labels(frame(spread, edges, EDGES), places_df, block_edges)
    costs_df = shortest_path_costs(
        frame(spread, list(product(nodes, nodes)), "source string, destination string"),
        labels,
    )
    expected_costs = {node: compute_expected_costs(edges, node) for node in nodes}
    assert rows(costs_df) == [
        (start, end, expected_costs[start].get(end))
        for start, end in product(nodes, nodes)
    ]


def test_path_graph_label_size_is_logarithmic(spark):
    edges = [
        (str(n + reverse), str(n + 1 - reverse), 1)
        for n in range(20_000)
        for reverse in (0, 1)
    ]
    places_df = spark.range(20_001).selectExpr(
        "string(id) as node", "'road' as area", "id as locality"
    )
    labels = build_hub_labels(frame(spark, edges, EDGES), places_df, block_edges=2000)
    assert all(
        nodes == 20_001 and mean < 25
        for nodes, mean in rows(label_size_stats(labels), "nodes", "mean_size")
    )
    pairs_df = frame(
        spark, [("0", "20000"), ("13579", "24")], "source string, destination string"
    )
    assert rows(shortest_path_costs(pairs_df, labels), "cost") == [(13_555,), (20_000,)]


def test_grid_labels_are_much_smaller_than_distance_matrix(spark):
    rng, side, edges = Random(0), 40, []
    for x, y, (dx, dy) in product(range(side), range(side), [(0, 1), (1, 0)]):
        endpoints = [f"{x} {y}", f"{x + dx} {y + dy}"]
        cost = rng.randint(1, 20)
        edges += [(*endpoints, cost), (*endpoints[::-1], cost)]
    stats_df = label_size_stats(
        build_hub_labels(frame(spark, edges, EDGES), frame(spark, [], PLACES))
    )
    assert all(
        nodes > side**2 and mean < side
        for nodes, mean in rows(stats_df, "nodes", "mean_size")
    )
