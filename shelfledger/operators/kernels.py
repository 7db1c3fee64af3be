"""Arrow kernels for steps with no built-in Spark operator. Each runs on one bounded batch, partition or group.

They take and return Arrow data and are pickled by value, so executors do not need this package installed.
"""

from __future__ import annotations

import heapq
import math
import sys
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import compress, groupby, product
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

KMEANS_ATTEMPTS = 3

# Once paths are this many edges long, a node's degree is a poor estimate of how many pass through it.
DEEP_TREE_THRESHOLD = 4

# Number of paths from one boundary node to others that must pass through a node to promote it to a boundary node.
SHARED_ROUTES_THRESHOLD = 6

_UNREACHABLE_COST = np.iinfo(np.int64).max

# Distances below this are treated as floating-point error from computing a mean.
ROUNDING_TOLERANCE = 1e-9


def _rows(data: pa.RecordBatch | pa.Table, *columns: str) -> Iterator[tuple]:
    return zip(*(data.column(name).to_pylist() for name in columns))


def thin_copies(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch by `_identity`."""
    for batch in batches:
        identities = batch.column("_identity")
        yield batch.take(pc.index_in(pc.unique(identities), identities))


def summarize_bindings(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield, per part, the exit state for each entry state it changes. Events must arrive in reverse order."""
    events = (
        row
        for batch in batches
        for row in _rows(batch, "_key", "_part", "wants", "binds")
    )
    state_type = pa.list_(pa.string())
    schema = pa.schema(
        {
            "_key": pa.string(),
            "_part": pa.int64(),
            "entry": state_type,
            "exit": state_type,
        }
    )
    for (key, part), group in groupby(events, lambda event: event[:2]):
        transitions = {}
        for _, _, required_state, bound_state in group:
            exit_state = transitions.get(tuple(bound_state), tuple(bound_state))
            transitions.update(
                dict.fromkeys(
                    product(*[(None, value) for value in required_state]), exit_state
                )
            )
        changes = [
            dict(zip(schema.names, (key, part, *transition)))
            for transition in transitions.items()
            if transition[0] != transition[1]
        ]
        yield pa.RecordBatch.from_pylist(changes, schema)


def link_to_lowest(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Run union-find on a partition's edges, linking each node to the minimum node of its local component."""
    parents = {}

    def find_root(node):
        while (parent := parents.get(node)) is not None:
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    schema = None
    for batch in batches:
        schema = batch.schema
        for endpoints in _rows(batch, "node", "low"):
            low, high = sorted(map(find_root, endpoints))
            if low != high:
                parents[high] = low
    if parents:
        nodes = list(parents)
        yield pa.record_batch(
            [nodes, [find_root(node) for node in nodes]], schema=schema
        )


def relax_block(edges: pa.Table, seeds: pa.Table) -> pa.Table:
    """Run Dijkstra's algorithm on one block of edges and return the minimum (cost, origin) of each node reached."""
    adjacency = defaultdict(list)
    for source, destination, cost in _rows(edges, "source", "destination", "cost"):
        adjacency[source].append((destination, cost))
    queue = sorted(_rows(seeds, "cost", "origin", "node"))
    block = seeds.column("found_in")[0].as_py() if queue else None
    settled = {}
    while queue:
        cost, origin, node = heapq.heappop(queue)
        if node not in settled:
            settled[node] = {
                "node": node,
                "cost": cost,
                "origin": origin,
                "found_in": block,
            }
            for destination, edge_cost in adjacency.get(node, ()):
                if destination not in settled:
                    heapq.heappush(queue, (cost + edge_cost, origin, destination))
    return pa.Table.from_pylist(list(settled.values()), seeds.schema)


def label_block(edges: pa.Table) -> pa.Table:
    """Label a block's interior nodes and contract its edges into shortcuts between boundary (`held`) nodes.

    Each node is first labelled with the boundary nodes it reaches, or is reached from, without passing through
    another. Paths that avoid all boundary nodes are covered by pruned landmark labelling (Akiba et al. 2013),
    processing high-degree and central nodes first.
    """
    adjacency = {"in": defaultdict(dict), "out": defaultdict(dict)}
    boundary_nodes = set()
    for source, destination, cost, *boundary_flags in _rows(
        edges, "source", "destination", "cost", "source_held", "destination_held"
    ):
        adjacency["in"][source][destination] = adjacency["out"][destination][source] = (
            cost
        )
        boundary_nodes.update(compress((source, destination), boundary_flags))
    nodes = {*adjacency["in"], *adjacency["out"]}
    _promote_transit_nodes(
        adjacency["in"], boundary_nodes, (len(nodes) + len(boundary_nodes)) // 2
    )
    labels = {side: defaultdict(dict) for side in ("in", "out", "shortcut")}
    for hub, side in product(boundary_nodes, adjacency):
        for node, cost, _ in _find_direct_routes(hub, adjacency[side], boundary_nodes):
            if node not in boundary_nodes or side == "in":
                labels["shortcut" if node in boundary_nodes else side][node][hub] = cost

    def hub_sort_key(node: str) -> tuple:
        # Break ties by hash: processing a chain's nodes in order would make label sizes linear in its length.
        return (
            -len(adjacency["in"][node]) - len(adjacency["out"][node]),
            zlib.crc32(node.encode()),
            node,
        )

    processed = set(boundary_nodes)
    for hub in sorted(nodes - boundary_nodes, key=hub_sort_key):
        while hub not in processed:
            processed.add(hub)
            sides = (("in", "out"), ("out", "in"))
            trees = [
                _run_pruned_dijkstra(
                    hub, adjacency[side], labels[side], labels[opposite][hub], processed
                )
                for side, opposite in sides
            ]
            hub = _find_central_node(max(trees, key=len)) or hub
    block = edges["block"][0].as_py()
    entries = [
        (block, side, node, hub, cost, hub in boundary_nodes)
        for side, labels_by_node in labels.items()
        for node, label in labels_by_node.items()
        for hub, cost in label.items()
    ]
    return pa.table(
        dict(zip(("block", "side", "node", "hub", "cost", "held"), zip(*entries)))
    )


def inherit_labels(access: pa.Table, onward: pa.Table) -> pa.Table:
    """For one block and side, compute each node's minimum cost to every `further` hub via its boundary nodes."""
    hubs, onward_costs = (
        onward["further"].combine_chunks().dictionary_encode(),
        onward["rest"].to_numpy(),
    )
    rows_by_boundary = defaultdict(list)
    paths_by_node = defaultdict(list)
    for row_index, boundary_node in enumerate(onward["via"].to_pylist()):
        rows_by_boundary[boundary_node].append(row_index)
    labels = {
        boundary_node: (hubs.indices.to_numpy()[row_indices], onward_costs[row_indices])
        for boundary_node, row_indices in rows_by_boundary.items()
    }
    for row_index, (node, boundary_node, cost) in enumerate(
        _rows(access, "node", "hub", "cost")
    ):
        paths_by_node[node].append((row_index, *labels[boundary_node], cost))
    results = [np.zeros((3, 0), np.int64)]
    for paths in paths_by_node.values():
        min_costs = np.full(len(hubs.dictionary), _UNREACHABLE_COST)
        row_indices, hub_indices, onward_costs, costs = zip(*paths)
        np.minimum.at(
            min_costs,
            np.concatenate(hub_indices),
            np.concatenate(onward_costs) + np.repeat(costs, [*map(len, onward_costs)]),
        )
        reached = np.flatnonzero(min_costs < _UNREACHABLE_COST)
        results.append(
            np.stack(
                [np.full(len(reached), row_indices[0]), reached, min_costs[reached]]
            )
        )
    row_indices, hub_indices, costs = np.hstack(results)
    node_columns = {name: access[name].take(row_indices) for name in ("side", "node")}
    return pa.table(
        {**node_columns, "hub": hubs.dictionary.take(hub_indices), "cost": costs}
    )


def _promote_transit_nodes(
    adjacency: dict, boundary_nodes: set, max_boundary_nodes: int
) -> None:
    """Add nodes shared by many boundary-to-boundary paths to `boundary_nodes`, reducing the number of shortcuts."""
    for start in sorted(
        boundary_nodes, key=lambda node: (zlib.crc32(node.encode()), node)
    ):
        path_counts = Counter()
        for node, _, predecessor in reversed(
            list(_find_direct_routes(start, adjacency, boundary_nodes))
        ):
            if (
                path_counts[node] >= SHARED_ROUTES_THRESHOLD
                and len(boundary_nodes) < max_boundary_nodes
            ):
                boundary_nodes.add(node)
            path_counts[predecessor] += (
                1 if node in boundary_nodes else path_counts[node]
            )


def _find_direct_routes(
    start: str, adjacency: dict, boundary_nodes: set
) -> Iterator[tuple[str, int, str]]:
    """Yield (node, cost, predecessor), `start` first, for nodes with a shortest path via no other boundary node."""
    queue = [(0, False, start, start)]
    pending_direct = 1
    best_paths = {start: (0, False)}
    while pending_direct:
        cost, via_boundary, node, predecessor = heapq.heappop(queue)
        pending_direct -= not via_boundary
        if best_paths[node] == (cost, via_boundary):
            if not via_boundary:
                yield node, cost, predecessor
            via_boundary = via_boundary or (node in boundary_nodes and node != start)
            for neighbor, edge_cost in adjacency.get(node, {}).items():
                if (candidate := (cost + edge_cost, via_boundary)) < best_paths.get(
                    neighbor, (math.inf,)
                ):
                    best_paths[neighbor] = candidate
                    pending_direct += not via_boundary
                    heapq.heappush(queue, (*candidate, neighbor, node))


def _run_pruned_dijkstra(
    hub: str, adjacency: dict, labels: dict, hub_label: dict, processed: set
) -> dict[str, str]:
    """Add `hub` to the label of every node for which earlier hubs give no path of equal or lower cost.

    Returns a mapping from those nodes, nearest first, to their predecessors in the shortest-path tree.
    """
    queue = [(0, hub, hub)]
    min_costs = {hub: 0}
    tree = {}
    while queue:
        cost, node, predecessor = heapq.heappop(queue)
        if cost > min_costs[node]:
            continue
        common_hubs = hub_label.keys() & (label := labels[node]).keys()
        if (
            min(
                map(add, map(hub_label.get, common_hubs), map(label.get, common_hubs)),
                default=math.inf,
            )
            > cost
        ):
            label[hub], tree[node] = cost, predecessor
            for neighbor, edge_cost in adjacency.get(node, {}).items():
                if (
                    cost + edge_cost < min_costs.get(neighbor, math.inf)
                    and neighbor not in processed
                ):
                    min_costs[neighbor] = cost + edge_cost
                    heapq.heappush(queue, (cost + edge_cost, neighbor, node))
    return tree


def _find_central_node(tree: dict[str, str]) -> str | None:
    """Return the node that lies on the most paths of a deep tree, or None if the tree is shallow.

    In a deep tree, this node makes a better next hub than a high-degree one.
    """
    depths, subtree_sizes = {}, dict.fromkeys(tree, 1)
    for node, predecessor in tree.items():
        depths[node] = depths.get(predecessor, -1) + 1
    for node in reversed(tree):
        subtree_sizes[tree[node]] += subtree_sizes[node]
    if max(depths.values(), default=0) >= DEEP_TREE_THRESHOLD:
        return max(tree, key=lambda node: depths[node] * subtree_sizes[node])
    return None


def _run_kmeans(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    seed: int,
    tolerance: float,
    relative_tolerance: float,
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once on distinct points encoded as complex numbers, returning (inertia, labels).

    The run converges when no point can reduce its centroid distance by at least the tolerance.
    """
    rng = np.random.default_rng(seed)
    centroids = []
    min_distances = np.inf
    sampling_weights = weights
    for _ in range(k):
        centroids.append(
            rng.choice(points, p=sampling_weights / sampling_weights.sum())
        )
        min_distances = np.minimum(min_distances, np.abs(points - centroids[-1]))
        sampling_weights = weights * (min_distances / (min_distances.max() or 1)) ** 2
    point_indices = np.arange(len(points))
    labels = np.abs(points[:, None] - np.array(centroids)).argmin(axis=1)
    while True:
        weighted_sums = np.bincount(labels, weights * points.real) + 1j * np.bincount(
            labels, weights * points.imag
        )
        distances = np.abs(
            points[:, None] - weighted_sums / np.bincount(labels, weights)
        )
        assigned_distances = distances[point_indices, labels]
        thresholds = assigned_distances - np.minimum(
            tolerance, relative_tolerance * assigned_distances
        )
        new_labels = np.where(
            (thresholds > ROUNDING_TOLERANCE) & (distances.min(axis=1) <= thresholds),
            distances.argmin(axis=1),
            labels,
        )
        # Prevent empty clusters: if all of a cluster's points would be reassigned, keep one.
        for empty_cluster in np.flatnonzero(
            np.bincount(labels, new_labels == labels) == 0
        ):
            new_labels[np.argmax(labels == empty_cluster)] = empty_cluster
        if np.array_equal(new_labels, labels):
            return float(weights @ assigned_distances**2), labels
        labels = new_labels


def cluster_tile(
    tile: pa.Table, tolerance: float, relative_tolerance: float
) -> pa.Table:
    """Assign a tile's weighted points to `clusters` k-means clusters, with IDs starting at `cluster`."""
    tile = tile.sort_by([("x", "ascending"), ("y", "ascending")])
    x, y, weights, id_offsets, cluster_counts = (
        tile[name].to_numpy() for name in ("x", "y", "weight", "cluster", "clusters")
    )
    points, k = x + 1j * y, int(cluster_counts[0])
    runs = (
        _run_kmeans(
            points, weights.astype(float), k, seed, tolerance, relative_tolerance
        )
        for seed in range(KMEANS_ATTEMPTS)
    )
    _, labels = min(runs, key=lambda run: run[0])
    return tile.set_column(
        tile.schema.get_field_index("cluster"), "cluster", pa.array(id_offsets + labels)
    )
