"""Shortest-path costs between any two nodes of a directed graph, using hub labels instead of an all-pairs table.

Each node gets two small *labels*: its costs to a set of hubs, and its costs from a set of hubs. Hubs are chosen so
that a shortest path between any two nodes passes through a hub in both labels, which turns a path query into a join.

Labels are built level by level. Each level partitions the nodes into blocks of bounded size and marks one endpoint of
every cross-block edge as a *boundary node* (`held`). Each task labels the interior nodes of its block and contracts its
edges into shortcuts between boundary nodes, which form the next, smaller graph. The levels are then processed in
reverse, and each node inherits the labels of its neighbouring boundary nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, struct, when

from shelfledger.operators import kernels
from shelfledger.operators.joins import flag_matching_keys, lookup
from shelfledger.operators.sequencing import batch_number, with_offsets
from shelfledger.session import materialize, release, get_shuffle_partitions

BLOCK_EDGES = 25_000

ENDS = ["source", "destination"]

_LABEL_SCHEMA = "side string, node string, hub string, cost bigint"
_ENTRY_SCHEMA = f"block bigint, {_LABEL_SCHEMA}, held boolean"


def build_hub_labels(
    edges: DataFrame, node_locations: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Return each `node` with its `cost` to (`side` 'out') or from (`side` 'in') each `hub` in its labels.

    `edges` has the node names `source` and `destination` and a non-negative integer `cost`; path costs must fit in
    63 bits. `node_locations` only affects performance and label sizes. It has at most one row per `node`, with an
    `area` to co-locate and a `locality` sort key that keeps the nodes of a large area near their neighbours.
    """
    levels, graph = [], _min_cost_edges(edges)
    while True:
        # Tasks are compute-heavy relative to their input, so partitions must not be coalesced by size.
        blocks = _partition_edges(graph, node_locations, block_edges).repartitionById(
            get_shuffle_partitions(edges.sparkSession), "block"
        )
        levels.append(
            materialize(
                blocks.groupBy("block").applyInArrow(kernels.label_block, _ENTRY_SCHEMA)
            )
        )
        release(graph)
        shortcuts = levels[-1].filter("side = 'shortcut'")
        if shortcuts.isEmpty():
            break
        graph = _min_cost_edges(
            shortcuts.selectExpr("hub as source", "node as destination", "cost")
        )

    checkpoint = levels.pop()
    labels = checkpoint.drop("block", "held")
    for entries in reversed(levels):
        local_labels = entries.filter("side != 'shortcut'")
        combined = labels.union(
            local_labels.filter("not held").select(labels.columns)
        ).union(_propagate_boundary_labels(local_labels.filter("held"), labels))
        labels = materialize(combined)
        release(checkpoint, entries)
        checkpoint = labels
    return labels


def shortest_path_costs(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the shortest-path `cost` to distinct `source`/`destination` pairs: 0 if equal, null if unreachable."""
    out_labels = labels.filter("side = 'out'").selectExpr(
        "node as source", "hub", "cost as first_leg"
    )
    in_labels = labels.filter("side = 'in'").selectExpr(
        "node as destination", "hub", "cost as second_leg"
    )
    paths = (
        pairs.select(ENDS)
        .join(out_labels, "source")
        .join(in_labels, ["destination", "hub"])
    )
    min_costs = paths.groupBy(*ENDS).agg(expr("min(first_leg + second_leg) as cost"))
    return pairs.join(min_costs, ENDS, "left").withColumn(
        "cost", expr("if(source = destination, 0, cost)")
    )


def label_size_stats(labels: DataFrame) -> DataFrame:
    """Return, per side, the number of labelled `nodes`, the total `entries`, and the mean and maximum label size."""
    sizes = labels.groupBy("side", "node").count()
    agg_exprs = (
        "count(*) as nodes",
        "sum(count) as entries",
        "avg(count) as mean_size",
        "max(count) as max_size",
    )
    return sizes.groupBy("side").agg(*map(expr, agg_exprs))


def _min_cost_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy(*ENDS).agg(F.min("cost").alias("cost")))


def _propagate_boundary_labels(access: DataFrame, labels: DataFrame) -> DataFrame:
    """Propagate boundary labels to interior nodes, shuffling each label once per adjacent block, not once per node."""
    boundary_nodes = (
        access.select("block", "side", "hub").distinct().toDF("border", "way", "via")
    )
    boundary_labels = boundary_nodes.join(
        labels.toDF("way", "via", "further", "rest"), ["way", "via"]
    )
    num_partitions = get_shuffle_partitions(access.sparkSession)
    inputs = [(access, "block", "side"), (boundary_labels, "border", "way")]
    grouped_access, grouped_labels = (
        df.repartition(num_partitions, *keys).groupBy(*keys) for df, *keys in inputs
    )
    return grouped_access.cogroup(grouped_labels).applyInArrow(
        kernels.inherit_labels, _LABEL_SCHEMA
    )


def _partition_edges(
    graph: DataFrame, node_locations: DataFrame, block_edges: int
) -> DataFrame:
    """Assign each edge a `block` and flag its boundary endpoints. All edges of an interior node share one block."""
    if graph.count() <= block_edges:
        return graph.withColumns(
            {"block": lit(0), "source_held": lit(False), "destination_held": lit(False)}
        )
    nodes = _assign_node_blocks(graph, node_locations, block_edges)
    for endpoint in ENDS:
        graph = graph.join(nodes.toDF(endpoint, f"{endpoint}_rank"), endpoint)
    higher_ranked_sql = "if(source_rank > destination_rank, source, destination)"
    assigned_edges = graph.selectExpr(
        *ENDS,
        "cost",
        "int(least(source_rank, destination_rank).block) as block",
        f"if(source_rank.block = destination_rank.block, null, {higher_ranked_sql}) as held",
    )
    boundary_nodes = materialize(
        assigned_edges.filter("held is not null").select("held").distinct()
    )
    for endpoint in ENDS:
        assigned_edges = flag_matching_keys(
            assigned_edges, boundary_nodes.toDF(endpoint), endpoint, f"{endpoint}_held"
        )
    return assigned_edges.drop("held")


def _assign_node_blocks(
    graph: DataFrame, node_locations: DataFrame, block_edges: int
) -> DataFrame:
    """Return each `node` with a `rank` struct whose last field is its block.

    The higher-ranked endpoint of a cross-block edge becomes the boundary node. A node of much higher degree ranks
    higher, so its edges are spread across its neighbours' blocks. Between nodes of similar degree the same block always
    ranks higher, so the other block is fully contracted even if all their nodes are adjacent.
    """
    degrees = (
        graph.select(explode(array(*ENDS)).alias("node"))
        .groupBy("node")
        .agg(expr("count(*) as degree"))
    )
    nodes = materialize(
        lookup(degrees, node_locations, "node").withColumn("area", struct("area"))
    )
    weighted_nodes = lookup(
        nodes, nodes.groupBy("area").agg(expr("sum(degree) as weight")), "area"
    )
    # Pack an area as a single unit if it fits in a block; otherwise pack its nodes individually.
    split_key = when(col("weight") > 2 * block_edges, struct("locality", "node"))
    node_units = weighted_nodes.withColumn(
        "unit", struct("area", split_key.alias("member"))
    )
    unit_loads = node_units.groupBy("unit").agg(expr("sum(degree) as load"))
    unit_offsets = with_offsets(unit_loads, "unit", "load", "filled")
    blocks = unit_offsets.select(
        "unit", batch_number("filled", 2 * block_edges).alias("block")
    )
    rank_sql = (
        "struct(floor(log(8, degree)) as size, xxhash64(block) as lot, block) as rank"
    )
    ranked_nodes = materialize(
        lookup(node_units, blocks, "unit").selectExpr("node", rank_sql)
    )
    release(nodes)
    return ranked_nodes
