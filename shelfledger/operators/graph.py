"""Iterative graph algorithms. Each loop runs to convergence and keeps only its latest iteration materialized."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, least, xxhash64

from shelfledger.operators import kernels
from shelfledger.operators.dedupe import keep_first
from shelfledger.operators.joins import listed, lookup
from shelfledger.operators.sequencing import split_groups
from shelfledger.session import materialize, release

BLOCK_EDGES = 100_000


def _checkpoint_iteration(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Materialize the current iteration and release the previous one."""
    checkpoint = materialize(current_df)
    release(previous_df)
    return checkpoint


def find_chain_roots(edges: DataFrame) -> DataFrame:
    """Return each node's `root` and `depth`, given edges from a unique `node` to its `parent`.

    Both are null if the chain leads into a cycle. Pointer doubling makes the number of iterations logarithmic
    in the longest chain. Every iteration resolves at least one node while any unresolved chain has a root,
    so an iteration that resolves none means only cycles remain.
    """
    state = materialize(
        edges.selectExpr(
            "node", "parent", "parent as root", "1L as depth", "false as ended"
        )
    )
    unresolved_count = None
    while True:
        ancestors = state.selectExpr(
            "node as root", "struct(root, depth, ended) as next"
        )
        advanced = (
            state.filter("not ended")
            .join(ancestors, "root", "left")
            .selectExpr(
                "node",
                "parent",
                "coalesce(next.root, root) as root",
                "depth + coalesce(next.depth, 0) as depth",
                "coalesce(next.ended, true) as ended",
            )
        )
        state = _checkpoint_iteration(
            state, state.filter("ended").unionByName(advanced)
        )
        previous_count = unresolved_count
        unresolved_count = state.filter("not ended").count()
        if unresolved_count in (0, previous_count):
            return state.selectExpr(
                "node",
                "parent",
                "if(ended, root, null) as root",
                "if(ended, depth, null) as depth",
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to the minimum node of its component, `low`.

    The minimum node itself gets no row. This is the alternating star algorithm (Kiveris et al. 2014), which
    never increases the edge count. Its small-star step is extended to all edges of a partition, so chains
    collapse in a few iterations, and rebalancing splits the edges of a high-degree node across several tasks.
    """
    links = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("low")
    )
    links = pending = links.filter("node != low")
    while True:
        links = _checkpoint_iteration(
            links,
            pending.hint("rebalance", "node").mapInArrow(
                kernels.link_to_lowest, links.schema
            ),
        )
        min_parents = links.groupBy("node").agg(
            F.min("low").alias("lowest"), count("*").alias("links")
        )
        multi_parent_nodes = min_parents.filter("links > 1").select("node")
        with_grandparents = lookup(
            links, min_parents.withColumnRenamed("node", "low"), "low"
        )
        if multi_parent_nodes.union(
            with_grandparents.filter("lowest is not null").select("node")
        ).isEmpty():
            return links
        pending = with_grandparents.selectExpr("node", "coalesce(lowest, low) as low")


def nearest_origins(
    edges: DataFrame, origins: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Return each reachable `node` with its minimum `cost` from any origin, breaking ties by the lowest `origin`.

    `edges` has `source`, `destination` and a non-negative integer `cost`; `origins` has `node`. The edge columns
    `area` and `locality` only affect performance. The edges of an `area` form a block, which is fully relaxed
    in one iteration, so further iterations are needed only where paths cross blocks. A large area is split into
    blocks of `block_edges` edges ordered by `locality`, which should keep nearby edges together.
    """
    edges = materialize(edges.withColumn("area", xxhash64("area")))
    unsplit_edges, split_edges, _ = split_groups(
        edges, "area", ["locality", "source", "destination", "cost"], block_edges
    )
    edges = unsplit_edges.unionByName(split_edges).selectExpr(
        "source", "destination", "cost", "xxhash64(area, _part) as block"
    )
    source_blocks = edges.selectExpr("source as node", "block").distinct()

    # `found_in` is the block that improved a node in the last iteration, or null if none did.
    min_costs = checkpoint = origins.selectExpr(
        "node", "0L as cost", "node as origin", "bigint(null) as found_in"
    )
    seeds = min_costs.join(source_blocks, "node")
    while True:
        seeds = seeds.selectExpr("node", "cost", "origin", "block as found_in")
        active_edges = listed(edges, seeds.selectExpr("found_in as block"), "block")
        blocks = active_edges.groupBy("block").cogroup(seeds.groupBy("found_in"))
        reached = blocks.applyInArrow(kernels.relax_block, min_costs.schema)
        min_costs = keep_first(
            min_costs.unionByName(reached), "node", ["cost", "origin", "found_in"]
        )
        min_costs = checkpoint = _checkpoint_iteration(checkpoint, min_costs)
        seeds = min_costs.join(source_blocks, "node").filter("block != found_in")
        if seeds.isEmpty():
            return min_costs.drop("found_in")
        min_costs = min_costs.withColumn("found_in", expr("cast(null as bigint)"))
