"""Per-group k-means clustering, where k scales with the group size."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from shelfledger.functions.geo import z_order
from shelfledger.operators.joins import lookup
from shelfledger.operators.kernels import ROUNDING_TOLERANCE, cluster_tile
from shelfledger.operators.neighbors import radius_join
from shelfledger.operators.sequencing import split_groups
from shelfledger.session import materialize, release

TILE_POINTS = 4_000
REASSIGNMENT_MARGIN = 0.1

_POINT_KEY = ["group", "x", "y"]
_CLUSTER_KEY = ["group", "cluster"]


def cluster_groups(
    df: DataFrame, cluster_size: int, tolerance: float, tile_points: int = TILE_POINTS
) -> DataFrame:
    """Cluster `x` and `y` (in degrees) within each `group`, returning each distinct point with its `cluster` and centroid.

    A group of n rows gets ceil(n / cluster_size) non-empty clusters, numbered from 0 and capped at one per distinct
    point. The convergence criterion is the same for all group sizes: no point has another centroid that is closer
    than its assigned one by more than `tolerance`, or by more than `REASSIGNMENT_MARGIN` times its current distance.

    Groups are split along a Z-order curve into tiles of at most `tile_points` points. Lloyd iterations run to
    convergence within each tile first, and then across each whole group.
    """
    points_df = df.groupBy(*_POINT_KEY).agg(count("*").alias("weight"))
    group_stats_df = points_df.groupBy("group").agg(
        expr("count(*) as points"),
        expr(f"least(count(*), ceil(sum(weight) / {cluster_size:d})) as k"),
    )
    points_df = materialize(lookup(points_df, group_stats_df, "group", "inner"))
    unsplit_df, split_df, _ = split_groups(
        points_df, "group", [z_order("x", "y"), "x", "y"], tile_points
    )
    clustered_df = _reassign_until_converged(
        _cluster_tiles(unsplit_df.unionByName(split_df), tile_points, tolerance),
        tolerance,
    )
    return lookup(
        clustered_df, _compute_centroids(clustered_df), _CLUSTER_KEY, "inner"
    ).drop("weight", "members")


def _cluster_tiles(
    points_df: DataFrame, tile_points: int, tolerance: float
) -> DataFrame:
    """Cluster each tile independently, allocating it a proportional range of the group's cluster IDs.

    A tile whose range is empty is merged into the first cluster of the next tile.
    """

    def run_kmeans(tile: pa.Table) -> pa.Table:
        return cluster_tile(tile, tolerance, REASSIGNMENT_MARGIN)

    start_id_expr = f"cast(k as decimal(19)) * (_part * {tile_points:d}) div points"
    end_id_expr = f"cast(k as decimal(19)) * least((_part + 1) * {tile_points:d}, points) div points"
    id_range_exprs = [
        f"{start_id_expr} as cluster",
        f"greatest({end_id_expr} - {start_id_expr}, 1) as clusters",
    ]
    tiles_df = points_df.selectExpr(*_POINT_KEY, "weight", "_part", *id_range_exprs)
    clustered_df = tiles_df.groupBy("group", "_part").applyInArrow(
        run_kmeans, tiles_df.schema
    )
    return materialize(clustered_df.select(*_POINT_KEY, "weight", "cluster"))


def _compute_centroids(points_df: DataFrame) -> DataFrame:
    return points_df.groupBy(*_CLUSTER_KEY).agg(
        expr("sum(x * weight) / sum(weight) as center_x"),
        expr("sum(y * weight) / sum(weight) as center_y"),
        expr("count(*) as members"),
    )


def _reassign_until_converged(points_df: DataFrame, tolerance: float) -> DataFrame:
    """Reassign points until none has a sufficiently closer centroid. Each iteration reduces the squared error."""
    while True:
        centroids_df = _compute_centroids(points_df)
        probes_df = lookup(points_df, centroids_df, _CLUSTER_KEY, "inner").selectExpr(
            *_POINT_KEY,
            "cluster",
            "members",
            "array(x, y) as position",
            "hypot(x - center_x, y - center_y) as own",
            f"own - least({tolerance}D, {REASSIGNMENT_MARGIN}D * own) as radius",
        )
        targets_df = centroids_df.selectExpr(
            "group", "cluster as other", "array(center_x, center_y) as target_position"
        )
        probes_df = materialize(probes_df.filter(f"radius > {ROUNDING_TOLERANCE}D"))
        moves_df = materialize(
            radius_join(probes_df, targets_df, 2, ["group"])
            .groupBy(*_POINT_KEY, "cluster", "members")
            .agg(expr("min_by(other, struct(distance, other)) as nearer"))
        )
        if moves_df.isEmpty():
            return points_df
        # Prevent empty clusters: if all of a cluster's points would be reassigned, keep one in place.
        move_counts_df = moves_df.groupBy(*_CLUSTER_KEY, "members").agg(
            expr("count(*) as n"), expr("min((x, y)) as point")
        )
        valid_moves_df = moves_df.join(
            move_counts_df.filter("n = members").select("group", "point.*"),
            _POINT_KEY,
            "left_anti",
        )
        reassigned_df = points_df.join(
            valid_moves_df.select(*_POINT_KEY, "nearer"), _POINT_KEY, "left"
        )
        reassigned_df = materialize(
            reassigned_df.selectExpr(
                *_POINT_KEY, "weight", "coalesce(nearer, cluster) as cluster"
            )
        )
        release(points_df, probes_df, moves_df)
        points_df = reassigned_df
