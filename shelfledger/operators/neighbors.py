"""Exact proximity search using equi-joins on grid cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    explode,
    expr,
    lit,
    spark_partition_id,
)

from shelfledger.functions.geo import (
    EARTH_RADIUS_KM,
    great_circle_km,
    to_cartesian,
    z_order,
)
from shelfledger.operators.dedupe import top_per_group
from shelfledger.operators.joins import lookup
from shelfledger.operators.nesting import collect_ordered_list
from shelfledger.session import materialize

# Distances in km that are equal when rounded to this many decimals are tied. Ties are broken by name.
TIE_DECIMALS = 6
_TIE_MARGIN_KM = 2 * 10**-TIE_DECIMALS


def euclidean_distance_sql(left: str, right: str, dimensions: int) -> str:
    """Return a SQL expression for the Euclidean distance between two coordinate arrays."""
    deltas = [f"({left}[{axis}] - {right}[{axis}])" for axis in range(dimensions)]
    return f"sqrt({' + '.join(f'{delta} * {delta}' for delta in deltas)})"


def radius_join(
    probes: DataFrame, targets: DataFrame, dimensions: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Join each probe to the targets with matching `keys` that lie within the probe's positive `radius`.

    Probes have a `position` and targets a `target_position`; the result adds their `distance`. Each probe uses
    the finest power-of-two grid on which its search range spans at most two cells per axis, so searches in dense
    regions scan as few targets as those in sparse ones. `probes` is read twice, so materialize it first.
    """
    probes = probes.withColumn("level", expr("cast(ceil(log2(2 * radius)) as int)"))
    # Safe to collect: levels are base-2 exponents, so there are a few dozen at most.
    levels = probes.agg(collect_set("level")).first()[0]
    targets = targets.withColumn("level", explode(lit(levels).cast("array<int>")))
    cell_cols = [f"cell_{axis}" for axis in range(dimensions)]
    for axis, cell_col in enumerate(cell_cols):
        min_cell, max_cell = (
            f"floor((position[{axis}] {sign} radius) / pow(2, level))" for sign in "-+"
        )
        probes = probes.withColumn(
            cell_col, expr(f"explode(sequence({min_cell}, {max_cell}))")
        )
        targets = targets.withColumn(
            cell_col, expr(f"floor(target_position[{axis}] / pow(2, level))")
        )
    # Size estimates ignore the rows exploded per cell and level, so force a sort-merge join to prevent a broadcast.
    return (
        probes.join(targets.hint("merge"), [*keys, "level", *cell_cols])
        .withColumn(
            "distance",
            expr(euclidean_distance_sql("position", "target_position", dimensions)),
        )
        .filter("distance <= radius")
        .drop("level", *cell_cols)
    )


def nearest_neighbors(places: DataFrame, k: int) -> DataFrame:
    """Return each place's `k` nearest neighbours, with no distance limit.

    `places` has a unique `name`, plus `lat` and `lng`. Places with the same coordinates (a site) share one search,
    and only the first k + 1 names at a site are neighbour candidates. A site's neighbours along a space-filling
    curve bound its search radius (Connor and Kumar 2010), and a grid search of that radius gives the exact result.
    """
    site_cols = ["lat", "lng"]
    eligible_places = top_per_group(places, site_cols, ["name"], k + 1, "tie")
    sites = materialize(
        eligible_places.groupBy(*site_cols)
        .agg(collect_list("name").alias("names"))
        .withColumns(
            {"curve": z_order(*site_cols), "position": to_cartesian(*site_cols)}
        )
        .repartitionByRange("curve", *site_cols)
        .withColumn("stretch", spark_partition_id())
    )

    curve_window = (
        Window.partitionBy("stretch")
        .orderBy("curve", *site_cols)
        .rowsBetween(-2 * k, 2 * k)
    )
    distances_sql = f"sort_array(transform(around, other -> {euclidean_distance_sql('position', 'other', 3)}))"
    radius_sql = f"coalesce(get({distances_sql}, {k:d}), {2 * EARTH_RADIUS_KM}D) + {_TIE_MARGIN_KM}D as radius"
    probes = sites.withColumn("around", collect_list("position").over(curve_window))
    targets = sites.selectExpr(
        "lat as other_lat", "lng as other_lng", "position as target_position", "names"
    )
    candidates = (
        radius_join(
            materialize(probes.selectExpr(*site_cols, "position", radius_sql)),
            targets,
            3,
        )
        .withColumn("km", great_circle_km(*site_cols, "other_lat", "other_lng"))
        .selectExpr(*site_cols, "km", "explode(names) as neighbor")
    )

    closest = top_per_group(
        candidates, site_cols, [F.round("km", TIE_DECIMALS), "neighbor"], k + 1, "place"
    )
    site_neighbors = closest.groupBy(*site_cols).agg(
        collect_ordered_list("struct(neighbor, km)", "place").alias("closest")
    )
    neighbors_sql = f"slice(filter(closest, other -> other.neighbor != name), 1, {k:d})"
    return (
        lookup(places, site_neighbors, site_cols, "inner")
        .selectExpr("name", f"posexplode({neighbors_sql}) as (place, other)")
        .selectExpr("name", "place + 1 as neighbor_rank", "other.neighbor", "other.km")
    )
