"""Store locations and the distances between them. Each location file represents one delivery region.

Road distances come from routing service responses and are available only for some ordered pairs.
Great-circle distance is never used as a fallback for a missing road distance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, lit, max_by, struct, when, xxhash64

from shelfledger.functions.geo import great_circle_km, z_order
from shelfledger.functions.numbers import number
from shelfledger.operators.clustering import cluster_groups
from shelfledger.operators.dedupe import keep_last
from shelfledger.operators.graph import nearest_origins
from shelfledger.operators.hub_labels import build_hub_labels, shortest_path_costs
from shelfledger.operators.joins import lookup
from shelfledger.operators.matrix import matrix_cells
from shelfledger.operators.neighbors import nearest_neighbors
from shelfledger.operators.sequencing import with_group_row_number
from shelfledger.session import materialize

LEG_KEY = ["source", "destination"]

# A store's assigned cluster center is at most this many degrees (about 1 km) farther away than its nearest center.
TERRITORY_TOLERANCE = 0.009


def with_coordinates(locations: DataFrame) -> DataFrame:
    """Parse `lat` and `lng` as doubles, setting both to null if either is invalid or out of range."""
    parsed = locations.withColumns(
        {"lat": number("lat", "double"), "lng": number("lng", "double")}
    )
    in_range = "abs(lat) <= 90 and abs(lng) <= 180"
    return parsed.selectExpr(
        "seq",
        "file_path",
        "location",
        f"if({in_range}, lat, null) as lat",
        f"if({in_range}, lng, null) as lng",
    )


def _valid_locations(locations: DataFrame) -> DataFrame:
    return with_coordinates(locations).filter(
        "location is not null and lat is not null"
    )


def latest_road_legs(responses: DataFrame) -> DataFrame:
    """Return the latest response per ordered pair, with `road_km` null unless it succeeded with a numeric distance."""
    road_km = when(expr("status = 'OK'"), number("km", "decimal(18,3)"))
    return (
        responses.dropna(subset=LEG_KEY)
        .groupBy(*LEG_KEY)
        .agg(max_by(road_km, "seq").alias("road_km"))
    )


def distance_matrix(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """Build each region's full distance matrix, including both directions, the diagonal and incomplete records."""
    cells = matrix_cells(with_coordinates(locations), "file_path", "seq").select(
        "file_path",
        expr("row.seq as source_seq"),
        expr("column.seq as destination_seq"),
        expr("row.location as source"),
        expr("column.location as destination"),
        great_circle_km("row.lat", "row.lng", "column.lat", "column.lng").alias(
            "great_circle_km"
        ),
    )
    return lookup(cells, latest_road_legs(responses), LEG_KEY).select(
        "file_path",
        "source_seq",
        "destination_seq",
        *LEG_KEY,
        "road_km",
        "great_circle_km",
    )


def _with_regions(legs: DataFrame, stores: DataFrame) -> DataFrame:
    """Join each leg to the candidate regions (`file_path`) that may contain both of its endpoints.

    The join key is the endpoint found in fewer regions, which avoids fan-out from a hub listed in every region.
    """
    store_regions = stores.select("file_path", "location").distinct()
    region_counts = store_regions.groupBy("location").count()
    with_counts = lookup(
        legs, region_counts.toDF("source", "source_regions"), "source", "inner"
    )
    with_counts = lookup(
        with_counts,
        region_counts.toDF("destination", "destination_regions"),
        "destination",
        "inner",
    )
    join_key_expr = (
        "if(source_regions <= destination_regions, source, destination) as location"
    )
    return (
        with_counts.selectExpr(*legs.columns, join_key_expr)
        .join(store_regions, "location")
        .drop("location")
    )


def populated_matrix_cells(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """Return only the matrix cells that have a routing response, without generating the full matrix."""
    stores = materialize(with_coordinates(locations))
    sources = stores.toDF("source_seq", "file_path", "source", "lat", "lng")
    destinations = stores.toDF(
        "destination_seq", "file_path", "destination", "to_lat", "to_lng"
    )
    return (
        _with_regions(latest_road_legs(responses), stores)
        .join(sources, ["file_path", "source"])
        .join(destinations, ["file_path", "destination"])
        .withColumn(
            "great_circle_km", great_circle_km("lat", "lng", "to_lat", "to_lng")
        )
    )


def region_fingerprints(locations: DataFrame, cells: DataFrame) -> DataFrame:
    """Hash each region's locations and road distances to 128 bits. `cells` must include every populated cell."""
    stores = locations.selectExpr(
        "file_path", "to_json(struct(seq, location, lat, lng)) as fact"
    )
    road_cells = cells.filter("road_km is not null")
    hash_inputs = stores.union(
        road_cells.selectExpr(
            "file_path", "to_json(struct(source_seq, destination_seq, road_km))"
        )
    )
    hash_sums = [
        F.sum(xxhash64(lit(seed), "fact").cast("decimal(38)")) for seed in range(2)
    ]
    return hash_inputs.groupBy("file_path").agg(
        concat_ws(" ", *hash_sums).alias("fingerprint")
    )


def pending_lookups(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each region's matrix cells that follow the last cell with a response, in row-major order."""
    first_seen = (
        locations.filter("location is not null")
        .groupBy("file_path", "location")
        .agg(expr("min(seq) as seq"))
    )
    stores = materialize(
        with_group_row_number(first_seen, "file_path", "seq", "no").select(
            "file_path", "location", "no"
        )
    )
    resume_offsets = (
        _with_regions(responses.select(LEG_KEY).distinct(), stores)
        .join(stores.toDF("file_path", "source", "source_no"), ["file_path", "source"])
        .join(
            stores.toDF("file_path", "destination", "destination_no"),
            ["file_path", "destination"],
        )
        .groupBy("file_path")
        .agg(expr("max(struct(source_no, destination_no)) as stop"))
    )
    cells = matrix_cells(
        lookup(stores, resume_offsets, "file_path"), "file_path", "no"
    ).selectExpr(
        "file_path",
        "row.no as source_no",
        "column.no as destination_no",
        "row.location as source",
        "column.location as destination",
        "row.stop",
    )
    # The first predicate references only the source side, so it is pushed down to drop completed rows before pairing.
    candidate_cells = cells.filter("stop is null or source_no >= stop.source_no")
    return candidate_cells.filter(
        "stop is null or struct(source_no, destination_no) > stop"
    ).drop("stop")


def nearest_stores(locations: DataFrame, num_neighbors: int) -> DataFrame:
    """Find each store's nearest neighbors across all regions, using its latest valid coordinates."""
    stores = keep_last(
        _valid_locations(locations).selectExpr("location as name", "lat", "lng", "seq"),
        "name",
    ).drop("seq")
    return nearest_neighbors(stores, num_neighbors).withColumnRenamed(
        "name", "location"
    )


def depot_distances(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """Find each store's nearest depot by shortest path over directed legs. A region's first location is its depot."""
    named_locations = with_coordinates(locations).filter("location is not null")
    stores = named_locations.groupBy(expr("location as node")).agg(
        F.min("file_path").alias("area"),
        F.min(struct(z_order("lat", "lng"), "seq")).alias("locality"),
    )
    depots = (
        named_locations.groupBy("file_path")
        .agg(expr("min_by(location, seq) as node"))
        .select("node")
        .distinct()
    )
    legs = (
        latest_road_legs(responses)
        .filter("road_km >= 0")
        .selectExpr(*LEG_KEY, "bigint(road_km * 1000) as cost")
    )
    routes = nearest_origins(
        lookup(legs, stores.withColumnRenamed("node", "source"), "source"), depots
    )
    return stores.join(routes, "node", "left").selectExpr(
        "node as location",
        "origin as depot",
        "cast(cost * 0.001 as decimal(28,3)) as road_km",
    )


def build_route_labels(
    legs: DataFrame, responses: DataFrame, locations: DataFrame, edges_per_block: int
) -> DataFrame:
    """Build hub labels, with costs in meters, from the `latest_road_legs` rows that have a distance.

    Stores are partitioned by response file, and by proximity within large files. The partitioning and
    `locations` affect only performance.
    """
    endpoints = responses.selectExpr(
        "explode(array(source, destination)) as node", "file_path", "seq"
    )
    node_areas = endpoints.groupBy("node").agg(
        expr("mode(file_path, true) as area"), F.min("seq").alias("seq")
    )
    node_cells = (
        _valid_locations(locations)
        .groupBy(expr("location as node"))
        .agg(F.min(z_order("lat", "lng")).alias("cell"))
    )
    nodes = node_areas.join(node_cells, "node", "left").select(
        "node", "area", struct("cell", "seq").alias("locality")
    )
    edges = legs.filter("road_km >= 0").selectExpr(
        *LEG_KEY, "bigint(road_km * 1000) as cost"
    )
    return build_hub_labels(edges, nodes, edges_per_block)


def compute_pair_distances(
    pairs: DataFrame, legs: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the direct and shortest-path road distances for each distinct pair."""
    direct_distances = (
        pairs.select(LEG_KEY)
        .dropna()
        .distinct()
        .join(legs.filter("road_km >= 0"), LEG_KEY, "left")
    )
    return shortest_path_costs(direct_distances, labels).selectExpr(
        *LEG_KEY,
        "road_km as direct_km",
        "cast(cost * 0.001 as decimal(28,3)) as route_km",
    )


def assign_territories(locations: DataFrame, target_size: int) -> DataFrame:
    """Cluster each region's stores into compact territories averaging about `target_size` stores."""
    stores = _valid_locations(locations).selectExpr(
        "seq", "location", "file_path as group", "lat as x", "lng as y"
    )
    return stores.join(
        cluster_groups(stores, target_size, TERRITORY_TOLERANCE), ["group", "x", "y"]
    ).selectExpr(
        "seq",
        "group as file_path",
        "location",
        "int(cluster) as territory",
        "center_x as center_lat",
        "center_y as center_lng",
    )
