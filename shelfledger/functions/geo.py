"""Geospatial functions using a spherical Earth model. Coordinates are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    col,
    conv,
    cos,
    floor,
    radians,
    sin,
    sqrt,
)

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat: str, lng: str, other_lat: str, other_lng: str) -> Column:
    """Compute the haversine distance: exactly 0 for equal coordinates, null if any coordinate is null."""

    def haversine(start: str, end: str) -> Column:
        return F.pow(sin(radians(col(end) - col(start)) / 2), 2)

    cos_product = cos(radians(lat)) * cos(radians(other_lat))
    hav_angle = haversine(lat, other_lat) + cos_product * haversine(lng, other_lng)
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(hav_angle), sqrt(F.abs(1 - hav_angle)))


def to_cartesian(lat: str, lng: str) -> Column:
    """Convert a point to Earth-centred [x, y, z] in km, avoiding special cases at the poles and the antimeridian."""
    xy_radius = EARTH_RADIUS_KM * cos(radians(lat))
    return array(
        xy_radius * cos(radians(lng)),
        xy_radius * sin(radians(lng)),
        EARTH_RADIUS_KM * sin(radians(lat)),
    )


def z_order(lat: str, lng: str) -> Column:
    """Compute the Z-order index (Morton code). Points with similar indexes tend to be geographically close."""

    def spread_bits(degrees: str) -> Column:
        microdegrees = floor((col(degrees) + 180) * 1_000_000)
        # Parsing the binary digits as base 4 interleaves them with zero bits.
        return conv(F.bin(microdegrees), 4, 10).cast("bigint")

    return spread_bits(lat) * 2 + spread_bits(lng)
