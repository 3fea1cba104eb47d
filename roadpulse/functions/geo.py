"""Geospatial expressions for coordinates, distances and grid cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    cos,
    floor,
    get,
    lit,
    nanvl,
    pi,
    radians,
    sin,
    size,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_KM = 6378.1
KM_PER_DEGREE = 111


def is_valid_coordinate(lat: Column, lng: Column) -> Column:
    return lat.between(-90, 90) & lng.between(-180, 180)


def great_circle_km(
    lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column
) -> Column:
    """Return the haversine distance in kilometres."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lng_term = F.pow(sin(radians(lng_b - lng_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lng_term
    # Floating-point error can push the value above 1 for antipodal points.
    return 2 * EARTH_RADIUS_KM * nanvl(asin(sqrt(haversine)), pi() / 2)


def cartesian_km(lat: Column, lng: Column) -> tuple[Column, Column, Column]:
    """Convert latitude and longitude to Earth-centred Cartesian coordinates."""
    parallel_radius_km = EARTH_RADIUS_KM * cos(radians(lat))
    return (
        parallel_radius_km * cos(radians(lng)),
        parallel_radius_km * sin(radians(lng)),
        EARTH_RADIUS_KM * sin(radians(lat)),
    )


def grid_cell(cells_per_degree: int) -> dict[str, Column]:
    """Return the square grid cell for ``lat`` and ``lng``, indexed by its south-west corner."""
    return {
        f"cell_{axis}": floor(col(axis) * cells_per_degree).cast("int")
        for axis in ("lat", "lng")
    }


def geo_point(lat: Column, lng: Column) -> Column:
    """Build a GeoJSON point, with longitude first."""
    return struct(lit("Point").alias("type"), array(lng, lat).alias("coordinates"))


def point_coordinates(point: Column) -> dict[str, Column]:
    """Extract ``lat`` and ``lng`` from a GeoJSON point; null unless it has exactly two coordinates."""
    coordinates = when(size(point["coordinates"]) == 2, point["coordinates"])
    return {"lat": get(coordinates, 1), "lng": get(coordinates, 0)}
