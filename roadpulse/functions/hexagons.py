"""A global equal-area hexagonal grid."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    degrees,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sin,
    struct,
    when,
)

from roadpulse.functions.geo import EARTH_RADIUS_KM

_ROW_SPACING = math.sqrt(3) / 2


@dataclass(frozen=True)
class HexagonGrid:
    """A grid of regular hexagons on a cylindrical equal-area projection.

    The projection preserves area, so counts are comparable across hexagons, except in the two rows
    clipped at the poles. Shapes are regular at ``true_latitude`` (the standard parallel) and
    distort away from it. Each row holds a whole number of hexagons, so the grid wraps seamlessly at
    the antimeridian. Odd rows are offset east by half a hexagon.
    """

    area_km2: float = 36.0
    true_latitude: float = 37.5

    @property
    def columns(self) -> int:
        width_km = math.sqrt(self.area_km2 / _ROW_SPACING)
        return max(1, round(self._girth_km / width_km))

    @property
    def exact_area_km2(self) -> float:
        return _ROW_SPACING * (self._girth_km / self.columns) ** 2

    @property
    def _girth_km(self) -> float:
        return (
            2 * math.pi * EARTH_RADIUS_KM * math.cos(math.radians(self.true_latitude))
        )

    @property
    def _rows_to_pole(self) -> float:
        hemisphere_km2 = 2 * math.pi * EARTH_RADIUS_KM**2
        return hemisphere_km2 / (self.columns * self.exact_area_km2)

    def hexagon(self, lat: Column, lng: Column) -> Column:
        """Return ``struct<hex_row, hex_column>`` for the nearest centre in the two adjacent rows."""
        x = (lng + 180) / 360 * self.columns
        y = sin(radians(lat)) * self._rows_to_pole

        def find_nearest_in_row(row: Column) -> tuple[Column, Column]:
            shifted_x = x - pmod(row, lit(2)) / 2
            column = floor(shifted_x + 0.5)
            cell = struct(
                row.cast("int").alias("hex_row"),
                pmod(column, lit(self.columns)).cast("int").alias("hex_column"),
            )
            return cell, F.pow(shifted_x - column, 2) + F.pow(
                (y - row) * _ROW_SPACING, 2
            )

        south_cell, south_distance_sq = find_nearest_in_row(floor(y))
        north_cell, north_distance_sq = find_nearest_in_row(floor(y) + 1)
        return when(south_distance_sq <= north_distance_sq, south_cell).otherwise(
            north_cell
        )

    def centre(self, row: Column, column: Column) -> tuple[Column, Column]:
        """Return the latitude and longitude of a hexagon's centre."""
        sin_lat = greatest(lit(-1.0), least(lit(1.0), row / self._rows_to_pole))
        x = column + pmod(row, lit(2)) / 2
        return degrees(asin(sin_lat)), x / self.columns * 360 - 180
