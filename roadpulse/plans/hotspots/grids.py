"""Hotspot detection on a fixed grid. Unlike clustering, the results are deterministic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, lit

from roadpulse.functions.geo import grid_cell
from roadpulse.functions.hexagons import HexagonGrid
from roadpulse.functions.once import expand_struct
from roadpulse.operators.hotspots import (
    MIN_ACCIDENTS,
    describe_hotspots,
    compute_hotspot_metrics,
)
from roadpulse.operators.ranking import with_global_rank
from roadpulse.sources import layouts
from roadpulse.sources.datasets import read_dataset
from roadpulse.sources.warehouse import Warehouse

CELLS_PER_DEGREE = 16
CELL_KEYS = ("cell_lat", "cell_lng")
HEXAGON_KEYS = ("hex_row", "hex_column")


def with_cell(accidents: DataFrame) -> DataFrame:
    return accidents.withColumns(grid_cell(CELLS_PER_DEGREE))


def dense_cells(accidents: DataFrame) -> DataFrame:
    """Return the coordinates and risk index of each grid hotspot, without names or ranks."""
    return compute_hotspot_metrics(with_cell(accidents), CELL_KEYS).select(
        *CELL_KEYS, "lat", "lng", "risk_index"
    )


def run_grid_hotspots(
    accidents: DataFrame, warehouse: Warehouse, min_accidents: int = MIN_ACCIDENTS
) -> DataFrame:
    """Overwrite the square-grid hotspot view."""
    view = warehouse[layouts.GRID_HOTSPOTS]
    view.replace(_ranked_hotspots(with_cell(accidents), CELL_KEYS, min_accidents))
    return view.read()


def run_hexagon_hotspots(
    accidents: DataFrame,
    warehouse: Warehouse,
    area_km2: float = HexagonGrid.area_km2,
    min_accidents: int = MIN_ACCIDENTS,
) -> DataFrame:
    """Overwrite the hexagonal-grid hotspot view, using cells of approximately ``area_km2``."""
    grid = HexagonGrid(area_km2)
    hexagon = grid.hexagon(col("lat"), col("lng"))
    binned_df = accidents.select("*", expand_struct(hexagon))
    centre_lat, centre_lng = grid.centre(*map(col, HEXAGON_KEYS))
    geometry_cols = {
        "centre_lat": centre_lat,
        "centre_lng": centre_lng,
        "area_km2": lit(grid.exact_area_km2),
        "accidents_per_km2": col("accidents") / grid.exact_area_km2,
    }
    view = warehouse[layouts.HEXAGON_HOTSPOTS]
    view.replace(
        _ranked_hotspots(binned_df, HEXAGON_KEYS, min_accidents).withColumns(
            geometry_cols
        )
    )
    return view.read()


def grid_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 1/16-degree grid cells with at least 30 accidents, ranked by risk."""
    return run_grid_hotspots(
        read_dataset(spark, data_dir, "accidents"), Warehouse.scratch(spark)
    )


def hexagon_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return equal-area hexagons with at least 30 accidents, ranked by risk.

    A lat/lng grid cell in Florida is a third larger than one in Washington, which inflates its
    count. Equal-area hexagons make hotspots comparable across the country.
    """
    accidents = read_dataset(spark, data_dir, "accidents")
    return run_hexagon_hotspots(accidents, Warehouse.scratch(spark))


def _ranked_hotspots(
    accidents: DataFrame, keys: Sequence[str], min_accidents: int
) -> DataFrame:
    order_by = [desc("severity_sum"), *map(asc, keys)]
    return with_global_rank(describe_hotspots(accidents, keys, min_accidents), order_by)
