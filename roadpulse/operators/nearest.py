"""Exact geospatial k-nearest-neighbour (kNN) join for large sets of points and targets."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)

from roadpulse.functions.geo import cartesian_km, great_circle_km, is_valid_coordinate
from roadpulse.operators.joins import fits_broadcast, salted_join
from roadpulse.operators.ranking import top_per_group
from roadpulse.scratch import checkpoint
from roadpulse.session import by_key

_AXES = "xyz"
_CUBE = [f"_cube_{axis}" for axis in _AXES]
_SUBCUBE = [f"_part_{axis}" for axis in _AXES]
# Cube indices repeat across levels, so the node key includes the depth.
_NODE = ["_depth", *_CUBE]
_SPLIT_FACTOR = 4
_MIN_SIDE_KM = 1e-4
_FLOAT_TOLERANCE_KM = 1e-6

# Per-axis offsets from a point to a cube's bounding box, and from a point to a target.
_MIN_BOX_OFFSET_SQL = "greatest(_low_{0} - _{0}, _{0} - _high_{0}, 0)"
_MAX_BOX_OFFSET_SQL = "greatest(_{0} - _low_{0}, _high_{0} - _{0})"
_TARGET_OFFSET_SQL = "_{0} - _target_{0}"


class NeighbourSearch:
    """Find the ``k`` nearest targets to each point using equi-joins on a hierarchical 3D grid.

    A plain radius join is quadratic in dense areas. Instead, each point starts from the (at most
    eight) top-level cubes that intersect its radius and descends level by level. At each level,
    target counts and bounding boxes are used to prune cubes that cannot contain a nearest
    neighbour. Only cubes with more than ``cube_capacity`` targets are split, so the cost per point
    barely grows with density and a dense area adds no cubes elsewhere. Cartesian coordinates need
    no special handling at the poles or the antimeridian.

    Cube and target tables are broadcast when small enough. Otherwise, points are deduplicated by
    location before the search, and joins on skewed cubes are salted.

    ``targets`` must have ``lat``, ``lng`` and identifying columns, which ``tie_breakers`` lists in
    the order used to break distance ties. ``reach_km`` is the maximum search radius. If
    ``whole_metres`` is set, distances are rounded to the nearest metre before comparison.
    """

    def __init__(
        self,
        targets: DataFrame,
        tie_breakers: Sequence[str],
        k: int,
        reach_km: float,
        whole_metres: bool = False,
        cube_capacity: int = 128,
    ):
        self._ties = list(tie_breakers)
        self._k = k
        self._whole_metres = whole_metres
        self._reach_km = reach_km
        self._slack_km = _FLOAT_TOLERANCE_KM + (0.001 if whole_metres else 0)
        self._top_side_km = 2 * (reach_km + self._slack_km)
        self._payload = [name for name in targets.columns if name not in ("lat", "lng")]

        # Only the first k targets at the same location can be nearest neighbours.
        candidates = top_per_group(
            _placed(targets), ["lat", "lng"], tie_breakers, k
        ).drop("rank")
        targets_xyz = checkpoint(_with_xyz(candidates))
        # No level has more cubes than targets, so one size check often covers every level.
        self._few_targets = fits_broadcast(targets_xyz)
        self._levels: dict[float, DataFrame] = {}
        self._few_cubes: dict[float, bool] = {}
        side_km = self._top_side_km
        capacity = max(cube_capacity, k)
        indexed = targets_xyz.withColumns(
            {"_depth": lit(0), **_cube_index_columns(side_km, _CUBE)}
        )
        cubes = checkpoint(_summarise_cubes(targets_xyz, side_km))
        while _max_targets_per_cube(cubes) > capacity and side_km > _MIN_SIDE_KM:
            depth = len(self._levels)
            side_km = side_km / _SPLIT_FACTOR
            oversized = cubes.filter(col("_targets") > capacity).select(
                lit(depth), *_SUBCUBE
            )
            indexed = self._moved_to_parts(indexed, oversized.toDF(*_NODE), side_km)
            cubes = checkpoint(
                _summarise_cubes(indexed.filter(col("_depth") > depth), side_km)
            )
            self._levels[side_km] = cubes.withColumn("_depth", lit(depth))
            self._few_cubes[side_km] = self._few_targets or fits_broadcast(cubes)
        coordinate_cols = ("lat", "lng", *(f"_{axis}" for axis in _AXES))
        target_aliases = {
            name: f"_target_{name.lstrip('_')}" for name in coordinate_cols
        }
        self._targets = indexed.withColumnsRenamed(target_aliases)

    def nearest(
        self, points: DataFrame, key: str, radius_km: Column | None = None
    ) -> DataFrame:
        """Return one row per point and neighbour, with its ``rank`` and ``distance_km``.

        ``points`` must have a unique ``key``, ``lat`` and ``lng``; all input columns are preserved.
        Points with invalid coordinates are dropped. ``radius_km`` defaults to ``reach_km``.
        """
        radius_km = lit(self._reach_km) if radius_km is None else radius_km
        if self._few_targets:
            return self._search(_placed(points), key, radius_km)
        queries = _placed(points).withColumn("_radius", radius_km)
        join_keys = ["lat", "lng", "_radius"]
        counts = queries.groupBy(*join_keys).agg(count("*").alias("group_rows"))
        locations = checkpoint(
            counts.withColumn("_place", monotonically_increasing_id())
        )
        neighbours = self._search(
            locations.drop("group_rows"), "_place", col("_radius")
        )
        joined = salted_join(queries, neighbours, join_keys, [key], sizes=locations)
        return joined.select(*points.columns, *self._payload, "distance_km", "rank")

    def _moved_to_parts(
        self, targets: DataFrame, oversized: DataFrame, side_km: float
    ) -> DataFrame:
        """Reassign targets in ``oversized`` cubes to subcubes, leaving other targets unchanged."""
        can_broadcast = self._few_targets or fits_broadcast(oversized)
        splits = oversized.withColumn("_is_split", lit(True))
        flagged = _join_on_cube(
            targets, splits, _NODE, struct("lat", "lng"), can_broadcast, "left"
        )
        updates = {"_depth": col("_depth") + 1, **_cube_index_columns(side_km, _CUBE)}
        return flagged.withColumns(
            _conditional_updates(col("_is_split"), updates)
        ).select(*targets.columns)

    def _search(self, points: DataFrame, key: str, radius_km: Column) -> DataFrame:
        frontier = self._with_first_bound(
            _with_xyz(by_key(points, key)), key, radius_km
        )
        for axis, cube_col in zip(_AXES, _CUBE):
            min_index, max_index = (
                floor((col(f"_{axis}") + sign * col("_bound")) / self._top_side_km)
                for sign in (-1, 1)
            )
            frontier = frontier.withColumn(
                cube_col, explode(sequence(min_index, max_index))
            )
        initial_stats = {
            "_near": lit(0.0),
            "_far": lit(math.inf),
            "_held": lit(0).cast("long"),
        }
        frontier = frontier.withColumns({"_depth": lit(0), **initial_stats})
        for side_km in self._levels:
            frontier = self._step_down(frontier, side_km, key)

        distance = great_circle_km(
            *map(col, ("lat", "lng", "_target_lat", "_target_lng"))
        )
        if self._whole_metres:
            distance = floor(distance * 1000 + 0.5) / 1000
        pairs = (
            _join_on_cube(
                frontier.drop(*initial_stats),
                self._targets,
                _NODE,
                key,
                self._few_targets,
            )
            .filter(_euclidean_norm(_TARGET_OFFSET_SQL) <= col("_bound"))
            .select(*points.columns, *self._payload, distance.alias("distance_km"))
            .filter(col("distance_km") <= radius_km)
        )
        return top_per_group(pairs, [key], ["distance_km", *self._ties], self._k)

    def _with_first_bound(
        self, points: DataFrame, key: str, radius_km: Column
    ) -> DataFrame:
        """Add ``_bound``: the radius, tightened if an enclosing cube has at least ``k`` targets.

        Bounds are chord distances, which have the same ordering as great-circle distances.
        """
        bounded = points.withColumn("_bound", radius_km + self._slack_km)
        new_bound = least(
            "_bound", _euclidean_norm(_MAX_BOX_OFFSET_SQL) + self._slack_km
        ).alias("_bound")
        for side_km, cubes in self._levels.items():
            eligible_cubes = cubes.filter(col("_targets") >= self._k)
            indexed = bounded.withColumns(_cube_index_columns(side_km, _SUBCUBE))
            joined = _join_on_cube(
                indexed, eligible_cubes, _SUBCUBE, key, self._few_cubes[side_km], "left"
            )
            bounded = joined.select(*points.columns, new_bound)
        return bounded

    def _step_down(self, frontier: DataFrame, side_km: float, key: str) -> DataFrame:
        """Expand split cubes into their non-empty subcubes and prune cubes beyond the bound."""
        within_bound = col("_near") <= col("_bound")
        distance_window = Window.partitionBy(key).orderBy("_far")
        point_window = distance_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        candidate_bound = when(
            F.sum("_held").over(distance_window) >= self._k, col("_far")
        )
        new_bound = F.min("_holds_k").over(point_window) + self._slack_km
        updates = {
            "_depth": col("_depth") + 1,
            **dict(zip(_CUBE, map(col, _SUBCUBE))),
            "_near": _euclidean_norm(_MIN_BOX_OFFSET_SQL),
            "_far": _euclidean_norm(_MAX_BOX_OFFSET_SQL),
            "_held": col("_targets"),
        }
        return (
            _join_on_cube(
                frontier,
                self._levels[side_km],
                _NODE,
                key,
                self._few_cubes[side_km],
                "left",
            )
            .withColumns(_conditional_updates(col("_targets").isNotNull(), updates))
            .select(*frontier.columns)
            .filter(within_bound)
            .withColumn("_holds_k", candidate_bound)
            .withColumn("_bound", least("_bound", new_bound))
            .filter(within_bound)
            .select(*frontier.columns)
        )


def _join_on_cube(
    points: DataFrame,
    table: DataFrame,
    join_keys: list[str],
    key: str | Column,
    can_broadcast: bool,
    how: str = "inner",
) -> DataFrame:
    if can_broadcast:
        return points.join(broadcast(table), join_keys, how)
    return salted_join(checkpoint(points), table, join_keys, [key], how)


def _conditional_updates(
    condition: Column, changes: dict[str, Column]
) -> dict[str, Column]:
    return {
        name: when(condition, value).otherwise(col(name))
        for name, value in changes.items()
    }


def _placed(df: DataFrame) -> DataFrame:
    return df.filter(is_valid_coordinate(col("lat"), col("lng")))


def _with_xyz(df: DataFrame) -> DataFrame:
    coordinates = cartesian_km(col("lat"), col("lng"))
    return df.withColumns(
        {f"_{axis}": value for axis, value in zip(_AXES, coordinates)}
    )


def _cube_index_columns(side_km: float, names: Sequence[str]) -> dict[str, Column]:
    return {name: floor(col(f"_{axis}") / side_km) for name, axis in zip(names, _AXES)}


def _summarise_cubes(targets: DataFrame, side_km: float) -> DataFrame:
    """Return the target count, bounding box and parent of each non-empty cube (``_part_*``)."""
    bbox_aggs = [
        expr(f"{agg_func}(_{axis}) AS _{bound}_{axis}")
        for axis in _AXES
        for agg_func, bound in (("min", "low"), ("max", "high"))
    ]
    return (
        targets.withColumns(_cube_index_columns(side_km, _SUBCUBE))
        .groupBy(*_SUBCUBE)
        .agg(count("*").alias("_targets"), *bbox_aggs)
        .withColumns(
            {
                parent: floor(col(child) / _SPLIT_FACTOR)
                for parent, child in zip(_CUBE, _SUBCUBE)
            }
        )
    )


def _max_targets_per_cube(cubes: DataFrame) -> int:
    return cubes.agg(F.max("_targets")).first()[0] or 0


def _euclidean_norm(offset_template: str) -> Column:
    sum_of_squares = " + ".join(
        f"pow({offset_template.format(axis)}, 2)" for axis in _AXES
    )
    return expr(f"sqrt({sum_of_squares})")
