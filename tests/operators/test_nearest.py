import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from roadpulse.functions.geo import EARTH_RADIUS_KM
from roadpulse.operators import nearest
from roadpulse.operators.joins import salted_join
from roadpulse.operators.nearest import NeighbourSearch
from tests.builders import make_df
from tests.compare import collect_sorted_rows

TARGETS_SCHEMA = "target int, lat double, lng double"
POINTS_SCHEMA = "point int, lat double, lng double, radius double"
INVALID_COORDINATES = [
    (None, 0.0),
    (0.0, None),
    (91.0, 0.0),
    (0.0, 181.0),
    (math.nan, 0.0),
]


def generate_clustered_positions(rng, count):
    """Yield positions clustered at several scales around a city, the antimeridian and the North Pole."""
    for _ in range(count):
        lat, lng = rng.choice(
            [(25.77, -80.2), (25.77, -80.2), (0.0, 180.0), (90.0, 0.0)]
        )
        spread = rng.choice([0, 1e-5, 1e-3, 0.1])
        lng += (
            rng.uniform(-180, 180)
            if lat == 90 and spread
            else rng.uniform(-spread, spread)
        )
        yield lat - rng.uniform(0, spread), (lng + 180) % 360 - 180


def distance_km(start, end):
    def to_unit_vector(lat, lng):
        lat, lng = math.radians(lat), math.radians(lng)
        return (
            math.cos(lat) * math.cos(lng),
            math.cos(lat) * math.sin(lng),
            math.sin(lat),
        )

    return (
        2
        * EARTH_RADIUS_KM
        * math.asin(min(1, math.dist(to_unit_vector(*start), to_unit_vector(*end)) / 2))
    )


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize(("k", "whole_metres"), [(1, False), (5, True)])
def test_nearest_neighbours_match_brute_force(spark, k, whole_metres):
    rng = random.Random(k)
    targets = list(enumerate(generate_clustered_positions(rng, 600)))
    points = [
        (n, coords, rng.choice([0.05, 5.0]))
        for n, coords in enumerate(generate_clustered_positions(rng, 200))
    ]
    expected = []
    for point, coords, radius in points:
        distances = [
            (distance_km(coords, target_coords), target)
            for target, target_coords in targets
        ]
        ranked = sorted(
            (round(km, 3) if whole_metres else km, target) for km, target in distances
        )
        within_radius = [target for km, target in ranked if km <= radius]
        expected += [
            (point, rank, target) for rank, target in enumerate(within_radius[:k], 1)
        ]

    targets += enumerate(INVALID_COORDINATES, 1000)
    points += [(n, coords, 5.0) for n, coords in enumerate(INVALID_COORDINATES, 1000)]
    search = NeighbourSearch(
        make_df(spark, TARGETS_SCHEMA, [(n, *coords) for n, coords in targets]),
        ["target"],
        k,
        reach_km=5,
        whole_metres=whole_metres,
        cube_capacity=90,
    )
    points_df = make_df(
        spark, POINTS_SCHEMA, [(n, *coords, radius) for n, coords, radius in points]
    )
    neighbours = search.nearest(points_df, "point", col("radius"))
    assert collect_sorted_rows(neighbours, "point", "rank", "target") == expected


def test_empty_targets_return_no_neighbours(spark):
    search = NeighbourSearch(make_df(spark, TARGETS_SCHEMA, []), ["target"], 3, 5)
    assert search.nearest(
        make_df(spark, POINTS_SCHEMA, [(1, 0.0, 0.0, 5.0)]), "point"
    ).isEmpty()


def test_hot_grid_cell_does_not_cause_partition_skew(spark, configure, monkeypatch):
    def salted_join_spy(*args, **kwargs):
        joined = salted_join(*args, **kwargs)
        partition_counts = [
            count for _, count in joined.groupBy(spark_partition_id()).count().collect()
        ]
        max_partition_fractions.append(max(partition_counts) / sum(partition_counts))
        return joined

    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(nearest, "salted_join", salted_join_spy)
    max_partition_fractions = []
    targets = spark.range(300).selectExpr(
        "int(id) AS target", "20 + id / 10 AS lat", "-80D AS lng"
    )
    # A third of the points share one position, and another third are within metres of it.
    offset = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id / 1e9 ELSE id / 1000 END"
    points = spark.range(30_000).selectExpr(
        "id", f"20 + {offset} AS lat", "-80D AS lng"
    )
    assert (
        NeighbourSearch(targets, ["target"], 1, 6).nearest(points, "id").count()
        > 29_900
    )
    assert len(max_partition_fractions) == 2 and max(max_partition_fractions) < 0.25


def test_dense_cluster_does_not_inflate_broadcast_size(spark, monkeypatch):
    def broadcast_spy(df, broadcast=F.broadcast):
        broadcast_row_counts.append(df.count())
        return broadcast(df)

    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    broadcast_row_counts = []
    # 300 targets lie within 330 metres; the rest are spaced about a kilometre apart.
    offset = "IF(id < 300, id / 1e5, id / 100)"
    targets = spark.range(3000).selectExpr(
        "id AS target", f"20 + {offset} AS lat", "-80D AS lng"
    )
    points = make_df(
        spark, POINTS_SCHEMA, [(1, 20.0, -80.0, 5.0), (2, 40.001, -80.0, 5.0)]
    )
    neighbours = NeighbourSearch(targets, ["target"], 2, 5).nearest(points, "point")
    assert collect_sorted_rows(neighbours, "point", "target") == [
        (1, 0),
        (1, 1),
        (2, 2000),
        (2, 2001),
    ]
    assert 3000 <= sum(broadcast_row_counts) < 3300
