import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asin, col, count, inline, lit

from roadpulse.functions.geo import EARTH_RADIUS_KM, great_circle_km
from roadpulse.functions.hexagons import HexagonGrid
from tests.builders import make_df


@pytest.mark.parametrize(
    ("positions", "degrees"),
    [
        ((0, 0, 1, 0), 1),
        ((0, 179.5, 0, -179.5), 1),
        ((90, 10, 90, 70), 0),
        ((12, 5, -12, -175), 180),
    ],
)
def test_great_circle_distance(spark, positions, degrees):
    (km,) = spark.range(1).select(great_circle_km(*map(lit, positions))).first()
    assert km == pytest.approx(math.radians(degrees) * EARTH_RADIUS_KM, abs=1e-3)


def test_uniform_points_are_evenly_distributed_across_hexagons(spark):
    grid = HexagonGrid(area_km2=1e6)
    n_points = 500_000
    golden_spiral_df = spark.range(n_points).select(
        F.degrees(asin(2 * (col("id") + 0.5) / n_points - 1)).alias("lat"),
        (col("id") * 137.50776405 % 360 - 180).alias("lng"),
    )
    hexagons_df = golden_spiral_df.groupBy(grid.hexagon(col("lat"), col("lng"))).agg(
        count("*").alias("n"), F.max(F.abs("lat")).alias("highest")
    )
    counts = [row["n"] for row in hexagons_df.filter("highest < 75").collect()]
    expected_count = n_points * grid.exact_area_km2 / (4 * math.pi * EARTH_RADIUS_KM**2)
    assert len(counts) > 400
    assert counts == pytest.approx([expected_count] * len(counts), rel=0.02)


def test_hexagon_contains_its_centre_and_wraps_at_antimeridian(spark):
    grid = HexagonGrid()
    points = [(25.77, -80.2), (52.0, -180.0), (52.0, 180.0), (-33.9, 151.2)]
    hexagon = grid.hexagon(col("lat"), col("lng"))
    indexed_df = make_df(spark, "lat double, lng double", points).select(
        "*", inline(array(hexagon))
    )
    centre = grid.centre(col("hex_row"), col("hex_column"))
    actual = indexed_df.select(
        hexagon, grid.hexagon(*centre), great_circle_km(col("lat"), col("lng"), *centre)
    ).collect()
    assert all(
        point_hex == centre_hex and km < 5 for point_hex, centre_hex, km in actual
    )
    assert actual[1][0] == actual[2][0]
