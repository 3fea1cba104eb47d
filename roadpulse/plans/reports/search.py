"""Search reports by content or location."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, avg, coalesce, col, lit

from roadpulse.functions.geo import (
    great_circle_km,
    is_valid_coordinate,
    point_coordinates,
)
from roadpulse.functions.severity import is_severe
from roadpulse.operators.nearest import NeighbourSearch
from roadpulse.sources.datasets import read_dataset

NEARBY_KM = 5.0


def with_position(reports: DataFrame) -> DataFrame:
    """Extract ``lat`` and ``lng`` from ``location`` and drop reports without a valid point."""
    with_coordinates = reports.withColumns(point_coordinates(col("location")))
    return with_coordinates.filter(is_valid_coordinate(col("lat"), col("lng")))


def find_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports that are severe at night, at a junction, or have a null sensor wind chill.

    Reports without a sensor do not match the wind chill filter.
    """
    predicates = {
        "severe_night": is_severe() & col("is_night"),
        "at_junction": array_contains("road.features", "junction"),
        "no_wind_chill": col("sensor").isNotNull()
        & col("sensor.wind_chill_f").isNull(),
    }
    match_flags = [
        predicate.eqNullSafe(True).alias(name) for name, predicate in predicates.items()
    ]
    return (
        read_dataset(spark, data_dir, "incident_reports")
        .select("report_id", "severity", "road.city", *match_flags)
        .filter(" OR ".join(predicates))
    )


def report_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute report count, mean severity and total repair cost (exact to the cent) by state."""
    return (
        read_dataset(spark, data_dir, "incident_reports")
        .groupBy(col("road.state").alias("state"))
        .agg(
            F.count("*").alias("reports"),
            avg("severity").alias("avg_severity"),
            coalesce(F.sum("repair_cost_usd"), lit(0)).alias("repair_cost_usd"),
        )
    )


def reports_near_point(
    spark: SparkSession,
    data_dir: str,
    lat: float = 25.76,
    lng: float = -80.19,
    radius_km: float = NEARBY_KM,
) -> DataFrame:
    """Return reports within ``radius_km`` of a point (default: downtown Miami), with distances."""
    distance = great_circle_km(lit(lat), lit(lng), col("lat"), col("lng"))
    return (
        with_position(read_dataset(spark, data_dir, "incident_reports"))
        .withColumn("distance_km", distance)
        .filter(col("distance_km") <= radius_km)
        .select("report_id", "road.street", _whole_metres())
    )


def nearest_reports(
    spark: SparkSession, data_dir: str, count: int = 10, radius_km: float = NEARBY_KM
) -> DataFrame:
    """Return the reports nearest to each risk request.

    Distances are compared in whole metres, with ties broken by the lowest ``report_id``.
    """
    reports = with_position(read_dataset(spark, data_dir, "incident_reports"))
    targets = reports.select("report_id", "severity", "lat", "lng")
    requests = read_dataset(spark, data_dir, "risk_requests").select(
        "request_id", "lat", "lng"
    )
    search = NeighbourSearch(
        targets, ["report_id"], count, radius_km, whole_metres=True
    )
    return search.nearest(requests, "request_id").select(
        "request_id", "rank", "report_id", _whole_metres(), "severity"
    )


def _whole_metres() -> Column:
    return F.round(col("distance_km") * 1000).cast("int").alias("distance_m")
