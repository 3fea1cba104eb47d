"""Batch risk scoring of requests by location and hour of day.

The score is a heuristic, not a probability. It is the product of hotspot proximity (the maximum
distance-decayed risk index), the relative risk of the current weather, and the square root of the
state's hourly accident factor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    greatest,
    hour,
    isnotnull,
    least,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    try_element_at,
    upper,
    when,
)

from roadpulse.functions.severity import risk_level
from roadpulse.functions.times import utc_now
from roadpulse.functions.weather import with_weather_bucket
from roadpulse.operators.hotspots import describe_hotspots
from roadpulse.operators.joins import lookup_join
from roadpulse.operators.nearest import NeighbourSearch
from roadpulse.operators.weather import (
    REQUEST_MAX_AGE_SECONDS,
    extract_observations,
    observed,
    successful_call,
    with_weather_call,
)
from roadpulse.plans.archive.overview import hourly_profile
from roadpulse.plans.hotspots.clusters import run_cluster_hotspots
from roadpulse.plans.hotspots.grids import CELL_KEYS, dense_cells, with_cell
from roadpulse.plans.statistics.risk_factors import publish_weather_risk, weather_risk
from roadpulse.scratch import checkpoint
from roadpulse.session import run_concurrently
from roadpulse.sources import layouts
from roadpulse.sources.datasets import read_dataset
from roadpulse.sources.warehouse import Warehouse

NUM_NEAREST_HOTSPOTS = 10
RADII_KM = range(2, 51)
MIN_PROXIMITY = 5.0
MIN_HOUR_FACTOR = 0.05
MAX_SCORE = 100.0
HOTSPOT_DETAILS = ("city", "top_street", "accidents", "avg_severity")
WEATHER_DETAILS = ("temperature_f", "visibility_mi", "wind_speed_mph", "is_night")


def find_hotspots_within_radius(
    requests: DataFrame,
    hotspots: DataFrame,
    key_cols: Sequence[str],
    detail_cols: Sequence[str] = (),
) -> DataFrame:
    """Find the nearest hotspots within each request's radius. ``key_cols`` identify a hotspot."""
    targets = hotspots.select(*key_cols, "lat", "lng", "risk_index", *detail_cols)
    query_points = requests.select("request_id", "lat", "lng", "radius_km")
    search = NeighbourSearch(targets, key_cols, NUM_NEAREST_HOTSPOTS, max(RADII_KM))
    return search.nearest(query_points, "request_id", col("radius_km"))


def with_current_weather(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Join each request to the weather in its grid cell as of the request time."""
    joined = with_weather_call(requests, readings, "asked_at", REQUEST_MAX_AGE_SECONDS)
    weather = observed(col("call.reading"))
    return joined.withColumn("call", successful_call()).select(
        *requests.columns,
        "call.reading_id",
        (col("asked_at") - col("call.fetched_at")).cast("int").alias("age_seconds"),
        *[
            when(isnotnull("call"), weather[name]).alias(name)
            for name in WEATHER_DETAILS
        ],
        weather["weather_bucket"].alias("weather_bucket"),
    )


def hour_factors(state_hours: DataFrame) -> DataFrame:
    """Compute the ratio of accidents to the state's hourly mean for each state and all 24 hours.

    The mean excludes hours with no accidents.
    """
    profiles = state_hours.groupBy("state").agg(
        map_from_entries(collect_list(struct("hour", "accidents"))).alias("by_hour"),
        avg("accidents").alias("usual"),
    )
    hourly_count = coalesce(try_element_at("by_hour", "hour_of_day"), lit(0))
    return profiles.withColumn(
        "hour_of_day", explode(sequence(lit(0), lit(23)))
    ).select("state", "hour_of_day", (hourly_count / col("usual")).alias("hour_factor"))


def assess(
    requests: DataFrame,
    nearby: DataFrame,
    weather_risks: DataFrame,
    state_hours: DataFrame,
) -> DataFrame:
    """Score weather-enriched requests, using neutral defaults for missing factors."""
    decay_km = greatest(col("radius_km") / 2, lit(1.0))
    decayed_risk = col("risk_index") * exp(-col("distance_km") / decay_km)
    proximity = nearby.groupBy("request_id").agg(
        count("*").cast("int").alias("hotspots"), F.max(decayed_risk).alias("proximity")
    )
    # Safe to broadcast: at most one row for each of the eight weather buckets.
    weather_lookup = broadcast(
        weather_risks.selectExpr(
            "bucket AS weather_bucket", "relative_risk AS weather_rr"
        )
    )
    enriched = requests.withColumn("state", upper("state")).join(
        proximity, "request_id", "left"
    )
    hour_lookup = checkpoint(hour_factors(state_hours))
    score = (
        greatest("proximity", lit(MIN_PROXIMITY))
        * col("weather_rr")
        * sqrt(greatest("hour_factor", lit(MIN_HOUR_FACTOR)))
    )
    factor_cols = (
        "hotspots",
        "proximity",
        "weather_bucket",
        "weather_rr",
        "hour_factor",
    )
    return (
        lookup_join(
            enriched, hour_lookup, ["state", "hour_of_day"], "request_id", "left"
        )
        .join(weather_lookup, "weather_bucket", "left")
        .fillna(
            {"hotspots": 0, "proximity": 0.0, "weather_rr": 1.0, "hour_factor": 1.0}
        )
        .select("request_id", *factor_cols, least(score, lit(MAX_SCORE)).alias("score"))
        .withColumn("level", risk_level(col("score")))
    )


def assess_with_reasons(
    requests: DataFrame,
    nearby: DataFrame,
    weather_risks: DataFrame,
    state_hours: DataFrame,
) -> DataFrame:
    """Score requests with ``assess`` and add weather and hotspot details.

    Returns one row per request and nearby hotspot, or one row with rank 0 if a request has none.
    """
    requests = checkpoint(requests)
    nearby = checkpoint(nearby)
    hotspot_cols = ("rank", "distance_km", "risk_index", *HOTSPOT_DETAILS)
    score_cols = ("score", "level", "weather_bucket", "weather_rr", "hour_factor")
    return (
        assess(requests, nearby, weather_risks, state_hours)
        .join(requests.select("request_id", *WEATHER_DETAILS), "request_id")
        .join(nearby.select("request_id", *hotspot_cols), "request_id", "left")
        .fillna({"rank": 0})
        .select("request_id", *hotspot_cols, *score_cols, *WEATHER_DETAILS)
    )


def score_requests_from_views(
    requests: DataFrame,
    readings: DataFrame,
    warehouse: Warehouse,
    include_reasons: bool = False,
) -> DataFrame:
    """Score requests from the published views alone, without reading the archive."""
    score_fn, detail_cols = (
        (assess_with_reasons, HOTSPOT_DETAILS) if include_reasons else (assess, ())
    )
    return score_fn(
        with_current_weather(requests, readings),
        find_hotspots_within_radius(
            requests, warehouse[layouts.HOTSPOTS].read(), ["cluster_id"], detail_cols
        ),
        warehouse[layouts.WEATHER_RISK].read(),
        warehouse[layouts.STATE_HOURS].read(),
    )


def run_risk_answers(
    requests: DataFrame, readings: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Score requests, overwrite the ``RISK_ANSWERS`` view and return its contents."""
    view = warehouse[layouts.RISK_ANSWERS]
    view.replace(score_requests_from_views(requests, readings, warehouse))
    return view.read()


def normalize_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize successful weather API responses into grid cell observations."""
    return extract_observations(read_dataset(spark, data_dir, "weather_readings"))


def request_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with its grid cell's weather from the preceding ten minutes."""
    requests, readings = _read_requests_and_readings(spark, data_dir)
    return with_current_weather(requests, readings).select(
        "request_id", "reading_id", "age_seconds", "temperature_f", "weather_bucket"
    )


def nearest_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest grid hotspots within each request's radius."""
    requests = read_dataset(spark, data_dir, "risk_requests")
    hotspots = dense_cells(read_dataset(spark, data_dir, "accidents"))
    return find_hotspots_within_radius(requests, hotspots, CELL_KEYS).select(
        "request_id", "rank", *CELL_KEYS, "distance_km", "risk_index"
    )


def risk_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's risk score and level using grid hotspots from the archive."""
    requests, readings = _read_requests_and_readings(spark, data_dir)
    accidents = read_dataset(spark, data_dir, "accidents")
    return assess(
        with_current_weather(requests, readings),
        find_hotspots_within_radius(requests, dense_cells(accidents), CELL_KEYS),
        *_weather_risks_and_hours(accidents),
    )


def risk_check_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``risk_check`` scores with the underlying hotspot and weather details."""
    requests, readings = _read_requests_and_readings(spark, data_dir)
    accidents = read_dataset(spark, data_dir, "accidents")
    hotspots = describe_hotspots(with_cell(accidents), CELL_KEYS)
    return assess_with_reasons(
        with_current_weather(requests, readings),
        find_hotspots_within_radius(requests, hotspots, CELL_KEYS, HOTSPOT_DETAILS),
        *_weather_risks_and_hours(accidents),
    )


def risk_check_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's risk score and level from published views with k-means hotspots."""
    warehouse = Warehouse.scratch(spark)
    accidents = read_dataset(spark, data_dir, "accidents")
    profile = hourly_profile(accidents).withColumn("loaded_at", utc_now())
    run_concurrently(
        spark,
        lambda: run_cluster_hotspots(accidents, warehouse),
        lambda: publish_weather_risk(weather_risk(accidents), warehouse),
        lambda: warehouse[layouts.STATE_HOURS].replace(profile),
    )
    return score_requests_from_views(
        *_read_requests_and_readings(spark, data_dir), warehouse
    )


def _weather_risks_and_hours(accidents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute weather risks and hourly accident counts per state in a single archive scan."""
    group_cols = (
        "state",
        hour("start_time").alias("hour"),
        "weather_bucket",
        "severity",
    )
    counts = checkpoint(with_weather_bucket(accidents).groupBy(*group_cols).count())
    state_hours = counts.groupBy("state", "hour").agg(F.sum("count").alias("accidents"))
    return weather_risk(counts, col("count")), state_hours


def _read_requests_and_readings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_dataset(spark, data_dir, "risk_requests"),
        read_dataset(spark, data_dir, "weather_readings"),
    )
