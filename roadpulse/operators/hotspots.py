"""Hotspot metrics for groups of accidents (clusters, grid cells, hexagons)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lit,
    sqrt,
    stddev_samp,
    struct,
    var_pop,
)

from roadpulse.functions.geo import KM_PER_DEGREE
from roadpulse.functions.severity import SEVERITIES
from roadpulse.operators.joins import lookup_join
from roadpulse.operators.ranking import most_frequent
from roadpulse.operators.totals import merged_totals, severity_totals, with_ratios
from roadpulse.scratch import checkpoint

MIN_ACCIDENTS = 30


def compute_hotspot_metrics(
    accidents: DataFrame, keys: Sequence[str], min_accidents: int = MIN_ACCIDENTS
) -> DataFrame:
    """Compute totals, centroid, radius and risk index for groups with at least ``min_accidents``.

    A risk index of 100 means that a hotspot has the highest accident count and that all of its
    accidents have the maximum severity.
    """
    max_stddev = coalesce(greatest(stddev_samp("lat"), stddev_samp("lng")), lit(0.0))
    hotspots = checkpoint(
        accidents.groupBy(*keys)
        .agg(
            *severity_totals(),
            avg("lat").alias("lat"),
            avg("lng").alias("lng"),
            (KM_PER_DEGREE * max_stddev).alias("radius_km"),
        )
        .filter(col("accidents") >= min_accidents)
    )
    return _with_risk_index(hotspots)


def describe_hotspots(
    accidents: DataFrame, keys: Sequence[str], min_accidents: int = MIN_ACCIDENTS
) -> DataFrame:
    """Return each hotspot's metrics and most frequent ``city``, ``state`` and ``top_street``.

    The metrics match ``compute_hotspot_metrics``. The accidents are scanned once to pre-aggregate
    totals, means and variances per street, from which everything else is derived.
    """
    n, axes = col("accidents"), ("lat", "lng")
    moments = [
        struct(avg(axis).alias("mean"), var_pop(axis).alias("var")) for axis in axes
    ]
    street_stats = checkpoint(
        accidents.groupBy(*keys, "city", "state", "street").agg(
            *severity_totals(),
            *[mean_var.alias(f"own_{axis}") for mean_var, axis in zip(moments, axes)],
        )
    )
    weighted_means = [
        (F.sum(n * col(f"own_{axis}.mean")) / F.sum(n)).alias(axis) for axis in axes
    ]
    centroids = checkpoint(
        street_stats.groupBy(*keys)
        .agg(*weighted_means, F.sum(n).alias("n"))
        .filter(col("n") >= min_accidents)
    )
    sums_of_squares = [
        F.sum(n * (col(f"own_{axis}.var") + (col(f"own_{axis}.mean") - col(axis)) ** 2))
        for axis in axes
    ]
    max_stddev = sqrt(greatest(*sums_of_squares) / greatest(F.sum(n) - 1, lit(1)))
    hotspots = checkpoint(
        lookup_join(street_stats, centroids, keys, "street")
        .groupBy(*keys, *axes)
        .agg(*merged_totals(), (KM_PER_DEGREE * max_stddev).alias("radius_km"))
    )
    top_cities = most_frequent(street_stats, keys, ["city", "state"], n)
    top_streets = most_frequent(street_stats, keys, ["street"], n).withColumnRenamed(
        "street", "top_street"
    )
    return _with_risk_index(hotspots).join(
        top_cities.join(top_streets, list(keys)), list(keys)
    )


def _with_risk_index(hotspots: DataFrame) -> DataFrame:
    max_possible_score = hotspots.agg(F.max("accidents")).scalar() * SEVERITIES[-1]
    return with_ratios(hotspots).withColumn(
        "risk_index", 100 * col("severity_sum") / max_possible_score
    )
