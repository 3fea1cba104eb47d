"""Single-pass approximations of aggregates that would otherwise shuffle every street or value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
    year,
)

from roadpulse.functions.numbers import is_present
from roadpulse.operators.sketches import heavy_hitters
from roadpulse.schemas import WEATHER_MEASURES
from roadpulse.sources.datasets import read_dataset

STREET_KEYS = ("street", "city", "state")

# The median's relative rank error is at most 1 / _MEDIAN_ACCURACY.
_MEDIAN_ACCURACY = 2000
# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14


def approx_weather_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median of each weather measure per state, for imputing missing values."""
    summaries = []
    for measure in WEATHER_MEASURES:
        value = when(is_present(col(measure)), col(measure))
        median = percentile_approx(value, 0.5, _MEDIAN_ACCURACY).alias("median")
        summaries.append(
            struct(lit(measure).alias("measure"), count(value).alias("n"), median)
        )
    return (
        read_dataset(spark, data_dir, "accidents")
        .groupBy("state")
        .agg(array(*summaries).alias("summaries"))
        .select("state", inline("summaries"))
        .filter(col("n") > 0)
    )


def approx_distinct_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of streets with accidents per state and year, per state, and overall.

    Each accident is added to one HyperLogLog sketch; rollup rows are unions of those sketches.
    """
    return (
        _read_accidents_with_street(spark, data_dir)
        .groupBy("state", year("start_time").alias("year"))
        .agg(
            count("*").alias("accidents"),
            hll_sketch_agg(xxhash64(*STREET_KEYS), _HLL_BITS).alias("sketch"),
        )
        .rollup("state", "year")
        .agg(
            F.sum("accidents").alias("accidents"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("streets"),
        )
    )


def approx_dangerous_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate severity sums for all streets with at least 0.2% of the total, none below 0.1%."""
    accidents = _read_accidents_with_street(spark, data_dir)
    return heavy_hitters(
        accidents,
        STREET_KEYS,
        weight="severity",
        share=0.0015,
        error=0.0004,
        name="severity_score",
    )


def _read_accidents_with_street(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "accidents").filter(col("street") != "")
