"""Map free text and weather codes to weather buckets, and coordinates to weather grid cells."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, rint, when

UNKNOWN, OTHER = "Unknown", "Other"

# Keywords for each bucket, in priority order, so "Freezing Rain" maps to Snow.
BUCKET_KEYWORDS = {
    "Thunderstorm": ("thunder", "t-storm", "tornado", "squall"),
    "Snow": ("snow", "sleet", "ice", "freezing", "hail", "wintry"),
    "Rain": ("rain", "drizzle", "shower"),
    "Fog": ("fog", "mist", "haze", "smoke", "dust", "sand"),
    "Cloudy": ("cloud", "overcast"),
    "Clear": ("clear", "fair"),
}

# WMO weather codes for each bucket.
BUCKET_CODES = {
    "Clear": (0, 1),
    "Cloudy": (2, 3),
    "Fog": (45, 48),
    "Rain": (*range(51, 56), *range(61, 66), *range(80, 83)),
    "Snow": (56, 57, 66, 67, *range(71, 78), 85, 86),
    "Thunderstorm": tuple(range(95, 100)),
}

BUCKETS = (*BUCKET_KEYWORDS, OTHER, UNKNOWN)
METRES_PER_MILE = 1609.34
WEATHER_CELLS_PER_DEGREE = 4


def classify_keywords(
    text: Column,
    rules: Mapping[str, Sequence[str]],
    blank: str = UNKNOWN,
    other: str = OTHER,
) -> Column:
    """Return the label of the first rule with a keyword that is a substring of ``text``."""
    matches = [
        when(reduce(operator.or_, map(text.contains, keywords)), label)
        for label, keywords in rules.items()
    ]
    return coalesce(*matches, when(text.rlike(r"(?U)\S"), other), lit(blank))


def with_weather_bucket(df: DataFrame) -> DataFrame:
    """Derive ``weather_bucket`` from ``weather_condition``, unless the column already exists."""
    if "weather_bucket" in df.columns:
        return df
    # Use a separate projection so the text is lowercased once rather than once per keyword.
    lowercased_df = df.withColumn("weather_bucket", lower("weather_condition"))
    return lowercased_df.withColumn(
        "weather_bucket", classify_keywords(col("weather_bucket"), BUCKET_KEYWORDS)
    )


def code_bucket(code: Column) -> Column:
    matches = [
        when(code.isin(*codes), bucket) for bucket, codes in BUCKET_CODES.items()
    ]
    return coalesce(*matches, when(code.isNotNull(), OTHER), lit(UNKNOWN))


def metres_to_miles(metres: Column) -> Column:
    return F.round(metres / METRES_PER_MILE, 2)


def weather_cell() -> dict[str, Column]:
    """Return the quarter-degree grid cell for ``lat`` and ``lng``, rounding half to even."""
    return {
        f"cell_{axis}": rint(col(axis) * WEATHER_CELLS_PER_DEGREE).try_cast("bigint")
        for axis in ("lat", "lng")
    }
