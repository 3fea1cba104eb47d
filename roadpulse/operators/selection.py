"""Exact column medians by histogram selection, without sorting or shuffling the values.

Each pass builds a histogram of a column's remaining range and keeps the bin containing the median.
All columns converge together in two or three passes, and only the bin aggregates are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, posexplode, when, width_bucket

from roadpulse.functions.literals import array_literal


class _Range(NamedTuple):
    """Search range ``[low, high]`` in which the median is the ``rank``-th smallest value."""

    low: float
    high: float
    rank: int


def lower_medians(
    df: DataFrame, columns: Sequence[str], num_bins: int = 2048
) -> dict[str, float]:
    """Return each column's median, taking the lower middle value if the count is even.

    Null and NaN are skipped, and columns with no other values are omitted.
    """
    numeric_df = df.selectExpr(
        *[f"nanvl(double({name}), NULL) AS {name}" for name in columns]
    )
    stats_template = "struct(min({0}), max({0}), count({0}), count_if({0} = 0))"
    column_stats = numeric_df.selectExpr(*map(stats_template.format, columns)).first()
    # A mostly-zero column, such as a sparse flag, has median zero and needs no further pass.
    ranges = {
        name: (
            _Range(0.0, 0.0, 1)
            if 2 * zero_count > n
            else _Range(low, high, (n + 1) // 2)
        )
        for name, (low, high, n, zero_count) in zip(columns, column_stats)
        if n
    }
    while unresolved := {
        name: bounds for name, bounds in ranges.items() if bounds.low < bounds.high
    }:
        ranges |= _narrow_ranges(numeric_df, unresolved, num_bins)
    return {name: bounds.low for name, bounds in ranges.items()}


def _narrow_ranges(
    df: DataFrame, ranges: Mapping[str, _Range], num_bins: int
) -> dict[str, _Range]:
    names, value = list(ranges), col("value")
    low, high = (
        array_literal([bounds[endpoint] for bounds in ranges.values()], "double")[
            col("column")
        ]
        for endpoint in (0, 1)
    )
    # Each endpoint gets its own bin, so a range shrinks even if it is infinite.
    bin_number = when(value == low, -1).when(value == high, -2)
    histogram = (
        df.select(posexplode(array(*names)).alias("column", "value"))
        .filter(value.between(low, high))
        .groupBy(
            "column", bin_number.otherwise(width_bucket(value, low, high, num_bins))
        )
        .agg(
            F.min(value).alias("low"), F.max(value).alias("high"), count("*").alias("n")
        )
        .select("column", "low", "high", "n")
    )
    narrowed = {}
    ranks = [bounds.rank for bounds in ranges.values()]
    for col_index, bin_min, bin_max, n in sorted(histogram.collect()):
        if 0 < ranks[col_index] <= n:
            narrowed[names[col_index]] = _Range(bin_min, bin_max, ranks[col_index])
        ranks[col_index] -= n
    return narrowed
