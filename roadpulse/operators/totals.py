"""Additive severity aggregates that can be stored and merged in any order.

The totals are three integers. Averages are computed after merging to avoid averaging averages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit, try_divide

from roadpulse.functions.severity import is_severe

TOTALS = ("accidents", "severity_sum", "severe")


def severity_totals() -> list[Column]:
    """Return aggregate expressions that compute totals from rows with a ``severity`` column."""
    return [
        count("*").alias("accidents"),
        F.sum("severity").alias("severity_sum"),
        count_if(is_severe()).alias("severe"),
    ]


def merged_totals() -> list[Column]:
    """Return aggregate expressions that merge partial totals."""
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in TOTALS]


def with_ratios(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            "avg_severity": try_divide("severity_sum", "accidents"),
            "severe_ratio": try_divide("severe", "accidents"),
        }
    )
