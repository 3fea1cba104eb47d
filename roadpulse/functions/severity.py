"""Severity scale and thresholds shared by all jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

SEVERITIES = (1, 2, 3, 4)
SEVERE_THRESHOLD = 3
HIGH_RISK_SCORE = 70.0

# Exclusive upper bound of each risk level on the 0 to 100 score scale.
RISK_LEVELS = {"LOW": 25, "MODERATE": 50, "HIGH": 75}
TOP_RISK_LEVEL = "SEVERE"


def is_severe(severity_col: str = "severity") -> Column:
    return col(severity_col) >= SEVERE_THRESHOLD


def is_valid_severity(severity_col: str = "severity") -> Column:
    return col(severity_col).between(SEVERITIES[0], SEVERITIES[-1])


def risk_level(score: Column) -> Column:
    levels = [
        when(score < upper_bound, level) for level, upper_bound in RISK_LEVELS.items()
    ]
    return coalesce(*levels, lit(TOP_RISK_LEVEL))
