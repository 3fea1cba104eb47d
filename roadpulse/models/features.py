"""Feature preparation for the severity models, shared by training and scoring.

Only values known at the start of an accident are used. Distance and duration are excluded to
avoid target leakage.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from typing import Protocol

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, expr, when

from roadpulse.functions.literals import array_literal, double_literal_sql
from roadpulse.functions.times import calendar_features
from roadpulse.functions.weather import with_weather_bucket
from roadpulse.operators.selection import lower_medians
from roadpulse.schemas import ROAD_FLAGS, WEATHER_MEASURES
from roadpulse.session import run_concurrently
from roadpulse.sources.files import Location

_STORED_NUMERIC_FEATURES = ("is_night", "lat", "lng", *WEATHER_MEASURES, *ROAD_FLAGS)
NUMERIC_FEATURES = ("hour", "day_of_week", "month", *_STORED_NUMERIC_FEATURES)
FEATURES = (*NUMERIC_FEATURES, "weather_bucket")

# Payload fields used to derive the features of a live event.
FEATURE_FIELDS = ("local_time", *_STORED_NUMERIC_FEATURES, "weather_bucket")


class Scorer(Protocol):
    def score(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_severity``, ``p_severe`` and ``risk_score`` to a batch or a stream."""


def with_features(accidents: DataFrame) -> DataFrame:
    """Add the derived features that are not stored in the archive."""
    return with_weather_bucket(
        accidents.withColumns(calendar_features(col("start_time")))
    )


def nominal(num_categories: int) -> dict:
    """Return Spark ML metadata that marks a numeric column as categorical."""
    return {"ml_attr": {"type": "nominal", "num_vals": num_categories}}


@dataclass(frozen=True)
class FeatureEncoding:
    """Fitted encoding: numeric feature medians and weather buckets by descending frequency."""

    medians: dict[str, float]
    buckets: list[str]

    @classmethod
    def fit(cls, df: DataFrame) -> FeatureEncoding:
        """Fit the encoding. Medians are exact observed values, or 0 for a column with no values."""
        bucket_counts_df = df.groupBy("weather_bucket").count().dropna()
        medians, counts = run_concurrently(
            df.sparkSession,
            lambda: lower_medians(df, NUMERIC_FEATURES),
            bucket_counts_df.collect,
        )
        return cls(
            {name: medians.get(name, 0.0) for name in NUMERIC_FEATURES},
            [
                bucket
                for bucket, count in sorted(counts, key=lambda row: (-row[1], row[0]))
            ],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureEncoding:
        return cls(**json.loads(Location(spark, path).read_text()))

    def save(self, spark: SparkSession, path: str) -> None:
        Location(spark, path).write_text(json.dumps(asdict(self), indent=2))

    def columns(self) -> list[Column]:
        """Return the 24 non-null features. Null or unseen buckets map to the next unused index."""
        impute_sql = "nanvl(coalesce(double({0}), {1}), {1}) AS {0}"
        numeric_exprs = [
            impute_sql.format(name, double_literal_sql(self.medians[name]))
            for name in NUMERIC_FEATURES
        ]
        position = array_position(
            array_literal(self.buckets, "string"), col("weather_bucket")
        )
        index = when(position > 0, position - 1).otherwise(len(self.buckets))
        return [*map(expr, numeric_exprs), index.cast("int").alias("weather_index")]

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector, with the weather bucket marked as categorical."""
        bucket_attr = {"idx": len(NUMERIC_FEATURES), "num_vals": len(self.buckets) + 1}
        metadata = {
            "ml_attr": {"num_attrs": len(FEATURES), "attrs": {"nominal": [bucket_attr]}}
        }
        vector = array_to_vector(array(*self.columns()))
        return df.select("*", vector.alias("features", metadata=metadata))
