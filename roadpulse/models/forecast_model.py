"""Linear model that forecasts the next day's accident count for each place."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import count

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit

from roadpulse.models.features import nominal
from roadpulse.scratch import checkpoint
from roadpulse.sources.datasets import create_literal_df
from roadpulse.sources.files import Location

REG_PARAM = 0.1
L1_RATIO = 0.2
NUMERIC_FEATURES = ("lag1", "lag7", "mean7", "mean28", "month", "is_weekend")
WEEKDAYS = range(1, 8)
REGRESSION = "regression"
SEVEN_DAY_MEAN = "seven_day_mean"


def _feature_columns() -> dict[str, Column]:
    """Return the numeric features followed by one-hot day-of-week indicators."""
    features = {name: col(name) for name in NUMERIC_FEATURES}
    features |= {f"day_of_week={day}": col("day_of_week") == day for day in WEEKDAYS}
    return {name: feature.cast("double") for name, feature in features.items()}


def _join_place_values(
    daily_df: DataFrame, values_by_place: Mapping[str, float]
) -> DataFrame:
    rows = [
        {"place": place, "of_place": value} for place, value in values_by_place.items()
    ]
    lookup_df = create_literal_df(
        daily_df.sparkSession, rows, "place string, of_place double"
    )
    return daily_df.join(lookup_df, "place", "left")


@dataclass(frozen=True)
class ForecastModel:
    """Stores named coefficients, so the saved model is readable and scores with plain arithmetic."""

    method: str
    intercept: float
    coefficients: dict[str, float]
    place_levels: dict[str, float]

    @classmethod
    def fit(
        cls,
        daily_df: DataFrame,
        places: Sequence[str] = (),
        reg_param: float = REG_PARAM,
    ) -> ForecastModel:
        """Fit an elastic-net regression of ``accidents`` with a fixed effect for each of ``places``.

        If there is no training data, ``method`` falls back to the trailing seven-day mean.
        """
        features = _feature_columns()
        place_cols = ["place"] if places else []
        feature_vector = array_to_vector(array(*features.values())).alias("numbers")
        # Small towns have many duplicate rows. Weighting by count shrinks the input losslessly.
        train_df = checkpoint(
            daily_df.groupBy("accidents", *NUMERIC_FEATURES, "day_of_week", *place_cols)
            .agg(F.count("*").alias("weight"))
            .select("accidents", "weight", feature_vector, *place_cols)
        )
        if train_df.isEmpty():
            return cls(SEVEN_DAY_MEAN, 0.0, {"mean7": 1.0}, {})
        if places:
            indexed_df = _join_place_values(train_df, dict(zip(places, count())))
            encoder = OneHotEncoder(
                inputCol="of_place", outputCol="one_hot", dropLast=False
            )
            assembler = VectorAssembler(
                inputCols=["numbers", "one_hot"], outputCol="features"
            )
            indexed_df = indexed_df.withMetadata("of_place", nominal(len(places) + 1))
            train_df = assembler.transform(
                encoder.fit(indexed_df).transform(indexed_df)
            )
        model = LinearRegression(
            featuresCol="features" if places else "numbers",
            labelCol="accidents",
            weightCol="weight",
            regParam=reg_param,
            elasticNetParam=L1_RATIO,
        ).fit(train_df)
        weights = model.coefficients.toArray().tolist()
        place_effects = dict(zip(places, weights[len(features) :]))
        return cls(
            REGRESSION, model.intercept, dict(zip(features, weights)), place_effects
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ForecastModel:
        return cls(**json.loads(Location(spark, path).read_text()))

    def save(self, spark: SparkSession, path: str) -> None:
        Location(spark, path).write_text(json.dumps(asdict(self), indent=2))

    def predict(self, daily_df: DataFrame) -> DataFrame:
        """Add ``predicted``. Places without a fixed effect use the global intercept."""
        features = _feature_columns()
        weighted_terms = (
            features[name] * weight
            for name, weight in self.coefficients.items()
            if weight
        )
        predicted = sum(weighted_terms, self.intercept + coalesce("of_place", lit(0.0)))
        joined_df = _join_place_values(daily_df, self.place_levels)
        return joined_df.select(*daily_df.columns, predicted.alias("predicted"))
