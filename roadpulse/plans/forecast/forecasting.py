"""Train the next-day model, backtest it on the most recent days, and publish its forecasts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from roadpulse.functions.times import utc_now
from roadpulse.models.forecast_model import L1_RATIO, REG_PARAM, ForecastModel
from roadpulse.operators.evaluation import regression_errors
from roadpulse.operators.series import with_lag_features
from roadpulse.plans.forecast.series import (
    TEST_DAYS,
    TOP_CITIES,
    city_series,
    is_test_day,
)
from roadpulse.plans.serving.insights import newest_forecasts
from roadpulse.scratch import materialize
from roadpulse.session import run_concurrently
from roadpulse.sources import layouts
from roadpulse.sources.datasets import read_dataset
from roadpulse.sources.run_log import logged_run, register_model
from roadpulse.sources.warehouse import Warehouse

MODEL_NAME = "daily_forecast"
POOLED_MODEL_NAME = "daily_forecast_every_city"

# The regularization penalty is in accidents per day. Most towns have such low counts that the
# default penalty would shrink the model to a near-constant prediction.
POOLED_PENALTY = 0.001


@dataclass(frozen=True)
class Forecast:
    """A fitted model with its backtest predictions, error metrics and next-day forecast."""

    model: ForecastModel
    metrics: dict[str, float | None]
    backtest: DataFrame
    tomorrow: DataFrame


def train_forecast(
    accidents: DataFrame,
    cities: int | None = TOP_CITIES,
    test_days: int = TEST_DAYS,
    penalty: float | None = None,
) -> Forecast:
    """Fit one model for the top ``cities`` by accident count, with a per-city intercept.

    With ``cities=None``, fit a pooled model that distinguishes places only by their recent
    counts. The default ``penalty`` suits a few dozen high-volume cities. With hundreds of cities,
    most have low counts, so a lower penalty is needed to avoid underestimating the busiest ones.
    """
    series, last_day = city_series(accidents, cities)
    features = materialize(with_lag_features(series))
    actual = col("accidents")
    is_test = is_test_day(last_day, test_days)
    places = []
    if cities is not None:
        places = sorted(
            row["place"] for row in features.select("place").distinct().collect()
        )
    train_df = features.filter(actual.isNotNull() & ~is_test)
    model = ForecastModel.fit(train_df, places, _resolve_penalty(cities, penalty))

    predictions = model.predict(features)
    backtest = predictions.filter(is_test).select(
        "place", "date", "accidents", "lag7", "predicted"
    )
    errors = regression_errors(actual, col("predicted"))
    errors["mae_last_week"] = regression_errors(actual, col("lag7"))["mae"]
    metrics = (
        backtest.agg(*[error.alias(name) for name, error in errors.items()])
        .first()
        .asDict()
    )
    next_day_forecast = predictions.filter(actual.isNull()).select(
        "place",
        "date",
        greatest("predicted", lit(0.0)).alias("predicted_accidents"),
        col("mean7").alias("trailing_7d_mean"),
    )
    return Forecast(model, metrics, backtest, next_day_forecast)


def run_forecast(
    accidents: DataFrame,
    warehouse: Warehouse,
    cities: int | None = TOP_CITIES,
    test_days: int = TEST_DAYS,
    penalty: float | None = None,
) -> DataFrame:
    """Train, save and register the model, and upsert its forecasts by place and date."""
    name = POOLED_MODEL_NAME if cities is None else MODEL_NAME
    penalty = _resolve_penalty(cities, penalty)
    params = {
        "cities": cities,
        "test_days": test_days,
        "penalty": penalty,
        "l1_share": L1_RATIO,
    }
    with logged_run(warehouse, name) as run:
        forecast = train_forecast(accidents, cities, test_days, penalty)
        params["method"] = forecast.model.method
        path = warehouse.path("models", name, f"{run.id}.json")
        forecast.model.save(warehouse.spark, path)
        output_df = forecast.tomorrow.withColumns(
            {
                "predicted_accidents": F.round("predicted_accidents", 1),
                "trailing_7d_mean": F.round("trailing_7d_mean", 1),
                "model": lit(name),
                "run_id": lit(run.id),
                "created_at": utc_now(),
            }
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse[layouts.FORECASTS].upsert(output_df),
            lambda: register_model(
                warehouse, run, name, path, params, forecast.metrics
            ),
        )
        latest_rows = newest_forecasts(warehouse).collect()
        run.artifact("newest_forecasts", [row.asDict() for row in latest_rows])
    return forecast.tomorrow


def daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day accident counts for the 25 cities with the most accidents."""
    return run_forecast(
        read_dataset(spark, data_dir, "accidents"), Warehouse.scratch(spark)
    )


def forecast_every_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day accident counts for every place with a single pooled model."""
    accidents = read_dataset(spark, data_dir, "accidents")
    return run_forecast(accidents, Warehouse.scratch(spark), cities=None)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-day-ahead predictions for the holdout period, with actuals and the baseline."""
    with logged_run(Warehouse.scratch(spark), "forecast_backtest") as run:
        forecast = train_forecast(read_dataset(spark, data_dir, "accidents"))
        run.metrics(**forecast.metrics)
    return forecast.backtest


def _resolve_penalty(cities: int | None, override: float | None) -> float:
    if override is not None:
        return override
    return POOLED_PENALTY if cities is None else REG_PARAM
