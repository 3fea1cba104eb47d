"""Daily time series for the top cities by accident count, and a seasonal naive baseline."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, datediff, lit

from roadpulse.operators.evaluation import regression_errors
from roadpulse.operators.series import build_daily_series, with_lag_features
from roadpulse.sources.datasets import read_dataset

TOP_CITIES = 25
TEST_DAYS = 90


def city_series(
    accidents: DataFrame, cities: int | None
) -> tuple[DataFrame, date | None]:
    """Return daily counts for the top ``cities`` (all if None) and the last observed date.

    ``place`` is "city, state", or just the state when the city is null.
    """
    accident_dates = accidents.select(
        concat_ws(", ", "city", "state").alias("place"),
        col("start_time").cast("date").alias("date"),
    )
    return build_daily_series(accident_dates, cities)


def is_test_day(last_day: date | None, test_days: int) -> Column:
    """Return a predicate matching the last ``test_days`` observed days.

    The train/test split is chronological to avoid data leakage between adjacent days.
    """
    return datediff(lit(last_day).cast("date"), "date").between(0, test_days - 1)


def daily_city_series(
    spark: SparkSession, data_dir: str, cities: int = TOP_CITIES
) -> DataFrame:
    """Return gap-filled daily counts for the top cities, plus one future day to forecast."""
    series, _ = city_series(read_dataset(spark, data_dir, "accidents"), cities)
    return series


def daily_lag_features(
    spark: SparkSession, data_dir: str, cities: int = TOP_CITIES
) -> DataFrame:
    """Return lag, trailing mean and calendar features per city and day, without lookahead."""
    return with_lag_features(daily_city_series(spark, data_dir, cities))


def naive_forecast_error(
    spark: SparkSession,
    data_dir: str,
    cities: int = TOP_CITIES,
    test_days: int = TEST_DAYS,
) -> DataFrame:
    """Compute MAE and RMSE of the seasonal naive (7-day lag) baseline on the holdout period.

    The result has one row per place, plus an overall row with a null ``place``.
    """
    series, last_day = city_series(read_dataset(spark, data_dir, "accidents"), cities)
    errors = regression_errors(col("accidents"), col("lag7"))
    return (
        with_lag_features(series)
        .filter(is_test_day(last_day, test_days))
        .rollup("place")
        .agg(
            count("*").alias("days"),
            errors["mae"].alias("mae"),
            errors["rmse"].alias("rmse"),
        )
    )
