from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc

from roadpulse.models.forecast_model import ForecastModel
from roadpulse.plans.forecast import forecasting
from roadpulse.sources import layouts
from roadpulse.sources.run_log import get_current_model_path
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql, fetch_sql_rows

MONDAY = datetime(2024, 1, 1, 8)
ACCIDENTS_BY_WEEKDAY = (5, 6, 6, 7, 12, 2, 0)


def make_weekly_accidents(spark, num_days, *extra_rows):
    """Build accidents for two places with the same weekly pattern, one at twice the volume."""
    rows = [
        (city, "FL", MONDAY + timedelta(day))
        for city, multiplier in (("Portside", 2), (None, 1))
        for day in range(num_days)
        for _ in range(multiplier * ACCIDENTS_BY_WEEKDAY[day % 7])
    ]
    return make_df(
        spark,
        "city string, state string, start_time timestamp_ntz",
        [*rows, *extra_rows],
    )


def test_learns_weekly_seasonality_without_future_leakage(spark):
    baseline = forecasting.train_forecast(
        make_weekly_accidents(spark, 144), test_days=20
    )
    friday_forecast = dict(
        collect_sorted_rows(baseline.tomorrow, "place", "predicted_accidents")
    )
    assert friday_forecast == pytest.approx({"Portside, FL": 24, "FL": 12}, abs=1)
    assert baseline.metrics["r2"] > 0.99 and baseline.metrics["mae_last_week"] == 0

    spike_rows = [("Portside", "FL", MONDAY + timedelta(143))] * 500
    with_spike = forecasting.train_forecast(
        make_weekly_accidents(spark, 144, *spike_rows), test_days=20
    )
    backtests = [
        run.backtest.drop("accidents").toArrow().to_pylist()
        for run in (with_spike, baseline)
    ]
    assert_same_rows(*backtests)


def test_forecasts_are_upserted_and_short_series_fall_back_to_mean(spark, warehouse):
    new_city_row = ("Newtown", "TX", MONDAY + timedelta(5))
    for num_days in (10, 11, 11):
        forecasting.run_forecast(
            make_weekly_accidents(spark, num_days, new_city_row), warehouse
        )
    assert collect_sorted_rows(
        warehouse[layouts.FORECASTS].read(), "place", "date", "predicted_accidents"
    ) == [
        (place, date(2024, 1, day), mean)
        for place, mean in (("FL", 5.4), ("Portside, FL", 10.9))
        for day in (11, 12)
    ]
    saved_model = ForecastModel.load(
        spark, get_current_model_path(warehouse, forecasting.MODEL_NAME)
    )
    assert saved_model.coefficients == {"mean7": 1}
    assert (
        warehouse[layouts.MODELS].read().first()["params"]["method"] == "seven_day_mean"
    )


def test_fits_per_city_levels_at_high_cardinality(accidents):
    levels = forecasting.train_forecast(accidents, cities=501).model.place_levels
    forecast = forecasting.train_forecast(accidents, cities=501, penalty=0.005)
    totals = forecast.backtest.groupBy("place").agg(
        F.sum("accidents").alias("n"), F.sum("predicted")
    )
    top_place, actual, predicted = totals.orderBy(desc("n")).first()
    assert len(levels) == 501 and max(levels, key=levels.get) == top_place
    assert predicted == pytest.approx(actual, rel=0.3)


def test_low_volume_cities_do_not_bias_top_city_forecast(accidents):
    backtest = forecasting.train_forecast(accidents, cities=None).backtest
    totals = backtest.groupBy("place").agg(
        F.sum("accidents").alias("actual"), F.sum("predicted")
    )
    _, actual, predicted = totals.orderBy(desc("actual")).first()
    assert predicted == pytest.approx(actual, rel=0.3)


def test_backtest_beats_seasonal_naive_baseline_on_holdout(spark, sample_dir):
    backtest = forecasting.forecast_backtest(spark, sample_dir)
    holdout_sql = """
        SELECT place, date, accidents, lag7 FROM {{daily_lag_features}}
        WHERE accidents IS NOT NULL QUALIFY date > max(date) OVER () - 90
    """
    assert collect_sorted_rows(backtest.drop("predicted")) == sorted(
        fetch_sql_rows(sample_dir, holdout_sql)
    )
    mse_exprs = [
        avg((col(name) - col("accidents")) ** 2) for name in ("predicted", "lag7")
    ]
    model_mse, baseline_mse = backtest.agg(*mse_exprs).first()
    assert model_mse < baseline_mse


@pytest.mark.parametrize(
    ("query", "places"),
    [(forecasting.daily_forecast, 25), (forecasting.forecast_every_city, "ALL")],
)
def test_forecasts_every_place_with_a_week_of_history(spark, sample_dir, query, places):
    expected_sql = f"""
        WITH places AS (
            SELECT concat_ws(', ', city, state) AS place, list(start_time::DATE) AS days
            FROM accidents GROUP BY place ORDER BY count(*) DESC, place LIMIT {places}
        )
        SELECT place, date, len([day FOR day IN days IF day >= date - 7]) / 7 AS trailing_7d_mean
        FROM (SELECT *, max(list_max(days)) OVER () + 1 AS date FROM places)
        WHERE list_min(days) <= date - 7
    """
    actual = query(spark, sample_dir).toArrow().to_pylist()
    predictions = [row.pop("predicted_accidents") for row in actual]
    assert_same_rows(actual, run_sql(sample_dir, expected_sql).to_pylist())
    assert min(predictions) >= 0
    assert (
        0.25 <= sum(predictions) / sum(row["trailing_7d_mean"] for row in actual) <= 3
    )
