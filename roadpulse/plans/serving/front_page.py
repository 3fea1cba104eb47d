"""Combine the dashboard's three headline lists into one table."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roadpulse.plans.forecast.forecasting import run_forecast
from roadpulse.plans.hotspots.grids import run_grid_hotspots
from roadpulse.plans.rules.mining import run_severe_rules
from roadpulse.plans.serving.insights import newest_forecasts, strongest_rules
from roadpulse.session import run_concurrently
from roadpulse.sources import layouts
from roadpulse.sources.datasets import read_dataset
from roadpulse.sources.warehouse import Warehouse

LISTED_HOTSPOTS = 25


def headline_lists(warehouse: Warehouse) -> DataFrame:
    """Union the riskiest grid hotspots, top rules and latest forecasts, tagged by ``list_name``.

    Only stored views are read, and an unpublished view contributes no rows. Columns that do not
    apply to a list are null.
    """
    hotspots = (
        warehouse[layouts.GRID_HOTSPOTS].read().filter(col("rank") <= LISTED_HOTSPOTS)
    )
    metric_cols = (
        "accidents",
        "avg_severity",
        "severe_ratio",
        "radius_km",
        "risk_index",
    )
    forecast_cols = ("place", "date", "trailing_7d_mean", "predicted_accidents")
    dfs_by_name = {
        "hotspots": hotspots.select(
            "rank", "city", "state", "top_street", *metric_cols
        ),
        "rules": strongest_rules(warehouse).select(
            "rank", "rule", "support", "confidence", "lift"
        ),
        "forecasts": newest_forecasts(warehouse).select("rank", *forecast_cols),
    }
    tagged_dfs = [
        df.select(lit(name).alias("list_name"), "*") for name, df in dfs_by_name.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def stored_insight_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three source views from the accident archive and return the headline lists."""
    warehouse = Warehouse.scratch(spark)
    accidents = read_dataset(spark, data_dir, "accidents")
    jobs = (run_grid_hotspots, run_severe_rules, run_forecast)
    run_concurrently(spark, *[partial(job, accidents, warehouse) for job in jobs])
    return headline_lists(warehouse)
