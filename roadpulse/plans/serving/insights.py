"""Dashboard summary queries over the batch views."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    inline,
    map_from_entries,
    struct,
    when,
)

from roadpulse.operators.ranking import top_n
from roadpulse.plans.archive.overview import busiest_states_profile
from roadpulse.sources import layouts
from roadpulse.sources.warehouse import Warehouse


def riskiest_hotspots(warehouse: Warehouse, size: int = 25) -> DataFrame:
    hotspots = warehouse[layouts.HOTSPOTS].read().drop("k", "location", "run_id")
    return top_n(hotspots, [desc("risk_index"), "cluster_id"], size)


def dangerous_streets(warehouse: Warehouse) -> DataFrame:
    return warehouse[layouts.TOP_STREETS].read().drop("loaded_at").orderBy("rank")


def strongest_rules(warehouse: Warehouse, size: int = 15) -> DataFrame:
    rules = warehouse[layouts.TOP_RULES].read()
    return (
        rules.select("rank", "rule", "lift", "confidence", "support")
        .orderBy("rank")
        .limit(size)
    )


def newest_forecasts(warehouse: Warehouse, size: int = 25) -> DataFrame:
    forecasts = (
        warehouse[layouts.FORECASTS].read().drop("model", "run_id", "created_at")
    )
    return top_n(forecasts, [desc("date"), "place"], size)


def weather_risks(warehouse: Warehouse) -> DataFrame:
    risks = warehouse[layouts.WEATHER_RISK].read().drop("updated_at")
    return risks.orderBy(desc("relative_risk"), "bucket")


def hour_heatmap(warehouse: Warehouse, states: int = 20) -> DataFrame:
    profile = busiest_states_profile(warehouse[layouts.STATE_HOURS].read(), states)
    return profile.orderBy("state_rank", "hour")


def hypothesis_results(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse[layouts.STATS_TESTS]
        .read()
        .drop("run_id", "created_at")
        .orderBy("test")
    )


def model_scores(warehouse: Warehouse) -> DataFrame:
    """Return one row per current model and metric."""
    models = warehouse[layouts.MODELS].read()
    scores = models.select(
        "name", "trained_at", explode("metrics").alias("metric", "value")
    )
    return scores.orderBy("name", "metric")


def feature_importances(warehouse: Warehouse) -> DataFrame:
    importances = (
        warehouse[layouts.MODELS].read().select("name", inline("feature_importance"))
    )
    return importances.orderBy("name", desc("importance"), "feature")


def run_history(warehouse: Warehouse) -> DataFrame:
    """Return one row per logged run with its status, parameters and final metrics, latest first."""

    def collect_entries(kind: str, value_col: str) -> Column:
        is_match = (col("kind") == kind) & col("step").isNull()
        return map_from_entries(collect_list(when(is_match, struct("key", value_col))))

    return (
        warehouse[layouts.RUN_LOG]
        .read()
        .groupBy("run_id", "job")
        .agg(
            F.max("logged_at").alias("ended_at"),
            collect_entries("tag", "text")["status"].alias("status"),
            collect_entries("param", "text").alias("params"),
            collect_entries("metric", "value").alias("metrics"),
        )
        .orderBy(desc("ended_at"))
    )
