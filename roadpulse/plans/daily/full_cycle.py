"""Daily end-to-end pipeline: run the batch, live scoring and serving stages in order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from roadpulse.plans.daily.batch import require_tasks_succeeded, run_daily_batch
from roadpulse.plans.ingest import catalog
from roadpulse.plans.replay.events import run_replay_once
from roadpulse.plans.serving.live import run_live_panel
from roadpulse.plans.serving.risk import run_risk_answers
from roadpulse.plans.severity.training import load_current_model
from roadpulse.session import run_concurrently
from roadpulse.sources import layouts
from roadpulse.sources.datasets import read_dataset
from roadpulse.sources.delivery import Delivery
from roadpulse.sources.messages import get_latest_arrival_time
from roadpulse.sources.topics import FolderTopic
from roadpulse.sources.warehouse import Warehouse
from roadpulse.streaming.alerts import get_alert_folder_topic
from roadpulse.streaming.live_risk import start_live_risk
from roadpulse.streaming.retention import expire_old_events
from roadpulse.streaming.runner import await_queries

_LAYERS = {
    "batch": (
        layouts.ARCHIVE,
        layouts.STATE_HOURS,
        layouts.SEVERITY_STATS,
        layouts.TOP_STREETS,
        layouts.HOTSPOTS,
        layouts.FORECASTS,
        layouts.TOP_RULES,
        layouts.STATS_TESTS,
        layouts.WEATHER_RISK,
        layouts.MODELS,
    ),
    "speed": (layouts.LIVE_EVENTS, layouts.LIVE_WINDOWS),
    "serving": (
        layouts.LIVE_SNAPSHOT,
        layouts.LIVE_TOP_EVENTS,
        layouts.LIVE_MAP,
        layouts.LIVE_STATES,
        layouts.RISK_ANSWERS,
    ),
}


def run_full_cycle(
    delivery: Delivery,
    weather_readings: DataFrame,
    requests: DataFrame,
    warehouse: Warehouse,
    database: str = catalog.DATABASE,
) -> DataFrame:
    """Retrain on a delivery, replay it as a stream, score it and refresh all views.

    Scoring uses the new model. Rerunning with the same delivery creates no duplicates.
    """
    spark = warehouse.spark
    topic = FolderTopic(warehouse.path("topics", "live"))
    require_tasks_succeeded(run_daily_batch(delivery, warehouse, database))
    model, *_ = run_concurrently(
        spark,
        lambda: load_current_model(warehouse),
        lambda: run_replay_once(delivery, topic, weather_readings, warehouse),
        lambda: run_risk_answers(requests, weather_readings, warehouse),
    )
    await_queries(*start_live_risk(topic, model, warehouse))
    now = get_latest_arrival_time(topic.read(spark))
    expire_old_events(warehouse, now)
    run_live_panel(warehouse, now)
    return count_store_rows(warehouse)


def count_store_rows(warehouse: Warehouse) -> DataFrame:
    """Return the ``row_count`` of each ``store`` in each ``layer``."""
    stores = [
        (layer, layout.folder, warehouse[layout].read())
        for layer, layer_layouts in _LAYERS.items()
        for layout in layer_layouts
    ]
    stores.append(
        (
            "speed",
            "topics/alerts",
            get_alert_folder_topic(warehouse).read(warehouse.spark),
        )
    )
    counts = [df.agg(lit(layer), lit(name), count("*")) for layer, name, df in stores]
    return reduce(DataFrame.union, counts).toDF("layer", "store", "row_count")


def platform_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one full cycle on the raw input lines and return the row count of every store."""
    with catalog.temporary_database(spark) as database:
        return run_full_cycle(
            Delivery.from_data_folder(spark, data_dir),
            read_dataset(spark, data_dir, "weather_readings"),
            read_dataset(spark, data_dir, "risk_requests"),
            Warehouse.scratch(spark),
            database,
        )
