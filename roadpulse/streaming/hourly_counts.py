"""Hourly counters over the live stream.

Late events are always counted, so hourly windows never close. The counters are therefore kept in
tables rather than in Spark's state store, which would have to retain every window indefinitely.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.severity import HIGH_RISK_SCORE, is_severe, is_valid_severity
from roadpulse.functions.times import floor_time
from roadpulse.operators.nearest import NeighbourSearch
from roadpulse.plans.hotspots.grids import CELL_KEYS, dense_cells
from roadpulse.plans.severity.scoring import load_deployed_tree
from roadpulse.sources import layouts
from roadpulse.sources.datasets import read_dataset, stream_dataset
from roadpulse.sources.messages import parse_valid_events
from roadpulse.sources.table import Table
from roadpulse.sources.warehouse import Warehouse
from roadpulse.streaming.event_store import score_messages
from roadpulse.streaming.runner import for_each_batch, await_queries

HOTSPOT_HIT_RADIUS_KM = 10


def start_hotspot_hits(
    messages_df: DataFrame,
    hotspots_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Count events by hour and nearest grid hotspot. Hotspots are read once, at startup."""
    search = NeighbourSearch(
        hotspots_df.select(*CELL_KEYS, "lat", "lng"),
        CELL_KEYS,
        1,
        HOTSPOT_HIT_RADIUS_KM,
    )
    counter_conditions = {
        "events": lit(True),
        "severe_events": is_severe("severity_actual"),
    }

    def count_batch(batch_df: DataFrame, batch_id: int) -> None:
        hits_df = search.nearest(batch_df, "message_id")
        _add_counts(
            warehouse[layouts.HOTSPOT_HITS],
            hits_df,
            CELL_KEYS,
            counter_conditions,
            batch_id,
        )

    events_df = parse_valid_events(messages_df, "lng", "severity_actual").drop(
        "arrived_at"
    )
    return for_each_batch(
        events_df, count_batch, warehouse, "hotspot_hits", trigger_interval
    )


def start_prediction_counts(
    scored_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts that compare predictions and alerts with actual severity."""
    is_severe_event = is_severe("severity_actual")
    is_alert = col("risk_score") >= HIGH_RISK_SCORE
    counter_conditions = {
        "events": lit(True),
        "correct": col("predicted_severity") == col("severity_actual"),
        "severe": is_severe_event,
        "alerts": is_alert,
        "severe_alerts": is_severe_event & is_alert,
    }

    def count_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = warehouse[layouts.PREDICTION_COUNTS]
        _add_counts(table, batch_df, ["weather_source"], counter_conditions, batch_id)

    labelled_df = scored_df.filter(is_valid_severity("severity_actual")).select(
        "event_time",
        "weather_source",
        "severity_actual",
        "predicted_severity",
        "risk_score",
    )
    return for_each_batch(
        labelled_df, count_batch, warehouse, "prediction_counts", trigger_interval
    )


def prediction_accuracy(warehouse: Warehouse) -> DataFrame:
    counts_df = (
        warehouse[layouts.PREDICTION_COUNTS].read().drop("batch_id", "event_date")
    )
    return counts_df.withColumn("accuracy", col("correct") / col("events"))


def stream_hotspot_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly live event counts by nearest historical hotspot within 10 km."""
    warehouse = Warehouse.scratch(spark)
    messages_df = stream_dataset(spark, data_dir, "live_messages")
    hotspots_df = dense_cells(read_dataset(spark, data_dir, "accidents"))
    await_queries(start_hotspot_hits(messages_df, hotspots_df, warehouse))
    return warehouse[layouts.HOTSPOT_HITS].read().drop("batch_id", "event_date")


def stream_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed tree model's hourly accuracy by weather source (live or recorded)."""
    warehouse = Warehouse.scratch(spark)
    messages_df = stream_dataset(spark, data_dir, "live_messages")
    scored_df = score_messages(messages_df, load_deployed_tree(spark, data_dir))
    await_queries(start_prediction_counts(scored_df, warehouse))
    return prediction_accuracy(warehouse)


def _add_counts(
    table: Table,
    events_df: DataFrame,
    group_keys: Sequence[str],
    counter_conditions: Mapping[str, Column],
    batch_id: int,
) -> None:
    counts_df = (
        events_df.groupBy(
            *group_keys, floor_time(col("event_time"), 3600).alias("hour_start")
        )
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in counter_conditions.items()
            ]
        )
        .withColumn("event_date", col("hour_start").cast("date"))
    )
    table.add_batch(counts_df, list(counter_conditions), batch_id)
