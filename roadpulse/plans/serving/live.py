"""Live dashboard views over recently scored events."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, desc

from roadpulse.functions.severity import HIGH_RISK_SCORE
from roadpulse.functions.times import (
    hour_label_from_datetime,
    interval_seconds,
    wall_time,
)
from roadpulse.operators.ranking import top_n
from roadpulse.plans.severity.scoring import load_deployed_tree
from roadpulse.session import run_concurrently, spread
from roadpulse.sources import layouts
from roadpulse.sources.datasets import read_dataset
from roadpulse.sources.messages import get_latest_arrival_time
from roadpulse.sources.warehouse import Warehouse
from roadpulse.streaming.event_store import score_messages, to_event_store_rows
from roadpulse.streaming.windows import aggregate_risk_windows, read_windows

EVENT_MINUTES = 5
WINDOW_MINUTES = 10


def recent_events(events: DataFrame, as_of: datetime | None) -> DataFrame:
    """Filter to events ingested in the last five minutes."""
    return events.filter(col("ingested_at") >= _minutes_before(as_of, EVENT_MINUTES))


def snapshot(events: DataFrame, as_of: datetime | None) -> DataFrame:
    """Aggregate recent events into a single row of summary metrics."""
    return recent_events(events, as_of).agg(
        wall_time(as_of).alias("as_of"),
        count("*").alias("events"),
        avg("risk_score").alias("avg_risk"),
        count_if(col("risk_score") >= HIGH_RISK_SCORE).alias("high_risk_events"),
        count_distinct("state").alias("active_states"),
    )


def riskiest_events(
    events: DataFrame, as_of: datetime | None, size: int = 10
) -> DataFrame:
    """Return the top ``size`` recent events by risk score, breaking ties by latest ingestion."""
    order_by = [desc("risk_score"), desc("ingested_at"), desc("message_id")]
    return top_n(recent_events(events, as_of), order_by, size).select(
        *("rank", "message_id", "city", "state", "street", "weather"),
        *("predicted_severity", "severity_actual", "risk_score"),
    )


def newest_events(
    events: DataFrame, as_of: datetime | None, size: int = 2000
) -> DataFrame:
    """Return the latest events with coordinates, limited to ``size`` rows for map rendering."""
    order_by = [desc("ingested_at"), desc("message_id")]
    return top_n(recent_events(events, as_of), order_by, size).select(
        *("rank", "message_id", "ingested_at", "lat", "lng"),
        *("city", "state", "street", "weather", "risk_score"),
    )


def busiest_states(
    windows: DataFrame, as_of: datetime | None, size: int = 15
) -> DataFrame:
    """Return the top ``size`` states by event count over windows from the last ten minutes.

    ``avg_risk`` weights windows equally; ``weighted_avg_risk`` weights them by event count.
    """
    cutoff = _minutes_before(as_of, WINDOW_MINUTES)
    is_recent = (col("window_date") >= cutoff.cast("date")) & (
        col("window_start") >= cutoff
    )
    total_risk = F.sum(col("avg_risk") * col("events"))
    state_metrics = (
        windows.filter(is_recent & col("state").isNotNull())
        .groupBy("state")
        .agg(
            F.sum("events").alias("events"),
            avg("avg_risk").alias("avg_risk"),
            (total_risk / F.sum("events")).alias("weighted_avg_risk"),
        )
    )
    return top_n(state_metrics, [desc("events"), "state"], size)


def run_live_panel(warehouse: Warehouse, as_of: datetime | None) -> None:
    """Overwrite the four dashboard views from the streaming scorer's event and window tables."""
    event_store = warehouse[layouts.LIVE_EVENTS]
    cutoff = (
        hour_label_from_datetime(as_of - timedelta(minutes=EVENT_MINUTES))
        if as_of
        else ""
    )
    events = event_store.read_partitions(
        hour for hour in event_store.stored_labels() if hour >= cutoff
    )
    views = {
        layouts.LIVE_SNAPSHOT: snapshot(events, as_of),
        layouts.LIVE_TOP_EVENTS: riskiest_events(events, as_of),
        layouts.LIVE_MAP: newest_events(events, as_of),
        layouts.LIVE_STATES: busiest_states(read_windows(warehouse), as_of),
    }
    write_tasks = [
        partial(warehouse[layout].replace, df) for layout, df in views.items()
    ]
    run_concurrently(warehouse.spark, *write_tasks)


def live_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event, risk and active-state metrics for the topic's last five minutes."""
    scored, as_of = _score_recent_messages(spark, data_dir)
    return snapshot(to_event_store_rows(scored), as_of)


def live_top_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk events from the topic's last five minutes."""
    scored, as_of = _score_recent_messages(spark, data_dir)
    return riskiest_events(to_event_store_rows(scored), as_of)


def live_map_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 2,000 events from the topic's last five minutes for the live map."""
    scored, as_of = _score_recent_messages(spark, data_dir)
    return newest_events(to_event_store_rows(scored), as_of)


def live_windows_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 states by event count over windows from the topic's last ten minutes."""
    scored, as_of = _score_recent_messages(spark, data_dir)
    return busiest_states(aggregate_risk_windows(scored), as_of)


def _score_recent_messages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, datetime | None]:
    """Return the scored messages and the latest arrival time.

    Downstream arrival-time filters are pushed down to the scan, so older messages are never decoded.
    """
    messages = read_dataset(spark, data_dir, "live_messages")
    scored = score_messages(
        spread(messages, "message_id"), load_deployed_tree(spark, data_dir)
    )
    return scored, get_latest_arrival_time(messages)


def _minutes_before(timestamp: datetime | None, minutes: int) -> Column:
    return wall_time(timestamp) - interval_seconds(60 * minutes)
