"""Live event retention. The archive holds the history, so the event store retains only one day."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.times import (
    hour_label_from_datetime,
    interval_seconds,
    wall_time,
)
from roadpulse.scratch import cached
from roadpulse.session import spread
from roadpulse.sources import layouts
from roadpulse.sources.datasets import create_literal_df, read_dataset
from roadpulse.sources.messages import parse_valid_events, get_latest_arrival_time
from roadpulse.sources.warehouse import Warehouse
from roadpulse.streaming.event_store import STORED_FIELDS, to_event_store_rows
from roadpulse.streaming.runner import for_each_batch

MAX_AGE_HOURS = 24


def expire_old_events(
    warehouse: Warehouse, now: datetime | None, max_age_hours: int = MAX_AGE_HOURS
) -> None:
    """Delete events ingested more than ``max_age_hours`` before ``now``.

    Only the hourly partition containing the cutoff is rewritten. Older partitions are dropped
    without a scan, and newer ones are untouched so the scorer can append concurrently.
    """
    if now is None:
        return
    store = warehouse[layouts.LIVE_EVENTS]
    cutoff = now - timedelta(hours=max_age_hours)
    cutoff_hour = hour_label_from_datetime(cutoff)
    store.drop_partitions(
        [(hour,) for hour in store.stored_labels() if hour < cutoff_hour]
    )
    store.partition(cutoff_hour).delete(col("ingested_at") < wall_time(cutoff))


def advance_clock(
    warehouse: Warehouse, arrival_time: datetime | None
) -> datetime | None:
    """Update and return the stream time: the latest arrival time, persisted across restarts."""
    clock_table = warehouse[layouts.LIVE_CLOCK]
    clock_table.recover()
    previous_time = max((now for (now,) in clock_table.read().collect()), default=None)
    if (
        arrival_time is None
        or previous_time is not None
        and previous_time >= arrival_time
    ):
        return previous_time
    clock_table.replace_partitions(
        create_literal_df(
            warehouse.spark, [{"now": arrival_time}], clock_table.layout.schema
        )
    )
    return arrival_time


def store_and_expire(
    events: DataFrame,
    warehouse: Warehouse,
    batch_id: int,
    now: datetime | None,
    max_age_hours: int = MAX_AGE_HOURS,
) -> None:
    """Append a batch's unexpired rows from ``to_event_store_rows`` and delete expired events."""
    cutoff = wall_time(now) - interval_seconds(3600 * max_age_hours)
    unexpired = events.filter(col("ingested_at") >= cutoff)
    warehouse[layouts.LIVE_EVENTS].append_batch(unexpired, batch_id)
    expire_old_events(warehouse, now, max_age_hours)


def start_expiring_store(
    scored: DataFrame,
    warehouse: Warehouse,
    max_age_hours: int,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Like ``start_event_store``, but delete expired events as stream time advances."""

    def process_batch(events: DataFrame, batch_id: int) -> None:
        with cached(events):
            now = advance_clock(warehouse, get_latest_arrival_time(events))
            store_and_expire(
                to_event_store_rows(events), warehouse, batch_id, now, max_age_hours
            )

    return for_each_batch(
        scored, process_batch, warehouse, "live_events", trigger_interval
    )


def live_event_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events retained in the store as of the topic's latest arrival time."""
    warehouse = Warehouse.scratch(spark)
    store = warehouse[layouts.LIVE_EVENTS]
    messages = read_dataset(spark, data_dir, "live_messages")
    null_scores = dict.fromkeys(
        ("predicted_severity", "p_severe", "risk_score"), lit(None)
    )
    events = parse_valid_events(spread(messages, "message_id"), *STORED_FIELDS)
    store.append_batch(to_event_store_rows(events.withColumns(null_scores)), 0)
    expire_old_events(warehouse, get_latest_arrival_time(messages))
    return store.read().select("message_id", "event_id", "event_time", "ingested_at")
