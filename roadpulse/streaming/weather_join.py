"""Enrich live events with recent weather for their cell from a second stream of weather calls.

A call can be logged arbitrarily late, and a stream-stream join would drop calls behind the
watermark. Instead, each event is written immediately with the best available weather, and a
revision is appended when a better match arrives. Both tables are partitioned by hour, so a batch
reads only the relevant partitions. Compaction keeps the latest revision of each event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.times import hour_label, interval_seconds, wall_time
from roadpulse.operators.joins import anti_join
from roadpulse.operators.ranking import first_per_key
from roadpulse.operators.weather import (
    EVENT_MAX_AGE_SECONDS,
    overlay_weather,
    with_weather_call,
)
from roadpulse.scratch import cached, checkpoint
from roadpulse.sources import layouts
from roadpulse.sources.datasets import stream_dataset
from roadpulse.sources.messages import parse_valid_events
from roadpulse.sources.table import collect_partition_labels
from roadpulse.sources.warehouse import Warehouse
from roadpulse.streaming.hourly_stores import append_by_hour
from roadpulse.streaming.runner import for_each_batch, await_queries

_EVENT_WEATHER_ALIASES = {
    "weather_bucket": "own_bucket",
    "temperature_f": "own_temperature_f",
}
_EVENT_COLUMNS = (
    "message_id",
    "event_time",
    "lat",
    "lng",
    *_EVENT_WEATHER_ALIASES.values(),
)


def start_weather_join(
    messages: DataFrame,
    readings: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start the weather join as a single query, so both streams share a checkpoint."""
    events = parse_valid_events(
        messages, "lng", *_EVENT_WEATHER_ALIASES
    ).withColumnsRenamed(_EVENT_WEATHER_ALIASES)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            is_event = col("message_id").isNotNull()
            new_events = batch.filter(is_event).select(*_EVENT_COLUMNS)
            _join_weather_batch(
                new_events,
                batch.filter(~is_event).select(*readings.columns),
                warehouse,
                batch_id,
            )

    combined = events.select(*_EVENT_COLUMNS).unionByName(
        readings, allowMissingColumns=True
    )
    return for_each_batch(
        combined, process_batch, warehouse, "event_weather", trigger_interval
    )


def read_events_with_weather(warehouse: Warehouse) -> DataFrame:
    """Return the latest revision of each stored event."""
    latest = _keep_latest_revisions(warehouse[layouts.EVENT_WEATHER].read())
    return latest.select(
        "message_id", "event_time", "reading_id", *_EVENT_WEATHER_ALIASES
    )


def stream_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each live event to its cell's weather from the preceding 15 minutes.

    Unmatched events keep their original weather.
    """
    warehouse = Warehouse.scratch(spark)
    messages = stream_dataset(spark, data_dir, "live_messages")
    readings = stream_dataset(spark, data_dir, "weather_readings")
    await_queries(start_weather_join(messages, readings, warehouse))
    return read_events_with_weather(warehouse)


def _join_weather_batch(
    events: DataFrame, readings: DataFrame, warehouse: Warehouse, batch_id: int
) -> None:
    calls = warehouse[layouts.LIVE_READINGS]
    store = warehouse[layouts.EVENT_WEATHER]
    calls.recover()
    store.recover()
    batch_metadata = {"batch_id": lit(batch_id)}
    fetched_at = col("fetched_at")
    new_calls = readings.withColumns(
        batch_metadata | {"fetch_hour": hour_label(fetched_at)}
    )
    append_by_hour(calls, new_calls, lambda rows: rows.distinct())

    candidates = events.withColumn("is_revision", lit(False))
    if store.exists():
        affected = _read_affected_events(readings, warehouse, batch_id)
        candidates = candidates.unionByName(
            affected.withColumn("is_revision", lit(True))
        )
    event_time = col("event_time")
    lookback_start = event_time - interval_seconds(EVENT_MAX_AGE_SECONDS)
    hours = collect_partition_labels(
        candidates, hour_label(event_time), hour_label(lookback_start)
    )
    time_bounds = map(
        wall_time, candidates.agg(F.min(lookback_start), F.max(event_time)).first()
    )
    stored_calls = (
        calls.read_partitions(hours)
        .filter(fetched_at.between(*time_bounds))
        .drop("fetch_hour")
    )
    matched = with_weather_call(
        candidates, stored_calls, "event_time", EVENT_MAX_AGE_SECONDS
    )

    changed = matched.filter(~col("is_revision") | (col("call.batch_id") == batch_id))
    original_weather = {
        name: col(alias) for name, alias in _EVENT_WEATHER_ALIASES.items()
    }
    enriched = overlay_weather(changed.withColumns(original_weather)).withColumn(
        "event_hour", hour_label(event_time)
    )
    already_written = store.read_partitions(hours).filter(col("batch_id") == batch_id)
    unwritten = anti_join(enriched, already_written, ["message_id"])
    append_by_hour(
        store, checkpoint(unwritten.withColumns(batch_metadata)), _keep_latest_revisions
    )


def _keep_latest_revisions(rows: DataFrame) -> DataFrame:
    """Keep the latest row per event. Only revisions are ranked; compacted partitions have none."""
    revisions = first_per_key(
        rows.filter("is_revision"), ["message_id"], [desc("batch_id")]
    )
    unrevised = anti_join(rows.filter("NOT is_revision"), revisions, ["message_id"])
    return unrevised.unionByName(revisions).withColumn("is_revision", lit(False))


def _read_affected_events(
    readings: DataFrame, warehouse: Warehouse, batch_id: int
) -> DataFrame:
    """Read events from earlier batches that may fall within the TTL of one of these readings."""
    fetched_at = col("fetched_at")
    expires_at = fetched_at + interval_seconds(EVENT_MAX_AGE_SECONDS)
    hours = collect_partition_labels(
        readings, hour_label(fetched_at), hour_label(expires_at)
    )
    min_time, max_time = readings.agg(F.min(fetched_at), F.max(expires_at)).first()
    return (
        warehouse[layouts.EVENT_WEATHER]
        .read_partitions(hours)
        .filter((col("batch_id") < batch_id) & ~col("is_revision"))
        .filter(col("event_time").between(wall_time(min_time), wall_time(max_time)))
        .select(*_EVENT_COLUMNS)
    )
