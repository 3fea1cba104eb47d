"""Determine which live events trigger a weather call, given a per-cell cache with a 15-minute TTL.

Cache misses depend on arrival order, but batches can be out of order, so the job stores arrival
times per cell. Each batch recomputes a cell's calls starting from the call that was still cached
at the batch's earliest arrival in that cell. An in-order batch looks back at most 15 minutes; a
late batch recomputes the entire affected range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, min_by, when
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_micros,
    hour_label,
    hour_label_from_datetime,
)
from roadpulse.functions.weather import weather_cell
from roadpulse.operators.cache_misses import find_cache_misses, with_serving_miss
from roadpulse.operators.joins import lookup_join
from roadpulse.operators.weather import EVENT_MAX_AGE_SECONDS
from roadpulse.scratch import checkpoint
from roadpulse.sources import layouts
from roadpulse.sources.datasets import stream_dataset
from roadpulse.sources.messages import parse_valid_events
from roadpulse.sources.table import Table
from roadpulse.sources.warehouse import Warehouse
from roadpulse.streaming.hourly_stores import append_by_hour
from roadpulse.streaming.runner import for_each_batch, await_queries

_CELL_KEYS = ["cell_lat", "cell_lng"]
_CALL_TTL_MICROS = EVENT_MAX_AGE_SECONDS * MICROS_PER_SECOND


def start_weather_calls(
    messages: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain one row per weather call, with a running count of the events it has served."""
    calls = warehouse[layouts.WEATHER_CALLS]
    arrivals = warehouse[layouts.CELL_ARRIVALS]

    def process_batch(events: DataFrame, _batch_id: int) -> None:
        calls.recover()
        arrivals.recover()
        new_arrivals = checkpoint(
            events.groupBy(*_CELL_KEYS, "at")
            .agg(F.min("message_id").alias("message_id"), count("*").alias("events"))
            .withColumn("arrival_hour", hour_label(from_epoch_micros(col("at"))))
        )
        if not new_arrivals.isEmpty():
            append_by_hour(arrivals, new_arrivals, lambda df: df.distinct())
            _recompute_calls(calls, arrivals, new_arrivals)

    events = (
        parse_valid_events(messages, "lng")
        .withColumns(weather_cell())
        .select("message_id", *_CELL_KEYS, epoch_micros(col("arrived_at")).alias("at"))
        .dropna()
    )
    return for_each_batch(
        events, process_batch, warehouse, "weather_calls", trigger_interval
    )


def stream_weather_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather calls triggered by live events and the number of events each serves."""
    warehouse = Warehouse.scratch(spark)
    await_queries(
        start_weather_calls(stream_dataset(spark, data_dir, "live_messages"), warehouse)
    )
    calls = warehouse[layouts.WEATHER_CALLS].read()
    return calls.select("message_id", *_CELL_KEYS, "called_at", "events_served")


def _recompute_calls(calls: Table, arrivals: Table, new_arrivals: DataFrame) -> None:
    """Recompute and overwrite the calls that ``new_arrivals`` may affect."""
    arrival_micros = col("at")
    recompute_start = col("restart")
    cutoff = F.min(arrival_micros) - _CALL_TTL_MICROS
    cutoff_micros, cutoff_time = new_arrivals.agg(
        cutoff, from_epoch_micros(cutoff)
    ).first()
    days = [
        day for day in calls.stored_labels() if day >= cutoff_time.date().isoformat()
    ]
    hours = [
        hour
        for hour in arrivals.stored_labels()
        if hour >= hour_label_from_datetime(cutoff_time)
    ]
    cell_starts = checkpoint(
        _find_recompute_starts(calls.read_partitions(days), new_arrivals)
    )

    # Deduplicate, since a replayed batch leaves identical rows.
    recent = arrivals.read_partitions(hours).filter(arrival_micros > cutoff_micros)
    affected = (
        lookup_join(recent, cell_starts, _CELL_KEYS, "at")
        .filter(arrival_micros >= recompute_start)
        .distinct()
    )
    arrival_counts = checkpoint(
        affected.groupBy(*_CELL_KEYS, "at").agg(
            F.min("message_id").alias("message_id"), F.sum("events").alias("events")
        )
    )
    called_at = from_epoch_micros(col("missed_at"))
    recomputed = checkpoint(
        with_serving_miss(
            arrival_counts,
            find_cache_misses(arrival_counts, _CELL_KEYS, _CALL_TTL_MICROS),
            _CELL_KEYS,
            _CALL_TTL_MICROS,
        )
        .groupBy(
            *_CELL_KEYS,
            called_at.alias("called_at"),
            called_at.cast("date").alias("call_date"),
        )
        .agg(
            min_by("message_id", arrival_micros).alias("message_id"),
            F.sum("events").alias("events_served"),
        )
    )

    def merge_recomputed_calls(stored: DataFrame) -> DataFrame:
        is_unaffected = recompute_start.isNull() | (
            epoch_micros(col("called_at")) < recompute_start
        )
        unaffected = lookup_join(
            stored, cell_starts, _CELL_KEYS, "called_at", "left"
        ).filter(is_unaffected)
        return unaffected.drop("restart").unionByName(recomputed)

    calls.rewrite(
        calls.partitions_of(recomputed) | {(day,) for day in days},
        merge_recomputed_calls,
    )


def _find_recompute_starts(calls: DataFrame, new_arrivals: DataFrame) -> DataFrame:
    """Return the time from which to recompute each cell's calls.

    Use the call still cached at the cell's first new arrival, falling back to that arrival.
    """
    first_arrivals = new_arrivals.groupBy(*_CELL_KEYS).agg(F.min("at").alias("first"))
    call_micros = epoch_micros(col("called_at"))
    unexpired_call_micros = when(
        call_micros > col("first") - _CALL_TTL_MICROS, call_micros
    )
    return (
        first_arrivals.join(calls, _CELL_KEYS, "left")
        .groupBy(*_CELL_KEYS)
        .agg(F.min(least("first", unexpired_call_micros)).alias("restart"))
    )
