"""Data quality checks for the live topic: invalid messages and late events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    floor_time,
    floor_to_multiple,
    interval_seconds,
)
from roadpulse.operators.running import with_preceding_max
from roadpulse.schemas import PAYLOAD_TYPES
from roadpulse.scratch import materialize
from roadpulse.sources.datasets import read_dataset, stream_dataset
from roadpulse.sources.messages import STATUS_OK, decode, parse_valid_events
from roadpulse.sources.warehouse import Warehouse
from roadpulse.streaming.runner import start, await_queries
from roadpulse.streaming.windows import ALLOWED_LATENESS_SECONDS, WINDOW_SECONDS

DECODED_FOLDER = "live/decoded"

_SECONDS_PER_DAY = 86_400


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Decode each message into a status and typed fields, which are null for invalid messages."""
    leading_fields = ("id", "event_time", "hour", "day_of_week", "month")
    fields = [
        *leading_fields,
        *(
            name
            for name in PAYLOAD_TYPES
            if name not in (*leading_fields, "local_time")
        ),
    ]
    valid_event = when(col("status") == STATUS_OK, struct(*fields)).alias("event")
    return (
        decode(messages_df)
        .select("message_id", "status", valid_event)
        .select("message_id", "status", "event.*")
    )


def start_decoding(
    messages_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    writer = decode_messages(messages_df).writeStream.format("parquet")
    writer = writer.option("path", warehouse.path(DECODED_FOLDER))
    return start(writer, warehouse, "decoded", trigger_interval)


def find_late_events(
    messages_df: DataFrame,
    trigger_seconds: int = 5,
    delay_seconds: int = ALLOWED_LATENESS_SECONDS,
) -> DataFrame:
    """Return the events that an event-time watermark would drop from their windows.

    A batch's watermark is the maximum event time of all earlier batches minus the delay. An event
    is late if its window ends at or before the watermark. Use this to estimate the data loss from
    a shorter delay.
    """
    batch_start = floor_to_multiple(
        epoch_micros(col("arrived_at")), trigger_seconds * MICROS_PER_SECOND
    )
    events_df = materialize(
        parse_valid_events(messages_df, "state")
        .withColumn("batch", batch_start)
        .drop("arrived_at", "lat")
    )
    batch_max_df = events_df.groupBy("batch").agg(F.max("event_time").alias("latest"))
    preceding_max_df = with_preceding_max(
        batch_max_df, "batch", "latest", "seen", _SECONDS_PER_DAY * MICROS_PER_SECOND
    )
    window_end = floor_time(col("event_time"), WINDOW_SECONDS) + interval_seconds(
        WINDOW_SECONDS
    )
    return (
        events_df.join(preceding_max_df, "batch")
        .withColumn("window_end", window_end)
        .withColumn("watermark", col("seen") - interval_seconds(delay_seconds))
        .filter(col("window_end") <= col("watermark"))
        .select("message_id", "state", "event_time", "window_end", "watermark")
    )


def stream_parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the live topic into typed events, with a rejection reason for each invalid message."""
    warehouse = Warehouse.scratch(spark)
    await_queries(
        start_decoding(stream_dataset(spark, data_dir, "live_messages"), warehouse)
    )
    return spark.read.parquet(warehouse.path(DECODED_FOLDER))


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that a two-minute watermark with five-second batches would drop."""
    return find_late_events(read_dataset(spark, data_dir, "live_messages"))
