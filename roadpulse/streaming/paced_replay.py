"""Replay a delivery to a live topic at a fixed rate, for trial runs and load tests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.times import instant_to_utc
from roadpulse.operators.ranking import with_global_rank
from roadpulse.plans.replay.events import (
    filter_replayable,
    to_events,
    to_messages,
    with_live_weather,
)
from roadpulse.schemas import RAW_COLUMNS, WEATHER_READINGS_SCHEMA
from roadpulse.scratch import materialize
from roadpulse.sources.delivery import Delivery
from roadpulse.sources.topics import Topic
from roadpulse.sources.warehouse import Warehouse
from roadpulse.streaming.runner import for_each_batch


def start_paced_replay(
    delivery: Delivery,
    topic: Topic,
    warehouse: Warehouse,
    events_per_second: int,
    weather_log_path: str | None = None,
    trigger_interval: str = "1 second",
) -> StreamingQuery:
    """Publish one record per rate source row, wrapping around after the last record.

    ``weather_log_path`` is reread for each micro-batch to pick up newly logged weather calls.
    """
    spark = warehouse.spark
    replayable = filter_replayable(delivery.records).select(
        "line_id", "shape", *RAW_COLUMNS
    )
    ranked = materialize(
        with_global_rank(replayable, [col("line_id")], "turn").drop("line_id")
    )
    record_count = ranked.count()
    if record_count == 0:
        raise ValueError(f"no line of {delivery.source} has coordinates")

    def publish_batch(batch: DataFrame, _batch_id: int) -> None:
        min_rank, max_rank = batch.agg(F.min("turn"), F.max("turn")).first()
        if min_rank is None:
            return
        events = to_events(
            ranked.filter(col("turn").between(min_rank, max_rank)).join(batch, "turn")
        )
        if weather_log_path:
            readings = spark.read.schema(WEATHER_READINGS_SCHEMA).parquet(
                weather_log_path
            )
            events = with_live_weather(events, readings)
        topic.publish(to_messages(events))

    rate_stream = spark.readStream.load(
        format="rate", rowsPerSecond=events_per_second
    ).select(
        col("value").alias("line_id"),
        instant_to_utc(col("timestamp")).alias("read_at"),
        (col("value") % record_count + 1).alias("turn"),
    )
    return for_each_batch(
        rate_stream, publish_batch, warehouse, "paced_replay", trigger_interval
    )
