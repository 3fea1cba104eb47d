"""Deduplicate live events that producers send more than once.

Duplicates can arrive arbitrarily late, so a watermark can't be used and Spark's state store would
grow without bound. The output table serves as the deduplication state instead. Duplicates share
an event time, so each micro-batch only reads the hourly partitions of its own events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.times import hour_label, wall_time
from roadpulse.operators.joins import (
    broadcast_if_small,
    semi_join,
    anti_join,
    null_safe_join,
)
from roadpulse.operators.ranking import first_per_key
from roadpulse.scratch import cached, checkpoint
from roadpulse.sources import layouts
from roadpulse.sources.datasets import stream_dataset
from roadpulse.sources.messages import ARRIVAL_ORDER, parse_valid_events
from roadpulse.sources.table import collect_partition_labels
from roadpulse.sources.warehouse import Warehouse
from roadpulse.streaming.hourly_stores import append_by_hour
from roadpulse.streaming.runner import for_each_batch, await_queries

_DEDUP_KEYS = ["id", "event_time", "own_key"]
_MESSAGE_ID_KEYS = ["message_id"]


def start_deduplication(
    messages_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Store the earliest arrival per id and event time. Events with a null id are all kept.

    If a later batch contains an earlier arrival, it replaces the stored record.
    """
    table = warehouse[layouts.UNIQUE_EVENTS]
    # Fall back to message_id when id is null, which also avoids skew on the null key.
    fallback_key = when(col("id").isNull(), col("message_id")).alias("own_key")
    arrival = struct(*ARRIVAL_ORDER)
    existing_arrival = col("rival")

    def deduplicate_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.recover()
        keyed_df = batch_df.select("*", fallback_key)
        with cached(first_per_key(keyed_df, _DEDUP_KEYS, ARRIVAL_ORDER)) as deduped_df:
            time_bounds = map(
                wall_time,
                deduped_df.agg(F.min("event_time"), F.max("event_time")).first(),
            )
            existing_df = (
                table.read_partitions(
                    collect_partition_labels(deduped_df, col("event_hour"))
                )
                .filter(col("event_time").between(*time_bounds))
                .select("id", "event_time", fallback_key, arrival.alias("rival"))
            )
            matched_df = semi_join(
                existing_df,
                broadcast_if_small(deduped_df.select(*_DEDUP_KEYS)),
                _DEDUP_KEYS,
            )
            joined_df = null_safe_join(deduped_df, matched_df, _DEDUP_KEYS, "left")
            upserts_df = checkpoint(
                joined_df.filter(
                    existing_arrival.isNull() | (arrival < existing_arrival)
                )
            )
        superseded_df = upserts_df.filter(existing_arrival.isNotNull()).select(
            "rival.message_id", "event_hour"
        )
        table.rewrite(
            table.partitions_of(superseded_df),
            lambda df: anti_join(df, superseded_df, _MESSAGE_ID_KEYS),
        )
        append_by_hour(table, upserts_df)

    events_df = parse_valid_events(messages_df, "id", "state", "severity_actual")
    events_with_hour_df = events_df.withColumn(
        "event_hour", hour_label(col("event_time"))
    )
    return for_each_batch(
        events_with_hour_df,
        deduplicate_batch,
        warehouse,
        "unique_events",
        trigger_interval,
    )


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded live events with duplicates removed."""
    warehouse = Warehouse.scratch(spark)
    await_queries(
        start_deduplication(stream_dataset(spark, data_dir, "live_messages"), warehouse)
    )
    return warehouse[layouts.UNIQUE_EVENTS].read().drop("event_hour", "batch_id")
