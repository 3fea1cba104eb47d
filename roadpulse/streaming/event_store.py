"""Score live events and append them to the event store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.geo import geo_point
from roadpulse.functions.times import hour_label
from roadpulse.models.features import FEATURE_FIELDS, Scorer
from roadpulse.sources import layouts
from roadpulse.sources.messages import parse_valid_events
from roadpulse.sources.warehouse import Warehouse
from roadpulse.streaming.runner import for_each_batch

STORED_FIELDS = (
    *("id", "lng", "city", "state", "street"),
    *("weather_bucket", "weather_source", "is_night", "severity_actual"),
)


def score_messages(messages_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Parse the messages and score the valid events."""
    return scorer.score(
        parse_valid_events(messages_df, *STORED_FIELDS, *FEATURE_FIELDS)
    )


def to_event_store_rows(scored_df: DataFrame) -> DataFrame:
    """Map scored events to the event store's columns.

    The message arrival time is used as the ingestion time, so a replayed batch writes the same rows.
    """
    column_mapping = {
        "id": "event_id",
        "weather_bucket": "weather",
        "arrived_at": "ingested_at",
    }
    return scored_df.withColumnsRenamed(column_mapping).withColumns(
        {
            "is_night": coalesce("is_night", lit(0)) != 0,
            "location": geo_point(col("lat"), col("lng")),
            "ingest_hour": hour_label(col("ingested_at")),
        }
    )


def start_event_store(
    scored_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    table = warehouse[layouts.LIVE_EVENTS]
    events_df = to_event_store_rows(scored_df).select(
        *set(table.schema.names) - {"batch_id"}
    )
    return for_each_batch(
        events_df, table.append_batch, warehouse, "live_events", trigger_interval
    )
