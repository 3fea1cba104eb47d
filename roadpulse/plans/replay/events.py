"""Convert delivered lines to live messages, using each line's read time as its event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, hour, lit, xxhash64

from roadpulse.functions.parsing import to_integer
from roadpulse.functions.times import (
    is_night_hour,
    get_time_zone_ids,
    to_local,
    format_local_timestamp,
)
from roadpulse.functions.weather import with_weather_bucket
from roadpulse.operators.weather import (
    EVENT_MAX_AGE_SECONDS,
    overlay_weather,
    with_weather_call,
)
from roadpulse.plans.ingest.cleaning import parse_measures
from roadpulse.schemas import PAYLOAD_TYPES, ROAD_FLAGS, WEATHER_MEASURES
from roadpulse.scratch import materialize, create_scratch_folder
from roadpulse.sources import layouts
from roadpulse.sources.accident_csv import well_formed
from roadpulse.sources.datasets import create_literal_df, read_dataset
from roadpulse.sources.delivery import Delivery
from roadpulse.sources.messages import encode
from roadpulse.sources.topics import FolderTopic, Topic
from roadpulse.sources.warehouse import Warehouse

_WEATHER_COLUMNS = (
    *WEATHER_MEASURES,
    "weather_condition",
    "weather_bucket",
    "is_night",
    "weather_source",
)


def filter_replayable(records: DataFrame) -> DataFrame:
    """Return the well-formed records with numeric coordinates."""
    measures = parse_measures()
    return well_formed(records).filter(
        measures["lat"].isNotNull() & measures["lng"].isNotNull()
    )


def to_events(records: DataFrame) -> DataFrame:
    """Build one event per replayable record, with its historical weather.

    Models are trained on local time, so each event includes the time in the accident's time zone.
    """
    local_time = col("local_time")
    zone_ids = get_time_zone_ids(records.sparkSession)
    events = (
        with_weather_bucket(filter_replayable(records))
        .withColumns(
            {
                **parse_measures(),
                **{
                    flag: col(flag).eqNullSafe("True").cast("int")
                    for flag in ROAD_FLAGS
                },
                "message_key": coalesce("state", lit("")),
                "event_time": col("read_at"),
                "local_time": to_local(col("read_at"), col("timezone"), zone_ids),
                "severity_actual": to_integer(col("severity")),
                "weather_source": lit("historic"),
            }
        )
        .withColumns(
            {
                "is_night": is_night_hour(hour(local_time)).cast("int"),
                "local_time": format_local_timestamp(local_time),
            }
        )
    )
    return events.select(
        *("line_id", "message_key", "id", "event_time", "local_time", "lat", "lng"),
        *("city", "state", "street", "severity_actual", *_WEATHER_COLUMNS, *ROAD_FLAGS),
    )


def to_messages(events: DataFrame) -> DataFrame:
    return events.select(
        col("line_id").alias("message_id"),
        col("event_time").alias("arrived_at"),
        "message_key",
        encode(PAYLOAD_TYPES).alias("payload"),
    )


def with_live_weather(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Override each event's historical weather with a fresh reading for its grid cell, if any."""
    return overlay_weather(
        with_weather_call(events, readings, "event_time", EVENT_MAX_AGE_SECONDS)
    )


def run_replay(
    delivery: Delivery,
    topic: Topic,
    readings: DataFrame | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Publish the delivery's events, or only the first ``limit``, and return the published events.

    Events are enriched with live weather if ``readings`` is provided.
    """
    events = to_events(delivery.records)
    if limit is not None:
        events = events.orderBy("line_id").limit(limit)
    if readings is not None:
        events = with_live_weather(events, readings)
    materialized_events = materialize(events)
    topic.publish(to_messages(materialized_events))
    return materialized_events


def run_replay_once(
    delivery: Delivery, topic: FolderTopic, readings: DataFrame, warehouse: Warehouse
) -> None:
    """Publish a delivery's events idempotently, using a dedicated range of message ids.

    A ledger identifies each delivery by its content fingerprint and allocates the next available
    id range. After an interrupted run, only the messages missing from the topic are published.
    """
    ledger = warehouse[layouts.REPLAYED_DELIVERIES]
    ledger.recover()
    checksum = F.sum(xxhash64("file_name", "line").cast("decimal(38,0)"))
    fingerprint, first_line_id, last_line_id = delivery.lines.agg(
        concat_ws(":", count("*"), checksum), F.min("line_id"), F.max("line_id")
    ).first()
    entry = ledger.read().filter(col("fingerprint") == fingerprint).first()
    if first_line_id is None or entry and entry["is_published"]:
        return
    next_id_df = ledger.read().agg(coalesce(F.max("last_id") + 1, lit(0)))
    first_id = entry["first_id"] if entry else next_id_df.first()[0]
    id_range = {
        "first_id": first_id,
        "last_id": first_id + last_line_id - first_line_id,
    }

    def upsert_ledger_entry(is_published: bool) -> None:
        row = id_range | {"fingerprint": fingerprint, "is_published": is_published}
        ledger.upsert(create_literal_df(warehouse.spark, [row], ledger.layout.schema))

    upsert_ledger_entry(is_published=False)
    messages = to_messages(with_live_weather(to_events(delivery.records), readings))
    renumbered = messages.withColumn(
        "message_id", col("message_id") - first_line_id + first_id
    )
    published = topic.read(warehouse.spark).filter(
        col("message_id").between(*id_range.values())
    )
    topic.publish(
        renumbered.join(published, "message_id", "left_anti") if entry else renumbered
    )
    upsert_ledger_entry(is_published=True)


def replay_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the delivery to a scratch topic and return the published events."""
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    return run_replay(Delivery.from_data_folder(spark, data_dir), topic)


def replay_events_live_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live weather in each replayed event's cell, falling back to historical weather."""
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    readings = read_dataset(spark, data_dir, "weather_readings")
    events = run_replay(Delivery.from_data_folder(spark, data_dir), topic, readings)
    return events.select("line_id", "id", "event_time", "reading_id", *_WEATHER_COLUMNS)
