"""Alert messages for live events with a high risk score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, from_json
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.once import expand_struct
from roadpulse.functions.parsing import iso_to_utc
from roadpulse.functions.severity import HIGH_RISK_SCORE
from roadpulse.schemas import PAYLOAD_TYPES
from roadpulse.sources.messages import encode
from roadpulse.sources.topics import FolderTopic, Topic
from roadpulse.sources.warehouse import Warehouse
from roadpulse.streaming.runner import start

_ALERT_FIELDS = (
    "id",
    "event_time",
    "city",
    "state",
    "street",
    "lat",
    "lng",
    "weather_bucket",
)
_ALERT_TYPES = {
    **{name: PAYLOAD_TYPES[name] for name in _ALERT_FIELDS},
    "predicted_severity": "int",
    "risk_score": "double",
}


def build_alert_messages(
    scored_df: DataFrame, threshold: float = HIGH_RISK_SCORE
) -> DataFrame:
    """Build a JSON message, keyed by state, for each event at or above the risk threshold."""
    return scored_df.filter(col("risk_score") >= threshold).select(
        "message_id",
        "arrived_at",
        col("state").alias("message_key"),
        encode(_ALERT_TYPES).alias("payload"),
    )


def read_alerts(messages_df: DataFrame) -> DataFrame:
    """Parse alert messages into typed columns."""
    payload_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _ALERT_TYPES.items()
    )
    alerts_df = messages_df.select(
        "message_id",
        col("message_key").alias("alert_key"),
        expand_struct(from_json("payload", payload_schema)),
    )
    return alerts_df.withColumn("event_time", iso_to_utc(col("event_time")))


def get_alert_folder_topic(warehouse: Warehouse) -> FolderTopic:
    return FolderTopic(warehouse.path("topics", "alerts"))


def newest_alerts(warehouse: Warehouse) -> DataFrame:
    return read_alerts(get_alert_folder_topic(warehouse).read(warehouse.spark)).orderBy(
        desc("event_time")
    )


def start_alerts(
    scored_df: DataFrame,
    warehouse: Warehouse,
    threshold: float = HIGH_RISK_SCORE,
    trigger_interval: str | None = None,
    topic: Topic | None = None,
) -> StreamingQuery:
    writer = (topic or get_alert_folder_topic(warehouse)).stream_writer(
        build_alert_messages(scored_df, threshold)
    )
    return start(writer, warehouse, "live_alerts", trigger_interval)
