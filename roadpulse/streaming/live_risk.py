"""Streaming risk scoring with three sinks: event store, per-state one-minute windows, and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.severity import HIGH_RISK_SCORE
from roadpulse.functions.times import wall_time
from roadpulse.models.features import Scorer
from roadpulse.plans.severity.scoring import load_deployed_tree
from roadpulse.plans.severity.training import load_current_model, run_severity_training
from roadpulse.session import spread
from roadpulse.sources import layouts
from roadpulse.sources.datasets import read_dataset, stream_dataset
from roadpulse.sources.topics import EARLIEST, FolderTopic, KafkaTopic, Topic
from roadpulse.sources.warehouse import Warehouse
from roadpulse.streaming.alerts import get_alert_folder_topic, read_alerts, start_alerts
from roadpulse.streaming.event_store import score_messages, start_event_store
from roadpulse.streaming.retention import start_expiring_store
from roadpulse.streaming.runner import await_queries
from roadpulse.streaming.windows import start_windows, read_windows


def start_live_risk(
    source: Topic,
    scorer: Scorer,
    warehouse: Warehouse,
    threshold: float = HIGH_RISK_SCORE,
    trigger_interval: str | None = None,
    start_position: str = EARLIEST,
    alert_topic: Topic | None = None,
    max_age_hours: int | None = None,
) -> list[StreamingQuery]:
    """Start all three sinks with separate checkpoints, so a slow sink does not delay alerts.

    Alerts default to ``<topic>.alerts`` for a Kafka source and to the warehouse otherwise.
    If ``max_age_hours`` is set, expired events are deleted from the store while the job runs.
    """
    if alert_topic is None and isinstance(source, KafkaTopic):
        alert_topic = KafkaTopic(source.servers, f"{source.name}.alerts")
    start_position_path = warehouse.path("checkpoints", "live_risk_start")
    scored = score_messages(
        source.stream(warehouse.spark, start_position, start_position_path), scorer
    )
    return [
        (
            start_expiring_store(scored, warehouse, max_age_hours, trigger_interval)
            if max_age_hours
            else start_event_store(scored, warehouse, trigger_interval)
        ),
        start_windows(scored, warehouse, threshold, trigger_interval),
        start_alerts(scored, warehouse, threshold, trigger_interval, alert_topic),
    ]


def reconcile_stores(warehouse: Warehouse) -> DataFrame:
    """Summarize the event, window and alert sinks by state for reconciliation."""
    events = warehouse[layouts.LIVE_EVENTS].read().select("state", "risk_score")
    windows = (
        warehouse[layouts.LIVE_WINDOWS].read().selectExpr("state", "events AS windowed")
    )
    alerts = get_alert_folder_topic(warehouse).read(warehouse.spark)
    return (
        events.unionByName(windows, allowMissingColumns=True)
        .unionByName(
            alerts.selectExpr("message_key AS state", "message_id AS alert"), True
        )
        .groupBy("state")
        .agg(
            count("risk_score").alias("events"),
            F.max("risk_score").alias("max_risk"),
            count("windowed").alias("windows"),
            coalesce(F.sum("windowed"), lit(0)).alias("windowed_events"),
            count("alert").alias("alerts"),
        )
    )


def live_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score live events with the deployed tree and return the rows in the event store."""
    warehouse = Warehouse.scratch(spark)
    await_queries(start_event_store(_build_scored_stream(spark, data_dir), warehouse))
    stored = warehouse[layouts.LIVE_EVENTS].read()
    return stored.drop("location", "ingested_at", "ingest_hour", "batch_id")


def live_risk_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-minute risk windows for each state."""
    warehouse = Warehouse.scratch(spark)
    await_queries(start_windows(_build_scored_stream(spark, data_dir), warehouse))
    metric_columns = ("events", "avg_risk", "max_risk", "high_risk_events")
    return read_windows(warehouse).select(
        "state", "window_start", "window_end", *metric_columns
    )


def live_risk_alerts(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_RISK_SCORE
) -> DataFrame:
    """Publish alerts for live events and read them back from the alert topic."""
    warehouse = Warehouse.scratch(spark)
    await_queries(
        start_alerts(_build_scored_stream(spark, data_dir), warehouse, threshold)
    )
    return read_alerts(get_alert_folder_topic(warehouse).read(spark))


def live_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart: score half the topic, stop, resume, and reconcile the three sinks."""
    warehouse = Warehouse.scratch(spark)
    tree = load_deployed_tree(spark, data_dir)
    topic = FolderTopic(warehouse.path("topics", "live"))
    messages = read_dataset(spark, data_dir, "live_messages")
    min_time, max_time = messages.agg(F.min("arrived_at"), F.max("arrived_at")).first()
    is_before_restart = col("arrived_at") <= wall_time(
        min_time and min_time + (max_time - min_time) / 2
    )
    for arrival_filter in (is_before_restart, ~is_before_restart):
        topic.publish(spread(messages.filter(arrival_filter), "message_id"))
        await_queries(*start_live_risk(topic, tree, warehouse))
    return reconcile_stores(warehouse)


def train_then_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a tree on the archive, then reload it to score the live events."""
    warehouse = Warehouse.scratch(spark)
    run_severity_training(read_dataset(spark, data_dir, "accidents"), warehouse)
    messages = stream_dataset(spark, data_dir, "live_messages")
    await_queries(
        start_event_store(
            score_messages(messages, load_current_model(warehouse)), warehouse
        )
    )
    score_columns = ("predicted_severity", "p_severe", "risk_score")
    return (
        warehouse[layouts.LIVE_EVENTS]
        .read()
        .select("message_id", "severity_actual", *score_columns)
    )


def _build_scored_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = stream_dataset(spark, data_dir, "live_messages")
    return score_messages(messages, load_deployed_tree(spark, data_dir))
