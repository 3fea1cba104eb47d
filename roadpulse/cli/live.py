"""Streaming commands that produce to and consume from the live topic."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from roadpulse.cli.options import (
    INPUT_OPTION,
    NOW_OPTION,
    WAREHOUSE_OPTION,
    WEATHER_OPTION,
    CommandGroup,
    option,
)
from roadpulse.functions.severity import HIGH_RISK_SCORE
from roadpulse.models.deployed_tree import DeployedTree
from roadpulse.models.features import Scorer
from roadpulse.plans.replay.events import run_replay
from roadpulse.plans.severity.training import load_current_model
from roadpulse.schemas import WEATHER_READINGS_SCHEMA
from roadpulse.sources import layouts
from roadpulse.sources.datasets import stream_parquet
from roadpulse.sources.delivery import Delivery
from roadpulse.sources.topics import LATEST, open_topic
from roadpulse.sources.warehouse import Warehouse
from roadpulse.streaming.deduplication import start_deduplication
from roadpulse.streaming.event_store import score_messages
from roadpulse.streaming.file_ingest import start_csv_ingest
from roadpulse.streaming.hourly_counts import (
    start_hotspot_hits,
    start_prediction_counts,
)
from roadpulse.streaming.inspection import start_decoding
from roadpulse.streaming.live_panel import start_live_panel
from roadpulse.streaming.live_risk import start_live_risk
from roadpulse.streaming.paced_replay import start_paced_replay
from roadpulse.streaming.retention import MAX_AGE_HOURS, expire_old_events
from roadpulse.streaming.runner import await_queries
from roadpulse.streaming.state_totals import start_state_totals
from roadpulse.streaming.weather_calls import start_weather_calls
from roadpulse.streaming.weather_join import start_weather_join

commands = CommandGroup()

TOPIC_OPTION = option("--topic", "a folder, or kafka://host:port/name", required=True)
TRIGGER_OPTION = option(
    "--trigger",
    "time between batches, or 'once' to work off what is there and end",
    type=lambda text: None if text == "once" else text,
    default="5 seconds",
)
START_OPTION = option(
    "--start", "a first run's position: earliest, latest or a UTC time", default=LATEST
)
TREE_OPTION = option(
    "--tree", "Parquet node table to score with, in place of the newest trained model"
)
MAX_AGE_OPTION = option(
    "--max-age-hours", "age at which stored events expire", default=MAX_AGE_HOURS
)
STREAM_OPTIONS = (TOPIC_OPTION, WAREHOUSE_OPTION, TRIGGER_OPTION, START_OPTION)


@commands.add(
    INPUT_OPTION,
    TOPIC_OPTION,
    WEATHER_OPTION,
    option("--limit", "send only this many events", type=int),
)
def replay(spark: SparkSession, args: Namespace) -> None:
    """Publish a batch of accidents as live events, without rate limiting."""
    batch = Delivery.from_csv(spark, args.input)
    run_replay(
        batch, open_topic(args.topic), _load_weather_readings(spark, args), args.limit
    )


@commands.add(
    INPUT_OPTION,
    TOPIC_OPTION,
    WAREHOUSE_OPTION,
    WEATHER_OPTION,
    option("--rate", "events per second", default=20),
)
def feed(spark: SparkSession, args: Namespace) -> None:
    """Replay an input batch at a fixed rate, looping until stopped."""
    batch = Delivery.from_csv(spark, args.input)
    warehouse = Warehouse(spark, args.warehouse)
    topic = open_topic(args.topic)
    await_queries(start_paced_replay(batch, topic, warehouse, args.rate, args.weather))


@commands.add(
    *STREAM_OPTIONS,
    TREE_OPTION,
    option("--threshold", "risk score that raises an alert", default=HIGH_RISK_SCORE),
    option("--alerts", "another topic for the alerts", type=open_topic),
    MAX_AGE_OPTION,
)
def score_live(spark: SparkSession, args: Namespace) -> None:
    """Score live events and update the event store, windowed risk aggregates and alerts."""
    warehouse = Warehouse(spark, args.warehouse)
    scorer = _load_scorer(spark, args)
    job_args = (
        args.threshold,
        args.trigger,
        args.start,
        args.alerts,
        args.max_age_hours,
    )
    await_queries(
        *start_live_risk(open_topic(args.topic), scorer, warehouse, *job_args)
    )


@commands.add(*STREAM_OPTIONS, TREE_OPTION, MAX_AGE_OPTION)
def keep_panel(spark: SparkSession, args: Namespace) -> None:
    """Score live events, expire old ones and refresh the live panel after each micro-batch."""
    messages, warehouse = _open_stream_and_warehouse(spark, args)
    job_args = (args.trigger, args.max_age_hours)
    await_queries(
        start_live_panel(messages, _load_scorer(spark, args), warehouse, *job_args)
    )


@commands.add(WAREHOUSE_OPTION, NOW_OPTION, MAX_AGE_OPTION)
def expire(spark: SparkSession, args: Namespace) -> None:
    """Delete expired events from the event store."""
    expire_old_events(Warehouse(spark, args.warehouse), args.now, args.max_age_hours)


@commands.add(INPUT_OPTION, WAREHOUSE_OPTION, TRIGGER_OPTION)
def ingest_files(spark: SparkSession, args: Namespace) -> None:
    """Ingest and clean CSV files as they land in a directory."""
    await_queries(
        start_csv_ingest(args.input, Warehouse(spark, args.warehouse), args.trigger)
    )


@commands.add(*STREAM_OPTIONS)
def decode(spark: SparkSession, args: Namespace) -> None:
    """Store each message as a typed event or, if invalid, with its rejection reason."""
    await_queries(
        start_decoding(*_open_stream_and_warehouse(spark, args), args.trigger)
    )


@commands.add(*STREAM_OPTIONS)
def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate and store live events."""
    await_queries(
        start_deduplication(*_open_stream_and_warehouse(spark, args), args.trigger)
    )


@commands.add(*STREAM_OPTIONS)
def hotspot_hits(spark: SparkSession, args: Namespace) -> None:
    """Count live events per hour near each grid hotspot."""
    messages, warehouse = _open_stream_and_warehouse(spark, args)
    hotspots = warehouse.require(layouts.GRID_HOTSPOTS)
    await_queries(start_hotspot_hits(messages, hotspots, warehouse, args.trigger))


@commands.add(*STREAM_OPTIONS, TREE_OPTION)
def track_accuracy(spark: SparkSession, args: Namespace) -> None:
    """Track the hourly accuracy of live predictions."""
    messages, warehouse = _open_stream_and_warehouse(spark, args)
    scored_events = score_messages(messages, _load_scorer(spark, args))
    await_queries(start_prediction_counts(scored_events, warehouse, args.trigger))


@commands.add(*STREAM_OPTIONS)
def state_totals(spark: SparkSession, args: Namespace) -> None:
    """Maintain per-state aggregates across archived and live events."""
    messages, warehouse = _open_stream_and_warehouse(spark, args)
    archive = warehouse.require(layouts.ARCHIVE)
    await_queries(start_state_totals(messages, archive, warehouse, args.trigger))


@commands.add(*STREAM_OPTIONS)
def weather_calls(spark: SparkSession, args: Namespace) -> None:
    """List the weather API calls needed to enrich live events."""
    await_queries(
        start_weather_calls(*_open_stream_and_warehouse(spark, args), args.trigger)
    )


@commands.add(
    *STREAM_OPTIONS,
    option("--weather", "folder in which weather calls land", required=True),
)
def join_weather(spark: SparkSession, args: Namespace) -> None:
    """Join each live event to a recent weather reading for its grid cell."""
    messages, warehouse = _open_stream_and_warehouse(spark, args)
    readings = stream_parquet(spark, args.weather, WEATHER_READINGS_SCHEMA)
    await_queries(start_weather_join(messages, readings, warehouse, args.trigger))


def _open_stream_and_warehouse(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, Warehouse]:
    warehouse = Warehouse(spark, args.warehouse)
    start_position_path = warehouse.path("checkpoints", f"{args.command}_start")
    return (
        open_topic(args.topic).stream(spark, args.start, start_position_path),
        warehouse,
    )


def _load_scorer(spark: SparkSession, args: Namespace) -> Scorer:
    if args.tree:
        return DeployedTree.load(spark.read.parquet(args.tree))
    return load_current_model(Warehouse(spark, args.warehouse))


def _load_weather_readings(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return (
        spark.read.schema(WEATHER_READINGS_SCHEMA).parquet(args.weather)
        if args.weather
        else None
    )
