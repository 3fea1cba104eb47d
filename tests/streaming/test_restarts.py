"""Tests that streaming jobs match their reference SQL despite out-of-order batches and crashes."""

import pytest

from roadpulse.plans.hotspots.grids import dense_cells
from roadpulse.plans.severity.scoring import load_deployed_tree
from roadpulse.sources import layouts
from roadpulse.sources.datasets import read_dataset
from roadpulse.sources.topics import FolderTopic
from roadpulse.streaming import (
    deduplication,
    file_ingest,
    hourly_counts,
    inspection,
    live_panel,
    live_risk,
    state_totals,
    weather_calls,
    weather_join,
)
from roadpulse.streaming.alerts import newest_alerts
from roadpulse.streaming.event_store import score_messages
from roadpulse.streaming.windows import read_windows
from tests.compare import assert_matches_sql, run_sql


@pytest.fixture
def messages(drill):
    return drill.stream("live_messages")


@pytest.fixture
def check(awkward_dir):
    def assert_matches_reference(actual_df, query_name):
        columns = run_sql(
            awkward_dir, "FROM {{" + query_name + "}} LIMIT 0"
        ).column_names
        assert_matches_sql(actual_df.select(*columns), query_name, awkward_dir)

    return assert_matches_reference


@pytest.fixture
def tree(spark, awkward_dir):
    return load_deployed_tree(spark, awkward_dir)


@pytest.fixture
def archive(spark, awkward_dir):
    return read_dataset(spark, awkward_dir, "accidents")


def test_events_windows_and_alerts(drill, tree, warehouse, check):
    topic = FolderTopic(drill.folder("live_messages"))
    drill.run(lambda: live_risk.start_live_risk(topic, tree, warehouse))
    check(warehouse[layouts.LIVE_EVENTS].read(), "live_risk_scoring")
    check(read_windows(warehouse), "live_risk_windows")
    check(newest_alerts(warehouse), "live_risk_alerts")


def test_live_panel(drill, messages, tree, warehouse, check):
    drill.run(lambda: live_panel.start_live_panel(messages, tree, warehouse))
    check(live_panel.read_panel_events(warehouse), "live_panel_job")
    check(warehouse[layouts.LIVE_SNAPSHOT].read(), "live_snapshot")
    check(warehouse[layouts.LIVE_TOP_EVENTS].read(), "live_top_events")
    check(warehouse[layouts.LIVE_STATES].read(), "live_windows_by_state")


def test_decoding(spark, drill, messages, warehouse, check):
    drill.run(lambda: inspection.start_decoding(messages, warehouse))
    check(
        spark.read.parquet(warehouse.path(inspection.DECODED_FOLDER)),
        "stream_parse_events",
    )


def test_deduplication(drill, messages, warehouse, check):
    drill.run(lambda: deduplication.start_deduplication(messages, warehouse))
    check(warehouse[layouts.UNIQUE_EVENTS].read(), "stream_dedup_events")


def test_hotspot_hits(drill, messages, archive, warehouse, check):
    hotspots = dense_cells(archive)
    drill.run(lambda: hourly_counts.start_hotspot_hits(messages, hotspots, warehouse))
    check(warehouse[layouts.HOTSPOT_HITS].read(), "stream_hotspot_hits")


def test_prediction_counts(drill, messages, tree, warehouse, check):
    scored_df = score_messages(messages, tree)
    drill.run(lambda: hourly_counts.start_prediction_counts(scored_df, warehouse))
    check(hourly_counts.prediction_accuracy(warehouse), "stream_prediction_accuracy")


def test_state_totals_as_live_accidents_are_archived(
    drill, messages, archive, warehouse, check
):
    archive_snapshots = iter(
        [archive.filter("id < 'A-8'"), archive.filter("id < 'A-85'"), archive]
    )
    drill.run(
        lambda: state_totals.start_state_totals(
            messages, next(archive_snapshots), warehouse
        )
    )
    check(state_totals.state_figures(warehouse), "batch_plus_live_state_stats")


def test_weather_calls(drill, messages, warehouse, check):
    drill.run(lambda: weather_calls.start_weather_calls(messages, warehouse))
    check(warehouse[layouts.WEATHER_CALLS].read(), "stream_weather_calls")


def test_weather_join_with_out_of_order_readings(drill, messages, warehouse, check):
    readings = drill.stream("weather_readings")
    drill.run(lambda: weather_join.start_weather_join(messages, readings, warehouse))
    check(weather_join.read_events_with_weather(warehouse), "stream_weather_join")


def test_line_ingest_with_out_of_order_lines(drill, warehouse, check):
    lines = drill.stream("accident_lines")
    drill.run(lambda: file_ingest.start_line_ingest(lines, warehouse))
    check(warehouse[layouts.STREAMED_ARCHIVE].read(), "stream_ingest_accidents")
