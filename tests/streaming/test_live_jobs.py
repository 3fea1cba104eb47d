import time
from pathlib import Path

from roadpulse.models.deployed_tree import DeployedTree
from roadpulse.plans.replay.events import run_replay
from roadpulse.schemas import MESSAGES_SCHEMA, PAYLOAD_TYPES
from roadpulse.sources import layouts
from roadpulse.sources.datasets import create_literal_df
from roadpulse.sources.delivery import Delivery
from roadpulse.sources.messages import parse_valid_events
from roadpulse.sources.topics import FolderTopic
from roadpulse.streaming import live_risk
from roadpulse.streaming.event_store import score_messages, to_event_store_rows
from roadpulse.streaming.file_ingest import start_csv_ingest
from roadpulse.streaming.paced_replay import start_paced_replay
from roadpulse.streaming.retention import expire_old_events, start_expiring_store
from roadpulse.streaming.runner import await_queries
from roadpulse.streaming.windows import start_windows
from tests.builders import (
    at,
    make_csv_line,
    make_delivery,
    message,
    make_tree_node,
    write_csv,
)
from tests.compare import collect_sorted_rows, fetch_sql_rows

SINGLE_LEAF_TREE = DeployedTree([make_tree_node("T")])


def test_window_counts_use_per_event_lateness_and_are_stateless(spark, warehouse):
    topic = FolderTopic(warehouse.path("topic"))
    batches = [
        [message(1, 10), message(2, 20, happened=86_400)],
        [message(3, 170)],
        [message(6, 1000)],
        [message(4, 179.999, happened=0), message(5, 180, happened=0)],
    ]
    for batch in batches:
        topic.publish(create_literal_df(spark, batch, MESSAGES_SCHEMA))
        scored_df = score_messages(topic.stream(spark), SINGLE_LEAF_TREE)
        query = start_windows(scored_df, warehouse)
        await_queries(query)

    windows = collect_sorted_rows(
        warehouse[layouts.LIVE_WINDOWS].read(), "window_start", "events"
    )
    assert windows == [(at(0), 2), (at(120), 1), (at(960), 1), (at(86_400), 1)]
    assert query.lastProgress["stateOperators"] == []


def test_streaming_retention_expires_events_and_drops_expired_late_arrivals(
    spark, warehouse
):
    topic = FolderTopic(warehouse.path("topic"))
    for arrival_offsets in ([0, 5000], [8000], [10, 4400]):
        topic.publish(
            create_literal_df(
                spark,
                [message(seconds, seconds) for seconds in arrival_offsets],
                MESSAGES_SCHEMA,
            )
        )
        await_queries(
            start_expiring_store(
                score_messages(topic.stream(spark), SINGLE_LEAF_TREE), warehouse, 1
            )
        )
    stored_df = warehouse[layouts.LIVE_EVENTS].read()
    assert collect_sorted_rows(stored_df, "message_id") == [(4400,), (5000,), (8000,)]


def test_expiry_deletes_old_events_without_rewriting_newer_files(spark, warehouse):
    table = warehouse[layouts.LIVE_EVENTS]
    batches = [[-5000, 5], [10, 600, 700], [800], [4000]]
    for batch_id, arrival_offsets in enumerate(batches):
        rows = [
            message(seconds, seconds, happened=-90_000) for seconds in arrival_offsets
        ]
        scored_df = score_messages(
            create_literal_df(spark, rows, MESSAGES_SCHEMA), SINGLE_LEAF_TREE
        )
        table.append_batch(to_event_store_rows(scored_df), batch_id)
    newer_files = set(Path(table.path).glob("*/batch_id=[23]/*.parquet"))

    for _ in range(2):
        expire_old_events(warehouse, at(600 + 7200), max_age_hours=2)
        assert collect_sorted_rows(table.read(), "message_id") == [
            (600,),
            (700,),
            (800,),
            (4000,),
        ]
    remaining_files = set(Path(table.path).rglob("*.parquet"))
    assert newer_files < remaining_files and len(remaining_files) == 3
    assert table.stored_labels() == ["2025-11-02T05", "2025-11-02T06"]


def test_csv_ingest_reads_each_file_once_and_keeps_first_valid_record(
    warehouse, tmp_path
):
    lines_by_file = {
        "z [1].csv": [make_csv_line(id="a"), make_csv_line(id="b", severity="x")],
        "a 100%.csv": [
            make_csv_line(id="b", state="TX"),
            make_csv_line(id="a", state="TX"),
        ],
    }
    for name, lines in lines_by_file.items():
        write_csv(tmp_path / "landing" / name, lines)
        await_queries(start_csv_ingest(str(tmp_path / "landing"), warehouse))
    stored_df = warehouse[layouts.STREAMED_ARCHIVE].read()
    assert collect_sorted_rows(stored_df, "id", "state") == [("a", "FL"), ("b", "TX")]
    assert collect_sorted_rows(
        warehouse[layouts.INGESTED_FILES].read(), "batch_id"
    ) == [(0,), (1,)]


def test_replayed_events_round_trip_through_topic(spark, awkward_dir, tmp_path):
    topic = FolderTopic(str(tmp_path))
    sent_df = run_replay(
        Delivery.from_data_folder(spark, awkward_dir), topic, limit=500
    )
    sent_df = sent_df.withColumn(
        "local_time", sent_df["local_time"].cast("timestamp_ntz")
    )
    received = collect_sorted_rows(
        parse_valid_events(topic.read(spark)), "message_id", *PAYLOAD_TYPES
    )
    assert len(received) == 500
    assert received == collect_sorted_rows(sent_df, "line_id", *PAYLOAD_TYPES)


def test_paced_replay_loops_after_last_line(spark, warehouse):
    topic = FolderTopic(warehouse.path("topic"))
    delivery = make_delivery(
        spark,
        make_csv_line(id="a"),
        make_csv_line(start_lat="n/a"),
        make_csv_line(id="b"),
    )
    query = start_paced_replay(delivery, topic, warehouse, events_per_second=5)
    deadline = time.monotonic() + 60
    try:
        while not any(progress["numInputRows"] for progress in query.recentProgress):
            assert not query.awaitTermination(0.2) and time.monotonic() < deadline
    finally:
        query.stop()
    events = collect_sorted_rows(
        parse_valid_events(topic.read(spark)), "message_id", "id", "event_time"
    )[:5]
    assert "".join(accident_id for _, accident_id, _ in events) == "ababa"
    assert (events[4][2] - events[0][2]).total_seconds() == 0.8


def test_reloaded_tree_scores_severe_live_events_higher(spark, sample_dir):
    scored_pdf = live_risk.train_then_score_stream(spark, sample_dir).toPandas()
    assert [(len(scored_pdf),)] == fetch_sql_rows(
        sample_dir, "SELECT count(*) FROM {{live_events}}"
    )
    assert scored_pdf.predicted_severity.between(1, 4).all()
    assert (scored_pdf.risk_score - 100 * scored_pdf.p_severe).abs().le(0.0500001).all()
    mild_scores, severe_scores = (
        scored_pdf.risk_score[scored_pdf.severity_actual.isin(levels)]
        for levels in ([1, 2], [3, 4])
    )
    assert severe_scores.mean() >= mild_scores.mean() + 3
