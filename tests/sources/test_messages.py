from datetime import datetime, timezone

import pytest

from roadpulse.schemas import MESSAGES_SCHEMA
from roadpulse.sources.datasets import create_literal_df
from roadpulse.sources.messages import decode, parse_valid_events
from roadpulse.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    to_kafka,
)
from roadpulse.streaming.runner import for_each_batch, await_queries
from tests.builders import START_TIME, at, make_df, message, payload
from tests.compare import collect_sorted_rows


def test_decode_assigns_first_matching_status(spark):
    valid_json = payload(START_TIME)
    # The malformed payloads are synthetic test data.
    expected = {
        valid_json: "ok",
        f" {valid_json}\n": "ok",
        payload(START_TIME, lat="25.7"): "no_lat",
        payload(START_TIME, event_time="soon", lat=None): "no_event_time",
        "{}": "no_event_time",
        **{
            valid_json + '],"%s":true} junk' % sentinel: "bad_json"
            for sentinel in ("whole", "seal")
        },
        valid_json + '],"seal":1} junk': "bad_json",
        **dict.fromkeys(
            [None, "", "null", "7", f"[{valid_json}]", valid_json[:-1], valid_json * 2],
            "bad_json",
        ),
        **dict.fromkeys(
            [valid_json.replace('"', "'"), valid_json + "}", valid_json + ',"more":1'],
            "bad_json",
        ),
    }
    rows = [
        message(message_id, 0) | {"payload": text}
        for message_id, text in enumerate(expected)
    ]
    decoded_df = decode(create_literal_df(spark, rows, MESSAGES_SCHEMA))
    assert collect_sorted_rows(decoded_df, "message_id", "status") == list(
        enumerate(expected.values())
    )


def test_parses_event_times_without_seconds(spark):
    timestamps = [
        f"2025-11-02T{time}"
        for time in ("05:30Z", "05:30+00:00", "01:30-0400", "05:30")
    ]
    rows = [
        message(message_id, 0, event_time=text)
        for message_id, text in enumerate(timestamps)
    ]
    events = parse_valid_events(create_literal_df(spark, rows, MESSAGES_SCHEMA))
    assert collect_sorted_rows(events, "event_time") == [(at(1800),)] * 4


def test_unparseable_field_does_not_affect_other_fields(spark):
    fields = {
        "humidity": "n/a",
        "junction": [1],
        "stop": {"a": 1},
        "bump": 1,
        "city": "Portside",
    }
    events = parse_valid_events(
        create_literal_df(spark, [message(1, 0, **fields)], MESSAGES_SCHEMA)
    )
    assert collect_sorted_rows(events, *fields, "hour") == [
        (None, None, None, 1, "Portside", None)
    ]


@pytest.mark.parametrize(
    ("start", "expected"),
    [("earliest", [1, 2, 3]), ("latest", [3]), (at(20).isoformat(), [2, 3])],
)
def test_start_position_persists_across_restarts(spark, warehouse, start, expected):
    topic = FolderTopic(warehouse.path("topic"))
    received = []
    for batch in ([message(1, 10), message(2, 20)], [message(3, 30)]):
        topic.publish(create_literal_df(spark, batch, MESSAGES_SCHEMA))
        stream = topic.stream(spark, start, warehouse.path("bookmark"))
        query = for_each_batch(
            stream,
            lambda batch_df, _: received.extend(batch_df.collect()),
            warehouse,
            "a",
        )
        await_queries(query)
    assert sorted(row["message_id"] for row in received) == expected


def test_kafka_records_map_to_messages_and_back(spark):
    sent_at = datetime(2025, 11, 2, 5, 30, tzinfo=timezone.utc)
    records = make_df(
        spark,
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
        [(b"FL", b"{}", 0, 1, sent_at), (None, None, 1, 0, sent_at)],
    )
    messages = from_kafka(records)
    assert messages.select("message_id").distinct().count() == 2
    assert messages.first()["arrived_at"] == sent_at.replace(tzinfo=None)
    assert collect_sorted_rows(to_kafka(messages), "key", "value") == [
        (None, None),
        ("FL", "{}"),
    ]


def test_open_topic_resolves_type_and_options_from_uri():
    topic = open_topic("kafka://one:9092,two:9092/live")
    assert topic == KafkaTopic("one:9092,two:9092", "live")
    assert topic.read_options("latest")["startingOffsets"] == "latest"
    assert topic.read_options("1970-01-01T00:00:02")["startingTimestamp"] == "2000"
    strict_topic = open_topic("kafka://one:9092/live?failOnDataLoss")
    assert topic.read_options("latest")["failOnDataLoss"] == "false"
    assert strict_topic.read_options("latest")["failOnDataLoss"] == "true"
    assert open_topic("hdfs:///topics/live") == FolderTopic("hdfs:///topics/live")
