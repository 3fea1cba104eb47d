"""Tests that micro-batches read only the files they need and that small files are compacted."""

from contextlib import contextmanager
from pathlib import Path

from roadpulse.schemas import MESSAGES_SCHEMA, WEATHER_READINGS_SCHEMA
from roadpulse.sources import layouts
from roadpulse.sources.buckets import BucketSpec, IdIndex
from roadpulse.sources.datasets import create_literal_df, stream_parquet
from roadpulse.sources.table import MAX_EXTRA_FILES
from roadpulse.sources.topics import FolderTopic
from roadpulse.streaming import state_totals, weather_join
from roadpulse.streaming.deduplication import start_deduplication
from roadpulse.streaming.file_ingest import merge_lines
from roadpulse.streaming.runner import await_queries
from tests.builders import at, make_csv_line, make_delivery, make_df, message
from tests.compare import collect_sorted_rows


def list_parquet_files(directory, pattern="**"):
    return set(Path(directory).glob(f"{pattern}/*.parquet"))


@contextmanager
def unreadable(files):
    """Temporarily corrupt the files so that reading any of them inside the block fails."""
    original_contents = {file: file.read_bytes() for file in files}
    for file in files:
        file.write_bytes(b"spoiled")
    yield
    for file, content in original_contents.items():
        assert file.read_bytes() == b"spoiled"
        file.write_bytes(content)


def list_other_bucket_files(spark, table, *ids):
    target_buckets = collect_sorted_rows(
        BucketSpec(table).assign(make_df(spark, "id string", zip(ids))), "bucket"
    )
    required_files = [
        list_parquet_files(table.path, f"bucket={bucket}")
        for bucket, in [*target_buckets, (-1,)]
    ]
    return list_parquet_files(table.path).difference(*required_files)


def test_ingest_reads_only_matching_buckets_and_old_partition_of_moved_row(
    spark, warehouse
):
    def make_lines_df(line_id_offset, states_by_id):
        csv_lines = [
            make_csv_line(id=accident_id, state=state)
            for accident_id, state in states_by_id.items()
        ]
        df = make_delivery(spark, *csv_lines).lines
        return df.withColumn("line_id", df["line_id"] + line_id_offset)

    table = warehouse[layouts.STREAMED_ARCHIVE]
    index = warehouse[layouts.STREAMED_IDS]
    expected_states = {f"A-{number}": ("FL", "TX")[number % 2] for number in range(100)}
    merge_lines(make_lines_df(1000, expected_states), warehouse)
    merge_lines(make_lines_df(2000, {"moves": "G/"}), warehouse)
    unrelated_files = list_parquet_files(
        table.path, "state=??/*"
    ) | list_other_bucket_files(spark, index, "moves", "new")
    with unreadable(unrelated_files):
        merge_lines(make_lines_df(0, {"moves": "TX", "new": "FL"}), warehouse)
    assert len(unrelated_files) > 12
    expected_states |= {"moves": "TX", "new": "FL"}
    assert collect_sorted_rows(table.read(), "id", "state") == sorted(
        expected_states.items()
    )


def test_state_totals_read_archive_only_at_startup(spark, warehouse, tmp_path):
    seed_df = spark.range(100).selectExpr(
        "string(id)", "'FL' AS state", "2 AS severity"
    )
    seed_df.write.parquet(str(tmp_path / "archive"))
    archive_df = spark.read.parquet(str(tmp_path / "archive"))
    topic = FolderTopic(warehouse.path("topic"))
    first_message = message(1, 50, id="new", state="GA", severity_actual=1)
    topic.publish(create_literal_df(spark, [first_message], MESSAGES_SCHEMA))
    later_messages = [
        message(2, 10, id="new", state="TX", severity_actual=4),
        message(3, 60, id="7", severity_actual=4),
    ]

    query = state_totals.start_state_totals(
        topic.stream(spark), archive_df, warehouse, "1 second"
    )
    try:
        other_bucket_files = list_other_bucket_files(
            spark, warehouse[layouts.ARCHIVED_IDS], "new", "7"
        )
        with unreadable(list_parquet_files(tmp_path / "archive") | other_bucket_files):
            query.processAllAvailable()
            topic.publish(create_literal_df(spark, later_messages, MESSAGES_SCHEMA))
            query.processAllAvailable()
    finally:
        query.stop()
    state_stats = collect_sorted_rows(state_totals.state_figures(warehouse))
    assert state_stats == [("FL", 100, 0, 2, 0), ("TX", 0, 1, 4, 1)]


def test_index_compacts_recent_entries_into_buckets(spark, warehouse, configure):
    ids_df = spark.range(MAX_EXTRA_FILES + 1).selectExpr("string(id)")
    table = warehouse[layouts.ARCHIVED_IDS]
    index = IdIndex(table)
    index.buckets.fill(make_df(spark, "id string", [(None,), ("it's",)]))
    configure("spark.sql.files.maxRecordsPerFile", "1")
    index.add(ids_df)
    assert not list_parquet_files(table.path, "bucket=-1")
    lookup_ids_df = make_df(
        spark, "id string", [(None,), ("3",), ("it's",), ("unknown",)]
    )
    assert collect_sorted_rows(index.look_up(lookup_ids_df)) == [
        (None,),
        ("3",),
        ("it's",),
    ]


def test_closed_hourly_partitions_compact_to_one_file_with_latest_revisions(
    spark, warehouse
):
    topic = FolderTopic(warehouse.path("topic"))
    readings_path = warehouse.path("readings")
    for reading_id, arrival_offsets in enumerate(([100], [200], [3700, 7300])):
        weather_row = {
            "reading_id": reading_id,
            "fetched_at": at(reading_id),
            "lat": 25.77,
            "lng": -80.2,
        }
        weather_row["reading"] = {"weather_code": 61}
        create_literal_df(spark, [weather_row], WEATHER_READINGS_SCHEMA).write.parquet(
            readings_path, "append"
        )
        topic.publish(
            create_literal_df(
                spark, map(message, arrival_offsets, arrival_offsets), MESSAGES_SCHEMA
            )
        )
        messages = topic.stream(spark)
        readings = stream_parquet(spark, readings_path, WEATHER_READINGS_SCHEMA)
        await_queries(
            start_deduplication(messages, warehouse),
            weather_join.start_weather_join(messages, readings, warehouse),
        )

    tables = [
        warehouse[layout] for layout in (layouts.UNIQUE_EVENTS, layouts.EVENT_WEATHER)
    ]
    assert [
        len(list_parquet_files(table.path, "event_hour=2025-11-02T05"))
        for table in tables
    ] == [1, 1]
    revisions = collect_sorted_rows(tables[1].read(), "message_id", "reading_id")
    assert revisions == [(100, 2), (200, 2), (3700, None), (7300, None)]


def test_append_does_not_commit_orphaned_files_from_killed_writer(spark, warehouse):
    table = warehouse[layouts.ARCHIVED_IDS]
    df = make_df(spark, table.layout.schema, [("a", 0)])
    df.write.partitionBy("bucket").parquet(
        f"{table.path}/_temporary/0/task_1_0001_m_000000"
    )
    table.append(df)
    assert collect_sorted_rows(table.read()) == [("a", 0)]
