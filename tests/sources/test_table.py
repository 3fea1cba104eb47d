import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from roadpulse.sources.table import TableLayout
from tests.builders import make_df
from tests.compare import collect_sorted_rows

SCHEMA = "id string, state string, year int, value int"
PARTITIONED_LAYOUT = TableLayout(
    "split", SCHEMA, ("id",), ("state", "year"), keys_move=True
)
UNPARTITIONED_LAYOUT = TableLayout("plain", SCHEMA, ("id",))
BATCH_LAYOUT = TableLayout(
    "batches", "id string, batch_id bigint", partition_by=("batch_id",)
)
COUNTER_LAYOUT = TableLayout(
    "counters", "id string, n bigint, batch_id bigint", ("id",)
)

INITIAL_ROWS = [
    (None, "TX", 2023, 0),
    ("a", "FL", 2023, 1),
    ("b", "FL", 2023, 2),
    ("c", "fl", 2024, 3),
    ("d", "'/", 2024, 4),
]

parametrize_layouts = pytest.mark.parametrize(
    "layout", [PARTITIONED_LAYOUT, UNPARTITIONED_LAYOUT], ids=["split", "plain"]
)


@pytest.fixture
def layout():
    return PARTITIONED_LAYOUT


@pytest.fixture
def table(spark, warehouse, layout):
    warehouse[layout].replace(make_df(spark, SCHEMA, INITIAL_ROWS))
    return warehouse[layout]


def list_data_files(table, subdir=""):
    return set(Path(table.path, subdir).rglob("*.parquet"))


def test_missing_table_reads_as_empty_and_raises_when_required(warehouse):
    assert collect_sorted_rows(warehouse[PARTITIONED_LAYOUT].read()) == []
    with pytest.raises(FileNotFoundError):
        warehouse.require(PARTITIONED_LAYOUT)


@parametrize_layouts
@pytest.mark.parametrize("rows", [[("z", "01", 2020, 9)], []])
def test_replace_overwrites_all_existing_rows(spark, table, rows):
    table.replace(make_df(spark, SCHEMA, rows))
    assert collect_sorted_rows(table.read()) == rows


@parametrize_layouts
@pytest.mark.usefixtures("either_join")
def test_upsert_moves_keys_across_partitions_and_is_idempotent(spark, table):
    updates = [
        (None, "FL", 2023, 5),
        ("a", "TX", 2025, None),
        ("d", "FL", 2023, 7),
        ("e", "01", 1, 8),
    ]
    for _ in range(2):
        table.upsert(make_df(spark, SCHEMA, updates))
        assert collect_sorted_rows(table.read()) == [
            *updates[:2],
            *INITIAL_ROWS[2:4],
            *updates[2:],
        ]


def test_large_upsert_does_not_shuffle_unchanged_rows(spark, warehouse, configure):
    def get_shuffle_write_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    def make_range_df(start, stop, value):
        columns = ("md5(string(id)) AS id", "'FL' AS state", f"{value} AS value")
        return spark.range(start, stop).selectExpr(
            *columns, f"int(id + {value}) % 3 AS year"
        )

    configure("spark.sql.autoBroadcastJoinThreshold", "2k")
    table = warehouse[PARTITIONED_LAYOUT]
    bytes_before_load = get_shuffle_write_bytes()
    table.replace(make_range_df(0, 40_000, 0))
    bytes_after_load = get_shuffle_write_bytes()
    table.upsert(make_range_df(39_500, 40_500, 1))
    assert (
        get_shuffle_write_bytes() - bytes_after_load
        < (bytes_after_load - bytes_before_load) / 2
    )
    expected_df = make_range_df(0, 39_500, 0).union(make_range_df(39_500, 40_500, 1))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        expected_df, "id", "state", "year", "value"
    )


def test_upsert_does_not_rewrite_other_partitions(spark, table):
    other_partition_files = list_data_files(table) - list_data_files(table, "state=FL")
    table.upsert(make_df(spark, SCHEMA, [("a", "FL", 2023, 9)]))
    assert other_partition_files == list_data_files(table) - list_data_files(
        table, "state=FL"
    )


@pytest.mark.parametrize("layout", [replace(PARTITIONED_LAYOUT, keys_move=False)])
def test_upsert_prunes_partitions_when_keys_cannot_move(spark, table):
    for file in list_data_files(table, "state=TX"):
        file.write_text("spoiled on purpose, so that reading it would fail")
    table.upsert(make_df(spark, SCHEMA, [("a", "FL", 2023, 9)]))
    assert collect_sorted_rows(table.read_partitions(["FL"]), "id", "value") == [
        ("a", 9),
        ("b", 2),
    ]


@parametrize_layouts
def test_empty_upsert_is_noop(spark, table):
    table.upsert(make_df(spark, SCHEMA, []))
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS


def test_upsert_preserves_insert_only_columns(spark, table):
    updates_df = make_df(spark, SCHEMA, [("a", "TX", 2023, 9), ("e", "TX", 2023, 9)])
    table.upsert(updates_df, insert_only=["value"])
    assert collect_sorted_rows(table.read_partitions(["TX"]), "id", "value") == [
        (None, 0),
        ("a", 1),
        ("e", 9),
    ]


@parametrize_layouts
def test_failed_write_leaves_table_unchanged(table):
    failing_expr = when(col("id") == "c", raise_error("made to fail")).otherwise(0)
    with pytest.raises(Exception, match="made to fail"):
        table.replace(table.read().withColumn("value", failing_expr))
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS


def test_interrupted_partition_swap_is_recovered_once(spark, table):
    # Simulate a writer killed mid-commit: staging is complete and the old partition is deleted.
    staged_df = make_df(spark, SCHEMA, [("a", "FL", 2023, 10), ("b", "FL", 2023, 2)])
    staged_df.write.partitionBy("state", "year").parquet(
        f"{table.path}/.spark-staging-killed"
    )
    shutil.rmtree(Path(table.path, "state=FL", "year=2023"))

    table.upsert(make_df(spark, SCHEMA, [("b", "FL", 2023, 20)]))
    table.recover()
    assert collect_sorted_rows(table.read_partitions(["FL"]), "id", "value") == [
        ("a", 10),
        ("b", 20),
    ]


@parametrize_layouts
def test_delete_removes_rows_from_storage(table):
    table.delete(col("id").isin("a", "c"))
    assert collect_sorted_rows(table.read(), "id") == [(None,), ("b",), ("d",)]
    table.delete(lit(True))
    assert not list_data_files(table)


def test_append_batch_is_idempotent(spark, warehouse):
    table = warehouse[BATCH_LAYOUT]
    for batch_id, row_id in [(0, "a"), (1, "b"), (1, "b")]:
        table.append_batch(make_df(spark, "id string", [(row_id,)]), batch_id)
    assert collect_sorted_rows(table.read()) == [("a", 0), ("b", 1)]


def test_add_batch_does_not_double_count_replayed_batch(spark, warehouse):
    table = warehouse[COUNTER_LAYOUT]
    replayed_counts = [(None, 10), ("b", 5)]
    for batch_id, counts in [
        (0, [(None, 1), ("a", 2)]),
        (1, replayed_counts),
        (1, replayed_counts),
        (2, []),
    ]:
        table.add_batch(make_df(spark, "id string, n bigint", counts), ["n"], batch_id)
    assert collect_sorted_rows(table.read(), "id", "n") == [
        (None, 11),
        ("a", 2),
        ("b", 5),
    ]
