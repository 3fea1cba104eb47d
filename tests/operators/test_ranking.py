from pyspark.sql.functions import desc

from roadpulse.operators.ranking import (
    first_per_key,
    most_frequent,
    top_per_group,
    with_global_rank,
)
from tests.builders import make_df
from tests.compare import collect_sorted_rows

KEY_VALUE_SCHEMA = "key string, value int"


def test_keeps_first_row_per_key_including_null_key(spark):
    df = make_df(spark, KEY_VALUE_SCHEMA, [("a", 2), (None, 4), ("a", 1), (None, 3)])
    assert collect_sorted_rows(first_per_key(df, ["key"], ["value"])) == [
        (None, 3),
        ("a", 1),
    ]


def test_top_per_group_can_keep_ties_at_cutoff(spark):
    df = make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("a", 2), ("a", 2), ("a", 3)])
    result = top_per_group(df, ["key"], ["value"], 2, keep_ties=True)
    assert collect_sorted_rows(result, "value", "rank") == [(1, 1), (2, 2), (2, 2)]


def test_most_frequent_allows_null_and_breaks_ties_by_lowest_value(spark):
    rows = [("a", 9), ("a", 9), ("a", 1), ("b", 2), ("b", 1), ("c", 1), ("c", None)]
    result = most_frequent(make_df(spark, KEY_VALUE_SCHEMA, rows), ["key"], ["value"])
    assert collect_sorted_rows(result) == [("a", 9), ("b", 1), ("c", None)]


def test_global_ranks_are_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked = with_global_rank(spark.range(1000).repartition(5), [desc("id")])
    assert collect_sorted_rows(ranked) == [
        (row_id, 1000 - row_id) for row_id in range(1000)
    ]
