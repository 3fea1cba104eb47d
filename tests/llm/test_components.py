import random

import pyarrow as pa
from pyspark.sql.functions import spark_partition_id

from roadpulse.llm.arrays import rebatch_by_key
from roadpulse.llm.components import EDGE_SCHEMA, with_component_minimum
from roadpulse.llm.groups import join_groups, aggregate_groups
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import find_connected_components


def test_component_minimum_propagates_across_partitions_in_chains_and_stars(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(4)
    chain = rng.sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((399, leaf) for leaf in range(100, 399)),
        (50, 50),
        (60, 61),
    ]
    nodes_df = spark.range(-30, 400).selectExpr("id AS node", "-id AS value")
    labelled_df = with_component_minimum(
        nodes_df, make_df(spark, EDGE_SCHEMA, edges * 2), "value"
    )
    minimum_by_value = find_connected_components(
        range(-399, 31), [(-a, -b) for a, b in edges]
    )
    assert collect_sorted_rows(labelled_df) == [
        (node, minimum_by_value[-node]) for node in range(-30, 400)
    ]


def test_skewed_join_key_is_spread_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    joined_df = join_groups(
        skewed_df, aggregate_groups(skewed_df, ["key"]), ["key"], ["id"]
    )
    partition_sizes = dict(
        collect_sorted_rows(joined_df.groupBy(spark_partition_id()).count())
    )
    assert (
        sum(partition_sizes.values()) == 30_000 and max(partition_sizes.values()) < 6000
    )


def test_rebatch_splits_only_at_key_boundaries():
    batches = [
        pa.record_batch({"key": keys})
        for keys in ([1, 1], [1, 2], [2], [3, 3], [3, 4, 5])
    ]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert rebatched == [[1, 1, 1], [2, 2], [3, 3, 3, 4], [5]]
