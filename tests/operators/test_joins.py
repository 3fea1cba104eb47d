import pytest
from pyspark.sql.functions import spark_partition_id

from roadpulse.operators.joins import fits_broadcast, lookup_join, filter_new_rows
from tests.builders import make_df
from tests.compare import collect_sorted_rows

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.mark.usefixtures("either_join")
def test_filter_new_rows_excludes_existing_keys(spark):
    batch_df = make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 2), (None, 3)])
    existing_df = make_df(
        spark, KEY_VALUE_SCHEMA, [("a", 0), ("a", 0), (None, 0), ("c", 0)]
    )
    assert collect_sorted_rows(filter_new_rows(batch_df, existing_df, ["key"])) == [
        ("b", 2)
    ]


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_regular_join_and_avoids_hot_key_skew(
    spark, configure, how
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = make_df(
        spark,
        KEY_VALUE_SCHEMA,
        [(key, n) for n, key in enumerate(["hot"] * 300 + ["a", "b", None])],
    )
    lookup_df = make_df(
        spark, "key string, label string", [("hot", "h"), ("a", None), ("c", "c")]
    )
    joined = lookup_join(df.repartition(8), lookup_df, ["key"], "value", how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )
    partition_counts = (
        joined.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(collect_sorted_rows(partition_counts, "count")) < (100,)


def test_fits_broadcast_accounts_for_string_length(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert fits_broadcast(make_df(spark, KEY_VALUE_SCHEMA, [("short", 1)]))
    assert not fits_broadcast(make_df(spark, KEY_VALUE_SCHEMA, [("long" * 10_000, 1)]))
    assert not fits_broadcast(spark.range(1000))
