import pytest

from roadpulse.operators.key_filter import KeyBloomFilter
from tests.compare import collect_sorted_rows


@pytest.mark.parametrize(
    ("threshold", "most_possible"), [("10m", 1200), ("60", 7000), ("-1", 10_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, configure, threshold, most_possible
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    df = spark.range(10_000).selectExpr(
        "id", "nullif(string(id), '0') AS name", "id % 7 AS day"
    )
    splits = KeyBloomFilter(df.filter("id < 1000").select("name", "day")).split(df)
    candidate_ids, unmatched_ids = (
        [row_id for (row_id,) in collect_sorted_rows(split, "id")] for split in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(10_000))
    assert (
        set(range(1000)) <= set(candidate_ids) and len(candidate_ids) <= most_possible
    )


def test_empty_bloom_filter_rejects_all_rows(spark):
    candidates_df, unmatched_df = KeyBloomFilter(spark.range(0)).split(spark.range(5))
    assert (candidates_df.count(), unmatched_df.count()) == (0, 5)
