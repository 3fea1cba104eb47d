"""A fully duplicated row can dominate a table. Its copies must not all land in one partition."""

import pytest
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    md5,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
    when,
)

from roadpulse.llm import (
    embedding_dedup,
    language_model,
    line_dedup,
    simhash,
    substring_dedup,
)
from roadpulse.session import by_key
from tests.compare import collect_sorted_rows
from tests.llm.corpus import generate_text

ROWS, REPEATED = 6000, 3000
TEXT = "\n".join(generate_text(line, 6) for line in range(4))


@pytest.fixture
def documents(spark, configure):
    """Skewed input where every other row is document 0, with AQE and auto-broadcast disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    ids = spark.range(ROWS, numPartitions=24).selectExpr("id % 2 * id AS doc_id")
    unique_text = md5(col("doc_id").cast("string"))
    return ids.withColumn("text", when(col("doc_id") == 0, TEXT).otherwise(unique_text))


def assert_no_partition_skew(df, duplicate_condition):
    counts_df = df.groupBy(spark_partition_id()).agg(
        count_if(expr(duplicate_condition))
    )
    partition_counts = [count for _, count in counts_df.collect()]
    assert sum(partition_counts) == REPEATED and max(partition_counts) < REPEATED / 2


def test_line_dedup_avoids_partition_skew(documents):
    assert_no_partition_skew(
        line_dedup.remove_repeated_runs(documents), "n_lines - n_removed_lines = 4"
    )


def test_substring_dedup_avoids_skew_and_sorts_duplicate_text_once(
    documents, monkeypatch
):
    def by_key_spy(chunks, *keys):
        chunk_sizes.extend(
            size for size, in chunks.select(octet_length("data")).collect()
        )
        return by_key(chunks, *keys)

    chunk_sizes = []
    monkeypatch.setattr(substring_dedup, "by_key", by_key_spy)
    cleaned = substring_dedup.remove_repeated_substrings(documents, length=60)
    assert 0 < sum(chunk_sizes) < 10 * len(TEXT)
    assert_no_partition_skew(cleaned, "n_removed = n_bytes")


def test_simhash_avoids_partition_skew(documents):
    assert_no_partition_skew(
        simhash.find_near_duplicate_groups(documents), "component_id = 0"
    )


def test_simhash_drops_duplicates_before_shuffling_text(documents, capsys):
    deduplicated = simhash.drop_near_duplicates(documents)
    deduplicated.explain()
    assert (
        "Partial"
        in capsys.readouterr().out.split("WindowGroupLimit")[-1].splitlines()[0]
    )
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(
        documents.distinct()
    )


def test_training_examples_have_unique_keys(documents):
    df = documents.select(
        struct("doc_id").alias("row"),
        col("text").cast("binary").alias("ids"),
        monotonically_increasing_id().alias("serial"),
    )
    keys = [
        key for key, in collect_sorted_rows(language_model.training_examples(df), "key")
    ]
    assert len(keys) == len(set(keys)) == ROWS
    assert {f"{{{doc_id}}}" for doc_id in range(1, ROWS, 2)} < set(keys)


def test_embedding_dedup_avoids_partition_skew(documents):
    vectors = documents.selectExpr(
        "doc_id AS vec_id", "doc_id AS label", "array(1F) AS embedding"
    )
    assert_no_partition_skew(
        embedding_dedup.find_near_duplicate_vectors(vectors),
        f"n_links = {REPEATED - 1}",
    )
