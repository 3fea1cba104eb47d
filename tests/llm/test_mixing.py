from collections import Counter
from itertools import cycle

import pytest

from roadpulse.llm.mixing import (
    mix,
    weights_by_name,
    explode_epochs,
    round_robin_weights,
)
from roadpulse.llm.queries import source_mix
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns, words_of

SCHEMA = "doc_id long, source string, size long, quality double"


def compute_redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source
            for source in weights
            if budget_per_weight * weights[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | {
                source: budget_per_weight * weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_near_targets(mixed_df):
    rows = collect_sorted_rows(
        mixed_df, "source", "size", "source_size", "target", "copies", "taken"
    )
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for source, size, *_, sampled_words in rows:
        sizes[source] += size or 0
        sampled_sizes[source] += sampled_words
        max_doc_sizes[source] = max(max_doc_sizes[source], size or 0)
    targets = compute_redistributed_targets(sizes)
    for source, size, source_size, target, copies, sampled_words in rows:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2
        assert sampled_words == copies * (size or 0) and copies <= 2
        assert abs(copies - target / (source_size or 1)) < 1


def test_edge_case_rows_mix_close_to_targets_regardless_of_partitioning(
    spark, either_join
):
    sources = ["hot"] * 4 + [None, "", "Z", "é", "\U0001f6a7", "\uffff"]
    qualities = [0.5, None, float("nan"), -1.0]
    rows = [(n, sources[n % 10], 1 + n % 37, qualities[n % 4]) for n in range(900)]
    rows += [(7, "copied", 30, 1.0)] * 200 + [
        (None, "tiny", 3, 1.0),
        (None, "blank", None, 1.0),
    ]
    documents_df = with_conflicting_columns(
        make_df(spark, SCHEMA, rows), "key", "target", "running"
    )
    mixed_df, repartitioned_mix_df = (
        mix(input_df, round_robin_weights([5, 2, 1]), 1.5)
        for input_df in (documents_df, documents_df.repartition(3))
    )
    assert_near_targets(mixed_df)
    assert mixed_df.count() == len(rows)
    assert collect_sorted_rows(mixed_df, "doc_id", "copies") == collect_sorted_rows(
        repartitioned_mix_df, "doc_id", "copies"
    )


def test_sampling_is_weighted_by_quality(spark):
    documents_df = spark.range(40_000).selectExpr(
        "id doc_id",
        "if(id < 20000, 'a', 'b') source",
        "1 size",
        "1 + 2 * (id % 2) quality",
    )
    sampled_df = explode_epochs(
        mix(documents_df, weights_by_name({"a": 1}), budget_share=0.05)
    )
    (_, _, n_low), (_, _, n_high) = collect_sorted_rows(
        sampled_df.groupBy("source", "quality").count()
    )
    assert n_low + n_high == 2000 and n_high / n_low == pytest.approx(2.85, rel=0.15)


def test_empty_input_returns_no_rows(spark):
    assert mix(make_df(spark, SCHEMA, []), round_robin_weights([1])).collect() == []


def test_sample_mix_is_close_to_targets(spark, sample_dir, sample_documents):
    mixed_df = source_mix(spark, sample_dir)
    expected_sizes = [
        (row["doc_id"], len(words_of(row["text"]))) for row in sample_documents
    ]
    assert collect_sorted_rows(mixed_df, "doc_id", "size") == expected_sizes
    assert_near_targets(mixed_df)
