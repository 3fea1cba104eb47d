import numpy as np
import pytest

from roadpulse.llm.embedding_dedup import (
    COSINE_THRESHOLD,
    QuantisedVectors,
    find_near_duplicate_vectors,
)
from roadpulse.llm.queries import embedding_near_duplicates
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import find_connected_components, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def cosines(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("length", [1, 3, 64, 1500])
def test_cosine_upper_bound_is_valid_and_tight(length):
    vectors = np.random.default_rng(5).standard_t(5, (200, length))
    indices = np.arange(200)
    slack = QuantisedVectors.of(vectors).upper_bounds(indices, indices) - cosines(
        vectors
    )
    assert slack.min() >= 0 and slack.mean() < 0.1


def test_pairs_near_threshold_match_brute_force_across_tiles(spark):
    rng = np.random.default_rng(6)
    vectors = np.repeat(rng.normal(size=(20, 16)), 15, axis=0) + 0.33 * rng.normal(
        size=(300, 16)
    )
    vectors = rng.permutation(np.concatenate([vectors, np.tile(vectors[0], (150, 1))]))
    labels = rng.integers(2, size=len(vectors))
    adjacency = (cosines(vectors) >= COSINE_THRESHOLD) & (labels[:, None] == labels)
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    vectors_df = make_df(
        spark, SCHEMA, list(zip(component_ids, vectors.tolist(), labels.tolist()))
    )
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(vectors_df, "node", "kept"), block_rows=40
    )
    assert collect_sorted_rows(result_df) == [
        (vec_id, adjacency[vec_id].sum() - 1, min_id, vec_id == min_id)
        for vec_id, min_id in component_ids.items()
    ]


def test_invalid_vectors_have_no_near_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    duplicates = [(None, [1e-300, 2e-300], 1), *[(30, [1e300, 2e300], 1)] * 2]
    assert collect_sorted_rows(
        find_near_duplicate_vectors(make_df(spark, SCHEMA, rows + duplicates))
    ) == [
        (None, 2, 30, False),
        *[(vec_id, 0, vec_id, True) for vec_id, _, _ in rows],
        *[(30, 2, 30, True)] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_df(spark, SCHEMA, [])).collect() == []


def test_sample_matches_brute_force(spark, sample_dir):
    embeddings = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/embeddings.parquet")
    )
    ids, vectors, labels = map(np.array, zip(*embeddings))
    n_links = (
        (cosines(vectors) >= COSINE_THRESHOLD) & (labels[:, None] == labels)
    ).sum(axis=1) - 1
    result_df = embedding_near_duplicates(spark, sample_dir)
    assert collect_sorted_rows(result_df, "vec_id", "n_links") == list(
        zip(ids, n_links)
    )
