import numpy as np
import pytest

from roadpulse.operators import kmeans
from tests.builders import make_df

CITY_COORDINATES = np.array(
    [(25.8, -80.2), (26.1, -80.1), (34.0, -118.2), (47.6, -122.3)]
)


def make_positions_df(spark, positions):
    return make_df(spark, "lat double, lng double", np.asarray(positions).tolist())


@pytest.fixture(scope="module")
def positions():
    """Points clustered around four cities, a third of them with identical coordinates."""
    rng = np.random.default_rng(4)
    jittered = CITY_COORDINATES[rng.integers(4, size=4000)] + rng.normal(
        0, 0.02, (4000, 2)
    )
    return np.vstack([jittered, np.tile(CITY_COORDINATES[0], (2000, 1))])


def test_fit_recovers_city_centroids(spark, positions):
    model = kmeans.fit(
        kmeans.to_feature_vectors(make_positions_df(spark, positions)), 4, 40, seed=7
    )
    assert np.array(sorted(model.centres.tolist())) == pytest.approx(
        CITY_COORDINATES, abs=0.01
    )


def test_centroids_cost_and_silhouette_match_numpy_reference(spark):
    positions = CITY_COORDINATES[0] + np.random.default_rng(5).uniform(0, 0.3, (400, 2))
    vectors = kmeans.to_feature_vectors(make_positions_df(spark, positions))
    model = kmeans.fit(vectors, 5, 40, seed=7)

    squared_distances = ((positions[:, None] - model.centres) ** 2).sum(axis=2)
    membership = squared_distances.argmin(axis=1)[:, None] == np.arange(5)
    sizes = membership.sum(axis=0)
    assert model.centres == pytest.approx(
        membership.T @ positions / sizes[:, None], abs=1e-4
    )
    assert model.cost == pytest.approx(squared_distances.min(axis=1).sum())
    mean_distances = (
        ((positions[:, None] - positions) ** 2).sum(axis=2)
        @ membership
        / (sizes - membership)
    )
    intra_cluster = mean_distances[membership]
    inter_cluster = np.where(membership, np.inf, mean_distances).min(axis=1)
    silhouette = np.mean(
        (inter_cluster - intra_cluster) / np.maximum(intra_cluster, inter_cluster)
    )
    assert model.silhouette(vectors) == pytest.approx(silhouette)


def test_refine_breaks_ties_by_lowest_index_and_keeps_empty_cluster_centroid(spark):
    with kmeans.packed(make_positions_df(spark, [(1.0, 0.0)])) as points:
        centroids, counts = points.refine(np.array([(0.0, 0.0), (2.0, 0.0)]), 5)
    assert (centroids.tolist(), counts.tolist()) == ([[1, 0], [2, 0]], [1, 0])


@pytest.mark.parametrize(("distinct", "k"), [(0, 5), (1, 5), (3, 5), (3, 1)])
def test_cluster_count_is_capped_by_distinct_positions(spark, distinct, k):
    df = make_positions_df(spark, np.repeat(CITY_COORDINATES[:distinct], 10, axis=0))
    vectors = kmeans.to_feature_vectors(df)
    model = kmeans.fit(vectors, k, 10, seed=7)
    assert len(model.centres) == min(distinct, k)
    assert model.cost == pytest.approx(
        30 * CITY_COORDINATES[:3].var(axis=0).sum() if k == 1 else 0
    )
    assert model.silhouette(vectors) == pytest.approx(
        1 if len(model.centres) > 1 else 0
    )
