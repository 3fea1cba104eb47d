import numpy as np
import pandas as pd
import pytest

from roadpulse.plans.hotspots import clusters, grids
from roadpulse.plans.serving import risk
from roadpulse.sources import layouts
from roadpulse.sources.run_log import get_current_model_path
from tests.compare import collect_sorted_rows, run_sql, fetch_sql_rows


def read_positions(data_dir):
    return np.array(fetch_sql_rows(data_dir, "SELECT lat, lng FROM accidents"))


def squared_distances(positions, centres):
    return ((positions[:, None] - centres) ** 2).sum(axis=2)


def test_refinement_matches_reference_lloyd_iterations(spark, data_dir):
    densest_cells_sql = """
        SELECT avg(lat), avg(lng) FROM accidents GROUP BY floor(lat * 16), floor(lng * 16)
        ORDER BY count(*) DESC, floor(lat * 16), floor(lng * 16) LIMIT 50
    """
    positions = read_positions(data_dir)
    centres = np.array(fetch_sql_rows(data_dir, densest_cells_sql))
    for _ in range(40):
        labels = squared_distances(positions, centres).argmin(axis=1)
        for cluster in np.unique(labels):
            centres[cluster] = positions[labels == cluster].mean(axis=0)

    actual = np.array(
        collect_sorted_rows(clusters.hotspot_centre_refinement(spark, data_dir))
    )
    assert actual[:, 1:3] == pytest.approx(centres, rel=1e-12)
    assert actual[:, 3].tolist() == np.bincount(labels, minlength=len(centres)).tolist()


def test_every_accident_is_assigned_to_its_nearest_centre(spark, sample_dir):
    assignments = clusters.hotspot_assignments(spark, sample_dir).toPandas()
    positions = assignments[["lat", "lng"]].to_numpy()
    centres = assignments[["centre_lat", "centre_lng"]].to_numpy()
    assigned_sq_dist = ((positions - centres) ** 2).sum(axis=1)
    assert assignments.id.is_unique and len(assignments) == len(
        read_positions(sample_dir)
    )
    assert (
        90 <= assignments.cluster_id.nunique() == len(np.unique(centres, axis=0)) <= 100
    )
    assert assigned_sq_dist == pytest.approx(
        squared_distances(positions, np.unique(centres, axis=0)).min(axis=1)
    )
    assert assigned_sq_dist.mean() < 0.005 * positions.var(axis=0).sum()


def test_k_sweep_selects_highest_silhouette(spark, sample_dir):
    trials = clusters.hotspot_k_sweep(spark, sample_dir).toPandas().set_index("k")
    assert trials.index.tolist() == [50, 100, 150, 200]
    assert trials.index[trials.chosen].tolist() == [trials.silhouette.idxmax()]
    assert (
        trials.silhouette.between(0.4, 1).all() and trials.cost[200] < trials.cost[50]
    )
    (sample_size,) = trials.sample_rows.unique()
    assert 0.08 <= sample_size / len(read_positions(sample_dir)) <= 0.12


def test_published_hotspots_summarise_saved_clusters(
    spark, accidents, sample_dir, warehouse
):
    clusters.run_cluster_hotspots(
        accidents, warehouse, candidates=(40, 80), min_accidents=60
    )
    centres = clusters.load_centres(
        spark, get_current_model_path(warehouse, clusters.MODEL_NAME)
    )
    accidents_pdf = run_sql(
        sample_dir, "SELECT lat, lng, severity, street FROM accidents"
    ).to_pandas()
    labels = squared_distances(
        accidents_pdf[["lat", "lng"]].to_numpy(), centres
    ).argmin(axis=1)
    groups = {
        label: group
        for label, group in accidents_pdf.groupby(labels)
        if len(group) >= 60
    }
    max_cluster_size = max(map(len, groups.values()))

    for hotspot in warehouse[layouts.HOTSPOTS].read().collect():
        group = groups.pop(hotspot["cluster_id"])
        assert (hotspot["k"], hotspot["accidents"]) == (len(centres), len(group))
        centroid = [group.lng.mean(), group.lat.mean()]
        assert hotspot["location"]["coordinates"] == pytest.approx(centroid)
        assert hotspot["radius_km"] == pytest.approx(
            111 * max(group.lat.std(), group.lng.std())
        )
        assert hotspot["risk_index"] == pytest.approx(
            25 * group.severity.sum() / max_cluster_size
        )
        streets = [None if pd.isna(street) else street for street in group.street]
        assert streets.count(hotspot["top_street"]) == max(
            map(streets.count, set(streets))
        )
    assert not groups
    logged_trials = warehouse[layouts.RUN_LOG].read().where("key = 'silhouette'")
    assert collect_sorted_rows(logged_trials, "step") == [(40,), (80,)]


def test_hexagon_hotspots_cover_all_accidents_and_are_ranked_by_risk(
    accidents, warehouse
):
    view = grids.run_hexagon_hotspots(
        accidents, warehouse, area_km2=100, min_accidents=1
    )
    hotspots = view.orderBy("rank").toPandas()
    assert hotspots.accidents.sum() == accidents.count()
    assert hotspots["rank"].tolist() == list(range(1, len(hotspots) + 1))
    assert hotspots.risk_index.is_monotonic_decreasing
    assert hotspots.area_km2.unique() == pytest.approx([100], rel=0.001)
    assert (hotspots.lat - hotspots.centre_lat).abs().max() < 0.15


def test_kmeans_risk_check_differs_from_grid_only_in_proximity(spark, sample_dir):
    comparison_sql = "FROM found FULL JOIN {{risk_check}} AS grid USING (request_id) SELECT found, grid"
    result_pairs = fetch_sql_rows(
        sample_dir, comparison_sql, found=risk.risk_check_kmeans(spark, sample_dir)
    )
    assert np.mean([kmeans["hotspots"] > 0 for kmeans, _ in result_pairs]) >= 0.05
    for kmeans, grid in result_pairs:
        factor = grid["weather_rr"] * max(grid["hour_factor"], 0.05) ** 0.5
        assert kmeans["score"] == pytest.approx(
            min(100, max(5, kmeans["proximity"]) * factor)
        )
        assert kmeans["weather_bucket"] == grid["weather_bucket"]
        assert (kmeans["hotspots"] == 0) == (kmeans["proximity"] == 0)


def test_kmeans_hotspots_satisfy_invariants(spark, sample_dir):
    hotspots = clusters.hotspots_kmeans(spark, sample_dir).toPandas()
    positions = read_positions(sample_dir)
    (k,) = hotspots.k.unique()
    assert (
        k in clusters.CANDIDATE_K_VALUES
        and hotspots.cluster_id.is_unique
        and len(hotspots) <= k
    )
    assert hotspots.accidents.min() >= 30
    assert 0 <= len(positions) - hotspots.accidents.sum() <= 29 * (k - len(hotspots))
    nearest_sq_dist = squared_distances(
        positions, hotspots[["lat", "lng"]].to_numpy()
    ).min(axis=1)
    assert np.median(nearest_sq_dist) <= 1
    relative_size = hotspots.accidents / hotspots.accidents.max()
    assert np.allclose(hotspots.risk_index, 25 * relative_size * hotspots.avg_severity)


def test_hexagon_query_ranks_hotspots_with_at_least_thirty_accidents(spark, sample_dir):
    hotspots = grids.hexagon_hotspots(spark, sample_dir).orderBy("rank").toPandas()
    assert hotspots["rank"].tolist() == list(range(1, len(hotspots) + 1))
    assert (
        hotspots.accidents.min() >= 30 and hotspots.risk_index.is_monotonic_decreasing
    )
    assert not hotspots.duplicated(["hex_row", "hex_column"]).any()
