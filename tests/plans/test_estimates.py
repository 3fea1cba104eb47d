"""Check that sketches and random samples stay within their error bounds of the exact results."""

import math

import pytest

from roadpulse.functions.sampling import is_sampled
from roadpulse.plans.archive import estimates
from roadpulse.plans.severity.preparation import accident_sample, train_test_split
from roadpulse.schemas import WEATHER_MEASURES
from tests.compare import collect_sorted_rows, fetch_sql_rows


def test_approx_medians_are_within_rank_error(spark, data_dir):
    values_sql = f"""
        SELECT state, measure, list(value)
        FROM accidents UNPIVOT (value FOR measure IN ({", ".join(WEATHER_MEASURES)}))
        WHERE NOT isnan(value) GROUP BY ALL
    """
    exact = {
        (state, measure): values
        for state, measure, values in fetch_sql_rows(data_dir, values_sql)
    }
    for state, measure, n, median in collect_sorted_rows(
        estimates.approx_weather_medians(spark, data_dir)
    ):
        values = exact.pop((state, measure))
        assert n == len(values) and median in values
        assert sum(value < median for value in values) <= 0.501 * n + 1
        assert sum(value > median for value in values) <= 0.501 * n + 1
    assert not exact


def test_approx_distinct_street_counts_are_within_five_percent(spark, data_dir):
    counts_sql = """
        SELECT state, year(start_time), count(*), count(DISTINCT (street, city, state))
        FROM accidents WHERE street <> '' GROUP BY ROLLUP (1, 2)
    """
    exact = {row[:2]: row[2:] for row in fetch_sql_rows(data_dir, counts_sql)}
    estimated_rows = collect_sorted_rows(
        estimates.approx_distinct_streets(spark, data_dir)
    )
    for state, year, accident_count, street_count in estimated_rows:
        exact_accident_count, exact_street_count = exact.pop((state, year))
        assert accident_count == exact_accident_count
        assert street_count == pytest.approx(exact_street_count, rel=0.05, abs=2)
    assert not exact


def test_approx_dangerous_streets_finds_heavy_hitters_within_error_bound(
    spark, data_dir
):
    scores_sql = """
        SELECT street, city, state, sum(severity)::INT
        FROM accidents WHERE street <> '' GROUP BY ALL
    """
    exact = {row[:3]: row[3] for row in fetch_sql_rows(data_dir, scores_sql)}
    estimated_rows = collect_sorted_rows(
        estimates.approx_dangerous_streets(spark, data_dir)
    )
    estimated = {row[:3]: row[3] for row in estimated_rows}
    error_bound = sum(exact.values()) / 1000
    assert estimated.keys() >= {
        street for street, score in exact.items() if score >= 2 * error_bound
    }
    for street, score in estimated.items():
        assert abs(score - exact[street]) <= error_bound <= exact[street]


def test_split_and_sample_fractions_hold_in_every_group(spark, sample_dir):
    tables = {
        "split": train_test_split(spark, sample_dir),
        "drawn": accident_sample(spark, sample_dir),
    }
    counts_sql = """
        SELECT count(*), count(split.id), count(*) FILTER (split = 'test'), count(drawn.id)
        FROM accidents LEFT JOIN split USING (id) LEFT JOIN drawn USING (id)
        GROUP BY GROUPING SETS ((), (accidents.state), (accidents.severity))
    """
    for n, assigned_count, test_count, sample_count in fetch_sql_rows(
        sample_dir, counts_sql, **tables
    ):
        assert assigned_count == n
        assert abs(test_count - 0.2 * n) <= 2 * math.sqrt(n) + 3
        assert abs(sample_count - 0.1 * n) <= 1.5 * math.sqrt(n) + 3


def test_sampling_depends_on_seed_and_purpose_but_not_partitioning(accidents):
    def sample_ids(df, seed, purpose):
        return set(
            collect_sorted_rows(df.filter(is_sampled("id", 0.5, seed, purpose)), "id")
        )

    baseline_ids = sample_ids(accidents, 1, "sample")
    assert (
        sample_ids(accidents.repartition(7).checkpoint(), 1, "sample") == baseline_ids
    )
    for other_ids in (
        sample_ids(accidents, 2, "sample"),
        sample_ids(accidents, 1, "test"),
    ):
        assert len(baseline_ids & other_ids) == pytest.approx(
            len(baseline_ids) / 2, rel=0.05
        )
