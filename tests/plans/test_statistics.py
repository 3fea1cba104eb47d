"""Check the statistics against reference formulas computed in memory on the full dataset."""

import math

import numpy as np
import pandas as pd
import pytest

from roadpulse.plans.statistics import hypotheses, ranks, risk_factors
from roadpulse.schemas import ROAD_FLAGS
from roadpulse.sources import layouts
from tests.builders import make_df
from tests.compare import collect_sorted_rows, run_sql

FACTS_SCHEMA = "severity int, weather_bucket string, is_night int, visibility_mi double"


def approx_values(values):
    return [
        None if value is None else pytest.approx(value, rel=1e-6, abs=0)
        for value in values
    ]


def chi_square(row_labels, column_labels):
    observed = pd.crosstab(row_labels, column_labels).to_numpy()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    dof = (observed.shape[0] - 1) * (observed.shape[1] - 1)
    deviations = np.maximum(abs(observed - expected) - 0.5 * (dof == 1), 0)
    statistic = (deviations**2 / expected).sum()
    cramers_v = math.sqrt(statistic / observed.sum() / (min(observed.shape) - 1))
    return observed.sum(), statistic, dof, chi_square_tail(statistic, dof), cramers_v


def chi_square_tail(statistic, dof):
    half_statistic = statistic / 2
    if dof < 2:
        return math.erfc(math.sqrt(half_statistic)) if dof else 0
    term = (
        half_statistic ** (dof / 2 - 1)
        * math.exp(-half_statistic)
        / math.gamma(dof / 2)
    )
    return chi_square_tail(statistic, dof - 2) + term


def spearman(x, y):
    rho = np.corrcoef(x.rank(), y.rank())[0, 1]
    dof = len(x) - 2
    step = 1e-4
    t_grid = abs(rho) * math.sqrt(dof / (1 - rho**2)) + np.arange(step / 2, 40, step)
    norm_const = math.exp(
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
    ) / math.sqrt(dof * math.pi)
    tail_prob = step * norm_const * ((1 + t_grid**2 / dof) ** (-(dof + 1) / 2)).sum()
    return len(x), rho, dof, 2 * tail_prob, None


def kruskal_wallis(values, group_labels):
    n = len(values)
    groups = values.rank().groupby(group_labels)
    tie_counts = values.value_counts()
    uncorrected_h = 12 / (n * (n + 1)) * (
        groups.sum() ** 2 / groups.size()
    ).sum() - 3 * (n + 1)
    statistic = uncorrected_h / (1 - (tie_counts**3 - tie_counts).sum() / (n**3 - n))
    dof = groups.ngroups - 1
    return n, statistic, dof, chi_square_tail(statistic, dof), None


def assert_matches_reference_stats(results_df, inputs_pdf):
    non_null = inputs_pdf.dropna(subset="visibility_mi")
    large_groups = non_null[non_null.groupby("severity").severity.transform("size") > 5]
    expected = {
        hypotheses.WEATHER_TEST: chi_square(
            inputs_pdf.weather_bucket, inputs_pdf.severity
        ),
        hypotheses.NIGHT_TEST: chi_square(
            inputs_pdf.is_night, inputs_pdf.severity >= 3
        ),
        hypotheses.CORRELATION_TEST: spearman(
            non_null.visibility_mi, non_null.severity
        ),
        hypotheses.GROUP_TEST: kruskal_wallis(
            large_groups.visibility_mi, large_groups.severity
        ),
    }
    actual = collect_sorted_rows(
        results_df, "test", "reject_h0", "n", "statistic", "dof", "p_value", "cramers_v"
    )
    assert [row[0] for row in actual] == sorted(expected)
    for test_name, reject_h0, *stats in actual:
        assert stats == approx_values(expected[test_name]), test_name
        assert reject_h0 == (expected[test_name][3] < 0.05)


def read_accident_inputs(data_dir):
    return run_sql(data_dir, "FROM {{accident_inputs}}").to_pandas()


def test_hypothesis_tests_match_reference(spark, data_dir):
    assert_matches_reference_stats(
        hypotheses.stats_tests(spark, data_dir), read_accident_inputs(data_dir)
    )


def test_includes_empty_contingency_cells_and_excludes_small_groups(spark):
    rows = [(2, "Clear", 0, float(n % 4)) for n in range(20)] + [
        (1, "Snow", None, 9.0)
    ] * 5
    rows += [(4, "Rain", 1, n / 4) for n in range(6)] + [(2, "Rain", 0, None)]
    accidents = make_df(spark, FACTS_SCHEMA, rows)
    results_df = hypotheses.hypothesis_tests(hypotheses.joint_counts(accidents))
    assert_matches_reference_stats(results_df, accidents.toPandas())


def test_zero_variance_input_populates_views_and_preserves_existing_buckets(
    spark, warehouse
):
    previous_accidents = make_df(
        spark, FACTS_SCHEMA, [(4, "Snow", 0, 1.0), (4, "Fog", 0, 1.0)]
    )
    previous_risks = risk_factors.weather_risk(previous_accidents)
    risk_factors.publish_weather_risk(previous_risks, warehouse)
    accidents = make_df(
        spark, FACTS_SCHEMA, [(2, "Fog", None, float(n)) for n in range(8)]
    )
    results_df = hypotheses.run_stats_tests(accidents, warehouse)

    stats = collect_sorted_rows(
        results_df, "n", "statistic", "dof", "p_value", "cramers_v", "reject_h0"
    )
    assert stats == [(n, *[None] * 5) for n in (0, 8, 8, 8)]
    assert (
        dict(collect_sorted_rows(results_df, "test", "h0"))
        == hypotheses.NULL_HYPOTHESES
    )
    assert collect_sorted_rows(warehouse[layouts.VISIBILITY_MEDIANS].read()) == [
        (2, 8, 3.5)
    ]
    assert collect_sorted_rows(
        warehouse[layouts.OVERALL].read(), "accidents", "severe_ratio"
    ) == [(8, 0)]
    risks = collect_sorted_rows(
        warehouse[layouts.WEATHER_RISK].read(), "bucket", "n", "relative_risk"
    )
    assert risks == [("Fog", 8, 1), ("Snow", 1, 1)]


def test_road_feature_risks_match_reference(spark, data_dir):
    inputs_pdf = read_accident_inputs(data_dir)
    actual = collect_sorted_rows(risk_factors.road_feature_risk(spark, data_dir))
    assert [row[0] for row in actual] == sorted(ROAD_FLAGS)
    for feature, *stats in actual:
        valid_pdf = inputs_pdf[inputs_pdf[feature].isin([0, 1])]
        has_feature = valid_pdf[feature] == 1
        is_severe = valid_pdf.severity >= 3
        expected = [
            has_feature.sum(),
            is_severe[has_feature].sum(),
            None,
            None,
            None,
            None,
        ]
        if has_feature.any():
            expected[2:4] = (
                is_severe[has_feature].mean(),
                is_severe[has_feature].mean() / is_severe.mean(),
            )
        if has_feature.nunique() == 2:
            _, expected[4], _, expected[5], _ = chi_square(has_feature, is_severe)
        assert stats == approx_values(expected), feature


@pytest.mark.parametrize(("size", "error"), [(200_000, 1e-9), (8000, 0.02)])
def test_sampled_rank_correlation_is_within_tolerance(spark, sample_dir, size, error):
    inputs_pdf = read_accident_inputs(sample_dir)
    non_null = inputs_pdf.dropna(subset="visibility_mi")
    population_size, n, rho = ranks.sampled_rank_correlation(
        spark, sample_dir, size
    ).first()
    assert population_size == len(non_null)
    assert n == pytest.approx(
        population_size * min(1, size / len(inputs_pdf)), rel=error
    )
    assert rho == pytest.approx(
        spearman(non_null.visibility_mi, non_null.severity)[1], abs=error
    )
