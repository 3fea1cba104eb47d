import math
import random
import statistics

import pytest

from roadpulse.operators.order_statistics import medians, value_counts
from roadpulse.operators.selection import lower_medians
from tests.builders import make_df
from tests.compare import collect_sorted_rows


def generate_edge_case_columns():
    rng = random.Random(8)
    return {
        "spread": [rng.gauss(0, 1) for _ in range(200)],
        "half_zero": [0.0, -1.0] * 100,
        "mostly_zero": [0.0] * 101 + [5.0] * 99,
        "extreme": [
            rng.choice([-math.inf, 1e300, rng.random(), math.inf]) for _ in range(200)
        ],
        "gaps": [rng.choice([None, math.nan, rng.random()]) for _ in range(200)],
        "missing": [None, math.nan] * 100,
    }


COLUMNS = generate_edge_case_columns()
NON_MISSING_VALUES = {
    name: [value for value in values if value is not None and not math.isnan(value)]
    for name, values in COLUMNS.items()
    if name != "missing"
}


@pytest.fixture
def table(spark):
    return make_df(
        spark, ", ".join(f"{name} double" for name in COLUMNS), zip(*COLUMNS.values())
    )


@pytest.mark.parametrize("bins", [3, 2048])
def test_lower_medians_are_exact(table, bins):
    expected = {
        name: statistics.median_low(values)
        for name, values in NON_MISSING_VALUES.items()
    }
    assert lower_medians(table, list(COLUMNS), bins) == expected


def test_medians_of_value_counts_are_exact(table, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    expected = [
        (name, len(values), statistics.median(values))
        for name, values in NON_MISSING_VALUES.items()
    ]
    assert collect_sorted_rows(
        medians(value_counts(table, list(COLUMNS)), ["measure"])
    ) == sorted(expected)
