import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql.functions import array_contains

from roadpulse.plans.rules import mining
from roadpulse.plans.serving.insights import run_history
from roadpulse.sources import layouts
from roadpulse.sources.datasets import read_dataset
from tests.compare import collect_sorted_rows


def test_itemsets_and_rules_match_fp_growth(spark, awkward_dir, warehouse):
    baskets = mining.condition_baskets(spark, awkward_dir)
    model = FPGrowth(minSupport=0.01, minConfidence=0.3).fit(baskets)
    expected = model.associationRules.filter(
        array_contains("consequent", mining.SEVERE)
    )

    accidents = read_dataset(spark, awkward_dir, "accidents")
    actual = mining.run_severe_rules(
        accidents, warehouse, min_support=0.01, min_confidence=0.3
    )
    lifts = {frozenset(rule["antecedent"]): rule["lift"] for rule in actual.collect()}
    expected_lifts = {
        frozenset(rule["antecedent"]): rule["lift"] for rule in expected.collect()
    }
    assert lifts == pytest.approx(expected_lifts)

    assert len(lifts) > mining.PUBLISHED_RULES
    published_ranks = collect_sorted_rows(warehouse[layouts.TOP_RULES].read(), "rank")
    assert published_ranks == [(rank + 1,) for rank in range(mining.PUBLISHED_RULES)]
    assert run_history(warehouse).first()["metrics"] == {
        "baskets": baskets.count(),
        "frequent_sets": model.freqItemsets.count(),
        "rules": len(lifts),
        "best_lift": max(lifts.values()),
    }


def test_run_without_rules_clears_view(accidents, warehouse):
    mining.run_severe_rules(accidents, warehouse)
    mining.run_severe_rules(accidents.filter("severity < 3"), warehouse)
    assert warehouse[layouts.TOP_RULES].read().isEmpty()
