from itertools import combinations
from math import comb

import pytest

from roadpulse.models.deployed_tree import DeployedTree
from roadpulse.models.features import FEATURES, with_features
from roadpulse.plans.severity.calibration import (
    run_calibration,
    with_calibrated_probability,
)
from roadpulse.plans.severity.explanation import explain, risk_score_explanations
from roadpulse.plans.severity.scoring import load_deployed_tree
from roadpulse.sources.datasets import read_dataset
from tests.builders import make_tree_node, write_tables
from tests.compare import collect_sorted_rows

# This tree splits on one feature twice, has a missing child, and has a branch no accident reaches.
NODES = [
    make_tree_node("T", feature="hour", threshold=11.0),
    make_tree_node("TL", feature="weather_bucket", left_buckets=["Rain", "Unknown"]),
    make_tree_node("TLL", (1, 0, 3, 0), feature="hour", threshold=5.0),
    make_tree_node("TLLL", (5, 0, 1, 0)),
    make_tree_node("TLR", (2, 0, 1, 0)),
    make_tree_node("TR", feature="lat", threshold=0.0),
    make_tree_node("TRL", feature="junction", threshold=0.5, fill_value=1.0),
    make_tree_node("TRLL", (0, 0, 0, 1)),
    make_tree_node("TRLR", (7, 0, 1, 0)),
    make_tree_node("TRR", feature="junction", threshold=0.5, fill_value=0.0),
    make_tree_node("TRRL", (9, 0, 1, 0)),
    make_tree_node("TRRR", (1, 0, 9, 0)),
]


def test_scores_tree_with_thousands_of_nodes(spark, tmp_path):
    def build_subtree(name, low, high):
        mid = (low + high) // 2
        yield make_tree_node(
            name, feature="lat" if low < high else None, threshold=float(mid)
        )
        if low < high:
            yield from (
                *build_subtree(f"{name}L", low, mid),
                *build_subtree(f"{name}R", mid + 1, high),
            )

    tree = load_deployed_tree(
        spark, write_tables(tmp_path, risk_tree=[*build_subtree("T", 0, 2099)])
    )
    leaves = collect_sorted_rows(
        tree.score(spark.range(0, 2100, 1, 1).toDF("lat")), "lat", "leaf"
    )
    assert [leaf for _, leaf in leaves] == sorted({leaf for _, leaf in leaves})


def test_shapley_values_match_brute_force_reference(spark, awkward_dir):
    accidents = read_dataset(spark, awkward_dir, "accidents")
    nodes = {node["node"]: node for node in NODES}
    split_features = {node["feature"] for node in NODES} - {None}

    def choose_branch(row, node):
        value = row[node["feature"]]
        if node["left_buckets"]:
            return "LR"[value not in node["left_buckets"]]
        return "LR"[
            (node["fill_value"] if value is None else value) > node["threshold"]
        ]

    rows = with_features(accidents).select("id", *split_features).collect()
    rows_by_node = {"T": rows}
    for name, node in nodes.items():
        for side in "LR" * bool(node["feature"]):
            rows_by_node[name + side] = [
                row for row in rows_by_node[name] if choose_branch(row, node) == side
            ]

    def predict(row, coalition, name="T"):
        node = nodes.get(name) or nodes[name[:-1]] | {"feature": None}
        if not node["feature"]:
            votes = [node[f"votes_{severity}"] for severity in (1, 2, 3, 4)]
            return sum(votes[2:]) / sum(votes)
        if node["feature"] in coalition:
            return predict(row, coalition, name + choose_branch(row, node))
        p_left = (
            len(rows_by_node[f"{name}L"]) / len(rows_by_node[name])
            if rows_by_node[name]
            else 0.5
        )
        return p_left * predict(row, coalition, f"{name}L") + (1 - p_left) * predict(
            row, coalition, f"{name}R"
        )

    def compute_shapley(row, feature):
        return sum(
            (predict(row, {*coalition, feature}) - predict(row, coalition))
            / 4
            / comb(3, size)
            for size in range(4)
            for coalition in combinations(split_features - {feature}, size)
        )

    actual = {
        row["id"]: row for row in explain(accidents, DeployedTree(NODES)).collect()
    }
    for row in rows[:200]:
        expected = [
            predict(row, split_features),
            predict(row, ()),
            *(compute_shapley(row, name) for name in FEATURES),
        ]
        assert actual[row["id"]][1:] == pytest.approx(expected, abs=1e-9)


def test_tree_without_splits_has_zero_shapley_values(accidents):
    explanations = (
        explain(accidents, DeployedTree([make_tree_node("T")])).drop("id").distinct()
    )
    assert collect_sorted_rows(explanations) == [(0.5, 0.5, *[0.0] * len(FEATURES))]


def test_explanations_sum_to_prediction(spark, data_dir):
    explanations = risk_score_explanations(spark, data_dir).toPandas().set_index("id")
    assert len(explanations) == read_dataset(spark, data_dir, "accidents").count()
    assert explanations.base_p.unique() == pytest.approx([explanations.p_severe.mean()])
    totals = explanations.drop(columns="p_severe").sum(axis=1, skipna=False)
    assert (totals - explanations.p_severe).abs().lt(1e-7).all()


def test_saved_calibration_is_monotonic(spark, accidents, sample_dir, warehouse):
    run_calibration(accidents, load_deployed_tree(spark, sample_dir), warehouse)
    scores = spark.range(1001).selectExpr("round(id * 0.1D, 1) AS risk_score")
    probabilities = [
        p
        for _, p in collect_sorted_rows(with_calibrated_probability(scores, warehouse))
    ]
    assert (
        probabilities == sorted(probabilities)
        and 0 <= probabilities[0] < probabilities[-1] <= 1
    )
