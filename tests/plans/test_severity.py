import math

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from roadpulse.models.deployed_tree import DeployedTree
from roadpulse.models.features import (
    FEATURES,
    NUMERIC_FEATURES,
    FeatureEncoding,
    with_features,
)
from roadpulse.models.severity_model import TreeSettings, training_set
from roadpulse.plans.severity import comparison, training
from roadpulse.plans.severity.preparation import is_held_out
from roadpulse.sources import layouts
from roadpulse.sources.datasets import create_literal_df
from tests.builders import make_df, make_tree_node
from tests.compare import collect_sorted_rows

INPUT_SCHEMA = ", ".join(
    [*(f"{name} double" for name in NUMERIC_FEATURES), "weather_bucket string"]
)


def test_deployed_tree_imputes_nulls_and_uses_parent_for_missing_child(spark):
    tree = DeployedTree(
        [
            make_tree_node("T", feature="humidity", threshold=50.0, fill_value=10.0),
            make_tree_node(
                "TL", (0, 5, 5, 0), feature="weather_bucket", left_buckets=["Snow"]
            ),
            make_tree_node("TLL", (601, 0, 1399, 0)),
            make_tree_node("TR", (2, 0, 0, 1)),
        ]
    )
    rows = [(1, 50.0, "Snow"), (2, None, "Snow"), (3, 0.0, None), (4, 50.1, "Snow")]
    scored = tree.score(
        make_df(spark, "id int, humidity double, weather_bucket string", rows)
    )
    assert collect_sorted_rows(
        scored, "id", "leaf", "predicted_severity", "risk_score"
    ) == [
        (1, "TLL", 3, 70.0),
        (2, "TLL", 3, 70.0),
        (3, "TL", 2, 50.0),
        (4, "TR", 1, 33.3),
    ]


def test_scores_deep_unbalanced_tree(spark):
    nodes = [
        make_tree_node("T" + "R" * n, feature="lat", threshold=float(n))
        for n in range(300)
    ]
    scored = DeployedTree(nodes).score(make_df(spark, "lat double", [(2.0,), (250.0,)]))
    assert [len(leaf) for (leaf,) in collect_sorted_rows(scored, "leaf")] == [3, 251]


@pytest.mark.parametrize(
    "node", [make_tree_node("TL"), make_tree_node("T", feature="duration_min")]
)
def test_invalid_tree_raises(node):
    with pytest.raises(ValueError):
        DeployedTree([node])


def test_saved_encoding_imputes_missing_values_and_indexes_unseen_buckets(
    spark, tmp_path
):
    train_values = zip(
        [1.0, 2.0, 9.0, 9.5, None], ["Snow", "Rain", "Snow", "Fog", None]
    )
    train_rows = [
        {"humidity": humidity, "weather_bucket": bucket}
        for humidity, bucket in train_values
    ]
    FeatureEncoding.fit(create_literal_df(spark, train_rows, INPUT_SCHEMA)).save(
        spark, str(tmp_path / "encoding")
    )

    new_rows = [
        {"humidity": math.nan, "weather_bucket": "Ash"},
        {"weather_bucket": "Rain"},
        {"lat": 1},
    ]
    encoding = FeatureEncoding.load(spark, str(tmp_path / "encoding"))
    encoded = create_literal_df(spark, new_rows, INPUT_SCHEMA).select(
        *encoding.columns()
    )
    assert collect_sorted_rows(encoded, "humidity", "lat", "weather_index") == [
        (2, 0, 2),
        (2, 0, 3),
        (2, 1, 3),
    ]


@pytest.fixture(scope="module")
def predictions(spark, sample_dir):
    return training.severity_tree(spark, sample_dir)


def test_tree_meets_minimum_macro_recall_on_holdout(predictions, accidents):
    pdf = predictions.toPandas()
    holdout = pdf[pdf.is_test]
    recalls = (
        (holdout.severity == holdout.predicted_severity)
        .groupby(holdout.severity)
        .mean()
    )
    assert len(pdf) == accidents.count() and pdf.p_severe.between(0, 1).all()
    assert 0.18 <= pdf.is_test.mean() <= 0.22
    assert recalls.mean() >= 0.35


def test_holdout_rows_do_not_leak_into_saved_model(predictions, accidents, warehouse):
    corrupted_cols = {
        name: when(is_held_out(), value).otherwise(col(name))
        for name, value in {"severity": 4, "humidity": 1e6}.items()
    }
    training.run_severity_training(accidents.withColumns(corrupted_cols), warehouse)
    scored = training.load_current_model(warehouse).score(with_features(accidents))
    compare_cols = ("id", "predicted_severity")
    assert collect_sorted_rows(scored, *compare_cols) == collect_sorted_rows(
        predictions, *compare_cols
    )

    record = warehouse[layouts.MODELS].read().first()
    ((severity, counts),) = record["confusion_matrix"]
    assert severity == 4 and sum(counts) == predictions.where("is_test").count()
    assert record["metrics"]["recall_sev4"] == pytest.approx(counts[3] / sum(counts))
    assert len(record["feature_importance"]) == training.RECORDED_IMPORTANCES


def test_training_accepts_single_row_and_rejects_empty_input(spark):
    accident = {"id": "a", "severity": 3, "weather_bucket": "Fog"}
    df = create_literal_df(
        spark, [accident], f"id string, severity int, {INPUT_SCHEMA}"
    )
    with training_set(df) as train_data:
        scored = train_data.fit(TreeSettings()).score(df)
    assert collect_sorted_rows(scored, "predicted_severity", "risk_score") == [(3, 100)]
    with pytest.raises(ValueError, match="no accidents"), training_set(df.limit(0)):
        pass


def test_skewed_input_is_repartitioned_before_training(spark):
    feature_exprs = [
        *(f"0D AS {name}" for name in NUMERIC_FEATURES),
        "'Fog' AS weather_bucket",
    ]
    num_partitions = spark.sparkContext.defaultParallelism
    skewed_df = spark.range(0, 600_000 * num_partitions, 1, num_partitions).where(
        "id < 600000"
    )
    df = skewed_df.selectExpr(
        "string(id) AS id", "int(id % 4 + 1) AS severity", *feature_exprs
    )
    with training_set(df) as train_data:
        partition_sizes = [
            n
            for _, n in train_data.rows.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) <= 250_000


def test_truncated_tree_matches_tree_trained_to_same_depth(accidents):
    features_df = with_features(accidents)
    with training_set(features_df) as train_data:
        deep_tree = train_data.fit(TreeSettings(8))
        shallow_tree = train_data.fit(TreeSettings(4))
    scored_by_depth = deep_tree.predict_at_depths(features_df, [4, 8])
    for depth, model in {4: shallow_tree, 8: deep_tree}.items():
        actual = collect_sorted_rows(
            scored_by_depth.where(col("max_depth") == depth), "id", "predicted_severity"
        )
        assert actual == collect_sorted_rows(
            model.score(features_df), "id", "predicted_severity"
        )


def test_tuning_selects_highest_f1_in_parameter_grid(spark, sample_dir):
    trials = training.severity_tree_tuning(spark, sample_dir).toPandas()
    assert (
        len(trials.drop_duplicates(["max_depth", "min_leaf_rows"])) == len(trials) == 9
    )
    assert trials.f1[trials.chosen].tolist() == [trials.f1.max()]
    assert trials.f1.between(0.3, 1).all() and trials.f1.nunique() > 1


def test_night_and_traffic_signal_rank_in_top_five_features(spark, sample_dir):
    ranked = (
        training.severity_feature_importance(spark, sample_dir)
        .orderBy("rank")
        .toPandas()
    )
    assert sorted(ranked.feature) == sorted(FEATURES)
    assert (
        ranked.importance.is_monotonic_decreasing
        and ranked.importance.sum() == pytest.approx(1)
    )
    assert {"is_night", "traffic_signal"} <= set(ranked.feature[:5])


def test_all_compared_models_beat_random_auc_on_same_holdout(
    spark, sample_dir, accidents
):
    holdout_ids = {
        accident_id
        for (accident_id,) in collect_sorted_rows(accidents.where(is_held_out()), "id")
    }
    scored_by_model = (
        comparison.severity_ensemble_comparison(spark, sample_dir)
        .toPandas()
        .groupby("model")
    )
    assert scored_by_model.groups.keys() == {"tree", "forest", "boosted"}
    for _, pdf in scored_by_model:
        mean_negatives_outranked = (
            pdf.p_severe.rank()[pdf.severe].mean() - (pdf.severe.sum() + 1) / 2
        )
        assert set(pdf.id) == holdout_ids
        assert mean_negatives_outranked / (~pdf.severe).sum() >= 0.58
        assert pdf.p_severe.mean() == pytest.approx(pdf.severe.mean(), abs=0.03)
