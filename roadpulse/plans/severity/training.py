"""Train, evaluate and register the severity tree."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadpulse.functions.sampling import is_sampled
from roadpulse.models.features import FEATURES, with_features
from roadpulse.models.severity_model import (
    SEED,
    SeverityModel,
    TreeSettings,
    training_set,
)
from roadpulse.operators.evaluation import classification_metrics, confusion_matrix
from roadpulse.plans.severity.preparation import is_held_out
from roadpulse.scratch import cached, checkpoint
from roadpulse.session import run_concurrently
from roadpulse.sources.datasets import create_literal_df, read_dataset
from roadpulse.sources.run_log import get_current_model_path, logged_run, register_model
from roadpulse.sources.warehouse import Warehouse

MODEL_NAME = "severity_tree"
VALIDATION_FRACTION = 0.2
RECORDED_IMPORTANCES = 15
DEPTHS = (6, 10, 14)
LEAF_SIZES = (5, 20, 100)


@dataclass(frozen=True)
class TrainedTree:
    """A registered model with its settings, metrics and, if tuned, each trial's validation F1."""

    model: SeverityModel
    settings: TreeSettings
    metrics: dict[str, float | None]
    trials: dict[TreeSettings, float]


def tune(
    train_df: DataFrame,
    depths: Sequence[int] = DEPTHS,
    leaf_sizes: Sequence[int] = LEAF_SIZES,
) -> dict[TreeSettings, float]:
    """Run a grid search and return each candidate's weighted F1 on a single validation split.

    Only the deepest tree is trained per leaf size; shallower trees are evaluated by truncating it.
    """
    is_validation = is_sampled("id", VALIDATION_FRACTION, SEED, "validation")
    with (
        training_set(train_df.filter(~is_validation)) as train_set,
        cached(
            train_df.filter(is_validation).select("severity", *FEATURES)
        ) as validation_df,
    ):

        def compute_f1_by_depth(leaf_size: int) -> dict[int, float]:
            model = train_set.fit(TreeSettings(max(depths), leaf_size))
            matrices = confusion_matrix(
                model.predict_at_depths(validation_df, depths), ["max_depth"]
            )
            metrics = classification_metrics(matrices, ["max_depth"]).collect()
            return {depth: value for depth, metric, value in metrics if metric == "f1"}

        fit_tasks = [
            partial(compute_f1_by_depth, leaf_size) for leaf_size in leaf_sizes
        ]
        f1_scores = dict(
            zip(leaf_sizes, run_concurrently(train_df.sparkSession, *fit_tasks))
        )
    return {
        TreeSettings(depth, leaf_size): f1_scores[leaf_size].get(depth, 0.0)
        for depth in depths
        for leaf_size in leaf_sizes
    }


def run_severity_training(
    accidents: DataFrame,
    warehouse: Warehouse,
    max_depth: int = TreeSettings.max_depth,
    tuned: bool = False,
    sample_fraction: float = 1.0,
) -> TrainedTree:
    """Train and evaluate a tree on an 80/20 split, then register it as the current model.

    ``tuned`` selects depth and leaf size by grid search. ``sample_fraction`` downsamples the
    input for faster runs.
    """
    rows = with_features(accidents)
    if sample_fraction < 1:
        rows = rows.filter(is_sampled("id", sample_fraction, SEED, "sample"))
    train_df = rows.filter(~is_held_out())
    test_df = rows.filter(is_held_out())
    with logged_run(warehouse, MODEL_NAME) as run:
        trials = tune(train_df) if tuned else {}
        settings = max(trials, key=trials.get, default=TreeSettings(max_depth))
        with training_set(train_df) as train_set:
            model = train_set.fit(settings)

        path = warehouse.path("models", MODEL_NAME, run.id)
        _, (metrics, matrix) = run_concurrently(
            warehouse.spark,
            partial(model.save, warehouse.spark, path),
            partial(_evaluate_model, model, test_df),
        )
        importances = model.importances()
        run.metrics(tree_nodes=model.tree.numNodes, tree_depth=model.tree.depth)
        run.artifact("confusion_matrix", matrix)
        run.artifact("feature_importance", importances)
        run.artifact(
            "tuning",
            [asdict(candidate) | {"f1": f1} for candidate, f1 in trials.items()],
        )
        run_params = dict(
            tuned=tuned,
            share=sample_fraction,
            weather_is_category=train_set.weather_is_category,
        )
        register_model(
            warehouse,
            run,
            MODEL_NAME,
            path,
            params=asdict(settings) | run_params,
            metrics=metrics,
            confusion_matrix=matrix,
            feature_importance=importances[:RECORDED_IMPORTANCES],
        )
    return TrainedTree(model, settings, metrics, trials)


def load_current_model(warehouse: Warehouse) -> SeverityModel:
    return SeverityModel.load(
        warehouse.spark, get_current_model_path(warehouse, MODEL_NAME)
    )


def severity_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tree and return each accident's prediction with a test set flag."""
    accidents = read_dataset(spark, data_dir, "accidents")
    model = run_severity_training(accidents, Warehouse.scratch(spark)).model
    return model.score(with_features(accidents)).select(
        "id",
        "severity",
        is_held_out().alias("is_test"),
        "predicted_severity",
        "p_severe",
    )


def severity_tree_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation F1 for each depth and leaf size, flagging the selected combination."""
    accidents = read_dataset(spark, data_dir, "accidents")
    trained = run_severity_training(accidents, Warehouse.scratch(spark), tuned=True)
    trials = [
        asdict(settings) | {"f1": f1, "chosen": settings == trained.settings}
        for settings, f1 in trained.trials.items()
    ]
    schema = "max_depth int, min_leaf_rows int, f1 double, chosen boolean"
    return create_literal_df(spark, trials, schema)


def severity_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tree and rank its features by importance."""
    accidents = read_dataset(spark, data_dir, "accidents")
    model = run_severity_training(accidents, Warehouse.scratch(spark)).model
    ranked = [
        entry | {"rank": rank}
        for rank, entry in enumerate(model.importances(), start=1)
    ]
    return create_literal_df(
        spark, ranked, "feature string, importance double, rank int"
    )


def _evaluate_model(
    model: SeverityModel, rows: DataFrame
) -> tuple[dict[str, float | None], list[dict]]:
    matrix = checkpoint(confusion_matrix(model.score(rows)))
    records = [
        {"severity": row[0], "predicted": list(row[1:])}
        for row in sorted(matrix.collect())
    ]
    return dict(classification_metrics(matrix).collect()), records
