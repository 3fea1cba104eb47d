"""Compare decision tree, random forest and gradient-boosted classifiers on binary severity."""

from functools import partial

from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from roadpulse.functions.severity import is_severe
from roadpulse.models.features import nominal, with_features
from roadpulse.models.severity_model import SEED, training_set
from roadpulse.plans.severity.preparation import is_held_out
from roadpulse.scratch import materialize
from roadpulse.session import run_concurrently
from roadpulse.sources.datasets import read_dataset
from roadpulse.sources.run_log import logged_run
from roadpulse.sources.warehouse import Warehouse

CANDIDATE_MODELS = {
    "tree": (DecisionTreeClassifier, {"maxDepth": 6, "minInstancesPerNode": 50}),
    "forest": (
        RandomForestClassifier,
        {"numTrees": 20, "maxDepth": 6, "minInstancesPerNode": 20},
    ),
    "boosted": (GBTClassifier, {"maxIter": 8, "maxDepth": 3, "stepSize": 0.4}),
}


def run_model_comparison(accidents: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Train the candidate models, log their test ROC AUC and return their test predictions.

    Both classes get the same total weight. Without weights, nearly every leaf predicts "not severe"
    and Spark merges leaves with the same prediction, which would flatten the probabilities. The
    predicted odds are corrected for the weights, so ``p_severe`` is an unweighted probability.
    """
    spark = warehouse.spark
    features_df = with_features(accidents)
    label = is_severe().cast("double").alias("label", metadata=nominal(2))
    with (
        logged_run(warehouse, "severity_ensemble_comparison") as run,
        training_set(features_df.filter(~is_held_out())) as train_set,
    ):
        n_pos, n_neg = train_set.rows.agg(
            count_if(is_severe()), count_if(~is_severe())
        ).first()
        pos_weight = n_neg / n_pos if n_pos and n_neg else 1.0
        weight = when(is_severe(), pos_weight).otherwise(1.0).alias("weight")
        train_df = train_set.rows.select("features", label, weight)
        fit_tasks = [
            partial(
                estimator_cls(weightCol="weight", seed=SEED, **params).fit, train_df
            )
            for estimator_cls, params in CANDIDATE_MODELS.values()
        ]
        models = dict(zip(CANDIDATE_MODELS, run_concurrently(spark, *fit_tasks)))

        test_df = train_set.encoding.with_vector(features_df.filter(is_held_out()))
        scores = materialize(
            _predict(models, test_df.select("id", label, "features"), pos_weight)
        )
        evaluators = [
            BinaryClassificationEvaluator(rawPredictionCol=name) for name in models
        ]
        aucs = run_concurrently(
            spark, *[partial(evaluator.evaluate, scores) for evaluator in evaluators]
        )
        run.params(**{name: params for name, (_, params) in CANDIDATE_MODELS.items()})
        run.metrics(
            **{f"{name}_area_under_roc": auc for name, auc in zip(models, aucs)}
        )
    return scores.unpivot(["id", "label"], list(models), "model", "p_severe").select(
        "model", "id", col("label").cast("boolean").alias("severe"), "p_severe"
    )


def severity_ensemble_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's predicted probability of a severe accident on the same test set."""
    accidents = read_dataset(spark, data_dir, "accidents")
    return run_model_comparison(accidents, Warehouse.scratch(spark))


def _predict(models: dict[str, Model], df: DataFrame, pos_weight: float) -> DataFrame:
    """Add one probability column per model in a single pass over the data."""
    for name, model in models.items():
        p_neg, p_pos = (vector_to_array("probability")[label] for label in (0, 1))
        unweighted_p = (p_pos / (p_pos + p_neg * pos_weight)).alias(name)
        df = model.transform(df).select(*df.columns, unweighted_p)
    return df.drop("features")
