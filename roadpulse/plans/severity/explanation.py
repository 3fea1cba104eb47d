"""Explain the deployed tree's predictions with SHAP values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roadpulse.models.deployed_tree import DeployedTree
from roadpulse.models.features import FEATURES, with_features
from roadpulse.models.shapley import TreeShapExplainer
from roadpulse.plans.severity.scoring import load_deployed_tree
from roadpulse.session import spread
from roadpulse.sources.datasets import read_dataset


def explain(accidents: DataFrame, tree: DeployedTree) -> DataFrame:
    """Decompose ``p_severe`` into the mean prediction, ``base_p``, and per-feature SHAP values.

    One scan counts accidents per leaf and a second computes the SHAP values. The accident rows
    are never shuffled.
    """
    scored = tree.score(with_features(accidents))
    explainer = TreeShapExplainer(tree, dict(scored.groupBy("leaf").count().collect()))
    shap_cols = [
        col("shapley")[i].alias(f"shap_{name}") for i, name in enumerate(FEATURES)
    ]
    return scored.withColumn("shapley", explainer.shapley_values()).select(
        "id", "p_severe", lit(explainer.base_value()).alias("base_p"), *shap_cols
    )


def risk_score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accident's ``p_severe`` and the SHAP values of its 24 features."""
    accidents = spread(read_dataset(spark, data_dir, "accidents"), "id")
    return explain(accidents, load_deployed_tree(spark, data_dir))
