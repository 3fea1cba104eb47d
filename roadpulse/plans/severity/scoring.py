"""Score the archive with the deployed tree and evaluate the predictions."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.models.deployed_tree import DeployedTree
from roadpulse.models.features import with_features
from roadpulse.operators.evaluation import classification_metrics, confusion_matrix
from roadpulse.sources.datasets import read_dataset


def load_deployed_tree(spark: SparkSession, data_dir: str) -> DeployedTree:
    return DeployedTree.load(read_dataset(spark, data_dir, "risk_tree"))


def score_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accident's leaf, predicted severity and risk score."""
    scored = _scored_archive(spark, data_dir)
    return scored.select("id", "leaf", "predicted_severity", "p_severe", "risk_score")


def severity_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of actual versus predicted severity."""
    return confusion_matrix(_scored_archive(spark, data_dir))


def severity_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy, per-class recall, and weighted precision, recall and F1."""
    return classification_metrics(severity_confusion_matrix(spark, data_dir))


def _scored_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    accidents = with_features(read_dataset(spark, data_dir, "accidents"))
    return load_deployed_tree(spark, data_dir).score(accidents)
