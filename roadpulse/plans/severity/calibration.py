"""Calibrate risk scores to probabilities of a severe accident.

A tree trained with class weights ranks accidents well but overestimates the probability of the
rare severe classes. Isotonic regression fits a non-decreasing mapping from score to probability
on the archive. It needs only counts per score, so the archive is scanned once.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, count, count_if

from roadpulse.functions.severity import is_severe
from roadpulse.models.deployed_tree import DeployedTree
from roadpulse.models.features import with_features
from roadpulse.plans.severity.scoring import load_deployed_tree
from roadpulse.scratch import checkpoint
from roadpulse.sources import layouts
from roadpulse.sources.datasets import read_dataset
from roadpulse.sources.warehouse import Warehouse

# Scores range from 0 to 100 in steps of 0.1.
_NUM_SCORE_VALUES = 1001


def run_calibration(
    accidents: DataFrame, tree: DeployedTree, warehouse: Warehouse
) -> DataFrame:
    """Fit and save the calibration curve; return each leaf's counts and calibrated probability.

    The curve covers every possible score, interpolating unobserved ones. Empty input leaves the
    saved curve unchanged.
    """
    leaf_counts = checkpoint(
        tree.score(with_features(accidents))
        .groupBy("leaf", "risk_score")
        .agg(count("*").alias("accidents"), count_if(is_severe()).alias("severe"))
    )
    if not leaf_counts.isEmpty():
        features = array_to_vector(array("risk_score")).alias("features")
        severe_ratio = (col("severe") / col("accidents")).alias("label")
        estimator = IsotonicRegression(
            weightCol="accidents", predictionCol="calibrated_p"
        )
        model = estimator.fit(leaf_counts.select(features, severe_ratio, "accidents"))
        score_indices = warehouse.spark.range(_NUM_SCORE_VALUES, numPartitions=1)
        scores = score_indices.selectExpr("id / 10 AS risk_score").select("*", features)
        warehouse[layouts.CALIBRATION].replace(model.transform(scores))
    return with_calibrated_probability(leaf_counts, warehouse)


def with_calibrated_probability(scored: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the saved ``calibrated_p`` for each ``risk_score`` to a batch or streaming DataFrame."""
    curve = broadcast(warehouse[layouts.CALIBRATION].read())
    return scored.join(curve, "risk_score", "left").select(
        *scored.columns, "calibrated_p"
    )


def risk_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calibrated probability of a severe accident for each leaf of the deployed tree."""
    accidents = read_dataset(spark, data_dir, "accidents")
    return run_calibration(
        accidents, load_deployed_tree(spark, data_dir), Warehouse.scratch(spark)
    )
