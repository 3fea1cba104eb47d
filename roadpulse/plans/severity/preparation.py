"""Training data preparation steps, exposed individually for inspection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from roadpulse.functions.sampling import is_sampled
from roadpulse.models.features import FeatureEncoding, with_features
from roadpulse.models.severity_model import SEED
from roadpulse.operators.evaluation import balanced_class_weights
from roadpulse.sources.datasets import read_dataset
from roadpulse.sources.warehouse import Warehouse

TEST_FRACTION = 0.2


def is_held_out(test_fraction: float = TEST_FRACTION, seed: int = SEED) -> Column:
    """Return a predicate for test rows. Split assignments are stable as the archive grows."""
    return is_sampled("id", test_fraction, seed, "test")


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Assign accidents to ``train`` or ``test``, deterministically per seed in any row order."""
    split = when(is_held_out(test_fraction, seed), "test").otherwise("train")
    return read_dataset(spark, data_dir, "accidents").select(
        "id", "severity", split.alias("split")
    )


def accident_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random sample of accidents for quick model runs."""
    sample = read_dataset(spark, data_dir, "accidents").filter(
        is_sampled("id", fraction, seed, "sample")
    )
    return sample.select("id", "severity", "start_time", "lat", "lng", "state")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the severity distribution and balanced class weights for training."""
    return balanced_class_weights(read_dataset(spark, data_dir, "accidents"))


def severity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accident's label and 24 features, transformed with the saved encoding."""
    accidents = with_features(read_dataset(spark, data_dir, "accidents"))
    path = Warehouse.scratch(spark).path("models", "encoding.json")
    FeatureEncoding.fit(accidents).save(spark, path)
    feature_cols = FeatureEncoding.load(spark, path).columns()
    return accidents.select("id", (col("severity") - 1).alias("label"), *feature_cols)
