"""Alert threshold evaluation and feature drift monitoring for the deployed tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, desc, inline, try_divide

from roadpulse.functions.severity import is_severe
from roadpulse.models.features import FEATURE_FIELDS, NUMERIC_FEATURES, with_features
from roadpulse.plans.severity.scoring import load_deployed_tree
from roadpulse.session import spread
from roadpulse.sources.datasets import read_dataset
from roadpulse.sources.messages import parse_valid_events


def threshold_curve(scored: DataFrame) -> DataFrame:
    """Compute alert volume, precision and recall with each observed score as inclusive threshold."""
    # Scores have one decimal place, so these unpartitioned windows process at most 1,001 rows.
    cumulative_window = Window.orderBy(desc("threshold"))
    global_window = Window.partitionBy()
    alerts = F.sum("n").over(cumulative_window)
    true_positives = F.sum("severe").over(cumulative_window)
    return (
        scored.groupBy(col("risk_score").alias("threshold"))
        .agg(count("*").alias("n"), count_if(is_severe()).alias("severe"))
        .select(
            "threshold",
            alerts.alias("alerts"),
            true_positives.alias("severe_alerts"),
            (alerts / F.sum("n").over(global_window)).alias("alert_share"),
            (true_positives / alerts).alias("precision"),
            try_divide(true_positives, F.sum("severe").over(global_window)).alias(
                "recall"
            ),
        )
    )


def feature_drift(archive_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Compare each numeric feature's missing rate and mean between archived and live data.

    ``shift`` is the difference in means divided by the archive's standard deviation.
    """
    baseline = _profile_features(archive_df, "archive")
    current = _profile_features(live_df, "live")
    shift = try_divide(col("live_mean") - col("archive_mean"), "archive_deviation")
    metric_cols = ("archive_missing", "live_missing", "archive_mean", "live_mean")
    return baseline.join(current, "feature").select(
        "feature", *metric_cols, shift.alias("shift")
    )


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed tree's alert count, precision and recall per threshold on the archive."""
    accidents = with_features(read_dataset(spark, data_dir, "accidents"))
    return threshold_curve(load_deployed_tree(spark, data_dir).score(accidents))


def live_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between live events and the archive used for training."""
    messages = spread(read_dataset(spark, data_dir, "live_messages"), "message_id")
    accidents = read_dataset(spark, data_dir, "accidents")
    return feature_drift(
        with_features(accidents), parse_valid_events(messages, *FEATURE_FIELDS)
    )


def _profile_features(df: DataFrame, prefix: str) -> DataFrame:
    """Compute the missing rate, mean and standard deviation of each numeric feature.

    A single wide aggregation covers all features, which avoids exploding the input rows.
    """
    numeric_exprs = [
        f"nanvl(double({name}), NULL) AS {name}" for name in NUMERIC_FEATURES
    ]
    agg_exprs = [
        f"""struct('{name}' AS feature, 1 - try_divide(count({name}), count(*)) AS {prefix}_missing,
        avg({name}) AS {prefix}_mean, stddev_pop({name}) AS {prefix}_deviation) AS {name}"""
        for name in NUMERIC_FEATURES
    ]
    stats_df = df.selectExpr(*numeric_exprs).selectExpr(*agg_exprs)
    return stats_df.select(inline(array(*NUMERIC_FEATURES)))
