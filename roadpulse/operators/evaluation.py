"""Class weights and model evaluation metrics, each computed from a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    format_string,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
)

from roadpulse.functions.severity import SEVERITIES
from roadpulse.operators.contingency import build_contingency_table


def balanced_class_weights(df: DataFrame) -> DataFrame:
    """Return the count, share and inverse-frequency class weight for each ``severity``."""
    global_window = Window.partitionBy()
    class_count = col("accidents")
    total = F.sum("accidents").over(global_window)
    return (
        df.groupBy("severity")
        .agg(count("*").alias("accidents"))
        .withColumns(
            {
                "share": class_count / total,
                "weight": total / (count("*").over(global_window) * class_count),
            }
        )
    )


def confusion_matrix(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count predictions with one row per actual ``severity`` and ``predicted_<n>`` columns."""
    return build_contingency_table(
        predictions, [*by, "severity"], "predicted_severity", SEVERITIES, "predicted"
    )


def classification_metrics(matrix: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute (``metric``, ``value``) rows from a confusion matrix.

    Averages are weighted by class size.
    """
    group_window = Window.partitionBy(*by)
    count_cols = [col(f"predicted_{severity}") for severity in SEVERITIES]
    per_class = matrix.select(
        *by,
        "severity",
        sum(count_cols, lit(0)).alias("actual"),
        element_at(array(*count_cols), col("severity")).alias("correct"),
        element_at(
            array(*[F.sum(c).over(group_window) for c in count_cols]), col("severity")
        ).alias("predicted"),
    )
    actual, correct, predicted = map(col, ("actual", "correct", "predicted"))
    recall = correct / actual

    def weighted_average(score: Column) -> Column:
        return F.sum(score * actual) / F.sum(actual)

    def build_entry(metric: Column, value: Column) -> Column:
        return struct(metric.alias("metric"), value.alias("value"))

    overall_metrics = {
        "accuracy": F.sum(correct) / F.sum(actual),
        "weighted_precision": weighted_average(
            coalesce(try_divide(correct, predicted), lit(0.0))
        ),
        "weighted_recall": weighted_average(recall),
        "f1": weighted_average(2 * correct / (actual + predicted)),
    }
    entries = concat(
        array(
            *[build_entry(lit(name), value) for name, value in overall_metrics.items()]
        ),
        sort_array(
            collect_list(build_entry(format_string("recall_sev%d", "severity"), recall))
        ),
    )
    return (
        per_class.groupBy(*by)
        .agg(entries.alias("entries"))
        .select(*by, inline("entries"))
    )


def regression_errors(actual: Column, predicted: Column) -> dict[str, Column]:
    """Return aggregate expressions for MAE, RMSE and R squared."""
    mse = avg(F.pow(actual - predicted, 2))
    return {
        "mae": avg(F.abs(actual - predicted)),
        "rmse": sqrt(mse),
        "r2": 1 - try_divide(mse, var_pop(actual)),
    }
