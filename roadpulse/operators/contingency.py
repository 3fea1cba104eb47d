"""Contingency table statistics, computed from pre-aggregated counts with one row per cell."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    least,
    lit,
    size,
    sqrt,
    try_divide,
    when,
)

from roadpulse.functions.numbers import chi_square_p_value

# The standard normal quantile for a two-sided 95% confidence interval.
Z_95 = 1.959963985


def build_contingency_table(
    df: DataFrame,
    group_cols: Sequence[str],
    pivot_col: str,
    values: Iterable[int],
    prefix: str,
) -> DataFrame:
    """Count rows by ``group_cols`` into one ``<prefix>_<value>`` column per value, zero-filled."""
    count_exprs = [
        count_if(col(pivot_col) == value).alias(f"{prefix}_{value}") for value in values
    ]
    return df.groupBy(*group_cols).agg(*count_exprs)


def chi_square(cells: DataFrame, row: str, column: str, by: Sequence[str]) -> DataFrame:
    """Run Pearson's chi-square test of independence per ``by`` group, from cell counts ``n``.

    Missing cells count as zero. Yates' correction is applied to 2x2 tables. Returns ``n``,
    ``statistic``, ``dof``, ``p_value`` and ``cramers_v``; all but ``n`` are null for a table with
    a single row or column.
    """
    n = col("n")
    row_total, column_total, grand_total = (
        F.sum("n").over(Window.partitionBy(*by, *margin_cols)).cast("double")
        for margin_cols in ([row], [column], [])
    )
    abs_residual = F.abs(n - col("expected"))
    table_stats = (
        cells.filter(n > 0)
        .withColumn("expected", row_total * column_total / grand_total)
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n"),
            size(collect_set(row)).cast("bigint").alias("rows"),
            size(collect_set(column)).cast("bigint").alias("columns"),
            count("*").alias("filled"),
            F.sum(abs_residual * abs_residual / col("expected")).alias("of_filled"),
            (F.sum("n") - F.sum("expected")).alias("of_empty"),
            F.max(abs_residual).alias("gap"),
        )
    )
    num_rows = col("rows")
    num_columns = col("columns")
    # Each empty cell contributes its expected count to the statistic.
    pearson_statistic = col("of_filled") + when(
        col("filled") < num_rows * num_columns, col("of_empty")
    ).otherwise(0.0)
    # All four cells of a 2x2 table have the same absolute residual.
    yates_factor = when(col("gap") > 0.5, F.pow(1 - 0.5 / col("gap"), 2)).otherwise(0.0)
    dof = (num_rows - 1) * (num_columns - 1)
    results = table_stats.select(
        *by,
        "n",
        when(dof == 1, pearson_statistic * yates_factor)
        .when(dof > 1, pearson_statistic)
        .alias("statistic"),
        when(dof > 0, dof).alias("dof"),
        (least(num_rows, num_columns) - 1).alias("shorter_side"),
    )
    statistic = col("statistic")
    return results.withColumns(
        {
            "p_value": chi_square_p_value(statistic, col("dof")),
            "cramers_v": sqrt(try_divide(statistic, n * col("shorter_side"))),
        }
    ).drop("shorter_side")


def relative_risk(group_counts: DataFrame) -> DataFrame:
    """Add each group's severe ratio (``severe / n``) and its risk relative to the overall ratio.

    Intended for a small number of groups. ``ci_low`` and ``ci_high`` bound the ratio's Wald
    confidence interval. If there are no severe cases, every relative risk is 1.
    """
    global_window = Window.partitionBy()
    severe_ratio = col("severe") / col("n")
    overall_ratio = F.sum("severe").over(global_window) / F.sum("n").over(global_window)
    margin_of_error = Z_95 * sqrt(severe_ratio * (1 - severe_ratio) / col("n"))
    return group_counts.withColumns(
        {
            "severe_ratio": severe_ratio,
            "ci_low": greatest(severe_ratio - margin_of_error, lit(0.0)),
            "ci_high": least(severe_ratio + margin_of_error, lit(1.0)),
            "relative_risk": coalesce(
                try_divide(severe_ratio, overall_ratio), lit(1.0)
            ),
        }
    )
