"""Scalable exact medians and rank-based statistical tests.

The operators work on *value counts*: rows with a ``value``, its count ``n`` and grouping columns.
Pre-aggregating collapses duplicate values before the shuffle, and the result is ranked in range
partitions, so neither a hot value nor a skewed group is sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    posexplode,
    signum,
    sqrt,
    try_divide,
    when,
)

from roadpulse.functions.numbers import (
    chi_square_p_value,
    correlation_p_value,
    is_present,
)
from roadpulse.operators.running import with_running_total


def value_counts(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count each ``value`` of each ``measure`` in one scan. Null and NaN are skipped."""
    values = array(*[col(measure).cast("double") for measure in measures])
    return (
        df.select(*by, posexplode(values).alias("measure", "value"))
        .filter(is_present(col("value")))
        .groupBy("measure", *by, "value")
        .agg(count("*").alias("n"))
        .withColumn("measure", lit(list(measures))[col("measure")])
    )


def medians(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``n`` and the ``median`` per group, averaging the middle values if ``n`` is even."""
    twice_running = 2 * col("running")
    total = col("total")
    value = col("value")
    return (
        with_running_total(counts, [value], col("n"), by)
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n"),
            F.min(when(twice_running >= total, value)).alias("low"),
            F.min(when(twice_running > total, value)).alias("high"),
        )
        .select(*by, "n", ((col("low") + col("high")) / 2).alias("median"))
    )


def rank_sums(counts: DataFrame, level_col: str, by: Sequence[str]) -> DataFrame:
    """Rank values within each group, averaging tied ranks, and sum the ranks by ``level_col``.

    ``level_col`` should have low cardinality. Ranks are centred on zero to preserve precision at
    any row count. The result is the input to ``spearman`` and ``kruskal_wallis``.
    """
    n = col("n")
    rank = col("running") - (col("tied") + col("total")) / 2
    return (
        with_running_total(counts, [col("value")], n, by)
        .groupBy(*by, level_col)
        .agg(
            F.sum(n).alias("n"),
            F.sum(rank * n).alias("rank_sum"),
            F.sum(rank * rank * n).alias("square_sum"),
        )
    )


def spearman(rank_stats: DataFrame, level_col: str, by: Sequence[str]) -> DataFrame:
    """Compute Spearman's rho between value and level as ``statistic``, with sample size ``n``.

    ``statistic``, ``dof`` and ``p_value`` are null if either variable is constant.
    """
    n = col("n")
    group_window = Window.partitionBy(*by)
    level_rank = (
        F.sum(n).over(group_window.orderBy(level_col))
        - (n + F.sum(n).over(group_window)) / 2
    )
    rank = col("level_rank")
    rho = try_divide(
        F.sum(rank * col("rank_sum")),
        sqrt(F.sum(rank * rank * n) * F.sum("square_sum")),
    )
    statistic = col("statistic")
    return (
        rank_stats.withColumn("level_rank", level_rank)
        .groupBy(*by)
        .agg(F.sum(n).alias("n"), rho.alias("statistic"))
        .withColumn(
            "statistic",
            when(F.abs(statistic) > 1, signum(statistic)).otherwise(statistic),
        )
        .withColumn("dof", when(statistic.isNotNull(), n - 2))
        .withColumn("p_value", correlation_p_value(statistic, col("dof")))
    )


def kruskal_wallis(rank_stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the tie-corrected Kruskal-Wallis H as ``statistic``, with sample size ``n``.

    H is the between-level fraction of the rank variance, times ``n - 1``. ``statistic``, ``dof``
    and ``p_value`` are null unless there are at least two levels and two distinct values.
    """
    ss_between = F.sum(F.pow("rank_sum", 2) / col("n"))
    h = (F.sum("n") - 1) * try_divide(ss_between, F.sum("square_sum"))
    statistic = col("statistic")
    return (
        rank_stats.groupBy(*by)
        .agg(
            F.sum("n").alias("n"),
            when(count("*") > 1, h).alias("statistic"),
            (count("*") - 1).alias("dof"),
        )
        .withColumn("dof", when(statistic.isNotNull(), col("dof")))
        .withColumn("p_value", chi_square_p_value(statistic, col("dof")))
    )
