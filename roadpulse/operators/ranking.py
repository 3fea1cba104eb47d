"""Ranking, top-N and deduplication. Callers must pass a total order for deterministic results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, struct

from roadpulse.operators.running import with_running_total

Order = Sequence[Column | str]


def top_n(df: DataFrame, order_by: Order, n: int, rank_col: str = "rank") -> DataFrame:
    """Return the top ``n`` rows, rank column first. Each task emits only its local top ``n``."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias(rank_col), "*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, keep_ties: bool = False
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``rank``.

    Spark also applies the rank filter before the shuffle (``WindowGroupLimit``), so a skewed
    group shuffles at most ``n`` rows per task.
    """
    rank_expr = F.rank() if keep_ties else row_number()
    ranked = df.withColumn(
        "rank", rank_expr.over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col("rank") <= n)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order (``dropDuplicates`` keeps any)."""
    return top_per_group(df, keys, order_by, 1).drop("rank")


def most_frequent(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    weight: Column | int = 1,
) -> DataFrame:
    """Return the mode of ``value_cols`` per group, counting each row ``weight`` times.

    Null counts as a value, and ties resolve to the smallest value.
    """
    return (
        df.groupBy(*keys, *value_cols)
        .agg((-F.sum(lit(weight))).alias("_rarity"))
        .groupBy(*keys)
        .agg(F.min(struct("_rarity", *value_cols)).alias("_leader"))
        .select(*keys, *[f"_leader.{name}" for name in value_cols])
    )


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column], rank_col: str = "rank"
) -> DataFrame:
    """Add a 1-based global rank without moving all rows to a single partition."""
    running_counts = with_running_total(df, order_by, lit(1))
    return running_counts.select(
        *df.columns, (col("running") - col("tied") + 1).alias(rank_col)
    )
