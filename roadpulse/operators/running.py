"""Cumulative aggregates that avoid moving all rows to a single partition.

Rows are split into blocks by sort key range. Each block is aggregated independently, and only one
summary row per block goes through the global window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, spark_partition_id

from roadpulse.functions.times import floor_to_multiple
from roadpulse.scratch import checkpoint

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def with_running_total(
    df: DataFrame,
    order_by: Sequence[Column],
    weight: Column,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add three sums of ``weight`` within each group. ``group_cols`` must not contain nulls.

    ``running`` sums up to the current row and its ties, ``tied`` sums only the current row and its
    ties, and ``total`` sums the whole group. Tied rows land in the same partition, so
    pre-aggregate duplicate values to avoid skew.
    """
    # Range partition boundaries are sampled, so checkpoint to keep them stable across reuse.
    blocks = checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_block", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        blocks.groupBy(*group_cols, "_block")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *group_cols,
            "_block",
            (
                F.sum("_weight").over(group_window.orderBy("_block")) - col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    block_window = Window.partitionBy(*group_cols, "_block").orderBy(*order_by)
    tie_window = block_window.rangeBetween(Window.currentRow, Window.currentRow)
    return (
        blocks.withColumns(
            {
                "running": F.sum(weight).over(block_window),
                "tied": F.sum(weight).over(tie_window),
            }
        )
        .join(offsets, [*group_cols, "_block"])
        .withColumn("running", col("running") + col("_offset"))
        .drop("_block", "_offset")
    )


def with_preceding_max(
    df: DataFrame, order_col: str, value_col: str, output_col: str, block_span: int
) -> DataFrame:
    """Add the max of ``value_col`` over preceding rows. ``order_col`` must be a unique integer."""
    blocks = df.withColumn("_block", floor_to_multiple(col(order_col), block_span))
    global_window = Window.orderBy("_block").rowsBetween(*_PRECEDING_ROWS)
    preceding_maxima = (
        blocks.groupBy("_block")
        .agg(F.max(value_col).alias("_peak"))
        .select("_block", F.max("_peak").over(global_window).alias("_carried"))
    )
    block_window = (
        Window.partitionBy("_block").orderBy(order_col).rowsBetween(*_PRECEDING_ROWS)
    )
    return (
        blocks.withColumn(output_col, F.max(value_col).over(block_window))
        .join(preceding_maxima, "_block")
        .withColumn(output_col, greatest(output_col, "_carried"))
        .drop("_block", "_carried")
    )
