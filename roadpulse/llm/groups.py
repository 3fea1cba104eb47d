"""Aggregation and join helpers for skewed data, where one key may hold a third of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from roadpulse.llm.staging import materialise
from roadpulse.operators.joins import salted_join


def aggregate_groups(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, with the row count in ``group_rows``."""
    return df.groupBy(*keys).agg(count("*").alias("group_rows"), *aggregates)


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Materialise the ``aggregate_groups`` result for keys with more than one row."""
    return materialise(
        aggregate_groups(df, keys, *aggregates).filter(col("group_rows") > 1)
    )


def join_groups(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str | Column],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join rows to their ``aggregate_groups`` result, salting skewed keys by ``salt_columns``.

    The salt also includes the source partition id, which is stable across retries, to spread rows
    with equal ``salt_columns``. Unless ``sizes`` supplies ``group_rows``, ``groups`` is read twice
    and should be materialised.
    """
    salt_columns = [*salt_columns, spark_partition_id()]
    return salted_join(
        df, groups, keys, salt_columns, how, groups if sizes is None else sizes
    )


def assign_tiles(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    id_column: str,
    block_rows: int,
) -> DataFrame:
    """Replicate rows into size-bounded tiles so that every pair in a group shares a tile.

    Rows are hashed on the unique ``id_column`` into a ``block`` of about ``block_rows`` rows.
    A tile is identified by the keys and its two blocks, ``low`` and ``high``, which may be equal.
    """
    num_blocks = ceil(col("group_rows") / block_rows)
    return (
        join_groups(df, groups, keys, [id_column])
        .withColumn("block", pmod(xxhash64(lit("block"), id_column), num_blocks))
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("other", "group_rows")
    )
