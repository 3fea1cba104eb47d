"""Merge stored and incoming rows by key, using null-safe equality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, when

from roadpulse.operators.joins import null_safe_join


def keep_stored_values(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the incoming rows, preserving the stored values of ``columns`` for existing keys."""
    if not columns:
        return incoming
    stored_values = stored.select(*keys, struct(*columns).alias("_stored"))
    resolved_values = coalesce("_stored", struct(*columns))
    joined = null_safe_join(incoming, stored_values, keys, "left")
    return joined.withColumns({name: resolved_values[name] for name in columns}).select(
        *incoming.columns
    )


def merge_counters_idempotently(
    stored: DataFrame,
    incoming: DataFrame,
    counter_cols: Sequence[str],
    batch_id: int,
    max_value_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a batch's counters to the stored rows, using all non-aggregated columns as the key.

    ``max_value_cols`` keep the larger value. Each row's ``batch_id`` records the last batch applied
    to it, so a replayed batch changes only the rows it has not already updated.
    """
    keys = [
        name
        for name in stored.columns
        if name not in (*counter_cols, *max_value_cols, "batch_id")
    ]
    is_new = col("_is_new")
    already_applied = bool_or(~is_new & (col("batch_id") >= batch_id))
    counter_sums = [
        when(already_applied, F.sum(when(~is_new, col(name))))
        .otherwise(F.sum(name))
        .alias(name)
        for name in counter_cols
    ]
    return (
        stored.withColumn("_is_new", lit(False))
        .unionByName(incoming.withColumn("_is_new", lit(True)))
        .groupBy(*keys)
        .agg(
            *counter_sums,
            *[F.max(name).alias(name) for name in (*max_value_cols, "batch_id")],
        )
    )
