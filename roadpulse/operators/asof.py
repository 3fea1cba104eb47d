"""As-of join: match each row to the latest fact for its key at or before its timestamp."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, lit, sequence, struct

from roadpulse.functions.times import MICROS_PER_SECOND, epoch_micros, floor_to_multiple


def asof_join(
    df: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    row_time: str,
    fact_time: str,
    tie_break: str,
    max_age_seconds: int,
    name: str = "fact",
    slot_seconds: int = 120,
) -> DataFrame:
    """Add a struct column ``name`` with each row's matching fact, or null if there is no match.

    The match is the latest fact with the same join key that is at or before the row's timestamp
    and less than ``max_age_seconds`` older. Timestamp ties go to the highest ``tie_break``.

    To avoid a range join, rows and facts are unioned into a timeline with one entry per key and
    timestamp, and a running maximum forward-fills the latest fact. The timeline is partitioned
    into time slots to spread skewed keys across tasks; each slot's last fact is replicated to the
    start of the few later slots in which it can still match.
    """
    slot_micros = slot_seconds * MICROS_PER_SECOND
    max_age_micros = max_age_seconds * MICROS_PER_SECOND
    ts, fact = col("_at"), col(name)
    payload_cols = [
        column
        for column in facts.columns
        if column not in (*keys, fact_time, tie_break)
    ]
    fact_timeline = facts.select(
        *keys,
        epoch_micros(col(fact_time)).alias("_at"),
        struct(fact_time, tie_break, *payload_cols).alias(name),
    )
    later_slots = sequence(
        ts + slot_micros,
        ts + math.ceil(max_age_micros / slot_micros) * slot_micros,
        lit(slot_micros),
    )
    replicated_facts = (
        fact_timeline.groupBy(*keys, floor_to_multiple(ts, slot_micros).alias("_at"))
        .agg(F.max(fact).alias(name))
        .withColumn("_at", explode(later_slots))
    )
    timestamped_df = df.withColumn("_at", epoch_micros(col(row_time)))
    lookup_keys = timestamped_df.select(*keys, "_at", lit(True).alias("_asked"))
    slot_window = Window.partitionBy(*keys, floor_to_multiple(ts, slot_micros)).orderBy(
        ts
    )
    matched_facts = (
        fact_timeline.unionByName(replicated_facts)
        .unionByName(lookup_keys, allowMissingColumns=True)
        .groupBy(*keys, "_at")
        .agg(F.max(fact).alias(name), bool_or("_asked").alias("_asked"))
        .withColumn(name, F.max(fact).over(slot_window))
        .filter(col("_asked") & (ts - epoch_micros(fact[fact_time]) < max_age_micros))
    )
    return timestamped_df.join(matched_facts, [*keys, "_at"], "left").select(
        *df.columns, name
    )
