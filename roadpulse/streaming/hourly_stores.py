"""Streaming appends with small-file compaction for tables partitioned by hour."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from roadpulse.sources.table import Table

OPEN_HOURS = 2


def append_by_hour(
    table: Table, df: DataFrame, merge: Callable[[DataFrame], DataFrame] = lambda df: df
) -> None:
    """Append materialized rows and compact fragmented partitions, applying ``merge`` to their rows.

    An active partition is compacted whenever it has too many files. When a new hour is added, all
    but the latest ``OPEN_HOURS`` are considered closed and compacted as far as their size allows.
    """
    partitions = table.partitions_of(df)
    if not partitions:
        return
    has_new_partition = table.exists() and not all(
        table.has_partition(*partition) for partition in partitions
    )
    table.append(df)
    table.compact(partitions, merge=merge)
    if has_new_partition:
        closed_partitions = [(hour,) for hour in table.stored_labels()[:-OPEN_HOURS]]
        table.compact(closed_partitions, spare_files=1, merge=merge)
