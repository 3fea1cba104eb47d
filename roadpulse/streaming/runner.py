"""Helpers to start streaming queries and await their termination."""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadpulse.sources.warehouse import Warehouse

_POLL_SECONDS = 1


def start(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    name: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a query checkpointed under ``name`` in the warehouse.

    With a ``trigger_interval`` such as "5 seconds", the query runs until stopped. Otherwise it
    processes all available data and terminates.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    # Query names must be unique within a session, even if it serves several warehouses.
    return (
        writer.queryName(f"{name}_{zlib.crc32(warehouse.root.encode()):08x}")
        .option("checkpointLocation", warehouse.path("checkpoints", name))
        .trigger(**trigger)
        .start()
    )


def for_each_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` for each micro-batch.

    The handler must be idempotent because a restart can replay the last batch with the same id.
    """
    return start(
        stream.writeStream.foreachBatch(batch_handler),
        warehouse,
        name,
        trigger_interval,
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. On the first failure, stop the others and re-raise."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()
