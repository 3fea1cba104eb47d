"""Per-state severity metrics across the archive and the live stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, inline, length, lit, struct
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.severity import is_severe, is_valid_severity
from roadpulse.operators.joins import anti_join, filter_new_rows
from roadpulse.operators.ranking import first_per_key
from roadpulse.operators.totals import with_ratios
from roadpulse.scratch import cached, checkpoint
from roadpulse.session import run_concurrently
from roadpulse.sources import layouts
from roadpulse.sources.buckets import IdIndex
from roadpulse.sources.datasets import read_dataset, stream_dataset
from roadpulse.sources.messages import ARRIVAL_ORDER, parse_valid_events
from roadpulse.sources.warehouse import Warehouse
from roadpulse.streaming.runner import for_each_batch, await_queries

_COUNTERS = ("batch_accidents", "live_accidents", "severity_sum", "severe")


def start_state_totals(
    messages: DataFrame,
    archive: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain per-state totals, deduplicated by accident id.

    The archived record takes precedence; otherwise the earliest live event is counted. An event
    with an earlier arrival time replaces the counted one, regardless of which batch contains it.

    On startup, the view is rebuilt from the archive plus the live accidents not yet archived, so
    a restart after the daily batch does not double-count newly archived accidents. The archive is
    read only at startup; micro-batches look up their ids in an index.
    """
    view = warehouse[layouts.STATE_TOTALS]
    history = warehouse[layouts.LIVE_ACCIDENTS]
    archive_index = IdIndex(warehouse[layouts.ARCHIVED_IDS])
    live_index = IdIndex(history)
    archived = archive.select("id", "state", "severity")

    def rebuild_view() -> None:
        with cached(first_per_key(history.read(), ["id"], ARRIVAL_ORDER)) as live:
            combined = archived.unionByName(
                filter_new_rows(live, archived, ["id"]), allowMissingColumns=True
            )
            view.replace(_aggregate_totals(combined.withColumn("sign", lit(1))))

    history.recover()
    if not live_index.buckets.are_filled():
        live_index.buckets.fill(history.read())
    run_concurrently(
        warehouse.spark, rebuild_view, lambda: archive_index.buckets.fill(archived)
    )
    last_stored_batch_id = history.read().agg(F.max("batch_id")).first()[0]

    def process_batch(events: DataFrame, batch_id: int) -> None:
        with cached(first_per_key(events, ["id"], ARRIVAL_ORDER)) as deduplicated:
            unarchived = anti_join(
                deduplicated, archive_index.look_up(deduplicated), ["id"]
            )
            deltas = checkpoint(
                _compute_signed_deltas(
                    unarchived, live_index.look_up(deduplicated), batch_id
                )
            )
        live_index.add(deltas.filter("sign = 1"))
        if batch_id == last_stored_batch_id:
            # Replayed batch: the view already includes any rows stored before the restart.
            rebuild_view()
        else:
            view.add_batch(_aggregate_totals(deltas), _COUNTERS, batch_id)

    events = (
        parse_valid_events(messages, "id", "state", "severity_actual")
        .filter(
            col("id").isNotNull()
            & (length("state") == 2)
            & is_valid_severity("severity_actual")
        )
        .select(*ARRIVAL_ORDER, "id", "state", col("severity_actual").alias("severity"))
    )
    return for_each_batch(
        events, process_batch, warehouse, "state_totals", trigger_interval
    )


def state_figures(warehouse: Warehouse) -> DataFrame:
    totals = warehouse[layouts.STATE_TOTALS].read()
    combined = totals.withColumn(
        "accidents", col("batch_accidents") + col("live_accidents")
    )
    return with_ratios(combined.filter("accidents > 0")).select(
        "state", "batch_accidents", "live_accidents", "avg_severity", "severe_ratio"
    )


def batch_plus_live_state_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-state severity metrics for archived and live accidents combined."""
    warehouse = Warehouse.scratch(spark)
    messages = stream_dataset(spark, data_dir, "live_messages")
    await_queries(
        start_state_totals(
            messages, read_dataset(spark, data_dir, "accidents"), warehouse
        )
    )
    return state_figures(warehouse)


def _compute_signed_deltas(
    new_events: DataFrame, stored_events: DataFrame, batch_id: int
) -> DataFrame:
    """Return newly counted events (``sign`` 1) and retractions of those they replace (-1)."""
    record = struct(*ARRIVAL_ORDER, "state", "severity")
    existing_record = col("rival")
    earliest_stored = stored_events.groupBy("id").agg(F.min(record).alias("rival"))
    deltas = array(
        record.withField("sign", lit(1)), existing_record.withField("sign", lit(-1))
    )
    return (
        new_events.join(earliest_stored, "id", "left")
        .filter(existing_record.isNull() | (record < existing_record))
        .select("id", inline(array_compact(deltas)), lit(batch_id).alias("batch_id"))
    )


def _aggregate_totals(accidents: DataFrame) -> DataFrame:
    """Sum the counters by state, weighted by ``sign``. Rows with a ``batch_id`` count as live."""
    is_live = col("batch_id").isNotNull()
    measures = (~is_live, is_live, col("severity"), is_severe())
    sums = [F.sum(col("sign") * measure.cast("int")) for measure in measures]
    return accidents.groupBy("state").agg(
        *[total.alias(name) for total, name in zip(sums, _COUNTERS)],
        F.max("batch_id").alias("batch_id"),
    )
