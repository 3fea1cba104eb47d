"""Per-state risk metrics over one-minute tumbling windows.

Lateness depends only on each record's event time and arrival time, and batches can arrive in any
order, so a watermark cannot determine when a window is complete. Each micro-batch is therefore
aggregated independently and merged into the stored windows, without using Spark's state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, rint
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.severity import HIGH_RISK_SCORE
from roadpulse.functions.times import floor_time, interval_seconds, utc_now
from roadpulse.sources import layouts
from roadpulse.sources.warehouse import Warehouse
from roadpulse.streaming.runner import for_each_batch

WINDOW_SECONDS = 60
ALLOWED_LATENESS_SECONDS = 120

_COUNTERS = ("events", "risk_tenths", "high_risk_events")
_MAX_AGG_COLUMNS = ("max_risk", "updated_at")


def aggregate_risk_windows(
    scored: DataFrame, threshold: float = HIGH_RISK_SCORE
) -> DataFrame:
    """Aggregate risk metrics by state and one-minute event-time window.

    Events that arrive two minutes or more after their window ends are dropped.
    """
    window_start = floor_time(col("event_time"), WINDOW_SECONDS)
    risk = col("risk_score")
    totals = (
        scored.filter(
            col("arrived_at")
            < window_start + interval_seconds(WINDOW_SECONDS + ALLOWED_LATENESS_SECONDS)
        )
        .groupBy("state", window_start.alias("window_start"))
        .agg(
            count("*").alias("events"),
            # Sum integer tenths so the result does not depend on summation order.
            F.sum(rint(risk * 10).cast("bigint")).alias("risk_tenths"),
            F.max(risk).alias("max_risk"),
            count_if(risk >= threshold).alias("high_risk_events"),
        )
        .withColumn(
            "window_end", col("window_start") + interval_seconds(WINDOW_SECONDS)
        )
        .withColumn("window_date", col("window_start").cast("date"))
    )
    return _with_avg_risk(totals)


def merge_windows(
    scored: DataFrame,
    warehouse: Warehouse,
    batch_id: int,
    threshold: float = HIGH_RISK_SCORE,
) -> None:
    """Merge a micro-batch into the stored windows idempotently."""
    updates = aggregate_risk_windows(scored, threshold).withColumn(
        "updated_at", utc_now()
    )
    warehouse[layouts.LIVE_WINDOWS].add_batch(
        updates, _COUNTERS, batch_id, _MAX_AGG_COLUMNS
    )


def read_windows(warehouse: Warehouse) -> DataFrame:
    return _with_avg_risk(warehouse[layouts.LIVE_WINDOWS].read())


def start_windows(
    scored: DataFrame,
    warehouse: Warehouse,
    threshold: float = HIGH_RISK_SCORE,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert changed windows after each micro-batch, so open windows are also visible."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        merge_windows(batch, warehouse, batch_id, threshold)

    projected = scored.select("state", "event_time", "arrived_at", "risk_score")
    return for_each_batch(
        projected, process_batch, warehouse, "live_windows", trigger_interval
    )


def _with_avg_risk(totals: DataFrame) -> DataFrame:
    return totals.withColumn("avg_risk", col("risk_tenths") / col("events") / 10)
