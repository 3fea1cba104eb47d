"""A single job that scores the live topic, expires old events and refreshes the live panel.

The job uses the latest arrival time seen so far as the current time, so replaying a recorded topic
produces the same tables and views as a live run, regardless of micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadpulse.models.features import Scorer
from roadpulse.plans.serving.live import run_live_panel
from roadpulse.plans.severity.scoring import load_deployed_tree
from roadpulse.scratch import cached
from roadpulse.session import run_concurrently
from roadpulse.sources import layouts
from roadpulse.sources.datasets import stream_dataset
from roadpulse.sources.messages import get_latest_arrival_time
from roadpulse.sources.warehouse import Warehouse
from roadpulse.streaming.event_store import score_messages, to_event_store_rows
from roadpulse.streaming.retention import MAX_AGE_HOURS, advance_clock, store_and_expire
from roadpulse.streaming.runner import for_each_batch, await_queries
from roadpulse.streaming.windows import merge_windows


def start_live_panel(
    messages_df: DataFrame,
    scorer: Scorer,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    max_age_hours: int = MAX_AGE_HOURS,
) -> StreamingQuery:
    """Start the live panel job.

    It writes the event and window tables, so run it instead of ``start_live_risk``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        now = advance_clock(warehouse, get_latest_arrival_time(batch_df))
        with cached(score_messages(batch_df, scorer)) as scored_df:
            events_df = to_event_store_rows(scored_df)
            run_concurrently(
                warehouse.spark,
                lambda: store_and_expire(
                    events_df, warehouse, batch_id, now, max_age_hours
                ),
                lambda: merge_windows(scored_df, warehouse, batch_id),
            )
        run_live_panel(warehouse, now)

    return for_each_batch(
        messages_df, process_batch, warehouse, "live_panel", trigger_interval
    )


def read_panel_events(warehouse: Warehouse) -> DataFrame:
    """Read the stored events with their ``map_rank``, which is null for events not on the map."""
    live_map_df = (
        warehouse[layouts.LIVE_MAP].read().withColumnRenamed("rank", "map_rank")
    )
    events_df = warehouse[layouts.LIVE_EVENTS].read().select(*live_map_df.columns[1:])
    return events_df.join(
        live_map_df.select("message_id", "map_rank"), "message_id", "left"
    )


def live_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live panel job and return the retained events with their live map ranks."""
    warehouse = Warehouse.scratch(spark)
    messages_df = stream_dataset(spark, data_dir, "live_messages")
    await_queries(
        start_live_panel(messages_df, load_deployed_tree(spark, data_dir), warehouse)
    )
    return read_panel_events(warehouse)
