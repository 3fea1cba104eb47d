import time
from unittest.mock import Mock

import pytest

from roadpulse.plans.daily import full_cycle
from roadpulse.plans.daily.batch import daily_batch_run
from roadpulse.plans.daily.full_cycle import platform_end_to_end
from roadpulse.plans.daily.tasks import RunInProgress, Task, exclusive_run, run_tasks
from roadpulse.plans.replay.events import run_replay_once
from roadpulse.schemas import WEATHER_READINGS_SCHEMA
from roadpulse.sources import layouts
from roadpulse.sources.files import Location
from roadpulse.sources.messages import parse_valid_events
from roadpulse.sources.topics import FolderTopic
from roadpulse.sources.warehouse import Warehouse
from tests.builders import make_csv_line, make_delivery, make_df, write_tables
from tests.compare import collect_sorted_rows, run_sql


def test_failed_task_is_retried_once_and_only_downstream_tasks_are_skipped(spark):
    slow_task = Mock(side_effect=lambda: time.sleep(0.2) or slow_task.finish())
    tasks = [
        Task("slow", slow_task),
        Task("broken", Mock(side_effect=OSError)),
        Task("flaky", Mock(side_effect=[OSError, 7])),
        Task("after_slow", lambda: slow_task.finish.assert_called(), ("slow", "flaky")),
        Task("after_broken", Mock(), ("broken", "slow")),
        Task("after_skipped", Mock(), ("after_broken",)),
    ]
    outcomes = run_tasks(spark, tasks)
    assert {
        outcome.task: (outcome.status, outcome.attempts) for outcome in outcomes
    } == {
        "slow": ("done", 1),
        "broken": ("failed", 2),
        "flaky": ("done", 2),
        "after_slow": ("done", 1),
        "after_broken": ("skipped", 0),
        "after_skipped": ("skipped", 0),
    }


def test_rejects_concurrent_runs_on_same_warehouse(warehouse):
    for _ in range(2):
        with exclusive_run(warehouse), pytest.raises(RunInProgress), exclusive_run(
            warehouse
        ):
            pass


def test_stale_lease_expires(spark, warehouse):
    Location(spark, warehouse.path("runs", "leases", "dead")).write_text("held")
    with pytest.raises(RunInProgress), exclusive_run(warehouse):
        pass
    time.sleep(0.3)
    with exclusive_run(warehouse, lease_seconds=0.2):
        pass


def test_full_cycle_populates_all_stores_and_is_idempotent(
    spark, sample_dir, warehouse, tmp_path, monkeypatch
):
    def count_rows(query_name, data_dir=sample_dir):
        return run_sql(data_dir, "FROM {{" + query_name + "}}").num_rows

    monkeypatch.setattr(Warehouse, "scratch", lambda _: warehouse)
    store_counts = collect_sorted_rows(
        platform_end_to_end(spark, sample_dir), "store", "row_count"
    )
    outcomes = daily_batch_run(spark, sample_dir)
    # The batch layer was just rerun, so reuse its results for the second cycle.
    batch_runs = warehouse[layouts.BATCH_RUNS].read()
    monkeypatch.setattr(full_cycle, "run_daily_batch", lambda *_: batch_runs)
    assert (
        collect_sorted_rows(
            platform_end_to_end(spark, sample_dir), "store", "row_count"
        )
        == store_counts
    )
    assert all(dict(store_counts).values())
    last_day_sql = """
        FROM {{replay_events}} QUALIFY event_time >= max(event_time) OVER () - INTERVAL 1 DAY
    """
    assert (
        dict(store_counts)["live/events"] == run_sql(sample_dir, last_day_sql).num_rows
    )
    assert dict(store_counts)["views/risk_answers"] == count_rows("risk_check")

    cleaned_rows = run_sql(sample_dir, "FROM {{ingest_clean}}").to_pylist()
    cleaned_dir = write_tables(tmp_path, accidents=cleaned_rows)
    report_tasks = ("state_hour_counts", "severity_stats", "top_dangerous_streets")
    raw_input_tasks = (*report_tasks, "publish_batch_views")
    assert dict(
        collect_sorted_rows(outcomes.filter("status = 'done'"), "task", "row_count")
    ) == {
        **{task: count_rows(task) for task in (*raw_input_tasks, "ingest_clean")},
        **{
            task: count_rows(task, cleaned_dir)
            for task in ("register_accident_tables", "severe_rules")
        },
        "severity_tree": count_rows("ingest_clean"),
        "hotspots_kmeans": None,
        "daily_forecast": 25,
        "stats_tests": 4,
    }


def test_each_delivery_is_published_once_with_unique_message_ids(spark, warehouse):
    class PartiallyFailingTopic(FolderTopic):
        def publish(self, messages):
            super().publish(messages.orderBy("message_id").limit(1))
            raise OSError

    first_delivery, second_delivery = (
        make_delivery(spark, *[make_csv_line(id=event_id) for event_id in event_ids])
        for event_ids in ("ab", "cd")
    )
    topic = FolderTopic(warehouse.path("topic"))
    readings = make_df(spark, WEATHER_READINGS_SCHEMA, [])
    with pytest.raises(OSError):
        run_replay_once(
            first_delivery, PartiallyFailingTopic(topic.path), readings, warehouse
        )
    for delivery in (second_delivery, first_delivery, second_delivery):
        run_replay_once(delivery, topic, readings, warehouse)
    assert collect_sorted_rows(
        parse_valid_events(topic.read(spark)), "message_id", "id"
    ) == list(enumerate("abcd"))
