"""Daily batch pipeline that builds every table, view and model from one delivery.

Tasks are idempotent: each overwrites or upserts its outputs, so a run interrupted at any point can
be retried. Schedule the pipeline to run once a day.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roadpulse.functions.times import utc_now
from roadpulse.plans.daily.tasks import DONE, Task, exclusive_run, run_tasks
from roadpulse.plans.forecast.forecasting import run_forecast
from roadpulse.plans.hotspots.clusters import run_cluster_hotspots
from roadpulse.plans.ingest import catalog
from roadpulse.plans.ingest.cleaning import run_cleaning
from roadpulse.plans.raw_reports import counting, publishing
from roadpulse.plans.rules.mining import run_severe_rules
from roadpulse.plans.severity.training import run_severity_training
from roadpulse.plans.statistics.hypotheses import run_stats_tests
from roadpulse.session import run_concurrently
from roadpulse.sources import layouts
from roadpulse.sources.datasets import create_literal_df
from roadpulse.sources.delivery import Delivery
from roadpulse.sources.run_log import logged_run
from roadpulse.sources.warehouse import Warehouse


def run_daily_batch(
    delivery: Delivery, warehouse: Warehouse, database: str = catalog.DATABASE
) -> DataFrame:
    """Land the delivery, run all tasks, and return their results.

    Task results are written last, even if a task failed, and act as the run's completion marker.
    """
    runs_table = warehouse[layouts.BATCH_RUNS]
    with exclusive_run(warehouse), logged_run(warehouse, "daily_batch") as run:
        run.params(input=delivery.source)
        _, records = run_concurrently(
            warehouse.spark,
            lambda: delivery.land(warehouse),
            lambda: counting.materialize_report_fields(delivery.records),
        )
        tasks = [
            *_build_archive_tasks(delivery, warehouse, database),
            *_build_report_tasks(records, warehouse),
        ]
        results = map(asdict, run_tasks(warehouse.spark, tasks))
        results_df = create_literal_df(
            warehouse.spark, results, layouts.BATCH_RUNS.schema
        )
        runs_table.replace_partitions(
            results_df.withColumns({"run_id": lit(run.id), "ended_at": utc_now()})
        )
    return runs_table.read_partitions([run.id])


def require_tasks_succeeded(results_df: DataFrame) -> None:
    unfinished = (
        results_df.filter(col("status") != DONE).select("task", "error").collect()
    )
    if unfinished:
        raise RuntimeError(f"the daily batch did not finish: {dict(unfinished)}")


def daily_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily batch on the raw input lines and return each task's status and row count."""
    delivery = Delivery.from_data_folder(spark, data_dir)
    with catalog.temporary_database(spark) as database:
        results_df = run_daily_batch(delivery, Warehouse.scratch(spark), database)
    return results_df.select("task", "status", "row_count")


def _build_report_tasks(records: DataFrame, warehouse: Warehouse) -> list[Task]:
    reports_dir = warehouse.path(publishing.REPORTS_FOLDER)

    def write_state_hour_counts() -> int:
        output_dir = f"{reports_dir}/{counting.STATE_HOUR_FOLDER}"
        return counting.run_state_hour_counts(records, output_dir).rows.count()

    def write_severity_stats() -> int:
        return counting.run_severity_stats(
            records, reports_dir, counting.GROUPINGS
        ).rows.count()

    def write_top_streets() -> int:
        output_dir = f"{reports_dir}/{counting.TOP_STREETS_FOLDER}"
        return counting.run_top_streets(records, output_dir).rows.count()

    def publish_views() -> int:
        publishing.run_publishing(reports_dir, warehouse)
        return publishing.published_rows(warehouse).count()

    tasks = [
        Task("state_hour_counts", write_state_hour_counts),
        Task("severity_stats", write_severity_stats),
        Task("top_dangerous_streets", write_top_streets),
    ]
    return [
        *tasks,
        Task("publish_batch_views", publish_views, tuple(task.name for task in tasks)),
    ]


def _build_archive_tasks(
    delivery: Delivery, warehouse: Warehouse, database: str
) -> list[Task]:
    def build_task(name: str, job: Callable[[DataFrame], int | None]) -> Task:
        return Task(
            name, lambda: job(warehouse[layouts.ARCHIVE].read()), ("ingest_clean",)
        )

    def cluster_hotspots(accidents: DataFrame) -> None:
        run_cluster_hotspots(accidents, warehouse)

    def train_severity_model(accidents: DataFrame) -> int:
        run_severity_training(accidents, warehouse)
        return accidents.count()

    def register_tables() -> int:
        catalog.register_tables(warehouse, database)
        return catalog.count_table_rows(warehouse.spark, database).count()

    return [
        Task(
            "ingest_clean",
            lambda: run_cleaning(delivery, warehouse).counts["curated_rows"],
        ),
        build_task("hotspots_kmeans", cluster_hotspots),
        build_task("severity_tree", train_severity_model),
        build_task("daily_forecast", lambda df: run_forecast(df, warehouse).count()),
        build_task("stats_tests", lambda df: run_stats_tests(df, warehouse).count()),
        build_task("severe_rules", lambda df: run_severe_rules(df, warehouse).count()),
        Task("register_accident_tables", register_tables, ("ingest_clean",)),
    ]
