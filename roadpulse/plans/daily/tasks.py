"""Run a small DAG of Spark jobs in dependency order, one run per warehouse at a time."""

from __future__ import annotations

import logging
import textwrap
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from roadpulse.sources.files import Location
from roadpulse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

DONE = "done"
FAILED = "failed"
SKIPPED = "skipped"

_RELEASED = "released"


class RunInProgress(RuntimeError):
    """Another run is writing to the same warehouse."""


@dataclass(frozen=True)
class Task:
    """A pipeline task. ``work`` must be idempotent and return a row count or None."""

    name: str
    work: Callable[[], int | None]
    after: tuple[str, ...] = ()


@dataclass(frozen=True)
class TaskResult:
    task: str
    status: str
    row_count: int | None = None
    attempts: int = 0
    error: str | None = None


def run_tasks(
    spark: SparkSession,
    tasks: Sequence[Task],
    max_concurrency: int = 4,
    retries: int = 1,
) -> list[TaskResult]:
    """Run ``tasks``, which must be in topological order. A failure skips only downstream tasks."""
    semaphore = threading.Semaphore(max_concurrency)

    def run_with_retries(task: Task, dependencies: list[Future]) -> TaskResult:
        if any(future.result().status != DONE for future in dependencies):
            return TaskResult(task.name, SKIPPED)
        with semaphore:
            for attempt in range(1, retries + 2):
                try:
                    return TaskResult(task.name, DONE, task.work(), attempt)
                except Exception as error:
                    logger.exception("attempt %d of %s failed", attempt, task.name)
                    summary = textwrap.shorten(f"{type(error).__name__}: {error}", 500)
                    failure = TaskResult(task.name, FAILED, None, attempt, summary)
        return failure

    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(len(tasks)) as pool:
        for task in tasks:
            dependencies = [futures[name] for name in task.after]
            thread_target = inheritable_thread_target(spark)(run_with_retries)
            futures[task.name] = pool.submit(thread_target, task, dependencies)
    return [future.result() for future in futures.values()]


@contextmanager
def exclusive_run(warehouse: Warehouse, lease_seconds: float = 300) -> Iterator[None]:
    """Hold an exclusive warehouse lease, or raise ``RunInProgress`` if another run is active.

    Each run periodically renews its own lease file. A crashed run's lease expires, so stale
    locks need no manual cleanup. Two runs that start simultaneously both abort.
    """
    spark = warehouse.spark
    lease_dir = warehouse.path("runs", "leases")
    lease = Location(spark, f"{lease_dir}/{uuid.uuid4().hex}")
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(lease_seconds / 4):
            lease.write_text("held")

    lease.write_text("held")
    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        for name, renewed_at in Location(spark, lease_dir).children().items():
            may_conflict = (
                name != lease.name and time.time() - renewed_at < lease_seconds
            )
            if (
                may_conflict
                and Location(spark, f"{lease_dir}/{name}").read_text() != _RELEASED
            ):
                raise RunInProgress(f"{lease_dir}/{name} is held by another run")
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        lease.write_text(_RELEASED)
