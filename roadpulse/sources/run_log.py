"""Run tracking (parameters, metrics and artifacts) and the model registry."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import Any

from pyspark.sql.functions import col

from roadpulse.sources import layouts
from roadpulse.sources.datasets import create_literal_df
from roadpulse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


class Run:
    """Log entries for a single job run, buffered in memory until the run ends."""

    def __init__(self, job: str):
        self.job = job
        self.id = f"{_utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        self.entries: list[dict[str, Any]] = []

    def params(self, **values: Any) -> None:
        for key, value in values.items():
            self._add("param", key, text=str(value))

    def metrics(self, step: int | None = None, **values: float | None) -> None:
        logger.info("%s%s: %s", self.job, "" if step is None else f" at {step}", values)
        for key, value in values.items():
            self._add(
                "metric", key, step=step, value=None if value is None else float(value)
            )

    def artifact(self, name: str, content: Any) -> None:
        self._add("artifact", name, text=json.dumps(content, default=str))

    def tag(self, key: str, text: str) -> None:
        self._add("tag", key, text=text)

    def _add(self, kind: str, key: str, **fields: Any) -> None:
        entry = {
            "run_id": self.id,
            "job": self.job,
            "kind": kind,
            "key": key,
            "logged_at": _utc_now(),
        }
        self.entries.append(entry | fields)


@contextmanager
def logged_run(warehouse: Warehouse, job: str) -> Iterator[Run]:
    """Yield a run and write it to the run log on exit. A failed write only logs a warning."""
    run = Run(job)
    status = "failed"
    try:
        yield run
        status = "finished"
    finally:
        run.tag("status", status)
        try:
            entries_df = create_literal_df(
                warehouse.spark, run.entries, layouts.RUN_LOG.schema
            )
            warehouse[layouts.RUN_LOG].replace_partitions(entries_df)
        except Exception as error:
            logger.warning(
                "run log not written (%s): %s", type(error).__name__, run.entries
            )


def register_model(
    warehouse: Warehouse,
    run: Run,
    name: str,
    path: str,
    params: Mapping[str, Any],
    metrics: Mapping[str, float | None],
    **details: Any,
) -> None:
    """Register the model at ``path`` as the current version of ``name`` and log it to the run."""
    run.params(**params)
    run.metrics(**metrics)
    run.tag("model_path", path)
    record = {
        "name": name,
        "path": path,
        "run_id": run.id,
        "trained_at": _utc_now(),
        "params": {key: str(value) for key, value in params.items()},
        "metrics": dict(metrics),
        **details,
    }
    # The table is partitioned by name, so jobs can register different models concurrently.
    warehouse[layouts.MODELS].replace_partitions(
        create_literal_df(warehouse.spark, [record], layouts.MODELS.schema)
    )


def get_current_model_path(warehouse: Warehouse, name: str) -> str:
    record = (
        warehouse[layouts.MODELS]
        .read()
        .filter(col("name") == name)
        .select("path")
        .first()
    )
    if record is None:
        raise LookupError(f"no model named {name} has been trained in {warehouse.root}")
    return record["path"]
