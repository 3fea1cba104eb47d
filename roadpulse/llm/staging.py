"""Materialise intermediate DataFrames for the corpus operators."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from roadpulse.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_active_writers: Counter[SparkSession] = Counter()
_saved_cleanup_settings: dict[SparkSession, str] = {}


def materialise(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared scratch directory and clean up its upstream shuffle files.

    Spark would otherwise keep them until its next garbage collection, so a multi-step job would
    hold several shuffled copies of the corpus at once.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    with _lock:
        if not _active_writers[spark]:
            _saved_cleanup_settings[spark] = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        _active_writers[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                del _active_writers[spark]
                spark.conf.set(
                    _SHUFFLE_CLEANUP_CONF, _saved_cleanup_settings.pop(spark)
                )
