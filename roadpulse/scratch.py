"""Checkpointing and materialization of intermediate results that survive executor loss.

Results are written to the shared directory configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from roadpulse.sources.files import Location

_SETUP_LOCK = threading.Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _local_folder(spark))
    return configured_dir or sc.getCheckpointDir()


def _local_folder(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    folder = f"file://{tempfile.mkdtemp(prefix='roadpulse-')}"
    _remove_at_exit(Location(spark, folder))
    return folder


def _remove_at_exit(temp_folder: Location) -> None:
    temp_folder.file_system.deleteOnExit(temp_folder.hadoop_path)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty temporary directory that is deleted when the application exits."""
    folder = Location(
        spark, f"{get_checkpoint_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    )
    folder.make_folder()
    _remove_at_exit(folder)
    return folder.path


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage. Best for aggregates and narrow rows."""
    get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet. Best for wide rows that benefit from column pruning."""
    spark = frame.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lost partitions are recomputed from lineage."""
    if frame.is_cached:
        yield frame
        return
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
