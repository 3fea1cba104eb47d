"""SparkSession setup for the CLI, plus parallelism and partitioning helpers."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # The data is heavily skewed toward one city, so skew join optimization is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Small states have tiny files. With the default open cost, the large files end up in one task.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every Column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The settings only tune performance and do not affect results."""
    builder = SparkSession.builder.appName(f"roadpulse-{name}")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], workers: int = 4
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def target_parallelism(spark: SparkSession) -> int:
    """Return a partition count large enough for the cluster, even while it is still scaling up."""
    return max(
        default_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key before a fan-out. The explicit count stops AQE coalescing small partitions."""
    return df.repartition(target_parallelism(df.sparkSession), *keys)


def is_underpartitioned(df: DataFrame) -> bool:
    return 2 * df.rdd.getNumPartitions() <= default_parallelism(df.sparkSession)


def spread(df: DataFrame, *unique_cols: str) -> DataFrame:
    """Repartition a scan of a few small files to one partition per core before costly per-row work.

    A large scan has enough partitions already and is not shuffled.
    """
    return (
        df.repartition(default_parallelism(df.sparkSession), *unique_cols)
        if is_underpartitioned(df)
        else df
    )


def repartition_by_row_count(
    df: DataFrame, max_rows: int, unique_col: str
) -> DataFrame:
    """Repartition to at most roughly ``max_rows`` per partition, if any partition exceeds that.

    Scans are split by compressed size, which is a poor estimate of in-memory size. The new
    partitions are sorted so that their row order is deterministic on recomputation.
    """
    partition_sizes = df.select().groupBy(spark_partition_id()).count()
    total_rows, largest_size = partition_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    if (largest_size or 0) <= max_rows:
        return df
    num_partitions = max(
        default_parallelism(df.sparkSession), math.ceil(total_rows / max_rows)
    )
    return df.repartition(num_partitions, unique_col).sortWithinPartitions(unique_col)
