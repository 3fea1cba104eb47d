"""Read corpus tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.session import default_parallelism


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    return repartition_small_scan(
        spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns or "*")
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files to use all cores. Larger scans are not shuffled."""
    parallelism = default_parallelism(df.sparkSession)
    if (
        0 < 2 * len(df.inputFiles()) <= parallelism
        and df.rdd.getNumPartitions() <= parallelism
    ):
        return df.repartition(parallelism)
    return df
