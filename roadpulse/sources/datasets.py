"""Batch and streaming readers for the input datasets in a data directory."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadpulse.schemas import DATASET_SCHEMAS
from roadpulse.session import default_parallelism, is_underpartitioned


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(DATASET_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Replay a dataset as a stream, repartitioning small inputs to parallelize decoding."""
    stream = stream_parquet(spark, f"{data_dir}/{name}.parquet", DATASET_SCHEMAS[name])
    if is_underpartitioned(read_dataset(spark, data_dir, name)):
        return stream.repartition(default_parallelism(spark), stream.columns[0])
    return stream


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The streaming file source rejects a plain file path but accepts a glob that matches it.
    return reader.parquet(re.sub(r"([^/]+)/*$", r"{\1}", path))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
