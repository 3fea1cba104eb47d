"""Clean accident files as they land and merge them into a partitioned table."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from roadpulse.operators.joins import semi_join, anti_join, null_safe_join
from roadpulse.plans.ingest.cleaning import clean
from roadpulse.scratch import cached, checkpoint
from roadpulse.sources import layouts
from roadpulse.sources.accident_csv import read_csv_lines, split_lines
from roadpulse.sources.buckets import IdIndex
from roadpulse.sources.datasets import stream_dataset
from roadpulse.sources.warehouse import Warehouse
from roadpulse.streaming.runner import for_each_batch, await_queries

FILES_PER_BATCH = 1000

_FILE_LISTING = "path string, modificationTime timestamp, length long, content binary"


def merge_lines(lines_df: DataFrame, warehouse: Warehouse) -> None:
    """Clean lines and upsert them by id, keeping the row with the lowest ``line_id``.

    The merge is idempotent, and its result matches batch cleaning regardless of file order. New
    ids are appended. An index maps existing ids to their partitions, so only partitions with
    superseded rows are read.
    """
    table = warehouse[layouts.STREAMED_ARCHIVE]
    index = IdIndex(warehouse[layouts.STREAMED_IDS])
    table.recover()
    if not table.exists():
        table.replace_partitions(clean(split_lines(lines_df)))
        return
    if not index.buckets.are_filled():
        index.buckets.fill(table.read())
    with cached(clean(split_lines(lines_df))) as cleaned_df:
        index_matches_df = checkpoint(index.look_up(cleaned_df))
        min_line_ids_df = index_matches_df.groupBy("id").agg(
            F.min("line_id").alias("lowest")
        )
        joined_df = null_safe_join(cleaned_df, min_line_ids_df, ["id"], "left")
        upserts_df = joined_df.filter("lowest IS NULL OR line_id <= lowest")
        # Update the index first so that it also covers rows written by an interrupted merge.
        index.add(upserts_df)
        superseded_df = semi_join(index_matches_df, upserts_df, ["id"])
        affected_partitions = table.partitions_of(superseded_df)
        table.rewrite(
            affected_partitions, lambda df: anti_join(df, superseded_df, ["id"])
        )
        table.append(upserts_df)
        table.compact(table.partitions_of(upserts_df))


def start_line_ingest(
    lines_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Merge a stream of lines that already have a ``line_id``."""

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_lines(batch_df, warehouse)

    return for_each_batch(
        lines_df, merge_batch, warehouse, "line_ingest", trigger_interval
    )


def start_csv_ingest(
    landing_dir: str, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Merge CSV files from a landing directory. For duplicate ids, the first file takes precedence.

    The stream carries only file metadata, so a large file can still be read by many tasks.
    """
    spark = warehouse.spark
    ingest_log = warehouse[layouts.INGESTED_FILES]

    def merge_files(files_df: DataFrame, batch_id: int) -> None:
        ingest_log.append_batch(files_df, batch_id)
        prior_file_count = ingest_log.read().filter(col("batch_id") < batch_id).count()
        # Escape special characters because Spark readers treat paths as glob patterns.
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file["path"])
            for file in files_df.collect()
        ]
        if paths:
            merge_lines(read_csv_lines(spark, paths, prior_file_count), warehouse)

    reader = spark.readStream.schema(_FILE_LISTING).option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    new_files_df = reader.load(landing_dir, "binaryFile").select("path", "length")
    return for_each_batch(
        new_files_df, merge_files, warehouse, "csv_ingest", trigger_interval
    )


def stream_ingest_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the accident files as a stream and return the resulting table."""
    warehouse = Warehouse.scratch(spark)
    await_queries(
        start_line_ingest(stream_dataset(spark, data_dir, "accident_lines"), warehouse)
    )
    output_cols = (
        "severity",
        "start_time",
        "lat",
        "lng",
        "city",
        "state",
        "year",
        "weather_bucket",
    )
    return (
        warehouse[layouts.STREAMED_ARCHIVE].read().select("id", "line_id", *output_cols)
    )
