"""Audit rejected records and duplicates that cleaning misses, to help trace bad deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    sha2,
    unhex,
    when,
)

from roadpulse.operators.joins import lookup_join
from roadpulse.plans.ingest.cleaning import validate_records
from roadpulse.scratch import checkpoint, materialize
from roadpulse.sources import layouts
from roadpulse.sources.accident_csv import HEADER, MALFORMED, well_formed
from roadpulse.sources.datasets import read_dataset
from roadpulse.sources.delivery import Delivery
from roadpulse.sources.warehouse import Warehouse


def rejected_lines(records: DataFrame) -> DataFrame:
    """Return each line excluded from the archive, with its raw text and first failed rule."""
    validated_df = materialize(
        validate_records(records).select("line_id", "file_name", "reason", "id", "line")
    )
    reason = col("reason")
    invalid_df = validated_df.filter(reason.isNotNull()).withColumn(
        "id", when(~reason.isin(HEADER, MALFORMED), col("id"))
    )
    # An id is never empty, so the empty string is a safe sentinel for null in the join key.
    valid_df = validated_df.filter(reason.isNull()).withColumn(
        "key", coalesce("id", lit(""))
    )
    duplicates = _find_duplicate_rows(valid_df, ["key"], "line_id").withColumn(
        "reason", lit("duplicate")
    )
    return invalid_df.unionByName(duplicates.select(*validated_df.columns))


def run_quarantine(delivery: Delivery, warehouse: Warehouse) -> DataFrame:
    """Overwrite the quarantine table with the delivery's rejected lines."""
    quarantine = warehouse[layouts.QUARANTINE]
    quarantine.replace(rejected_lines(delivery.records))
    return quarantine.read()


def find_duplicate_ids(records: DataFrame) -> DataFrame:
    """Find ids on multiple well-formed lines and count distinct versions, files and severities."""
    # Compare hashes because the raw lines can be thousands of characters long.
    hashed_df = well_formed(records).select(
        "id",
        "line_id",
        "file_name",
        "severity",
        unhex(sha2("line", 256)).alias("version"),
    )
    return (
        hashed_df.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            count("*").alias("copies"),
            count_distinct("version").alias("versions"),
            count_distinct("file_name").alias("files"),
            count_distinct("severity").alias("severities"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
        .filter(col("copies") > 1)
    )


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines dropped during cleaning, each with its rejection reason."""
    delivery = Delivery.from_data_folder(spark, data_dir)
    return run_quarantine(delivery, Warehouse.scratch(spark)).drop("line")


def repeated_accident_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate accident ids in the delivery and whether their records conflict."""
    return find_duplicate_ids(Delivery.from_data_folder(spark, data_dir).records)


def duplicate_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived accidents with the same start time and coordinates as one with a lower id.

    Cleaning deduplicates by id, so an accident reported under two ids is counted twice.
    """
    accidents = read_dataset(spark, data_dir, "accidents")
    severities_differ = (F.min("severity") < F.max("severity")).alias(
        "severities_differ"
    )
    duplicates = _find_duplicate_rows(
        accidents, ["start_time", "lat", "lng"], "id", severities_differ
    )
    return duplicates.select("id", "first_id", "copies", "severities_differ")


def _find_duplicate_rows(
    df: DataFrame, keys: list[str], id_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return all rows per key except the first, ordered by the unique column ``id_col``.

    Only duplicate keys are joined back to the input.
    """
    first_id_col = f"first_{id_col}"
    key_stats = df.groupBy(*keys).agg(
        F.min(id_col).alias(first_id_col), count("*").alias("copies"), *extra_aggs
    )
    duplicate_keys = checkpoint(key_stats.filter(col("copies") > 1))
    return lookup_join(df, duplicate_keys, keys, id_col).filter(
        col(id_col) > col(first_id_col)
    )
