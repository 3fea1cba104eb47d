"""Upsert a delivery of new and corrected accidents into the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit

from roadpulse.operators.joins import fits_broadcast
from roadpulse.operators.key_filter import KeyBloomFilter
from roadpulse.plans.ingest.cleaning import clean, with_derived_columns
from roadpulse.scratch import materialize
from roadpulse.session import run_concurrently
from roadpulse.sources import layouts
from roadpulse.sources.datasets import read_dataset
from roadpulse.sources.delivery import Delivery
from roadpulse.sources.table import Table
from roadpulse.sources.warehouse import Warehouse


def store_archive(accidents: DataFrame, warehouse: Warehouse) -> Table:
    """Add derived columns to already cleaned accidents and overwrite the archive with them."""
    archive = warehouse[layouts.ARCHIVE]
    archive.replace(with_derived_columns(accidents))
    return archive


def clean_delivery(delivery: Delivery) -> DataFrame:
    """Clean a delivery and drop rows with a null id, since id is the merge key."""
    return materialize(clean(delivery.records).filter(col("id").isNotNull()))


def run_upsert(source_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert by id and return each source ``id`` with its ``origin``: updated or inserted.

    A source row fully replaces the existing row, even if that moves it to another state or
    year partition. Only affected partitions are rewritten.
    """
    archive = warehouse[layouts.ARCHIVE]
    archive.recover()
    ids = source_df.select("id")
    if fits_broadcast(ids):
        matched_df = archive.read().join(broadcast(ids), "id", "left_semi")
    else:
        candidates, _ = KeyBloomFilter(ids).split(archive.read())
        matched_df = candidates.join(ids, "id", "left_semi")
    updated_ids = matched_df.select("id", lit("updated").alias("origin"))
    outcomes = materialize(
        ids.join(updated_ids, "id", "left").fillna({"origin": "inserted"})
    )
    archive.upsert(source_df)
    return outcomes


def accident_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery and return the archive with each row marked inserted, updated or kept."""
    warehouse = Warehouse.scratch(spark)
    archive, source_df = run_concurrently(
        spark,
        lambda: store_archive(read_dataset(spark, data_dir, "accidents"), warehouse),
        lambda: clean_delivery(Delivery.from_data_folder(spark, data_dir)),
    )
    outcomes = run_upsert(source_df, warehouse)
    origin = coalesce("origin", lit("kept")).alias("origin")
    output_cols = (
        "severity",
        "start_time",
        "end_time",
        "lat",
        "lng",
        "city",
        "state",
        "year",
    )
    return _with_outcomes(archive.read(), outcomes).select("id", origin, *output_cols)


def _with_outcomes(accidents: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Left join ``outcomes`` on id, using a broadcast or Bloom filter to avoid a full shuffle."""
    if fits_broadcast(outcomes):
        return accidents.join(broadcast(outcomes), "id", "left")
    candidates, unmatched_df = KeyBloomFilter(outcomes.select("id")).split(accidents)
    return candidates.join(outcomes, "id", "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )
