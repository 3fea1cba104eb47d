"""Register the raw files and the archive as external tables for SQL access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from roadpulse.functions.literals import string_literal_sql
from roadpulse.plans.ingest.corrections import store_archive
from roadpulse.scratch import checkpoint, create_scratch_folder
from roadpulse.session import run_concurrently
from roadpulse.sources import layouts
from roadpulse.sources.accident_csv import (
    FIELDS_SQL,
    HEADER_PREFIX,
    EXPECTED_FIELD_COUNT,
    named_fields_sql,
    write_csv_lines,
)
from roadpulse.sources.datasets import read_dataset
from roadpulse.sources.delivery import RAW_FOLDER
from roadpulse.sources.files import Location
from roadpulse.sources.warehouse import Warehouse

DATABASE = "roadpulse"


def register_tables(warehouse: Warehouse, database: str = DATABASE) -> None:
    """Create ``accidents_raw`` and ``accidents`` if they do not exist, and sync partitions.

    ``accidents_raw`` is a view that parses ``accident_lines`` with the same logic as the jobs.
    The tables are external, so dropping one does not delete its files.
    """
    spark = warehouse.spark
    schema = _quote_identifier(database)
    archive = layouts.ARCHIVE
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {schema} {_at(spark, warehouse.path('catalog'))}"
    )
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {schema}.accident_lines (line string)
        USING text {_at(spark, warehouse.path(RAW_FOLDER))}
    """)
    spark.sql(f"""
        CREATE VIEW IF NOT EXISTS {schema}.accidents_raw AS
        SELECT {", ".join(named_fields_sql("parts"))}
        FROM {schema}.accident_lines LATERAL VIEW explode(array({FIELDS_SQL})) AS parts
        WHERE NOT startswith(line, {string_literal_sql(HEADER_PREFIX)}) AND size(parts) = {EXPECTED_FIELD_COUNT}
    """)
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {schema}.accidents ({archive.schema})
        USING parquet PARTITIONED BY ({", ".join(archive.partition_by)})
        {_at(spark, warehouse.path(archive.folder))}
    """)
    spark.sql(f"REFRESH TABLE {schema}.accident_lines")
    spark.sql(f"REPAIR TABLE {schema}.accidents SYNC PARTITIONS")


def count_table_rows(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """Count the rows in each archive partition and in the raw view using Spark SQL."""
    return spark.sql(f"""
        SELECT 'accidents' AS table_name, state, year, count(*) AS row_count
        FROM {_quote_identifier(database)}.accidents
        GROUP BY state, year
        UNION ALL
        SELECT 'accidents_raw', NULL, NULL, count(*)
        FROM {_quote_identifier(database)}.accidents_raw
    """)


@contextmanager
def temporary_database(spark: SparkSession) -> Iterator[str]:
    """Create a temporary database and drop it on exit, leaving the catalog unchanged."""
    database = f"{DATABASE}_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} {_at(spark, create_scratch_folder(spark, 'database'))}"
    )
    try:
        yield database
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def register_accident_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive and raw lines, register both as tables, and count their rows with SQL."""
    warehouse = Warehouse.scratch(spark)
    lines = read_dataset(spark, data_dir, "accident_lines")
    run_concurrently(
        spark,
        lambda: store_archive(read_dataset(spark, data_dir, "accidents"), warehouse),
        lambda: write_csv_lines(lines, warehouse.path(RAW_FOLDER)),
    )
    with temporary_database(spark) as database:
        register_tables(warehouse, database)
        return checkpoint(count_table_rows(spark, database))


def _at(spark: SparkSession, path: str) -> str:
    """The catalog would look for a relative path below its own folder."""
    return f"LOCATION {string_literal_sql(Location(spark, path).absolute)}"


def _quote_identifier(identifier: str) -> str:
    return "`{}`".format(identifier.replace("`", "``"))
