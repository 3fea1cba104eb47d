"""Clean a delivery: cast its fields, drop invalid records, and deduplicate by accident id."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, trim, when, year

from roadpulse.functions.once import once
from roadpulse.functions.parsing import leading_wall_time, to_integer, to_number
from roadpulse.functions.severity import SEVERITIES, is_valid_severity
from roadpulse.functions.times import MICROS_PER_SECOND, calendar_features, epoch_micros
from roadpulse.functions.weather import with_weather_bucket
from roadpulse.operators.ranking import first_per_key
from roadpulse.schemas import RAW_COLUMNS, ROAD_FLAGS, WEATHER_MEASURES
from roadpulse.session import run_concurrently
from roadpulse.sources import layouts
from roadpulse.sources.accident_csv import WELL_FORMED, is_header, well_formed
from roadpulse.sources.delivery import Delivery
from roadpulse.sources.run_log import logged_run
from roadpulse.sources.warehouse import Warehouse

# Bounding box of the United States, including Alaska and Hawaii.
LAT_RANGE = (18, 72)
LNG_RANGE = (-180, -60)


@dataclass(frozen=True)
class CleaningResult:
    accidents: DataFrame
    counts: dict[str, int]
    run_id: str


def parse_measures() -> dict[str, Column]:
    """Parse coordinates and weather measures as numbers. Missing precipitation defaults to 0."""
    measures = {"lat": to_number(col("start_lat")), "lng": to_number(col("start_lng"))}
    measures |= {name: to_number(col(name)) for name in WEATHER_MEASURES}
    return measures | {
        "precipitation_in": coalesce(measures["precipitation_in"], lit(0.0))
    }


def validate_records(records: DataFrame) -> DataFrame:
    """Cast each record's fields and set ``reason`` to its first failed rule, or null if valid."""
    typed_cols = {
        "severity": to_integer(col("severity")),
        **{name: leading_wall_time(col(name)) for name in ("start_time", "end_time")},
        **parse_measures(),
        **{name: to_number(col(name)) for name in ("distance_mi", "pressure_in")},
        **{name: trim(name) for name in ("street", "city", "county", "state")},
        "is_night": (col("sunrise_sunset") == "Night").cast("int"),
        **{flag: (col(flag) == "True").cast("int") for flag in ROAD_FLAGS},
    }
    rules = {
        "severity": is_valid_severity(),
        "start_time": col("start_time").isNotNull(),
        "location": col("lat").between(*LAT_RANGE) & col("lng").between(*LNG_RANGE),
        "state": length("state") == 2,
    }
    violations = [
        when(~condition.eqNullSafe(True), name) for name, condition in rules.items()
    ]
    format_error = when(col("shape") != WELL_FORMED, col("shape"))
    unused_cols = set(RAW_COLUMNS) - {
        *typed_cols,
        "id",
        "timezone",
        "weather_condition",
    }
    return (
        records.withColumns(typed_cols)
        .withColumn("reason", once(coalesce(format_error, *violations)))
        .drop("shape", *unused_cols)
    )


def with_derived_columns(accidents: DataFrame) -> DataFrame:
    """Add the calendar, duration and weather bucket columns stored in the partitioned archive."""
    start = col("start_time")
    duration_micros = epoch_micros(col("end_time")) - epoch_micros(start)
    return with_weather_bucket(accidents).withColumns(
        {
            **calendar_features(start),
            "year": year(start),
            "date": start.cast("date"),
            "duration_min": duration_micros / (60 * MICROS_PER_SECOND),
        }
    )


def clean(records: DataFrame) -> DataFrame:
    """Drop invalid records, deduplicate by id, and add the archive's derived columns.

    The valid record with the lowest ``line_id`` is kept. Null ids are treated as a single key.
    """
    valid_df = validate_records(records).filter(col("reason").isNull())
    deduplicated_df = first_per_key(
        valid_df.drop("reason", "line", "file_name", "read_at"), ["id"], ["line_id"]
    )
    return with_derived_columns(deduplicated_df)


def run_cleaning(delivery: Delivery, warehouse: Warehouse) -> CleaningResult:
    """Overwrite the archive with the cleaned delivery and log row counts."""
    archive = warehouse[layouts.ARCHIVE]
    with logged_run(warehouse, "ingest_clean") as run:
        run.params(input=delivery.source, output=archive.path)
        # Count with aggregations because accumulators would double-count a recomputed stage.
        _, raw_rows = run_concurrently(
            warehouse.spark,
            lambda: archive.replace(clean(delivery.records)),
            delivery.lines.filter(~is_header()).count,
        )
        accidents = archive.read()
        severity_counts = dict(accidents.groupBy("severity").count().collect())
        distribution = {
            f"severity_{severity}": severity_counts.get(severity, 0)
            for severity in SEVERITIES
        }
        curated_rows = sum(distribution.values())
        counts = {
            "raw_rows": raw_rows,
            "curated_rows": curated_rows,
            "dropped_rows": raw_rows - curated_rows,
        }
        run.metrics(**counts, **distribution)
        run.artifact("severity_distribution", distribution)
    return CleaningResult(accidents, counts | distribution, run.id)


def parse_accident_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed CSV lines into their 46 raw string columns, without cleaning."""
    records = Delivery.from_data_folder(spark, data_dir).records
    return well_formed(records).select("line_id", *RAW_COLUMNS)


def ingest_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw input lines and return the resulting archive."""
    delivery = Delivery.from_data_folder(spark, data_dir)
    return run_cleaning(delivery, Warehouse.scratch(spark)).accidents


def ingest_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run cleaning and read its row counts and severity distribution from the run log."""
    warehouse = Warehouse.scratch(spark)
    result = run_cleaning(Delivery.from_data_folder(spark, data_dir), warehouse)
    entries = warehouse[layouts.RUN_LOG].read_partitions([result.run_id])
    return entries.filter(col("kind") == "metric").select(
        col("key").alias("metric"), col("value").cast("bigint").alias("value")
    )
