"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

Several Spark functions (``date_trunc``, ``date_format``, ``timestampdiff``) convert such values
through the session time zone and shift those that fall in a DST gap. These helpers avoid that.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    convert_timezone,
    current_timestamp,
    dayofweek,
    expr,
    lit,
    month,
    pmod,
    timestamp_add,
    translate,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
NIGHT_STARTS, NIGHT_ENDS = 19, 6
WEEKEND_DAYS = (1, 7)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def interval_seconds(seconds: int) -> Column:
    return expr(f"INTERVAL {int(seconds)} SECONDS")


def wall_time(moment: datetime | None) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    return lit(moment and moment.isoformat(" ")).cast("timestamp_ntz")


def epoch_micros(timestamp: Column) -> Column:
    return call_function(
        "div", timestamp - expr(_EPOCH), expr("INTERVAL 1 MICROSECOND")
    )


def from_epoch_micros(micros: Column) -> Column:
    return timestamp_add("MICROSECOND", micros, expr(_EPOCH))


def instant_to_utc(instant: Column) -> Column:
    return from_epoch_micros(unix_micros(instant))


def utc_now() -> Column:
    return instant_to_utc(current_timestamp())


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def floor_time(timestamp: Column, step_seconds: int) -> Column:
    return from_epoch_micros(
        floor_to_multiple(epoch_micros(timestamp), step_seconds * MICROS_PER_SECOND)
    )


def format_iso_timestamp(utc_timestamp: Column) -> Column:
    return concat(translate(utc_timestamp.cast("string"), " ", "T"), lit("+00:00"))


def format_local_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return timestamp.cast("string").substr(1, 19)


def hour_label(timestamp: Column) -> Column:
    """Return the hourly partition value, ``yyyy-MM-ddTHH``, which sorts chronologically."""
    return translate(timestamp.cast("string").substr(1, 13), " ", "T")


def hour_label_from_datetime(moment: datetime) -> str:
    return moment.isoformat(timespec="hours")


def calendar_features(timestamp: Column) -> dict[str, Column]:
    """Extract the models' calendar features. ``day_of_week`` ranges from 1 (Sunday) to 7."""
    return {
        "hour": F.hour(timestamp),
        "day_of_week": dayofweek(timestamp),
        "month": month(timestamp),
    }


def is_night_hour(hour: Column) -> Column:
    """Check whether an hour falls at night. Used as a fallback when no sunset flag is available."""
    return (hour < NIGHT_ENDS) | (hour >= NIGHT_STARTS)


def get_time_zone_ids(spark: SparkSession) -> list[str]:
    """Return the zone ids in the JVM's time zone database."""
    java = spark._jvm.java
    zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    # Java treats these three tz database ids as aliases, which Spark also resolves.
    return sorted({*zone_ids, "EST", "HST", "MST"})


def to_local(
    utc_timestamp: Column, zone: Column, valid_zones: Collection[str]
) -> Column:
    """Convert UTC to local time. A null or unknown zone falls back to UTC instead of failing."""
    target_zone = when(zone.isin(*valid_zones), zone).otherwise("UTC")
    return convert_timezone(lit("UTC"), target_zone, utc_timestamp)
