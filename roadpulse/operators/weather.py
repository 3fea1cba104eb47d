"""Extract grid cell observations from logged weather API calls and join them to geolocated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from roadpulse.functions.weather import code_bucket, metres_to_miles, weather_cell
from roadpulse.operators.asof import asof_join

EVENT_MAX_AGE_SECONDS = 900
REQUEST_MAX_AGE_SECONDS = 600


def observed(reading: Column) -> dict[str, Column]:
    """Map a weather API response to the column names and units of the event schema."""
    return {
        "temperature_f": reading["temperature_f"],
        "humidity": reading["humidity"],
        "precipitation_in": coalesce(reading["precipitation_in"], lit(0.0)),
        "wind_speed_mph": reading["wind_speed_mph"],
        "visibility_mi": metres_to_miles(reading["visibility_m"]),
        "is_night": reading["is_day"].eqNullSafe(0).cast("int"),
        "weather_bucket": code_bucket(reading["weather_code"]),
    }


def extract_observations(readings: DataFrame) -> DataFrame:
    """Return one observation per successful API call, deduplicating repeated log entries."""
    cell_cols = weather_cell()
    weather_cols = observed(col("reading"))
    return (
        readings.filter(col("reading").isNotNull())
        .distinct()
        .withColumns(cell_cols | weather_cols)
        .select("reading_id", *cell_cols, "fetched_at", *weather_cols)
    )


def with_weather_call(
    df: DataFrame, readings: DataFrame, time_col: str, max_age_seconds: int
) -> DataFrame:
    """As-of join the latest weather API call for each row's ``lat``/``lng`` cell as ``call``.

    The struct is null if there is no call within ``max_age_seconds``, and its ``reading`` is null
    if the call failed. A failure is still the cell's latest known state, so there is no fallback
    to an earlier successful call.
    """
    cell_cols = weather_cell()
    calls = readings.withColumns(cell_cols).drop("lat", "lng")
    joined = asof_join(
        df.withColumns(cell_cols),
        calls,
        keys=list(cell_cols),
        row_time=time_col,
        fact_time="fetched_at",
        tie_break="reading_id",
        max_age_seconds=max_age_seconds,
        name="call",
    )
    return joined.select(*df.columns, "call")


def successful_call() -> Column:
    return when(col("call.reading").isNotNull(), col("call"))


def overlay_weather(df: DataFrame) -> DataFrame:
    """Overwrite the weather columns from a successful ``call`` and record its ``reading_id``."""
    call_succeeded = successful_call().isNotNull()
    weather_cols = observed(col("call.reading"))
    weather_cols |= {
        "weather_condition": weather_cols["weather_bucket"],
        "weather_source": lit("live"),
    }
    updates = {
        name: when(call_succeeded, value).otherwise(col(name))
        for name, value in weather_cols.items()
        if name in df.columns
    }
    return df.withColumns(
        updates | {"reading_id": successful_call()["reading_id"]}
    ).drop("call")
