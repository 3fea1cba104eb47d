"""Encode and decode the JSON event messages of the live topic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from roadpulse.functions.once import expand_struct, once
from roadpulse.functions.parsing import iso_to_utc, to_wall_time
from roadpulse.functions.times import calendar_features, format_iso_timestamp
from roadpulse.schemas import PAYLOAD_TYPES

STATUS_OK = "ok"
ARRIVAL_ORDER = ("arrived_at", "message_id")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode(messages: DataFrame, *fields: str) -> DataFrame:
    """Parse each message into a row with its ``status`` and payload fields; bad input never raises.

    ``event_time`` (in UTC) and ``lat`` are always parsed. If ``fields`` are given, the remaining
    fields are skipped. Including ``local_time`` also adds ``hour``, ``day_of_week`` and ``month``.
    """
    selected_fields = {"event_time", "lat", *(fields or PAYLOAD_TYPES)}
    payload_schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in PAYLOAD_TYPES.items()
        if name in selected_fields
    )
    # Spark stops parsing after the first JSON value, so use an envelope to reject trailing text.
    # The envelope ends with the payload's hash, so a payload can't close it early and still pass.
    payload_hash = xxhash64("payload")
    envelope = concat(
        lit('{"values":['), "payload", lit('],"seal":'), payload_hash, lit("}")
    )
    parsed = from_json(
        envelope,
        f"values array<struct<{payload_schema}>>, seal bigint",
        _STRICT_JSON_OPTIONS,
    )
    valid_payload = when(
        (col("seal") == payload_hash) & (size("values") == 1), col("values")[0]
    )
    status = (
        when(~col("is_object"), "bad_json")
        .when(col("event_time").isNull(), "no_event_time")
        .when(col("lat").isNull(), "no_lat")
        .otherwise(STATUS_OK)
    )
    decoded_df = (
        messages.select("message_id", "arrived_at", "payload", expand_struct(parsed))
        .withColumn("body", valid_payload)
        .select(
            "message_id",
            "arrived_at",
            col("body").isNotNull().alias("is_object"),
            once(iso_to_utc(col("body.event_time"))).alias("event_time"),
            *[
                f"body.{name}"
                for name in PAYLOAD_TYPES
                if name in selected_fields - {"event_time"}
            ],
        )
        .withColumn("status", status)
        .drop("is_object")
    )
    if "local_time" not in selected_fields:
        return decoded_df
    local_time = col("local_time")
    return decoded_df.withColumn("local_time", to_wall_time(local_time)).withColumns(
        calendar_features(local_time)
    )


def parse_valid_events(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode messages, keeping only well-formed JSON objects with an event time and a latitude."""
    return decode(messages, *fields).filter(col("status") == STATUS_OK).drop("status")


def get_latest_arrival_time(messages: DataFrame) -> datetime | None:
    """Return the latest arrival time, which serves as the current time of a recorded topic."""
    return messages.agg(F.max("arrived_at")).first()[0]


def encode(fields: Iterable[str]) -> Column:
    """Serialize the given columns to a JSON payload, including null fields."""
    columns = [
        format_iso_timestamp(col(name)).alias(name) if name == "event_time" else name
        for name in fields
    ]
    return to_json(struct(*columns), {"ignoreNullFields": "false"})
