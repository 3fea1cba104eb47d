"""Parse strings into typed values. Malformed input becomes null, regardless of ANSI mode.

Each cast is guarded by a regex, because Spark's casts accept more than the formats allow
(``NaN``, ``1d``, a date without a time) and a failed cast is far slower than a failed match.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

from roadpulse.functions.times import instant_to_utc

_INTEGER = r"^ *[+-]?\d+ *$"
_NUMBER = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d\d?)? *$"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_LOCAL_TIMESTAMP = rf"^{_DATE} \d\d:\d\d:\d\d"
_ISO_TIME = rf"^{_DATE}T\d\d:\d\d:\d\d(\.\d+)?"
_ISO_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"


def to_integer(text: Column) -> Column:
    return when(text.rlike(_INTEGER), text.try_cast("int"))


def to_number(text: Column) -> Column:
    return when(text.rlike(_NUMBER), text.try_cast("double"))


def to_wall_time(text: Column) -> Column:
    """Parse a string that is exactly a valid ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``."""
    return when(text.rlike(rf"{_LOCAL_TIMESTAMP}\z"), text.try_cast("timestamp_ntz"))


def leading_wall_time(text: Column) -> Column:
    """Parse a leading ``yyyy-MM-dd HH:mm:ss``, ignoring any suffix such as fractional seconds."""
    return when(
        text.rlike(_LOCAL_TIMESTAMP), text.substr(1, 19).try_cast("timestamp_ntz")
    )


def iso_to_utc(text: Column) -> Column:
    """Parse an ISO 8601 string as a UTC ``timestamp_ntz``. A missing offset implies UTC."""
    text = regexp_replace(text, rf"^{_DATE}T\d\d:\d\d(?=[Z+-]|\z)", "$0:00")
    return when(
        text.rlike(rf"{_ISO_TIME}{_ISO_OFFSET}\z"),
        instant_to_utc(text.try_cast("timestamp")),
    ).when(text.rlike(rf"{_ISO_TIME}\z"), text.try_cast("timestamp_ntz"))
