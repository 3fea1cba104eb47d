"""Convert Python values to Column literals or SQL literals."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sent to the JVM in one call. ``lit`` makes one call per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def double_literal_sql(value: float | None) -> str:
    return "NULL" if value is None else f"double('{value!r}')"


def string_literal_sql(value: str) -> str:
    return "'{}'".format(value.replace("\\", "\\\\").replace("'", "\\'"))
