"""Builders for synthetic test rows and files."""

import csv
import io
import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadpulse.schemas import (
    CSV_HEADER,
    DATASET_SCHEMAS,
    LINES_SCHEMA,
    RAW_COLUMNS,
    ROAD_FLAGS,
)
from roadpulse.sources.datasets import create_literal_df
from roadpulse.sources.delivery import Delivery

# In UTC, one hour before daylight saving time ends in US/Eastern.
START_TIME = datetime(2025, 11, 2, 5)


def at(seconds):
    return START_TIME + timedelta(seconds=seconds)


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples in schema field order."""
    column_names = StructType.fromDDL(schema).names
    return create_literal_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def make_csv_line(**fields):
    """Build an accident CSV line from valid defaults, overridden by ``fields``."""
    defaults = {
        "id": "A-1",
        "severity": "2",
        "start_time": "2024-06-01 17:42:00",
        "end_time": "2024-06-01 18:12:30",
        "start_lat": "25.77",
        "start_lng": "-80.2",
        "street": "Main St",
        "city": "Portside",
        "state": "FL",
        "timezone": "US/Eastern",
        "weather_condition": "Light Rain",
        "sunrise_sunset": "Day",
        **dict.fromkeys(ROAD_FLAGS, "False"),
    }
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        map((defaults | fields).get, RAW_COLUMNS)
    )
    return buffer.getvalue()


def make_line_rows(lines, first_id=1):
    return [
        {
            "line_id": line_id,
            "file_name": "delivery.csv",
            "read_at": START_TIME,
            "line": line,
        }
        for line_id, line in enumerate(lines, first_id)
    ]


def make_delivery(spark, *lines):
    return Delivery.of(create_literal_df(spark, make_line_rows(lines), LINES_SCHEMA))


def payload(happened, **fields):
    defaults = {
        "event_time": f"{happened.isoformat()}+00:00",
        "lat": 25.77,
        "lng": -80.2,
    }
    return json.dumps(defaults | {"state": "FL"} | fields)


def message(message_id, arrived, happened=None, **fields):
    """Build a message with arrival and event times given in seconds after ``START_TIME``."""
    payload_json = payload(at(arrived if happened is None else happened), **fields)
    return {
        "message_id": message_id,
        "arrived_at": at(arrived),
        "payload": payload_json,
    }


def make_tree_node(node_path, votes=(1, 1, 1, 1), **split_fields):
    defaults = dict.fromkeys(("feature", "threshold", "left_buckets", "fill_value"))
    vote_counts = {
        f"votes_{severity}": count for severity, count in enumerate(votes, 1)
    }
    return {"node": node_path} | defaults | vote_counts | split_fields


def write_csv(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{line}\n" for line in (CSV_HEADER, *lines)), encoding="utf-8"
    )
    return str(path)


def write_tables(folder, **tables):
    """Write each dataset to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, ddl in DATASET_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        # Parquet min/max statistics exclude NaN, so DuckDB would assume there are no NaN values.
        pq.write_table(
            arrow_table, Path(folder, f"{name}.parquet"), write_statistics=False
        )
    return str(folder)
