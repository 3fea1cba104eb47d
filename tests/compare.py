"""Helpers to compute expected results in DuckDB and compare rows, tolerating only float rounding."""

import duckdb
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from roadpulse import expected_sql
from roadpulse.schemas import DATASET_SCHEMAS


def run_sql(data_dir, query, **dataframes):
    """Run a query over the tables in ``data_dir`` and ``dataframes``, returning an Arrow table."""
    with duckdb.connect() as conn:
        for name in DATASET_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        for name, df in dataframes.items():
            conn.register(name, df.toArrow())
        return conn.sql(expected_sql.expand_includes(query)).to_arrow_table()


def fetch_sql_rows(data_dir, query, **dataframes):
    return [
        tuple(row.values())
        for row in run_sql(data_dir, query, **dataframes).to_pylist()
    ]


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(df, query_name, data_dir):
    expected = run_sql(data_dir, expected_sql.load(query_name))
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == schema.simpleString()
    assert_same_rows(df.toArrow().to_pylist(), expected.to_pylist())


def assert_same_rows(actual, expected):
    """Compare lists of row dicts, ignoring order. Non-float values must uniquely identify a row."""

    def sort_key(row):
        return repr([value for value in row.values() if not isinstance(value, float)])

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        if actual_row != expected_row:
            assert actual_row == {
                name: _approx_if_float(value) for name, value in expected_row.items()
            }


def _approx_if_float(value):
    if isinstance(value, float):
        return pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
    return value
