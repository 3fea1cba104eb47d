"""Read, write and parse delivered accident CSV files.

A delivery is read as raw *lines* (``line_id``, ``file_name``, ``read_at``, ``line``), so that every
line can be accounted for. Parsing them produces *records*: the same rows with a ``shape`` column
(header, malformed or well-formed) and the 46 fields as strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    monotonically_increasing_id,
    shiftleft,
    size,
    when,
)

from roadpulse.functions.once import once
from roadpulse.functions.times import utc_now
from roadpulse.operators.joins import broadcast_if_small
from roadpulse.operators.ranking import with_global_rank
from roadpulse.schemas import CSV_HEADER, RAW_COLUMNS

HEADER = "header"
MALFORMED = "malformed"
WELL_FORMED = "well_formed"
HEADER_PREFIX = "ID,"

# SQL that splits ``line`` on unquoted commas. Double quotes may appear anywhere in a field and are
# stripped, a doubled quote inside quotes is a literal quote, and backslash is not an escape.
# Splitting on quotes yields alternating unquoted and quoted segments; unquoted commas are replaced
# with a delimiter that cannot occur in the line. Padding both ends with a comma ensures an unquoted
# segment is empty only at a doubled quote, and adds one empty item before and after the fields.
_ITEMS_SQL = """transform(
    array(if(contains(line, chr(10)), '<' || md5(line) || '>', chr(10))),
    mark -> split(array_join(transform(split(',' || line || ',', '"'), (piece, number) -> CASE
        WHEN number % 2 = 1 THEN piece
        WHEN piece = '' THEN '"'
        ELSE replace(piece, ',', mark)
    END), ''), mark)
)[0]"""
FIELDS_SQL = f"transform({_ITEMS_SQL}, item -> if(item = '', NULL, item))"
EXPECTED_FIELD_COUNT = len(RAW_COLUMNS) + 2

_BITS_PER_FILE = 40
_ROW_COUNTER_BITS = 33


def read_csv_lines(
    spark: SparkSession, path: str | list[str], file_number_offset: int = 0
) -> DataFrame:
    """Read raw lines from CSV files or a directory. ``line_id`` increases by file name, then position.

    IDs start after those of ``file_number_offset`` earlier files. Their order is deterministic, but
    their values depend on how Spark splits the files, so don't use them as a join key across scans.
    """
    files = spark.read.format("binaryFile").load(path).select("_metadata.file_path")
    numbered_files = broadcast_if_small(
        with_global_rank(files, [col("file_path")], "file_number")
    )
    # A split has fewer lines than bytes, so its byte offset plus a row index preserves line order.
    lines = spark.read.text(path).select(
        "_metadata.file_path",
        "_metadata.file_name",
        (col("_metadata.file_block_start") + _row_index_in_partition()).alias(
            "position"
        ),
        col("value").alias("line"),
    )
    line_id = shiftleft(col("file_number") + file_number_offset, _BITS_PER_FILE) + col(
        "position"
    )
    return lines.join(numbered_files, "file_path").select(
        line_id.alias("line_id"), "file_name", utc_now().alias("read_at"), "line"
    )


def write_csv_lines(lines: DataFrame, output_dir: str) -> None:
    """Overwrite ``output_dir`` with the lines as CSV files, each with a single header."""
    data_lines = lines.filter(~is_header()).select(
        "line", (_row_index_in_partition() == 0).alias("opens_file")
    )
    header = when(col("opens_file"), CSV_HEADER)
    data_lines.select(concat_ws("\n", header, "line")).write.mode("overwrite").option(
        "maxRecordsPerFile", 0
    ).text(output_dir)


def is_header() -> Column:
    return col("line").startswith(HEADER_PREFIX)


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``shape`` and the 46 string fields. The fields are only valid for well-formed lines."""
    shape = (
        when(is_header(), HEADER)
        .when(size("_fields") == EXPECTED_FIELD_COUNT, WELL_FORMED)
        .otherwise(MALFORMED)
    )
    parsed_df = lines.withColumn("_fields", once(expr(FIELDS_SQL))).withColumn(
        "shape", shape
    )
    return parsed_df.selectExpr(*lines.columns, *named_fields_sql("_fields"), "shape")


def named_fields_sql(fields_col: str) -> list[str]:
    return [
        f"get({fields_col}, {index}) AS {name}"
        for index, name in enumerate(RAW_COLUMNS, 1)
    ]


def well_formed(records: DataFrame) -> DataFrame:
    """Return the non-header records that have exactly 46 fields."""
    return records.filter(col("shape") == WELL_FORMED)


def _row_index_in_partition() -> Column:
    return monotonically_increasing_id() % 2**_ROW_COUNTER_BITS
