"""Read and write WARC files (ISO 28500) and parse their records into columns."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    instr,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    split,
    startswith,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    when,
)

from roadpulse.functions.once import once
from roadpulse.session import by_key

_LINE_END = "\r\n"
_BLANK_LINE = _LINE_END * 2
_GZIP_SUFFIX = ".gz"
_RAW_RECORD_SCHEMA = "file string, record binary"
_BATCH_BYTES = 8 << 20
_MAX_HEADER_BYTES = 1 << 20


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all plain or gzipped WARC files at a path into ``file`` and raw ``record`` columns.

    Each file is streamed by one task. Spark reads ``.gz`` files directly, so they can be on any
    storage it supports. It would split uncompressed files mid-record, so those are opened through
    Arrow's file systems. A corrupt or truncated file raises an error that includes its path.
    """
    file_path = col("_metadata.file_path").alias("file")
    gzip_chunks = spark.read.text(
        path, lineSep=_BLANK_LINE, pathGlobFilter=f"*{_GZIP_SUFFIX}"
    ).select(file_path, col("value").cast("binary"))
    plain_files = spark.read.format("binaryFile").load(path).select(file_path)
    plain_files = by_key(
        plain_files.filter(~col("file").endswith(_GZIP_SUFFIX)), "file"
    )
    return gzip_chunks.mapInArrow(_reassemble_records, _RAW_RECORD_SCHEMA).union(
        plain_files.mapInArrow(_read_files, _RAW_RECORD_SCHEMA)
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write the raw ``record`` column to a new directory of gzipped files, one per partition."""
    text_df = records.select(col("record").cast("string")).dropna()
    text_df.write.text(path, compression="gzip", lineSep=_BLANK_LINE)


def http_message(status: Column, headers: Mapping[str, Column], body: Column) -> Column:
    """Serialise an HTTP response to bytes, omitting null headers."""
    return _build_message(concat(lit("HTTP/1.1 "), status), headers, body)


def warc_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Serialise a WARC record to bytes, omitting null fields and adding ``Content-Length``."""
    return _build_message(
        lit("WARC/1.1"), {**fields, "Content-Length": octet_length(block)}, block
    )


def parse_records(raw_df: DataFrame, record_col: str = "record") -> DataFrame:
    """Parse each raw record into WARC fields and its block's ``status``, ``headers`` and ``payload``.

    ``headers`` is an array of (name, value) in the original order, with names lowercased and
    continuation lines unfolded. If the block is not an HTTP response, status and headers are null
    and the whole block is the payload. Missing or unparseable values are null.
    """
    # Casting preserves the raw bytes, even if they are not valid UTF-8.
    parts = raw_df.select(
        col(record_col).alias("record"),
        once(_extract_header_block(col(record_col))).alias("head"),
    )
    parts = parts.select(
        _normalise_header_block("head"), _after("record", "head").alias("block")
    )
    is_http = startswith("block", lit(b"HTTP/"))
    parts = parts.withColumn(
        "http", once(when(is_http, _extract_header_block(col("block"))))
    )
    payload = coalesce(_after("block", "http"), "block").alias("payload")
    parts = parts.select("head", _normalise_header_block("http"), payload)

    def extract_field(name: str) -> Column:
        value = regexp_extract("head", rf"(?i)\n{name}:[ \t]*<?([^\r>]*)", 1)
        return nullif(trim(value), lit(""))

    return parts.select(
        extract_field("WARC-Record-ID").alias("record_id"),
        extract_field("WARC-Type").alias("record_type"),
        extract_field("WARC-Target-URI").alias("url"),
        extract_field("WARC-Date").try_cast("timestamp").alias("captured_at"),
        extract_field("WARC-Profile").alias("profile"),
        extract_field("WARC-Payload-Digest").alias("payload_digest"),
        extract_field("WARC-Truncated").alias("truncated"),
        regexp_extract("http", r"^HTTP/\S+ (\d{3})", 1).try_cast("int").alias("status"),
        _parse_headers(col("http")).alias("headers"),
        "payload",
    )


def _build_message(
    start_line: Column, fields: Mapping[str, Column], body: Column
) -> Column:
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    header_block = concat_ws(_LINE_END, start_line, *lines, lit(_LINE_END))
    return concat(header_block.cast("binary"), coalesce(body.cast("binary"), lit(b"")))


def _extract_header_block(message: Column) -> Column:
    return substring_index(message.cast("string"), _BLANK_LINE, 1)


def _after(message_col: str, header_col: str) -> Column:
    return substr(message_col, octet_length(header_col) + len(_BLANK_LINE) + 1)


def _normalise_header_block(header_col: str) -> Column:
    return regexp_replace(make_valid_utf8(header_col), r"\r\n[ \t]+", " ").alias(
        header_col
    )


def _parse_headers(header_block: Column) -> Column:
    def parse_header(line: Column) -> Column:
        name = lower(trim(substring_index(line, ":", 1)))
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t"))
        return struct(name.alias("name"), value.alias("value"))

    lines = F.filter(
        split(header_block, _LINE_END),
        lambda line, index: (index > 0) & line.contains(":"),
    )
    return transform(lines, parse_header)


class _ReassembledStream(io.RawIOBase):
    """Byte stream that reassembles a file from chunks split on blank lines."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = chunks
        self._rest = memoryview(next(chunks))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if not self._rest and (chunk := next(self._pieces, None)) is not None:
            self._rest = memoryview(_BLANK_LINE.encode() + chunk)
        size = min(len(buffer), len(self._rest))
        buffer[:size], self._rest = self._rest[:size], self._rest[size:]
        return size


def _reassemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for uri, file_rows in groupby(rows, itemgetter(0)):
        yield from _batch_records(
            uri, _iter_records(uri, _ReassembledStream(map(itemgetter(1), file_rows)))
        )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["file"].to_pylist()):
        file_system, path = fs.FileSystem.from_uri(uri)
        yield from _batch_records(
            uri, _iter_records(uri, file_system.open_input_stream(path))
        )


def _batch_records(uri: str, records: Iterator[bytes]) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        if (batch_bytes := batch_bytes + len(record)) >= _BATCH_BYTES:
            yield pa.record_batch({"file": [uri] * len(batch), "record": batch})
            batch, batch_bytes = [], 0
    if batch:
        yield pa.record_batch({"file": [uri] * len(batch), "record": batch})


def _iter_records(uri: str, source: io.RawIOBase | pa.NativeFile) -> Iterator[bytes]:
    with io.BufferedReader(source) as stream:
        while header := stream.readline(_MAX_HEADER_BYTES):
            if header.isspace():
                continue
            while (
                len(header) < _MAX_HEADER_BYTES
                and (line := stream.readline(_MAX_HEADER_BYTES)).strip()
            ):
                header += line
            length_match = re.search(rb"(?im)^Content-Length:[ \t]*(\d+)", header)
            if not header.startswith(b"WARC/") or not length_match:
                raise ValueError(f"{uri} holds something that is not a WARC record")
            if len(block := stream.read(int(length_match[1]))) < int(length_match[1]):
                raise ValueError(f"{uri} ends inside a record")
            yield header + _LINE_END.encode() + block
