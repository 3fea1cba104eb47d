"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    crc32,
    get,
    isnull,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: str | Column) -> Column:
    return coalesce(text, lit(""))


def to_utf8_bytes(text: str | Column) -> Column:
    return null_to_empty(text).cast("binary")


def words(text: str | Column) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def has_word(text: Column) -> Column:
    return text.rlike(WORD_PATTERN)


def document_key(id_column: str | Column, text: str | Column) -> Column:
    """Build a document join and sort key that handles null and duplicate ids.

    Keys sort by id, nulls last, then by a hash of the text. Rows share a key only if both the id
    and the hash match.
    """
    return struct(
        isnull(id_column).alias("anonymous"),
        coalesce(id_column).alias("id"),
        xxhash64(text).alias("digest"),
    )


def in_fold(id_column: str, fold: int, num_folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``num_folds`` is ``fold``; null for a null id."""
    return crc32(col(id_column).cast("string")) % num_folds == fold


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark re-evaluates any expression referenced inside a lambda for every array element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def index_range(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array if count is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping (start, stop) spans. No span may strictly contain another."""

    def merge(sorted_spans: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            has_gap = (
                get(sorted_spans, index)["start"] > get(sorted_spans, index - 1)["stop"]
            )
            return coalesce(has_gap, lit(True))

        return zip_with(
            F.filter(sorted_spans, lambda _, index: has_gap_before(index)),
            F.filter(sorted_spans, lambda _, index: has_gap_before(index + 1)),
            lambda first, last: span(first["start"], last["stop"]),
        )

    return bind_once(sort_array(spans), merge)


def gaps(spans: Column, length: Column) -> Column:
    """Return the complement of sorted, disjoint spans in ``[0, length)``. Gaps may be empty."""
    starts = array_prepend(spans["stop"], 0)
    return zip_with(starts, array_append(spans["start"], length), span)


def span(start: Column, stop: Column) -> Column:
    return struct(start.alias("start"), stop.alias("stop"))


def pack_row(df: DataFrame, *excluded: str) -> Column:
    """Pack all columns except ``excluded`` into a ``row`` struct to avoid name collisions."""
    columns = df.drop(*excluded).columns
    return struct(
        *[col("`{}`".format(name.replace("`", "``"))) for name in columns]
    ).alias("row")
