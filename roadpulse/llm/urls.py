"""URL canonicalisation: map equivalent URLs to a single form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    substr,
    transform,
    trim,
    unhex,
    upper,
    when,
)

from roadpulse.llm.columns import bind_once

# Tracking parameters, which only identify the traffic source.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w+|gclid|fbclid|msclkid)(=|$)"
_URL_PATTERN = r"(?is)^(https?)://(?:[^/?#]*@)?([^/?#]*?)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?$"
# Percent-encoded unreserved characters (letters, digits and "-._~"), which are safe to decode.
_UNRESERVED_ESCAPE_PATTERN = r"(?i)^(2[DE]|3\d|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def canonical_url(url: Column) -> Column:
    """Return the normalised host, path and query of an HTTP(S) URL; other text is only trimmed.

    Drops the scheme, user info, ``www.``, default port, fragment and tracking parameters.
    Lowercases the host, resolves dot segments, normalises percent-encoding and sorts parameters.
    """

    def canonicalise(trimmed: Column) -> Column:
        scheme, host, port, path, query = (
            regexp_extract(trimmed, _URL_PATTERN, group) for group in range(1, 6)
        )
        default_port = when(length(scheme) == len("https"), "443").otherwise("80")
        parameters = F.filter(
            split(_normalise_percent_encoding(query), "&"),
            lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
        )
        parts = (
            regexp_replace(lower(host), r"^www\.|\.$", ""),
            bind_once(
                port,
                lambda value: when(
                    value != "", _prefix_if_non_default(value, default_port, ":")
                ),
            ),
            bind_once(_normalise_percent_encoding(path), _remove_dot_segments),
            bind_once(
                array_join(sort_array(parameters), "&"),
                lambda sorted_query: _prefix_if_non_default(sorted_query, "", "?"),
            ),
        )
        return when(trimmed.rlike("(?i)^https?://"), concat_ws("", *parts)).otherwise(
            trimmed
        )

    return bind_once(trim(url), canonicalise)


def _prefix_if_non_default(
    part: Column, default: Column | str, separator: str
) -> Column:
    return when(part != default, concat(lit(separator), part))


def _normalise_percent_encoding(text: Column) -> Column:
    def normalise_escape(chunk: Column, index: Column) -> Column:
        hex_digits = substr(chunk, lit(1), lit(2))
        rest = substr(chunk, lit(3))
        return (
            when(index == 0, chunk)
            .when(
                chunk.rlike(_UNRESERVED_ESCAPE_PATTERN),
                concat(unhex(hex_digits).cast("string"), rest),
            )
            .when(
                chunk.rlike(r"^\p{XDigit}{2}"),
                concat(lit("%"), upper(hex_digits), rest),
            )
            .otherwise(concat(lit("%"), chunk))
        )

    return array_join(transform(split(text, "%"), normalise_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == ".", acc)
            .when(segment == "..", F.slice(acc, 1, greatest(size(acc) - 1, lit(0))))
            .otherwise(array_append(acc, segment))
        )

    segments = split(substr(regexp_replace(path, r"/\.\.?$", "$0/"), lit(2)), "/")
    resolved = aggregate(segments, array().cast("array<string>"), resolve_segment)
    return concat(lit("/"), array_join(resolved, "/"))
