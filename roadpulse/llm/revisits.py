"""Resolve "not modified" revisit records to the content of their original responses.

A crawler that gets a 304 stores no body. The body comes from the latest earlier full response for
the same canonical URL, provided that their validators match, and the 304 updates some of its
headers (RFC 9111, sections 3.2 and 4.3.4).

The as-of join avoids generating candidate pairs or collecting a URL's full history in one task.
Records are aggregated by URL and timestamp, the latest response is forward-filled within hourly
buckets, and only one row per bucket goes through the window partitioned by URL alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count_if,
    get,
    isnotnull,
    isnull,
    last,
    least,
    max_by,
    md5,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    unhex,
    unix_micros,
    when,
    xxhash64,
)

from roadpulse.functions.times import MICROS_PER_SECOND, floor_to_multiple
from roadpulse.llm.groups import join_groups
from roadpulse.llm.staging import materialise
from roadpulse.llm.urls import canonical_url
from roadpulse.operators.joins import salted_join

# Headers that a 304 may update. Excludes those that describe the stored bytes or a connection.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
RESOLVED = "resolved"
NO_RESPONSE = "no_response"
MISMATCH = "mismatch"
UNVERIFIED = "unverified"

_TIME_BUCKET_MICROS = 3600 * MICROS_PER_SECOND
_PAGE_TIME_KEYS = ["page", "at"]
_RESPONSE_COLUMNS = ("record_id", "captured_at", "payload_digest", "headers", "payload")


def resolve_revisits(
    records: DataFrame, permitted_headers: Sequence[str] = PERMITTED_HEADERS
) -> DataFrame:
    """Return one row per not-modified record in the output of ``warc.parse_records``.

    Not-modified records are revisits with profile ``server-not-modified`` and responses with status
    304. A full response has status 200 and is not truncated. The ``outcome`` is one of:

    - ``no_response``: there is no strictly earlier full response, or the URL or date is null;
    - ``mismatch``: the payload digests or ETags differ (Last-Modified, if either ETag is missing);
    - ``unverified``: none of these fields is present on both records;
    - ``resolved``: the only outcome that populates the merged ``headers`` and the ``payload``.

    ``response_id`` and ``response_at`` identify the latest earlier response regardless of outcome.
    Timestamp ties are broken by the highest record id. Duplicate revisits each produce a row.
    """
    record_type = col("record_type")
    status = col("status")
    is_full = (record_type == "response") & (status == 200) & isnull("truncated")
    is_revisit = (record_type == "revisit") & col("profile").endswith(
        "server-not-modified"
    )
    captures = materialise(
        records.filter(
            is_full | is_revisit | (record_type == "response") & (status == 304)
        )
        .select(
            "url",
            *_RESPONSE_COLUMNS,
            is_full.eqNullSafe(True).alias("is_full"),
            canonical_url(col("url")).alias("canonical_url"),
            unix_micros("captured_at").alias("at"),
            monotonically_increasing_id().alias("serial"),
        )
        .withColumn("page", unhex(md5("canonical_url")))
        .withColumn("content", when(col("is_full"), xxhash64("headers", "payload")))
    )
    revisits = captures.filter("NOT is_full").drop("payload", "is_full", "content")
    matched = materialise(
        join_groups(
            revisits, _latest_responses(captures), _PAGE_TIME_KEYS, ["serial"], "left"
        )
    )
    responses = captures.filter("is_full").select(
        col("serial").alias("response"),
        struct(*_RESPONSE_COLUMNS).alias("stored"),
    )
    # Avoid null-key skew: give unmatched revisits unique negative keys that match no response.
    matched = matched.withColumn("response", coalesce("response", -1 - col("serial")))
    is_resolved = col("outcome") == RESOLVED
    return (
        salted_join(matched, responses, ["response"], ["serial"], "left")
        .withColumn("outcome", _resolution_status())
        .select(
            *("record_id", "url", "canonical_url", "captured_at", "outcome"),
            col("stored.record_id").alias("response_id"),
            col("stored.captured_at").alias("response_at"),
            when(is_resolved, _merge_headers(permitted_headers)).alias("headers"),
            when(is_resolved, col("stored.payload")).alias("payload"),
        )
    )


def _latest_responses(captures: DataFrame) -> DataFrame:
    """Find the ``serial`` of the latest earlier ``response`` per revisited page and timestamp."""
    sort_key = when(col("is_full"), struct("at", "record_id", "content", "serial"))
    per_timestamp = materialise(
        captures.groupBy(*_PAGE_TIME_KEYS)
        .agg(
            count_if(~col("is_full")).alias("group_rows"),
            F.max(sort_key)["serial"].alias("own"),
        )
        .withColumn("slot", floor_to_multiple(col("at"), _TIME_BUCKET_MICROS))
    )

    def previous_response(*keys: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy("at")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last("own", ignorenulls=True).over(window)

    # Seed each time bucket with the latest response of earlier buckets, just before its start.
    bucket_seeds = (
        per_timestamp.groupBy("page", "slot")
        .agg(max_by("own", when(isnotnull("own"), col("at"))).alias("own"))
        .withColumn("at", col("slot") - 1)
        .withColumn("own", previous_response("page"))
        .dropna()
    )
    has_join_keys = isnotnull("page") & isnotnull("at")
    return materialise(
        per_timestamp.unionByName(bucket_seeds, allowMissingColumns=True)
        .withColumn("response", when(has_join_keys, previous_response("page", "slot")))
        .filter(col("group_rows") > 0)
        .select(*_PAGE_TIME_KEYS, "group_rows", "response")
    )


def _get_header(headers: str, name: str) -> Column:
    return get(F.filter(headers, lambda header: header["name"] == name), 0)["value"]


def _resolution_status() -> Column:
    """Classify a revisit, using weak ETag comparison as a server does for a conditional GET."""
    header_columns = ("headers", "stored.headers")
    etags = [
        regexp_replace(_get_header(column, "etag"), "^W/", "")
        for column in header_columns
    ]
    last_modified = [_get_header(column, "last-modified") for column in header_columns]
    validators_match = coalesce(
        etags[0] == etags[1], last_modified[0] == last_modified[1]
    )
    is_match = least(
        validators_match, col("payload_digest") == col("stored.payload_digest")
    )
    return (
        when(isnull("stored"), NO_RESPONSE)
        .when(is_match, RESOLVED)
        .when(~is_match, MISMATCH)
        .otherwise(UNVERIFIED)
    )


def _merge_headers(permitted_headers: Sequence[str]) -> Column:
    """Return the stored headers that are not overridden, then the revisit's permitted headers."""
    updates = F.filter(
        "headers",
        lambda header: header["name"].isin(*map(str.lower, permitted_headers)),
    )
    updates = coalesce(updates, array())
    unchanged = F.filter(
        "stored.headers",
        lambda header: ~array_contains(updates["name"], header["name"]),
    )
    return concat(coalesce(unchanged, array()), updates)
