"""All WARC records in these tests, including the malformed ones, are synthetic."""

import gzip
import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from roadpulse.llm.revisits import resolve_revisits
from roadpulse.llm.urls import canonical_url
from roadpulse.llm.warc import (
    http_message,
    parse_records,
    read_warc,
    warc_record,
    write_warc,
)
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

NOT_MODIFIED_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
EDGE_CASE_BODY = b"\xff\xfe\x00\r\n\r\nWARC/1.1\r\n\r\n"
FILE_FORMATS = [("crawl.warc", bytes), ("crawl.warc.gz", gzip.compress)]


def record(record_id, url, minute, status=200, headers=(), body=b"", fields=()):
    block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + body
    timestamp = minute is not None and datetime(2025, 1, 1) + timedelta(minutes=minute)
    header_lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if status == 304 else 'response'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Target-URI: {url or ''}",
        f"warc-date: {timestamp.isoformat() + 'Z' if timestamp else 'unknown'}",
        *([f"WARC-Profile: {NOT_MODIFIED_PROFILE}"] if status == 304 else []),
        *fields,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*header_lines, "", ""]).encode() + block


def make_raw_records_df(spark, records):
    return make_df(spark, "record binary", [(value,) for value in records])


def test_write_read_round_trip_preserves_records(spark, tmp_path):
    records = [
        record(f"r{n}", "http://a.example", n, body=EDGE_CASE_BODY * n)
        for n in range(30)
    ]
    write_warc(
        make_raw_records_df(spark, records[:20]).repartition(2),
        str(tmp_path / "a crawl"),
    )
    gzip_members = [gzip.compress(value + b"\r\n\r\n") for value in records[20:]]
    (tmp_path / "a crawl" / "members.warc.gz").write_bytes(b"".join(gzip_members))
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path / "a crawl")), "record"
    ) == sorted(zip(records))


@pytest.mark.parametrize("name, pack", FILE_FORMATS)
def test_preserves_payload_line_endings_across_input_splits(
    spark, tmp_path, configure, name, pack
):
    configure("spark.sql.files.maxPartitionBytes", "10k")
    rng = random.Random(8)
    fragments = [b"\r", b"\n", b"\r\n", b"\r\n\r\n", b"x", EDGE_CASE_BODY]
    bodies = [
        b"".join(rng.choices(fragments, k=size)) for size in [*range(300), 100_000]
    ]
    records = [
        record("r", "http://a.example", 0, body=body)
        for body in [*bodies, b"y" * 10**6]
    ]
    (tmp_path / name).write_bytes(
        pack(b"".join(value + b"\r\n\r\n" for value in records))
    )
    assert collect_sorted_rows(read_warc(spark, str(tmp_path)), "record") == sorted(
        zip(records)
    )


def test_reads_gzipped_files_through_hadoop_filesystem(spark, tmp_path):
    spark.conf.set("fs.viewfs.mounttable.crawls.link./in", tmp_path.as_uri())
    records = [
        record(f"r{n}", "http://a.example", n, body=EDGE_CASE_BODY * n)
        for n in range(3)
    ]
    write_warc(make_raw_records_df(spark, records), "viewfs://crawls/in/today")
    assert collect_sorted_rows(
        read_warc(spark, "viewfs://crawls/in/today"), "record"
    ) == sorted(zip(records))


@pytest.mark.parametrize("name, pack", FILE_FORMATS)
def test_truncated_file_error_includes_file_name(spark, tmp_path, name, pack):
    (tmp_path / name).write_bytes(
        pack(record("r", "http://a.example", 0, body=b"body")[:-1])
    )
    with pytest.raises(PythonException, match=f"{name} ends inside a record"):
        read_warc(spark, str(tmp_path)).collect()


def test_serialized_records_parse_to_original_fields(spark):
    headers = {"ETag": lit('"a:b"'), "Vary": lit("x,\r\n\ty"), "Age": lit(None)}
    block = http_message(lit("200 OK"), headers, lit(EDGE_CASE_BODY))
    record_col = warc_record({"WARC-Type": lit("response")}, block)
    records_df = spark.range(1).select(record_col.alias("record"))
    parsed = parse_records(
        records_df.union(
            make_raw_records_df(spark, [None, b"WARC/1.0\r\nWARC-Type: x\r\n\r\n\xff"])
        )
    )
    assert collect_sorted_rows(
        parsed, "record_type", "status", "headers", "payload"
    ) == [
        (None, None, None, None),
        ("response", 200, [("etag", '"a:b"'), ("vary", "x, y")], EDGE_CASE_BODY),
        ("x", None, None, b"\xff"),
    ]


def test_canonicalizes_url_variants(spark):
    expected = {
        "HTTPS://me@WWW.A.Example.:443/a/./b/../%7ec%2f#top": "a.example/a/~c%2F",
        "http://a.example?z=1&utm_source=x&a=%41": "a.example/?a=A&z=1",
        " http://a.example ": "a.example/",
        "http://a.example:443/A/?": "a.example:443/A/",
        "http://a.example/../a/b/..": "a.example/a/",
        "http://[::1]:80/100%": "[::1]/100%",
        "dns:a.example": "dns:a.example",
        None: None,
    }
    urls = make_df(spark, "url string", list(zip(expected)))
    assert (
        dict(collect_sorted_rows(urls.select("url", canonical_url(col("url")))))
        == expected
    )


def test_revisits_resolve_by_cache_validators_and_update_only_allowed_headers(spark):
    url, etag = "http://a.example/p", 'ETag: "1"'
    response_headers = [
        "Content-Type: text/html",
        etag,
        "Last-Modified: Monday",
        "Vary: a",
        "Vary: b",
    ]
    revisit_headers = [
        "vary: c",
        "Content-Type: text/plain",
        "Connection: close",
        'ETag: W/"1"',
    ]
    records = [
        record(
            "full",
            url,
            10,
            200,
            response_headers,
            EDGE_CASE_BODY,
            ["WARC-Payload-Digest: sha1:A"],
        ),
        record("error", url, 11, 500, [etag]),
        record("truncated", url, 12, 200, [etag], fields=["WARC-Truncated: length"]),
        record("nameless", None, 0, 200, [etag]),
        record("timeless", url, None, 200, [etag]),
        *[record("weak", "https://www.a.example/p#x", 9000, 304, revisit_headers)] * 2,
        record("same instant", url, 10, 304, [etag]),
        record("other tag", url, 20, 304, ['ETag: "2"', "Last-Modified: Monday"]),
        record(
            "other digest", url, 20, 304, [etag], fields=["WARC-Payload-Digest: sha1:B"]
        ),
        record("by date", url, 20, 304, ["Last-Modified: Monday"]),
        record("bare", url, 20, 304),
        record("no url", None, 20, 304, [etag]),
        record("no date", url, None, 304, [etag]),
        None,
    ]
    parsed = with_conflicting_columns(
        parse_records(make_raw_records_df(spark, records)), "at", "page", "outcome"
    )
    columns = ("record_id", "outcome", "response_id", "payload", "headers")
    actual = collect_sorted_rows(resolve_revisits(parsed), *columns)
    assert [row[:4] for row in actual] == [
        ("bare", "unverified", "full", None),
        ("by date", "resolved", "full", EDGE_CASE_BODY),
        ("no date", "no_response", None, None),
        ("no url", "no_response", None, None),
        ("other digest", "mismatch", "full", None),
        ("other tag", "mismatch", "full", None),
        ("same instant", "no_response", None, None),
        *[("weak", "resolved", "full", EDGE_CASE_BODY)] * 2,
    ]
    assert dict(actual[-1][4]) == {
        "content-type": "text/html",
        "last-modified": "Monday",
        "vary": "c",
        "etag": 'W/"1"',
    }


def test_latest_prior_response_matches_brute_force_on_hot_url(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(9)
    visits = [
        (
            rng.randrange(600),
            f"r{n}",
            f"http://a.example/{max(0, rng.randint(-20, 20))}",
            status,
        )
        for n, status in enumerate(rng.choices([200, 304], [1, 20], k=1500))
    ]
    records = [
        record(record_id, url, minute, status, ["ETag: t"], record_id.encode())
        for minute, record_id, url, status in visits
    ]
    expected = {}
    for minute, record_id, url, status in visits:
        prior_responses = [
            visit for visit in visits if visit[2:] == (url, 200) and visit[0] < minute
        ]
        if status == 304:
            expected[record_id] = (
                max(prior_responses)[1].encode() if prior_responses else None
            )
    resolved = resolve_revisits(parse_records(make_raw_records_df(spark, records)))
    assert collect_sorted_rows(resolved, "record_id", "payload") == sorted(
        expected.items()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        resolve_revisits(parse_records(make_raw_records_df(spark, []))).collect() == []
    )
