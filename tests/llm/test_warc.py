"""Tests for WARC reading and revisit resolution. All records, including malformed ones, are synthetic."""

import gzip
import random
from collections import Counter
from datetime import datetime

import pytest

from tellerlake.llm.revisits import resolve_revisits
from tellerlake.llm.urls import canonical_url
from tellerlake.llm.warc import parse_records, read_warc
from tests.llm.support import documents
from tests.support import row_multiset, session_settings

URL = "https://example.com/a?x=1&y=2"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/"
TAG = 'ETag: "v1"'


def record(record_id, day, kind, status, headers, body=b"", url=URL, extra=()):
    http_block = (
        "\r\n".join([f"HTTP/1.1 {status} Any", *headers, "", ""]).encode() + body
    )
    warc_headers = [
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {record_id}",
        *extra,
        f"content-length: {len(http_block)}",
    ]
    warc_headers += [f"WARC-Date: 2025-01-{day:02}T02:30:00Z"] if day else []
    warc_headers += [f"WARC-Target-URI: {url}"] if url else []
    return "\r\n".join(["WARC/1.1", *warc_headers, "", ""]).encode() + http_block


def response(record_id, day, *headers, status=200, **options):
    return record(
        record_id,
        day,
        "response",
        status,
        headers,
        **{"body": record_id.encode(), **options},
    )


def revisit(record_id, day, *headers, profile="server-not-modified", url=URL):
    return record(
        record_id,
        day,
        "revisit",
        304,
        headers,
        url=url,
        extra=[f"WARC-Profile: {PROFILE}{profile}"],
    )


def resolved(spark, records):
    parsed_df = parse_records(
        documents(spark, [(raw_record,) for raw_record in records], "record binary")
    )
    return resolve_revisits(
        parsed_df.selectExpr(
            "*", "1 AS url", "2 AS original", "3 AS is_full", "4 AS outcome"
        )
    )


def test_canonical_urls(spark):
    expected = {
        "HTTPS://user@Example.COM.:443/a?y=2&utm_source=feed&x=1#top": URL,
        "http://example.com": "http://example.com/",
        "http://example.com:443/Path?": "http://example.com:443/Path",
        "http://[::1]:80/é": "http://[::1]/é",
        "not a url": None,
        "http://": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert dict(urls_df.select("url", canonical_url("url")).collect()) == expected


@pytest.mark.parametrize("name", ["crawl.warc", "crawl.warc.gz"])
def test_read_warc_preserves_payload_bytes(spark, tmp_path, name):
    nested_body = b"x\r\n\r\n" + response("inner", 1) + b"\r\n\r\n"
    bodies = [
        b"",
        bytes(range(256)),
        nested_body,
        "é\r\n\r\n".encode(),
        random.Random(1).randbytes(3_000_000),
    ]
    records = [
        response(f"r{index}", 1, "X-Note: é", " folded", body=body)
        for index, body in enumerate(bodies)
    ]
    encode = gzip.compress if name.endswith(".gz") else bytes
    truncated_record = response("cut", 1, body=b"0123456789")[:-7]
    (tmp_path / name).write_bytes(
        b"".join(encode(raw_record + b"\r\n\r\n") for raw_record in records)
        + encode(truncated_record)
    )
    (tmp_path / f"second_{name}").write_bytes(encode(records[1] + b"\r\n\r\n"))
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        rows = read_warc(spark, str(tmp_path)).collect()
    assert Counter(
        (row.record_id, bytes(row.payload), row.truncated) for row in rows
    ) == Counter(
        [
            *((f"r{index}", bodies[index], False) for index in (0, 1, 1, 2, 3, 4)),
            ("cut", b"012", True),
        ]
    )
    assert {
        (row.warc_date, row.status, row.target_uri, *row.headers)
        for row in rows
        if not row.truncated
    } == {(datetime(2025, 1, 1, 2, 30), 200, URL, ("X-Note", "é folded"))}


def test_uncompressed_file_is_read_across_partitions(spark, tmp_path):
    (tmp_path / "long.warc").write_bytes(
        b"".join(response(f"r{index}", 1) + b"\r\n\r\n" for index in range(300))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3001"}):
        actual = row_multiset(
            read_warc(spark, str(tmp_path)).select("record_id", "truncated")
        )
    assert actual == Counter((f"r{index}", False) for index in range(300))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_latest_prior_response_matches_brute_force(spark):
    rng = random.Random(2)
    captures = [
        (
            f"c{index:03}",
            rng.randrange(1, 29),
            rng.random() < 0.3,
            f"http://h/{rng.choice('aaaabcdefg')}",
        )
        for index in range(400)
    ]
    records = [
        (response if is_full else revisit)(record_id, day, TAG, url=url)
        for record_id, day, is_full, url in captures
    ]

    def find_original_id(day, url):
        prior_responses = [
            (capture_day, record_id)
            for record_id, capture_day, is_full, capture_url in captures
            if is_full and capture_url == url and capture_day < day
        ]
        return max(prior_responses, default=(0, None))[1]

    actual_df = resolved(spark, records + records[:30]).selectExpr(
        "record_id", "original_id", "string(payload)"
    )
    assert row_multiset(actual_df) == Counter(
        (record_id, find_original_id(day, url), find_original_id(day, url))
        for record_id, day, is_full, url in captures + captures[:30]
        if not is_full
    )


def test_revisit_outcomes_for_cache_validators_and_unusable_records(spark):
    last_modified = "Last-Modified: Mon, 02 Dec 2024 08:00:00 GMT"
    unusable_records = [
        response("partial", 3, TAG, status=206),
        response("clipped", 3, TAG, extra=["WARC-Truncated: length"]),
        response("undated", None, TAG),
        response("nowhere", 1, TAG, url=None),
        revisit("other profile", 5, TAG, profile="identical-payload-digest"),
        *(
            None,
            b"",
            b"\xff\xfe garbage",
            b"WARC/1.1\r\nContent-Length: -3\r\nWARC-Date: soon\r\n\r\n",
        ),
    ]
    cases = {
        "resolved": [
            revisit("strong", 5, TAG, url="HTTPS://EXAMPLE.com/a?y=2&x=1#z"),
            revisit("weak", 5, 'etag: W/"v1"'),
            revisit("by time", 5, last_modified),
            response("plain 304", 5, TAG, status=304),
        ],
        "validator_mismatch": [
            revisit("tag wins", 5, 'ETag: "v2"', last_modified),
            revisit("later", 5, "Last-Modified: x"),
        ],
        "no_common_validator": [revisit("bare", 5)],
        "no_earlier_response": [
            revisit("tie", 2, TAG),
            revisit("no date", None, TAG),
            revisit("no url", 5, TAG, url=None),
        ],
    }
    rows = resolved(
        spark,
        [
            response("page", 2, TAG, last_modified),
            *unusable_records,
            *sum(cases.values(), []),
        ],
    ).collect()
    assert Counter(row.outcome for row in rows) == {
        outcome: len(records) for outcome, records in cases.items()
    }
    for row in rows:
        assert any(
            f"ID: {row.record_id}\r".encode() in raw_record
            for raw_record in cases[row.outcome]
        )
        assert row.payload == (b"page" if row.outcome == "resolved" else None)
    assert resolved(spark, []).isEmpty()


def test_only_permitted_headers_are_updated(spark):
    stored_response = response(
        "page",
        1,
        "Content-Length: 4",
        "Vary: a",
        "vary: b",
        "Server: old",
        "X-Hop: old",
        TAG,
    )
    header_updates = (
        "Content-Length: 0",
        "VARY: c",
        "Link: 1",
        "Link: 2",
        "Connection: X-Hop",
        "X-Hop: new",
    )
    revisit_record = revisit("again", 2, *header_updates, TAG)
    (row,) = resolved(spark, [stored_response, revisit_record]).collect()
    assert [": ".join(header) for header in row.headers] == [
        *("Content-Length: 4", "Server: old", "X-Hop: old"),
        *("VARY: c", "Link: 1", "Link: 2", TAG),
    ]
