"""Tests for WARC revisit resolution. All hosts and captures are synthetic."""

import random
from datetime import UTC, datetime

from pyspark.sql.functions import col, concat, lit

from homestand.llm.revisits import resolve_revisits
from homestand.llm.warc import canonical_url, parse_records
from tests.comparison import assert_rows_equal
from tests.llm.corpora import with_clashing_columns

REVISIT_PROFILE_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/server-not-modified\r\n"
)


def record(
    record_id, warc_type, url, hour, status, headers="", body=b"", extra=""
) -> bytes:
    block = (
        "\r\n".join(filter(None, [f"HTTP/1.1 {status} Reason", headers])).encode()
        + b"\r\n\r\n"
        + body
    )
    date = (
        "never"
        if hour is None
        else datetime.fromtimestamp(hour * 3600, UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    warc_header = f"WARC/1.1\r\nwarc-type: {warc_type}\r\nWARC-Record-ID: {record_id}\r\nWARC-Target-URI: {url}\r\nWARC-Date: {date}\r\n"
    return (
        f"{warc_header}{extra}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def response(
    record_id, url, hour, headers="", status=200, extra="", body=None
) -> bytes:
    return record(
        record_id,
        "response",
        url,
        hour,
        status,
        headers,
        record_id.encode() if body is None else body,
        extra,
    )


def revisit(record_id, url, hour, headers="", extra="") -> bytes:
    return record(
        record_id,
        "revisit",
        url,
        hour,
        304,
        headers,
        extra=REVISIT_PROFILE_HEADER + extra,
    )


def resolved(spark, records):
    df = parse_records(
        with_clashing_columns(
            spark.createDataFrame([(raw,) for raw in records], "record binary")
        )
    )
    return resolve_revisits(
        df.withColumns(
            {name: lit("mine") for name in ("url", "kind", "original", "source")}
        )
    )


def test_canonicalises_urls(spark):
    cases = [
        (
            "<HTTP://User:pw@Example.ORG:80?b=2&utm_source=x&a=1#top>",
            "http://example.org/?a=1&b=2",
        ),
        ("https://example.org:443/A/b/?", "https://example.org/A/b/"),
        ("http://example.org:443/a@b?x=$1", "http://example.org:443/a@b?x=$1"),
        ("no url # a # b", None),
        ("", None),
        (None, None),
    ]
    urls_df = spark.createDataFrame(cases, "url string, expected string")
    assert_rows_equal(urls_df.select("url", canonical_url(col("url"))), cases)


def test_revisits_resolve_to_latest_prior_full_response_with_skewed_urls(spark):
    rng = random.Random(1)
    captures = [
        (
            f"r{i:03}",
            rng.choice(["hot"] * 5 + list("abcde")),
            rng.randrange(200),
            rng.choice([200, 200, 304, 304, 500]),
        )
        for i in range(400)
    ]
    records = [
        (
            revisit(record_id, f"http://H.example/{page}#x", hour)
            if status == 304
            else response(record_id, f"http://h.example:80/{page}", hour, status=status)
        )
        for record_id, page, hour, status in captures
    ]
    expected = []
    for record_id, page, hour, _ in (
        capture for capture in captures if capture[3] == 304
    ):
        prior_responses = [
            (h, rid)
            for rid, p, h, status in captures
            if status == 200 and p == page and h < hour
        ]
        original = max(prior_responses, default=(0, None))[1]
        expected.append(
            (
                record_id,
                original,
                "resolved" if original else "no_original",
                original and original.encode(),
            )
        )
    assert_rows_equal(
        resolved(spark, records).select(
            "record_id", "original_id", "outcome", "payload"
        ),
        expected,
    )


def test_cache_validators_determine_outcome(spark):
    cases = {
        "weak": ('ETag: "a"', 'etag:  W/"a" ', "", "resolved"),
        "changed": (
            'ETag: "a"\r\nLast-Modified: Monday',
            'ETag: "b"\r\nLast-Modified: Monday',
            "",
            "mismatch",
        ),
        "tag_wins": (
            'ETag: "a"\r\nLast-Modified: Monday',
            'ETag: "a"\r\nLast-Modified: Friday',
            "",
            "resolved",
        ),
        "dated": (
            'ETag: "a"\r\nLast-Modified: Monday',
            "Last-Modified: Monday",
            "",
            "resolved",
        ),
        "redated": ("Last-Modified: Monday", "Last-Modified: Friday", "", "mismatch"),
        "digest": (
            'ETag: "a"',
            'ETag: "a"',
            "WARC-Payload-Digest: sha1:OTHER\r\n",
            "mismatch",
        ),
        "unlike": ("Last-Modified: Monday", 'ETag: "a"', "", "unverified"),
    }
    records = []
    for name, (original_headers, revisit_headers, extra, _) in cases.items():
        url = f"http://h.example/{name}"
        records.append(
            response(
                f"{name}-full",
                url,
                1,
                original_headers,
                extra="WARC-Payload-Digest: sha1:A\r\n",
            )
        )
        records.append(revisit(name, url, 2, revisit_headers, extra))
    outcomes_df = resolved(spark, records).select(
        "record_id", "outcome", col("payload").isNotNull()
    )
    assert_rows_equal(
        outcomes_df,
        [(name, case[-1], case[-1] == "resolved") for name, case in cases.items()],
    )


def test_merges_only_allowed_headers_and_preserves_payload_bytes(spark):
    body = b"\xff\xc3\r\n\r\n" + bytes(range(256)) * 8000
    stored = "Content-Length: 9\r\nContent-Type: a/b\r\nLink: one\r\nlink: two\r\nX-Old: é\r\n folded\r\nDate: then"
    update = "Content-Length: 0\r\nLINK: three\r\nConnection: close, X-Hop\r\nX-Hop: 1\r\nDate: now\r\nX-New: 1"
    records = [
        response("a", "http://h.example", 1, stored, body=body),
        revisit("b", "http://h.example/", 99, update),
    ]
    merged = "Content-Length: 9\r\nContent-Type: a/b\r\nX-Old: é\r\n folded\r\nLINK: three\r\nDate: now\r\nX-New: 1"
    assert_rows_equal(
        resolved(spark, records).select("headers", "payload"), [(merged, body)]
    )


def test_handles_malformed_truncated_and_duplicate_records_and_empty_input(spark):
    url = "http://h.example/"
    records = [
        None,
        b"",
        b"WARC/1.1",
        b"\xff\r\n\r\n",
        response("", url, 2),
        *[response("a", url, 1)] * 2,
    ]
    records += [
        response("cut", url, 2, extra="WARC-Truncated: length\r\n"),
        record("other", "revisit", url, 3, 200),
    ]
    records += [
        revisit("when", url, None),
        revisit("where", "?", 3),
        *[revisit("twice", url, 3)] * 2,
    ]
    expected = [("twice", "resolved", b"a")] * 2 + [
        ("when", "unaddressed", None),
        ("where", "unaddressed", None),
    ]
    assert_rows_equal(
        resolved(spark, records).select("record_id", "outcome", "payload"), expected
    )
    assert resolved(spark, []).count() == 0


def test_normalises_percent_encoding_and_dot_segments_idempotently(spark):
    cases = {
        "/%7euser/%41%2d1": "/~user/A-1",
        "/a%2fb/%c3%a9%20?q=%3d%62&%75tm_source=x": "/a%2Fb/%C3%A9%20?q=%3Db",
        "/100%/%zz/%2541/%4": "/100%/%zz/%2541/%4",
        "/a/b/c/./../../g": "/a/g",
        "/a/b/..": "/a/",
        "/a/.": "/a/",
        "/../../a/%2E%2e": "/",
        "/a//../b/.hidden/..x?next=/../y": "/a/b/.hidden/..x?next=/../y",
    }
    paths_df = spark.createDataFrame([(path,) for path in cases], "path string")
    canonical = canonical_url(concat(lit("http://example.org"), "path"))
    expected = [
        (path, *[f"http://example.org{normalised}"] * 2)
        for path, normalised in cases.items()
    ]
    assert_rows_equal(
        paths_df.select("path", canonical, canonical_url(canonical)), expected
    )
