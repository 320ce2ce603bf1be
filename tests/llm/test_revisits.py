"""Test WARC revisit resolution against a brute-force scan of earlier records, using synthetic crawl data."""

import random

from tests.llm.corpus import with_conflicting_columns
from wardline.llm.revisits import resolve_revisits
from wardline.llm.warc import canonicalize_url
from wardline.operators.frames import create_local_df

PROFILE = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def record(
    kind: str,
    name: str,
    page: str,
    timestamp: int | str,
    http_message: bytes,
    *fields: str,
) -> bytes:
    date = (
        timestamp
        if isinstance(timestamp, str)
        else f"2026-01-01T00:{timestamp // 60:02}:{timestamp % 60:02}Z"
    )
    url = page if ":" in page else f"http://example.com/{page}"
    lines = [
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {name}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {date}",
        *fields,
    ]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(http_message)}", "", ""]
        ).encode()
        + http_message
        + b"\r\n\r\n"
    )


def make_http_response(status: int, *headers: str) -> bytes:
    return "\r\n".join([f"HTTP/1.1 {status} Reason", *headers, "", ""]).encode(
        "latin-1"
    )


def response(
    name: str, page: str, timestamp: int, *headers: str, body: bytes = b"body"
) -> bytes:
    return record(
        "response", name, page, timestamp, make_http_response(200, *headers) + body
    )


def revisit(name: str, page: str, timestamp: int | str, *headers: str) -> bytes:
    return record(
        "revisit", name, page, timestamp, make_http_response(304, *headers), PROFILE
    )


def resolve(spark, records: list[bytes | None]) -> dict:
    rows = resolve_revisits(
        with_conflicting_columns(create_local_df(spark, zip(records), "record binary"))
    ).collect()
    assert len(rows) == len({row.record_id for row in rows})
    return {row.record_id: row for row in rows}


def test_revisits_resolve_to_latest_prior_response_with_skewed_urls(spark, as_if_huge):
    rng = random.Random(0)
    pages = [rng.choice(["hot", f"page{rng.randrange(30)}"]) for _ in range(600)]
    captures = [
        (page, rng.randrange(150), f"{n:03}", rng.choice("aab"), n % 4 == 0)
        for n, page in enumerate(pages)
    ]
    records = [
        (
            response(
                record_id, page, timestamp, f"ETag: {etag}", body=record_id[:2].encode()
            )
            if is_response
            else revisit(record_id, page, timestamp, f"ETag: {etag}")
        )
        for page, timestamp, record_id, etag, is_response in captures
    ]
    expected = {}
    for page, timestamp, record_id, etag, is_response in captures:
        prior_responses = [
            capture
            for capture in captures
            if capture[4] and capture[0] == page and capture[1] < timestamp
        ]
        if not is_response:
            _, _, latest_id, stored_etag, _ = max(prior_responses, default=[None] * 5)
            expected[record_id] = (
                latest_id,
                latest_id[:2].encode() if stored_etag == etag else None,
            )
    assert {
        record_id: (row.response_id, row.payload)
        for record_id, row in resolve(spark, records * 2).items()
    } == expected


def test_cache_validators_determine_outcome(spark):
    old_date = "Last-Modified: Thu, 01 Jan 2026 00:00:00 GMT"
    new_date = "Last-Modified: Fri, 02 Jan 2026 00:00:00 GMT"
    cases = [
        (['ETag: "1"', old_date], ['etag:"1"', new_date], "resolved"),
        (['ETag: "1"', old_date], ['ETag: "2"', old_date], "validator_mismatch"),
        (['ETag: "1"'], ['ETag: W/"1"'], "resolved"),
        (['ETag: W/"1"'], ['ETag: W/"1"'], "resolved"),
        (['ETag: W/"1"'], ['ETag: "1"'], "validator_mismatch"),
        (['ETag: "1"', old_date], [old_date], "resolved"),
        ([old_date], [new_date], "validator_mismatch"),
        ([old_date], ['ETag: "1"'], "unverifiable"),
        ([old_date], [], "unverifiable"),
        ([], [], "resolved"),
    ]
    records = [
        response("stored", str(i), 1, *stored_headers)
        for i, (stored_headers, _, _) in enumerate(cases)
    ]
    rows_by_id = resolve(
        spark,
        records
        + [
            revisit(str(i), str(i), 2, *revisit_headers)
            for i, (_, revisit_headers, _) in enumerate(cases)
        ],
    )
    assert [rows_by_id[str(i)].outcome for i in range(len(cases))] == [
        outcome for _, _, outcome in cases
    ]
    assert all(
        (row.payload is None) == (row.headers is None) == (row.outcome != "resolved")
        for row in rows_by_id.values()
    )


def test_merges_allowed_headers_and_preserves_payload(spark):
    body = b"\r\n\r\n\xff\x00" + bytes(range(256)) * 20_000 + b"\r\n\r\n"
    stored_headers = [
        "Content-Type: a/b",
        "Set-Cookie: x",
        "Set-Cookie: y",
        "Server: caf\xe9",
        "X-Hop: old",
        "Content-Length: 5",
    ]
    revisit_headers = [
        "set-cookie: z",
        "Content-Length: 0",
        "Connection: close, X-Hop",
        "X-Hop: new",
        "Link: <a>,\r\n\t<b>",
    ]
    not_modified_record = record(
        "response",
        "again",
        "HTTP://Example.com:80/p?utm_source=x#top",
        2,
        make_http_response(304, *revisit_headers),
    )
    row = resolve(
        spark,
        [response("first", "p", 1, *stored_headers, body=body), not_modified_record],
    )["again"]
    assert [": ".join(header) for header in row.headers] == [
        "Content-Type: a/b",
        "Server: caf�",
        "X-Hop: old",
        "Content-Length: 5",
        "set-cookie: z",
        "Link: <a>, <b>",
    ]
    assert row.payload == body


def test_matches_only_complete_responses_and_skips_malformed_records(spark):
    rows_by_id = resolve(
        spark,
        [
            response("whole", "p", 1, body=b""),
            record("response", "partial", "p", 2, make_http_response(206) + b"x"),
            record(
                "response",
                "marked",
                "p",
                3,
                make_http_response(200) + b"x",
                "WARC-Truncated: length",
            ),
            response("cut", "p", 4, body=b"x" * 50)[:-20],
            record("request", "asked", "p", 5, b"GET /p HTTP/1.1\r\n\r\n"),
            record(
                "revisit",
                "same digest",
                "p",
                6,
                make_http_response(200),
                PROFILE.replace("server-not-modified", "other"),
            ),
            record("revisit", "bare", "p", 7, b"", PROFILE),
            revisit("undated", "p", "some day"),
            revisit("unaddressed", "dns:example.com", 8),
            *(
                None,
                b"",
                b"\xff\xfe",
                b"WARC/1.1\r\nContent-Length: 99999999999999\r\n\r\n",
            ),
        ],
    )
    assert {
        record_id: (row.outcome, row.response_id, row.payload)
        for record_id, row in rows_by_id.items()
    } == {
        "bare": ("resolved", "whole", b""),
        "undated": ("undated_or_unaddressed", None, None),
        "unaddressed": ("undated_or_unaddressed", None, None),
    }


def test_canonicalizes_urls(spark):
    expected = {
        "HTTPS://user:secret@Example.COM.:443": "https://example.com/",
        "<http://example.com:8080/A/b?z=1&utm_medium=m&a=2#part>": "http://example.com:8080/A/b?a=2&z=1",
        "http://example.com:443/?gclid=1&": "http://example.com:443/",
        "http://[::1]:80?q": "http://[::1]/?q",
        "http://example.com/%7euser/%41%2fb%c3%a9%?%61=%3d%z": "http://example.com/~user/A%2Fb%C3%A9%?a=%3D%z",
        "http://example.com/%2541%40%5b%60": "http://example.com/%2541%40%5B%60",
        "http://example.com/a/./b/../c//d/%2E%2e?up=../": "http://example.com/a/c//?up=../",
        "http://example.com/../../a../.b/.": "http://example.com/a../.b/",
        "/relative": None,
        None: None,
    }
    urls_df = create_local_df(spark, zip(expected), "url string")
    assert (
        dict(urls_df.selectExpr("url", canonicalize_url("url")).collect()) == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert resolve(spark, []) == {}
