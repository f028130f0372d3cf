"""WARC revisit resolution tests. All records, including the corrupt ones, are synthetic."""

import gzip
import random
from datetime import datetime, timedelta

from pyspark.sql.functions import col

from leadrank.llm import steps
from leadrank.llm.revisits import resolve_revisits
from leadrank.llm.warc import canonical_url, read_records
from tests.llm.support import to_multiset
from tests.support import create_df, collect_tuples

NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/server-not-modified"
)


def make_warc_record(record_id, record_type, url, minute, block, *fields):
    timestamp = datetime(2025, 1, 1) + timedelta(minutes=minute)
    header_lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {timestamp.isoformat()}Z",
        f"Content-Length: {len(block)}",
        *fields,
    ]
    return "\r\n".join([*header_lines, "", ""]).encode() + block


def response(record_id, url, minute, *headers, status=200, payload=b"page", fields=()):
    http_header = "\r\n".join([f"HTTP/1.1 {status} Status", *headers, "", ""]).encode()
    return make_warc_record(
        record_id, "response", url, minute, http_header + payload, *fields
    )


def make_revisit_record(record_id, url, minute, *headers, fields=()):
    http_header = "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "", ""]).encode()
    return make_warc_record(
        record_id, "revisit", url, minute, http_header, NOT_MODIFIED, *fields
    )


def resolve_records(spark, records):
    records_df = create_df(spark, zip(records), "record binary").selectExpr(
        "*", "1 url", "2 headers"
    )
    return resolve_revisits(records_df)


def test_revisits_resolve_to_latest_prior_response_with_skewed_urls(spark, monkeypatch):
    monkeypatch.setattr(steps, "FEWEST_ROWS_PER_TASK", 50)
    rng = random.Random(0)
    fetches = [
        (f"r{i:03d}", f"http://{rng.choice('aaabcd')}.example/", 7 * rng.randrange(300))
        for i in range(500)
    ]
    responses = fetches[:100]
    revisits = fetches[100:] + fetches[100:110]
    records = [
        response(*fetch, payload=fetch[0].encode())
        for fetch in responses + responses[:10]
    ]
    resolved_df = resolve_records(
        spark, records + [make_revisit_record(*fetch) for fetch in revisits]
    )

    def get_latest_payload(url, minute):
        earlier = [
            (ts, record_id)
            for record_id, response_url, ts in responses
            if response_url == url and ts < minute
        ]
        return max(earlier)[1].encode() if earlier else None

    expected = to_multiset(
        (record_id, get_latest_payload(url, minute))
        for record_id, url, minute in revisits
    )
    assert to_multiset(resolved_df.select("record_id", "payload")) == expected


def test_validators_determine_outcome_and_only_allowed_headers_are_updated(spark):
    url = "http://site.example/a?x=1&y=2"
    payload = b"\xff\x00\r\n\r\nbytes"
    stored_headers = [
        'ETag: "v1"',
        "Last-Modified: Mon",
        "Vary: a",
        "vary: b",
        "Content-Length: 11",
    ]
    records = [
        response(
            "page",
            url,
            1,
            *stored_headers,
            payload=payload,
            fields=["WARC-Payload-Digest: sha1:A"],
        ),
        response("error", url, 2, status=500),
        response("cut", url, 3, fields=["WARC-Truncated: length"]),
        make_revisit_record(
            "tag",
            url,
            9,
            'etag: "v1"',
            "VARY: c,\r\n d",
            "Content-Length: 0",
            "X-Own: é",
        ),
        make_revisit_record(
            "weak", "HTTP://Site.Example:80/a?y=2&utm_id=3&x=1#top", 9, 'ETag: W/"v1"'
        ),
        response("plain 304", url, 9, "Last-Modified: Mon", status=304, payload=b""),
        make_revisit_record("new tag", url, 9, 'ETag: "v2"', "Last-Modified: Mon"),
        make_revisit_record(
            "new digest", url, 9, fields=["WARC-Payload-Digest: sha1:B"]
        ),
        make_warc_record("bare", "revisit", url, 9, b"", NOT_MODIFIED),
        make_revisit_record("same instant", url, 1),
        make_revisit_record("no url", "", 9),
        make_revisit_record("no date", url, 9).replace(b"2025-01-01T", b"never"),
        make_warc_record("other", "request", url, 9, b"GET / HTTP/1.1\r\n\r\n"),
        *[None, b"", b"\xfe garbage"],
    ]
    rows_by_id = {
        row.record_id: row for row in resolve_records(spark, records).collect()
    }
    assert {
        record_id: (row.outcome, row.payload) for record_id, row in rows_by_id.items()
    } == {
        **dict.fromkeys(["tag", "weak", "plain 304"], ("resolved", payload)),
        **dict.fromkeys(["new tag", "new digest"], ("mismatch", None)),
        **dict.fromkeys(["same instant", "no url", "no date"], ("orphan", None)),
        "bare": ("unvalidated", payload),
    }
    merged_headers = [
        "Last-Modified: Mon",
        "Content-Length: 11",
        'etag: "v1"',
        "VARY: c, d",
    ]
    assert [": ".join(header) for header in rows_by_id["tag"].headers] == merged_headers
    assert [
        ": ".join(header) for header in rows_by_id["bare"].headers
    ] == stored_headers


def test_handles_empty_input(spark):
    assert resolve_records(spark, []).collect() == []


def test_canonicalises_urls(spark):
    expected_by_url = {
        "HTTPS://user@Host.Example:443": "https://host.example/",
        "<http://host.example:443/Path?gclid=1>": "http://host.example:443/Path",
        "http://host.example/?b=&&a=1#x?y": "http://host.example/?a=1&b=",
        "no address": None,
        None: None,
    }
    urls_df = create_df(spark, zip(expected_by_url), "url string")
    assert (
        dict(collect_tuples(urls_df.select("url", canonical_url(col("url")))))
        == expected_by_url
    )


def test_reads_records_from_plain_gzipped_and_truncated_files(spark, tmp_path):
    payload = b"\r\nWARC/1.0\r\n" * 300_000
    records = [
        response("r", "http://a.example/", n, payload=payload[: 50**n])
        for n in range(5)
    ]
    gzip_members = [gzip.compress(record + b"\r\n\r\n") for record in records]
    (tmp_path / "plain.warc").write_bytes(b"\r\n\r\nstray\r\n".join(records))
    (tmp_path / "whole.warc.gz").write_bytes(b"".join(gzip_members))
    (tmp_path / "damaged.warc.gz").write_bytes(b"".join(gzip_members)[:-200])
    records_df = read_records(spark, str(tmp_path)).select("record")
    assert to_multiset(records_df) == to_multiset(zip(records * 2 + records[:-1]))
