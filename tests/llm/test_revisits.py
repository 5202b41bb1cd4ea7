"""Web archives and their revisits. All records, the damaged ones too, are made up for the tests."""

import gzip
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import collect_rows
from tests.llm.corpora import with_conflicting_columns
from tests.shops import parse_utc
from tillhouse.llm.revisits import merge_headers, resolve_revisits
from tillhouse.llm.urls import canonical_url
from tillhouse.llm.warc import parse_warc, read_warc
from tillhouse.operators.frames import literal_frame

START = parse_utc("2026-05-01T10:00:00")
NOT_MODIFIED = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
RECORDS_SCHEMA = (
    "record_id string, record_type string, url string, fetched_at timestamp, profile string,"
    " truncated boolean, status int, headers array<string>, payload binary"
)


def make_warc_record(record_type, second, block, *extra_headers):
    header_lines = [
        *[
            "WARC/1.1",
            f"WARC-Type: {record_type}",
            f"WARC-Record-ID: <{second}>",
            *extra_headers,
        ],
        *[
            "WARC-Target-URI: <http://a.example/é>",
            f"WARC-Date: 2026-05-01T10:00:0{second}Z",
        ],
        f"content-length: {len(block)}",
    ]
    return "\r\n".join(header_lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_canonicalizes_url_variants(spark):
    cases = {
        " HTTP://User@A.Example.:80#top": "http://a.example/",
        "https://a.example:443/x/./y/../Z?b=2&utm_source=f&a=1&": "https://a.example/x/Z?a=1&b=2",
        "https://a.example:80/%7euser/%2f%zz?gclid=1": "https://a.example:80/~user/%2F%zz",
        "http://www.a.example/../x/..": "http://www.a.example/",
        "http://[::1]/.well-known/": "http://[::1]/.well-known/",
        **dict.fromkeys(["a.example/x", "http:///x", "", None]),
    }
    urls_df = literal_frame(spark, [[url] for url in cases], "url string")
    assert dict(urls_df.select("url", canonical_url(col("url"))).collect()) == cases


def test_merge_headers_updates_only_allowed_headers(spark):
    original_headers = [
        "content-length: 5",
        "set-cookie: a",
        "set-cookie: b",
        "server: old",
        "keep-alive: 1",
    ]
    revisit_headers = [
        "content-length: 0",
        "set-cookie: c",
        "connection: close, X-Hop",
        "x-hop: 1",
        "age: 2",
    ]
    [merged] = (
        spark.range(1)
        .select(merge_headers(lit(original_headers), lit(revisit_headers)))
        .first()
    )
    assert merged == ["content-length: 5", "server: old", "set-cookie: c", "age: 2"]


def test_revisit_resolves_to_original_payload_across_warc_files(spark, tmp_path):
    body = bytes(range(256)) * 5000 + b"\r\n\r\nWARC/1.1\r\n"
    http_header = b'HTTP/1.1 200 OK\r\nETag: "1"\r\nVary: a,\r\n b\r\n\r\n'
    response = make_warc_record("response", 1, http_header + body)
    revisit = make_warc_record(
        "revisit", 2, b'HTTP/1.1 304\r\nETag: W/"1"', f"WARC-Profile: {NOT_MODIFIED}"
    )
    gzip_members = gzip.compress(
        make_warc_record("request", 0, b"GET /")
    ) + gzip.compress(response)
    (tmp_path / "one.warc.gz").write_bytes(gzip_members)
    (tmp_path / "two.warc").write_bytes(revisit)
    (tmp_path / "notes.txt").write_bytes(revisit)
    [resolved] = collect_rows(resolve_revisits(read_warc(spark, str(tmp_path))))
    assert (resolved["original_id"], resolved["original_fetched_at"]) == (
        "<1>",
        START + timedelta(0, 1),
    )
    assert (resolved["headers"], resolved["payload"]) == (
        ["vary: a, b", 'etag: W/"1"'],
        body,
    )


def test_parse_warc_flags_malformed_records_without_failing(spark):
    valid_record = make_warc_record("response", 1, b"HTTP/1.0 200\n\nbody")
    contents = [
        None,
        b"",
        b"junk\n" + valid_record,
        valid_record[:-6],
        gzip.compress(valid_record)[:30],
        b"WARC/1\n\n",
    ]
    records_df = parse_warc(
        literal_frame(spark, [[content] for content in contents], "content binary")
    )
    assert Counter(
        (row.record_type, row.truncated, row.payload) for row in records_df.collect()
    ) == {
        ("response", False, b"body"): 1,
        ("response", True, b"bo"): 1,
        ("unreadable", True, b""): 1,
        (None, True, b""): 1,
    }


def generate_crawl_records(seed):
    rng = random.Random(seed)
    for index in range(500):
        validators = [
            rng.choice(['etag: "1"', 'etag: W/"1"', 'etag: "2"']),
            "last-modified: May",
        ]
        is_revisit = rng.random() < 0.5
        fetched_at = START + timedelta(seconds=index // 2 * 2 if is_revisit else index)
        yield (
            rng.choice([f"r{index}"] * 20 + [None]),
            (
                "revisit"
                if is_revisit
                else rng.choice(["response"] * 5 + ["request", None])
            ),
            rng.choice(
                ["http://hot.example/", f"http://h{index % 30}.example/"] * 8 + [None]
            ),
            rng.choice([fetched_at] * 20 + [None]),
            rng.choice([NOT_MODIFIED] * 8 + ["x/identical-payload-digest"]),
            rng.choice([False] * 5 + [True, None]),
            304 if is_revisit else rng.choice([200] * 5 + [206, 404, None]),
            rng.choice([rng.sample(validators, rng.randint(0, 2))] * 9 + [None]),
            b"%d" % index,
        )


def brute_force_resolve_revisits(records):
    def compare_validators(revisit_headers, original_headers):
        revisit_headers, original_headers = (
            dict(line.split(": ") for line in lines or [])
            for lines in (revisit_headers, original_headers)
        )
        for name in ("etag", "last-modified"):
            if name in revisit_headers and name in original_headers:
                is_match = original_headers[name] in (
                    revisit_headers[name],
                    revisit_headers[name].removeprefix("W/"),
                )
                return "resolved" if is_match else "validator_mismatch"
        return "unverifiable" if revisit_headers or original_headers else "resolved"

    complete_responses = [
        r
        for r in records
        if (r[1], r[6]) == ("response", 200) and r[2] and r[3] and not r[5]
    ]
    for record_id, record_type, url, fetched_at, profile, *_, headers, _ in records:
        if (record_type, profile) == ("revisit", NOT_MODIFIED):
            candidates = [
                r
                for r in complete_responses
                if r[2] == url and fetched_at and r[3] < fetched_at
            ]
            latest = max(candidates, key=lambda r: r[3], default=None)
            outcome = (
                compare_validators(headers, latest[7]) if latest else "no_original"
            )
            yield record_id, outcome, latest and latest[0], (
                latest[8] if outcome == "resolved" else None
            )


@pytest.mark.usefixtures("like_a_cluster")
def test_resolve_revisits_matches_brute_force(spark):
    rows = list(generate_crawl_records(5))
    rows += rows[:60]
    records_df = with_conflicting_columns(literal_frame(spark, rows, RECORDS_SCHEMA))
    actual_df = resolve_revisits(records_df).select(
        "record_id", "outcome", "original_id", "payload"
    )
    expected = Counter(brute_force_resolve_revisits(rows))
    assert Counter(map(tuple, actual_df.collect())) == expected
    assert len({outcome for _, outcome, *_ in expected}) == 4
    assert resolve_revisits(records_df.limit(0)).collect() == []


def test_breaks_timestamp_ties_by_highest_record_id(spark):
    rows = [
        (record_id, "response", "http://a/", START, None, False, 200, [], b"")
        for record_id in "bca"
    ]
    rows.append(
        ("r", "revisit", "HTTP://A", START + timedelta(1), None, False, 304, [], b"")
    )
    assert (
        resolve_revisits(literal_frame(spark, rows, RECORDS_SCHEMA)).first().original_id
        == "c"
    )
