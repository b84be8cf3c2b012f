"""All records, hosts and pages in these tests are synthetic."""

import gzip
import random

import pyarrow as pa
from pyspark.sql import functions as F

from offblock.llm.warc import canonical_url, parse_records, read_warc, resolve_revisits
from tests.llm.corpus import sort_rows, table, add_conflicting_columns

REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit/"


def record(
    kind, name, minute, status, headers, payload=b"", url="http://a.example/", warc=()
):
    block = (
        "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + payload
        if status
        else b""
    )
    fields = [
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {name}",
        *warc,
        f"Content-Length: {len(block)}",
    ]
    fields += [f"WARC-Target-URI: {url}"] * bool(url)
    if minute is not None:
        fields.append(f"WARC-Date: 2024-03-31T{minute // 60:02}:{minute % 60:02}:00Z")
    return "\r\n".join(["WARC/1.1", *fields, "", ""]).encode() + block + b"\r\n\r\n"


def response(name, minute, *headers, status=200, **more):
    return record(
        "response", name, minute, status, headers, **{"payload": name.encode()} | more
    )


def revisit(
    name, minute, *headers, status=304, profile="server-not-modified", warc=(), **more
):
    return record(
        "revisit",
        name,
        minute,
        status,
        headers,
        warc=[f"WARC-Profile: {REVISIT_PROFILE_PREFIX}{profile}", *warc],
        **more,
    )


def resolved(spark, records):
    raw_df = add_conflicting_columns(
        table(spark, [(raw_record,) for raw_record in records], record=pa.binary())
    )
    return resolve_revisits(add_conflicting_columns(parse_records(raw_df))).collect()


def test_canonicalizes_urls(spark):
    cases = {
        " HTTP://User@A.Example:80?b=2&utm_source=x&a=1&#top": "http://a.example/?a=1&b=2",
        "https://a.example:443/Path/?utm_medium=y": "https://a.example/Path/",
        "https://a.example:80/p#x?y": "https://a.example:80/p",
        "dns:A.example": "dns:A.example",
        None: None,
    }
    urls_df = table(spark, [(url,) for url in cases], url=pa.string())
    assert dict(urls_df.select("url", canonical_url(F.col("url"))).collect()) == cases


def test_revisit_outcomes_for_typical_and_edge_case_records(spark):
    etag = 'ETag: "2"'
    last_modified = "Last-Modified: Fri, 01 Mar 2024 00:00:00 GMT"
    digest_prefix = "WARC-Payload-Digest: sha1:"
    records = [
        response("old", 1, 'ETag: "1"'),
        response("tied", 5, 'ETag: "1"'),
        *[response("winner", 5, etag, last_modified, warc=[f"{digest_prefix}AA"])] * 2,
        response("error", 6, etag, status=500),
        response("partial", 6, etag, status=206),
        response("cut", 7, etag, warc=["WARC-Truncated: length"]),
        response("torn", 7, etag)[:-6],
        response("undated", None, etag),
        revisit(
            "other profile", 9, etag, status=200, profile="identical-payload-digest"
        ),
        *[None, b"", b"\xff\xfe no record"],
    ]
    cases = [
        (
            revisit("by tag", 9, etag, url="<HTTP://A.example:80#x>"),
            "resolved",
            "winner",
        ),
        (
            revisit("by tag", 9, etag, url="<HTTP://A.example:80#x>"),
            "resolved",
            "winner",
        ),
        (revisit("by weak tag", 9, 'etag:W/"2"'), "resolved", "winner"),
        (revisit("by date", 9, last_modified), "resolved", "winner"),
        (
            revisit("by digest", 9, status=None, warc=[f"{digest_prefix}aa"]),
            "resolved",
            "winner",
        ),
        (response("plain 304", 9, etag, status=304), "resolved", "winner"),
        (revisit("same instant", 5, 'ETag: "1"'), "resolved", "old"),
        (revisit("older tag", 9, 'ETag: "1"', last_modified), "mismatch", "winner"),
        (
            revisit("other digest", 9, etag, warc=[f"{digest_prefix}BB"]),
            "mismatch",
            "winner",
        ),
        (revisit("bare", 9), "unverified", "winner"),
        (revisit("too early", 0, etag), "orphan", None),
        (revisit("elsewhere", 9, etag, url="http://b.example/"), "orphan", None),
        (revisit("no url", 9, etag, url=None), "orphan", None),
        (revisit("no date", None, etag), "orphan", None),
    ]
    actual = resolved(spark, records + [case[0] for case in cases])
    record_ids = [case[0].split(b"ID: ")[1].split(b"\r")[0].decode() for case in cases]
    expected = [(record_id, *case[1:]) for record_id, case in zip(record_ids, cases)]
    assert sort_rows(
        (row.record_id, row.outcome, row.source_id) for row in actual
    ) == sort_rows(expected)
    assert all(
        row.payload == (row.source_id.encode() if row.outcome == "resolved" else None)
        for row in actual
    )


def test_merges_only_permitted_headers_and_preserves_payload(spark):
    stored_headers = [
        'ETag: "1"',
        "Content-Length: 9",
        "Link: a",
        "link: b",
        "Server: one",
        "\ttwo",
        "Keep-Alive: 5",
    ]
    revisit_headers = [
        'etag: "1"',
        "Content-Length: 0",
        "Content-Encoding: br",
        "LINK: c",
        "Link: d",
    ]
    revisit_headers += ["Connection: X-Hop", "X-Hop: 1"]
    payload = bytes(range(256)) * 4000 + b"\r\n\r\nend\r\n\r\n"
    (row,) = resolved(
        spark,
        [
            response("page", 1, *stored_headers, "X-Name: é", payload=payload),
            revisit("again", 2, *revisit_headers),
        ],
    )
    expected_headers = [
        "Content-Length: 9",
        "Server: one two",
        "X-Name: é",
        'etag: "1"',
        "LINK: c",
        "Link: d",
    ]
    assert [": ".join(field) for field in row.headers] == expected_headers
    assert row.payload == payload


def test_matches_brute_force_with_skewed_urls(any_scale):
    rng = random.Random(1)
    visits = [
        (
            rng.choice([0, rng.randrange(30)]),
            rng.randrange(300),
            f"{n:04}",
            rng.random() < 0.05,
        )
        for n in range(900)
    ]
    records = [
        (response if is_response else revisit)(
            name, minute, 'ETag: "1"', url=f"http://a.example/{page}"
        )
        for page, minute, name, is_response in visits
    ]

    def find_source_payload(page, minute):
        earlier_responses = [
            (ts, name)
            for visit_page, ts, name, is_response in visits
            if is_response and visit_page == page and ts < minute
        ]
        return max(earlier_responses)[1].encode() if earlier_responses else None

    expected = [
        (name, find_source_payload(page, minute))
        for page, minute, name, is_response in visits
        if not is_response
    ]
    assert sort_rows(
        (row.record_id, row.payload) for row in resolved(any_scale, records)
    ) == sort_rows(expected)


def test_resolves_revisit_across_files(spark, tmp_path):
    nested_record = response("quoted inside a page", 1, 'ETag: "1"')
    records = [
        record("warcinfo", "info", 0, None, []),
        response("page", 1, 'ETag: "1"', payload=b"\n" + nested_record),
    ]
    (tmp_path / "first.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "second.warc").write_bytes(revisit("again", 2, 'ETag: "1"'))
    (row,) = resolve_revisits(parse_records(read_warc(spark, str(tmp_path)))).collect()
    assert (row.source_id, row.payload) == ("page", b"\n" + nested_record)


def test_handles_empty_input(spark):
    assert resolved(spark, []) == []
