"""Resolve a web archive's not-modified revisit records into full responses.

When a server returns "304 Not Modified", a crawler stores only the headers. The payload comes from the latest
earlier full response for the same URL, provided that the validators match. Its headers are then updated from the
304, as an HTTP cache would do (RFC 9111, sections 3.2 and 4.3.4).
"""

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.functions.columns import let, null_to_false
from offblock.llm.batches import Batches
from offblock.llm.tables import materialize
from offblock.operators.ranking import first_per_key
from offblock.operators.sequences import Sequences
from offblock.operators.skew import find_hot_keys, salted_join

# Connection-specific headers, dropped from both the stored response and the 304.
HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "upgrade",
)
# Headers that describe the stored payload. A 304 must not override them.
PAYLOAD_FIELDS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "transfer-encoding",
)

_BATCH_BYTES = 2**24
_BLANK_LINE = "\r\n\r\n"
_URL = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*).*"
_TRACKING_PARAMETER = r"(?i)^(?:utm_[a-z]+|fbclid|gclid)(?:=|$)|^$"


def _iter_records(content: bytes) -> Iterator[bytes]:
    stream = io.BytesIO(content)
    stream = (
        gzip.GzipFile(fileobj=stream) if content.startswith(b"\x1f\x8b") else stream
    )
    for line in stream:
        if line.startswith(b"WARC/"):
            header_lines = [line]
            while header_lines[-1].strip():
                header_lines.append(stream.readline())
            length_match = re.search(
                rb"(?im)^content-length:[ \t]*([0-9]{1,10})\s", b"".join(header_lines)
            )
            yield b"".join(
                [
                    *header_lines,
                    stream.read(int(length_match[1]) if length_match else 0),
                ]
            )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files, each under 2 GB, as one ``record`` per row. Files are not split across tasks.

    Bytes between records are skipped, truncated records are kept, and corrupt gzip data fails the read.
    """

    def split_records(batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for record in (
            raw_record
            for batch in batches
            for content in batch["content"]
            for raw_record in _iter_records(content.as_py())
        ):
            buffer.append(record)
            buffered_bytes += len(record)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch({"record": buffer})
                buffer, buffered_bytes = [], 0
        yield pa.record_batch({"record": pa.array(buffer, pa.binary())})

    archives_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return archives_df.select("content").mapInArrow(split_records, "record binary")


def _parse_header_fields(header_text: Column) -> Column:
    """Parse the headers after a message's start line into ``name`` and ``value`` structs, joining folded lines."""
    lines = F.regexp_extract_all(
        F.regexp_replace(header_text, r"\r\n[ \t]+", " "),
        F.lit(r"\n([^:\r\n]+:[^\r\n]*)"),
        1,
    )

    def parse_field(line: Column) -> Column:
        value = F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t"))
        return F.struct(
            F.rtrim(F.substring_index(line, ":", 1)).alias("name"), value.alias("value")
        )

    return F.transform(lines, parse_field)


def _get_header_value(headers: Column | str, name: str) -> Column:
    """Return the value of the first header matching `name`, which must be lowercase."""
    return F.get(F.filter(headers, lambda field: F.lower(field["name"]) == name), 0)[
        "value"
    ]


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse the binary column ``record``, which holds one uncompressed WARC record per row.

    Returns ``record_id``, ``type``, ``url``, ``date``, ``profile``, ``payload_digest`` and ``truncated``, and the
    HTTP ``status``, ``headers`` and ``payload``. Missing or malformed values are null; no rows are dropped.
    """
    # Casting to string preserves the bytes, so the lengths of these prefixes are byte offsets into the record.
    prefixes = [
        F.substring_index(F.col("record").cast("string"), _BLANK_LINE, count)
        for count in (1, 2)
    ]
    offsets_df = raw_df.select(
        "record",
        *[
            (F.octet_length(p) + 4).alias(n)
            for p, n in zip(prefixes, ["block_at", "body_at"])
        ],
    )

    def decode_slice(start: Column, stop: Column) -> Column:
        return F.make_valid_utf8(
            F.substring("record", start + 1, stop - start).cast("string")
        )

    def get_warc_field(name: str) -> Column:
        return F.nullif(
            F.rtrim(F.regexp_extract("warc", rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)),
            F.lit(""),
        )

    block_offset = F.col("block_at")
    body_offset = F.col("body_at")
    headers_df = offsets_df.withColumns(
        {
            "warc": decode_slice(F.lit(0), block_offset),
            "http": decode_slice(block_offset, body_offset),
        }
    )
    actual_length = F.octet_length("record") - block_offset
    declared_length = F.coalesce(
        get_warc_field("Content-Length").try_cast("int"), actual_length
    )
    payload_length = F.greatest(F.least(declared_length, actual_length), F.lit(0)) - (
        body_offset - block_offset
    )
    return headers_df.select(
        get_warc_field("WARC-Record-ID").alias("record_id"),
        F.lower(get_warc_field("WARC-Type")).alias("type"),
        F.btrim(get_warc_field("WARC-Target-URI"), F.lit("<>")).alias("url"),
        get_warc_field("WARC-Date").try_cast("timestamp").alias("date"),
        get_warc_field("WARC-Profile").alias("profile"),
        get_warc_field("WARC-Payload-Digest").alias("payload_digest"),
        (
            get_warc_field("WARC-Truncated").isNotNull()
            | (declared_length > actual_length)
        ).alias("truncated"),
        F.regexp_extract("http", r"^HTTP/[0-9.]+ +([0-9]{3})", 1)
        .try_cast("int")
        .alias("status"),
        _parse_header_fields(F.col("http")).alias("headers"),
        F.substring("record", body_offset + 1, payload_length).alias("payload"),
    )


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form.

    Lowercases the scheme and host, removes the user info, default port, fragment and tracking parameters, replaces
    an empty path with ``/``, and sorts the query parameters. Values that are not absolute URLs are only trimmed.
    """
    scheme, host, path, query = (
        F.regexp_extract(F.trim(url), _URL, group_index) for group_index in range(1, 5)
    )
    origin = F.regexp_replace(
        F.lower(F.concat(scheme, host)), r"^(http://.*):80$|^(https://.*):443$", "$1$2"
    )
    parameters = F.sort_array(
        F.filter(F.split(query, "&"), lambda param: ~param.rlike(_TRACKING_PARAMETER))
    )
    normalized = F.concat(
        origin, F.greatest(path, F.lit("/")), F.lit("?"), F.array_join(parameters, "&")
    )
    return F.when(scheme == "", F.trim(url)).otherwise(
        F.regexp_replace(normalized, r"\?$", "")
    )


def _validators() -> Column:
    etag, last_modified = (
        _get_header_value("headers", name) for name in ("etag", "last-modified")
    )
    return F.struct(
        etag.alias("etag"),
        last_modified.alias("modified"),
        F.lower("payload_digest").alias("digest"),
    )


def _validators_match(revisit: Column, stored: Column) -> Column:
    """Check whether a revisit's validators match the stored response's. Return null if none can be compared."""
    # A weak ETag matches a weak or strong ETag with the same value; a strong ETag requires an exact match.
    etag_matches = (revisit.etag == stored.etag) | (
        revisit.etag == F.concat(F.lit("W/"), stored.etag)
    )
    algorithms = [
        F.substring_index(validators.digest, ":", 1) for validators in (revisit, stored)
    ]
    digest_matches = F.when(
        algorithms[0] == algorithms[1], revisit.digest == stored.digest
    )
    return F.least(
        F.coalesce(etag_matches, revisit.modified == stored.modified), digest_matches
    )


def _drop_headers(headers: Column, names: Column) -> Column:
    def filter_headers(excluded_names: Column) -> Column:
        return F.filter(
            headers,
            lambda field: ~null_to_false(
                F.array_contains(excluded_names, F.lower(field["name"]))
            ),
        )

    return let(names, filter_headers)


def merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Return the stored end-to-end headers that the 304 does not replace, followed by the 304's permitted headers."""

    def get_end_to_end_headers(headers: Column, *excluded: str) -> Column:
        connection_options = F.split(
            F.lower(F.coalesce(_get_header_value(headers, "connection"), F.lit(""))),
            r"\s*,\s*",
        )
        return _drop_headers(
            F.coalesce(headers, F.array()),
            F.concat(F.lit([*HOP_BY_HOP_HEADERS, *excluded]), connection_options),
        )

    def merge(updates: Column) -> Column:
        replaced_names = F.transform(updates, lambda field: F.lower(field["name"]))
        return F.concat(
            _drop_headers(get_end_to_end_headers(stored_headers), replaced_names),
            updates,
        )

    return let(get_end_to_end_headers(revisit_headers, *PAYLOAD_FIELDS), merge)


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Resolve each not-modified record against its source response. The input has the `parse_records` schema.

    A not-modified record is a revisit with the profile ``server-not-modified``, or a revisit or response with
    status 304. Its source is the latest strictly earlier, complete response with status 200 and the same canonical
    URL; ties go to the highest ``record_id``. There is no fallback to an older response.

    Returns one row per not-modified record, with ``record_id``, ``url``, ``canonical_url``, ``date``, ``source_id``,
    ``source_date`` and ``outcome``: ``resolved``; ``mismatch`` if the ETag (or else Last-Modified) or the payload
    digest differs; ``unverified`` if none can be compared; or ``orphan`` if there is no source, as with a null URL
    or date. Only resolved rows have the merged ``headers`` and the source's ``payload``.

    Duplicate revisits are preserved, and duplicate responses are deduplicated. Other columns are ignored, and
    empty input gives empty output. The input may be arbitrarily skewed by URL.
    """
    is_source = F.expr("type = 'response' AND status = 200") & ~null_to_false(
        "truncated"
    )
    is_source &= F.col("url").isNotNull() & F.col("date").isNotNull()
    has_not_modified_profile = (F.col("type") == "revisit") & F.col("profile").endswith(
        "/server-not-modified"
    )
    is_revisit = has_not_modified_profile | F.col("type").isin(
        "revisit", "response"
    ) & (F.col("status") == 304)
    # Record ids can be duplicated or missing in real archives, so the join key hashes other fields too.
    join_key = F.unhex(
        F.md5(
            F.to_json(
                F.struct(
                    "record_id",
                    "url",
                    F.unix_micros("date"),
                    "payload_digest",
                    "headers",
                )
            )
        )
    )

    # As-of join: put responses and revisits in one timeline per URL, without the payloads.
    timeline_df = records_df.filter(is_source | is_revisit).select(
        F.struct(canonical_url(F.col("url")).alias("url")).alias("resource"),
        null_to_false(is_source).alias("is_source"),
        join_key.alias("key"),
        _validators().alias("validators"),
        F.when(is_revisit, F.col("headers")).alias("fresh"),
        *["record_id", "url", "date"],
    )
    timeline_df = materialize(timeline_df, "capture-timeline")
    order_cols = ["date", "is_source", "record_id", "key"]
    is_skewed = bool(find_hot_keys(timeline_df, ["resource"]))
    source_metadata = F.when(
        F.col("is_source"), F.struct("key", "record_id", "date", "validators")
    )
    matched_df = (
        Sequences.of(timeline_df, ["resource"], order_cols, split=is_skewed)
        .last_known("source", source_metadata)
        .rows
    )

    is_match = _validators_match(F.col("validators"), F.col("source.validators"))
    outcome = (
        F.when(F.col("source").isNull(), "orphan")
        .when(is_match, "resolved")
        .when(~is_match, "mismatch")
    )
    revisits_df = matched_df.filter("NOT is_source").select(
        "record_id",
        "url",
        F.col("resource.url").alias("canonical_url"),
        "date",
        F.col("source.record_id").alias("source_id"),
        F.col("source.date").alias("source_date"),
        outcome.otherwise("unverified").alias("outcome"),
        "fresh",
        # Unresolved rows keep their own join key, which matches nothing and avoids skewing a single partition.
        F.when(is_match, F.col("source.key")).otherwise(F.col("key")).alias("key"),
    )

    responses_df = records_df.filter(is_source).select(
        join_key.alias("key"), "headers", "payload"
    )
    sources_df = first_per_key(responses_df, ["key"], ["payload"])
    hot_keys = find_hot_keys(revisits_df, ["key"]) if is_skewed else []
    joined_df = salted_join(
        revisits_df,
        sources_df,
        ["key"],
        hot_keys,
        F.struct("record_id", "date"),
        "left",
    )
    is_resolved = F.col("outcome") == "resolved"
    resolved_cols = {
        "headers": merge_headers(F.col("headers"), F.col("fresh")),
        "payload": F.col("payload"),
    }
    return joined_df.withColumns(
        {name: F.when(is_resolved, value) for name, value in resolved_cols.items()}
    ).drop("key", "fresh")
