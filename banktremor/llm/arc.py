"""Convert legacy ARC web archives (Burner and Kahle 1996) to WARC.

An ARC record is a header line followed by the number of bytes it declares. The version block at the start of a file
defines the header fields. ARC has no record IDs, types or digests, so the conversion derives them.
"""

import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banktremor.llm.archives import (
    ARCHIVE_BYTES,
    parse_archives,
    read_archives,
    read_block,
)
from banktremor.llm.warc import (
    HEADERS,
    mark_revisits,
    parse_warc,
    sha1_digest,
    write_warc,
)

UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# Header patterns by ARC version. They tolerate crawler quirks: spaces in URLs and content types, and truncated or
# overlong dates.
_HEADER_PREFIX = rb"(?P<url>[A-Za-z][\w+.-]*+:.*?) (?P<ip_address>\S*+) (?P<date>[0-9]{8,17}) (?:(?P<content_type>.*?) )?"
_HEADER_V2_FIELDS = rb"(?P<result_code>[0-9]{1,3}|-) (?P<checksum>\S++) (?P<location>\S++) (?:[0-9]++|-) \S++ "
_HEADER_SUFFIX = rb"(?P<declared_length>[0-9]{1,18})\r?\n"
_HEADER_PATTERNS = {
    2: re.compile(_HEADER_PREFIX + _HEADER_V2_FIELDS + _HEADER_SUFFIX),
    1: re.compile(_HEADER_PREFIX + _HEADER_SUFFIX),
}

_VERSION_BLOCK_PREFIX = "filedesc:"
_CAPTURE_SCHEMA = (
    "arc_version int, url string, ip_address string, date string, content_type string, result_code string, "
    "checksum string, location string, declared_length long"
)
_MAX_UNREADABLE_BYTES = 1 << 20


def parse_arc(archives_df: DataFrame) -> DataFrame:
    """Parse ``read_archives`` rows into captures with their header fields, mapping '-' to null.

    Supports versions 1 and 2, and concatenated files. Records are delimited only by their declared length, so a
    payload may contain anything, including header lines. No readable bytes are dropped: incomplete records have
    ``problem`` set to 'truncated', and lines between records are returned as payloads marked 'unreadable'.
    """
    return parse_archives(archives_df, _parse_captures, _CAPTURE_SCHEMA)


def capture_id() -> Column:
    """Build a name-based UUID from a capture's archive and offset, so record IDs are stable across reruns."""
    return _uuid5_record_id(F.concat_ws("#", "archive", "offset"))


def to_warc_records(captures_df: DataFrame) -> DataFrame:
    """Convert each capture to a WARC record, using ``capture_id`` as the record ID.

    Version blocks map to 'warcinfo', HTTP and DNS responses to 'response', other documents to 'resource', and
    unreadable data to 'metadata'. Missing or invalid dates become ``UNKNOWN_DATE``.
    """
    url = F.col("url")
    is_http = F.length("http_head") > 0
    record_type = (
        F.when(url.isNull(), "metadata")
        .when(url.startswith(_VERSION_BLOCK_PREFIX), "warcinfo")
        .when(is_http | url.startswith("dns:"), "response")
        .otherwise("resource")
    )
    is_document = record_type.isin("response", "resource")
    iso_timestamp = F.regexp_replace(
        F.rpad("date", 14, "0"), "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    content_type = F.coalesce(
        F.nullif("content_type", F.lit("no-type")), F.lit("application/octet-stream")
    )
    fields = {
        "record_type": record_type,
        "record_id": capture_id(),
        "date": F.when(
            iso_timestamp.try_cast("timestamp").isNotNull(), iso_timestamp
        ).otherwise(UNKNOWN_DATE),
        "url": F.when(is_document, F.replace(url, F.lit(" "), F.lit("%20"))),
        "ip_address": F.when(
            is_document & ~F.col("ip_address").isin("0", "0.0.0.0"), F.col("ip_address")
        ),
        "payload_digest": F.when(is_document, sha1_digest(F.col("payload"))),
        "truncated": F.when(F.col("problem") != "unreadable", "unspecified"),
        "content_type": F.when(is_http, "application/http;msgtype=response").otherwise(
            content_type
        ),
    }
    columns = [
        fields.get(name, F.lit(None)).cast("string").alias(name) for name in HEADERS
    ]
    return captures_df.select(*columns, "http_head", "payload")


def convert_arc_to_warc(
    archives_df: DataFrame,
    output_dir: str,
    *,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per capture to a new directory, then read the records back and return them.

    Payloads of at least ``min_revisit_bytes`` are deduplicated; see ``mark_revisits``. Null archives, empty archives
    and empty input produce no rows. An archive listed twice is converted twice, and extra columns are ignored.
    """
    records_df = mark_revisits(
        to_warc_records(parse_arc(archives_df)), precedence, min_revisit_bytes
    )
    write_warc(records_df, output_dir, archive_bytes)
    return parse_warc(read_archives(archives_df.sparkSession, output_dir))


def _uuid5_record_id(name: Column) -> Column:
    """Return the version 5 UUID (RFC 4122) of a URL, formatted as a WARC record ID."""
    hex_digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(
        F.substring(hex_digest, 17, 1), "0123456789abcdef", "89ab" * 4
    )
    fields_pattern = "(.{8})(.{4}).(.{3})(.{4})(.{12}).*"
    return F.regexp_replace(
        F.overlay(hex_digest, variant, 17), fields_pattern, "<urn:uuid:$1-$2-5$3-$4-$5>"
    )


def _parse_captures(stream: BinaryIO) -> Iterator[dict]:
    """Yield the captures in an ARC stream.

    The version is inferred from each header line until a version block declares a supported one. It is always
    inferred for a version block's own header.
    """
    version, unparsed = None, bytearray()
    while True:
        offset, line = stream.tell(), stream.readline()
        is_version_block = line.startswith(_VERSION_BLOCK_PREFIX.encode())
        header = _parse_header(line, None if is_version_block else version)
        if unparsed and (header or not line or len(unparsed) >= _MAX_UNREADABLE_BYTES):
            yield {
                "offset": offset - len(unparsed),
                "payload": bytes(unparsed),
                "problem": "unreadable",
            }
            unparsed.clear()
        if header:
            block = read_block(
                stream,
                header["declared_length"],
                header["url"].lower().startswith("http"),
            )
            if is_version_block:
                version = {b"1 ": 1, b"2 ": 2}.get(block["payload"][:2])
            yield {"offset": offset, **header, **block}
        elif not line:
            return
        elif unparsed or line.strip():
            unparsed += line


def _parse_header(line: bytes, expected_version: int | None) -> dict | None:
    for version, pattern in _HEADER_PATTERNS.items():
        if expected_version in (None, version) and (match := pattern.fullmatch(line)):
            raw_fields = {
                name: value
                for name, value in match.groupdict().items()
                if value and value != b"-"
            }
            fields = {
                name: value.decode(errors="replace")
                for name, value in raw_fields.items()
            }
            return fields | {
                "arc_version": version,
                "declared_length": int(match["declared_length"]),
            }
    return None
