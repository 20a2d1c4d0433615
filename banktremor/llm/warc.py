"""Writing, reading and deduplicating web archives in the WARC 1.1 format (ISO 28500).

A records DataFrame has the columns of ``HEADERS`` (null for missing fields), plus the content block split into
``http_head`` and ``payload``. The payload is kept as transmitted, without decoding any transfer encoding.
"""

import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banktremor.llm.archives import (
    ARCHIVE_BYTES,
    parse_archives,
    read_block,
    write_archives,
)
from banktremor.llm.frames import join_lookup, column, settle, temp_column_name

# Maps column names to standard WARC header fields.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "payload_digest": "WARC-Payload-Digest",
    "truncated": "WARC-Truncated",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "content_type": "Content-Type",
}
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The base32 alphabets used by Spark's conv() and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_VERSION_LINE = re.compile(rb"WARC/[0-9]+\.[0-9]+\r?\n")


def sha1_digest(data: Column) -> Column:
    """Return the SHA-1 digest in WARC format: ``sha1:`` followed by 32 base32 characters."""
    hex_chunks = F.regexp_extract_all(F.sha1(data), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.concat(F.lit("sha1:"), F.translate(digits, _SPARK_DIGITS, _BASE32_DIGITS))


def escape_line_breaks(value: Column) -> Column:
    """Percent-encode carriage returns and line feeds."""
    return F.replace(
        F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )


def mark_revisits(
    records: DataFrame, order_by: Column | None = None, min_bytes: int = 0
) -> DataFrame:
    """Deduplicate untruncated responses by payload, converting all but the first into revisit records.

    Only payloads of at least ``min_bytes`` are considered. Duplicates are sorted ascending by ``order_by`` (the date
    by default), nulls last, with ties broken by record id. A revisit keeps its HTTP head and digest, has an empty
    payload, and refers to the original response. Rows that share a record id are treated identically.

    The input is scanned twice. Only digests are aggregated and the result is joined back on record id, so even a
    payload that makes up a third of the archives does not create a hot key for the payload rows.
    """
    payload = F.col("payload")
    sort_key = F.col("date") if order_by is None else order_by
    is_eligible = (
        (F.col("record_type") == "response")
        & F.isnull("truncated")
        & (F.length(payload) >= min_bytes)
    )
    candidate = F.struct(
        sort_key.isNull().alias("last"),
        sort_key.alias("order"),
        "record_id",
        "url",
        "date",
    )
    candidates_df = settle(
        records.filter(is_eligible).select(
            F.unhex(F.sha2(payload, 256)).alias("sha"), candidate.alias("own")
        )
    )
    originals_df = (
        candidates_df.groupBy("sha")
        .agg(F.min("own").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates_df = join_lookup(
        candidates_df, F.col("sha"), originals_df, F.col("sha"), "first"
    ).filter("own.record_id != first.record_id")

    temp_col = temp_column_name()
    revisits_df = settle(
        duplicates_df.select("own.record_id", F.col("first").alias(temp_col)).distinct()
    )
    original = F.col(temp_col)
    revisit_fields = {
        "record_type": F.lit("revisit"),
        "profile": F.lit(IDENTICAL_PAYLOAD),
        "refers_to": original["record_id"],
        "refers_to_url": original["url"],
        "refers_to_date": original["date"],
        "payload": F.lit(b""),
    }
    joined_df = join_lookup(
        records, F.col("record_id"), revisits_df, F.col("record_id"), temp_col
    )
    updates = {
        field: F.when(original.isNull(), F.col(field)).otherwise(value)
        for field, value in revisit_fields.items()
    }
    return joined_df.withColumns(updates).drop(temp_col)


def with_original(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the given ``columns`` of the record that stores each record's payload.

    A revisit resolves to the record it refers to, or null if that is missing. Any other record resolves to itself.
    The input is scanned twice, so it should be persisted.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = records.filter(~is_revisit & F.isnotnull("record_id")).groupBy(
        "record_id"
    )
    originals = originals.agg(
        F.first(F.struct(*map(column, columns))).alias("original")
    )
    join_key = F.when(is_revisit, F.col("refers_to")).otherwise(F.col("record_id"))
    return join_lookup(records, join_key, originals, F.col("record_id"), "original")


def write_warc(
    records: DataFrame, output_dir: str, archive_bytes: int = ARCHIVE_BYTES
) -> None:
    """Write records to a new directory as ``.warc.gz`` files, adding each record's content length and block digest.

    Null or missing fields are omitted, a null head or payload is written as empty, and other columns are ignored.
    Line breaks in field values are percent-encoded to prevent header injection.
    """
    block = F.concat(
        *[F.coalesce(name, F.lit(b"")) for name in ("http_head", "payload")]
    )
    fields = {
        header: F.col(name)
        for name, header in HEADERS.items()
        if name in records.columns
    }
    fields |= {
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": F.length(block).cast("string"),
    }
    lines = [
        F.concat(F.lit(f"{header}: "), escape_line_breaks(value))
        for header, value in fields.items()
    ]
    warc_header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines).cast("binary")
    separator = F.lit(b"\r\n\r\n")
    record = F.concat(warc_header, separator, block, separator).alias("record")
    write_archives(
        records.select(record), output_dir, ".warc.gz", archive_bytes=archive_bytes
    )


def parse_warc(archives: DataFrame) -> DataFrame:
    """Parse the output of ``read_archives`` into records, verifying the SHA-1 block digest where one is declared.

    ``problem`` is 'truncated', 'wrong digest', 'unverified' or 'broken compression'; or 'unreadable' for a
    placeholder row covering the lines skipped before the next record. Empty input returns an empty DataFrame.
    """
    records = parse_archives(
        archives,
        _iter_records,
        ", ".join(f"{name} string" for name in (*HEADERS, "block_digest")),
    )
    expected_digest = F.when(
        F.col("block_digest").rlike(r"\Asha1:[A-Z2-7]{32}\z"), F.col("block_digest")
    )
    digest_error = F.when(
        expected_digest != sha1_digest(F.concat("http_head", "payload")), "wrong digest"
    )
    return records.withColumn("problem", F.coalesce("problem", digest_error))


def _iter_records(stream: BinaryIO) -> Iterator[dict]:
    skipping = False
    while line := stream.readline():
        offset = stream.tell() - len(line)
        fields = _read_header_fields(stream) if _VERSION_LINE.fullmatch(line) else {}
        if re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
            record = {
                name: fields.get(header.lower()) for name, header in HEADERS.items()
            }
            is_http = fields.get("content-type", "").startswith("application/http")
            block = read_block(stream, int(fields["content-length"]), is_http)
            yield {
                "offset": offset,
                "block_digest": fields.get("warc-block-digest"),
                **record,
                **block,
            }
            skipping = False
        elif line.strip() and not skipping:
            yield {"offset": offset, "problem": "unreadable"}
            skipping = True


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Read header fields up to the next blank line, lowercasing names and unfolding indented continuation lines."""
    lines = []
    while (line := stream.readline()).strip():
        lines.append(line)
    pairs = (
        line.partition(b":")
        for line in re.sub(rb"\r?\n[ \t]+", b" ", b"".join(lines)).split(b"\n")
    )
    return {
        name.lower().decode(errors="replace"): value.strip().decode(errors="replace")
        for name, _, value in pairs
    }
