"""Verify that an ARC-to-WARC conversion is lossless and locate each record, so the ARC files can be retired.

Both sides are read from their files, and digests declared in the records are not trusted for the comparison. Each
record is reduced to content hashes first, so payloads are never shuffled.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banktremor.llm.arc import capture_id, parse_arc
from banktremor.llm.frames import settle
from banktremor.llm.members import GZIP_MAGIC, find_valid_members
from banktremor.llm.warc import parse_warc, with_original

PRESERVED = "preserved"

_BATCH_BYTES = 4 << 20
_MEMBER_SCHEMA = pa.schema({"archive": pa.string(), "content": pa.binary()})


def locate_records(archives: DataFrame) -> DataFrame:
    """Parse WARC records from ``read_archives`` rows and add each record's random-access location as ``place``.

    To fetch a record, read ``length`` bytes at ``start`` in ``archive`` and decompress them; the record begins at
    ``offset``. An uncompressed file is a single range. Corrupt gzip members, null content and empty input give no rows.
    """
    non_null_archives = archives.select("archive", "content").dropna(subset="content")
    records = parse_warc(
        non_null_archives.mapInArrow(
            _split_gzip_members, "archive string, content binary"
        )
    )
    start, length, name = (F.split("archive", " ", 3)[index] for index in range(3))
    location = F.struct(
        name.alias("archive"),
        start.cast("long").alias("start"),
        length.cast("long").alias("length"),
    )
    return records.withColumn(
        "place", location.withField("offset", F.col("offset"))
    ).drop("archive", "offset")


def audit_conversion(arc_archives: DataFrame, warc_archives: DataFrame) -> DataFrame:
    """Reconcile ARC captures with their converted WARC records.

    For each ``record_id``, returns the capture's ``archive``, ``offset`` and ``url``, its new location (``place``)
    and a ``status``. The status is 'preserved' if the HTTP headers and payload can be restored byte for byte,
    resolving revisit records to their original response. Otherwise it is 'missing', 'orphaned' (the original response
    is missing), 'altered', 'miscounted' (the record count differs from the number of times its archive is listed) or
    'surplus' (a record with no matching capture).

    IDs are derived from archive names, so the ARC files must be read from the same path used for the conversion.
    Null content and extra columns are ignored. If both inputs are empty, so is the result.
    """
    captures = parse_arc(arc_archives).select(
        capture_id().alias("record_id"),
        "archive",
        "offset",
        "url",
        *_content_hash_columns(),
    )
    expected = captures.groupBy(*captures.columns).agg(F.count("*").alias("n_captures"))

    record_cols = (
        "record_id",
        "record_type",
        "refers_to",
        "problem",
        "place",
        *_content_hash_columns(),
    )
    records = with_original(
        settle(
            locate_records(warc_archives)
            .dropna(subset="record_id")
            .select(*record_cols)
        ),
        "body",
    )
    restored = F.struct("head", "original.body")
    actual = records.groupBy("record_id").agg(
        F.count("*").alias("n_records"),
        F.min("place").alias("place"),
        F.bool_or(F.isnull("original")).alias("orphaned"),
        F.when(
            (F.min(restored) == F.max(restored)) & (F.count("problem") == 0),
            F.min(restored),
        ).alias("restored"),
    )
    status = (
        F.when(F.isnull("n_records"), "missing")
        .when(F.isnull("n_captures"), "surplus")
        .when(F.col("orphaned"), "orphaned")
        .when(~F.col("restored").eqNullSafe(F.struct("head", "body")), "altered")
        .when(F.col("n_records") != F.col("n_captures"), "miscounted")
        .otherwise(PRESERVED)
    )
    joined = expected.join(actual, "record_id", "full")
    return joined.select(
        "record_id", "archive", "offset", "url", "place", status.alias("status")
    )


def _content_hash_columns() -> list[Column]:
    return [
        F.unhex(F.sha2(source_col, 256)).alias(name)
        for name, source_col in (("head", "http_head"), ("body", "payload"))
    ]


def _split_gzip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit each valid gzip member as a separate archive row named ``<start> <length> <file>``."""
    rows, buffered_bytes = [], 0
    for batch in batches:
        for name, content in zip(batch["archive"].to_pylist(), batch["content"]):
            data = memoryview(content.as_buffer()).cast("B")
            for start, end in (
                find_valid_members(data)
                if _is_compressed(name, data)
                else [(0, len(data))]
            ):
                rows.append(
                    {
                        "archive": f"{start} {end - start} {name or ''}",
                        "content": bytes(data[start:end]),
                    }
                )
                if (buffered_bytes := buffered_bytes + end - start) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _MEMBER_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _MEMBER_SCHEMA)


def _is_compressed(name: str | None, data: memoryview) -> bool:
    """Detect gzip by its magic bytes, falling back to the file extension in case they are corrupt."""
    return data[: len(GZIP_MAGIC)] == GZIP_MAGIC or (name or "").endswith(".gz")
