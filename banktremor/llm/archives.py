"""Shared ARC and WARC I/O for web archives on any Spark-supported file system.

An archive is a sequence of records, each usually compressed as a separate gzip member. Archives are not splittable,
so each task reads a whole file (up to 2 GB) and decompresses it one record at a time.
"""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from banktremor import filesystem
from banktremor.llm.members import GZIP_MAGIC, stretches

ARCHIVE_BYTES = 64 << 20

_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 4_096
_READ_BYTES = 1 << 20
_MAX_CONCURRENT_RENAMES = 16
_HTTP_HEADER_PATTERN = re.compile(rb"HTTP/.*?\n\r?\n", re.DOTALL)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files at ``path`` (globs allowed) into ``archive`` (file path) and ``content`` columns."""
    filesystem.require_path_exists(spark, path, "the web archives")
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select(F.col("path").alias("archive"), "content")


def parse_archives(
    archives_df: DataFrame,
    parser: Callable[[BinaryIO], Iterator[dict]],
    fields_ddl: str,
) -> DataFrame:
    """Parse plain or gzipped archives into records with ``parser``. Null content is treated as an empty archive.

    In addition to the columns in ``fields_ddl``, each record has its ``archive``, its ``offset`` in the uncompressed
    file, its block split into ``http_head`` and ``payload``, and a nullable ``problem``. Corrupt gzip members produce
    one 'broken compression' record, which advances the offset by one byte, and parsing resumes at the next valid
    member. Records recovered from corrupt members are flagged 'unverified', unless the file was only truncated.
    Malformed files never fail the job.
    """
    common_fields_ddl = "http_head binary, payload binary, problem string"
    schema = StructType.fromDDL(
        f"archive string, offset long, {fields_ddl}, {common_fields_ddl}"
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for archive_path, content in zip(
                batch["archive"].to_pylist(), batch["content"]
            ):
                for record in _iter_records(content.as_buffer(), parser):
                    rows.append(
                        {
                            "archive": archive_path,
                            "http_head": b"",
                            "payload": b"",
                            **record,
                        }
                    )
                    buffered_bytes += len(rows[-1]["payload"])
                    if buffered_bytes >= _BATCH_BYTES or len(rows) == _BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return (
        archives_df.select("archive", "content")
        .dropna(subset="content")
        .mapInArrow(parse_partition, schema)
    )


def read_block(stream: BinaryIO, length: int, may_be_http: bool) -> dict:
    """Read the next ``length`` bytes into record fields. Reads are chunked because a corrupt length may be huge."""
    chunks, remaining = [], length
    while remaining and (chunk := stream.read(min(remaining, _READ_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    block = b"".join(chunks)
    header = (
        match[0]
        if may_be_http and (match := _HTTP_HEADER_PATTERN.match(block))
        else b""
    )
    return {
        "http_head": header,
        "payload": block[len(header) :],
        "problem": "truncated" if remaining else None,
    }


def write_archives(
    records_df: DataFrame,
    output_dir: str,
    suffix: str,
    opening: bytes = b"",
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write each binary ``record`` as a gzip member, in files of about ``archive_bytes`` that start with ``opening``.

    ``output_dir`` must not exist. Files are committed by Spark's text writer, so failed tasks leave no orphaned or
    duplicate records. That writer appends a separator to every row, so each row holds an entire file and the
    separator supplies its last byte.
    """
    files_df = records_df.select("record").mapInArrow(
        partial(_build_archive_files, opening, archive_bytes), "file binary"
    )
    files_df.select(F.col("file").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(output_dir, "none", "\0")

    spark = records_df.sparkSession
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(output_dir).getFileSystem(spark._jsc.hadoopConfiguration())

    def rename_part_file(name: str) -> None:
        if not fs.rename(
            hadoop_path(output_dir, name),
            hadoop_path(output_dir, name.removesuffix(".txt") + suffix),
        ):
            raise OSError(f"Cannot give {output_dir}/{name} the suffix {suffix}")

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                rename_part_file,
                [
                    name
                    for name in filesystem.list_directory(spark, output_dir)
                    if name.endswith(".txt")
                ],
            )
        )


def _iter_records(
    content: pa.Buffer, parser: Callable[[BinaryIO], Iterator[dict]]
) -> Iterator[dict]:
    data = memoryview(content).cast("B")
    base_offset = 0
    if data[: len(GZIP_MAGIC)] != GZIP_MAGIC:
        yield from parser(io.BufferedReader(pa.BufferReader(content)))
        return
    for stream, is_unverified in stretches(data):
        overrides = {"problem": "unverified"} if is_unverified else {}
        try:
            for record in parser(stream):
                yield {**record, "offset": base_offset + record["offset"], **overrides}
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield {
                "offset": base_offset + stream.tell(),
                "problem": "broken compression",
            }
            base_offset += 1
        base_offset += stream.tell()


def _build_archive_files(
    opening: bytes, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    compress = partial(gzip.compress, compresslevel=3, mtime=0)

    def finalize_file(members: list[bytes]) -> pa.RecordBatch:
        """Concatenate gzip members into one file, omitting the final zero byte that the writer adds back.

        A member ends with its size, so its last byte is zero unless it is very large. In that case an empty member
        is appended.
        """
        padding = [compress(b"")] if members[-1][-1] else []
        content = b"".join([compress(opening) if opening else b"", *members, *padding])
        return pa.record_batch(
            {"file": pa.array([memoryview(content)[:-1]], pa.binary())}
        )

    members, buffered_bytes = [], 0
    for batch in batches:
        for record in batch["record"]:
            members.append(compress(record.as_py()))
            buffered_bytes += len(members[-1])
            if buffered_bytes >= archive_bytes:
                yield finalize_file(members)
                members, buffered_bytes = [], 0
    if members:
        yield finalize_file(members)
