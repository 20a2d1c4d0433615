"""Path lookups and small-file I/O on Spark's configured file system: local, HDFS or an object store."""

import re
import uuid
from codecs import BOM_UTF8
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession

from banktremor.errors import MissingDataError

_FIRST_BLOCK_BYTES = 4096
_MAX_CONCURRENT_READS = 16


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def require_path_exists(spark: SparkSession, path: str, what: str) -> None:
    """Raise a ``MissingDataError`` naming ``what`` if ``path``, which may be a glob, matches nothing."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.globStatus(hadoop_path):
        raise MissingDataError(f"Cannot find {what}: there is nothing at {path}")


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(
    spark: SparkSession, path: str, text: str, replace: bool = False
) -> None:
    """Write a small UTF-8 file atomically by writing a temporary file and renaming it."""
    hadoop, (fs, hadoop_path) = spark._jvm.org.apache.hadoop.fs, _locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    mode = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    mode[0] = hadoop.Options.Rename.OVERWRITE if replace else hadoop.Options.Rename.NONE
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        temp_path, hadoop_path, mode
    )


def to_literal_path(spark: SparkSession, uri: str) -> str:
    """Convert a file URI to a normalized path, escaping glob characters so that Spark reads it literally."""
    return re.sub(
        r"[\\*?\[\]{}]", r"\\\g<0>", _locate(spark, unquote(uri))[1].toString()
    )


def read_file_headers(
    spark: SparkSession, path: str, opening: re.Pattern[bytes], most_bytes: int
) -> Iterator[tuple[bytes, str]]:
    """Yield the header and glob-escaped path of each data file at ``path``.

    Each file is read and decompressed only until ``opening`` matches at its start, up to ``most_bytes``.
    EOF is treated as a line feed. The header is empty if the pattern does not match within the limit.
    """
    codecs = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    )

    def read_header(uri: str) -> tuple[bytes, str]:
        fs, hadoop_path = _locate(spark, unquote(uri))
        codec = codecs.getCodec(hadoop_path)
        head = b""
        block = True
        with closing(
            codec.createInputStream(fs.open(hadoop_path))
            if codec
            else fs.open(hadoop_path)
        ) as stream:
            while block and len(head) < most_bytes and not opening.match(head[:-1]):
                block = bytes(
                    stream.readNBytes(
                        min(max(len(head), _FIRST_BLOCK_BYTES), most_bytes - len(head))
                    )
                )
                head = (head + (block or b"\n")).removeprefix(BOM_UTF8)
        match = opening.match(head)
        return match[0] if match else b"", to_literal_path(spark, uri)

    with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
        yield from pool.map(read_header, sorted(spark.read.text(path).inputFiles()))
