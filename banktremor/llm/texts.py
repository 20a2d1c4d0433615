"""Handing whole texts to small per-text helpers, in Arrow batches.

Helpers see a text as UTF-8 bytes, and a null as the empty text. On bytes, ``split()`` cuts at exactly the
space and the characters 0x09 to 0x0D, and ``lower()`` changes only A to Z. That defines a *word* here.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from banktremor.llm.frames import column

SLICE_BYTES = 1 << 20
ROWS_PER_BATCH = 256


def utf8_bytes(name: str) -> Column:
    """The bytes of a text column; a null becomes the empty text, and a broken character U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit(""))).cast(
        "binary"
    )


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive runs of whole texts of about ``size`` bytes, which bound the working arrays of a task."""
    for first, end in chunk_ranges(pc.binary_length(texts).to_numpy(), size):
        yield texts[first:end]


def chunk_ranges(sizes: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """The first and the end position of consecutive runs of items whose sizes add up to about ``size``."""
    before = np.cumsum(sizes, dtype=np.int64) - sizes
    firsts = np.flatnonzero(np.diff(before // size, prepend=-1)).tolist()
    return zip(firsts, [*firsts[1:], len(sizes)])


def iter_texts(texts: pa.Array) -> Iterator[bytes]:
    """The texts one by one, with only a slice of them copied at a time."""
    for part in iter_text_slices(texts):
        yield from part.to_pylist()


def apply_text_udf(
    text: str | Column, prepare: Callable[[], Callable[[bytes], Any]], returns: str
) -> Column:
    """A column of type ``returns`` computed from each text by the helper that ``prepare`` makes once per task.

    ``text`` names a text column, or is a binary column without nulls.
    """
    kind = DataType.fromDDL(returns)
    arrow_kind = to_arrow_type(kind)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        helper = prepare()
        for texts in batches:
            yield pa.array(list(map(helper, iter_texts(texts))), arrow_kind)

    return F.arrow_udf(apply, kind)(utf8_bytes(text) if isinstance(text, str) else text)


def map_batches(
    rows: DataFrame, helper: Callable[[pa.RecordBatch], Iterable[tuple]], schema: str
) -> DataFrame:
    """The rows of ``schema`` that the helper makes of each Arrow batch."""
    kind = to_arrow_type(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _to_record_batches(helper(batch), kind)

    return rows.mapInArrow(apply, schema)


def map_partitions(
    rows: DataFrame,
    helper: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Like ``map_rows``, for a helper that reads all batches of a task and carries something from one to the next."""
    kind = to_arrow_type(DataType.fromDDL(schema))
    return rows.mapInArrow(
        lambda batches: _to_record_batches(helper(batches), kind), schema
    )


def _to_record_batches(
    rows: Iterable[tuple], kind: pa.DataType
) -> Iterator[pa.RecordBatch]:
    made = iter(rows)
    while step := list(islice(made, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(step, kind))
    pa.default_memory_pool().release_unused()


def word_byte_mask(raw: np.ndarray) -> np.ndarray:
    """Which bytes belong to a word."""
    return (raw != 32) & ((raw < 9) | (raw > 13))


def word_ngrams(words: list[bytes], size: int) -> Iterator[tuple[bytes, ...]]:
    """Every run of ``size`` consecutive words, one at a time."""
    return zip(*(islice(words, skip, None) for skip in range(size)))


def byte_ngrams(data: bytes, kind: str) -> np.ndarray:
    """For each position, the bytes from there on read as one big-endian integer of ``kind``, zero-padded."""
    width = np.dtype(kind).itemsize
    return np.ndarray(len(data), f">{kind}", data + bytes(width), strides=(1,)).astype(
        kind
    )
