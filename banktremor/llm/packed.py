"""Serialize integer columns into one compact binary value, so whole arrays can be shuffled or stored in a row."""

import numpy as np
import zstandard


def pack(*columns: np.ndarray) -> bytes:
    """Compress equal-length 64-bit columns by byte plane, so that unused high bytes take almost no space."""
    planes = (
        np.array(columns, "<i8")
        .view(np.uint8)
        .reshape(len(columns), -1, 8)
        .transpose(0, 2, 1)
    )
    return zstandard.compress(planes.tobytes(), 1)


def unpack(data: bytes, n_columns: int) -> np.ndarray:
    """Decompress the output of ``pack`` into a matrix with one row per packed column."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(
        n_columns, 8, -1
    )
    return np.stack(list(planes.transpose(1, 0, 2)), axis=2).view("<i8")[:, :, 0]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` given by ``starts`` and ``sizes``."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of 32-bit integers.

    Each index is packed into the low bits of the sort key, because a plain sort is several times faster.
    """
    return (
        np.sort(values.astype(np.int64, copy=False) << 32 | np.arange(len(values)))
        & 0xFFFFFFFF
    )
