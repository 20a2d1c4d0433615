"""Read the members of a possibly corrupt gzip file (RFC 1952).

Each member has its own checksum and can be decompressed independently, so a flipped bit or a lost sector affects
only the members it touches and the rest of the file is recoverable.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b"

_MEMBER_START = re.compile(GZIP_MAGIC + b"\x08")
_PADDING = re.compile(b"\0*")
_GZIP_FORMAT = 16

# Deflate's maximum compression ratio is 1032:1, so a chunk decompresses to just over 8 MB at most.
_CHUNK_BYTES = 8_192

# Members up to this decompressed size are buffered until their checksum passes. Larger ones are decompressed twice.
_MAX_BUFFERED_BYTES = 8 << 20


class DecompressedSegment(NamedTuple):
    """A stream of decompressed bytes. ``suspect`` is true if they may differ from the original data."""

    stream: BinaryIO
    suspect: bool


def stretches(data: memoryview) -> Iterator[DecompressedSegment]:
    """Yield runs of valid members and the damaged segments between them. Truncation alone is not marked suspect.

    Each segment must be fully consumed before the next one is requested.
    """
    offset = 0
    while offset < len(data):
        reader = _ValidMemberReader(data, offset)
        yield DecompressedSegment(io.BufferedReader(reader), False)
        if reader.end == len(data):
            return
        offset = next(
            (start for start, _ in find_valid_members(data, reader.end + 1)), len(data)
        )
        suspect = _check_member_at(data, reader.end).corrupt or offset < len(data)
        yield DecompressedSegment(
            gzip.GzipFile(fileobj=io.BytesIO(data[reader.end : offset])), suspect
        )


def find_valid_members(data: memoryview, offset: int = 0) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each member with a valid checksum."""
    while match := _MEMBER_START.search(data, offset):
        if end := _check_member_at(data, match.start()).end:
            yield match.start(), end
        offset = end or match.end()


class _Member(NamedTuple):
    """The result of validating a gzip member.

    ``end`` is the offset after a valid member and any zero padding. ``corrupt`` is true if decompression failed
    rather than running out of input. ``held`` contains the decompressed chunks, if small enough to buffer.
    """

    end: int | None
    corrupt: bool = False
    held: list[bytes] | None = None


def _check_member_at(data: memoryview, start: int) -> _Member:
    decompressor = zlib.decompressobj(_GZIP_FORMAT + zlib.MAX_WBITS)
    chunks = []
    size = 0
    for offset in range(start, len(data), _CHUNK_BYTES):
        compressed = data[offset : offset + _CHUNK_BYTES]
        try:
            chunk = decompressor.decompress(compressed)
        except zlib.error:
            return _Member(None, corrupt=True)
        if (size := size + len(chunk)) <= _MAX_BUFFERED_BYTES:
            chunks.append(chunk)
        if decompressor.eof:
            end = _PADDING.match(
                data, offset + len(compressed) - len(decompressor.unused_data)
            ).end()
            return _Member(end, held=chunks if size <= _MAX_BUFFERED_BYTES else None)
    return _Member(None)


def _decompress_in_chunks(member: memoryview) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(_GZIP_FORMAT + zlib.MAX_WBITS)
    return (
        decompressor.decompress(member[offset : offset + _CHUNK_BYTES])
        for offset in range(0, len(member), _CHUNK_BYTES)
    )


class _ValidMemberReader(io.RawIOBase):
    """A stream that decompresses members from ``start`` up to the first invalid one.

    ``end`` is the offset in the compressed data after the last member validated so far.
    """

    def __init__(self, data: memoryview, start: int):
        self._data = data
        self.end = start
        self._position = 0
        self._parts = iter(())
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        while not self._rest:
            if (chunk := next(self._parts, None)) is not None:
                self._rest = memoryview(chunk)
            elif (member := _check_member_at(self._data, self.end)).end:
                self._parts, self.end = (
                    iter(
                        member.held
                        or _decompress_in_chunks(self._data[self.end : member.end])
                    ),
                    member.end,
                )
            else:
                return 0
        n_bytes = min(len(buffer), len(self._rest))
        buffer[:n_bytes], self._rest = self._rest[:n_bytes], self._rest[n_bytes:]
        self._position += n_bytes
        return n_bytes
