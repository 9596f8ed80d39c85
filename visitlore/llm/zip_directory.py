"""Locate the members of a ZIP or ZIP64 archive from its central directory, without extracting it."""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

STORED, DEFLATED = 0, 8

# (signature, struct format) for each ZIP record type. Unused fields are skipped as padding.
_EOCD = b"PK\x05\x06", "<10xH4xIH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<8xQ4x"
_ZIP64_EOCD = b"PK\x06\x06", "<32xQ8xQ"
_DIRECTORY_ENTRY = b"PK\x01\x02", "<8xHH8xIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<26xHH"

_MAX_COMMENT_LENGTH = 0xFFFF
_IN_ZIP64_FIELD, _ZIP64_FIELD_ID = 0xFFFFFFFF, 1
_UTF8_NAME_FLAG = 0x800


class Member(NamedTuple):
    """The name, compression method and byte range of an archive member."""

    name: str
    method: int
    offset: int
    length: int


def members(file: BinaryIO) -> list[Member]:
    """List the members of a seekable archive. Raise ``ValueError`` or ``struct.error`` if corrupt."""
    count, directory_offset = _find_directory(file)
    file.seek(directory_offset)
    result = []
    for name, method, header_offset, length in [
        _read_directory_entry(file) for _ in range(count)
    ]:
        # The local header's extra field may differ in length from the central directory's.
        file.seek(header_offset)
        variable_bytes = sum(_read_record(file, _LOCAL_HEADER))
        result.append(Member(name, method, file.tell() + variable_bytes, length))
    return result


def open_range(
    file: BinaryIO, offset: int, length: int, method: int = STORED
) -> io.BufferedReader:
    """Open a byte range of the file as a stream, decompressing it if needed."""
    if method not in (STORED, DEFLATED):
        raise ValueError(f"ZIP compression method {method} is not supported")
    blocks = _blocks(file, offset, length)
    return io.BufferedReader(
        _BlockStream(blocks if method == STORED else _inflate_blocks(blocks))
    )


class _BlockStream(io.RawIOBase):
    def __init__(self, blocks: Iterator[bytes]):
        self._blocks = filter(None, blocks)
        self._block = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        if not (count := self._block.readinto(buffer)):
            self._block = io.BytesIO(next(self._blocks, b""))
        return count or self._block.readinto(buffer)


def _blocks(
    file: BinaryIO, offset: int, length: int, size: int = 1 << 15
) -> Iterator[bytes]:
    for start in range(0, length, size):
        file.seek(offset + start)
        yield file.read(min(size, length - start))


def _inflate_blocks(blocks: Iterator[bytes]) -> Iterator[bytes]:
    return map(zlib.decompressobj(-zlib.MAX_WBITS).decompress, blocks)


def _read_record(file: BinaryIO, record_type: tuple[bytes, str]) -> tuple[int, ...]:
    signature, fmt = record_type
    data = file.read(struct.calcsize(fmt))
    if not data.startswith(signature):
        raise ValueError(f"ZIP record {signature!r} is missing")
    return struct.unpack(fmt, data)


def _find_directory(file: BinaryIO) -> tuple[int, ...]:
    """Return the entry count and start offset of the central directory."""
    signature, fmt = _EOCD
    eocd_size = struct.calcsize(fmt)
    locator_size = struct.calcsize(_ZIP64_LOCATOR[1])
    file.seek(
        max(
            0,
            file.seek(0, io.SEEK_END) - _MAX_COMMENT_LENGTH - eocd_size - locator_size,
        )
    )
    tail = file.read()
    # The signature can also appear in the comment. The real EOCD record's comment ends at EOF.
    search_end = max(0, len(tail) - eocd_size + len(signature))
    while (eocd_pos := tail.rfind(signature, 0, search_end)) >= 0:
        count, directory_offset, comment_size = struct.unpack_from(fmt, tail, eocd_pos)
        if eocd_pos + eocd_size + comment_size == len(tail):
            break
        search_end = eocd_pos
    else:
        raise ValueError("ZIP directory is missing")

    locator = tail[max(0, eocd_pos - locator_size) : eocd_pos]
    if not locator.startswith(_ZIP64_LOCATOR[0]):
        return count, directory_offset
    file.seek(*struct.unpack(_ZIP64_LOCATOR[1], locator))
    return _read_record(file, _ZIP64_EOCD)


def _read_directory_entry(file: BinaryIO) -> tuple[str, int, int, int]:
    flags, method, length, file_size, *sizes, header_offset = _read_record(
        file, _DIRECTORY_ENTRY
    )
    name, extra, _ = map(file.read, sizes)
    values = [file_size, length, header_offset]
    while len(extra) >= 4:
        field_id, size = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_FIELD_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_IN_ZIP64_FIELD)}Q", extra, 4)
            )
            values = [
                next(zip64_values) if value == _IN_ZIP64_FIELD else value
                for value in values
            ]
        extra = extra[4 + size :]
    _, length, header_offset = values
    return (
        name.decode("utf-8" if flags & _UTF8_NAME_FLAG else "cp437"),
        method,
        header_offset,
        length,
    )
