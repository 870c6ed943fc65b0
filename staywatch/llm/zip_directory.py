"""List the members of a ZIP file using a few range reads, following PKWARE APPNOTE 6.3."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from struct import calcsize, unpack_from

# ZIP record signatures and struct formats. The formats skip fields that are not needed here.
END_SIGNATURE, END = b"PK\x05\x06", "<4s6xHIIH"
LOCATOR_SIGNATURE = b"PK\x06\x07"
LOCATOR = "<4s4xQ4x"
END64_SIGNATURE = b"PK\x06\x06"
END64 = "<4s28xQQQ"
ENTRY_SIGNATURE = b"PK\x01\x02"
ENTRY = "<4s4xHH8xIIHHH8xI"
LOCAL_SIGNATURE, LOCAL = b"PK\x03\x04", "<4s22xHH"
EXTRA_HEADER, ZIP64_EXTRA = "<HH", 0x0001
ZIP64_SENTINEL = 0xFFFFFFFF
MAX_COMMENT_BYTES = 0xFFFF
ENCRYPTED_FLAG, UTF8_FLAG = 0x0001, 0x0800
STORED, DEFLATED = 0, 8

RangeReader = Callable[[int, int], bytes]


class ArchiveError(ValueError):
    """An archive or one of its records is corrupt, or uses a feature incompatible with range reads."""


@dataclass(frozen=True)
class ZipMember:
    name: str
    method: int
    stored_bytes: int
    header_offset: int

    def data_offset(self, read_range: RangeReader) -> int:
        """Compute the data offset from the local header, whose extra field can differ from the central directory's."""
        name_bytes, extra_bytes = _unpack(
            LOCAL, LOCAL_SIGNATURE, read_range(calcsize(LOCAL), self.header_offset)
        )
        return self.header_offset + calcsize(LOCAL) + name_bytes + extra_bytes


def list_members(read_range: RangeReader, file_size: int) -> Iterator[ZipMember]:
    """Parse the central directory. ``read_range(length, offset)`` must return that byte range of the file."""
    num_entries, size, offset = _find_directory(read_range, file_size)
    if offset + size > file_size:
        raise ArchiveError("the central directory lies outside the file")
    directory, pos = read_range(size, offset), 0
    for _ in range(num_entries):
        flags, method, compressed_size, uncompressed_size, *lengths, header_offset = (
            _unpack(ENTRY, ENTRY_SIGNATURE, directory, pos)
        )
        name_start = pos + calcsize(ENTRY)
        extra_start = name_start + lengths[0]
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & UTF8_FLAG else "cp437"
        )
        if flags & ENCRYPTED_FLAG:
            raise ArchiveError(f"{name} is encrypted")
        _, compressed_size, header_offset = _resolve_zip64_values(
            [uncompressed_size, compressed_size, header_offset],
            directory[extra_start : extra_start + lengths[1]],
        )
        yield ZipMember(name, method, compressed_size, header_offset)
        pos = name_start + sum(lengths)


def _find_directory(read_range: RangeReader, file_size: int) -> tuple[int, ...]:
    """Return the central directory's entry count, size and offset, using the ZIP64 record if present."""
    tail_size = min(file_size, calcsize(LOCATOR) + calcsize(END) + MAX_COMMENT_BYTES)
    tail = read_range(tail_size, file_size - tail_size)
    # The signature can also appear in the archive comment, so find the record whose comment ends at EOF.
    eocd_pos = tail.rfind(
        END_SIGNATURE, 0, max(len(tail) - calcsize(END) + len(END_SIGNATURE), 0)
    )
    while eocd_pos >= 0 and eocd_pos + calcsize(END) + unpack_from(END, tail, eocd_pos)[
        -1
    ] != len(tail):
        eocd_pos = tail.rfind(END_SIGNATURE, 0, eocd_pos)
    if eocd_pos < 0:
        raise ArchiveError(
            "there is no end of central directory; the file is cut off or is not a ZIP file"
        )
    if eocd_pos >= calcsize(LOCATOR) and tail.startswith(
        LOCATOR_SIGNATURE, eocd_pos - calcsize(LOCATOR)
    ):
        (offset,) = _unpack(
            LOCATOR, LOCATOR_SIGNATURE, tail, eocd_pos - calcsize(LOCATOR)
        )
        return _unpack(END64, END64_SIGNATURE, read_range(calcsize(END64), offset))
    return _unpack(END, END_SIGNATURE, tail, eocd_pos)[:3]


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels, in order, with the 64-bit values from the ZIP64 extra field."""
    num_sentinels = values.count(ZIP64_SENTINEL)
    pos = 0
    while num_sentinels and pos + calcsize(EXTRA_HEADER) + 8 * num_sentinels <= len(
        extra
    ):
        header_id, size = unpack_from(EXTRA_HEADER, extra, pos)
        pos += calcsize(EXTRA_HEADER)
        if header_id == ZIP64_EXTRA:
            zip64_values = iter(unpack_from(f"<{num_sentinels}Q", extra, pos))
            return [
                next(zip64_values) if value == ZIP64_SENTINEL else value
                for value in values
            ]
        pos += size
    if num_sentinels:
        raise ArchiveError("a directory entry lacks its ZIP64 field")
    return values


def _unpack(
    struct_format: str, signature: bytes, data: bytes, offset: int = 0
) -> tuple[int, ...]:
    if len(data) < offset + calcsize(struct_format) or not data.startswith(
        signature, offset
    ):
        raise ArchiveError(
            f"a ZIP record with signature {signature!r} is missing or cut off"
        )
    return unpack_from(struct_format, data, offset)[1:]
