"""Write zip archives from precompressed data, which ``zipfile`` does not support.

A *fragment* is one compressed chunk: its ``deflated`` bytes, plus the ``size`` and ``crc`` of the
uncompressed content.
"""

import struct
import zlib
from collections.abc import Buffer, Sequence
from typing import BinaryIO

from sheetmill.storage.task_files import register_pickle_by_value

# ZIP64 threshold for sizes and offsets. Some readers treat the 32-bit fields as signed.
WIDE_BYTES = 1 << 31

# Signatures and fixed fields of the zip format (PKWARE's APPNOTE, section 4).
_LOCAL_HEADER = b"PK\x03\x04"
_DIRECTORY_ENTRY = b"PK\x01\x02"
_END = b"PK\x05\x06"
_WIDE_END = b"PK\x06\x06"
_WIDE_END_LOCATOR = b"PK\x06\x07"
_VERSION = 20
_WIDE_VERSION = 45
_WIDE_FIELD_ID = 1
_WIDE_END_BYTES = 44
_DEFLATE, _FIRST_DAY_OF_1980 = 8, 0x21
_UINT32_MAX = 0xFFFFFFFF


def deflate(content: Buffer, is_last: bool = False) -> dict:
    """Compress ``content`` into a concatenable fragment. ``is_last`` ends the deflate stream."""
    compressor = zlib.compressobj(level=1, wbits=-zlib.MAX_WBITS)
    flush_mode = zlib.Z_FINISH if is_last else zlib.Z_SYNC_FLUSH
    deflated = compressor.compress(content) + compressor.flush(flush_mode)
    return {"deflated": deflated, "size": len(content), "crc": zlib.crc32(content)}


class DeflatedZipWriter:
    """Sequential zip writer for up to 65,535 members with ASCII names and a fixed timestamp."""

    def __init__(self, stream: BinaryIO):
        self._stream, self._entries = stream, []

    def add(self, name: str, fragments: Sequence[dict]) -> None:
        """Write a member. The final fragment, and no other, must be compressed with ``is_last``."""
        deflated = b"".join(fragment["deflated"] for fragment in fragments)
        fields = (
            sum(fragment["size"] for fragment in fragments),
            len(deflated),
            self._stream.tell(),
        )
        version = _VERSION
        local_extra = b""
        central_extra = b""
        if max(fields) >= WIDE_BYTES:
            local_extra = _pack_zip64_field(fields[:2])
            central_extra = _pack_zip64_field(fields)
            version = _WIDE_VERSION
            fields = (_UINT32_MAX,) * 3

        size, deflated_size, offset = fields
        name_bytes = name.encode("ascii")
        common = struct.pack("<5H", version, 0, _DEFLATE, 0, _FIRST_DAY_OF_1980)
        common += struct.pack(
            "<3LH", _combine_crcs(fragments), deflated_size, size, len(name_bytes)
        )
        header = _LOCAL_HEADER + common + struct.pack("<H", len(local_extra))
        self._stream.write(header + name_bytes + local_extra)
        self._stream.write(deflated)
        entry = _DIRECTORY_ENTRY + struct.pack("<H", version) + common
        entry += struct.pack("<4H2L", len(central_extra), 0, 0, 0, 0, offset)
        self._entries.append(entry + name_bytes + central_extra)

    def finish(self) -> None:
        """Write the central directory and end records to complete the archive."""
        directory = b"".join(self._entries)
        count = len(self._entries)
        start = self._stream.tell()
        end = start + len(directory)
        self._stream.write(directory)
        if end >= WIDE_BYTES:
            record = struct.pack(
                "<Q2H2L", _WIDE_END_BYTES, _WIDE_VERSION, _WIDE_VERSION, 0, 0
            )
            record += struct.pack("<4Q", count, count, len(directory), start)
            locator = struct.pack("<LQL", 0, end, 1)
            self._stream.write(_WIDE_END + record + _WIDE_END_LOCATOR + locator)
            start = _UINT32_MAX
        record = struct.pack("<4H2LH", 0, 0, count, count, len(directory), start, 0)
        self._stream.write(_END + record)


def _pack_zip64_field(values: Sequence[int]) -> bytes:
    return struct.pack(f"<2H{len(values)}Q", _WIDE_FIELD_ID, 8 * len(values), *values)


def _combine_crcs(fragments: Sequence[dict]) -> int:
    """Return the CRC-32 of the fragments' concatenated content.

    CRCs are linear, so the running CRC can be advanced over zero bytes and XORed with the next one.
    """
    crc = 0
    for fragment in fragments:
        shifted = zlib.crc32(bytes(fragment["size"]), crc ^ _UINT32_MAX) ^ _UINT32_MAX
        crc = shifted ^ fragment["crc"]
    return crc


register_pickle_by_value(__name__)
