"""Assembling a ZIP container from members compressed elsewhere.

Large workbooks are produced sheet by sheet in parallel, each sheet as a raw DEFLATE
stream with its CRC-32 and sizes; one task then writes the container around those
streams, copying their bytes without decompressing them. ZIP64 records are written when
a size or offset needs them.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable
from dataclasses import dataclass

_MARK = 0xFFFFFFFF  # value meaning "see the ZIP64 record"
_LIMIT = 0xFFFFFFFF  # sizes and offsets from here on need ZIP64 records
_DOS_DATE = (1980 - 1980) << 9 | 1 << 5 | 1  # 1980-01-01
_DOS_TIME = 0


@dataclass
class Member:
    """A member's name, CRC-32, compressed and uncompressed sizes, and a function that
    yields its raw DEFLATE bytes."""

    name: str
    crc: int
    compressed: int
    size: int
    chunks: object


class DeflateSink:
    """Compresses bytes written to it into ``out`` as raw DEFLATE, keeping CRC and sizes."""

    def __init__(self, out):
        self.out = out
        self.z = zlib.compressobj(6, zlib.DEFLATED, -15)
        self.crc = 0
        self.size = 0
        self.compressed = 0

    def write(self, data: bytes) -> None:
        self.crc = zlib.crc32(data, self.crc)
        self.size += len(data)
        c = self.z.compress(data)
        if c:
            self.out.write(c)
            self.compressed += len(c)

    def finish(self) -> None:
        c = self.z.flush()
        self.out.write(c)
        self.compressed += len(c)


def deflated(name: str, data: bytes) -> Member:
    """A small member compressed in memory."""
    z = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = z.compress(data) + z.flush()
    return Member(name, zlib.crc32(data), len(body), len(data), lambda: iter([body]))


def write_zip(out, members: Iterable[Member]) -> None:
    """Write a ZIP container with ``members`` (already DEFLATE-compressed) to ``out``."""
    offset = 0
    central = []
    for m in members:
        name = m.name.encode("utf-8")
        big = m.size >= _LIMIT or m.compressed >= _LIMIT
        extra = struct.pack("<HHQQ", 1, 16, m.size, m.compressed) if big else b""
        header = struct.pack(
            "<IHHHHHIIIHH", 0x04034B50, 45 if big else 20, 0x0800, 8, _DOS_TIME, _DOS_DATE,
            m.crc, _MARK if big else m.compressed, _MARK if big else m.size, len(name), len(extra),
        )
        out.write(header + name + extra)
        for chunk in m.chunks():
            out.write(chunk)
        central.append((m, name, offset))
        offset += len(header) + len(name) + len(extra) + m.compressed
    start = offset
    size = 0
    for m, name, local in central:
        fields = []
        usize, csize, loff = m.size, m.compressed, local
        if usize >= _LIMIT:
            fields.append(usize)
            usize = _MARK
        if csize >= _LIMIT:
            fields.append(csize)
            csize = _MARK
        if loff >= _LIMIT:
            fields.append(loff)
            loff = _MARK
        extra = struct.pack("<HH", 1, 8 * len(fields)) + b"".join(struct.pack("<Q", f) for f in fields) if fields else b""
        version = 45 if fields else 20
        record = struct.pack(
            "<IHHHHHHIIIHHHHHII", 0x02014B50, version, version, 0x0800, 8, _DOS_TIME, _DOS_DATE,
            m.crc, csize, usize, len(name), len(extra), 0, 0, 0, 0, loff,
        )
        out.write(record + name + extra)
        size += len(record) + len(name) + len(extra)
    count = len(central)
    if count >= 0xFFFF or start >= _LIMIT or size >= _LIMIT:
        eocd64 = offset + size
        out.write(struct.pack("<IQHHIIQQQQ", 0x06064B50, 44, 45, 45, 0, 0, count, count, size, start))
        out.write(struct.pack("<IIQI", 0x07064B50, 0, eocd64, 1))
        out.write(struct.pack("<IHHHHIIH", 0x06054B50, 0, 0, min(count, 0xFFFF), min(count, 0xFFFF),
                              _MARK if size >= _LIMIT else size, _MARK if start >= _LIMIT else start, 0))
    else:
        out.write(struct.pack("<IHHHHIIH", 0x06054B50, 0, 0, count, count, size, start, 0))
