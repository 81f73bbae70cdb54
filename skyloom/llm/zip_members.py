"""Members of a ZIP file by range reads: its directory, and where the bytes of a stored member lie.

The end record, in its ZIP64 form where the file has one, gives the place of the
central directory; each entry of that gives a member's name, size and place.
Nothing is extracted, so a member of any size costs as much as its parts that are read.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

#: A comment of at most 65,535 bytes can follow the end record of 22 bytes.
_END, _END_SIZE, _LONGEST_COMMENT = b"PK\x05\x06", 22, 65_535
_END64, _LOCATOR, _LOCATOR_SIZE = b"PK\x06\x06", b"PK\x06\x07", 20
_ENTRY, _LOCAL = b"PK\x01\x02", b"PK\x03\x04"
#: Stands for a value that is in the ZIP64 field.
_FULL32 = 0xFFFFFFFF
#: The method of members that are not compressed.
STORED = 0


@dataclass(frozen=True)
class Member:
    name: str
    method: int
    #: Bytes as they lie in the file.
    size: int
    #: Place of the local header before them.
    header: int


def _end(file: BinaryIO) -> tuple[int, int, int]:
    """Place of the central directory, its size, and by how much all places in the file are shifted."""
    length = file.seek(0, io.SEEK_END)
    start = file.seek(max(0, length - _END_SIZE - _LONGEST_COMMENT))
    tail, at = file.read(), None
    while at is None or start + at + _END_SIZE + struct.unpack_from("<H", tail, at + 20)[0] != length:
        at = tail.rfind(_END, 0, len(tail) - _END_SIZE + len(_END) if at is None else at + len(_END) - 1)
        if at < 0:
            raise ValueError("not a ZIP file")
    size, place = struct.unpack_from("<LL", tail, at + 12)
    after = start + at
    if after >= _LOCATOR_SIZE:
        file.seek(after - _LOCATOR_SIZE)
        locator = file.read(_LOCATOR_SIZE)
        if locator.startswith(_LOCATOR):
            # Bytes before the archive shift the record too; it then ends right before its locator.
            for record in (struct.unpack_from("<Q", locator, 8)[0], after - _LOCATOR_SIZE - 56):
                file.seek(record)
                found = file.read(56)
                if found.startswith(_END64):
                    size, place = struct.unpack_from("<QQ", found, 40)
                    after = record
                    break
    return after - size, size, after - size - place


def members(file: BinaryIO) -> Iterator[Member]:
    """The entries of the central directory, in its order."""
    place, size, shift = _end(file)
    file.seek(place)
    entries = io.BytesIO(file.read(size))
    while (fixed := entries.read(46)).startswith(_ENTRY):
        flags, method = struct.unpack_from("<HH", fixed, 8)
        packed, whole, n_name, n_extra, n_comment = struct.unpack_from("<LLHHH", fixed, 20)
        header = struct.unpack_from("<L", fixed, 42)[0]
        name, extra = entries.read(n_name), entries.read(n_extra)
        entries.seek(n_comment, io.SEEK_CUR)
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                whole = next(wide) if whole == _FULL32 else whole
                packed = next(wide) if packed == _FULL32 else packed
                header = next(wide) if header == _FULL32 else header
            extra = extra[4 + length:]
        yield Member(name.decode("utf-8" if flags & 0x800 else "cp437"), method, packed, header + shift)


def start_of(file: BinaryIO, member: Member) -> int:
    """Place of a member's first byte."""
    file.seek(member.header)
    header = file.read(30)
    if not header.startswith(_LOCAL):
        raise ValueError(f"no local header for {member.name}")
    return member.header + 30 + sum(struct.unpack_from("<HH", header, 26))
