"""Images with transparency as PNG files."""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
_EIGHT_BIT_RGBA = (8, 6, 0, 0, 0)


def _chunk(kind: bytes, data: bytes) -> bytes:
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))


def write_png(rgba: np.ndarray) -> bytes:
    """A PNG file of ``rgba``, bytes of shape height x width x 4."""
    height, width, _ = rgba.shape
    # Each row starts with its filter; 0 leaves the bytes as they are.
    rows = np.pad(rgba.reshape(height, 4 * width), ((0, 0), (1, 0)))
    return b"".join([SIGNATURE, _chunk(b"IHDR", struct.pack(">2I5B", width, height, *_EIGHT_BIT_RGBA)),
                     _chunk(b"IDAT", zlib.compress(rows.tobytes())), _chunk(b"IEND", b"")])
