"""Cloud-Optimized GeoTIFF files of float32 rasters: overviews, writing and reading back.

All directories stand at the start of the file, the full raster's first, and are
followed by the tiles from the smallest overview to the full raster. A viewer
so learns from the first bytes which range holds the part it wants.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np

NODATA = np.float32(-9999)
TILE = 256
_SHORT, _LONG, _DOUBLE, _ASCII = 3, 4, 12, 2
_FORMAT = {_SHORT: "H", _LONG: "I", _DOUBLE: "d", _ASCII: "s"}
# Tags of the TIFF and GeoTIFF specifications.
SUBFILE, WIDTH, HEIGHT, BITS, COMPRESSION, PHOTOMETRIC, SAMPLES = 254, 256, 257, 258, 259, 262, 277
TILE_WIDTH, TILE_HEIGHT, TILE_OFFSETS, TILE_SIZES, SAMPLE_FORMAT = 322, 323, 324, 325, 339
PIXEL_SCALE, TIE_POINT, GEO_KEYS, NODATA_TEXT = 33550, 33922, 34735, 42113
DEFLATE, FLOATS = 8, 3
# Geographic coordinates in degrees on WGS 84 (EPSG 4326); pixels are areas.
DEGREES = (1, 1, 0, 3, 1024, 0, 1, 2, 1025, 0, 1, 1, 2048, 0, 1, 4326)


@dataclass(frozen=True)
class Place:
    """Outer north-west corner and pixel size, in degrees."""

    west: float
    north: float
    pixel_lon: float
    pixel_lat: float


def overviews(pixels: np.ndarray) -> list[np.ndarray]:
    """The raster and its overviews, each half as large as the one before, rounded up, down to one pixel.

    An overview pixel is the mean of those of its 2 x 2 block that are not missing.
    """
    levels = [pixels]
    while max(levels[-1].shape) > 1:
        last = levels[-1]
        height, width = (-(-n // 2) for n in last.shape)
        blocks = np.full((2 * height, 2 * width), np.nan)
        blocks[: last.shape[0], : last.shape[1]] = np.where(last == NODATA, np.nan, last.astype(np.float64))
        blocks = blocks.reshape(height, 2, width, 2).swapaxes(1, 2).reshape(height, width, 4)
        known = ~np.isnan(blocks)
        mean = np.where(known, blocks, 0).sum(axis=2) / np.maximum(known.sum(axis=2), 1)
        levels.append(np.where(known.any(axis=2), mean.astype(np.float32), NODATA))
    return levels


def _tiles(pixels: np.ndarray) -> list[bytes]:
    rows, columns = (-(-n // TILE) for n in pixels.shape)
    whole = np.full((rows * TILE, columns * TILE), NODATA, "<f4")
    whole[: pixels.shape[0], : pixels.shape[1]] = pixels
    return [zlib.compress(whole[y * TILE:(y + 1) * TILE, x * TILE:(x + 1) * TILE].tobytes()) for y in range(rows) for x in range(columns)]


def _directory(entries: dict[int, tuple[int, tuple]], at: int, last: bool) -> bytes:
    """A directory that stands at ``at``, with the values that don't fit its entries behind it."""
    fixed, beside = struct.pack("<H", len(entries)), b""
    behind = at + 2 + 12 * len(entries) + 4
    for tag, (kind, values) in sorted(entries.items()):
        data = values[0] if kind == _ASCII else struct.pack(f"<{len(values)}{_FORMAT[kind]}", *values)
        fixed += struct.pack("<HHI", tag, kind, len(data) if kind == _ASCII else len(values))
        if len(data) <= 4:
            fixed += data.ljust(4, b"\0")
        else:
            fixed += struct.pack("<I", behind + len(beside))
            beside += data + b"\0" * (len(data) % 2)
    return fixed + struct.pack("<I", 0 if last else behind + len(beside)) + beside


def write_geotiff(pixels: np.ndarray, place: Place) -> bytes:
    """A file of the raster (rows from north to south) and all its overviews."""
    levels = overviews(pixels)
    tiles = [_tiles(level) for level in levels]

    def head(starts: list[list[int]]) -> bytes:
        out = struct.pack("<2sHI", b"II", 42, 8)
        for i, level in enumerate(levels):
            entries = {SUBFILE: (_LONG, (int(i > 0),)), WIDTH: (_LONG, (level.shape[1],)), HEIGHT: (_LONG, (level.shape[0],)), BITS: (_SHORT, (32,)),
                       COMPRESSION: (_SHORT, (DEFLATE,)), PHOTOMETRIC: (_SHORT, (1,)), SAMPLES: (_SHORT, (1,)), TILE_WIDTH: (_SHORT, (TILE,)), TILE_HEIGHT: (_SHORT, (TILE,)),
                       TILE_OFFSETS: (_LONG, tuple(starts[i])), TILE_SIZES: (_LONG, tuple(map(len, tiles[i]))), SAMPLE_FORMAT: (_SHORT, (FLOATS,)), NODATA_TEXT: (_ASCII, (b"-9999\0",))}
            if i == 0:
                entries |= {PIXEL_SCALE: (_DOUBLE, (place.pixel_lon, place.pixel_lat, 0.0)), TIE_POINT: (_DOUBLE, (0.0, 0.0, 0.0, place.west, place.north, 0.0)), GEO_KEYS: (_SHORT, DEGREES)}
            out += _directory(entries, len(out), i == len(levels) - 1)
        return out

    at, starts = len(head([[0] * len(t) for t in tiles])), []
    for level in reversed(tiles):
        starts.insert(0, [at + sum(map(len, level[:k])) for k in range(len(level))])
        at += sum(map(len, level))
    return head(starts) + b"".join(b"".join(level) for level in reversed(tiles))


def read_geotiff(data: bytes) -> tuple[list[np.ndarray], Place]:
    """The raster and its overviews from a file of :func:`write_geotiff`, and where the raster lies."""
    at, levels, place = struct.unpack_from("<I", data, 4)[0], [], None
    while at:
        count, entries = struct.unpack_from("<H", data, at)[0], {}
        for k in range(count):
            tag, kind, n = struct.unpack_from("<HHI", data, at + 2 + 12 * k)
            form = f"<{n}{_FORMAT[kind]}"
            here = at + 10 + 12 * k
            entries[tag] = struct.unpack_from(form, data, here if struct.calcsize(form) <= 4 else struct.unpack_from("<I", data, here)[0])
        height, width = entries[HEIGHT][0], entries[WIDTH][0]
        columns = -(-width // TILE)
        whole = np.empty((-(-height // TILE) * TILE, columns * TILE), "<f4")
        for k, (start, size) in enumerate(zip(entries[TILE_OFFSETS], entries[TILE_SIZES])):
            y, x = k // columns * TILE, k % columns * TILE
            whole[y:y + TILE, x:x + TILE] = np.frombuffer(zlib.decompress(data[start:start + size]), "<f4").reshape(TILE, TILE)
        levels.append(whole[:height, :width])
        if PIXEL_SCALE in entries:
            place = Place(*entries[TIE_POINT][3:5], *entries[PIXEL_SCALE][:2])
        at = struct.unpack_from("<I", data, at + 2 + 12 * count)[0]
    return levels, place
