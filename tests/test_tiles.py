"""Map tiles against a search over all cells for every pixel, and their images."""

import datetime as dt
import math
import zlib

import numpy as np
import pytest

from skyloom.functions.colour import color_ramp, edge_alpha, picture
from skyloom.functions.png import write_png
from skyloom.operators.tiles import map_tiles, write_tiles

RUN = dt.datetime(2026, 3, 14)
N = np.float32(-9999)
VALUES = "run_time timestamp_ntz, step_hours int, grid_id string, cell_id long, value float"


def regular(name, height, width, lat0, lon0, dlat, dlon):
    return [(name, y * width + x, y, x, lat0 + y * dlat, lon0 + x * dlon) for y in range(height) for x in range(width)]


def brute_force(cells, values, zoom, x, y):
    """A tile of the highest zoom, each pixel compared with all cells of the grids around it."""
    bounds = {}
    for g in {c[0] for c in cells}:
        axes = [sorted({c[k] for c in cells if c[0] == g}) for k in (4, 5)]
        half = [(a[-1] - a[0]) / max(len(a) - 1, 1) / 2 for a in axes]
        bounds[g] = [(a[0] - h, a[-1] + h) for a, h in zip(axes, half)]
    out = np.full((256, 256), N)
    for r in range(256):
        lat = math.degrees(math.atan(math.sinh(math.pi * (1 - 2 * (256 * y + r + 0.5) / (256 * 2**zoom)))))
        for c in range(256):
            lon = (256 * x + c + 0.5) / (256 * 2**zoom) * 360 - 180
            near = [((p[4] - lat) ** 2 + (p[5] - lon) ** 2, p[0], p[1]) for p in cells
                    if bounds[p[0]][0][0] <= lat <= bounds[p[0]][0][1] and bounds[p[0]][1][0] <= lon <= bounds[p[0]][1][1]]
            value = values.get(min(near)[1:]) if near else None
            out[r, c] = N if value is None else value
    return out


def halved(pixels):
    out = np.full((len(pixels) // 2,) * 2, N)
    for r, c in np.ndindex(out.shape):
        known = [float(v) for v in pixels[2 * r:2 * r + 2, 2 * c:2 * c + 2].ravel() if v != N]
        if known:
            out[r, c] = np.float32(sum(known) / len(known))
    return out


def test_overlapping_grids_over_three_zooms(spark, tmp_path):
    # Two grids overlap across the border of four tiles at zoom 3; a third is a single cell, whose bounds have no width.
    cells = regular("a", 4, 5, -6.0, -7.0, 4.0, 3.5) + regular("b", 3, 3, 1.0, 2.0, 2.5, 5.0) + regular("c", 1, 1, 60.0, 100.0, 1.0, 1.0)
    values = {(c[0], c[1]): float(i % 7) for i, c in enumerate(cells)} | {("a", 7): None}
    del values["b", 4]
    rows = [(RUN, 1, *k, v) for k, v in values.items()] + [(RUN, 2, "a", 0, 2.5), (RUN, 3, "a", 0, None)]
    grid = spark.createDataFrame(cells + cells[:3], "grid_id string, cell_id long, y int, x int, lat double, lon double")
    tiles = map_tiles(spark.createDataFrame(rows, VALUES), grid, (1, 3)).collect()
    got = {(r.step_hours, r.zoom, r.tile_x, r.tile_y): np.frombuffer(r.pixels, "<f4").reshape(256, 256) for r in tiles}
    assert len(got) == len(tiles) and {k[0] for k in got} == {1, 2}
    want = {(3, x, y): brute_force(cells, values, 3, x, y) for x in (3, 4) for y in (3, 4)}
    for zoom in (2, 1):
        for (z, x, y), pixels in list(want.items()):
            if z == zoom + 1:
                half = want.setdefault((zoom, x // 2, y // 2), np.full((256, 256), N))
                half[y % 2 * 128:y % 2 * 128 + 128, x % 2 * 128:x % 2 * 128 + 128] = halved(pixels)
    assert {k[1:] for k in got if k[0] == 1} == set(want)
    for k, pixels in want.items():
        np.testing.assert_array_equal(got[1, *k], pixels)
    for r in tiles:
        known = got[r.step_hours, r.zoom, r.tile_x, r.tile_y]
        assert (r.covered, r.peak) == ((known != N).sum(), known[known != N].max())
    assert write_tiles(spark.createDataFrame(tiles, "run_time timestamp_ntz, step_hours int, zoom int, tile_x int, tile_y int, covered int, peak float, pixels binary"), str(tmp_path)) == len(tiles)
    assert (tmp_path / "2026031400/001/3/3/4.png").read_bytes().startswith(b"\x89PNG")


def test_no_values_give_no_tiles(spark):
    grid = spark.createDataFrame(regular("a", 2, 2, 0.0, 0.0, 1.0, 1.0), "grid_id string, cell_id long, y int, x int, lat double, lon double")
    assert map_tiles(spark.createDataFrame([], VALUES), grid).collect() == []
    with pytest.raises(ValueError):
        map_tiles(spark.createDataFrame([], VALUES), grid, (7, 4))


def test_pictures_have_the_colours_of_the_expressions(spark):
    amounts = [0.0, 0.005, 0.04, 0.3, 1.0, 13.0, 60.0, 254.0, 900.0]
    ramp = color_ramp("v")
    rows = spark.createDataFrame([(v,) for v in amounts], "v double").select("v", *[ramp[c].alias(c) for c in "rgba"], edge_alpha("v").alias("edge")).collect()
    image = picture(np.array([*amounts, np.nan]))
    assert image[-1].tolist() == [0] * 4
    np.testing.assert_allclose(image[:-1], [(r.r, r.g, r.b, 255 * r.a * r.edge) for r in sorted(rows)], atol=0.5001)
    data = write_png(np.stack([image, image[::-1]]))
    raw = np.frombuffer(zlib.decompress(data[data.index(b"IDAT") + 4:-16]), np.uint8).reshape(2, -1)
    assert raw[:, 0].tolist() == [0, 0] and raw[0, 1:].tolist() == image.ravel().tolist()
