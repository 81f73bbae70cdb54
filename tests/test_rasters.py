"""Rasters and their overviews, by hand on small fields and through written files."""

import datetime as dt

import numpy as np
import pytest

from skyloom.functions.geotiff import NODATA, Place, overviews, read_geotiff, write_geotiff
from skyloom.operators.rasters import read_rasters, write_rasters

N = float(NODATA)


def test_overviews_skip_missing_pixels():
    levels = overviews(np.array([[1, 2, 3], [5, N, N], [N, N, 7]], np.float32))
    assert [p.tolist() for p in levels[:2]] == [[[1, 2, 3], [5, N, N], [N, N, 7]], [[np.float32(8 / 3), 3], [N, 7]]]
    assert levels[2].tolist() == [[np.float32((np.float64(np.float32(8 / 3)) + 3 + 7) / 3)]] and len(levels) == 3
    assert [p.shape for p in overviews(np.zeros((1, 5), np.float32))] == [(1, 5), (1, 3), (1, 2), (1, 1)]
    assert [p.tolist() for p in overviews(np.array([[4]], np.float32))] == [[[4]]]


@pytest.mark.parametrize("shape", [(1, 1), (3, 2), (256, 257), (700, 300)])
def test_files_are_read_back(shape):
    pixels = np.random.default_rng(1).normal(size=shape).astype(np.float32)
    pixels[0, 0] = NODATA
    place = Place(94.5, -3.25, 0.027, 0.03)
    data = write_geotiff(pixels, place)
    levels, found = read_geotiff(data)
    assert found == place and data[:4] == b"II*\0"
    for a, b in zip(levels, overviews(pixels), strict=True):
        np.testing.assert_array_equal(a, b)


def test_fields_become_files(spark, tmp_path):
    run = dt.datetime(2026, 3, 14)
    grid = spark.createDataFrame([("g", y * 3 + x, y, x, 10.0 + y, 20.0 + 2 * x) for y in range(2) for x in range(3)], "grid_id string, cell_id long, y int, x int, lat double, lon double")
    values = spark.createDataFrame([(run, "g", "tp", h, c, None if c == 1 else float(c + h)) for h in (1, 2) for c in range(5)], "run_time timestamp_ntz, grid_id string, variable string, step_hours int, cell_id long, value float")
    files = write_rasters(values, grid, str(tmp_path))
    rows = {(r.step_hours, r.overview): r for r in read_rasters(spark, str(tmp_path)).join(files, "file").collect()}
    assert set(rows) == {(h, o) for h in (1, 2) for o in range(3)}
    pixels = lambda r: np.frombuffer(r.pixels, "<f4").reshape(r.height, r.width).tolist()
    # The northern row comes first; cell 1 is missing and cell 5 has no row.
    assert pixels(rows[1, 0]) == [[4, 5, N], [1, N, 3]] and pixels(rows[1, 1]) == [[np.float32(10 / 3), 3]]
    first = rows[2, 1]
    assert (first.west, first.north, first.pixel_lon, first.pixel_lat, first.width, first.height) == (19.0, 11.5, 4.0, 2.0, 2, 1)
