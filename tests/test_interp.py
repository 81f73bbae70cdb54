"""Bilinear sampling, lattices and 3 x 3 smoothing on fields built here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyloom.operators import interp as I

GRID_SCHEMA = "grid_id string, cell_id long, y int, x int, lat double, lon double"


def grid_rows(h, w, lat0=0.0, lon0=10.0, step=0.5):
    return [("g", y * w + x, y, x, lat0 + y * step, lon0 + x * step) for y in range(h) for x in range(w)]


def test_bilinear_exact_on_a_plane(spark):
    h, w = 4, 5
    rows = grid_rows(h, w)
    grid = spark.createDataFrame(rows, GRID_SCHEMA)
    plane = lambda lat, lon: 2.0 * lat - 3.0 * lon + 7.0
    vals = spark.createDataFrame([("g", r[1], plane(r[4], r[5])) for r in rows],
                                 "grid_id string, cell_id long, value double")
    pts = spark.createDataFrame([(1, "g", 0.3, 10.2), (2, "g", 1.49, 11.9), (3, "g", 1.5, 12.0),
                                 (4, "g", -1.0, 10.0)], "pid long, grid_id string, lat double, lon double")
    corners = I.bilinear_corners(pts, grid, ["pid"])
    got = {r["pid"]: r["value"] for r in I.bilinear(corners, vals, ["pid"], [], ["value"]).collect()}
    assert got[1] == pytest.approx(plane(0.3, 10.2))
    assert got[2] == pytest.approx(plane(1.49, 11.9))
    assert 3 not in got or got[3] is None      # on the last row and column: corners beyond the grid
    assert 4 not in got or got[4] is None      # outside the grid


def test_missing_corner_gives_null(spark):
    rows = grid_rows(3, 3)
    grid = spark.createDataFrame(rows, GRID_SCHEMA)
    vals = spark.createDataFrame([("g", r[1], None if r[1] == 4 else 1.0) for r in rows],
                                 "grid_id string, cell_id long, value double")
    pts = spark.createDataFrame([(1, "g", 0.25, 10.25), (2, "g", 0.75, 10.25)],
                                "pid long, grid_id string, lat double, lon double")
    got = {r["pid"]: r["value"] for r in I.bilinear(I.bilinear_corners(pts, grid, ["pid"]), vals,
                                                   ["pid"], [], ["value"]).collect()}
    assert got[1] is None and got[2] is None


def numpy_smooth(field):
    h, w = field.shape
    out = np.zeros_like(field)
    k = {(-1, -1): 1 / 16, (-1, 0): 1 / 8, (-1, 1): 1 / 16, (0, -1): 1 / 8, (0, 0): 1 / 4, (0, 1): 1 / 8,
         (1, -1): 1 / 16, (1, 0): 1 / 8, (1, 1): 1 / 16}
    for y in range(h):
        for x in range(w):
            out[y, x] = sum(wt * field[min(max(y + dy, 0), h - 1), min(max(x + dx, 0), w - 1)]
                            for (dy, dx), wt in k.items())
    return out


@pytest.mark.parametrize("h,w", [(4, 6), (1, 5), (3, 1), (1, 1)])
def test_smooth_matches_clamped_kernel(spark, h, w):
    rng = np.random.default_rng(h * 10 + w)
    field = rng.normal(size=(h, w))
    field[0, 0] = np.nan if h * w > 1 else field[0, 0]
    rows = grid_rows(h, w)
    grid = spark.createDataFrame(rows, GRID_SCHEMA)
    vals = spark.createDataFrame([(1, "g", r[1], None if np.isnan(field[r[2], r[3]]) else float(field[r[2], r[3]]))
                                  for r in rows], "step int, grid_id string, cell_id long, value double")
    got = {r["cell_id"]: r["smoothed"] for r in I.smooth(vals, grid, ["step"]).collect()}
    want = numpy_smooth(np.nan_to_num(field, nan=0.0))
    assert len(got) == h * w
    for y in range(h):
        for x in range(w):
            assert got[y * w + x] == pytest.approx(want[y, x])


def test_smooth_keeps_a_constant(spark):
    rows = grid_rows(5, 4)
    grid = spark.createDataFrame(rows, GRID_SCHEMA)
    vals = spark.createDataFrame([(1, "g", r[1], 3.5) for r in rows], "step int, grid_id string, cell_id long, value double")
    assert {round(r["smoothed"], 12) for r in I.smooth(vals, grid, ["step"]).collect()} == {3.5}


def test_lattice_inside_bounds(spark):
    grid = spark.createDataFrame(grid_rows(3, 4), GRID_SCHEMA)   # lat 0..1, lon 10..11.5
    pts = I.lattice(grid, 0.4).collect()
    assert {(r["i"], r["j"]) for r in pts} == {(i, j) for i in range(3) for j in range(4)}
    assert all(r["lat"] <= 1.0 and r["lon"] <= 11.5 for r in pts)


def test_lattice_keeps_the_last_row_and_column(spark):
    # 0.1 degrees wide: the quotient of extent and spacing rounds to just under 1
    grid = spark.createDataFrame([("g", k, k // 2, k % 2, 0.1 + 0.1 * (k // 2), 0.2 + 0.1 * (k % 2)) for k in range(4)], GRID_SCHEMA)
    assert {(r.i, r.j) for r in I.lattice(grid, 0.05).collect()} == {(i, j) for i in range(3) for j in range(3) if 0.1 + i * 0.05 <= 0.2 and 0.2 + j * 0.05 <= 0.2 + 0.1}


def test_smooth_takes_rows_and_columns_from_the_grid(spark):
    rows = [(g, c + 100, y, x, lat, lon) for g, c, y, x, lat, lon in grid_rows(3, 3)]
    values = spark.createDataFrame([("g", r[1], 4.0) for r in rows], "grid_id string, cell_id long, value double")
    got = {r.cell_id: r.smoothed for r in I.smooth(values, spark.createDataFrame(rows, GRID_SCHEMA), []).collect()}
    assert got == pytest.approx({r[1]: 4.0 for r in rows})
