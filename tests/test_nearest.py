"""Nearest-cell searches against brute force on grids and points built here."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyloom.operators import nearest as N


def regular_grid(grid_id, lat0, lon0, height, width, step=0.027):
    rows = []
    for y in range(height):
        for x in range(width):
            rows.append((grid_id, y * width + x, y, x, round(lat0 + y * step, 6), round(lon0 + x * step, 6)))
    return rows


GRID_SCHEMA = "grid_id string, cell_id long, y int, x int, lat double, lon double"
SITE_SCHEMA = "site_id long, lat double, lon double"


def brute(grid_rows, sites):
    out = {}
    for sid, lat, lon in sites:
        if lat is None or lon is None or math.isnan(lat) or math.isnan(lon):
            continue
        best = min(((g[4] - lat) * (g[4] - lat) + (g[5] - lon) * (g[5] - lon), g[0], g[1]) for g in grid_rows)
        out[sid] = (best[1], best[2], best[0])
    return out


def run(spark, grid_rows, sites):
    g = spark.createDataFrame(grid_rows, GRID_SCHEMA)
    s = spark.createDataFrame(sites, SITE_SCHEMA)
    return {r["site_id"]: (r["grid_id"], r["cell_id"], r["d2"]) for r in N.nearest_cell(s, g).collect()}


def test_edge_cases(spark):
    grid = regular_grid("g1", -11.0, 94.0, 5, 7) + regular_grid("g0", -10.0, 95.0, 4, 3)
    sites = [
        (1, -10.946, 94.081),           # on a cell
        (2, -10.9865, 94.0135),         # midway between four cells: lowest cell wins
        (3, -12.5, 93.0),               # just outside, snaps to the corner
        (4, 40.0, -120.0),              # far outside every grid
        (5, None, 94.0),                # no position: left out
        (6, -10.5, 94.5),               # between the two grids
        (7, float("nan"), 1.0),         # NaN position: left out
    ]
    got = run(spark, grid, sites)
    want = brute(grid, sites)
    assert set(got) == set(want)
    for k in want:
        assert got[k][:2] == want[k][:2], k
        assert got[k][2] == pytest.approx(want[k][2], rel=1e-12, abs=1e-15)


def test_midway_sites_far_to_one_side_take_the_lowest_cell(spark):
    grid = regular_grid("g1", -11.0, 94.0, 5, 7)
    sites = [(1, -10.9865, 60.0), (2, -10.9595, 170.0), (3, 80.0, 94.0135)]
    assert {k: v[:2] for k, v in run(spark, grid, sites).items()} == {k: v[:2] for k, v in brute(grid, sites).items()}


def test_ties_between_grids_go_to_lowest_grid_id(spark):
    grid = [("b", 0, 0, 0, 0.0, 1.0), ("a", 5, 0, 0, 0.0, -1.0)]
    got = run(spark, grid, [(1, 0.0, 0.0)])
    assert got[1][:2] == ("a", 5)


def test_irregular_grid_uses_cells(spark):
    # a curvilinear tile: latitude varies along each row
    rows = [("c", y * 3 + x, y, x, y * 0.1 + x * 0.01, x * 0.1) for y in range(3) for x in range(3)]
    rows += regular_grid("r", 5.0, 5.0, 3, 3)
    sites = [(1, 0.12, 0.21), (2, 5.03, 5.02), (3, -3.0, 2.0)]
    got = run(spark, rows, sites)
    want = brute(rows, sites)
    assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in want.items()}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.floats(-14.0, -8.0), st.floats(91.0, 98.0)), min_size=1, max_size=12),
       st.integers(2, 6), st.integers(2, 6))
def test_matches_brute_force(spark, points, height, width):
    grid = regular_grid("g", -11.0, 94.0, height, width) + regular_grid("h", -9.5, 96.0, width, height)
    sites = [(i, lat, lon) for i, (lat, lon) in enumerate(points)]
    got = run(spark, grid, sites)
    want = brute(grid, sites)
    assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in want.items()}


def test_far_sites_and_many_overlapping_grids(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK_GRIDS", 7)
    rng = np.random.default_rng(8)
    grid = [r for i in range(20) for r in regular_grid(f"g{i:02}", *np.round(rng.uniform(-20, 20, 2), 3).tolist(), 3 + i % 4, 1 + i % 5, 0.3)]
    sites = [(i, *map(float, p)) for i, p in enumerate(np.r_[rng.uniform(-25, 25, (150, 2)), rng.uniform(-180, 180, (50, 2)), [[1e4, -1e4]]])]
    got, want = run(spark, grid, sites), brute(grid, sites)
    assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in want.items()}
    assert run(spark, [], sites) == {} and run(spark, grid, []) == {}


def test_nearest_within_radius(spark):
    sites = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.05, 0.0), (3, 0.0, 0.1), (4, None, None)], SITE_SCHEMA)
    probes = spark.createDataFrame([(10, 0.03, 0.0), (11, 0.0, 0.05), (12, 5.0, 5.0), (13, 0.025, 0.0)],
                                   "probe_id long, lat double, lon double")
    got = {r["probe_id"]: (r["site_id"], r["distance"])
           for r in N.nearest_within_radius(probes, sites, 0.1).collect()}
    assert got[10][0] == 2
    assert got[11][0] == 1  # equal distance to sites 1 and 3: lowest site_id
    assert got[12] == (None, None)
    assert got[13][0] == 1  # equal distance to sites 1 and 2
    assert got[10][1] == pytest.approx(0.02)


def test_nearest_time_ties_go_earlier(spark):
    from pyspark.sql import functions as F
    avail = spark.createDataFrame([("2026-03-14 00:00:00", "2026-03-14 01:00:00"),
                                   ("2026-03-14 00:00:00", "2026-03-14 02:00:00")], "r string, v string") \
        .select(F.col("r").cast("timestamp_ntz").alias("run_time"), F.col("v").cast("timestamp_ntz").alias("valid_time"))
    req = spark.createDataFrame([(1, "2026-03-14 01:30:00"), (2, "2026-03-14 05:00:00")], "probe_id long, t string") \
        .select("probe_id", F.col("t").cast("timestamp_ntz").alias("requested_at"))
    got = {r["probe_id"]: (str(r["valid_time"]), r["gap_seconds"]) for r in N.nearest_time(req, avail).collect()}
    assert got[1] == ("2026-03-14 01:00:00", 1800)
    assert got[2] == ("2026-03-14 02:00:00", 3 * 3600)
