"""Rain areas, filled gaps, wet periods and forecast history on rows made here, against plain versions."""

import datetime as dt
import glob
import json
import random

import numpy as np
import pytest

from skyloom.operators.areas import outline, rain_areas, write_feature_collections
from skyloom.operators.gaps import fill, interpolate_gaps, with_gaps_filled
from skyloom.operators.site_forecasts import site_forecast_history, site_rain_periods
from skyloom.sources.store import PROVENANCE_SCHEMA, STORE_SCHEMA

RUN = [dt.datetime(2026, 3, 14) + dt.timedelta(hours=6 * i) for i in range(4)]
HOUR = dt.timedelta(hours=1)


def tp(run, step, value, cell=0, grid="g", **more):
    return tuple({"run": RUN[run], "bundle": "core-v2", "variable": "tp", "level_type": "surface", "level": 0.0, "step_type": "accum", "step": step, "grid": grid, "cell": cell, "value": value, **more}.values())


def grid_of(spark, height, width, lat0=10.0, lon0=20.0, dlat=0.5, dlon=0.25):
    return spark.createDataFrame([("g", y * width + x, y, x, lat0 + y * dlat, lon0 + x * dlon) for y in range(height) for x in range(width)], "grid_id string, cell_id long, y int, x int, lat double, lon double")


def inside(lon, lat, rings):
    """Whether a point lies inside an odd number of rings."""
    crossings = 0
    for ring in rings:
        for (x0, y0), (x1, y1) in zip(ring, ring[1:]):
            crossings += (y0 > lat) != (y1 > lat) and lon < x0 + (lat - y0) / (y1 - y0) * (x1 - x0)
    return crossings % 2 == 1


def test_rain_areas_cover_their_cells_exactly(spark, tmp_path):
    height, width = 9, 12
    amounts = np.random.default_rng(3).choice([0.0, 1.0, 1.5, 5.0], (height, width), p=[0.2, 0.4, 0.2, 0.2])
    store = spark.createDataFrame([tp(0, 1, float(amounts[y, x]), y * width + x) for y, x in np.ndindex(height, width)] + [tp(0, 2, 60.0, 5), tp(0, 2, None, 6), tp(0, 3, 0.01)], STORE_SCHEMA)
    areas = rain_areas(store, grid_of(spark, height, width)).collect()
    kinds = np.select([amounts > 2, amounts > 0.05], ["moderate", "light"], "")
    covered = np.zeros((height, width), int)
    for r in (r for r in areas if r.step_hours == 1):
        rings = json.loads(r.geometry)["coordinates"]
        for ring in rings:
            assert ring[0] == ring[-1] and len(set(map(tuple, ring))) == len(ring) - 1  # closed, and no corner passed twice
        own = {(y, x) for y, x in np.ndindex(height, width) if inside(20 + x * 0.25, 10 + y * 0.5, rings)}
        assert len(own) == r.cells and min(y * width + x for y, x in own) == r.first_cell and {kinds[i] for i in own} == {r["class"]}
        for i in own:
            covered[i] += 1
        shoelace = lambda ring: sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:])) / 2
        assert shoelace(rings[0]) > 0 and all(shoelace(h) < 0 for h in rings[1:]) and sum(map(shoelace, rings)) == pytest.approx(r.cells * 0.125)
        ys, xs = zip(*own)
        assert (r.west, r.east, r.south, r.north) == pytest.approx((20 + min(xs) * 0.25 - 0.125, 20 + max(xs) * 0.25 + 0.125, 10 + min(ys) * 0.5 - 0.25, 10 + max(ys) * 0.5 + 0.25))
        near = {(y + a, x + b) for y, x in own for a, b in ((0, 1), (1, 0), (0, -1), (-1, 0))} - own  # nothing of its class next to it
        assert all(kinds[i] != r["class"] for i in near if 0 <= i[0] < height and 0 <= i[1] < width)
    assert (covered == (kinds != "")).all()
    assert [(r.first_cell, r["class"], r.cells) for r in areas if r.step_hours != 1] == [(5, "extreme", 1)]
    assert write_feature_collections(spark.createDataFrame(areas), str(tmp_path)) == 2
    written = [json.load(open(f)) for f in glob.glob(f"{tmp_path}/*.geojson")]
    assert sorted(len(f["features"]) for f in written) == [1, len(areas) - 1] and {"class", "colour"} <= set(written[0]["features"][0]["properties"])


def test_a_hole_may_touch_the_outline():
    ring = [(0, 0), (0, 1), (0, 2), (1, 0), (2, 0), (2, 1), (1, 2)]  # around (1, 1), open at the corner to (2, 2)
    rings = outline(np.array([y for y, _ in ring]), np.array([x for _, x in ring]))
    assert len(rings) == 2 and all(len(set(r)) == len(r) - 1 for r in rings)


def test_gaps_equal_the_mean_of_their_neighbours():
    n = np.nan
    assert fill(np.array([[n, 1, n], [2, n, 3], [n, 6, n]]))[1, 1] == pytest.approx(3)
    np.testing.assert_allclose(fill(np.array([[1, n, n, 4, n]])), [[1, 2, 3, 4, 4]])
    rng = np.random.default_rng(0)
    plane = rng.normal(280, 9, (60, 70))
    plane[rng.random(plane.shape) < 0.5] = n
    plane[10:40, 20:60] = n
    full = fill(plane)
    wide = np.pad(full, 1, constant_values=n)
    mean = np.nanmean([wide[:-2, 1:-1], wide[2:, 1:-1], wide[1:-1, :-2], wide[1:-1, 2:]], axis=0)
    gaps = np.isnan(plane)
    np.testing.assert_allclose(full[gaps], mean[gaps], atol=1e-9)
    np.testing.assert_array_equal(full[~gaps], plane[~gaps])
    assert full.min() >= np.nanmin(plane) and full.max() <= np.nanmax(plane)


def test_gaps_of_a_store(spark):
    rows = [tp(0, 1, 1.0, 0, bundle=None), tp(0, 1, None, 1, bundle=None), tp(0, 1, 4.0, 3, bundle=None), tp(0, 2, None, 0), tp(0, 3, 1.0, 0, variable="crain")]
    store, grid = spark.createDataFrame(rows, STORE_SCHEMA), grid_of(spark, 1, 5)
    gaps = interpolate_gaps(store, grid)
    assert {(r.bundle, r.step_hours, r.cell_id): pytest.approx(r.value) for r in gaps.collect()} == {(None, 1, 1): 2.0, (None, 1, 2): 3.0, (None, 1, 4): 4.0}
    filled = {(r.variable, r.step_hours, r.cell_id): r.value for r in with_gaps_filled(store, gaps).collect()}
    assert filled == {("tp", 1, c): pytest.approx(v) for c, v in enumerate([1, 2, 3, 4, 4])} | {("tp", 2, 0): None, ("crain", 3, 0): 1.0}


def test_wet_periods_across_runs(spark):
    total = lambda run, amounts, first=1: [tp(run, first + i, float(t)) for i, t in enumerate(np.cumsum(amounts))]
    rows = total(0, [1, 1, 0, 0, 2, 2, 2, 2, 0, 3, 3]) + total(1, [0, 4, 0.5]) + [tp(1, 4, None), tp(1, 5, 9.0), tp(0, 0, 7.0)]
    sites = spark.createDataFrame([(1, "g", 0), (2, "g", 0), (3, "g", 9)], "site_id long, grid_id string, cell_id long")
    got = sorted((r.site_id, (r.starts_at - RUN[0]) // HOUR, (r.ends_at - RUN[0]) // HOUR, r.total_mm, r.peak_mm) for r in site_rain_periods(spark.createDataFrame(rows, STORE_SCHEMA), sites).collect())
    # Run 1 speaks for hours 7 to 9; its hours 4 and 5 have no amount, so run 0 counts again from hour 10.
    one = [(0, 2, 2.0, 1.0), (4, 6, 4.0, 2.0), (7, 11, 10.5, 4.0)]
    assert got == [(s, *p) for s in (1, 2) for p in one]


def test_history_is_what_each_moment_knew(spark):
    rng, rows = random.Random(6), []
    for message in range(120):
        run, valid = rng.randrange(3), 18 + rng.randrange(3)
        landed = RUN[run] + HOUR * rng.randrange(1, 30)
        rows.append((*tp(run, valid - 6 * run, rng.choice([None, 1.0, 2.0]), rng.randrange(3), variable="t2m", level_type="heightAboveGround", level=2.0, step_type="instant"), landed, message))
    cells = {5: 0, 6: 1, 7: 1, 8: 2}

    def known(cell, valid, moment):
        newest = {}
        for r in sorted((r for r in rows if r[8] == cell and r[0] + HOUR * r[6] == valid and r[10] <= moment), key=lambda r: r[10:]):
            newest[r[0]] = (r[9] is not None, r[0], r[6], r[9])
        return max(newest.values())[1:] if newest else None

    want = []
    for site, cell in cells.items():
        for valid in {r[0] + HOUR * r[6] for r in rows}:
            spans = []
            for moment in sorted({r[10] for r in rows}):
                now = known(cell, valid, moment)
                if now and (not spans or spans[-1][1] != now):
                    spans.append((moment, now))
            want += [(site, valid, start, end, *now) for (start, now), end in zip(spans, [s for s, _ in spans[1:]] + [None])]
    sites = spark.createDataFrame([(s, "g", c) for s, c in cells.items()], "site_id long, grid_id string, cell_id long")
    got = site_forecast_history(spark.createDataFrame(rows + rows[:9], PROVENANCE_SCHEMA), sites).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want)) and len(want) > 40
