"""Field arithmetic, slices, site series and grid geometry on rows made up here, with the expected results written out."""

import datetime as dt
import math

import pytest

from skyloom.functions.physics import fill_missing
from skyloom.operators import cube as K
from skyloom.operators import grid as G
from skyloom.operators import nearest as N
from skyloom.operators import points as P
from skyloom.plans.map_jobs import probe_values_within_tolerance
from skyloom.sources.store import STORE_SCHEMA
from skyloom.sources.tables import SCHEMAS

RUN = dt.datetime(2026, 3, 14, 0, 0)
ABOVE = "heightAboveGround"


def store(spark, *rows):
    """Store rows, each given as variable, value and the keys that differ from cell 0 of a surface field."""
    usual = {"run_time": RUN, "bundle": "core-v2", "level_type": "surface", "level": 0.0, "step_type": "accum", "step_hours": 1,
             "grid_id": "g", "cell_id": 0}
    full = [usual | {"variable": v, "value": x} | own for v, x, own in rows]
    return spark.createDataFrame([tuple(r[c] for c in STORE_SCHEMA.names) for r in full], STORE_SCHEMA)


def grid(spark, height, width, lat0=0.0, lon0=0.0, step=0.5, grid_id="g"):
    rows = [(grid_id, y * width + x, y, x, lat0 + y * step, lon0 + x * step) for y in range(height) for x in range(width)]
    return spark.createDataFrame(rows, SCHEMAS["grid_cells"])


def wind(level, **own):
    return {"level_type": ABOVE, "level": level, "step_type": "instant"} | own


def test_range_counts_missing_values_as_zero(spark):
    s = store(spark, ("tp", 2.0, {}), ("tp", None, {"cell_id": 1}), ("tp", 5.0, {"cell_id": 2}), ("tp", 7.0, {"step_hours": 2}))
    assert {r.step_hours: (r.lo, r.hi) for r in K.frame_range(s).collect()} == {1: (0.0, 5.0), 2: (7.0, 7.0)}


def test_slice_by_lists(spark):
    s = store(spark, ("u", 1.0, wind(80.0)), ("u", 2.0, wind(100.0, step_hours=2)), ("u", 3.0, wind(100.0, step_hours=3, cell_id=4)))
    values = lambda **lists: sorted(r.value for r in K.slice_cube(s, **lists).collect())
    assert values(steps=[1, 3]) == [1.0, 3.0]
    assert values(levels=[100.0]) == [2.0, 3.0]
    assert values(steps=[2, 3], levels=[100.0], cells=[4]) == [3.0]
    assert values() == [1.0, 2.0, 3.0]


def test_stacked_steps_keep_repeats_and_fill_columns(spark):
    a, b = spark.createDataFrame([(1, 2.0)], "step int, x double"), spark.createDataFrame([(1,), (2,)], "step int")
    assert sorted((r.step, r.x) for r in K.concat_steps(a, a, b.where("step = 2")).collect()) == [(1, 2.0), (1, 2.0), (2, None)]


def test_wide_and_back_keeps_missing_values(spark):
    s = store(spark, ("tp", 1.0, {}), ("t2m", 280.0, wind(2.0, cell_id=1)))
    columns = [("tp", "surface", 0.0), ("t2m", ABOVE, 2.0)]
    long = K.melt(K.wide_cube(s, columns), ["run_time", "step_hours", "grid_id", "cell_id"], columns)
    assert {(r.cell_id, r.variable, r.level): r.value for r in long.collect()} == {
        (0, "tp", 0.0): 1.0, (0, "t2m", 2.0): None, (1, "tp", 0.0): None, (1, "t2m", 2.0): 280.0}


def test_positional_time_counts_steps_and_not_hours(spark):
    s = store(spark, ("tp", 1.0, {"step_hours": 6}), ("tp", 1.0, {"step_hours": 3}), ("tp", 1.0, {"step_hours": 3, "cell_id": 1}))
    got = {r.step_hours: (r.position, r.positional_time.hour, r.stated_time.hour) for r in K.positional_time(s, "2026-03-14 00:00:00").collect()}
    assert got == {3: (0, 0, 3), 6: (1, 1, 6)}


def test_level_presence_needs_both_components(spark):
    s = store(spark, ("u", 1.0, wind(100.0)), ("v", 1.0, wind(100.0)), ("u", 1.0, wind(100.0, grid_id="h")), ("v", 1.0, wind(80.0, grid_id="h")))
    assert {r.grid_id: (r.has_u, r.has_v, r.present) for r in K.level_presence(s).collect()} == {"g": (True, True, True), "h": (True, False, False)}


def test_wind_pairs_only_components_of_one_key(spark):
    s = store(spark, ("u", 3.0, wind(80.0)), ("v", 4.0, wind(80.0)), ("v", 9.0, wind(100.0)),
              ("u10", 6.0, wind(10.0)), ("v10", 8.0, wind(10.0)),
              ("u", 1.0, wind(80.0, cell_id=1)), ("v", None, wind(80.0, cell_id=1)), ("u", 1.0, wind(80.0, cell_id=2)))
    assert {(r.cell_id, r.level): r.speed for r in K.wind_speed(s).collect()} == {(0, 80.0): 5.0, (0, 10.0): 10.0, (1, 80.0): None}


def test_displacement_by_the_surface_wind(spark):
    s = store(spark, ("u10", 0.0, wind(10.0)), ("v10", 10.0, wind(10.0)), ("u10", 10.0, wind(10.0, cell_id=1)), ("v10", 0.0, wind(10.0, cell_id=1)))
    got = {r.cell_id: (r.dlat, r.dlon) for r in K.wind_displacement(s, grid(spark, 1, 2, lat0=60.0)).collect()}
    north = math.degrees(10 * 3600 / 6371000)
    assert got[0] == pytest.approx((north, 0.0)) and got[1] == pytest.approx((0.0, 2 * north))


def test_wind_in_map_pixels_doubles_with_each_zoom(spark):
    s = store(spark, ("u10", 10.0, wind(10.0)), ("v10", 0.0, wind(10.0)), ("u10", 0.0, wind(10.0, cell_id=1)), ("v10", 10.0, wind(10.0, cell_id=1)))
    got = {(r.cell_id, r.zoom): (r.dx, r.dy) for r in K.wind_pixel_shift(s, grid(spark, 1, 2), zooms=(0, 1)).collect()}
    pixels = 256 * 10 * 3600 / 6371000 / (2 * math.pi)
    assert got[0, 0] == pytest.approx((pixels, 0.0), abs=1e-5) and got[0, 1] == pytest.approx((2 * pixels, 0.0), abs=1e-5)
    assert got[1, 0] == pytest.approx((0.0, -pixels), abs=1e-5)      # north is up


def test_clip_includes_the_edge_of_the_box(spark):
    s = store(spark, *(("tp", v, {"cell_id": c}) for c, v in enumerate([1.0, 0.0, 2.0, 3.0])))
    cells = grid(spark, 2, 2, lat0=-11.0, lon0=96.0)      # cells 1 and 3 lie east of the box
    assert [(r.cell_id, r.value) for r in K.clip_bbox(s, cells).orderBy("cell_id").collect()] == [(0, 1.0), (2, 2.0)]


def test_export_takes_the_groups_that_hold_the_variable(spark):
    s = store(spark, ("tp", 1.0, {}), ("prate", 2.0, {}), ("prate", 3.0, {"step_hours": 2}), ("t2m", 4.0, wind(2.0)),
              ("tp", 5.0, {"step_type": None, "step_hours": 3}), ("orog", 6.0, {"step_type": None, "step_hours": 3}))
    assert sorted(r.value for r in K.export_variable(s).collect()) == [1.0, 2.0, 5.0, 6.0]
    assert {r.variable: r.dataset for r in K.export_groups(s).collect()}["orog"] == "surface_unknown"


def test_missing_cells_are_filled(spark):
    cells = spark.createDataFrame([(1, 2.0), (2, float("nan")), (3, None)], "i int, value float")
    assert [r.x for r in cells.orderBy("i").select(fill_missing("value", 0.0).alias("x")).collect()] == [2.0, 0.0, 0.0]


def site_cells(spark):
    return spark.createDataFrame([(7, "g", 0, 0.0), (8, "g", 1, 0.0)], "site_id long, grid_id string, cell_id long, d2 double")


def test_wind_profile_and_difference_of_its_levels(spark):
    s = store(spark, ("u", 3.0, wind(80.0)), ("v", 4.0, wind(80.0)), ("u", 6.0, wind(100.0)), ("v", 8.0, wind(100.0)), ("u", 1.0, wind(10.0)),
              ("u", 1.0, wind(80.0, bundle="other", cell_id=1)), ("v", 2.0, wind(80.0, cell_id=1)), ("v", 2.0005, wind(100.0, cell_id=1)))
    profile = P.site_wind_profile(s, site_cells(spark))
    assert {(r.site_id, r.level): (r.u, r.speed) for r in profile.collect()} == {(7, 80): (3.0, 5.0), (7, 100): (6.0, 10.0), (8, 80): (None, None), (8, 100): (None, None)}
    between = {r.site_id: (r.level, r.prev_level, r.du, r.dv, r.distinct) for r in P.level_difference(profile).collect()}
    assert between[7] == (100, 80, 3.0, 4.0, True)
    assert between[8][2] is None and between[8][3] == pytest.approx(0.0005, abs=1e-6)


def test_extract_summary_and_order(spark):
    s = store(spark, ("tp", 1.0, {"step_hours": 2}), ("tp", 2.0, {}), ("gust", 3.0, {"bundle": "rain"}), ("gust", 4.0, {}), ("tp", 9.0, {"cell_id": 5}))
    extract = P.site_point_extract(s, site_cells(spark))
    (summary,) = P.extract_summary(extract).collect()
    assert (summary.site_id, summary["rows"], summary.bundles, summary.variables, summary.steps) == (7, 4, ["core-v2", "rain"], ["gust", "tp"], 2)
    assert (summary.first_time.hour, summary.last_time.hour) == (1, 2)
    ranks = {r["rank"]: (r.step_hours, r.bundle, r.variable) for r in P.order_result(extract).collect()}
    assert ranks == {1: (1, "core-v2", "gust"), 2: (1, "core-v2", "tp"), 3: (1, "rain", "gust"), 4: (2, "core-v2", "tp")}


def test_head_and_tail_report_a_row_once(spark):
    rows = [(7, RUN, h, RUN + dt.timedelta(hours=h), 280.0 + h) for h in (4, 2, 3, 1)] + [(8, RUN, h, RUN + dt.timedelta(hours=h), 280.0) for h in (1, 2)]
    series = spark.createDataFrame(rows, "site_id long, run_time timestamp_ntz, step_hours int, valid_time timestamp_ntz, t2m_k double")
    got = sorted((r.site_id, r.position, r.end, r.step_hours) for r in P.head_tail(series, head=1, tail=2).collect())
    assert got == [(7, 1, "head", 1), (7, 3, "tail", 3), (7, 4, "tail", 4), (8, 1, "head", 1), (8, 2, "tail", 2)]


def test_grid_geometry(spark):
    g = grid(spark, 2, 3)
    (meta,) = G.grid_metadata(g).collect()
    assert (meta.width, meta.height, meta.lats, meta.lons) == (3, 2, [0.5, 0.0], [0.0, 0.5, 1.0])
    (order,) = G.grid_orientation(g).collect()
    assert (order.row_major, order.first_lat, order.last_lat, order.south_to_north) == (True, 0.0, 0.5, True)
    (bounds,) = G.grid_bounds(g).collect()
    assert (bounds.dlat, bounds.dlon, bounds.south, bounds.north, bounds.west, bounds.east) == (0.5, 0.5, -0.25, 0.75, -0.25, 1.25)
    extent = {r.cell_id: (r.lat_next, r.lon_next) for r in G.cell_extent(g).collect()}
    assert extent[0] == (0.5, 0.5) and extent[5] == pytest.approx((0.527, 1.027))
    assert {r.cell_id: (r.y, r.x, r.image_row) for r in G.raster_index(g).collect()}[4] == (1, 1, 0)


def test_map_pixels_of_the_world_at_zoom_0(spark):
    (r,) = G.web_mercator(grid(spark, 1, 1), zoom=0).collect()
    assert (r.px, r.py, r.lat_back, r.lon_back) == pytest.approx((128.0, 128.0, 0.0, 0.0))
    (r,) = G.web_mercator(grid(spark, 1, 1, lon0=90.0), zoom=1).collect()
    assert (r.px, r.py) == pytest.approx((384.0, 256.0))


def test_nearest_by_axis_sends_ties_as_asked(spark):
    g = grid(spark, 2, 2, step=1.0).unionByName(grid(spark, 1, 1, lat0=5.0, grid_id="h"))
    sites = spark.createDataFrame([(1, 0.5, 0.5), (2, 9.0, 0.9), (3, None, 0.0)], "site_id long, lat double, lon double")
    got = {(r.site_id, r.grid_id): (r.cell_id, r.lat_gap) for r in N.nearest_by_axis(sites, g).collect()}
    assert got == {(1, "g"): (0, 0.5), (1, "h"): (0, 4.5), (2, "g"): (3, 8.0), (2, "h"): (0, 4.0)}
    north_west = N.nearest_by_axis(sites, g, north_west_ties=True).where("site_id = 1 and grid_id = 'g'").first()
    assert (north_west.y, north_west.x, north_west.cell_id) == (1, 0, 2)


def test_probes_take_a_value_only_within_the_tolerance(spark):
    probes = spark.createDataFrame([(1, "g", 0.01, 0.49), (2, "g", 0.2, 0.0), (3, "g", 0.5, 0.5), (4, None, 0.0, 0.0)], "probe_id long, grid_id string, lat double, lon double")
    field = store(spark, ("tp", 7.0, {"cell_id": 1})).select("grid_id", "cell_id", "value")
    got = {r.probe_id: (r.cell_id, r.value) for r in probe_values_within_tolerance(probes, grid(spark, 2, 2), field, 0.05).collect()}
    assert got == {1: (1, 7.0), 2: (None, None), 3: (3, None)}      # the last lies on a cell without a value
