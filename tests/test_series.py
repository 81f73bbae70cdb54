"""Precipitation increments, site coverage and store coverage on rows built here."""

import datetime as dt

import pytest

from skyloom.operators import audit as A
from skyloom.operators import cube as K
from skyloom.operators import points as P

RUN = dt.datetime(2026, 3, 14, 0, 0)
STORE_SCHEMA = ("run_time timestamp_ntz, bundle string, variable string, level_type string, level double, "
                "step_type string, step_hours int, grid_id string, cell_id long, value float")
GRID_SCHEMA = "grid_id string, cell_id long, y int, x int, lat double, lon double"


def store_row(step, cell, value, variable="tp", grid="g"):
    return (RUN, "core-v2", variable, "surface", 0.0, "accum", step, grid, cell, value)


def grid_rows(grid_id, lat0, lon0, h, w, step=0.5):
    return [(grid_id, y * w + x, y, x, lat0 + y * step, lon0 + x * step) for y in range(h) for x in range(w)]


def test_increments_first_step_gap_and_decrease(spark):
    rows = [store_row(1, 0, 2.0), store_row(2, 0, 5.0), store_row(5, 0, 4.0), store_row(6, 0, None),
            store_row(7, 0, 6.0)]
    got = {r["step_hours"]: r for r in K.hourly_increments(spark.createDataFrame(rows, STORE_SCHEMA)).collect()}
    assert (got[1]["increment"], got[1]["hours"], got[1]["prev_step"]) == (2.0, 1, None)
    assert (got[2]["increment"], got[2]["rate"]) == (3.0, 3.0)
    assert (got[5]["hours"], got[5]["increment"], got[5]["decreasing"]) == (3, -1.0, True)
    assert got[6]["increment"] is None and got[7]["increment"] is None   # a missing value on either side


def test_site_grid_coverage(spark):
    grid = spark.createDataFrame(grid_rows("a", 0.0, 0.0, 3, 3) + grid_rows("b", 0.5, 0.5, 3, 3), GRID_SCHEMA)
    sites = spark.createDataFrame([(1, 0.6, 0.6, None, None, None), (2, 0.2, 0.2, None, None, None),
                                   (3, 5.0, 5.0, None, None, None), (4, None, 1.0, None, None, None)],
                                  "site_id long, lat double, lon double, site_name string, kind string, "
                                  "elevation_m double")
    cells = spark.createDataFrame([(1, "a", 4, 0.02), (2, "a", 0, 0.08), (3, "b", 8, 32.0)],
                                  "site_id long, grid_id string, cell_id long, d2 double")
    got = {r["site_id"]: r for r in P.site_grid_coverage(sites, grid, cells).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1]["grids"] == ["a", "b"] and not got[1]["on_edge"] and not got[1]["outside"]
    assert got[2]["grids"] == ["a"] and got[2]["on_edge"]
    assert got[3]["grids"] == [] and got[3]["outside"] and got[3]["on_edge"]
    assert got[3]["distance_km"] == pytest.approx(32.0 ** 0.5 * 111)


def test_store_coverage_counts_missing_cells_and_values(spark):
    grid = spark.createDataFrame(grid_rows("g", 0.0, 0.0, 2, 2), GRID_SCHEMA)
    rows = ([store_row(1, c, 1.0) for c in range(4)] + [store_row(2, 0, None), store_row(2, 3, 2.0)]
            + [store_row(1, 0, 280.0, variable="t2m")])
    got = {r["variable"]: r for r in A.store_coverage(spark.createDataFrame(rows, STORE_SCHEMA), grid).collect()}
    tp = got["tp"]
    assert (tp["steps"], tp["first_step"], tp["last_step"], tp["rows"]) == (2, 1, 2, 6)
    assert (tp["grid_cells"], tp["missing_cells"], tp["null_values"]) == (4, 2, 1)
    assert (got["t2m"]["missing_cells"], got["t2m"]["null_values"]) == (3, 0)


def test_site_daily_summary_splits_days_and_sums_increments(spark):
    run = dt.datetime(2026, 3, 14, 12, 0)

    def row(variable, step, value, level_type="surface", level=0.0, cell=0):
        return (run, "core-v2", variable, level_type, level, "instant", step, "g", cell, value)

    rows = []
    for step, t, tp, u, v in [(10, 290.0, 1.0, 3.0, 4.0), (11, 288.0, 1.5, 0.0, 1.0),
                              (12, 285.0, 4.0, 6.0, 8.0), (13, 286.0, 4.5, 1.0, 0.0)]:
        rows += [row("t2m", step, t, "heightAboveGround", 2.0), row("tp", step, tp),
                 row("u10", step, u, "heightAboveGround", 10.0), row("v10", step, v, "heightAboveGround", 10.0)]
    rows.append(row("t2m", 10, 999.0, "heightAboveGround", 2.0, cell=1))   # another cell: not the site's
    store = spark.createDataFrame(rows, STORE_SCHEMA)
    cells = spark.createDataFrame([(7, "g", 0, 0.0)], "site_id long, grid_id string, cell_id long, d2 double")
    got = {str(r["day"]): r for r in P.site_daily_summary(store, cells).collect()}
    # steps 10 and 11 are valid on the 14th (22:00, 23:00), steps 12 and 13 on the 15th
    first, second = got["2026-03-14"], got["2026-03-15"]
    assert (first["steps"], second["steps"]) == (2, 2)
    assert first["t2m_min_c"] == pytest.approx(288.0 - 273.15) and first["t2m_max_c"] == pytest.approx(290.0 - 273.15)
    assert first["precip_mm"] == pytest.approx(1.0 + 0.5)     # the first step's accumulation, then the increment
    assert second["precip_mm"] == pytest.approx(2.5 + 0.5)
    assert first["wind_max"] == pytest.approx(5.0) and second["wind_max"] == pytest.approx(10.0)
