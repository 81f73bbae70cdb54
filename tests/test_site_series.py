"""Site series, their saved store and their gaps, deliveries and closeness, on rows made here."""

import datetime as dt

import pytest
from pyspark.sql.types import BooleanType, StructField, StructType

from skyloom.operators import points as P
from skyloom.operators.audit import delivery_audit
from skyloom.operators.cube import wind_pixel_vectors
from skyloom.operators.reissue import allclose, compare_sides
from skyloom.session import scratch_dir
from skyloom.sources.store import PROVENANCE_SCHEMA, STORE_SCHEMA

RUN, NEXT = dt.datetime(2026, 3, 14), dt.datetime(2026, 3, 14, 12)


def row(step, value, cell=0, bundle="core-v2", variable="tp", grid="g", run=RUN, level=0.0, step_type="accum"):
    return (run, bundle, variable, "surface", level, step_type, step, grid, cell, value)


@pytest.fixture
def sites(spark):
    return spark.createDataFrame([(1, "g", 0), (2, "g", 1), (3, "h", 0)], "site_id long, grid_id string, cell_id long")


def series(df):
    return sorted((r.site_id, str(r.bundle), r.step_hours, r.value) for r in df.collect())


def test_series_of_a_file_without_bundle(spark, sites):
    rows = [row(1, 5.0, bundle=None), row(1, 6.0), row(2, 7.0, cell=9), row(3, 1.0, variable="t2m")]
    store = spark.createDataFrame(rows, STORE_SCHEMA)
    assert series(P.point_series(store, sites)) == [(1, "None", 1, 5.0), (1, "core-v2", 1, 6.0), (1, "core-v2", 2, None),
                                                    (2, "None", 1, None), (2, "core-v2", 1, None), (2, "core-v2", 2, None)]


def test_saved_series_need_nothing_but_the_saved_store(spark, sites):
    landed, path = scratch_dir(spark, "test-landed"), scratch_dir(spark, "test-series-store")
    spark.createDataFrame([row(1, 5.0, bundle=None), row(2, None), row(2, 8.0, cell=1), row(1, 280.0, variable="t2m")], STORE_SCHEMA).write.mode("overwrite").parquet(landed)
    P.save_series_store(spark.read.schema(STORE_SCHEMA).parquet(landed), path)
    want = [(1, "None", 1, 5.0), (1, "core-v2", 2, None), (2, "None", 1, None), (2, "core-v2", 2, 8.0)]
    assert series(P.stored_site_series(spark, path, sites)) == want
    # The landed rows change; the saved copy does not, and another variable comes from it too.
    spark.createDataFrame([row(1, 99.0)], STORE_SCHEMA).write.mode("overwrite").parquet(landed)
    again = P.stored_site_series(spark, path, sites)
    assert series(again) == want and not any("test-landed" in f for f in again.inputFiles())
    assert series(P.stored_site_series(spark, path, sites, "t2m")) == [(1, "core-v2", 1, 280.0), (2, "core-v2", 1, None)]
    P.save_series_store(spark.read.schema(STORE_SCHEMA).parquet(landed), path)
    assert series(P.stored_site_series(spark, path, sites)) == [(1, "core-v2", 1, 99.0), (2, "core-v2", 1, None)]


def test_step_gaps_and_where_the_series_is_seen(spark, sites):
    rows = [row(h, 1.0, cell=c, grid=g) for h in (1, 2) for g, c in (("g", 0), ("g", 1), ("h", 0))]
    rows += [row(3, None), row(3, 2.0, cell=1), row(4, 1.0, grid="h"), row(5, None, grid="h")]
    rows += [row(1, 1.0, cell=1, bundle=None), row(2, None, variable="never"), row(0, 1.0, run=NEXT)]
    store = spark.createDataFrame(rows, STORE_SCHEMA)
    got = {(r.site_id, str(r.bundle), r.run_time.hour, r.step_hours): r.seen_in for r in P.site_step_gaps(store, store, sites).collect()}
    core = {(1, 3): "grid", (3, 3): "run", (1, 4): "run", (2, 4): "run"} | {(s, 5): "none" for s in (1, 2, 3)}
    bare = {(1, 1): "grid", (3, 1): "run"} | {(s, h): "none" for s in (1, 2, 3) for h in (2, 3, 4, 5)}
    want = {(s, "core-v2", 0, h): seen for (s, h), seen in core.items()} | {(s, "None", 0, h): seen for (s, h), seen in bare.items()}
    assert got == want | {(2, "core-v2", 12, 0): "grid", (3, "core-v2", 12, 0): "run"}


def test_every_delivery_state(spark):
    t = lambda h: dt.datetime(2026, 3, 14, h)
    listing = spark.createDataFrame([(f"{n}.grib2",) for n in ("ready", "cut", "empty", "new", "bad", "gone", "gone")], "filename string")
    log = spark.createDataFrame([
        (1, "bad.grib2", "success", t(1)), (2, "bad.grib2", "failed", t(2)), (3, "gone.grib2", "failed", t(1)), (5, "gone.grib2", "skipped", t(3)), (4, "gone.grib2", "failed", t(3)),
        (6, "ready.grib2", "failed", t(1)), (7, "unlisted.grib2", "success", t(1))], "attempt_id long, filename string, status string, attempted_at timestamp_ntz")
    files = spark.createDataFrame([("a/ready.grib2", t(0), 5), ("fix/ready.grib2", t(0), 100), ("a/cut.grib2", t(0), 5), ("b/cut.grib2", t(0), 0), ("a/empty.grib2", t(0), 9), ("a/new.grib2.part", t(0), 9), ("late.grib2", t(0), 10)],
                                  "path string, modification_time timestamp_ntz, length long")
    messages = spark.createDataFrame([("a/ready.grib2", 0, 10), ("fix/ready.grib2", 0, 10), ("a/cut.grib2", 0, 10), ("late.grib2", 0, 10)], "path string, offset long, length long")
    got = {r.filename.split(".")[0]: (r.listed, r.last_status, r.state) for r in delivery_audit(listing, log, files, messages).collect()}
    assert got == {"ready": (True, "failed", "ready"), "cut": (True, None, "truncated"), "empty": (True, None, "no_messages"), "new": (True, None, "not_tried"),
                   "bad": (True, "failed", "failed"), "gone": (True, "skipped", "lost"), "unlisted": (False, "success", "lost"), "late": (False, None, "ready")}


def test_a_key_that_one_side_lacks_is_never_close(spark):
    side = lambda cell, value, message: row(1, value, cell=cell) + (RUN, message)
    rows = spark.createDataFrame([(*side(0, 1.0, 1), False), (*side(0, 1.0, 2), True), (*side(1, None, 1), False), (*side(1, None, 2), True), (*side(2, None, 1), False), (*side(3, None, 2), True), (*side(4, 1.0, 2), True)],
                                 StructType([*PROVENANCE_SCHEMA.fields, StructField("reissue", BooleanType())]))
    compared = compare_sides(rows)
    assert {r.cell_id: r.close for r in compared.collect()} == {0: True, 1: True, 2: False, 3: False, 4: False}
    assert tuple(allclose(compared).first()) == (False, 0.0, 3)


def test_wind_in_pixels(spark):
    uv = [(0, 10.0, 0.0), (1, 0.0, 10.0), (2, None, 3.0), (3, 3.0, None), (4, 0.0, 1000.0)]
    rows = [row(1, value, cell=c, variable=name, step_type="instant", level=10.0) for c, u, v in uv for name, value in (("u10", u), ("v10", v))]
    grid = spark.createDataFrame([("g", c, 0, c, 0.0 if c < 4 else 85.0, 20.0) for c in range(5)], "grid_id string, cell_id long, y int, x int, lat double, lon double")
    got = {(r.cell_id, r.zoom): (r.vx, r.vy) for r in wind_pixel_vectors(spark.createDataFrame(rows, STORE_SCHEMA), grid, (5, 6)).collect()}
    assert got[0, 5] == pytest.approx((7.36724, 0), abs=1e-5) and got[1, 5] == pytest.approx((0, -7.36728), abs=1e-5)
    assert got[2, 5] == got[3, 5] == (None, None)
    assert got[4, 5][1] == pytest.approx(-13.57, abs=0.2)  # no farther than the edge of the map
    assert all(got[c, 6] == pytest.approx((2 * got[c, 5][0], 2 * got[c, 5][1])) for c in (0, 1, 4))
