"""Jobs over a small made-up landing area: what they write is read from disk."""

import datetime as dt
import glob

import pytest

from skyloom.operators.catalog import distinct_variables, order_files
from skyloom.plans.frame_jobs import build_scalar_frames
from skyloom.plans.ingest_jobs import save_forecast_store
from skyloom.plans.site_jobs import save_site_extract
from skyloom.sources.store import STORE_SCHEMA, read_store
from skyloom.sources.tables import SCHEMAS

RUN, LATER = dt.datetime(2026, 3, 14), dt.datetime(2026, 3, 14, 9)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two good files, a reissue of the first, one cut short and one without messages."""
    out = str(tmp_path_factory.mktemp("landed"))
    name = "in/hrmf.20260314.t00z.03km.core-v2.tile0000.f00{}m00.grib2".format
    files = [(name(1), RUN, 64), (name(2), RUN, 64), ("hrmf.fix/" + name(1)[3:], LATER, 64), (name(3), RUN, 10), (name(4), RUN, 64), ("in/notes.txt", RUN, 1)]
    message = lambda i, path, short, level_type="surface", level=0.0: (i, path, i, 0, 32, short, short, None, 0, 9, 9, level_type, level, "instant", "0", "g", {})
    messages = [message(1, name(1), "gust"), message(2, name(2), "gust"), message(3, files[2][0], "gust"), message(4, name(3), "gust"), message(5, name(2), "u", "heightAboveGround", 80.0), message(6, name(2), "u", "heightAboveGround", 100.0)]
    cells = lambda i, step, short, values, level_type="surface", level=0.0: [(i, RUN, step, short, level_type, level, "g", c, v) for c, v in enumerate(values)]
    values = cells(1, 1, "gust", [1.0, 2.0]) * 2 + cells(2, 2, "gust", [3.0, float("nan")]) + cells(3, 1, "gust", [1.5]) + cells(4, 3, "gust", [9.0, 9.0])
    values += cells(5, 2, "u", [5.0, 6.0], "heightAboveGround", 80.0) + cells(6, 2, "u", [7.0, 8.0], "heightAboveGround", 100.0)
    tables = {"forecast_files": files, "grib_messages": messages, "field_values": values, "grid_cells": [("g", 0, 0, 0, 1.0, 2.0), ("g", 1, 0, 1, 1.0, 3.0)],
              "sites": [(7, "Ändern", 1.1, 2.9, "port", None), (8, "nowhere", None, None, None, None)]}
    for table, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[table]).write.parquet(f"{out}/{table}.parquet")
    return out


def test_store_and_quarantine_are_written(spark, folder, tmp_path):
    save_forecast_store(spark, folder, str(tmp_path))
    rows = sorted((r.variable, r.level, r.step_hours, r.cell_id, r.value) for r in read_store(spark, f"{tmp_path}/store").collect())
    assert rows == [("u", 80.0, 2, 0, 5.0), ("u", 80.0, 2, 1, 6.0), ("u", 100.0, 2, 0, 7.0), ("u", 100.0, 2, 1, 8.0),
                    ("windgust", 0.0, 1, 0, 1.5), ("windgust", 0.0, 1, 1, 2.0), ("windgust", 0.0, 2, 0, 3.0), ("windgust", 0.0, 2, 1, None)]
    rejected = {r.path.split(".")[-2][:4]: r.reason for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()}
    assert rejected == {"f003": "truncated", "f004": "no_messages"}


def test_the_site_extract_is_written_as_csv(spark, folder, tmp_path):
    save_site_extract(spark, folder, str(tmp_path / "csv"))
    lines = [open(f).read().splitlines() for f in glob.glob(f"{tmp_path}/csv/*.csv")]
    assert {part[0] for part in lines} == {"site_id,valid_time,run_time,step_hours,bundle,variable,level_type,level,step_type,value"}
    start = "7,2026-03-14 0{0}:00:00,2026-03-14 00:00:00,{0},core-v2,".format
    assert sorted(line for part in lines for line in part[1:]) == [
        start(1) + "windgust,surface,0.0,instant,2.0", start(2) + "u,heightAboveGround,100.0,instant,8.0",
        start(2) + "u,heightAboveGround,80.0,instant,6.0", start(2) + "windgust,surface,0.0,instant,"]


def test_frames_take_the_lowest_level(spark, folder):
    table, _ = build_scalar_frames(spark, folder, "u")
    assert [(r.step_hours, r.lo, r.hi, bytes(r.pixels)) for r in table.collect()] == [(2, 5.0, 6.0, bytes([0, 255]))]


def test_variables_are_listed_once_in_order(spark):
    row = lambda v, cell: (RUN, "core-v2", v, "surface", 0.0, "instant", 1, "g", cell, 1.0)
    store = spark.createDataFrame([row("tp", 0), row("t2m", 0), row("tp", 1), row("cape", 0)], STORE_SCHEMA)
    assert tuple(distinct_variables(store).first()) == (["cape", "t2m", "tp"], 3)
    assert tuple(distinct_variables(store.limit(0)).first()) == ([], 0)


def test_files_rank_by_hour_then_path(spark):
    names = [f"{d}/hrmf.20260314.t00z.03km.core-v2.tile0000.f{h:03}m00.grib2" for h in range(30) for d in ("b", "a")] + ["a/no-hour.grib2"]
    files = spark.createDataFrame([(n, RUN, 1) for n in names[::-1] + names[:3]], SCHEMAS["forecast_files"])
    got = [r.path for r in sorted(order_files(files).collect(), key=lambda r: r["rank"])]
    want = sorted(names[:-1], key=lambda n: (n[-12:], n)) + names[-1:]
    assert got == want
