"""Frames, manifests and dense planes on fields built here."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyloom.operators import frames as FR
from skyloom.session import scratch_dir
from skyloom.sources.files import write_named_files

RUN = dt.datetime(2026, 3, 14, 0, 0)
GRID_SCHEMA = "grid_id string, cell_id long, y int, x int, lat double, lon double"
H, W = 3, 4


def grid(spark):
    rows = [("g", y * W + x, y, x, -11.0 + y * 0.027, 94.0 + x * 0.027) for y in range(H) for x in range(W)]
    return spark.createDataFrame(rows, GRID_SCHEMA)


def field(spark, values, variable="tp", step=1):
    rows = [(RUN, "g", variable, step, i, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "run_time timestamp_ntz, grid_id string, variable string, "
                                       "step_hours int, cell_id long, value float")


def no_positions(spark):
    return spark.createDataFrame([], "run_time timestamp_ntz, grid_id string, step_hours int, frame_index int")


def test_scalar_frame_is_north_up_and_scaled(spark):
    values = [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, None]
    f = FR.scalar_frames(field(spark, values), grid(spark), no_positions(spark)).first()
    assert (f["width"], f["height"], f["lo"], f["hi"]) == (W, H, 0.0, 10.0)
    px = np.frombuffer(f["pixels"], dtype=np.uint8).reshape(H, W)
    # storage row 2 (northernmost) comes first; NULL is 0
    assert px[0].tolist() == [int(np.floor(np.float32(v) / np.float32(10) * np.float32(255))) for v in (8, 9, 10, 0)]
    assert px[2].tolist() == [0, 25, 51, 76]


def test_read_frames_error_bound(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(5, 3, size=H * W).astype(np.float32)
    frames = FR.scalar_frames(field(spark, values.tolist()), grid(spark), no_positions(spark))
    back = {r["cell_id"]: r["value"] for r in FR.read_scalar_frames(frames).collect()}
    lo, hi = float(values.min()), float(values.max())
    assert len(back) == H * W
    for i, v in enumerate(values):
        assert abs(back[i] - float(v)) <= (hi - lo) / 255 + 1e-6


def test_wind_frame_channels_and_index(spark):
    u = field(spark, list(range(12)), "u10", 0).unionByName(field(spark, list(range(12)), "u10", 3))
    v = field(spark, [1.0] * 12, "v10", 0).unionByName(field(spark, [2.0] * 12, "v10", 3))
    lone = field(spark, [1.0] * 12, "u10", 6)      # no v at step 6: no frame
    frames = {r["step_hours"]: r for r in FR.wind_frames(u.unionByName(v).unionByName(lone), grid(spark)).collect()}
    assert sorted(frames) == [0, 3]
    assert [frames[s]["frame_index"] for s in (0, 3)] == [0, 1]
    rgb = np.frombuffer(frames[0]["pixels"], dtype=np.uint8).reshape(H, W, 3)
    assert rgb[..., 1].max() == 0 and rgb[..., 2].max() == 0      # constant v scales to 0; blue is 0
    decoded = {r["cell_id"]: (r["u"], r["v"]) for r in FR.read_wind_frames(
        spark.createDataFrame([frames[0]])).collect()}
    assert decoded[11][0] == pytest.approx(11.0) and decoded[0][1] == pytest.approx(1.0)


def test_image_and_manifest_files(spark):
    frames = FR.scalar_frames(field(spark, list(range(12))), grid(spark), no_positions(spark)) \
        .withColumn("file", FR.frame_file_name(F.col("variable"), "pgm"))
    out = scratch_dir(spark, "test-frames")
    n = write_named_files(frames.select("file", FR.image_bytes("width", "height", "pixels", 1).alias("b")),
                          out, "file", "b")
    assert n == 1
    images = spark.read.format("binaryFile").load(out).collect()
    assert images[0]["path"].endswith("tp_2026031400_g_f001.pgm")
    assert images[0]["content"].startswith(b"P5\n4 3\n255\n") and len(images[0]["content"]) == 11 + H * W
    man = FR.scalar_manifest(frames, grid(spark)).first()
    assert man["grid"]["lats"] == sorted(man["grid"]["lats"], reverse=True)
    assert [e["hour"] for e in man["frames"]] == [1]


def test_list_landing_reads_names_and_sizes_only(spark):
    from skyloom.operators.catalog import file_catalog, storage_footprint
    from skyloom.sources.files import list_landing

    root = scratch_dir(spark, "test-landing")
    names = ["hrmf.20260314.t00z.03km.core-v2.tile0000.f001m00.grib2",
             "hrmf.20260314.t00z.03km.core-v2.tile0000.f001m00.grib2.idx", "notes.txt"]
    df = spark.createDataFrame([(f"sub/{n}", b"x" * (i + 3)) for i, n in enumerate(names)], "name string, b binary")
    write_named_files(df, root, "name", "b")
    listing = list_landing(spark, root)
    assert "content" not in spark._jvm.PythonSQLUtils.explainString(listing._jdf.queryExecution(), "simple") \
        .split("ReadSchema:")[1].split("\n")[0]
    cat = file_catalog(listing).collect()
    assert len(cat) == 1 and cat[0]["bundle"] == "core-v2" and cat[0]["hour"] == 1 and cat[0]["length"] == 3
    assert storage_footprint(listing).first()["files"] == 3


def test_wind_export_writes_images_and_manifests(spark):
    import json
    import os

    from skyloom.plans.frame_jobs import build_wind_frames

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    table, out = build_wind_frames(spark, folder)
    frames = table.collect()
    images = {r["path"].rsplit("/", 1)[1]: r["content"] for r in spark.read.format("binaryFile").load(f"{out}/images").collect()}
    assert sorted(images) == sorted(r["file"] for r in frames)
    f = frames[0]
    assert images[f["file"]] == b"P6\n%d %d\n255\n" % (f["width"], f["height"]) + bytes(f["pixels"])
    docs = [json.loads(r["value"]) for r in spark.read.text(f"{out}/manifests").collect()]
    assert len(docs) == table.select("run_time", "grid_id").distinct().count()
    for d in docs:
        idx = [e["index"] for e in d["frames"]]
        assert idx == list(range(len(idx)))            # wind frames are numbered without gaps
        assert all({"file", "u_min", "u_max", "v_min", "v_max", "hour"} <= set(e) for e in d["frames"])
        assert d["grid"]["lats"] == sorted(d["grid"]["lats"], reverse=True)
