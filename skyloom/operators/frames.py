"""8-bit map frames: pack fields into north-up images, index them, describe them, and read them back.

A frame is one field (run, grid, variable, step) scaled to bytes. Packing
needs every cell of a frame in one place, so frames are built with one grouped
shuffle keyed by the frame: each group holds exactly one grid's cells (a bound
set by the grid, not by the data volume), and numpy fills, scales and orders
them in float32 as the image encoder does. Reading a frame back is pure
Spark: each byte is addressed by position in the JVM.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import physics
from ..functions.names import base_name, bundle_of_path, forecast_hour, is_grib, region_of_path, run_time_of_path
from .grid import grid_metadata, staged_grid_shape

FRAME_KEY = ["run_time", "grid_id", "variable", "step_hours"]
WIND_KEY = ["run_time", "grid_id", "step_hours"]
LEVEL = ["level_type", "level"]
INDEX_BUNDLE = "core-v2"

SCALAR_PACKED = T.StructType([
    T.StructField("run_time", T.TimestampNTZType()),
    T.StructField("grid_id", T.StringType()),
    T.StructField("variable", T.StringType()),
    T.StructField("step_hours", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("lo", T.DoubleType()),
    T.StructField("hi", T.DoubleType()),
    T.StructField("pixels", T.BinaryType()),
])

WIND_PACKED = T.StructType([
    T.StructField("run_time", T.TimestampNTZType()),
    T.StructField("grid_id", T.StringType()),
    T.StructField("step_hours", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("u_lo", T.DoubleType()),
    T.StructField("u_hi", T.DoubleType()),
    T.StructField("v_lo", T.DoubleType()),
    T.StructField("v_hi", T.DoubleType()),
    T.StructField("pixels", T.BinaryType()),
])


# ---- packing (numpy inside one frame's group) ---------------------------------------------------

def _plane(cell_ids: np.ndarray, values: np.ndarray, width: int, height: int) -> np.ndarray:
    """North-up float32 plane with missing values and absent cells as 0."""
    plane = np.zeros(width * height, dtype=np.float32)
    v = np.nan_to_num(values.astype(np.float32), nan=0.0)
    if len(cell_ids) and not 0 <= cell_ids.min() <= cell_ids.max() < width * height:
        raise ValueError(f"cells outside the {height} x {width} grid")
    y, x = cell_ids // width, cell_ids % width
    plane[(height - 1 - y) * width + x] = v
    return plane


def _scale(plane: np.ndarray) -> tuple[np.ndarray, float, float]:
    """floor((v - lo) / r * 255) in float32, r = hi - lo or 1 when 0."""
    lo, hi = np.float32(plane.min()), np.float32(plane.max())
    r = np.float32(hi - lo)
    if r == 0:
        r = np.float32(1.0)
    scaled = np.floor(((plane - lo) / r) * np.float32(255.0))
    return np.clip(scaled, 0, 255).astype(np.uint8), float(lo), float(hi)


def _pack_scalar(pdf: pd.DataFrame) -> pd.DataFrame:
    width, height = int(pdf["width"].iloc[0]), int(pdf["height"].iloc[0])
    plane = _plane(pdf["cell_id"].to_numpy(np.int64),
                   pdf["value"].to_numpy(dtype=np.float64, na_value=np.nan), width, height)
    pixels, lo, hi = _scale(plane)
    first = pdf.iloc[0]
    return pd.DataFrame([{
        "run_time": first["run_time"], "grid_id": first["grid_id"], "variable": first["variable"],
        "step_hours": int(first["step_hours"]), "width": width, "height": height,
        "lo": lo, "hi": hi, "pixels": pixels.tobytes(), **{c: first[c] for c in LEVEL if c in pdf}}])


def _pack_wind(pdf: pd.DataFrame) -> pd.DataFrame:
    width, height = int(pdf["width"].iloc[0]), int(pdf["height"].iloc[0])
    u_rows = pdf[pdf["variable"] == "u10"]
    v_rows = pdf[pdf["variable"] == "v10"]
    if u_rows.empty or v_rows.empty:
        return pd.DataFrame(columns=[f.name for f in WIND_PACKED.fields])
    planes = []
    for rows in (u_rows, v_rows):
        planes.append(_scale(_plane(rows["cell_id"].to_numpy(np.int64),
                                    rows["value"].to_numpy(dtype=np.float64, na_value=np.nan), width, height)))
    (u_pix, u_lo, u_hi), (v_pix, v_lo, v_hi) = planes
    rgb = np.zeros((width * height, 3), dtype=np.uint8)
    rgb[:, 0] = u_pix
    rgb[:, 1] = v_pix
    first = pdf.iloc[0]
    return pd.DataFrame([{
        "run_time": first["run_time"], "grid_id": first["grid_id"], "step_hours": int(first["step_hours"]),
        "width": width, "height": height, "u_lo": u_lo, "u_hi": u_hi, "v_lo": v_lo, "v_hi": v_hi,
        "pixels": rgb.tobytes()}])


# ---- frame positions ----------------------------------------------------------------------------

def frame_positions(files: DataFrame, messages: DataFrame, bundle: str = INDEX_BUNDLE) -> DataFrame:
    """Per run, grid and forecast hour: the position of its file among the bundle's distinct file names.

    Names are counted per run and region (the tile part of the name) in order
    of forecast hour, so a step whose file failed still holds its position.
    A region's grid comes from the message index. Returns run_time, grid_id,
    step_hours, frame_index.
    """
    names = (files.filter(is_grib("path") & (bundle_of_path("path") == bundle))
             .select(run_time_of_path("path").alias("run_time"), region_of_path("path").alias("region"),
                     base_name("path").alias("name"), forecast_hour("path").alias("hour"))
             .distinct())
    w = Window.partitionBy("run_time", "region").orderBy("hour", "name")
    pos = names.select("run_time", "region", "hour", (F.row_number().over(w) - 1).cast("int").alias("frame_index"))
    tiles = (messages.filter(bundle_of_path("path") == bundle)
             .select(region_of_path("path").alias("region"), "grid_id").distinct())
    return (pos.join(tiles, "region")
            .groupBy("run_time", "grid_id", F.col("hour").alias("step_hours"))
            .agg(F.min("frame_index").alias("frame_index")))


# ---- frames -------------------------------------------------------------------------------------

def _with_shape(values: DataFrame, grid: DataFrame) -> DataFrame:
    return values.join(staged_grid_shape(grid), "grid_id")


def scalar_frames(values: DataFrame, grid: DataFrame, positions: DataFrame) -> DataFrame:
    """One north-up 8-bit frame per (run, grid, variable, step) of ``values``.

    ``values`` has run_time, grid_id, variable, step_hours, cell_id, value. If it
    has level_type and level too, each level gets a frame of its own.
    Returns the frame key, any level, frame_index, width, height, lo, hi, pixels.
    """
    level = [c for c in LEVEL if c in values.columns]
    cells = _with_shape(values.select(*FRAME_KEY, *level, "cell_id", "value"), grid)
    packed = cells.groupBy(*FRAME_KEY, *level).applyInPandas(_pack_scalar, T.StructType(SCALAR_PACKED.fields + [cells.schema[c] for c in level]))
    return (packed.join(positions, ["run_time", "grid_id", "step_hours"], "left")
            .select(*FRAME_KEY, *level, "frame_index", "width", "height", "lo", "hi", "pixels"))


def wind_frames(values: DataFrame, grid: DataFrame) -> DataFrame:
    """One three-channel frame (R = u10, G = v10, B = 0) per run, grid and step holding both.

    frame_index counts only the produced frames, in step order, per run and grid.
    """
    uv = values.filter(F.col("variable").isin("u10", "v10")).select(*WIND_KEY, "variable", "cell_id", "value")
    steps = (uv.groupBy(*WIND_KEY)
             .agg(F.bool_or(F.col("variable") == "u10").alias("_u"), F.bool_or(F.col("variable") == "v10").alias("_v"))
             .filter("_u AND _v"))
    idx = steps.select(*WIND_KEY, (F.row_number().over(
        Window.partitionBy("run_time", "grid_id").orderBy("step_hours")) - 1).cast("int").alias("frame_index"))
    packed = _with_shape(uv, grid).groupBy(*WIND_KEY).applyInPandas(_pack_wind, WIND_PACKED)
    return (packed.join(idx, WIND_KEY)
            .select(*WIND_KEY, "frame_index", "width", "height", "u_lo", "u_hi", "v_lo", "v_hi", "pixels"))


def frame_file_name(kind, extension: str) -> F.Column:
    """Unique file name of a frame from its key, e.g. ``tp_2026031400_t0000_f006.pgm``.

    ``kind`` is a Column or literal naming the frame's variable (or 'wind').
    """
    k = kind if isinstance(kind, F.Column) else F.lit(kind)
    return F.format_string(f"%s_%s_%s_f%03d.{extension}", k, F.date_format("run_time", "yyyyMMddHH"),
                           F.col("grid_id"), F.col("step_hours"))


def image_bytes(width, height, pixels, channels: int) -> F.Column:
    """A binary PGM (one channel) or PPM (three channels) image of the pixels, rows north to south."""
    magic = "P5" if channels == 1 else "P6"
    header = F.format_string(f"{magic}\n%d %d\n255\n", F.col(width), F.col(height))
    return F.concat(F.encode(header, "US-ASCII"), F.col(pixels))


# ---- manifests ----------------------------------------------------------------------------------

MANIFEST_GRID = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("lats", T.ArrayType(T.DoubleType())),
    T.StructField("lons", T.ArrayType(T.DoubleType())),
])


def _grid_struct(grid: DataFrame) -> DataFrame:
    m = grid_metadata(grid)
    return m.select("grid_id", F.struct("type", "width", "height", "lats", "lons").alias("grid"))


def scalar_manifest(frames: DataFrame, grid: DataFrame) -> DataFrame:
    """Per run, grid and variable: the grid axes and each frame's index, file, range and hour.

    ``frames`` carries a ``file`` column. The frames array is sorted by index.
    """
    entry = F.struct(F.col("frame_index").alias("index"), F.col("file"), F.col("lo").alias("min"),
                     F.col("hi").alias("max"), F.col("step_hours").alias("hour"))
    per = frames.groupBy("run_time", "grid_id", "variable").agg(F.sort_array(F.collect_list(entry)).alias("frames"))
    return per.join(_grid_struct(grid), "grid_id").select("run_time", "grid_id", "variable", "grid", "frames")


def wind_manifest(frames: DataFrame, grid: DataFrame) -> DataFrame:
    """Per run and grid: the grid axes and each wind frame's index, file, component ranges and hour."""
    entry = F.struct(F.col("frame_index").alias("index"), F.col("file"),
                     F.col("u_lo").alias("u_min"), F.col("u_hi").alias("u_max"),
                     F.col("v_lo").alias("v_min"), F.col("v_hi").alias("v_max"),
                     F.col("step_hours").alias("hour"))
    per = frames.groupBy("run_time", "grid_id").agg(F.sort_array(F.collect_list(entry)).alias("frames"))
    return per.join(_grid_struct(grid), "grid_id").select("run_time", "grid_id", "grid", "frames")


# ---- reading frames back ------------------------------------------------------------------------

def _byte_at(pixels: str, index: F.Column) -> F.Column:
    """Unsigned value of the byte at 0-based ``index`` of a binary column."""
    return F.conv(F.hex(F.substring(F.col(pixels), index + 1, F.lit(1))), 16, 10).cast("int")


def read_scalar_frames(frames: DataFrame) -> DataFrame:
    """One row per frame and cell: the byte and its decoded value lo + p / 255 * (hi - lo)."""
    p = frames.select(*FRAME_KEY, "width", "height", "lo", "hi", "pixels",
                      F.explode(F.sequence(F.lit(0), F.col("width") * F.col("height") - 1)).alias("_p"))
    row = F.floor(F.col("_p") / F.col("width"))
    x = F.col("_p") - row * F.col("width")
    y = F.col("height") - 1 - row
    pixel = _byte_at("pixels", F.col("_p"))
    return p.select(*FRAME_KEY, (y * F.col("width") + x).cast("long").alias("cell_id"), pixel.alias("pixel"),
                    physics.dequantize(pixel, "lo", "hi").alias("value"))


def read_wind_frames(frames: DataFrame) -> DataFrame:
    """One row per wind frame and cell with u and v decoded from the red and green channels."""
    p = frames.select(*WIND_KEY, "width", "height", "u_lo", "u_hi", "v_lo", "v_hi", "pixels",
                      F.explode(F.sequence(F.lit(0), F.col("width") * F.col("height") - 1)).alias("_p"))
    row = F.floor(F.col("_p") / F.col("width"))
    x = F.col("_p") - row * F.col("width")
    y = F.col("height") - 1 - row
    return p.select(*WIND_KEY, (y * F.col("width") + x).cast("long").alias("cell_id"),
                    physics.dequantize(_byte_at("pixels", F.col("_p") * 3), "u_lo", "u_hi").alias("u"),
                    physics.dequantize(_byte_at("pixels", F.col("_p") * 3 + 1), "v_lo", "v_hi").alias("v"))
