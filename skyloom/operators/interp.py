"""Interpolation and stencils on regular grids: bilinear sampling, lattice resampling, 3 x 3 smoothing.

Bilinear weights are computed once per point (four corner cells with weights)
and joined to the values on (grid_id, cell_id), so one weight table serves every
run and step. Smoothing brings each field's cells together with one shuffle and adds
shifted copies of the field as an array.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .ingest import field_number
from .staging import MAX_BROADCAST_ROWS, broadcast_if_small, materialise

# 3 x 3 smoothing kernel: centre 1/4, edge neighbours 1/8, corners 1/16.
KERNEL = {(dy, dx): (0.25 if dy == 0 and dx == 0 else 0.125 if dy == 0 or dx == 0 else 0.0625)
          for dy in (-1, 0, 1) for dx in (-1, 0, 1)}


def grid_frame(grid: DataFrame) -> DataFrame:
    """Per grid: origin (min lat, min lon), spacing (span / (n - 1)), height and width."""
    g = grid.groupBy("grid_id").agg(
        F.min("lat").alias("lat0"), F.max("lat").alias("lat1"), F.countDistinct("lat").alias("height"),
        F.min("lon").alias("lon0"), F.max("lon").alias("lon1"), F.countDistinct("lon").alias("width"))
    return g.select("*",
                    F.try_divide(F.col("lat1") - F.col("lat0"), (F.col("height") - 1).cast("double")).alias("dlat"),
                    F.try_divide(F.col("lon1") - F.col("lon0"), (F.col("width") - 1).cast("double")).alias("dlon"))


def bilinear_corners(points: DataFrame, grid: DataFrame, keys: list[str]) -> DataFrame:
    """The existing corner cells of each point with their bilinear weights.

    ``points`` has ``keys`` + grid_id, lat, lon. Returns keys, grid_id, cell_id, w.
    """
    fr = grid_frame(grid).select("grid_id", "lat0", "lon0", "dlat", "dlon")
    fy = F.try_divide(F.col("lat") - F.col("lat0"), F.col("dlat"))
    fx = F.try_divide(F.col("lon") - F.col("lon0"), F.col("dlon"))
    p = (points.join(fr, "grid_id")
         .select(*keys, "grid_id", fy.alias("fy"), fx.alias("fx"))
         .filter(F.col("fy").isNotNull() & F.col("fx").isNotNull() & ~F.isnan("fy") & ~F.isnan("fx"))
         .select(*keys, "grid_id", F.floor("fy").alias("y0"), F.floor("fx").alias("x0"),
                 (F.col("fy") - F.floor("fy")).alias("ty"), (F.col("fx") - F.floor("fx")).alias("tx")))
    one = F.lit(1.0)
    corners = F.array(
        F.struct(F.lit(0).alias("dy"), F.lit(0).alias("dx"), ((one - F.col("ty")) * (one - F.col("tx"))).alias("w")),
        F.struct(F.lit(0).alias("dy"), F.lit(1).alias("dx"), ((one - F.col("ty")) * F.col("tx")).alias("w")),
        F.struct(F.lit(1).alias("dy"), F.lit(0).alias("dx"), (F.col("ty") * (one - F.col("tx"))).alias("w")),
        F.struct(F.lit(1).alias("dy"), F.lit(1).alias("dx"), (F.col("ty") * F.col("tx")).alias("w")))
    c = (p.withColumn("_c", F.explode(corners))
         .select(*keys, "grid_id", (F.col("y0") + F.col("_c.dy")).cast("int").alias("y"),
                 (F.col("x0") + F.col("_c.dx")).cast("int").alias("x"), F.col("_c.w").alias("w")))
    cells = grid.select("grid_id", "y", "x", "cell_id")
    return c.join(cells, ["grid_id", "y", "x"]).select(*keys, "grid_id", "cell_id", "w")


def bilinear(corners: DataFrame, values: DataFrame, keys: list[str], value_keys: list[str],
             value_cols: list[str]) -> DataFrame:
    """Weighted sums of the corner values; NULL unless all four corners have a value.

    ``values`` has value_keys + grid_id, cell_id and ``value_cols``; ``value_keys``
    are the columns (like run and step) that must match between corners and values
    (they are part of ``keys`` or added by the join). Returns keys + value_keys + value_cols.
    """
    corners = broadcast_if_small(materialise(corners, "corners"))
    j = values.join(corners, ["grid_id", "cell_id"] + [k for k in value_keys if k in corners.columns])
    group = list(dict.fromkeys(keys + value_keys))
    aggs = []
    for v in value_cols:
        aggs += [F.sum(F.col("w") * F.col(v).cast("double")).alias(f"_s_{v}"),
                 F.count(F.col(v)).alias(f"_n_{v}")]
    a = j.groupBy(*group).agg(*aggs)
    return a.select(*group, *[F.when(F.col(f"_n_{v}") == 4, F.col(f"_s_{v}")).alias(v) for v in value_cols])


def lattice(grid: DataFrame, spacing: float) -> DataFrame:
    """Per grid the points (min lat + i s, min lon + j s), i, j >= 0, inside the grid's extent."""
    fr = grid_frame(grid)
    # One step more than the rounded quotient, which may fall just short; points beyond the extent go below.
    ni = F.floor((F.col("lat1") - F.col("lat0")) / F.lit(spacing)).cast("int") + 1
    nj = F.floor((F.col("lon1") - F.col("lon0")) / F.lit(spacing)).cast("int") + 1
    return (fr.select("grid_id", "lat0", "lon0", "lat1", "lon1", F.explode(F.sequence(F.lit(0), ni)).alias("i"), nj.alias("nj"))
            .select("*", F.explode(F.sequence(F.lit(0), F.col("nj"))).alias("j"))
            .withColumns({"lat": F.col("lat0") + F.col("i") * F.lit(spacing), "lon": F.col("lon0") + F.col("j") * F.lit(spacing)})
            .filter((F.col("lat") <= F.col("lat1")) & (F.col("lon") <= F.col("lon1")))
            .select("grid_id", "i", "j", "lat", "lon"))


def resample(values: DataFrame, grid: DataFrame, spacing: float, value_keys: list[str],
             value_cols: list[str]) -> DataFrame:
    """Values resampled onto each grid's lattice, one row per lattice point and value key.

    ``values`` has value_keys + grid_id, cell_id, value_cols. A lattice point gets
    NULL for a key when any of its corners lacks a value.
    """
    lat = lattice(grid, spacing)
    w = bilinear_corners(lat, grid, ["i", "j"])
    sums = bilinear(w, values, ["grid_id", "i", "j"], value_keys, value_cols)
    present = values.select("grid_id", *value_keys).distinct()
    frame = lat.join(present, "grid_id")
    return frame.join(sums, ["grid_id", "i", "j"] + value_keys, "left")


def _stencil(cells: pa.Table) -> pa.Table:
    """Kernel sums over one field's cells; the border is its own neighbour, absent cells and NULL count as 0."""
    y, x = cells["y"].to_numpy(), cells["x"].to_numpy()
    plane = np.zeros((cells["ymax"][0].as_py() + 1, cells["xmax"][0].as_py() + 1))
    plane[y, x] = cells["_v"].to_numpy()
    wide = np.pad(plane, 1, mode="edge")
    height, width = plane.shape
    sums = sum(w * wide[1 + dy:1 + dy + height, 1 + dx:1 + dx + width] for (dy, dx), w in KERNEL.items())
    return cells.drop_columns([c for c in ("field", "y", "x", "ymax", "xmax", "_v") if c in cells.column_names]).append_column("smoothed", pa.array(sums[y, x]))


def smooth(values: DataFrame, grid: DataFrame, keys: list[str], value: str = "value",
           clustered: bool = False) -> DataFrame:
    """3 x 3 kernel smoothing with clamped borders; NULL or absent neighbours count as 0.

    ``values`` has keys + grid_id, cell_id, ``value`` (one row per cell of a
    field); a cell's row and column come from ``grid``. Each field's cells meet in
    one task, as one array that is shifted and added; its size is the grid's. With
    ``clustered`` the caller guarantees that each field is in one task already and keys + grid_id
    are its key (a whole store with the number of each ``field``), so that no shuffle is added.
    Returns keys + grid_id, cell_id, smoothed, one row per input row.
    """
    shape = broadcast_if_small(materialise(
        grid.groupBy("grid_id").agg((F.max("y")).cast("int").alias("ymax"), (F.max("x")).cast("int").alias("xmax")),
        "grid-extent"))
    places = grid.select("grid_id", "cell_id", F.col("y").cast("int").alias("y"), F.col("x").cast("int").alias("x"))
    few = places.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS
    number = field_number(values) if clustered else []
    src = (values.select(*number, *keys, "grid_id", "cell_id", F.coalesce(F.col(value).cast("double"), F.lit(0.0)).alias("_v"))
           .join(shape, "grid_id").join(F.broadcast(places) if few else places, ["grid_id", "cell_id"])
           .select(*number, *keys, "grid_id", "cell_id", "y", "x", "ymax", "xmax", "_v"))
    if not (clustered and few):  # a join without broadcast deals the rows out anew
        src = src.repartition(*keys, "grid_id")
    schema = T.StructType([*(src.schema[c] for c in [*keys, "grid_id", "cell_id"]), T.StructField("smoothed", T.DoubleType())])
    return src.groupBy(*(number or [*keys, "grid_id"])).applyInArrow(_stencil, schema)
