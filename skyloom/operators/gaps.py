"""Missing cells of a field filled smoothly from their surroundings.

Each missing cell takes the mean of its neighbours, given or filled. That is one
equation per missing cell; the equations of a field are solved together by
conjugate gradients, within one task per field.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.store import WRITE_KEY
from .grid import staged_grid_shape
from .ingest import FIELD_KEY
from .staging import tasks_for

FIELD = [*FIELD_KEY, "grid_id"]
CATEGORIES = ["crain", "cfrzr", "cicep", "csnow"]


def fill(plane: np.ndarray) -> np.ndarray:
    """``plane`` with each NaN replaced by the value that equals the mean of its side neighbours."""
    gaps = np.isnan(plane)
    if not gaps.any() or gaps.all():
        return plane
    low, high = np.nanmin(plane), np.nanmax(plane)
    base = (low + high) / 2  # small numbers lose fewer digits
    given = np.where(gaps, 0.0, plane - base)

    def around(p: np.ndarray) -> np.ndarray:
        out = np.zeros_like(p)
        out[1:] += p[:-1]
        out[:-1] += p[1:]
        out[:, 1:] += p[:, :-1]
        out[:, :-1] += p[:, 1:]
        return out

    neighbours = around(np.ones_like(plane))
    apply = lambda p: np.where(gaps, neighbours * p - around(p), 0.0)
    # Scaled by the number of neighbours; x is zero outside the gaps throughout.
    x = np.zeros_like(plane)
    left = np.where(gaps, around(given), 0.0)
    scaled = left / np.maximum(neighbours, 1)
    way, size = scaled, np.vdot(left, scaled)
    least = size * 1e-30
    for _ in range(10 * plane.size):
        if size <= least:
            break
        moved = apply(way)
        step = size / np.vdot(way, moved)
        x += step * way
        left = left - step * moved
        scaled = left / np.maximum(neighbours, 1)
        size, before = np.vdot(left, scaled), size
        way = scaled + size / before * way
    return np.where(gaps, np.clip(x + base, low, high), plane)


def _fill_field(cells: pa.Table) -> pa.Table:
    first = cells.slice(0, 1)
    height, width = first["height"][0].as_py(), first["width"][0].as_py()
    plane = np.full(height * width, np.nan)
    plane[cells["cell_id"].to_numpy()] = cells["value"].to_numpy()
    gaps = np.flatnonzero(np.isnan(plane)) if not np.isnan(plane).all() else np.zeros(0, np.int64)
    filled = fill(plane.reshape(height, width)).ravel()[gaps]
    same = pa.array(np.zeros(len(gaps), np.int64))
    return pa.table({c: first[c].combine_chunks().take(same) for c in FIELD} | {"cell_id": pa.array(gaps), "value": pa.array(filled)})


def interpolate_gaps(store: DataFrame, grid: DataFrame) -> DataFrame:
    """One row per missing cell of every field that has any value: its key and the filled ``value``, in double.

    A cell is missing if its row is absent or holds NULL. Categories such as rain or no rain are left out.
    """
    cells = store.filter(~F.col("variable").isin(CATEGORIES)).select(*FIELD, "cell_id", F.col("value").cast("double").alias("value")).join(staged_grid_shape(grid), "grid_id")
    schema = T.StructType([*(cells.schema[c] for c in FIELD), T.StructField("cell_id", T.LongType()), T.StructField("value", T.DoubleType())])
    cells = cells.repartition(tasks_for(store), *[c for c in FIELD if c != "level"])
    return cells.groupBy(*FIELD).applyInArrow(_fill_field, schema)


def with_gaps_filled(store: DataFrame, gaps: DataFrame) -> DataFrame:
    """The store with a value in every cell of ``gaps``; NULL stays only where nothing could be filled.

    The rows come dealt to tasks as ``write_store`` needs them.
    """
    rows = store.unionByName(gaps.withColumn("value", F.col("value").cast("float"))).repartitionByRange(tasks_for(store), *WRITE_KEY)
    return rows.groupBy(*FIELD, "cell_id").agg(F.max("value").alias("value"))
