"""Fields exported as georeferenced rasters, one file each, and read back with their overviews.

A raster needs all cells of its field in one task: one grid's cells, whatever the store's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geotiff import NODATA, Place, read_geotiff, write_geotiff
from ..sources.files import write_named_files
from .grid import grid_bounds, grid_shape
from .staging import broadcast_if_small, materialise

RASTER_KEY = ["run_time", "grid_id", "variable", "step_hours"]
_KEY_SCHEMA = "run_time timestamp_ntz, grid_id string, variable string, step_hours int"


def _pack(cells: pa.Table) -> pa.Table:
    first = cells.slice(0, 1).to_pylist()[0]
    pixels = np.full((first["height"], first["width"]), NODATA)
    values = cells["value"].to_numpy()
    at = cells["cell_id"].to_numpy()
    if not 0 <= at.min() <= at.max() < pixels.size:
        raise ValueError(f"cells outside the {first['height']} x {first['width']} grid {first['grid_id']}")
    # Cells run from south to north, rasters from north to south.
    pixels[first["height"] - 1 - at // first["width"], at % first["width"]] = np.where(np.isnan(values), NODATA, values)
    data = write_geotiff(pixels, Place(first["west"], first["north"], first["dlon"], first["dlat"]))
    return cells.select(RASTER_KEY).slice(0, 1).append_column("tiff", pa.array([data]))


def write_rasters(values: DataFrame, grid: DataFrame, folder: str) -> DataFrame:
    """Write each field of ``values`` (its key, cell_id and value) as a GeoTIFF below ``folder``; return keys and file names."""
    shape = broadcast_if_small(materialise(grid_shape(grid).join(grid_bounds(grid), "grid_id"), "grid-places"))
    packed = (values.select(*RASTER_KEY, "cell_id", "value").join(shape, "grid_id")
              .groupBy(*RASTER_KEY).applyInArrow(_pack, f"{_KEY_SCHEMA}, tiff binary"))
    name = F.format_string("%s_%s_%s_f%03d.tif", "variable", F.date_format("run_time", "yyyyMMddHH"), "grid_id", "step_hours")
    named = materialise(packed.withColumn("file", name), "rasters")
    write_named_files(named, folder, "file", "tiff")
    return named.drop("tiff")


def _levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, data in zip(batch["file"].to_pylist(), batch["content"].to_pylist()):
            levels, place = read_geotiff(data)
            rows = [{"file": file, "overview": i, "width": p.shape[1], "height": p.shape[0], "west": place.west, "north": place.north,
                     "pixel_lon": place.pixel_lon * 2**i, "pixel_lat": place.pixel_lat * 2**i, "pixels": p.astype("<f4").tobytes()} for i, p in enumerate(levels)]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("file", pa.string()), *((c, pa.int32()) for c in ("overview", "width", "height")),
                                                              *((c, pa.float64()) for c in ("west", "north", "pixel_lon", "pixel_lat")), ("pixels", pa.binary())]))


def read_rasters(spark: SparkSession, folder: str) -> DataFrame:
    """Every raster and overview of the files in ``folder``: size, place and float32 pixels from north to south."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.tif").load(folder)
             .select(F.substring_index("path", "/", -1).alias("file"), "content"))
    return files.mapInArrow(_levels, "file string, overview int, width int, height int, west double, north double, pixel_lon double, pixel_lat double, pixels binary")
