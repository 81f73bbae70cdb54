"""Web map tiles: all grids joined into one picture, cut into square tiles over several zoom levels.

Which cell colours which pixel depends on the grids alone, so it is worked out once
per tile of the highest zoom and kept as the list of pixels that each cell fills. The
values of all runs and steps then meet these lists in one join, and a task
draws one tile at a time. A tile's 256 pixels halve evenly, so each tile also holds all
it adds to the lower zooms; only these small pieces are shuffled again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.colour import picture
from ..functions.geotiff import NODATA, overviews
from ..functions.physics import MERCATOR_EDGE, mercator_pixels
from ..functions.png import write_png
from ..sources.files import write_named_files
from .grid import grid_bounds
from .nearest import axis_table
from .staging import materialise

SIZE = 256
FIELD = ["run_time", "step_hours"]
TILE = ["zoom", "tile_x", "tile_y"]
_FIELD_SCHEMA = "run_time timestamp_ntz, step_hours int"
_TILE_SCHEMA = "zoom int, tile_x int, tile_y int"


def _grid_tiles(grid: DataFrame, zoom: int) -> DataFrame:
    """Each grid's axes and bounds with every tile that its bounds touch."""
    axes = axis_table(grid)
    if not axes.where("not regular").isEmpty():
        raise ValueError("map tiles need grids whose rows have one latitude and whose columns have one longitude")
    inside = lambda c: F.least(F.greatest(c, F.lit(-MERCATOR_EDGE)), F.lit(MERCATOR_EDGE))
    west, north = mercator_pixels(inside(F.col("north")), F.col("west"), F.lit(zoom))
    east, south = mercator_pixels(inside(F.col("south")), F.col("east"), F.lit(zoom))
    tile = lambda c: F.least(F.greatest(F.floor(c / SIZE), F.lit(0)), F.lit(2**zoom - 1)).cast("int")
    return (axes.join(grid_bounds(grid), "grid_id")
            .withColumn("tile_x", F.explode(F.sequence(tile(west), tile(east))))
            .withColumn("tile_y", F.explode(F.sequence(tile(north), tile(south))))
            .select("tile_x", "tile_y", "grid_id", "ys", "xs", "south", "north", "west", "east"))


def _two_nearest(axis: list[dict], at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and distance of the axis values on both sides of each position."""
    values, index = (np.array([s[k] for s in axis]) for k in ("v", "idx"))
    right = np.searchsorted(values, at).clip(0, len(values) - 1)
    both = np.stack([np.maximum(right - 1, 0), right])
    return index[both], np.abs(values[both] - at)


def _pixel_owners(zoom: int):
    """Finds each pixel's nearest cell among the grids of one tile."""
    world = SIZE * 2**zoom

    def find(grids: pa.Table) -> pa.Table:
        rows = sorted(grids.to_pylist(), key=lambda g: g["grid_id"])
        centre = np.arange(SIZE) + 0.5
        lon = (SIZE * rows[0]["tile_x"] + centre) / world * 360 - 180
        lat = np.degrees(np.arctan(np.sinh(np.pi * (1 - 2 * (SIZE * rows[0]["tile_y"] + centre) / world))))
        nearest, owner, cell = np.full((SIZE, SIZE), np.inf), np.full((SIZE, SIZE), -1), np.zeros((SIZE, SIZE), np.int64)
        for i, g in enumerate(rows):
            y, dy = _two_nearest(g["ys"], lat)
            x, dx = _two_nearest(g["xs"], lon)
            d2 = (dy**2)[:, None, :, None] + (dx**2)[None, :, None, :]
            cells = y[:, None, :, None] * len(g["xs"]) + x[None, :, None, :]
            least = d2.min(axis=(0, 1))
            own = np.where(d2 == least, cells, np.iinfo(np.int64).max).min(axis=(0, 1))
            covered = ((lat >= g["south"]) & (lat <= g["north"]))[:, None] & ((lon >= g["west"]) & (lon <= g["east"]))
            # The grids come in order of their ids, so the first one keeps a tie.
            wins = covered & (least < nearest)
            nearest[wins], owner[wins], cell[wins] = least[wins], i, own[wins]
        pixels = np.flatnonzero(owner.ravel() >= 0)
        pixels = pixels[np.lexsort((cell.ravel()[pixels], owner.ravel()[pixels]))]
        owners, cells = owner.ravel()[pixels], cell.ravel()[pixels]
        first = np.flatnonzero((np.diff(owners, prepend=-1) != 0) | (np.diff(cells, prepend=-1) != 0))
        n = len(first)
        return pa.table({
            "tile_x": pa.array([rows[0]["tile_x"]] * n, pa.int32()), "tile_y": pa.array([rows[0]["tile_y"]] * n, pa.int32()),
            "grid_id": pa.array([rows[i]["grid_id"] for i in owners[first]], pa.string()), "cell_id": pa.array(cells[first], pa.int64()),
            "at": pa.ListArray.from_arrays(pa.array(np.append(first, len(pixels)), pa.int32()), pa.array(pixels, pa.int32()))})

    return find


def pixel_owners(grid: DataFrame, zoom: int) -> DataFrame:
    """For each tile of ``zoom`` and cell: ``at``, the pixels (256 x row + column) to which the cell is nearest.

    Only grids whose bounds hold a pixel's centre compete for it. Equal distances go to
    the lowest grid_id, then the lowest cell_id. Pixels beyond the edge of the map have no tile.
    """
    return _grid_tiles(grid, zoom).groupBy("tile_x", "tile_y").applyInArrow(
        _pixel_owners(zoom), "tile_x int, tile_y int, grid_id string, cell_id long, at array<int>")


def _pieces(high: int, low: int):
    """Draws one tile of zoom ``high`` and shrinks it to its part in each lower zoom."""
    def draw(cells: pa.Table) -> pa.Table:
        first = cells.slice(0, 1).to_pylist()[0]
        x, y = first["tile_x"], first["tile_y"]
        at = cells["at"].combine_chunks()
        values = np.nan_to_num(cells["value"].to_numpy(), nan=NODATA)
        pixels = np.full(SIZE * SIZE, NODATA)
        pixels[at.flatten().to_numpy()] = np.repeat(values, at.value_lengths().to_numpy())
        levels = overviews(pixels.reshape(SIZE, SIZE))[:high - low + 1]
        levels = [(k, p) for k, p in enumerate(levels) if (p != NODATA).any()]
        rows = [{**{c: first[c] for c in FIELD}, "zoom": high - k, "tile_x": x >> k, "tile_y": y >> k,
                 "top": (y % 2**k) * len(p), "left": (x % 2**k) * len(p), "pixels": p.astype("<f4").tobytes()} for k, p in levels]
        return pa.Table.from_pylist(rows, pa.schema([
            *(cells.schema.field(c) for c in FIELD), *((c, pa.int32()) for c in (*TILE, "top", "left")), ("pixels", pa.binary())]))

    return draw


def _assemble(pieces: pa.Table) -> pa.Table:
    pixels = np.full((SIZE, SIZE), NODATA)
    for top, left, data in zip(*(pieces[c].to_pylist() for c in ("top", "left", "pixels"))):
        part = np.frombuffer(data, "<f4")
        side = int(len(part) ** 0.5)
        pixels[top:top + side, left:left + side] = part.reshape(side, side)
    known = pixels[pixels != NODATA]
    return (pieces.select([*FIELD, *TILE]).slice(0, 1).append_column("covered", pa.array([len(known)], pa.int32()))
            .append_column("peak", pa.array([known.max()], pa.float32())).append_column("pixels", pa.array([pixels.astype("<f4").tobytes()])))


def map_tiles(values: DataFrame, grid: DataFrame, zooms: tuple[int, int] = (4, 7)) -> DataFrame:
    """One row per run, step and tile with a value, for all zooms from the first to the last of ``zooms``.

    ``values`` holds one field per run, step and grid: run_time, step_hours, grid_id, cell_id
    and value. A pixel of the highest zoom takes the value of its nearest cell and stays
    missing (-9999) if that is NULL or has no row; a pixel of a lower zoom is the mean of those
    of its four pixels that are not missing. Returns the tile, the number of pixels
    ``covered``, their ``peak`` and float32 ``pixels`` from north to south.
    """
    low, high = zooms
    if not 0 <= low <= high <= low + 8:
        raise ValueError(f"zooms must rise by at most 8 levels, not from {low} to {high}")
    owners = materialise(pixel_owners(grid, high), "pixel-owners")
    cells = values.where("value is not null").select(*FIELD, "grid_id", "cell_id", F.col("value").cast("float"))
    pieces = cells.join(owners, ["grid_id", "cell_id"]).groupBy(*FIELD, "tile_x", "tile_y").applyInArrow(
        _pieces(high, low), f"{_FIELD_SCHEMA}, {_TILE_SCHEMA}, top int, left int, pixels binary")
    return materialise(pieces, "tile-pieces").groupBy(*FIELD, *TILE).applyInArrow(
        _assemble, f"{_FIELD_SCHEMA}, {_TILE_SCHEMA}, covered int, peak float, pixels binary")


def write_tiles(tiles: DataFrame, folder: str) -> int:
    """Write each tile as ``run/step/zoom/x/y.png`` below ``folder``, coloured by amount of rain; return their number."""
    def images(batches):
        for batch in batches:
            planes = (np.frombuffer(p, "<f4").reshape(SIZE, SIZE) for p in batch["pixels"].to_pylist())
            data = [write_png(picture(np.where(p == NODATA, np.nan, p))) for p in planes]
            yield pa.RecordBatch.from_arrays([batch["file"], pa.array(data, pa.binary())], ["file", "image"])

    name = F.format_string("%s/%03d/%d/%d/%d.png", F.date_format("run_time", "yyyyMMddHH"), "step_hours", *TILE)
    return write_named_files(tiles.select(name.alias("file"), "pixels").mapInArrow(images, "file string, image binary"), folder, "file", "image")
