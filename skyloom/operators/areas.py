"""Precipitation areas as map polygons: neighbouring cells of one class, with their outline.

An outline is walked along the sides between cells inside and outside an area,
the area always to the left, so that the outer ring runs counter-clockwise and holes clockwise.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.colour import precip_class
from ..sources.files import write_named_files
from .events import connected
from .grid import grid_bounds
from .staging import broadcast_if_small, materialise

FIELD = ["run_time", "grid_id", "step_hours"]
#: Sides of a cell as (row and column of the neighbour, start corner, end corner), corners counted in columns and rows.
SIDES = [((-1, 0), (0, 0), (1, 0)), ((0, 1), (1, 0), (1, 1)), ((1, 0), (1, 1), (0, 1)), ((0, -1), (0, 1), (0, 0))]


def outline(ys: np.ndarray, xs: np.ndarray) -> list[list[tuple[int, int]]]:
    """Rings around cells that are connected by their sides, as corners (column, row) at turns; the outer ring first.

    Where two cells touch at a corner only, the walk turns right. Every ring so
    passes a corner once, and a hole may touch the outer ring there.
    """
    inside = set(zip(ys.tolist(), xs.tolist()))
    sides: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for y, x in inside:
        for (dy, dx), (a, b), (c, d) in SIDES:
            if (y + dy, x + dx) not in inside:
                sides.setdefault((x + a, y + b), []).append((x + c, y + d))
    rings = []
    while sides:
        at = first = next(iter(sides))
        ring, heading = [], None
        while at in sides:
            ways = sides[at]
            right = heading and (at[0] + heading[1], at[1] - heading[0])
            to = ways.pop(ways.index(right) if right in ways else 0)
            if not ways:
                del sides[at]
            turned = (to[0] - at[0], to[1] - at[1])
            if turned != heading:
                ring.append(at)
            at, heading = to, turned
            if at == first:
                break
        rings.append([*ring, ring[0]])
    twice_area = lambda r: sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(r, r[1:]))
    return sorted(rings, key=twice_area, reverse=True)


def _areas(cells: pa.Table) -> pa.Table:
    cells = cells.sort_by("cell_id")
    first = cells.slice(0, 1).to_pylist()[0]
    ys, xs = cells["y"].to_numpy(), cells["x"].to_numpy()
    kinds = cells["class"].combine_chunks().dictionary_encode()
    label = connected(ys, xs, kinds.indices.to_numpy(), corners=False)
    order = np.argsort(label, kind="stable")
    rows = []
    for own in np.split(order, np.flatnonzero(np.diff(label[order])) + 1):
        rings = [[(first["west0"] + x * first["dlon"], first["south0"] + y * first["dlat"]) for x, y in ring] for ring in outline(ys[own], xs[own])]
        lons, lats = zip(*rings[0])
        rows.append({c: first[c] for c in FIELD} | {c: cells[c][int(own[0])].as_py() for c in ("class", "colour")} | {
            "first_cell": cells["cell_id"][int(own[0])].as_py(), "cells": len(own), "west": min(lons), "south": min(lats), "east": max(lons), "north": max(lats),
            "geometry": json.dumps({"type": "Polygon", "coordinates": rings})})
    kind = {"first_cell": pa.int64(), "class": pa.string(), "colour": pa.string(), "cells": pa.int64()} | {c: pa.float64() for c in ("west", "south", "east", "north")} | {"geometry": pa.string()}
    return pa.Table.from_pylist(rows, pa.schema([*(cells.schema.field(c) for c in FIELD), *kind.items()]))


def rain_areas(store: DataFrame, grid: DataFrame) -> DataFrame:
    """One row per area of accumulated precipitation: cells of one class joined by their sides, with edges and polygon."""
    c = precip_class("value")
    rows = store.filter((F.col("variable") == "tp") & (F.col("bundle") == "core-v2") & (F.col("level_type") == "surface") & (F.col("level") == 0) & (F.col("step_type") == "accum"))
    colour = F.format_string("#%02x%02x%02x", c["r"].cast("int"), c["g"].cast("int"), c["b"].cast("int"))
    classed = rows.select(*FIELD, "cell_id", c["class"].alias("class"), colour.alias("colour")).filter(F.col("class").isNotNull())
    origin = grid.groupBy("grid_id").agg(F.min("x").alias("x0"), F.min("y").alias("y0"))
    places = broadcast_if_small(materialise(grid_bounds(grid).join(origin, "grid_id").select(
        "grid_id", "dlon", "dlat", (F.col("west") - F.col("x0") * F.col("dlon")).alias("west0"), (F.col("south") - F.col("y0") * F.col("dlat")).alias("south0")), "grid-origins"))
    cells = classed.join(grid.select("grid_id", "cell_id", F.col("y").cast("long").alias("y"), F.col("x").cast("long").alias("x")), ["grid_id", "cell_id"]).join(places, "grid_id")
    return cells.groupBy(*FIELD).applyInArrow(_areas, "run_time timestamp_ntz, grid_id string, step_hours int, first_cell long, class string, colour string, cells long, "
                                                      "west double, south double, east double, north double, geometry string")


def write_feature_collections(areas: DataFrame, folder: str) -> int:
    """One GeoJSON file per run, grid and step, each area a feature with its class and colour; return their number."""
    feature = F.concat(F.lit('{"type": "Feature", "properties": '), F.to_json(F.struct("class", "colour", "cells")), F.lit(', "geometry": '), F.col("geometry"), F.lit("}"))
    files = areas.groupBy(*FIELD).agg(F.array_join(F.sort_array(F.collect_list(feature)), ",\n").alias("features"))
    name = F.format_string("rain_%s_%s_f%03d.geojson", F.date_format("run_time", "yyyyMMddHH"), "grid_id", "step_hours")
    return write_named_files(files.select(name.alias("name"), F.concat(F.lit('{"type": "FeatureCollection", "features": [\n'), "features", F.lit("\n]}")).alias("text")), folder, "name", "text")
