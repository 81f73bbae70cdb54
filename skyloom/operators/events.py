"""Rain events: connected wet areas followed from hour to hour.

The areas of each hour are labelled within one task per grid and hour. Areas of
neighbouring hours that share a cell are then linked, and what is connected by
such links is one event. Only areas, not cells, take part in that last search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import components
from .runs import hourly_amounts
from .staging import materialise

WET_MM = 0.05
BUNDLE = "core-v2"


def connected(ys: np.ndarray, xs: np.ndarray, kinds: np.ndarray | None = None, corners: bool = True) -> np.ndarray:
    """For cells of one grid, the position of the first cell of each one's area.

    Cells touch if they share a side or, with ``corners``, a corner; with ``kinds``
    only cells of one kind do. Each round, every
    area takes the smaller label of two that touch, and chains of labels are shortened.
    """
    width = int(xs.max(initial=0)) + 2  # an empty column keeps row ends apart
    at = ys.astype(np.int64) * width + xs
    order = np.argsort(at, kind="stable")
    known = at[order]
    links = []
    for step in (1, width, width - 1, width + 1) if corners else (1, width):
        found = np.minimum(np.searchsorted(known, at + step), len(at) - 1)
        touching = known[found] == at + step
        if kinds is not None:
            touching &= kinds[order[found]] == kinds
        links.append(np.stack([np.flatnonzero(touching), order[found[touching]]]))
    a, b = np.concatenate(links, axis=1) if len(at) else np.zeros((2, 0), int)
    label = np.arange(len(at))
    while np.any(apart := label[a] != label[b]):
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
        while np.any(label[label] != label):
            label = label[label]
    return label


def _label_hour(wet: pa.Table) -> pa.Table:
    wet = wet.sort_by("cell_id")
    first = connected(wet["y"].to_numpy(), wet["x"].to_numpy())
    return wet.select(["run_time", "grid_id", "step_hours", "cell_id", "amount"]).append_column("area", wet["cell_id"].take(pa.array(first)))


def rain_events(store: DataFrame, grid: DataFrame, above: float = WET_MM) -> DataFrame:
    """One row per rain event: where and when it starts, how long it lasts, how large it gets and what falls.

    A cell is wet in an hour if more than ``above`` mm fall in it. Wet cells
    belong together if they touch within an hour, or if they are one cell in two hours in a row.
    """
    rows = store.filter((F.col("variable") == "tp") & (F.col("bundle") == BUNDLE) & (F.col("level_type") == "surface")
                        & (F.col("level") == 0) & (F.col("step_type") == "accum"))
    wet = (hourly_amounts(rows).filter((F.col("amount") > above) & (F.col("step_hours") > 0))
           .select("run_time", "grid_id", "step_hours", "cell_id", "amount")
           .join(grid.select("grid_id", "cell_id", F.col("y").cast("long").alias("y"), F.col("x").cast("long").alias("x")), ["grid_id", "cell_id"]))
    schema = "run_time timestamp_ntz, grid_id string, step_hours int, cell_id long, amount double, area long"
    cells = materialise(wet.groupBy("run_time", "grid_id", "step_hours").applyInArrow(_label_hour, schema), "wet-cells")

    area = F.struct("run_time", "grid_id", "step_hours", "area")
    hours = Window.partitionBy("run_time", "grid_id", "cell_id").orderBy("step_hours")
    links = cells.select(area.alias("a"), F.lag(area).over(hours).alias("b"))
    links = links.filter(F.col("b.step_hours") == F.col("a.step_hours") - 1)
    event = components(links).select(F.col("node").alias("key"), "component")

    areas = cells.groupBy(area.alias("key")).agg(F.count(F.lit(1)).alias("cells"), F.max("amount").alias("peak"), F.sum("amount").alias("total"))
    per_hour = (areas.join(event, "key", "left").groupBy(F.coalesce("component", "key").alias("event"), F.col("key.step_hours").alias("step_hours"))
                .agg(F.sum("cells").alias("cells"), F.max("peak").alias("peak"), F.sum("total").alias("total")))
    # An event is named by its smallest area: the lowest cell of its first hour.
    return (per_hour.groupBy("event").agg(
        F.max("step_hours").alias("last_step"), F.sum("cells").alias("cell_hours"), F.max("cells").alias("max_cells"),
        F.max("peak").alias("peak_mm"), F.sum("total").alias("total_mm"))
        .select("event.run_time", "event.grid_id", F.col("event.step_hours").alias("first_step"), F.col("event.area").alias("first_cell"),
                "last_step", "cell_hours", "max_cells", "peak_mm", "total_mm"))
