"""Operators on the long-form field store: ranges, scaling, pairing, reshaping and slicing.

A field is one field key on one grid. Windows over a field, as for its range, hold
its cells in one task, so a task's size follows the grid and not the store.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import colour, physics
from ..functions.timefn import plus_hours, valid_time
from .ingest import FIELD_KEY, STORE_COLUMNS, field_number
from .staging import broadcast_if_small, materialise

FIELD = FIELD_KEY + ["grid_id"]
WIND_PAIRS = {"u": "v", "u10": "v10"}
TEMPERATURE_VARIABLES = ["t2m", "d2m", "t", "ta"]


def concat_steps(*parts: DataFrame) -> DataFrame:
    """Stack decoded rows along step; repeats are kept and missing columns filled by name."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def frame_range(store: DataFrame) -> DataFrame:
    """Minimum and maximum of each field, NULL values counted as 0."""
    v = F.coalesce(F.col("value"), F.lit(0.0).cast("float"))
    return store.groupBy(*field_number(store), *FIELD).agg(F.min(v).alias("lo"), F.max(v).alias("hi")).select(*FIELD, "lo", "hi")


def quantize_values(store: DataFrame) -> DataFrame:
    """8-bit level of each cell within its field's range (NULL as 0), truncated in float32.

    The range is a window over the field, so the cells are read once and
    not joined back to their own aggregate.
    """
    v = F.coalesce(F.col("value"), F.lit(0.0).cast("float"))
    field = Window.partitionBy(*(field_number(store) or FIELD))
    ranged = store.select(*FIELD, "cell_id", "value", F.min(v).over(field).alias("lo"), F.max(v).over(field).alias("hi"))
    return ranged.select(*FIELD, "cell_id", physics.quantize(v, "lo", "hi").alias("pixel"), "lo", "hi", "value")


def dequantize_values(quantized: DataFrame) -> DataFrame:
    return quantized.select(*FIELD, "cell_id", physics.dequantize("pixel", "lo", "hi").alias("decoded"))


def wide_cube(store: DataFrame, columns: list[tuple[str, str, float]]) -> DataFrame:
    """One row per (run_time, step_hours, grid_id, cell_id) with one column per (variable, level type, level).

    ``columns`` is the list of variable columns to build; they are filled by
    conditional aggregation in one grouped pass.
    """
    aggs = [F.max(F.when((F.col("variable") == v) & (F.col("level_type") == lt) & (F.col("level") == lv),
                         F.col("value"))).alias(_wide_name(v, lt, lv))
            for v, lt, lv in columns]
    return store.groupBy("run_time", "step_hours", "grid_id", "cell_id").agg(*aggs)


def _wide_name(variable: str, level_type: str, level: float) -> str:
    return f"{variable}|{level_type}|{level!r}"


def melt(wide: DataFrame, ids: list[str], columns: list[tuple[str, str, float]]) -> DataFrame:
    """Back to one row per wide row and variable column, NULLs kept."""
    names = [_wide_name(*c) for c in columns]
    long = wide.unpivot(ids, [F.col(f"`{n}`") for n in names], "_var", "value")
    parts = F.split(F.col("_var"), r"\|")
    return long.select(*ids, parts[0].alias("variable"), parts[1].alias("level_type"),
                       parts[2].cast("double").alias("level"), F.col("value").cast("float").alias("value"))


def slice_cube(store: DataFrame, steps=(), levels=(), cells=()) -> DataFrame:
    """Rows whose step, level and cell are in their lists (an empty list means all)."""
    cond = F.lit(True)
    for col, vals in (("step_hours", steps), ("level", levels), ("cell_id", cells)):
        if vals:
            cond = cond & F.col(col).isin(*list(vals))
    return store.filter(cond)


def positional_time(store: DataFrame, base) -> DataFrame:
    """Time from a step's dense position within its run, beside the stated valid time."""
    d = store.select("run_time", "step_hours").distinct()
    w = Window.partitionBy("run_time").orderBy("step_hours")
    pos = (F.dense_rank().over(w) - 1).cast("int")
    return d.select("run_time", "step_hours", pos.alias("position"),
                    plus_hours(F.lit(base).cast("timestamp_ntz"), pos).alias("positional_time"),
                    valid_time().alias("stated_time"))


def level_presence(store: DataFrame, variables=("u", "v"), level_type: str = "heightAboveGround",
                   level: float = 100.0) -> DataFrame:
    """Per grid and run: whether each wind component exists at the level, and both."""
    at = (F.col("level_type") == level_type) & (F.col("level") == level)
    u, v = variables
    out = store.groupBy("grid_id", "run_time").agg(
        F.bool_or(at & (F.col("variable") == u)).alias("has_u"),
        F.bool_or(at & (F.col("variable") == v)).alias("has_v"))
    return out.withColumn("present", F.col("has_u") & F.col("has_v"))


# u and v of one pair share every key column but the variable
PAIR_KEY = ["run_time", "bundle", "level_type", "level", "step_type", "step_hours", "grid_id", "cell_id"]


def wind_pairs(store: DataFrame) -> DataFrame:
    """u and v rows paired on everything but the variable; u10/v10 reported at level 10.

    A store key holds one row, so per pair key each component has at most one
    value; ``bool_or`` tells a missing component from a NULL value, and the
    whole pairing is one hash aggregate with a map-side partial step.
    """
    keys = PAIR_KEY
    comps = store.filter(F.col("variable").isin(*WIND_PAIRS.keys(), *WIND_PAIRS.values()))
    is_u = F.col("variable").isin(*WIND_PAIRS.keys())
    pair = F.when(F.col("variable").isin("u", "v"), F.lit("uv")).otherwise(F.lit("uv10"))
    return (comps.withColumn("_pair", pair)
            .groupBy(*keys, "_pair")
            .agg(F.max(F.when(is_u, F.col("value"))).alias("u"), F.bool_or(is_u).alias("_has_u"),
                 F.max(F.when(~is_u, F.col("value"))).alias("v"), F.bool_or(~is_u).alias("_has_v"))
            .filter(F.col("_has_u") & F.col("_has_v"))
            .select(*keys, "_pair", "u", "v"))


def wind_speed(store: DataFrame) -> DataFrame:
    p = wind_pairs(store)
    level = F.when(F.col("_pair") == "uv10", F.lit(10.0)).otherwise(F.col("level"))
    return p.select("run_time", "bundle", "level_type", level.alias("level"), "step_hours", "grid_id",
                    "cell_id", physics.wind_speed("u", "v").alias("speed"))


def kelvin_to_celsius(store: DataFrame) -> DataFrame:
    return (store.filter(F.col("variable").isin(*TEMPERATURE_VARIABLES))
            .select(*FIELD_KEY, "grid_id", "cell_id", physics.kelvin_to_celsius("value").alias("celsius")))


def _displaced(store: DataFrame, grid: DataFrame, dt: float) -> DataFrame:
    p = wind_pairs(store).filter(F.col("_pair") == "uv10")
    j = p.join(grid.select("grid_id", "cell_id", "lat", "lon"), ["grid_id", "cell_id"])
    dlat, dlon = physics.wind_displacement("u", "v", "lat", dt)
    return j.withColumns({"level": F.lit(10.0), "dlat": dlat, "dlon": dlon})


def wind_displacement(store: DataFrame, grid: DataFrame, dt: float = 3600.0) -> DataFrame:
    """Degrees the 10 m wind moves a particle in ``dt`` seconds, per cell and step."""
    return _displaced(store, grid, dt).select("run_time", "step_hours", "grid_id", "cell_id", "dlat", "dlon")


def _in_pixels(moved: DataFrame, zooms) -> DataFrame:
    """Web Mercator pixels (``vx`` east, ``vy`` south) of each displacement at each zoom; beyond the map's edge latitudes count as the edge."""
    d = moved.withColumn("zoom", F.explode(F.array(*map(F.lit, zooms))))
    on_map = lambda lat: F.greatest(F.least(lat, F.lit(physics.MERCATOR_EDGE)), F.lit(-physics.MERCATOR_EDGE))
    x0, y0 = physics.mercator_pixels(on_map(F.col("lat")), "lon", "zoom")
    x1, y1 = physics.mercator_pixels(F.when(F.col("dlat").isNotNull(), on_map(F.col("lat") + F.col("dlat"))), F.col("lon") + F.col("dlon"), "zoom")
    missing = F.col("u").isNull() | F.col("v").isNull()
    return d.withColumns({"vx": F.when(~missing, x1 - x0), "vy": F.when(~missing, y1 - y0)})


def wind_pixel_shift(store: DataFrame, grid: DataFrame, zooms=(4, 6, 8), dt: float = 3600.0) -> DataFrame:
    """Web Mercator pixels (``dx`` east, ``dy`` south) that the 10 m wind moves a particle in ``dt`` seconds, per zoom."""
    return _in_pixels(_displaced(store, grid, dt), zooms).select("run_time", "step_hours", "grid_id", "cell_id", "zoom", F.col("vx").alias("dx"), F.col("vy").alias("dy"))


def wind_pixel_vectors(store: DataFrame, grid: DataFrame, zooms=(5,), dt: float = 3600.0) -> DataFrame:
    """The 10 m wind of every cell as a vector in map pixels, with the whole field key, for drawing at each zoom."""
    return _in_pixels(_displaced(store, grid, dt), zooms).select("zoom", *PAIR_KEY, "vx", "vy")


def precip_rows(store: DataFrame, variable: str = "tp") -> DataFrame:
    return store.filter(F.col("variable") == variable)


def precip_class(store: DataFrame) -> DataFrame:
    c = colour.precip_class("value")
    return precip_rows(store).select(*FIELD, "cell_id", c["class"].alias("class"), c["r"].alias("r"),
                                     c["g"].alias("g"), c["b"].alias("b"), c["alpha"].alias("alpha"))


def color_ramp(store: DataFrame) -> DataFrame:
    c = colour.color_ramp("value")
    return (precip_rows(store).filter(F.col("value").isNotNull())
            .select(*FIELD, "cell_id", c["r"].alias("r"), c["g"].alias("g"), c["b"].alias("b"),
                    c["a"].alias("a"), "value"))


def edge_alpha(ramp: DataFrame) -> DataFrame:
    e = colour.edge_alpha("value")
    return ramp.select(*FIELD, "cell_id", e.alias("edge"), (F.col("a") * e).alias("alpha"))


def cells_in_box(grid: DataFrame, box: tuple[float, float, float, float]) -> DataFrame:
    """Cells inside an inclusive box (least and largest latitude, then longitude)."""
    lat_min, lat_max, lon_min, lon_max = box
    return (grid.filter(F.col("lat").between(lat_min, lat_max) & F.col("lon").between(lon_min, lon_max))
            .select("grid_id", "cell_id", "lat", "lon"))


def clip_bbox(store: DataFrame, grid: DataFrame, box=(-11.0, -9.0, 94.0, 96.0), above: float = 0.0,
              variable: str = "tp") -> DataFrame:
    """Cells of a variable inside an inclusive lat/lon box with value above a threshold."""
    g = cells_in_box(grid, box)
    s = store.filter((F.col("variable") == variable) & (F.col("value") > above))
    return s.join(g, ["grid_id", "cell_id"]).select("grid_id", "cell_id", "run_time", "step_hours", "lat",
                                                   "lon", "value")


def export_groups(store: DataFrame) -> DataFrame:
    """Each store row tagged with its dataset: level type and step type ('unknown' for NULL)."""
    ds = F.concat(F.coalesce("level_type", F.lit("unknown")), F.lit("_"),
                  F.coalesce("step_type", F.lit("unknown")))
    return store.select(*STORE_COLUMNS, ds.alias("dataset"))


def export_variable(store: DataFrame, variable: str = "tp") -> DataFrame:
    """All rows of every (run, bundle, level type, step type, step, grid) group holding the variable."""
    group = ["run_time", "bundle", "level_type", "step_type", "step_hours", "grid_id"]
    holding = broadcast_if_small(materialise(store.filter(F.col("variable") == variable).select(*group).distinct(), "groups"))
    cond = reduce(lambda a, b: a & b, [store[c].eqNullSafe(holding[c]) for c in group])
    return store.join(holding, cond, "left_semi")


ACCUM_SERIES = ["run_time", "bundle", "level_type", "level", "step_type", "grid_id", "cell_id"]


def hourly_increments(store: DataFrame, variable: str = "tp") -> DataFrame:
    """Per cell and step, the amount an accumulated field added since the previous step of its run.

    Accumulations run from the start of the run, so the first step's increment
    is its value and covers ``step_hours`` hours. A missing step widens the
    interval (``hours``); ``rate`` is the increment per hour. A negative
    increment means the accumulation decreased, which is flagged. Each window
    partition is one cell's series in one run, a few dozen rows.
    """
    rows = store.filter(F.col("variable") == variable)
    w = Window.partitionBy(*ACCUM_SERIES).orderBy("step_hours")
    prev_step = F.lag("step_hours").over(w)
    prev_value = F.lag("value").over(w)
    out = rows.select(*ACCUM_SERIES, "step_hours", prev_step.alias("prev_step"), "value",
                      prev_value.alias("prev_value"))
    first = F.col("prev_step").isNull()
    inc = F.when(first, F.col("value").cast("double")).otherwise(
        F.col("value").cast("double") - F.col("prev_value").cast("double"))
    hours = F.col("step_hours") - F.coalesce(F.col("prev_step"), F.lit(0))
    return out.select("run_time", "bundle", "grid_id", "cell_id", "step_hours", "prev_step",
                      hours.cast("int").alias("hours"), inc.alias("increment"),
                      F.when(hours > 0, inc / hours).alias("rate"), (inc < 0).alias("decreasing"))
