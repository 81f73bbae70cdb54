"""Site extracts: values of the store at each site's nearest cell.

A site's cell comes from :func:`skyloom.operators.nearest.nearest_cell`; the
site-to-cell table is small (one row per site) and is joined to the store on
(grid_id, cell_id), so the store is read once and never shuffled for the
lookup when the site table is small enough to broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.physics import distance_km, kelvin_to_celsius, wind_speed
from ..functions.timefn import valid_time
from ..sources.store import consolidate, read_consolidated
from .ingest import field_number
from .staging import broadcast_if_small, materialise

WIND_BUNDLE = "core-v2"
WIND_LEVEL_TYPE = "heightAboveGround"
WIND_LEVELS = (80.0, 100.0)
T2M_PLAUSIBLE = (180.0, 340.0)
LEVEL_EPS = 0.001


def site_point_extract(store: DataFrame, site_cells: DataFrame) -> DataFrame:
    """Every store row at each site's cell, in long form, with its valid time."""
    return (store.join(site_cells.select("site_id", "grid_id", "cell_id"), ["grid_id", "cell_id"])
            .select("site_id", valid_time().alias("valid_time"), "run_time", "step_hours", "bundle",
                    "variable", "level_type", "level", "step_type", "value"))


SERIES_KEY = ["bundle", "step_type", "run_time", "step_hours"]


def _at_level(variable: str, level_type: str, level: float):
    return (F.col("variable") == variable) & (F.col("level_type") == level_type) & (F.col("level") == level)


def point_series(store: DataFrame, site_cells: DataFrame, variable: str = "tp",
                 level_type: str = "surface", level: float = 0.0,
                 site_rows: DataFrame | None = None) -> DataFrame:
    """One variable over all runs and steps at each site's cell; NULL where the cell lacks a value.

    A (bundle, run, step) counts as present for a site when the variable exists at
    that level anywhere in the site's grid. ``site_rows``, when given, is the
    store restricted to the sites' cells (cheaper to build); the values are then
    taken from it, and ``store`` only tells which fields there are, so it may
    hold repeated keys.
    """
    wanted = _at_level(variable, level_type, level)
    rows = store.filter(wanted)
    return _series(rows, rows if site_rows is None else site_rows.filter(wanted), site_cells).drop("step_type")


def _series(fields: DataFrame, site_rows: DataFrame, site_cells: DataFrame) -> DataFrame:
    """Site series from the steps present in each grid (``fields``) and the values at the sites' cells.

    The store side is only aggregated (present steps, map-side) or cut to the
    sites' cells by a join with the small site table. Steps and values meet in a
    group rather than a join, so that a NULL bundle matches itself.
    """
    sc = site_cells.select("site_id", "grid_id", "cell_id")
    expected = (fields.select("grid_id", *SERIES_KEY).distinct().join(sc, "grid_id")
                .select("site_id", *SERIES_KEY, F.lit(None).cast("float").alias("value")))
    found = site_rows.select("grid_id", "cell_id", *SERIES_KEY, "value").join(sc, ["grid_id", "cell_id"])
    return (expected.unionByName(found.select("site_id", *SERIES_KEY, "value"))
            .groupBy("site_id", *SERIES_KEY).agg(F.max("value").alias("value"))
            .select("site_id", *SERIES_KEY, valid_time().alias("valid_time"), "value"))


def site_wind_profile(store: DataFrame, site_cells: DataFrame) -> DataFrame:
    """u, v and speed at 80 m and 100 m per site, run and step."""
    rows = store.filter((F.col("bundle") == WIND_BUNDLE) & (F.col("level_type") == WIND_LEVEL_TYPE)
                        & F.col("level").isin(*WIND_LEVELS) & F.col("variable").isin("u", "v"))
    joined = rows.join(site_cells.select("site_id", "grid_id", "cell_id"), ["grid_id", "cell_id"])
    prof = (joined.groupBy("site_id", "run_time", "step_hours", "level")
            .agg(F.max(F.when(F.col("variable") == "u", F.col("value"))).cast("double").alias("u"),
                 F.max(F.when(F.col("variable") == "v", F.col("value"))).cast("double").alias("v")))
    return prof.select("site_id", "run_time", "step_hours", valid_time().alias("valid_time"),
                       F.col("level").cast("int").alias("level"), "u", "v",
                       wind_speed("u", "v").alias("speed"))


def site_t2m_check(store: DataFrame, site_cells: DataFrame) -> DataFrame:
    """Two-metre temperature at each site in kelvin and Celsius, with a plausibility flag."""
    rows = store.filter((F.col("variable") == "t2m") & (F.col("level_type") == "heightAboveGround")
                        & (F.col("level") == 2.0))
    t = F.col("value").cast("double")
    return (rows.join(site_cells.select("site_id", "grid_id", "cell_id"), ["grid_id", "cell_id"])
            .select("site_id", "run_time", "step_hours", valid_time().alias("valid_time"),
                    t.alias("t2m_k"), kelvin_to_celsius(t).alias("t2m_c"),
                    F.when(t.isNotNull(), t.between(*T2M_PLAUSIBLE)).alias("plausible")))


def wind_level_check(profile: DataFrame, site_cells: DataFrame) -> DataFrame:
    """Whether the 80 m and 100 m winds differ per site and step, and the site-to-cell distance."""
    lo, hi = (int(x) for x in WIND_LEVELS)
    p = (profile.groupBy("site_id", "run_time", "step_hours")
         .agg(F.max(F.when(F.col("level") == lo, F.struct("u", "v"))).alias("a"),
              F.max(F.when(F.col("level") == hi, F.struct("u", "v"))).alias("b"))
         .filter(F.col("a").isNotNull() & F.col("b").isNotNull()))
    du = F.abs(F.col("b.u") - F.col("a.u"))
    dv = F.abs(F.col("b.v") - F.col("a.v"))
    return (p.join(site_cells.select("site_id", "d2"), "site_id")
            .select("site_id", "run_time", "step_hours", du.alias("du"), dv.alias("dv"),
                    ((du > LEVEL_EPS) | (dv > LEVEL_EPS)).alias("distinct"),
                    distance_km("d2").alias("distance_km")))


def level_difference(profile: DataFrame) -> DataFrame:
    """|du| and |dv| between each level and the one below it, per site, run and step."""
    w = Window.partitionBy("site_id", "run_time", "step_hours").orderBy("level")
    du = F.abs(F.col("u") - F.lag("u").over(w))
    dv = F.abs(F.col("v") - F.lag("v").over(w))
    out = profile.select("site_id", "run_time", "step_hours", "level",
                         F.lag("level").over(w).alias("prev_level"), du.alias("du"), dv.alias("dv"))
    return (out.filter(F.col("prev_level").isNotNull())
            .withColumn("distinct", (F.col("du") > LEVEL_EPS) | (F.col("dv") > LEVEL_EPS)))


def extract_summary(extract: DataFrame) -> DataFrame:
    """Rows, bundles, variables, time range and distinct steps of a site extract."""
    return extract.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_set("bundle")).alias("bundles"),
        F.sort_array(F.collect_set("variable")).alias("variables"),
        F.min("valid_time").alias("first_time"), F.max("valid_time").alias("last_time"),
        F.countDistinct("step_hours").alias("steps"))


def order_result(extract: DataFrame) -> DataFrame:
    """1-based rank per site by valid time, bundle, variable and the rest of the key."""
    order = ["valid_time", "bundle", "variable", "level_type", "level", "step_type", "run_time"]
    w = Window.partitionBy("site_id").orderBy(*order)
    return extract.select("site_id", "run_time", "step_hours", "bundle", "variable", "level_type",
                          "level", "step_type", F.row_number().over(w).alias("rank"))


def head_tail(series: DataFrame, key: str = "site_id", order=("valid_time", "run_time"),
              head: int = 5, tail: int = 5, value: str = "t2m_k") -> DataFrame:
    """First ``head`` and last ``tail`` rows per key; a row in both is reported once as 'head'.

    Each end is a per-key top-k (planned as a window group limit), so no key's
    whole series is held at once beyond the sort.
    """
    cols = [key, "run_time", "step_hours", value]
    asc = Window.partitionBy(key).orderBy(*[F.col(c).asc() for c in order])
    desc = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order])
    n = series.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    heads = (series.select(*cols, F.row_number().over(asc).alias("position"))
             .filter(F.col("position") <= head).withColumn("end", F.lit("head")))
    tails = (series.select(*cols, F.row_number().over(desc).alias("_r"))
             .filter(F.col("_r") <= tail).join(n, key)
             .select(*cols, (F.col("_n") - F.col("_r") + 1).cast("int").alias("position"))
             .join(heads.select(key, "run_time", "step_hours"), [key, "run_time", "step_hours"], "left_anti")
             .withColumn("end", F.lit("tail")))
    out = heads.unionByName(tails)
    return out.select(key, "run_time", "step_hours", F.col("position").cast("int"), "end", value)


# Up to this many cell ids are pushed to the scan as literals; more are joined.
MAX_LITERAL_CELLS = 10_000


def save_series_store(rows: DataFrame, path: str, dealt: bool = False) -> None:
    """Save store rows for site series: a cell-major copy, and a small table of the fields it holds.

    ``dealt`` tells that the rows come in ranges of ``CELL_ORDER``.
    """
    consolidate(rows, f"{path}/cells", dealt=dealt)
    cells = read_consolidated(rows.sparkSession, f"{path}/cells")
    (cells.select("variable", "level_type", "level", "grid_id", *SERIES_KEY).distinct()
     .coalesce(1).write.mode("overwrite").parquet(f"{path}/fields"))


def stored_site_series(spark: SparkSession, path: str, site_cells: DataFrame, variable: str = "tp",
                       level_type: str = "surface", level: float = 0.0) -> DataFrame:
    """The series of one variable at every site from the store saved at ``path``; nothing else is read.

    One row per site, bundle, step type, run and step that the site's grid holds
    for the variable at that level, NULL where the site's cell has no value.

    A join pushes only ``IsNotNull`` to the scan. While the distinct cells are within
    ``MAX_LITERAL_CELLS``, their ids go to the scan as an ``In`` filter, so
    the cell-major copy skips every row group without them.
    """
    wanted = _at_level(variable, level_type, level)
    rows = read_consolidated(spark, f"{path}/cells").filter(wanted)
    ids = [r["cell_id"] for r in site_cells.select("cell_id").distinct().limit(MAX_LITERAL_CELLS + 1).collect()]
    if len(ids) <= MAX_LITERAL_CELLS:
        rows = rows.filter(F.col("cell_id").isin(sorted(ids)))
    return _series(spark.read.parquet(f"{path}/fields").filter(wanted), rows, site_cells)


FIELD_SERIES = ["bundle", "variable", "level_type", "level", "step_type"]


def site_step_gaps(store: DataFrame, site_rows: DataFrame, site_cells: DataFrame) -> DataFrame:
    """Per site and run, the hours without a value for a series that the run carries somewhere.

    A series is one bundle, variable, level and step type; ``site_rows`` is the
    store at the sites' cells. ``seen_in`` tells where the series has a value at
    that hour: in another cell of the site's ``grid``, only in other grids of the
    ``run``, or in ``none``.

    The store is reduced to one row per run, series, hour and grid before it meets the sites.
    """
    held = materialise(store.groupBy(*field_number(store), "run_time", *FIELD_SERIES, "step_hours", "grid_id")
                       .agg(F.bool_or(F.col("value").isNotNull()).alias("has")).drop("field"), "held-fields")
    hours = held.groupBy("run_time").agg(F.collect_set("step_hours").alias("hours"))
    # Per run and series: each grid with the hours at which it has a value.
    grids = (held.filter("has").groupBy("run_time", *FIELD_SERIES, "grid_id").agg(F.collect_set("step_hours").alias("steps"))
             .groupBy("run_time", *FIELD_SERIES).agg(F.map_from_entries(F.collect_list(F.struct("grid_id", "steps"))).alias("grids")))
    carried = broadcast_if_small(materialise(grids.join(hours, "run_time"), "carried-series"))
    sc = site_cells.select("site_id", "grid_id", "cell_id")
    key = ["site_id", "run_time", *FIELD_SERIES]
    # Every site is asked about every series, so that one without any value is found too.
    expected = sc.select("site_id").crossJoin(carried.select("run_time", *FIELD_SERIES)).withColumn("step_hours", F.lit(None).cast("int"))
    found = site_rows.filter(F.col("value").isNotNull()).join(sc, ["grid_id", "cell_id"]).select(*key, "step_hours")
    steps = expected.unionByName(found).groupBy(*key).agg(F.collect_set("step_hours").alias("found"))
    other = carried.select(*[F.col(c).alias(f"_{c}") for c in ["run_time", *FIELD_SERIES]], "grids", "hours")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ["run_time", *FIELD_SERIES]])
    gaps = (steps.join(other, same).select(*key, "grids", F.explode(F.array_except("hours", "found")).alias("step_hours"))
            .join(sc.select("site_id", "grid_id"), "site_id"))
    at = lambda steps: F.array_contains(steps, F.col("step_hours"))
    seen = (F.when(F.coalesce(at(F.col("grids")[F.col("grid_id")]), F.lit(False)), "grid")
            .when(F.exists(F.map_values("grids"), at), "run").otherwise("none"))
    return gaps.select(*key, "step_hours", seen.alias("seen_in"))


def site_daily_summary(store: DataFrame, site_cells: DataFrame) -> DataFrame:
    """Per site, run and calendar day of valid time: temperature range, precipitation and strongest wind.

    The store is cut to the sites' cells first (a join with the small
    site-to-cell table), so everything after it works on site series only.
    Precipitation is the sum of the hourly increments of the accumulated tp
    whose interval ends that day; wind is the largest 10 m speed.
    """
    wanted = (((F.col("variable") == "t2m") & (F.col("level_type") == "heightAboveGround") & (F.col("level") == 2.0))
              | (F.col("variable") == "tp") | F.col("variable").isin("u10", "v10"))
    at_sites = (store.filter(wanted)
                .join(site_cells.select("site_id", "grid_id", "cell_id"), ["grid_id", "cell_id"]))
    steps = (at_sites.groupBy("site_id", "run_time", "step_hours")
             .agg(F.max(F.when(F.col("variable") == "t2m", F.col("value"))).cast("double").alias("t2m"),
                  F.max(F.when(F.col("variable") == "tp", F.col("value"))).cast("double").alias("tp"),
                  F.bool_or(F.col("variable") == "tp").alias("has_tp"),
                  F.max(F.when(F.col("variable") == "u10", F.col("value"))).cast("double").alias("u"),
                  F.max(F.when(F.col("variable") == "v10", F.col("value"))).cast("double").alias("v")))
    w = Window.partitionBy("site_id", "run_time", "has_tp").orderBy("step_hours")
    inc = F.when(F.col("has_tp"), F.coalesce(F.col("tp") - F.lag("tp").over(w),
                                             F.when(F.lag("step_hours").over(w).isNull(), F.col("tp"))))
    day = F.to_date(valid_time())
    per = steps.select("site_id", "run_time", "step_hours", day.alias("day"), "t2m", inc.alias("precip"),
                       wind_speed("u", "v").alias("wind"))
    return per.groupBy("site_id", "run_time", "day").agg(
        F.min(kelvin_to_celsius("t2m")).alias("t2m_min_c"),
        F.max(kelvin_to_celsius("t2m")).alias("t2m_max_c"),
        F.sum("precip").alias("precip_mm"),
        F.max("wind").alias("wind_max"),
        F.count(F.lit(1)).alias("steps"))


def site_grid_coverage(sites: DataFrame, grid: DataFrame, site_cells: DataFrame,
                       bucket: float = 1.0) -> DataFrame:
    """Per located site: the grids whose box contains it, and whether its nearest cell is an edge cell.

    A site outside every grid still gets a nearest cell, on the edge of some
    grid; this report makes such snaps visible. Containment is found through
    a bucket index of grid boxes (each grid registered in the buckets its box
    overlaps, each site looking in its own bucket), never by pairing every
    site with every grid.
    """
    from .nearest import _box_buckets

    boxes = grid.groupBy("grid_id").agg(
        F.min("lat").alias("lat0"), F.max("lat").alias("lat1"), F.min("lon").alias("lon0"),
        F.max("lon").alias("lon1"), F.max("y").alias("ymax"), F.max("x").alias("xmax"))
    boxes = broadcast_if_small(materialise(boxes, "grid-boxes"))
    located = sites.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                           & ~F.isnan("lat") & ~F.isnan("lon"))
    keyed = located.select("site_id", "lat", "lon", F.floor(F.col("lat") / bucket).alias("bi"),
                           F.floor(F.col("lon") / bucket).alias("bj"))
    index = _box_buckets(boxes.withColumn("gy", F.lit(0.0)).withColumn("gx", F.lit(0.0)), bucket)
    inside = (keyed.join(index, ["bi", "bj"]).join(boxes, "grid_id")
              .filter(F.col("lat").between(F.col("lat0"), F.col("lat1"))
                      & F.col("lon").between(F.col("lon0"), F.col("lon1")))
              .groupBy("site_id").agg(F.sort_array(F.collect_set("grid_id")).alias("grids")))
    cells = site_cells.join(grid.select("grid_id", "cell_id", "y", "x"), ["grid_id", "cell_id"])
    edge = ((F.col("y") == 0) | (F.col("y") == F.col("ymax")) | (F.col("x") == 0) | (F.col("x") == F.col("xmax")))
    return (cells.join(boxes.select("grid_id", "ymax", "xmax"), "grid_id")
            .join(inside, "site_id", "left")
            .select("site_id", F.coalesce("grids", F.array().cast("array<string>")).alias("grids"),
                    "grid_id", "cell_id", edge.alias("on_edge"), F.col("grids").isNull().alias("outside"),
                    distance_km("d2").alias("distance_km")))
