"""Air trajectories: points carried by the 10 m wind, hour by hour through each run.

Where a point is in an hour decides which wind moves it to the next, so the hours
are taken in turn. Each hour reads only its own part of the wind, and its
positions are written before the next one starts, so plans stay small and a
lost executor repeats one hour at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.physics import wind_displacement
from ..session import scratch_dir
from .interp import grid_frame
from .staging import MAX_BROADCAST_ROWS, broadcast_if_small, materialise

BUNDLE = "core-v2"
SCHEMA = "site_id {id}, run_time timestamp_ntz, step_hours int, lat double, lon double, u double, v double"
CORNERS = [(0, 0), (0, 1), (1, 0), (1, 1)]


def hourly_wind(store: DataFrame, hours: DataFrame) -> DataFrame:
    """u and v of every cell for each hour of its run; a grid without both at an hour has those of its latest hour before.

    ``hours`` gives each ``run_time`` its last hour. Returns run_time, hour, grid_id, cell_id, u, v.
    """
    rows = store.filter(F.col("variable").isin("u10", "v10") & (F.col("bundle") == BUNDLE))
    of = lambda name: F.when(F.col("variable") == name, F.col("value").cast("double"))
    cells = materialise(rows.groupBy("run_time", "step_hours", "grid_id", "cell_id").agg(
        F.max(of("u10")).alias("u"), F.max(of("v10")).alias("v"),
        F.bool_or(F.col("variable") == "u10").alias("has_u"), F.bool_or(F.col("variable") == "v10").alias("has_v")), "wind-cells")
    fields = (cells.groupBy("run_time", "grid_id", "step_hours").agg(F.bool_or("has_u").alias("has_u"), F.bool_or("has_v").alias("has_v"))
              .filter("has_u and has_v").groupBy("run_time", "grid_id").agg(F.sort_array(F.collect_list("step_hours")).alias("steps")))
    # A field serves its own hour and those up to the grid's next one.
    served = (fields.join(hours, "run_time").select("run_time", "grid_id", "last_hour", "steps", F.posexplode("steps").alias("i", "step_hours"))
              .withColumn("until", F.coalesce(F.get("steps", F.col("i") + 1) - 1, F.greatest("last_hour", "step_hours")))
              .select("run_time", "grid_id", "step_hours", F.explode(F.sequence("step_hours", "until")).alias("hour")))
    served = broadcast_if_small(materialise(served, "wind-hours"))
    return cells.join(served, ["run_time", "grid_id", "step_hours"]).select("run_time", "hour", "grid_id", "cell_id", "u", "v")


def _corners(points: DataFrame, frames: DataFrame) -> DataFrame:
    """The rows and columns around each point, with bilinear weights, in every grid whose box holds it."""
    near = points.crossJoin(frames).select("site_id", "run_time", "lat", "lon", F.explode(F.filter("frames", lambda g: (
        F.col("lat").between(g["lat0"], g["lat1"]) & F.col("lon").between(g["lon0"], g["lon1"])))).alias("g"))
    fy, fx = (F.try_divide(F.col(c) - F.col(f"g.{c}0"), F.col(f"g.d{c}")) for c in ("lat", "lon"))
    at = near.select("site_id", "run_time", "g.grid_id", F.floor(fy).alias("y0"), F.floor(fx).alias("x0"), (fy - F.floor(fy)).alias("ty"), (fx - F.floor(fx)).alias("tx"))
    weight = lambda far, t: F.col(t) if far else 1 - F.col(t)
    corners = F.array(*[F.struct((F.col("y0") + dy).cast("int").alias("y"), (F.col("x0") + dx).cast("int").alias("x"),
                                 (weight(dy, "ty") * weight(dx, "tx")).alias("w")) for dy, dx in CORNERS])
    return at.select("site_id", "run_time", "grid_id", F.inline(corners))


def wind_trajectories(sites: DataFrame, grid: DataFrame, store: DataFrame, runs: DataFrame) -> DataFrame:
    """The path of the air from each located site in each run: its position every hour and the wind there.

    ``runs`` has the ``run_time`` and ``step_hours`` of the store's rows. A point's wind
    comes from the lowest grid_id that has all four cells around it, by bilinear
    weights; missing corners are left out and the other weights scaled up. Without
    such a grid, or without any corner, u and v are NULL and the path ends there.
    """
    spark = sites.sparkSession
    hours = materialise(runs.groupBy("run_time").agg(F.max("step_hours").alias("last_hour")), "run-hours")
    last = hours.agg(F.max("last_hour")).first()[0]
    id_type = sites.schema["site_id"].dataType.simpleString()
    if last is None:
        return spark.createDataFrame([], SCHEMA.format(id=id_type))
    wind = scratch_dir(spark, "hourly-wind")
    hourly_wind(store, hours).write.mode("overwrite").partitionBy("hour").parquet(wind)
    of_hour = spark.read.schema("run_time timestamp_ntz, grid_id string, cell_id long, u double, v double, hour int").parquet(wind)
    frames = grid_frame(grid).select(F.struct("grid_id", "lat0", "lat1", "lon0", "lon1", "dlat", "dlon").alias("frame"))
    frames = materialise(frames.agg(F.collect_list("frame").alias("frames")), "grid-frames")

    located = sites.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon"))
    # The result has a path for every site and run.
    points = materialise(located.select("site_id", "lat", "lon").crossJoin(hours), "start-points")
    few = 4 * points.count() <= MAX_BROADCAST_ROWS
    small = F.broadcast if few else lambda df: df
    paths = scratch_dir(spark, "trajectories")
    for hour in range(last + 1):
        corners = _corners(points, frames)
        cells = (grid.select("grid_id", "y", "x", "cell_id").join(small(corners), ["grid_id", "y", "x"])
                 .groupBy("site_id", "run_time", "grid_id").agg(F.collect_list(F.struct("cell_id", "w")).alias("cells")).filter(F.size("cells") == len(CORNERS))
                 .groupBy("site_id", "run_time").agg(F.min_by("cells", "grid_id").alias("cells"), F.min("grid_id").alias("grid_id"))
                 .select("site_id", "run_time", "grid_id", F.inline("cells")))
        both = F.col("u").isNotNull() & F.col("v").isNotNull()
        mean = lambda c: F.try_divide(F.sum(F.when(both, F.col("w") * F.col(c))), F.sum(F.when(both, F.col("w")))).alias(c)
        here = (of_hour.filter(F.col("hour") == hour).join(small(cells), ["run_time", "grid_id", "cell_id"])
                .groupBy("site_id", "run_time").agg(mean("u"), mean("v")))
        out = f"{paths}/hour={hour}"
        (points.join(here, ["site_id", "run_time"], "left")
         .select("site_id", "run_time", F.lit(hour).alias("step_hours"), "lat", "lon", "u", "v", "last_hour").write.parquet(out))
        dlat, dlon = wind_displacement("u", "v", "lat")
        points = (spark.read.parquet(out).filter(F.col("u").isNotNull() & (F.col("last_hour") > hour))
                  .select("site_id", "run_time", (F.col("lat") + dlat).alias("lat"), (F.col("lon") + dlon).alias("lon"), "last_hour"))
        if points.isEmpty():
            break
    return spark.read.schema(SCHEMA.format(id=id_type)).parquet(*[f"{paths}/hour={h}" for h in range(hour + 1)])
