"""Grid geometry: axes, orientation, bounds, cell extents, raster indices and map projection.

Each grid is summarised by small per-grid aggregates (axis values, counts,
ranges); per-cell results join those summaries back on grid_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import physics
from .staging import broadcast_if_small, materialise

GRID_TYPE = "regular_ll"
DEFAULT_EDGE_DEG = 0.027


def grid_metadata(grid: DataFrame) -> DataFrame:
    """Per grid: latitudes descending, longitudes ascending, width and height."""
    g = grid.groupBy("grid_id").agg(F.sort_array(F.collect_set("lat"), asc=False).alias("lats"),
                                    F.sort_array(F.collect_set("lon")).alias("lons"))
    return g.select("grid_id", F.lit(GRID_TYPE).alias("type"), F.size("lons").alias("width"),
                    F.size("lats").alias("height"), "lats", "lons")


def grid_shape(grid: DataFrame) -> DataFrame:
    """Per grid: width (distinct longitudes) and height (distinct latitudes)."""
    return grid.groupBy("grid_id").agg(F.countDistinct("lon").cast("int").alias("width"),
                                       F.countDistinct("lat").cast("int").alias("height"))


def staged_grid_shape(grid: DataFrame) -> DataFrame:
    """:func:`grid_shape` written once to the scratch folder, broadcast when counted small.

    One row per grid: joining it to cell rows then streams the cells through a
    broadcast hash join instead of shuffling them.
    """
    return broadcast_if_small(materialise(grid_shape(grid), "grid-shape"))


def grid_orientation(grid: DataFrame) -> DataFrame:
    """Row-major test from cells 0 and 1, and the latitudes of the first and last cell."""
    g = grid.groupBy("grid_id").agg(
        F.max(F.when(F.col("cell_id") == 0, F.col("lat"))).alias("lat0"),
        F.max(F.when(F.col("cell_id") == 1, F.col("lat"))).alias("lat1"),
        F.min_by("lat", "cell_id").alias("first_lat"),
        F.max_by("lat", "cell_id").alias("last_lat"))
    return g.select("grid_id", (F.col("lat0") == F.col("lat1")).alias("row_major"), "first_lat", "last_lat",
                    (F.col("first_lat") < F.col("last_lat")).alias("south_to_north"))


def grid_bounds(grid: DataFrame) -> DataFrame:
    """Cell spacing per axis and outer bounds half a cell beyond the outermost centres."""
    g = grid.groupBy("grid_id").agg(
        F.min("lat").alias("lat0"), F.max("lat").alias("lat1"), F.countDistinct("lat").alias("n_lat"),
        F.min("lon").alias("lon0"), F.max("lon").alias("lon1"), F.countDistinct("lon").alias("n_lon"))
    dlat = (F.col("lat1") - F.col("lat0")) / F.greatest(F.col("n_lat") - 1, F.lit(1))
    dlon = (F.col("lon1") - F.col("lon0")) / F.greatest(F.col("n_lon") - 1, F.lit(1))
    g = g.select("*", dlat.alias("dlat"), dlon.alias("dlon"))
    return g.select("grid_id", "dlat", "dlon",
                    (F.col("lat0") - F.col("dlat") / 2).alias("south"),
                    (F.col("lat1") + F.col("dlat") / 2).alias("north"),
                    (F.col("lon0") - F.col("dlon") / 2).alias("west"),
                    (F.col("lon1") + F.col("dlon") / 2).alias("east"))


def _next_on_axis(grid: DataFrame, coord: str) -> DataFrame:
    axis = grid.select("grid_id", coord).distinct()
    w = Window.partitionBy("grid_id").orderBy(coord)
    return axis.select("grid_id", coord, F.lead(coord).over(w).alias(f"{coord}_next"))


def cell_extent(grid: DataFrame, edge: float = DEFAULT_EDGE_DEG) -> DataFrame:
    """Each cell reaches to the next latitude and longitude of its grid, or ``edge`` beyond the last."""
    j = (grid.select("grid_id", "cell_id", "lat", "lon")
         .join(_next_on_axis(grid, "lat"), ["grid_id", "lat"])
         .join(_next_on_axis(grid, "lon"), ["grid_id", "lon"]))
    return j.select("grid_id", "cell_id", "lat", "lon",
                    F.coalesce("lat_next", F.col("lat") + edge).alias("lat_next"),
                    F.coalesce("lon_next", F.col("lon") + edge).alias("lon_next"))


def raster_index(grid: DataFrame) -> DataFrame:
    """Storage row and column of each flat cell index, and its north-up image row."""
    j = grid.select("grid_id", "cell_id").join(grid_shape(grid), "grid_id")
    y = F.floor(F.col("cell_id") / F.col("width")).cast("int")
    x = F.pmod(F.col("cell_id"), F.col("width")).cast("int")
    return j.select("grid_id", "cell_id", y.alias("y"), x.alias("x"),
                    (F.col("height") - 1 - y).cast("int").alias("image_row"))


def web_mercator(grid: DataFrame, zoom: int = 6) -> DataFrame:
    """Web Mercator pixel of each cell at ``zoom``, and the position recovered from it."""
    px, py = physics.mercator_pixels("lat", "lon", F.lit(zoom))
    g = grid.select("grid_id", "cell_id", px.alias("px"), py.alias("py"))
    lat_b, lon_b = physics.mercator_inverse("px", "py", F.lit(zoom))
    return g.select("grid_id", "cell_id", "px", "py", lat_b.alias("lat_back"), lon_b.alias("lon_back"))
