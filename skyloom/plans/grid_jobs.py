"""Jobs over grid geometry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import grid as G
from ..sources.tables import read_table


def _grid(spark, folder):
    return read_table(spark, folder, "grid_cells")


def grid_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Latitude and longitude axes, width and height of each grid."""
    return G.grid_metadata(_grid(spark, folder))


def grid_orientation(spark: SparkSession, folder: str) -> DataFrame:
    """Storage order of each grid from its first cells."""
    return G.grid_orientation(_grid(spark, folder))


def grid_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Cell spacing and outer bounds of each grid."""
    return G.grid_bounds(_grid(spark, folder))


def cell_extent(spark: SparkSession, folder: str, edge: float = G.DEFAULT_EDGE_DEG) -> DataFrame:
    """Each cell's extent to the next latitude and longitude."""
    return G.cell_extent(_grid(spark, folder), edge)


def raster_index(spark: SparkSession, folder: str) -> DataFrame:
    """Storage row, column and north-up image row of each cell."""
    return G.raster_index(_grid(spark, folder))


def web_mercator(spark: SparkSession, folder: str, zoom: int = 6) -> DataFrame:
    """Web Mercator pixel of each cell and the position recovered from it."""
    return G.web_mercator(_grid(spark, folder), zoom)


GRID_METADATA_SQL = """
SELECT grid_id, 'regular_ll' AS type, CAST(count(DISTINCT lon) AS INTEGER) AS width,
       CAST(count(DISTINCT lat) AS INTEGER) AS height,
       list_reverse(list_sort(list_distinct(list(lat)))) AS lats, list_sort(list_distinct(list(lon))) AS lons
FROM grid_cells GROUP BY grid_id
"""

GRID_ORIENTATION_SQL = """
SELECT grid_id, max(lat) FILTER (WHERE cell_id = 0) = max(lat) FILTER (WHERE cell_id = 1) AS row_major,
       arg_min(lat, cell_id) AS first_lat, arg_max(lat, cell_id) AS last_lat,
       arg_min(lat, cell_id) < arg_max(lat, cell_id) AS south_to_north
FROM grid_cells GROUP BY grid_id
"""

GRID_BOUNDS_SQL = """
WITH g AS (
  SELECT grid_id, min(lat) AS lat0, max(lat) AS lat1, count(DISTINCT lat) AS n_lat,
         min(lon) AS lon0, max(lon) AS lon1, count(DISTINCT lon) AS n_lon FROM grid_cells GROUP BY grid_id),
d AS (SELECT *, (lat1 - lat0) / greatest(n_lat - 1, 1) AS dlat, (lon1 - lon0) / greatest(n_lon - 1, 1) AS dlon FROM g)
SELECT grid_id, dlat, dlon, lat0 - dlat / 2 AS south, lat1 + dlat / 2 AS north, lon0 - dlon / 2 AS west,
       lon1 + dlon / 2 AS east
FROM d
"""

CELL_EXTENT_SQL = """
WITH la AS (SELECT grid_id, lat, lead(lat) OVER (PARTITION BY grid_id ORDER BY lat) AS lat_next
            FROM (SELECT DISTINCT grid_id, lat FROM grid_cells)),
lo AS (SELECT grid_id, lon, lead(lon) OVER (PARTITION BY grid_id ORDER BY lon) AS lon_next
       FROM (SELECT DISTINCT grid_id, lon FROM grid_cells))
SELECT c.grid_id, c.cell_id, c.lat, c.lon, coalesce(la.lat_next, c.lat + 0.027) AS lat_next,
       coalesce(lo.lon_next, c.lon + 0.027) AS lon_next
FROM grid_cells c JOIN la ON la.grid_id = c.grid_id AND la.lat = c.lat
JOIN lo ON lo.grid_id = c.grid_id AND lo.lon = c.lon
"""

RASTER_INDEX_SQL = """
WITH s AS (SELECT grid_id, count(DISTINCT lon) AS width, count(DISTINCT lat) AS height FROM grid_cells GROUP BY 1)
SELECT c.grid_id, c.cell_id, CAST(c.cell_id // s.width AS INTEGER) AS y, CAST(c.cell_id % s.width AS INTEGER) AS x,
       CAST(s.height - 1 - c.cell_id // s.width AS INTEGER) AS image_row
FROM grid_cells c JOIN s USING (grid_id)
"""

WEB_MERCATOR_SQL = """
WITH p AS (
  SELECT grid_id, cell_id, (lon + 180) / 360 * 16384.0 AS px,
         (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 * 16384.0 AS py
  FROM grid_cells)
SELECT grid_id, cell_id, px, py, degrees(atan(sinh(pi() * (1 - 2 * py / 16384.0)))) AS lat_back,
       px / 16384.0 * 360 - 180 AS lon_back
FROM p
"""
