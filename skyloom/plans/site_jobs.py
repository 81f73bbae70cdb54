"""Site jobs: nearest cells, extracts, wind profiles and temperature checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.physics import distance_km
from ..operators import points as P
from ..operators import site_forecasts as SF
from ..operators.staging import materialise
from ..session import scratch_dir
from ..sources.store import CELL_ORDER, write_csv
from ..sources.tables import read_table
from .common import SITE_CELLS_CTES_SQL, STORE_CTES_SQL, site_cells, site_store, store, store_candidates, whole_store, with_ctes


def nearest_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest grid cell of every located site, with the distance."""
    return site_cells(spark, folder).select("site_id", "grid_id", "cell_id", "d2",
                                            distance_km("d2").alias("distance_km"))


def point_series(spark: SparkSession, folder: str, variable: str = "tp", level_type: str = "surface",
                 level: float = 0.0) -> DataFrame:
    """One variable over all runs and steps at each site's nearest cell."""
    cells = site_cells(spark, folder)
    return P.point_series(store_candidates(spark, folder), cells, variable, level_type, level,
                          site_rows=site_store(spark, folder, cells))


def stored_site_series(spark: SparkSession, folder: str, variable: str = "tp", level_type: str = "surface",
                       level: float = 0.0) -> DataFrame:
    """Save the consolidated store, then answer the series of one variable at every site from the saved copy."""
    path = scratch_dir(spark, "series-store")
    P.save_series_store(store(spark, folder, cluster_by=CELL_ORDER, in_order=True), path, dealt=True)
    return P.stored_site_series(spark, path, site_cells(spark, folder), variable, level_type, level)


def site_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Every bundle, variable and level at each site's nearest cell, in long form."""
    cells = site_cells(spark, folder)
    return P.site_point_extract(site_store(spark, folder, cells), cells)


def save_site_extract(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Write :func:`site_extract` to ``path`` as CSV with a header; return the rows that were written."""
    rows = materialise(site_extract(spark, folder), "site-extract")
    write_csv(rows, path)
    return rows


def site_point_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Every bundle, variable and level at each site's nearest cell, also written as CSV with a header."""
    return save_site_extract(spark, folder, scratch_dir(spark, "site-extract-csv"))


def site_rain_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Start, end and amount of every wet period at each site in the newest forecast."""
    cells = site_cells(spark, folder)
    return SF.site_rain_periods(site_store(spark, folder, cells), cells)


def site_forecast_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which 2 m temperature was forecast for each site and valid time, as known at any past moment."""
    return SF.site_forecast_history(store_candidates(spark, folder), site_cells(spark, folder))


def site_step_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and run, the forecast hours without a value for a series that the run carries elsewhere."""
    cells = site_cells(spark, folder)
    return P.site_step_gaps(whole_store(spark, folder), site_store(spark, folder, cells), cells)


def site_wind_profile(spark: SparkSession, folder: str) -> DataFrame:
    """u, v and speed at 80 m and 100 m per site, run and step."""
    cells = site_cells(spark, folder)
    return P.site_wind_profile(site_store(spark, folder, cells), cells)


def site_t2m_check(spark: SparkSession, folder: str) -> DataFrame:
    """Two-metre temperature at each site in kelvin and Celsius, with a plausibility flag."""
    cells = site_cells(spark, folder)
    return P.site_t2m_check(site_store(spark, folder, cells), cells)


def wind_level_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether 80 m and 100 m winds differ per site and step, and the distance to the cell."""
    cells = site_cells(spark, folder)
    return P.wind_level_check(P.site_wind_profile(site_store(spark, folder, cells), cells), cells)


def level_difference(spark: SparkSession, folder: str) -> DataFrame:
    """u and v difference between consecutive levels of each site's wind profile."""
    return P.level_difference(site_wind_profile(spark, folder))


def site_grid_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which grids contain each site, and whether its nearest cell lies on a grid edge."""
    return P.site_grid_coverage(read_table(spark, folder, "sites"), read_table(spark, folder, "grid_cells"),
                                site_cells(spark, folder))


def extract_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, bundles, variables, time range and steps of each site's extract."""
    return P.extract_summary(site_extract(spark, folder))


def order_result(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of each extract row per site by time, bundle, variable and the rest of the key."""
    return P.order_result(site_extract(spark, folder))


def head_tail(spark: SparkSession, folder: str, head: int = 5, tail: int = 5) -> DataFrame:
    """First and last rows of each site's ordered temperature series."""
    return P.head_tail(site_t2m_check(spark, folder), head=head, tail=tail)


_VT = "run_time + step_hours * INTERVAL 1 HOUR"

NEAREST_CELL_SQL = with_ctes(SITE_CELLS_CTES_SQL, body="""
SELECT site_id, grid_id, cell_id, d2, sqrt(d2) * 111 AS distance_km FROM site_cells
""")

_SERIES_CTES = """
rows_ AS (SELECT * FROM store WHERE variable = 'tp' AND level_type = 'surface' AND level = 0),
present AS (SELECT DISTINCT grid_id, bundle, step_type, run_time, step_hours FROM rows_),
series AS (
  SELECT sc.site_id, p.bundle, p.step_type, p.run_time, p.step_hours,
         p.run_time + p.step_hours * INTERVAL 1 HOUR AS valid_time, r.value
  FROM present p JOIN site_cells sc ON sc.grid_id = p.grid_id
  LEFT JOIN rows_ r ON r.grid_id = p.grid_id AND r.cell_id = sc.cell_id AND r.run_time = p.run_time
    AND r.step_hours = p.step_hours AND r.bundle IS NOT DISTINCT FROM p.bundle
    AND r.step_type IS NOT DISTINCT FROM p.step_type)
"""

POINT_SERIES_SQL = with_ctes(STORE_CTES_SQL, SITE_CELLS_CTES_SQL, _SERIES_CTES, body="""
SELECT site_id, bundle, run_time, step_hours, valid_time, value FROM series
""")

STORED_SITE_SERIES_SQL = with_ctes(STORE_CTES_SQL, SITE_CELLS_CTES_SQL, _SERIES_CTES, body="SELECT * FROM series")

SITE_RAIN_PERIODS_SQL = with_ctes(STORE_CTES_SQL, SITE_CELLS_CTES_SQL, body="""
, tp AS (SELECT sc.site_id, s.run_time, s.step_hours, CAST(s.value AS DOUBLE) AS total
         FROM store s JOIN site_cells sc ON sc.grid_id = s.grid_id AND sc.cell_id = s.cell_id
         WHERE s.variable = 'tp' AND s.bundle = 'core-v2' AND s.level_type = 'surface' AND s.level = 0 AND s.step_type = 'accum'),
amounts AS (SELECT a.site_id, a.run_time, a.run_time + a.step_hours * INTERVAL 1 HOUR AS valid_time,
                   a.total - CASE WHEN a.step_hours = 1 THEN 0 ELSE b.total END AS amount
            FROM tp a LEFT JOIN tp b ON b.site_id = a.site_id AND b.run_time = a.run_time AND b.step_hours = a.step_hours - 1
            WHERE a.step_hours > 0),
newest AS (SELECT site_id, valid_time, amount FROM amounts WHERE amount IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY site_id, valid_time ORDER BY run_time DESC) = 1),
wet AS (SELECT *, valid_time - row_number() OVER (PARTITION BY site_id ORDER BY valid_time) * INTERVAL 1 HOUR AS period
        FROM newest WHERE amount > 0.05)
SELECT site_id, min(valid_time) - INTERVAL 1 HOUR AS starts_at, max(valid_time) AS ends_at, sum(amount) AS total_mm, max(amount) AS peak_mm
FROM wet GROUP BY site_id, period
""")

SITE_STEP_GAPS_SQL = with_ctes(STORE_CTES_SQL, SITE_CELLS_CTES_SQL, body="""
, held AS (SELECT * FROM store WHERE value IS NOT NULL),
carried AS (SELECT DISTINCT run_time, bundle, variable, level_type, level, step_type FROM held),
hours AS (SELECT DISTINCT run_time, step_hours FROM store),
seen AS (SELECT run_time, bundle, variable, level_type, level, step_type, step_hours, list(DISTINCT grid_id) AS grids
         FROM held GROUP BY ALL)
SELECT sc.site_id, c.*, h.step_hours,
       CASE WHEN list_contains(s.grids, sc.grid_id) THEN 'grid' WHEN s.grids IS NOT NULL THEN 'run' ELSE 'none' END AS seen_in
FROM carried c JOIN hours h ON h.run_time = c.run_time CROSS JOIN site_cells sc
LEFT JOIN seen s ON s.run_time = c.run_time AND s.step_hours = h.step_hours AND s.variable = c.variable
  AND s.bundle IS NOT DISTINCT FROM c.bundle AND s.level_type IS NOT DISTINCT FROM c.level_type
  AND s.level IS NOT DISTINCT FROM c.level AND s.step_type IS NOT DISTINCT FROM c.step_type
WHERE NOT EXISTS (SELECT 1 FROM held v WHERE v.grid_id = sc.grid_id AND v.cell_id = sc.cell_id
  AND v.run_time = c.run_time AND v.step_hours = h.step_hours AND v.variable = c.variable
  AND v.bundle IS NOT DISTINCT FROM c.bundle AND v.level_type IS NOT DISTINCT FROM c.level_type
  AND v.level IS NOT DISTINCT FROM c.level AND v.step_type IS NOT DISTINCT FROM c.step_type)
""")

SITE_POINT_EXTRACT_SQL = with_ctes(STORE_CTES_SQL, SITE_CELLS_CTES_SQL, body=f"""
SELECT sc.site_id, {_VT} AS valid_time, s.run_time, s.step_hours, s.bundle, s.variable, s.level_type,
       s.level, s.step_type, s.value
FROM store s JOIN site_cells sc ON sc.grid_id = s.grid_id AND sc.cell_id = s.cell_id
""")

_PROFILE_CTE = f"""
profile AS (
  SELECT sc.site_id, s.run_time, s.step_hours, {_VT} AS valid_time, CAST(s.level AS INTEGER) AS level,
         CAST(max(CASE WHEN variable = 'u' THEN value END) AS DOUBLE) AS u,
         CAST(max(CASE WHEN variable = 'v' THEN value END) AS DOUBLE) AS v
  FROM store s JOIN site_cells sc ON sc.grid_id = s.grid_id AND sc.cell_id = s.cell_id
  WHERE s.bundle = 'core-v2' AND s.level_type = 'heightAboveGround' AND s.level IN (80, 100)
    AND s.variable IN ('u', 'v')
  GROUP BY ALL)
"""

SITE_WIND_PROFILE_SQL = with_ctes(STORE_CTES_SQL, SITE_CELLS_CTES_SQL, _PROFILE_CTE, body="""
SELECT site_id, run_time, step_hours, valid_time, level, u, v, sqrt(u * u + v * v) AS speed FROM profile
""")

SITE_T2M_CHECK_SQL = with_ctes(STORE_CTES_SQL, SITE_CELLS_CTES_SQL, body=f"""
SELECT sc.site_id, s.run_time, s.step_hours, {_VT} AS valid_time, CAST(s.value AS DOUBLE) AS t2m_k,
       CAST(s.value AS DOUBLE) - 273.15 AS t2m_c,
       CASE WHEN s.value IS NULL THEN NULL ELSE CAST(s.value AS DOUBLE) BETWEEN 180 AND 340 END AS plausible
FROM store s JOIN site_cells sc ON sc.grid_id = s.grid_id AND sc.cell_id = s.cell_id
WHERE s.variable = 't2m' AND s.level_type = 'heightAboveGround' AND s.level = 2
""")

WIND_LEVEL_CHECK_SQL = with_ctes(STORE_CTES_SQL, SITE_CELLS_CTES_SQL, _PROFILE_CTE, body="""
SELECT a.site_id, a.run_time, a.step_hours, abs(b.u - a.u) AS du, abs(b.v - a.v) AS dv,
       (abs(b.u - a.u) > 0.001) OR (abs(b.v - a.v) > 0.001) AS "distinct",
       sqrt(sc.d2) * 111 AS distance_km
FROM profile a JOIN profile b ON a.site_id = b.site_id AND a.run_time = b.run_time
  AND a.step_hours = b.step_hours AND a.level = 80 AND b.level = 100
JOIN site_cells sc ON sc.site_id = a.site_id
""")

LEVEL_DIFFERENCE_SQL = with_ctes(STORE_CTES_SQL, SITE_CELLS_CTES_SQL, _PROFILE_CTE, body="""
, d AS (
  SELECT site_id, run_time, step_hours, level,
         lag(level) OVER w AS prev_level, abs(u - lag(u) OVER w) AS du, abs(v - lag(v) OVER w) AS dv
  FROM profile WINDOW w AS (PARTITION BY site_id, run_time, step_hours ORDER BY level))
SELECT site_id, run_time, step_hours, level, prev_level, du, dv, (du > 0.001) OR (dv > 0.001) AS "distinct"
FROM d WHERE prev_level IS NOT NULL
""")

_EXTRACT_CTE = f"""
extract AS (
  SELECT sc.site_id, {_VT} AS valid_time, s.run_time, s.step_hours, s.bundle, s.variable, s.level_type,
         s.level, s.step_type, s.value
  FROM store s JOIN site_cells sc ON sc.grid_id = s.grid_id AND sc.cell_id = s.cell_id)
"""

EXTRACT_SUMMARY_SQL = with_ctes(STORE_CTES_SQL, SITE_CELLS_CTES_SQL, _EXTRACT_CTE, body="""
SELECT site_id, count(*) AS rows, list_sort(list_distinct(list(bundle))) AS bundles,
       list_sort(list_distinct(list(variable))) AS variables, min(valid_time) AS first_time,
       max(valid_time) AS last_time, count(DISTINCT step_hours) AS steps
FROM extract GROUP BY site_id
""")

ORDER_RESULT_SQL = with_ctes(STORE_CTES_SQL, SITE_CELLS_CTES_SQL, _EXTRACT_CTE, body="""
SELECT site_id, run_time, step_hours, bundle, variable, level_type, level, step_type,
       CAST(row_number() OVER (PARTITION BY site_id ORDER BY valid_time, bundle, variable, level_type,
                               level, step_type, run_time) AS INTEGER) AS rank
FROM extract
""")

HEAD_TAIL_SQL = with_ctes(STORE_CTES_SQL, SITE_CELLS_CTES_SQL, body=f"""
, t AS (
  SELECT sc.site_id, s.run_time, s.step_hours, CAST(s.value AS DOUBLE) AS t2m_k,
         row_number() OVER (PARTITION BY sc.site_id ORDER BY {_VT}, s.run_time) AS position,
         count(*) OVER (PARTITION BY sc.site_id) AS n
  FROM store s JOIN site_cells sc ON sc.grid_id = s.grid_id AND sc.cell_id = s.cell_id
  WHERE s.variable = 't2m' AND s.level_type = 'heightAboveGround' AND s.level = 2)
SELECT site_id, run_time, step_hours, CAST(position AS INTEGER) AS position,
       CASE WHEN position <= 5 THEN 'head' ELSE 'tail' END AS "end", t2m_k
FROM t WHERE position <= 5 OR position > n - 5
""")


SITE_GRID_COVERAGE_SQL = with_ctes(SITE_CELLS_CTES_SQL, body="""
, boxes AS (SELECT grid_id, min(lat) AS lat0, max(lat) AS lat1, min(lon) AS lon0, max(lon) AS lon1,
                   max(y) AS ymax, max(x) AS xmax FROM grid_cells GROUP BY grid_id),
inside AS (SELECT s.site_id, list_sort(list(DISTINCT b.grid_id)) AS grids
           FROM sites s JOIN boxes b ON s.lat BETWEEN b.lat0 AND b.lat1 AND s.lon BETWEEN b.lon0 AND b.lon1
           GROUP BY s.site_id)
SELECT sc.site_id, coalesce(i.grids, []::VARCHAR[]) AS grids, sc.grid_id, sc.cell_id,
       (g.y = 0 OR g.y = b.ymax OR g.x = 0 OR g.x = b.xmax) AS on_edge, i.grids IS NULL AS outside,
       sqrt(sc.d2) * 111 AS distance_km
FROM site_cells sc JOIN grid_cells g ON g.grid_id = sc.grid_id AND g.cell_id = sc.cell_id
JOIN boxes b ON b.grid_id = sc.grid_id LEFT JOIN inside i ON i.site_id = sc.site_id
""")
