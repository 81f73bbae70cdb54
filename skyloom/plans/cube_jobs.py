"""Jobs over the field store: ranges, scaling, colours, pairs, reshaping, slicing and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import cube as K
from ..operators.ingest import STORE_COLUMNS
from ..operators.staging import broadcast_if_small, materialise
from ..session import scratch_dir
from ..sources import store as S
from ..sources.tables import read_table
from .common import STORE_CTES_SQL, store, store_candidates, whole_store, with_ctes

FIELD = K.FIELD
DEFAULT_BASE = "2026-03-14 00:00:00"


def frame_range(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum and maximum of each field, NULL counted as 0."""
    return K.frame_range(whole_store(spark, folder))


def quantize_values(spark: SparkSession, folder: str) -> DataFrame:
    """8-bit level of each cell within its field's range."""
    return K.quantize_values(whole_store(spark, folder)).select(*FIELD, "cell_id", "pixel")


def dequantize_values(spark: SparkSession, folder: str) -> DataFrame:
    """Cells decoded back from their 8-bit levels."""
    return K.dequantize_values(K.quantize_values(whole_store(spark, folder)))


def wind_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Wind speed of each paired u and v cell."""
    return K.wind_speed(store(spark, folder, cluster_by=K.PAIR_KEY))


def kelvin_to_celsius(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature fields in Celsius."""
    return K.kelvin_to_celsius(store(spark, folder))


def wind_displacement(spark: SparkSession, folder: str, dt: float = 3600.0) -> DataFrame:
    """Hourly displacement in degrees carried by the 10 m wind at each cell."""
    return K.wind_displacement(store(spark, folder, cluster_by=K.PAIR_KEY), read_table(spark, folder, "grid_cells"), dt)


def wind_pixel_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Map pixels that the 10 m wind moves a particle in an hour, per cell, step and zoom, to draw wind arrows."""
    return K.wind_pixel_shift(store(spark, folder, cluster_by=K.PAIR_KEY), read_table(spark, folder, "grid_cells"))


def wind_pixel_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 m wind at each cell as a vector in map pixels at zoom 5."""
    return K.wind_pixel_vectors(store(spark, folder, cluster_by=K.PAIR_KEY), read_table(spark, folder, "grid_cells"))


def precip_class(spark: SparkSession, folder: str) -> DataFrame:
    """Precipitation class and display colour of each tp cell."""
    return K.precip_class(store(spark, folder))


def color_ramp(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous ramp colour of each tp cell with a value."""
    return K.color_ramp(store(spark, folder)).drop("value")


def edge_alpha(spark: SparkSession, folder: str) -> DataFrame:
    """Soft edge opacity of each tp cell, multiplied into the ramp opacity."""
    return K.edge_alpha(K.color_ramp(store(spark, folder)))


def clip_bbox(spark: SparkSession, folder: str, box=(-11.0, -9.0, 94.0, 96.0), above: float = 0.0,
              variable: str = "tp") -> DataFrame:
    """Cells of a variable inside a lat/lon box with value above a threshold."""
    cells = broadcast_if_small(materialise(K.cells_in_box(read_table(spark, folder, "grid_cells"), box), "box-cells"))
    return K.clip_bbox(store(spark, folder, cells=cells), cells, box, above, variable)


def slice_cube(spark: SparkSession, folder: str, steps=(), levels=(), cells=()) -> DataFrame:
    """Store rows in the listed steps, levels and cells (empty lists select all)."""
    return K.slice_cube(store(spark, folder), steps, levels, cells)


def positional_time(spark: SparkSession, folder: str, base: str = DEFAULT_BASE) -> DataFrame:
    """Timestamps from each step's position in its run, beside the stated time."""
    return K.positional_time(store(spark, folder), base)


def level_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Whether u and v at 100 m exist per grid and run."""
    return K.level_presence(store(spark, folder))


def melt_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Wide per-cell table of all variables, turned back into long rows with NULLs kept.

    The wide column list is the (small) set of distinct variables and levels,
    read once from the store before the plan is built.
    """
    held = store_candidates(spark, folder).select("variable", "level_type", "level").distinct()
    cols = [(r["variable"], r["level_type"], r["level"]) for r in held.collect()]
    ids = ["run_time", "step_hours", "grid_id", "cell_id"]
    return K.melt(K.wide_cube(store(spark, folder, cluster_by=ids), cols), ids, cols)


def export_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Store rows written to one folder per dataset (level type and step type), read back."""
    path = scratch_dir(spark, "groups")
    in_order = whole_store(spark, folder, in_order_of=["level_type", "step_type", *S.WRITE_KEY])
    S.write_split(K.export_groups(in_order), path, ["dataset"], dealt=True)
    schema = T.StructType(S.STORE_SCHEMA.fields + [T.StructField("dataset", T.StringType())])
    return S.read_split(spark, path, schema)


def export_variable(spark: SparkSession, folder: str, variable: str = "tp") -> DataFrame:
    """The datasets holding a variable, sibling variables included, written one folder per step and read back."""
    path = scratch_dir(spark, f"export-{variable}")
    S.write_split(K.export_variable(store(spark, folder), variable), path, ["step_hours"])
    return S.read_split(spark, path, S.STORE_SCHEMA)


def _store_sql(body: str) -> str:
    return with_ctes(STORE_CTES_SQL, body=body)


_RANGE = """
, rng AS (SELECT run_time, bundle, variable, level_type, level, step_type, step_hours, grid_id,
                 min(coalesce(value, 0)) AS lo, max(coalesce(value, 0)) AS hi FROM store GROUP BY ALL)
"""
_JOIN_RANGE = ("JOIN rng r USING (run_time, bundle, variable, level_type, level, step_type, step_hours, grid_id)")
_PIXEL = ("CAST(floor(CAST(CAST(CAST(coalesce(s.value, 0) - r.lo AS FLOAT) / "
          "CASE WHEN CAST(r.hi - r.lo AS FLOAT) = 0 THEN CAST(1 AS FLOAT) ELSE CAST(r.hi - r.lo AS FLOAT) END "
          "AS FLOAT) * CAST(255 AS FLOAT) AS FLOAT)) AS INTEGER)")
_FIELD_S = "s.run_time, s.bundle, s.variable, s.level_type, s.level, s.step_type, s.step_hours, s.grid_id"

FRAME_RANGE_SQL = _store_sql(_RANGE + "SELECT * FROM rng")

QUANTIZE_VALUES_SQL = _store_sql(_RANGE + f"SELECT {_FIELD_S}, s.cell_id, {_PIXEL} AS pixel FROM store s {_JOIN_RANGE}")

DEQUANTIZE_VALUES_SQL = _store_sql(_RANGE + f"""
SELECT {_FIELD_S}, s.cell_id,
       CAST(r.lo AS DOUBLE) + {_PIXEL} / 255.0 * (CAST(r.hi AS DOUBLE) - CAST(r.lo AS DOUBLE)) AS decoded
FROM store s {_JOIN_RANGE}
""")

_PAIRS = """
, pairs0 AS (
  SELECT run_time, bundle, level_type, level, step_type, step_hours, grid_id, cell_id,
         CASE WHEN variable IN ('u', 'v') THEN 'uv' ELSE 'uv10' END AS pair,
         max(CASE WHEN variable IN ('u', 'u10') THEN value END) AS u,
         max(CASE WHEN variable IN ('v', 'v10') THEN value END) AS v,
         count(*) FILTER (WHERE variable IN ('u', 'u10')) AS nu,
         count(*) FILTER (WHERE variable IN ('v', 'v10')) AS nv
  FROM store WHERE variable IN ('u', 'v', 'u10', 'v10')
  GROUP BY run_time, bundle, level_type, level, step_type, step_hours, grid_id, cell_id, pair),
pairs AS (
  SELECT run_time, bundle, level_type, CASE WHEN pair = 'uv10' THEN 10.0 ELSE level END AS level, step_type,
         step_hours, grid_id, cell_id, pair, u, v, nu, nv FROM pairs0)
"""

WIND_SPEED_SQL = _store_sql(_PAIRS + """
SELECT run_time, bundle, level_type, level, step_hours, grid_id, cell_id,
       sqrt(CAST(u AS DOUBLE) * u + CAST(v AS DOUBLE) * v) AS speed
FROM pairs WHERE nu > 0 AND nv > 0
""")

KELVIN_TO_CELSIUS_SQL = _store_sql("""
SELECT run_time, bundle, variable, level_type, level, step_type, step_hours, grid_id, cell_id,
       CAST(value AS DOUBLE) - 273.15 AS celsius
FROM store WHERE variable IN ('t2m', 'd2m', 't', 'ta')
""")

_DISPLACED = _PAIRS + """
, moved AS (
  SELECT p.*, g.lat, g.lon, greatest(least(g.lat, 85.0511287798), -85.0511287798) AS lat_a,
         greatest(least(g.lat + degrees(CAST(v AS DOUBLE) * 3600.0 / 6371000.0), 85.0511287798), -85.0511287798) AS lat_b,
         degrees(CAST(u AS DOUBLE) * 3600.0 / (6371000.0 * CASE WHEN abs(cos(radians(g.lat))) < 0.001 THEN 0.001
                                                                ELSE cos(radians(g.lat)) END)) AS dlon
  FROM pairs p JOIN grid_cells g ON g.grid_id = p.grid_id AND g.cell_id = p.cell_id
  WHERE p.pair = 'uv10' AND nu > 0 AND nv > 0)
"""

WIND_PIXEL_VECTORS_SQL = _store_sql(_DISPLACED + """
SELECT 5 AS zoom, run_time, bundle, level_type, level, step_type, step_hours, grid_id, cell_id,
       CASE WHEN v IS NOT NULL THEN dlon / 360 * 8192 END AS vx,
       CASE WHEN u IS NOT NULL AND v IS NOT NULL THEN
         (ln(tan(radians(lat_a)) + 1 / cos(radians(lat_a))) - ln(tan(radians(lat_b)) + 1 / cos(radians(lat_b)))) / pi() * 4096 END AS vy
FROM moved
""")

WIND_DISPLACEMENT_SQL = _store_sql(_PAIRS + """
, j AS (SELECT p.*, g.lat, cos(radians(g.lat)) AS c0 FROM pairs p
        JOIN grid_cells g ON g.grid_id = p.grid_id AND g.cell_id = p.cell_id
        WHERE p.pair = 'uv10' AND nu > 0 AND nv > 0)
SELECT run_time, step_hours, grid_id, cell_id,
       degrees(CAST(v AS DOUBLE) * 3600.0 / 6371000.0) AS dlat,
       degrees(CAST(u AS DOUBLE) * 3600.0 / (6371000.0 * CASE WHEN abs(c0) < 0.001 THEN 0.001 ELSE c0 END)) AS dlon
FROM j
""")

PRECIP_CLASS_SQL = _store_sql("""
, t AS (SELECT *, CAST(value AS DOUBLE) AS x FROM store WHERE variable = 'tp')
SELECT run_time, bundle, variable, level_type, level, step_type, step_hours, grid_id, cell_id,
  CASE WHEN x IS NULL OR x <= 0.05 THEN NULL WHEN x < 2 THEN 'light' WHEN x < 10 THEN 'moderate'
       WHEN x < 25 THEN 'heavy' WHEN x < 50 THEN 'intense' ELSE 'extreme' END AS class,
  CASE WHEN x IS NULL OR x <= 0.05 THEN NULL WHEN x < 2 THEN 0 WHEN x < 10 THEN 0 WHEN x < 25 THEN 0
       WHEN x < 50 THEN 150 ELSE 255 END AS r,
  CASE WHEN x IS NULL OR x <= 0.05 THEN NULL WHEN x < 2 THEN 255 WHEN x < 10 THEN 150 WHEN x < 25 THEN 0
       WHEN x < 50 THEN 0 ELSE 0 END AS g,
  CASE WHEN x IS NULL OR x <= 0.05 THEN NULL WHEN x < 2 THEN 255 WHEN x < 10 THEN 255 WHEN x < 25 THEN 255
       WHEN x < 50 THEN 200 ELSE 0 END AS b,
  CASE WHEN x IS NULL OR x <= 0.05 THEN NULL WHEN x < 2 THEN least(0.4 + x / 4, 1.0)
       WHEN x < 10 THEN least(0.6 + x / 20, 1.0) WHEN x < 25 THEN 0.8 ELSE 0.9 END AS alpha
FROM t
""")

# DuckDB statement of the precipitation ramp (same stops as skyloom.functions.colour.RAMP_STOPS).
def ramp_ctes(source: str) -> str:
    """CTEs colouring the rows of ``source`` (which must give ``x``, the clamped value) by the ramp."""
    return """
, stops AS (SELECT * FROM (VALUES
    (0, 0.0, 150, 150, 150, 0.0), (1, 0.01, 180, 180, 180, 0.8), (2, 0.8, 255, 255, 255, 1.0),
    (3, 2.0, 100, 150, 255, 0.7), (4, 25.0, 0, 200, 0, 0.7), (5, 50.8, 255, 255, 0, 0.7),
    (6, 76.2, 255, 128, 0, 0.7), (7, 101.6, 255, 0, 0, 0.7), (8, 152.4, 255, 0, 255, 0.7),
    (9, 203.2, 128, 0, 128, 0.7), (10, 254.0, 255, 255, 255, 0.5)) AS t(i, v, r, g, b, a)),
segs AS (SELECT s0.v AS v0, s1.v AS v1, s0.r AS r0, s1.r AS r1, s0.g AS g0, s1.g AS g1, s0.b AS b0, s1.b AS b1,
                s0.a AS a0, s1.a AS a1 FROM stops s0 JOIN stops s1 ON s1.i = s0.i + 1),
tp AS ({source}),
ramp AS (
  SELECT tp.*, CASE WHEN x <= 0 THEN 150.0 ELSE r0 + (r1 - r0) * (x - v0) / (v1 - v0) END AS r,
         CASE WHEN x <= 0 THEN 150.0 ELSE g0 + (g1 - g0) * (x - v0) / (v1 - v0) END AS g,
         CASE WHEN x <= 0 THEN 150.0 ELSE b0 + (b1 - b0) * (x - v0) / (v1 - v0) END AS b,
         CASE WHEN x <= 0 THEN 0.0 ELSE a0 + (a1 - a0) * (x - v0) / (v1 - v0) END AS a
  FROM tp JOIN segs ON (x > v0 AND x <= v1) OR (x <= 0 AND v0 = 0))
""".replace("{source}", source)


_RAMP = ramp_ctes("SELECT *, least(greatest(CAST(value AS DOUBLE), 0.0), 254.0) AS x FROM store "
                  "WHERE variable = 'tp' AND value IS NOT NULL")


COLOR_RAMP_SQL = _store_sql(_RAMP + """
SELECT run_time, bundle, variable, level_type, level, step_type, step_hours, grid_id, cell_id, r, g, b, a FROM ramp
""")

EDGE_ALPHA_SQL = _store_sql(_RAMP + """
, e AS (SELECT *, least(greatest((x0 - 0.05) / 0.45, 0.0), 1.0) AS t
        FROM (SELECT *, CAST(value AS DOUBLE) AS x0 FROM ramp))
SELECT run_time, bundle, variable, level_type, level, step_type, step_hours, grid_id, cell_id,
       t * t * (3 - 2 * t) AS edge, a * t * t * (3 - 2 * t) AS alpha
FROM e
""")

CLIP_BBOX_SQL = _store_sql("""
SELECT s.grid_id, s.cell_id, s.run_time, s.step_hours, g.lat, g.lon, s.value
FROM store s JOIN grid_cells g ON g.grid_id = s.grid_id AND g.cell_id = s.cell_id
WHERE s.variable = 'tp' AND g.lat BETWEEN -11 AND -9 AND g.lon BETWEEN 94 AND 96 AND s.value > 0
""")

SLICE_CUBE_SQL = _store_sql("SELECT * FROM store")

POSITIONAL_TIME_SQL = _store_sql("""
, d AS (SELECT DISTINCT run_time, step_hours FROM store)
SELECT run_time, step_hours,
       CAST(dense_rank() OVER (PARTITION BY run_time ORDER BY step_hours) - 1 AS INTEGER) AS position,
       TIMESTAMP '2026-03-14 00:00:00' + to_hours(dense_rank() OVER (PARTITION BY run_time ORDER BY step_hours) - 1)
         AS positional_time,
       run_time + to_hours(step_hours) AS stated_time
FROM d
""")

LEVEL_PRESENCE_SQL = _store_sql("""
SELECT grid_id, run_time,
       bool_or(level_type = 'heightAboveGround' AND level = 100 AND variable = 'u') AS has_u,
       bool_or(level_type = 'heightAboveGround' AND level = 100 AND variable = 'v') AS has_v,
       bool_or(level_type = 'heightAboveGround' AND level = 100 AND variable = 'u')
         AND bool_or(level_type = 'heightAboveGround' AND level = 100 AND variable = 'v') AS present
FROM store GROUP BY grid_id, run_time
""")

MELT_WIDE_SQL = _store_sql("""
, w AS (SELECT DISTINCT run_time, step_hours, grid_id, cell_id FROM store),
c AS (SELECT DISTINCT variable, level_type, level FROM store)
SELECT w.run_time, w.step_hours, w.grid_id, w.cell_id, c.variable, c.level_type, c.level, max(s.value) AS value
FROM w CROSS JOIN c
LEFT JOIN store s ON s.run_time = w.run_time AND s.step_hours = w.step_hours AND s.grid_id = w.grid_id
  AND s.cell_id = w.cell_id AND s.variable = c.variable AND s.level_type = c.level_type AND s.level = c.level
GROUP BY ALL
""")

EXPORT_GROUPS_SQL = _store_sql("""
SELECT *, coalesce(level_type, 'unknown') || '_' || coalesce(step_type, 'unknown') AS dataset FROM store
""")

EXPORT_VARIABLE_SQL = _store_sql("""
SELECT s.* FROM store s WHERE EXISTS (
  SELECT 1 FROM store t WHERE t.variable = 'tp' AND t.run_time IS NOT DISTINCT FROM s.run_time
    AND t.bundle IS NOT DISTINCT FROM s.bundle AND t.level_type IS NOT DISTINCT FROM s.level_type
    AND t.step_type IS NOT DISTINCT FROM s.step_type AND t.step_hours IS NOT DISTINCT FROM s.step_hours
    AND t.grid_id IS NOT DISTINCT FROM s.grid_id)
""")
