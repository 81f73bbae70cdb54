"""Map jobs: probe lookups, nearest axis cells, bilinear sampling, lattices and smoothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import colour
from ..functions.timefn import valid_time
from ..operators import areas as AR
from ..operators import gaps as G
from ..operators import interp as I
from ..operators import nearest as N
from ..operators.cube import FIELD
from ..operators.staging import materialise
from ..session import scratch_dir
from ..sources.store import read_store, write_store
from ..sources.tables import read_table
from .common import STORE_CTES_SQL, save_store, store, whole_store, with_ctes

DEFAULT_RUN = "2026-03-14 00:00:00"
DEFAULT_STEP = 6
DEFAULT_TOL = 0.05
DEFAULT_RADIUS = 0.1


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def nearest_by_axis(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and grid: nearest latitude row and longitude column, and their cell."""
    return N.nearest_by_axis(_t(spark, folder, "sites"), _t(spark, folder, "grid_cells")).select(
        "site_id", "grid_id", "y", "x", "cell_id")


def _field_at(s: DataFrame, variable: str, level_type: str, level: float, run: str, step: int) -> DataFrame:
    return s.filter((F.col("variable") == variable) & (F.col("level_type") == level_type)
                    & (F.col("level") == level) & (F.col("run_time") == F.lit(run).cast("timestamp_ntz"))
                    & (F.col("step_hours") == step))


def probe_values_within_tolerance(probes: DataFrame, grid: DataFrame, field: DataFrame, tol: float) -> DataFrame:
    """Per probe with a grid: the cell from nearest axes (ties north and west) and its value within ``tol``."""
    nb = N.nearest_by_axis(probes, grid, key="probe_id", per_point_grid=True, north_west_ties=True)
    ok = (F.col("lat_gap") < tol) & (F.col("lon_gap") < tol)
    cand = nb.select("probe_id", "grid_id", F.when(ok, F.col("cell_id")).alias("cell_id"))
    vals = field.select("grid_id", "cell_id", "value")
    p = probes.filter(F.col("grid_id").isNotNull()).select("probe_id", "grid_id")
    return (p.join(cand, ["probe_id", "grid_id"], "left")
            .join(vals, ["grid_id", "cell_id"], "left")
            .select("probe_id", "grid_id", "cell_id", "value"))


def nearest_within_tolerance(spark: SparkSession, folder: str, variable: str = "tp", level_type: str = "surface",
                             level: float = 0.0, run: str = DEFAULT_RUN, step: int = DEFAULT_STEP,
                             tol: float = DEFAULT_TOL) -> DataFrame:
    """Value of a field at each map probe from the nearest axes, only within a tolerance."""
    field = _field_at(store(spark, folder), variable, level_type, level, run, step)
    return probe_values_within_tolerance(_t(spark, folder, "map_probes"), _t(spark, folder, "grid_cells"),
                                         field, tol)


def nearest_within_radius(spark: SparkSession, folder: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """For each probe, the nearest site strictly within a radius."""
    return N.nearest_within_radius(_t(spark, folder, "map_probes"), _t(spark, folder, "sites"), radius)


def _wind_values(s: DataFrame, keys: list[str]) -> DataFrame:
    w = s.filter(F.col("variable").isin("u10", "v10"))
    return w.groupBy(*keys, "grid_id", "cell_id").agg(
        F.max(F.when(F.col("variable") == "u10", F.col("value"))).alias("u"),
        F.max(F.when(F.col("variable") == "v10", F.col("value"))).alias("v"))


def bilinear_sample(spark: SparkSession, folder: str, run: str = DEFAULT_RUN, step: int = DEFAULT_STEP) -> DataFrame:
    """u and v wind at each probe by bilinear interpolation of the four surrounding cells."""
    s = store(spark, folder).filter((F.col("run_time") == F.lit(run).cast("timestamp_ntz"))
                                    & (F.col("step_hours") == step))
    probes = _t(spark, folder, "map_probes").filter(F.col("grid_id").isNotNull())
    grid = _t(spark, folder, "grid_cells")
    corners = I.bilinear_corners(probes.select("probe_id", "grid_id", "lat", "lon"), grid, ["probe_id"])
    vals = _wind_values(s, []).select("grid_id", "cell_id", "u", "v")
    sums = I.bilinear(corners, vals, ["probe_id"], [], ["u", "v"])
    return probes.select("probe_id").join(sums, "probe_id", "left").select("probe_id", "u", "v")


def resample_lattice(spark: SparkSession, folder: str, variable: str = "tp", level_type: str = "surface",
                     level: float = 0.0, spacing: float = 0.1) -> DataFrame:
    """A field resampled onto a regular lattice per grid, for every run and step."""
    s = store(spark, folder).filter((F.col("variable") == variable) & (F.col("level_type") == level_type)
                                    & (F.col("level") == level))
    vals = s.select("run_time", "step_hours", "grid_id", "cell_id", "value")
    r = I.resample(vals, _t(spark, folder, "grid_cells"), spacing, ["run_time", "step_hours"], ["value"])
    return r.select("grid_id", "i", "j", "lat", "lon", "run_time", "step_hours", "value")


def rain_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Precipitation as map polygons of one class each, also written as one GeoJSON file per run, grid and step."""
    areas = materialise(AR.rain_areas(store(spark, folder, cluster_by=AR.FIELD), _t(spark, folder, "grid_cells")), "rain-areas")
    AR.write_feature_collections(areas, scratch_dir(spark, "rain-geojson"))
    return areas.drop("colour")


def interpolate_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """The missing cells of every field, filled from their surroundings; a filled copy of the store is written beside it."""
    path = scratch_dir(spark, "filled-store")
    save_store(spark, folder, f"{path}/store")
    rows = read_store(spark, f"{path}/store")
    gaps = materialise(G.interpolate_gaps(rows, _t(spark, folder, "grid_cells")), "filled-gaps")
    write_store(G.with_gaps_filled(rows, gaps), f"{path}/filled", dealt=True)
    return gaps


def smooth_field(spark: SparkSession, folder: str) -> DataFrame:
    """Every field smoothed by the 3 x 3 kernel with clamped borders."""
    keys = [k for k in FIELD if k != "grid_id"]
    return (I.smooth(whole_store(spark, folder), _t(spark, folder, "grid_cells"), keys, clustered=True)
            .select(*keys, "grid_id", "cell_id", "smoothed"))


def _available_times(s: DataFrame) -> DataFrame:
    return s.select("run_time", "step_hours").distinct().select("run_time", valid_time().alias("valid_time"))


def nearest_step(spark: SparkSession, folder: str) -> DataFrame:
    """Each probe's requested time snapped to the closest forecast hour of every run."""
    return N.nearest_time(_t(spark, folder, "map_probes"), _available_times(store(spark, folder)))


def probe_forecast_lookup(spark: SparkSession, folder: str, tol: float = DEFAULT_TOL) -> DataFrame:
    """Wind and precipitation for each map probe at the nearest hour of the latest run."""
    # Two small staged tables feed every branch: the run's steps and its wind and rain rows.
    steps = materialise(store(spark, folder).select("run_time", "step_hours").distinct(), "probe-steps")
    latest = steps.agg(F.max("run_time").alias("run_time"))
    times = _available_times(steps.join(latest, "run_time", "left_semi"))
    wanted = F.col("variable").isin("u10", "v10") | (
        (F.col("variable") == "tp") & (F.col("level_type") == "surface") & (F.col("level") == 0.0))
    s = materialise(store(spark, folder).filter(wanted).join(latest, "run_time", "left_semi"), "probe-fields")
    probes = _t(spark, folder, "map_probes").filter(F.col("grid_id").isNotNull())
    grid = _t(spark, folder, "grid_cells")
    snap = N.nearest_time(probes, times).select(
        "probe_id", "run_time", "valid_time",
        F.timestamp_diff("HOUR", F.col("run_time"), F.col("valid_time")).cast("int").alias("step_hours"))
    pts = probes.join(snap, "probe_id").select("probe_id", "grid_id", "lat", "lon", "run_time", "step_hours")
    corners = I.bilinear_corners(pts, grid, ["probe_id", "run_time", "step_hours"])
    wind = _wind_values(s, ["run_time", "step_hours"])
    uv = I.bilinear(corners, wind, ["probe_id"], ["run_time", "step_hours"], ["u", "v"])
    # precipitation: nearest axis cell within tolerance, at each probe's own step
    nb = N.nearest_by_axis(probes, grid, key="probe_id", per_point_grid=True, north_west_ties=True)
    ok = (F.col("lat_gap") < tol) & (F.col("lon_gap") < tol)
    cell = nb.select("probe_id", F.when(ok, F.col("cell_id")).alias("tp_cell"))
    tp = (s.filter((F.col("variable") == "tp")
                   & (F.col("level_type") == "surface") & (F.col("level") == 0.0))
          .select("grid_id", F.col("cell_id").alias("tp_cell"), "step_hours", F.col("value").alias("tp_value")))
    out = (pts.join(snap.select("probe_id", "valid_time"), "probe_id")
           .join(uv.select("probe_id", "u", "v"), "probe_id", "left")
           .join(cell, "probe_id", "left")
           .join(tp, ["grid_id", "tp_cell", "step_hours"], "left"))
    cls = colour.precip_class("tp_value")
    return out.select("probe_id", "valid_time", "step_hours", "u", "v", "tp_value", cls["class"].alias("class"))


# ---- DuckDB statements -------------------------------------------------------------------------

_AXES = """
lat_axis AS (SELECT grid_id, y AS idx, min(lat) AS v FROM grid_cells GROUP BY ALL),
lon_axis AS (SELECT grid_id, x AS idx, min(lon) AS v FROM grid_cells GROUP BY ALL)
"""

NEAREST_BY_AXIS_SQL = with_ctes(_AXES, body="""
, sg AS (SELECT s.site_id, s.lat, s.lon, g.grid_id FROM sites s, (SELECT DISTINCT grid_id FROM grid_cells) g
         WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL),
ny AS (SELECT sg.site_id, sg.grid_id, a.idx AS y FROM sg JOIN lat_axis a ON a.grid_id = sg.grid_id
       QUALIFY row_number() OVER (PARTITION BY sg.site_id, sg.grid_id ORDER BY abs(a.v - sg.lat), a.idx) = 1),
nx AS (SELECT sg.site_id, sg.grid_id, a.idx AS x FROM sg JOIN lon_axis a ON a.grid_id = sg.grid_id
       QUALIFY row_number() OVER (PARTITION BY sg.site_id, sg.grid_id ORDER BY abs(a.v - sg.lon), a.idx) = 1)
SELECT ny.site_id, ny.grid_id, ny.y, nx.x, c.cell_id
FROM ny JOIN nx USING (site_id, grid_id)
LEFT JOIN grid_cells c ON c.grid_id = ny.grid_id AND c.y = ny.y AND c.x = nx.x
""")

_PROBE_AXES = """
, pr AS (SELECT probe_id, grid_id, lat, lon FROM map_probes WHERE grid_id IS NOT NULL),
ny AS (SELECT pr.probe_id, a.idx AS y, abs(a.v - pr.lat) AS gy FROM pr JOIN lat_axis a ON a.grid_id = pr.grid_id
       QUALIFY row_number() OVER (PARTITION BY pr.probe_id ORDER BY abs(a.v - pr.lat), a.v DESC) = 1),
nx AS (SELECT pr.probe_id, a.idx AS x, abs(a.v - pr.lon) AS gx FROM pr JOIN lon_axis a ON a.grid_id = pr.grid_id
       QUALIFY row_number() OVER (PARTITION BY pr.probe_id ORDER BY abs(a.v - pr.lon), a.v) = 1),
pc AS (SELECT pr.probe_id, pr.grid_id, CASE WHEN gy < 0.05 AND gx < 0.05 THEN c.cell_id END AS cell_id
       FROM pr LEFT JOIN ny USING (probe_id) LEFT JOIN nx USING (probe_id)
       LEFT JOIN grid_cells c ON c.grid_id = pr.grid_id AND c.y = ny.y AND c.x = nx.x)
"""

NEAREST_WITHIN_TOLERANCE_SQL = with_ctes(STORE_CTES_SQL, _AXES, body=_PROBE_AXES + """
, f AS (SELECT grid_id, cell_id, value FROM store WHERE variable = 'tp' AND level_type = 'surface' AND level = 0
        AND run_time = TIMESTAMP '2026-03-14 00:00:00' AND step_hours = 6)
SELECT pc.probe_id, pc.grid_id, pc.cell_id, f.value
FROM pc LEFT JOIN f ON f.grid_id = pc.grid_id AND f.cell_id = pc.cell_id
""")

NEAREST_WITHIN_RADIUS_SQL = """
WITH c AS (
  SELECT p.probe_id, s.site_id, sqrt((s.lat - p.lat) ** 2 + (s.lon - p.lon) ** 2) AS distance
  FROM map_probes p JOIN sites s ON s.lat IS NOT NULL AND s.lon IS NOT NULL
  WHERE sqrt((s.lat - p.lat) ** 2 + (s.lon - p.lon) ** 2) < 0.1
  QUALIFY row_number() OVER (PARTITION BY p.probe_id ORDER BY distance, s.site_id) = 1)
SELECT p.probe_id, c.site_id, c.distance FROM map_probes p LEFT JOIN c USING (probe_id)
"""

_FRAME = """
fr AS (SELECT grid_id, min(lat) AS lat0, min(lon) AS lon0,
              (max(lat) - min(lat)) / (count(DISTINCT lat) - 1) AS dlat,
              (max(lon) - min(lon)) / (count(DISTINCT lon) - 1) AS dlon,
              max(lat) AS lat1, max(lon) AS lon1
       FROM grid_cells GROUP BY grid_id)
"""

_CORNERS = """
, pf AS (SELECT p.*, (p.lat - fr.lat0) / fr.dlat AS fy, (p.lon - fr.lon0) / fr.dlon AS fx FROM pts p JOIN fr USING (grid_id)),
pfl AS (SELECT pf.*, floor(fy) AS y0, floor(fx) AS x0, fy - floor(fy) AS ty, fx - floor(fx) AS tx FROM pf),
k AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS t(dy, dx)),
cw AS (SELECT pfl.*, c.cell_id,
              CASE WHEN dy = 0 THEN 1 - ty ELSE ty END * CASE WHEN dx = 0 THEN 1 - tx ELSE tx END AS w
       FROM pfl CROSS JOIN k JOIN grid_cells c ON c.grid_id = pfl.grid_id AND c.y = pfl.y0 + k.dy AND c.x = pfl.x0 + k.dx)
"""

BILINEAR_SAMPLE_SQL = with_ctes(STORE_CTES_SQL, _FRAME, body="""
, pts AS (SELECT probe_id, grid_id, lat, lon FROM map_probes WHERE grid_id IS NOT NULL)
""" + _CORNERS + """
, vals AS (SELECT grid_id, cell_id, max(CASE WHEN variable = 'u10' THEN value END) AS u,
                  max(CASE WHEN variable = 'v10' THEN value END) AS v
           FROM store WHERE variable IN ('u10', 'v10') AND run_time = TIMESTAMP '2026-03-14 00:00:00'
             AND step_hours = 6 GROUP BY ALL),
agg AS (SELECT probe_id, CASE WHEN count(u) = 4 THEN sum(w * u) END AS u, CASE WHEN count(v) = 4 THEN sum(w * v) END AS v
        FROM cw JOIN vals USING (grid_id, cell_id) GROUP BY probe_id)
SELECT p.probe_id, agg.u, agg.v FROM pts p LEFT JOIN agg USING (probe_id)
""")

RESAMPLE_LATTICE_SQL = with_ctes(STORE_CTES_SQL, _FRAME, body="""
, pts AS (SELECT fr.grid_id, i.i, j.j, fr.lat0 + i.i * 0.1 AS lat, fr.lon0 + j.j * 0.1 AS lon
          FROM fr, LATERAL (SELECT unnest(range(0, CAST(floor((fr.lat1 - fr.lat0) / 0.1) AS BIGINT) + 1)) AS i) i,
               LATERAL (SELECT unnest(range(0, CAST(floor((fr.lon1 - fr.lon0) / 0.1) AS BIGINT) + 1)) AS j) j)
""" + _CORNERS + """
, vals AS (SELECT run_time, step_hours, grid_id, cell_id, value FROM store
           WHERE variable = 'tp' AND level_type = 'surface' AND level = 0),
steps AS (SELECT DISTINCT grid_id, run_time, step_hours FROM vals),
agg AS (SELECT grid_id, i, j, run_time, step_hours, CASE WHEN count(value) = 4 THEN sum(w * value) END AS value
        FROM cw JOIN vals USING (grid_id, cell_id) GROUP BY ALL)
SELECT p.grid_id, CAST(p.i AS INTEGER) AS i, CAST(p.j AS INTEGER) AS j, p.lat, p.lon, s.run_time, s.step_hours,
       agg.value
FROM pts p JOIN steps s USING (grid_id)
LEFT JOIN agg ON agg.grid_id = p.grid_id AND agg.i = p.i AND agg.j = p.j AND agg.run_time = s.run_time
  AND agg.step_hours = s.step_hours
""")

SMOOTH_FIELD_SQL = with_ctes(STORE_CTES_SQL, body="""
, ext AS (SELECT grid_id, max(y) AS ymax, max(x) AS xmax FROM grid_cells GROUP BY 1),
s AS (SELECT st.*, g.y, g.x, e.ymax, e.xmax FROM store st JOIN grid_cells g USING (grid_id, cell_id) JOIN ext e USING (grid_id)),
k AS (SELECT * FROM (VALUES (-1, -1, 0.0625), (-1, 0, 0.125), (-1, 1, 0.0625), (0, -1, 0.125), (0, 0, 0.25),
                            (0, 1, 0.125), (1, -1, 0.0625), (1, 0, 0.125), (1, 1, 0.0625)) AS t(dy, dx, w)),
nb AS (SELECT s.run_time, s.bundle, s.variable, s.level_type, s.level, s.step_type, s.step_hours, s.grid_id, s.cell_id,
              k.w, least(greatest(s.y + k.dy, 0), s.ymax) AS ny, least(greatest(s.x + k.dx, 0), s.xmax) AS nx
       FROM s CROSS JOIN k)
SELECT nb.run_time, nb.bundle, nb.variable, nb.level_type, nb.level, nb.step_type, nb.step_hours, nb.grid_id, nb.cell_id,
       sum(nb.w * coalesce(CAST(v.value AS DOUBLE), 0)) AS smoothed
FROM nb LEFT JOIN s v ON v.run_time = nb.run_time AND v.bundle = nb.bundle AND v.variable = nb.variable
  AND v.level_type = nb.level_type AND v.level = nb.level AND v.step_type = nb.step_type
  AND v.step_hours = nb.step_hours AND v.grid_id = nb.grid_id AND v.y = nb.ny AND v.x = nb.nx
GROUP BY ALL
""")

NEAREST_STEP_SQL = with_ctes(STORE_CTES_SQL, body="""
, av AS (SELECT DISTINCT run_time, run_time + to_hours(step_hours) AS valid_time FROM store),
c AS (SELECT p.probe_id, av.run_time, av.valid_time, p.requested_at FROM map_probes p, av
      QUALIFY row_number() OVER (PARTITION BY p.probe_id, av.run_time
                                 ORDER BY abs(epoch_us(p.requested_at) - epoch_us(av.valid_time)), av.valid_time) = 1)
SELECT probe_id, run_time, valid_time,
       CAST(trunc((epoch_us(requested_at) - epoch_us(valid_time)) / 1000000) AS BIGINT) AS gap_seconds
FROM c
""")

PROBE_FORECAST_LOOKUP_SQL = with_ctes(STORE_CTES_SQL, _AXES, _FRAME, body="""
, latest AS (SELECT max(run_time) AS r FROM store),
av AS (SELECT DISTINCT run_time, run_time + to_hours(step_hours) AS valid_time FROM store WHERE run_time = (SELECT r FROM latest)),
snap AS (SELECT p.probe_id, p.grid_id, p.lat, p.lon, av.run_time, av.valid_time,
                CAST(date_diff('hour', av.run_time, av.valid_time) AS INTEGER) AS step_hours
         FROM map_probes p, av WHERE p.grid_id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY p.probe_id
                                    ORDER BY abs(epoch_us(p.requested_at) - epoch_us(av.valid_time)), av.valid_time) = 1),
pts AS (SELECT probe_id, grid_id, lat, lon, step_hours FROM snap)
""" + _CORNERS + """
, vals AS (SELECT grid_id, cell_id, step_hours, max(CASE WHEN variable = 'u10' THEN value END) AS u,
                  max(CASE WHEN variable = 'v10' THEN value END) AS v
           FROM store WHERE variable IN ('u10', 'v10') AND run_time = (SELECT r FROM latest) GROUP BY ALL),
uv AS (SELECT probe_id, CASE WHEN count(u) = 4 THEN sum(w * u) END AS u, CASE WHEN count(v) = 4 THEN sum(w * v) END AS v
       FROM cw JOIN vals USING (grid_id, cell_id, step_hours) GROUP BY probe_id)
""" + _PROBE_AXES.replace(", pr AS", ", pr AS", 1) + """
, tp AS (SELECT grid_id, cell_id, step_hours, value FROM store WHERE run_time = (SELECT r FROM latest)
         AND variable = 'tp' AND level_type = 'surface' AND level = 0),
res AS (SELECT s.probe_id, s.valid_time, s.step_hours, uv.u, uv.v, tp.value AS tp_value
        FROM snap s LEFT JOIN uv USING (probe_id) LEFT JOIN pc USING (probe_id)
        LEFT JOIN tp ON tp.grid_id = s.grid_id AND tp.cell_id = pc.cell_id AND tp.step_hours = s.step_hours)
SELECT probe_id, valid_time, step_hours, u, v, tp_value,
       CASE WHEN tp_value IS NULL OR tp_value <= 0.05 THEN NULL WHEN tp_value < 2 THEN 'light'
            WHEN tp_value < 10 THEN 'moderate' WHEN tp_value < 25 THEN 'heavy' WHEN tp_value < 50 THEN 'intense'
            ELSE 'extreme' END AS class
FROM res
""")
