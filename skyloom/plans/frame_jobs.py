"""Frame jobs: export 8-bit map frames with manifests, read them back, and the viewers' arithmetic on them.

Export writes three things under a fresh scratch folder: the frames as a
Parquet table (the durable copy every later step reads, which also cuts the
lineage back to the ingest), one PGM or PPM image file per frame, and one JSON
manifest per run, grid and variable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import colour, physics
from ..operators import frames as FR
from ..operators import interp as I
from ..operators import rasters as RA
from ..operators import tiles as TI
from ..operators.staging import materialise
from ..session import scratch_dir
from ..sources.files import write_named_files
from ..sources.tables import read_table
from .catalog_jobs import _BASE, _BUNDLE, _HOUR, _PART, _RUN
from .common import STORE_CTES_SQL, store, with_ctes
from .cube_jobs import ramp_ctes
from .map_jobs import _CORNERS, _FRAME

WIND_LATTICE_DEG = 0.2


def build_scalar_frames(spark: SparkSession, folder: str, variable: str = "tp") -> tuple[DataFrame, str]:
    """Export one variable's frames: table, images and manifests. Returns the frames table and its folder.

    A variable with several levels is exported at the lowest level type and level,
    which is read off the finished frames, so the cells are scanned once.
    """
    out = scratch_dir(spark, f"frames-{variable}")
    grid = read_table(spark, folder, "grid_cells")
    positions = FR.frame_positions(read_table(spark, folder, "forecast_files"),
                                   read_table(spark, folder, "grib_messages"))
    values = store(spark, folder, cluster_by=FR.FRAME_KEY).filter(F.col("variable") == variable)
    frames = (FR.scalar_frames(values, grid, positions)
              .withColumn("file", FR.frame_file_name(F.col("variable"), "pgm")))
    frames.write.mode("overwrite").parquet(f"{out}/frames")
    every = spark.read.parquet(f"{out}/frames")
    level = every.agg(F.min(F.struct(*FR.LEVEL)).alias("lowest")).first()["lowest"] or (None, None)
    table = every.filter(F.col("level_type").eqNullSafe(level[0]) & F.col("level").eqNullSafe(level[1])).drop(*FR.LEVEL)
    write_named_files(table.select("file", FR.image_bytes("width", "height", "pixels", 1).alias("image")),
                      f"{out}/images", "file", "image")
    manifest = FR.scalar_manifest(table, grid)
    write_named_files(
        manifest.select(F.format_string("%s_%s_%s.json", "variable", F.date_format("run_time", "yyyyMMddHH"),
                                        "grid_id").alias("name"),
                        F.to_json(F.struct("run_time", "grid_id", "variable", "grid", "frames")).alias("doc")),
        f"{out}/manifests", "name", "doc")
    return table, out


def export_scalar_frames(spark: SparkSession, folder: str, variable: str = "tp") -> DataFrame:
    """Per run, grid and step: an 8-bit north-up image of one variable with its range."""
    table, _ = build_scalar_frames(spark, folder, variable)
    return table.select(*FR.FRAME_KEY, "frame_index", "width", "height", "lo", "hi", "pixels")


def frame_manifest(spark: SparkSession, folder: str, variable: str = "tp") -> DataFrame:
    """The written manifests read back: grid axes and each frame's index, file, range and hour."""
    _, out = build_scalar_frames(spark, folder, variable)
    schema = ("run_time timestamp_ntz, grid_id string, variable string, "
              "grid struct<type:string,width:int,height:int,lats:array<double>,lons:array<double>>, "
              "frames array<struct<index:int,file:string,min:double,max:double,hour:int>>")
    return spark.read.schema(schema).json(f"{out}/manifests")


def read_frames(spark: SparkSession, folder: str, variable: str = "tp") -> DataFrame:
    """Exported frames turned back into approximate cell values."""
    table, _ = build_scalar_frames(spark, folder, variable)
    return FR.read_scalar_frames(table)


def build_wind_frames(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    out = scratch_dir(spark, "frames-wind")
    grid = read_table(spark, folder, "grid_cells")
    frames = (FR.wind_frames(store(spark, folder, cluster_by=FR.WIND_KEY), grid)
              .withColumn("file", FR.frame_file_name("wind", "ppm")))
    frames.write.mode("overwrite").parquet(f"{out}/frames")
    table = spark.read.parquet(f"{out}/frames")
    write_named_files(table.select("file", FR.image_bytes("width", "height", "pixels", 3).alias("image")),
                      f"{out}/images", "file", "image")
    manifest = FR.wind_manifest(table, grid)
    write_named_files(
        manifest.select(F.format_string("wind_%s_%s.json", F.date_format("run_time", "yyyyMMddHH"),
                                        "grid_id").alias("name"),
                        F.to_json(F.struct("run_time", "grid_id", "grid", "frames")).alias("doc")),
        f"{out}/manifests", "name", "doc")
    return table, out


def export_wind_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, grid and step: a three-channel image of 10 m wind, each component on its own range."""
    table, _ = build_wind_frames(spark, folder)
    return table.select(*FR.WIND_KEY, "frame_index", "width", "height", "u_lo", "u_hi", "v_lo", "v_hi", "pixels")


def export_geotiff(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature and precipitation as Cloud-Optimized GeoTIFF files, read back with their overviews."""
    out = scratch_dir(spark, "geotiff")
    of = lambda variable, level_type, level, step_type: ((F.col("variable") == variable) & (F.col("level_type") == level_type)
                                                         & (F.col("level") == level) & (F.col("step_type") == step_type))
    fields = of("t2m", "heightAboveGround", 2.0, "instant") | of("tp", "surface", 0.0, "accum")
    values = store(spark, folder, cluster_by=RA.RASTER_KEY).filter(fields & (F.col("bundle") == "core-v2"))
    files = RA.write_rasters(values, read_table(spark, folder, "grid_cells"), out)
    return RA.read_rasters(spark, out).join(files, "file").select(
        *RA.RASTER_KEY, "overview", "width", "height", "west", "north", "pixel_lon", "pixel_lat", "pixels")


def map_tiles(spark: SparkSession, folder: str, zooms: tuple[int, int] = (4, 7)) -> DataFrame:
    """Precipitation as web map tiles over all grids, each also written as an image filed by run, step, zoom, x and y."""
    rain = ((F.col("bundle") == "core-v2") & (F.col("variable") == "tp") & (F.col("level_type") == "surface")
            & (F.col("level") == 0.0) & (F.col("step_type") == "accum"))
    tiles = materialise(TI.map_tiles(store(spark, folder).filter(rain), read_table(spark, folder, "grid_cells"), zooms), "map-tiles")
    TI.write_tiles(tiles, scratch_dir(spark, "tile-images"))
    return tiles


def rain_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Precipitation frames decoded, smoothed by the 3 x 3 kernel, coloured and faded at the edges."""
    table, _ = build_scalar_frames(spark, folder, "tp")
    decoded = FR.read_scalar_frames(table).select("run_time", "step_hours", "grid_id", "cell_id", "value")
    grid = read_table(spark, folder, "grid_cells")
    sm = I.smooth(decoded, grid, ["run_time", "step_hours"])
    ramp = colour.color_ramp("smoothed")
    edge = colour.edge_alpha("smoothed")
    return sm.select("run_time", "grid_id", "step_hours", "cell_id", "smoothed",
                     ramp["r"].alias("r"), ramp["g"].alias("g"), ramp["b"].alias("b"),
                     (ramp["a"] * edge).alias("a"))


def wind_vector_lattice(spark: SparkSession, folder: str, spacing: float = WIND_LATTICE_DEG) -> DataFrame:
    """Decoded wind frames sampled bilinearly on a coarse lattice, with speed and hourly displacement."""
    table, _ = build_wind_frames(spark, folder)
    decoded = FR.read_wind_frames(table)
    grid = read_table(spark, folder, "grid_cells")
    r = I.resample(decoded, grid, spacing, ["run_time", "step_hours"], ["u", "v"])
    dlat, dlon = physics.wind_displacement("u", "v", "lat")
    return r.select("grid_id", "i", "j", "run_time", "step_hours", "u", "v",
                    physics.wind_speed("u", "v").alias("speed"), dlat.alias("dlat"), dlon.alias("dlon"))


# ---- DuckDB statements -------------------------------------------------------------------------

_NAME_POS = f"""
, names AS (SELECT DISTINCT {_RUN} AS run_time, {_PART.format(6)} AS region, {_BASE} AS name, {_HOUR} AS hour
            FROM landed WHERE {_BUNDLE} = 'core-v2'),
pos AS (SELECT run_time, region, hour,
               CAST(row_number() OVER (PARTITION BY run_time, region ORDER BY hour, name) - 1 AS INTEGER) AS idx
        FROM names),
tiles AS (SELECT DISTINCT {_PART.format(6)} AS region, grid_id FROM grib_messages WHERE {_BUNDLE} = 'core-v2'),
fpos AS (SELECT run_time, grid_id, hour AS step_hours, min(idx) AS frame_index
         FROM pos JOIN tiles USING (region) GROUP BY ALL)
"""

_SHAPE = """
, shp AS (SELECT grid_id, CAST(count(DISTINCT lon) AS INTEGER) AS width,
                 CAST(count(DISTINCT lat) AS INTEGER) AS height FROM grid_cells GROUP BY grid_id)
"""


def _pixel(v: str, lo: str, hi: str) -> str:
    return (f"CAST(floor(CAST(CAST(CAST({v} - {lo} AS FLOAT) / "
            f"CASE WHEN CAST({hi} - {lo} AS FLOAT) = 0 THEN CAST(1 AS FLOAT) ELSE CAST({hi} - {lo} AS FLOAT) END "
            f"AS FLOAT) * CAST(255 AS FLOAT) AS FLOAT)) AS INTEGER)")


_SCALAR_CELLS = _SHAPE + _NAME_POS + f"""
, fk AS (SELECT DISTINCT run_time, grid_id, variable, step_hours FROM store WHERE variable = 'tp'),
cells AS (
  SELECT fk.run_time, fk.grid_id, fk.variable, fk.step_hours, g.cell_id, shp.width, shp.height,
         (shp.height - 1 - g.y) * shp.width + g.x AS pos, coalesce(s.value, CAST(0 AS FLOAT)) AS v
  FROM fk JOIN grid_cells g USING (grid_id) JOIN shp USING (grid_id)
  LEFT JOIN store s ON s.variable = fk.variable AND s.run_time = fk.run_time AND s.grid_id = fk.grid_id
    AND s.step_hours = fk.step_hours AND s.cell_id = g.cell_id),
rng AS (SELECT run_time, grid_id, variable, step_hours, min(v) AS lo, max(v) AS hi FROM cells GROUP BY ALL),
px AS (SELECT c.*, r.lo, r.hi, {_pixel('c.v', 'r.lo', 'r.hi')} AS pixel
       FROM cells c JOIN rng r USING (run_time, grid_id, variable, step_hours))
"""

EXPORT_SCALAR_FRAMES_SQL = with_ctes(STORE_CTES_SQL, body=_SCALAR_CELLS + """
SELECT px.run_time, px.grid_id, px.variable, px.step_hours, fpos.frame_index, px.width, px.height,
       CAST(px.lo AS DOUBLE) AS lo, CAST(px.hi AS DOUBLE) AS hi,
       unhex(string_agg(lpad(to_hex(px.pixel), 2, '0'), '' ORDER BY px.pos)) AS pixels
FROM px LEFT JOIN fpos USING (run_time, grid_id, step_hours)
GROUP BY px.run_time, px.grid_id, px.variable, px.step_hours, fpos.frame_index, px.width, px.height, px.lo, px.hi
""")

_DECODED = _SCALAR_CELLS + """
, decoded AS (SELECT run_time, grid_id, variable, step_hours, cell_id, pixel,
                     CAST(lo AS DOUBLE) + pixel / 255.0 * (CAST(hi AS DOUBLE) - CAST(lo AS DOUBLE)) AS value
              FROM px)
"""

READ_FRAMES_SQL = with_ctes(STORE_CTES_SQL, body=_DECODED + "SELECT * FROM decoded")

FRAME_MANIFEST_SQL = with_ctes(STORE_CTES_SQL, body=_SCALAR_CELLS + """
, fr AS (SELECT DISTINCT px.run_time, px.grid_id, px.variable, px.step_hours, fpos.frame_index,
                CAST(px.lo AS DOUBLE) AS lo, CAST(px.hi AS DOUBLE) AS hi
         FROM px LEFT JOIN fpos USING (run_time, grid_id, step_hours)),
meta AS (SELECT grid_id, {'type': 'regular_ll', 'width': CAST(count(DISTINCT lon) AS INTEGER),
                          'height': CAST(count(DISTINCT lat) AS INTEGER),
                          'lats': list_reverse(list_sort(list_distinct(list(lat)))),
                          'lons': list_sort(list_distinct(list(lon)))} AS grid
         FROM grid_cells GROUP BY grid_id)
SELECT fr.run_time, fr.grid_id, fr.variable, meta.grid,
       list({'index': frame_index,
             'file': variable || '_' || strftime(run_time, '%Y%m%d%H') || '_' || grid_id || '_f'
                     || lpad(CAST(step_hours AS VARCHAR), 3, '0') || '.pgm',
             'min': lo, 'max': hi, 'hour': step_hours} ORDER BY frame_index NULLS FIRST, step_hours) AS frames
FROM fr JOIN meta USING (grid_id)
GROUP BY fr.run_time, fr.grid_id, fr.variable, meta.grid
""")

_SMOOTH_DECODED = _DECODED + """
, ext AS (SELECT grid_id, max(y) AS ymax, max(x) AS xmax FROM grid_cells GROUP BY 1),
dv AS (SELECT d.*, g.y, g.x, e.ymax, e.xmax FROM decoded d JOIN grid_cells g USING (grid_id, cell_id)
       JOIN ext e USING (grid_id)),
k AS (SELECT * FROM (VALUES (-1, -1, 0.0625), (-1, 0, 0.125), (-1, 1, 0.0625), (0, -1, 0.125), (0, 0, 0.25),
                            (0, 1, 0.125), (1, -1, 0.0625), (1, 0, 0.125), (1, 1, 0.0625)) AS t(dy, dx, w)),
nb AS (SELECT dv.run_time, dv.grid_id, dv.step_hours, dv.cell_id, k.w,
              least(greatest(dv.y + k.dy, 0), dv.ymax) AS ny, least(greatest(dv.x + k.dx, 0), dv.xmax) AS nx
       FROM dv CROSS JOIN k),
sm AS (SELECT nb.run_time, nb.grid_id, nb.step_hours, nb.cell_id, sum(nb.w * coalesce(o.value, 0)) AS smoothed
       FROM nb LEFT JOIN dv o ON o.run_time = nb.run_time AND o.grid_id = nb.grid_id
         AND o.step_hours = nb.step_hours AND o.y = nb.ny AND o.x = nb.nx
       GROUP BY ALL)
"""

RAIN_OVERLAY_SQL = with_ctes(STORE_CTES_SQL, body=_SMOOTH_DECODED + ramp_ctes(
    "SELECT *, least(greatest(smoothed, 0.0), 254.0) AS x FROM sm") + """
, e AS (SELECT *, least(greatest((smoothed - 0.05) / 0.45, 0.0), 1.0) AS t FROM ramp)
SELECT run_time, grid_id, step_hours, cell_id, smoothed, r, g, b, a * (t * t * (3 - 2 * t)) AS a FROM e
""")

_WIND_CELLS = _SHAPE + """
, fk AS (SELECT run_time, grid_id, step_hours FROM store WHERE variable IN ('u10', 'v10')
         GROUP BY ALL HAVING bool_or(variable = 'u10') AND bool_or(variable = 'v10')),
cells AS (
  SELECT fk.run_time, fk.grid_id, fk.step_hours, g.cell_id, shp.width, shp.height,
         (shp.height - 1 - g.y) * shp.width + g.x AS pos,
         coalesce(su.value, CAST(0 AS FLOAT)) AS u, coalesce(sv.value, CAST(0 AS FLOAT)) AS v
  FROM fk JOIN grid_cells g USING (grid_id) JOIN shp USING (grid_id)
  LEFT JOIN store su ON su.variable = 'u10' AND su.run_time = fk.run_time AND su.grid_id = fk.grid_id
    AND su.step_hours = fk.step_hours AND su.cell_id = g.cell_id
  LEFT JOIN store sv ON sv.variable = 'v10' AND sv.run_time = fk.run_time AND sv.grid_id = fk.grid_id
    AND sv.step_hours = fk.step_hours AND sv.cell_id = g.cell_id),
rng AS (SELECT run_time, grid_id, step_hours, min(u) AS u_lo, max(u) AS u_hi, min(v) AS v_lo, max(v) AS v_hi
        FROM cells GROUP BY ALL),
px AS (SELECT c.*, r.u_lo, r.u_hi, r.v_lo, r.v_hi,
              """ + _pixel("c.u", "r.u_lo", "r.u_hi") + """ AS pu, """ + _pixel("c.v", "r.v_lo", "r.v_hi") + """ AS pv
       FROM cells c JOIN rng r USING (run_time, grid_id, step_hours))
"""

EXPORT_WIND_FRAMES_SQL = with_ctes(STORE_CTES_SQL, body=_WIND_CELLS + """
SELECT run_time, grid_id, step_hours,
       CAST(row_number() OVER (PARTITION BY run_time, grid_id ORDER BY step_hours) - 1 AS INTEGER) AS frame_index,
       width, height, u_lo, u_hi, v_lo, v_hi, pixels
FROM (SELECT run_time, grid_id, step_hours, width, height, CAST(u_lo AS DOUBLE) AS u_lo, CAST(u_hi AS DOUBLE) AS u_hi,
             CAST(v_lo AS DOUBLE) AS v_lo, CAST(v_hi AS DOUBLE) AS v_hi,
             unhex(string_agg(lpad(to_hex(pu), 2, '0') || lpad(to_hex(pv), 2, '0') || '00', '' ORDER BY pos)) AS pixels
      FROM px GROUP BY ALL)
""")

WIND_VECTOR_LATTICE_SQL = with_ctes(STORE_CTES_SQL, _FRAME, body=_WIND_CELLS + """
, vals AS (SELECT run_time, grid_id, step_hours, cell_id,
                  CAST(u_lo AS DOUBLE) + pu / 255.0 * (CAST(u_hi AS DOUBLE) - CAST(u_lo AS DOUBLE)) AS u,
                  CAST(v_lo AS DOUBLE) + pv / 255.0 * (CAST(v_hi AS DOUBLE) - CAST(v_lo AS DOUBLE)) AS v FROM px),
pts AS (SELECT fr.grid_id, i.i, j.j, fr.lat0 + i.i * 0.2 AS lat, fr.lon0 + j.j * 0.2 AS lon
        FROM fr, LATERAL (SELECT unnest(range(0, CAST(floor((fr.lat1 - fr.lat0) / 0.2) AS BIGINT) + 1)) AS i) i,
             LATERAL (SELECT unnest(range(0, CAST(floor((fr.lon1 - fr.lon0) / 0.2) AS BIGINT) + 1)) AS j) j)
""" + _CORNERS + """
, steps AS (SELECT DISTINCT grid_id, run_time, step_hours FROM vals),
agg AS (SELECT grid_id, i, j, run_time, step_hours,
               CASE WHEN count(u) = 4 THEN sum(w * u) END AS u, CASE WHEN count(v) = 4 THEN sum(w * v) END AS v
        FROM cw JOIN vals USING (grid_id, cell_id) GROUP BY ALL),
res AS (SELECT p.grid_id, CAST(p.i AS INTEGER) AS i, CAST(p.j AS INTEGER) AS j, p.lat, s.run_time, s.step_hours,
               agg.u, agg.v
        FROM pts p JOIN steps s USING (grid_id)
        LEFT JOIN agg ON agg.grid_id = p.grid_id AND agg.i = p.i AND agg.j = p.j AND agg.run_time = s.run_time
          AND agg.step_hours = s.step_hours)
SELECT grid_id, i, j, run_time, step_hours, u, v, sqrt(u * u + v * v) AS speed,
       degrees(v * 3600 / 6371000.0) AS dlat,
       degrees(u * 3600 / (6371000.0 * CASE WHEN abs(cos(radians(lat))) < 0.001 THEN 0.001
                                           ELSE cos(radians(lat)) END)) AS dlon
FROM res
""")
