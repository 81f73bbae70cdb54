"""Jobs over the landing area, the message index, listings and logs (metadata only)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import forecast_hour as hour_of
from ..functions.timefn import epoch_seconds, valid_time as vt
from ..operators import audit as A
from ..operators import catalog as C
from ..sources.tables import read_table
from .common import STORE_CTES_SQL, store, with_ctes


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def file_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Landed forecast files with size, time and parsed run, bundle and hour."""
    return C.file_catalog(_t(spark, folder, "forecast_files"))


def message_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of landed files with keys and whether each fits inside its file."""
    return C.message_catalog(_t(spark, folder, "forecast_files"), _t(spark, folder, "grib_messages"))


def forecast_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast hour of every listed path, 999 when the name has none."""
    return _t(spark, folder, "forecast_files").select("path").distinct().select(
        "path", hour_of("path").alias("hour"))


def filter_bundle(spark: SparkSession, folder: str, bundle: str = "thunderstorm") -> DataFrame:
    """Listing rows whose path contains a bundle name."""
    return C.filter_bundle(_t(spark, folder, "forecast_files"), bundle)


def first_per_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """The file that defines each bundle's layout: its first '.grib2' path."""
    return C.first_per_bundle(_t(spark, folder, "forecast_files"))


def order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of landed files by forecast hour, then path."""
    return C.order_files(_t(spark, folder, "forecast_files"))


def storage_footprint(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes, file counts and share per stored folder."""
    return C.storage_footprint(_t(spark, folder, "forecast_files"))


def frame_index(spark: SparkSession, folder: str) -> DataFrame:
    """Frame positions of core-v2 files per run and region, with and without failed files."""
    return C.frame_index(_t(spark, folder, "forecast_files"), _t(spark, folder, "grib_messages"))


def field_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Datasets (bundle, level type, step type) with their variables and levels, numbered."""
    return C.field_groups(_t(spark, folder, "grib_messages"))


def store_name(spark: SparkSession, folder: str) -> DataFrame:
    """Store folder name of each dataset and the bundle read back from it."""
    return C.store_names(C.field_groups(_t(spark, folder, "grib_messages")))


def variable_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Each bundle's variables with names, units, levels, steps and message counts."""
    return C.variable_catalog(_t(spark, folder, "grib_messages"))


def level_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Variables present at more than one level."""
    return C.level_inventory(_t(spark, folder, "grib_messages"))


def unknown_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Unnamed parameters by numeric key, with counts and their agreed names."""
    return C.unknown_parameters(_t(spark, folder, "grib_messages"))


def rename_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Agreed variable name of every message."""
    return C.rename_parameters(_t(spark, folder, "grib_messages"))


def distinct_variables(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct variable names of the store and their count."""
    return C.distinct_variables(store(spark, folder))


def filter_keys(spark: SparkSession, folder: str, type_of_level=None, level=None, step_type=None,
                short_name=None) -> DataFrame:
    """Messages passing the given key tests (none given: every message)."""
    return C.filter_keys(_t(spark, folder, "grib_messages"), type_of_level, level, step_type, short_name)


def filter_fallback(spark: SparkSession, folder: str, mode: str = "scalar") -> DataFrame:
    """Per file, the messages of the first filter tier that matches."""
    return C.filter_fallback(_t(spark, folder, "grib_messages"), mode)


def pick_variable(spark: SparkSession, folder: str, preferred: str = "tp") -> DataFrame:
    """The variable a frame export uses in each file."""
    return C.pick_variable(_t(spark, folder, "grib_messages"), preferred)


def resolve_uv(spark: SparkSession, folder: str) -> DataFrame:
    """The u and v wind messages of each file, on a shared level."""
    return C.resolve_uv(_t(spark, folder, "grib_messages"))


def schema_drift_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Message signatures that first appear after the baseline file of a grid and bundle."""
    return C.schema_drift(_t(spark, folder, "forecast_files"), _t(spark, folder, "grib_messages"))


def signature_except(spark: SparkSession, folder: str, a: str | None = None, b: str | None = None) -> DataFrame:
    """Signatures of file ``a`` missing from file ``b``.

    Without arguments, ``a`` is the last indexed path and ``b`` the first, so the
    job answers what the newest file carries that the oldest does not.
    """
    m = _t(spark, folder, "grib_messages")
    if a is None or b is None:
        ends = m.agg(F.min("path").alias("first"), F.max("path").alias("last"))
        a_col, b_col = ends.select("last").scalar(), ends.select("first").scalar()
        sa = m.filter(F.col("path") == a_col).select(*C.SIGNATURE)
        sb = m.filter(F.col("path") == b_col).select(*C.SIGNATURE)
        return sa.subtract(sb)
    return C.signature_except(m, a, b)


def plan_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Listed files to download, and landed files that still need an index."""
    return A.plan_downloads(_t(spark, folder, "remote_listing"), _t(spark, folder, "forecast_files"))


def union_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct file names over all bundle listings."""
    return A.union_listings(_t(spark, folder, "remote_listing"))


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every forecast file from listing and download log to landing area and index, with where it got stuck."""
    return A.delivery_audit(*(_t(spark, folder, t) for t in ("remote_listing", "fetch_log", "forecast_files", "grib_messages")))


def fetch_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts, files and latest outcomes per download status."""
    return A.fetch_status_counts(_t(spark, folder, "fetch_log"))


def stage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, total and mean seconds per ingest stage, largest total first."""
    return A.stage_summary(_t(spark, folder, "stage_log"))


def null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the decoded cell table."""
    return A.null_audit(_t(spark, folder, "field_values"))


def valid_time(spark: SparkSession, folder: str) -> DataFrame:
    """Valid time of each run and step, and as epoch seconds."""
    d = _t(spark, folder, "field_values").select("run_time", "step_hours").distinct()
    return d.select("run_time", "step_hours", vt().alias("valid_time"),
                    epoch_seconds(vt()).alias("epoch_s"))


def timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly timeline of the forecast span with labels and midnight positions."""
    span = _t(spark, folder, "field_values").agg(F.min(vt()).alias("s"), F.max(vt()).alias("e"))
    t = span.select("s", "e", F.explode(F.sequence("s", "e", F.expr("INTERVAL 1 HOUR"))).alias("t"))
    total = F.timestamp_diff("SECOND", F.col("s"), F.col("e"))
    pct = F.when(total == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * F.timestamp_diff("SECOND", F.col("s"), F.col("t")) / total)
    return t.select("t", F.date_format("t", "yyyy-MM-dd HH:00").alias("label"),
                    (F.hour("t") == 0).alias("is_midnight"), pct.alias("pct"))


def concat_steps(spark: SparkSession, folder: str) -> DataFrame:
    """All decoded rows of every message stacked along step, repeats kept."""
    from ..operators.cube import concat_steps as stack
    return stack(_t(spark, folder, "field_values"))


def fill_missing(spark: SparkSession, folder: str, fill: float = 0.0) -> DataFrame:
    """Decoded cells with missing values replaced by a fill value."""
    from ..functions.physics import fill_missing as fm
    return _t(spark, folder, "field_values").select("message_id", "cell_id",
                                                   fm("value", fill).alias("value_filled"))


# ---- DuckDB statements -------------------------------------------------------------------------

_BASE = "regexp_extract(path, '([^/]*)$', 1)"
_PART = "string_split(" + _BASE + ", '.')[{}]"
_HOUR = ("CASE WHEN instr({b}, '.f') > 0 AND regexp_matches(substr({b}, instr({b}, '.f') + 2, 3), '^[0-9]{{3}}$') "
         "THEN CAST(substr({b}, instr({b}, '.f') + 2, 3) AS INTEGER) ELSE 999 END").format(b=_BASE)
_RUN = ("CASE WHEN regexp_matches({p2}, '^[0-9]{{8}}$') AND regexp_matches({p3}, '^t[0-9]{{2}}z$') "
        "THEN try_strptime({p2} || substr({p3}, 2, 2), '%Y%m%d%H') END").format(p2=_PART.format(2), p3=_PART.format(3))
_BUNDLE = _PART.format(5)
_LANDED = ("landed AS (SELECT path, max(length) AS length, max(modification_time) AS modification_time "
           "FROM forecast_files WHERE path LIKE '%.grib2' GROUP BY path)")

FILE_CATALOG_SQL = with_ctes(_LANDED, body=f"""
SELECT path, length, modification_time, {_RUN} AS run_time, {_BUNDLE} AS bundle, {_HOUR} AS hour FROM landed
""")

MESSAGE_CATALOG_SQL = with_ctes(_LANDED, body=f"""
SELECT m.message_id, m.path, m.message_no, m."offset", m.length,
       string_split(regexp_extract(m.path, '([^/]*)$', 1), '.')[5] AS bundle,
       {_HOUR.replace('path', 'm.path')} AS hour,
       m.short_name, m.type_of_level, m.level, m.step_type, m.grid_id,
       m."offset" + m.length <= l.length AS complete
FROM grib_messages m JOIN landed l ON l.path = m.path
""")

FORECAST_HOUR_SQL = f"SELECT DISTINCT path, {_HOUR} AS hour FROM forecast_files"

FILTER_BUNDLE_SQL = "SELECT path, modification_time, length FROM forecast_files WHERE contains(path, 'thunderstorm')"

FIRST_PER_BUNDLE_SQL = with_ctes(_LANDED, body=f"""
SELECT {_BUNDLE} AS bundle, min(path) AS first_path, count(*) AS files FROM landed
WHERE {_BUNDLE} IS NOT NULL GROUP BY 1
""")

ORDER_FILES_SQL = with_ctes(_LANDED, body=f"""
SELECT path, {_HOUR} AS hour, CAST(row_number() OVER (ORDER BY {_HOUR}, path) AS INTEGER) AS rank FROM landed
""")

STORAGE_FOOTPRINT_SQL = """
WITH p AS (SELECT path, max(length) AS length FROM forecast_files GROUP BY path),
s AS (SELECT CASE WHEN instr(path, '/') > 0
                  THEN left(path, length(path) - length(regexp_extract(path, '([^/]*)$', 1)) - 1)
                  ELSE '' END AS store, length FROM p)
SELECT store, count(*) AS files, CAST(sum(length) AS BIGINT) AS bytes,
       sum(length) / (SELECT sum(length) FROM p) AS share
FROM s GROUP BY store
"""

FRAME_INDEX_SQL = with_ctes(STORE_CTES_SQL, body=f"""
, f AS (
  SELECT l.path, {_HOUR.replace('path', 'l.path')} AS hour,
         {_RUN.replace('path', 'l.path')} AS run_time, {_PART.format(6).replace('path', 'l.path')} AS region,
         (e.path IS NULL OR e.max_end > l.length) AS failed
  FROM landed l LEFT JOIN extent e ON e.path = l.path
  WHERE {_BUNDLE.replace('path', 'l.path')} = 'core-v2')
SELECT path, hour,
       CAST(row_number() OVER (PARTITION BY run_time, region ORDER BY hour, path) - 1 AS INTEGER) AS gap_index,
       CASE WHEN NOT failed THEN CAST(row_number() OVER (PARTITION BY run_time, region, failed
                                                         ORDER BY hour, path) - 1 AS INTEGER) END AS dense_index,
       failed
FROM f
""")

_GROUPS = f"""
groups AS (
  SELECT {_BUNDLE} AS bundle, type_of_level, step_type,
         list_sort(list_distinct(list(short_name))) AS variables,
         list_sort(list_distinct(list(level))) AS levels
  FROM grib_messages GROUP BY ALL),
numbered AS (
  SELECT bundle, type_of_level, step_type,
         CAST(row_number() OVER (PARTITION BY bundle ORDER BY type_of_level NULLS FIRST,
                                 step_type NULLS FIRST) - 1 AS INTEGER) AS group_no,
         variables, levels
  FROM groups)
"""

FIELD_GROUPS_SQL = with_ctes(_GROUPS, body="SELECT * FROM numbered")

STORE_NAME_SQL = with_ctes(_GROUPS, body="""
, n AS (SELECT bundle, type_of_level, step_type,
               coalesce(bundle, 'unknown') || '_dataset_' || CAST(group_no AS VARCHAR) || '_'
               || coalesce(type_of_level, 'unknown') || '_' || coalesce(step_type, 'unknown') || '.zarr' AS name
        FROM numbered)
SELECT bundle, type_of_level, step_type, name,
       CASE WHEN instr(name, '_') > 0 THEN split_part(name, '_', 1) ELSE 'unknown' END AS bundle_of
FROM n
""")

VARIABLE_CATALOG_SQL = f"""
SELECT {_BUNDLE} AS bundle, short_name,
       list_sort(list_distinct(list(name) FILTER (WHERE name IS NOT NULL))) AS names,
       list_sort(list_distinct(list(units) FILTER (WHERE units IS NOT NULL))) AS units,
       list_sort(list_distinct(list(level))) AS levels,
       count(DISTINCT {_HOUR}) AS steps, count(*) AS messages
FROM grib_messages GROUP BY ALL
"""

LEVEL_INVENTORY_SQL = f"""
SELECT {_BUNDLE} AS bundle, short_name, type_of_level, list_sort(list_distinct(list(level))) AS levels
FROM grib_messages GROUP BY ALL HAVING count(DISTINCT level) > 1
"""

UNKNOWN_PARAMETERS_SQL = """
SELECT discipline, category, number, type_of_level, step_type, count(*) AS messages,
       count(DISTINCT path) AS files,
       CASE WHEN discipline = 0 AND category = 1 AND number = 29 THEN 'total_snowfall'
            WHEN discipline = 0 AND category = 1 AND number = 233 THEN 'snow_liquid_ratio' END AS known_as
FROM grib_messages
WHERE lower(trim(short_name)) = 'unknown' OR lower(trim(name)) = 'unknown'
GROUP BY ALL
"""

RENAME_PARAMETERS_SQL = """
SELECT message_id, short_name,
  CASE WHEN discipline = 0 AND category = 1 AND number = 29 THEN 'total_snowfall'
       WHEN discipline = 0 AND category = 1 AND number = 233 THEN 'snow_liquid_ratio'
       WHEN lower(short_name) = 'gust' THEN 'windgust'
       WHEN lower(short_name) = '2t' THEN 't2m'
       WHEN lower(short_name) = '10u' THEN 'u10'
       WHEN lower(short_name) = '10v' THEN 'v10'
       WHEN lower(short_name) = '2d' THEN 'd2m'
       WHEN lower(short_name) = '2r' THEN 'r2'
       ELSE lower(short_name) END AS variable
FROM grib_messages
"""

DISTINCT_VARIABLES_SQL = with_ctes(STORE_CTES_SQL, body="""
SELECT list_sort(list(variable)) AS variables, count(*) AS n FROM (SELECT DISTINCT variable FROM store)
""")

FILTER_KEYS_SQL = "SELECT message_id, path, short_name, type_of_level, level, step_type FROM grib_messages"

FILTER_FALLBACK_SQL = """
WITH t AS (
  SELECT *, CASE WHEN step_type = 'accum' THEN 1 WHEN step_type = 'instant' THEN 2 ELSE 3 END AS tier
  FROM grib_messages),
b AS (SELECT path, min(tier) AS best FROM t GROUP BY path)
SELECT t.message_id, t.path, t.short_name, t.type_of_level, t.level, t.step_type, CAST(b.best AS INTEGER) AS tier
FROM t JOIN b ON b.path = t.path
WHERE (b.best = 1 AND t.step_type = 'accum') OR (b.best = 2 AND t.step_type = 'instant') OR b.best = 3
"""

PICK_VARIABLE_SQL = """
SELECT path, short_name AS chosen, message_id FROM (
  SELECT *, CASE WHEN short_name = 'tp' THEN 0 WHEN lower(short_name) <> 'unknown' THEN 1 ELSE 2 END AS p
  FROM grib_messages)
QUALIFY row_number() OVER (PARTITION BY path ORDER BY p, CASE WHEN p < 2 THEN message_no ELSE -message_no END) = 1
"""

RESOLVE_UV_SQL = """
WITH n AS (SELECT *, lower(trim(short_name)) AS sn FROM grib_messages),
u AS (
  SELECT path, message_id, type_of_level, level FROM n
  WHERE sn IN ('u10', '10u', 'u', 'u-component_of_wind', 'ugrd') OR (sn LIKE 'u%' AND sn <> 'unknown')
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY
    CASE WHEN sn IN ('u10', '10u', 'u', 'u-component_of_wind', 'ugrd') THEN 0 ELSE 1 END,
    CASE WHEN sn IN ('u10', '10u', 'u', 'u-component_of_wind', 'ugrd') THEN -message_no ELSE message_no END) = 1),
v AS (
  SELECT path, message_id, type_of_level, level FROM n
  WHERE sn IN ('v10', '10v', 'v', 'v-component_of_wind', 'vgrd') OR (sn LIKE 'v%' AND sn <> 'unknown')
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY
    CASE WHEN sn IN ('v10', '10v', 'v', 'v-component_of_wind', 'vgrd') THEN 0 ELSE 1 END,
    CASE WHEN sn IN ('v10', '10v', 'v', 'v-component_of_wind', 'vgrd') THEN -message_no ELSE message_no END) = 1)
SELECT u.path, u.message_id AS u_message_id, v.message_id AS v_message_id, u.type_of_level, u.level
FROM u JOIN v ON u.path = v.path
WHERE u.type_of_level IS NOT DISTINCT FROM v.type_of_level AND u.level IS NOT DISTINCT FROM v.level
"""

SCHEMA_DRIFT_AUDIT_SQL = with_ctes(_LANDED, body=f"""
, m AS (SELECT g.grid_id, {_BUNDLE.replace('path', 'g.path')} AS bundle, g.path, g.short_name, g.type_of_level,
               g.step_type
        FROM grib_messages g JOIN landed l ON l.path = g.path),
base AS (SELECT grid_id, bundle, min(path) AS b FROM m GROUP BY ALL),
first AS (SELECT grid_id, bundle, short_name, type_of_level, step_type, min(path) AS first_path FROM m GROUP BY ALL)
SELECT f.grid_id, f.bundle, f.short_name, f.type_of_level, f.step_type, f.first_path
FROM first f JOIN base ON base.grid_id IS NOT DISTINCT FROM f.grid_id AND base.bundle IS NOT DISTINCT FROM f.bundle
WHERE f.first_path <> base.b
""")

SIGNATURE_EXCEPT_SQL = """
SELECT short_name, type_of_level, step_type FROM grib_messages WHERE path = (SELECT max(path) FROM grib_messages)
EXCEPT
SELECT short_name, type_of_level, step_type FROM grib_messages WHERE path = (SELECT min(path) FROM grib_messages)
"""

PLAN_DOWNLOADS_SQL = """
WITH names AS (SELECT filename, list_sort(list_distinct(list(bundle))) AS bundles FROM remote_listing GROUP BY 1),
b AS (SELECT DISTINCT regexp_extract(path, '([^/]*)$', 1) AS base FROM forecast_files WHERE instr(path, '/') > 0),
j AS (
  SELECT n.filename, n.bundles,
         EXISTS (SELECT 1 FROM b WHERE b.base = n.filename) AS landed,
         EXISTS (SELECT 1 FROM b WHERE b.base = n.filename || '.idx') AS indexed
  FROM names n)
SELECT filename, CASE WHEN NOT landed THEN 'download' ELSE 'index' END AS action, bundles
FROM j WHERE NOT landed OR NOT indexed
"""

UNION_LISTINGS_SQL = """
SELECT filename, list_sort(list_distinct(list(bundle))) AS bundles, count(*) AS calls, min(listed_at) AS first_listed
FROM remote_listing GROUP BY filename
"""

FETCH_STATUS_COUNTS_SQL = """
WITH latest AS (
  SELECT filename, status FROM fetch_log
  QUALIFY row_number() OVER (PARTITION BY filename ORDER BY attempted_at DESC, attempt_id DESC) = 1),
l AS (SELECT status, count(*) AS latest_files FROM latest GROUP BY status),
p AS (SELECT status, count(*) AS attempts, count(DISTINCT filename) AS files FROM fetch_log GROUP BY status)
SELECT p.status, p.attempts, p.files, coalesce(l.latest_files, 0) AS latest_files
FROM p LEFT JOIN l ON l.status = p.status
"""

STAGE_SUMMARY_SQL = """
WITH s AS (
  SELECT lower(trim(stage)) AS stage, count(*) AS n, sum(seconds) AS total_s, avg(seconds) AS mean_s
  FROM stage_log GROUP BY 1)
SELECT stage, n, total_s, mean_s,
       CAST(row_number() OVER (ORDER BY total_s DESC NULLS LAST, stage) AS INTEGER) AS rank
FROM s
"""

NULL_AUDIT_SQL = """
WITH c AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE message_id IS NULL) AS message_id,
         count(*) FILTER (WHERE run_time IS NULL) AS run_time,
         count(*) FILTER (WHERE step_hours IS NULL) AS step_hours,
         count(*) FILTER (WHERE short_name IS NULL) AS short_name,
         count(*) FILTER (WHERE type_of_level IS NULL) AS type_of_level,
         count(*) FILTER (WHERE level IS NULL OR isnan(level)) AS level,
         count(*) FILTER (WHERE grid_id IS NULL) AS grid_id,
         count(*) FILTER (WHERE cell_id IS NULL) AS cell_id,
         count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS value
  FROM field_values)
SELECT column_name, rows, missing, missing > 0 AS any_missing
FROM c UNPIVOT INCLUDE NULLS (missing FOR column_name IN
  (message_id, run_time, step_hours, short_name, type_of_level, level, grid_id, cell_id, value))
"""

VALID_TIME_SQL = """
SELECT DISTINCT run_time, step_hours, run_time + to_hours(step_hours) AS valid_time,
       CAST(epoch(run_time + to_hours(step_hours)) AS BIGINT) AS epoch_s
FROM field_values
"""

TIMELINE_SQL = """
WITH s AS (SELECT min(run_time + to_hours(step_hours)) AS s, max(run_time + to_hours(step_hours)) AS e
           FROM field_values),
t AS (SELECT s, e, unnest(generate_series(s, e, INTERVAL 1 HOUR)) AS t FROM s)
SELECT t, strftime(t, '%Y-%m-%d %H:00') AS label, hour(t) = 0 AS is_midnight,
       CASE WHEN e = s THEN 0.0 ELSE 100.0 * epoch(t - s) / epoch(e - s) END AS pct
FROM t
"""

CONCAT_STEPS_SQL = """
SELECT message_id, run_time, step_hours, short_name, type_of_level, level, grid_id, cell_id, value FROM field_values
"""

FILL_MISSING_SQL = """
SELECT message_id, cell_id,
       CASE WHEN value IS NULL OR isnan(value) THEN CAST(0 AS FLOAT) ELSE value END AS value_filled
FROM field_values
"""

DELIVERY_AUDIT_SQL = with_ctes(STORE_CTES_SQL, body="""
, copies AS (SELECT regexp_extract(l.path, '([^/]*)$', 1) AS filename, coalesce(e.max_end <= l.length, false) AS good,
                    coalesce(e.max_end > l.length, false) AS cut
             FROM landed l LEFT JOIN extent e ON e.path = l.path),
names AS (SELECT filename FROM remote_listing UNION SELECT filename FROM fetch_log UNION SELECT filename FROM copies),
last AS (SELECT filename, status FROM fetch_log
         QUALIFY row_number() OVER (PARTITION BY filename ORDER BY attempted_at DESC, attempt_id DESC) = 1)
SELECT n.filename, n.filename IN (SELECT filename FROM remote_listing) AS listed, t.status AS last_status,
       CASE WHEN c.good THEN 'ready' WHEN c.cut THEN 'truncated' WHEN c.good IS NOT NULL THEN 'no_messages'
            WHEN t.status IS NULL THEN 'not_tried' WHEN t.status = 'failed' THEN 'failed' ELSE 'lost' END AS state
FROM names n LEFT JOIN last t ON t.filename = n.filename
LEFT JOIN (SELECT filename, bool_or(good) AS good, bool_or(cut) AS cut FROM copies GROUP BY filename) c ON c.filename = n.filename
""")
