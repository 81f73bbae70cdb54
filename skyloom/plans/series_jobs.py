"""Series jobs: precipitation increments from accumulations and daily site summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cube as K
from ..operators import points as P
from .common import SITE_CELLS_CTES_SQL, STORE_CTES_SQL, site_cells, site_store, store, with_ctes


def tp_hourly_increments(spark: SparkSession, folder: str) -> DataFrame:
    """Precipitation added per step at every cell, from the accumulated tp, with its hourly rate."""
    return K.hourly_increments(store(spark, folder), "tp")


def site_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per site, run and day: 2 m temperature range, precipitation total and strongest 10 m wind."""
    cells = site_cells(spark, folder)
    return P.site_daily_summary(site_store(spark, folder, cells), cells)


# ---- DuckDB statements -------------------------------------------------------------------------

TP_HOURLY_INCREMENTS_SQL = with_ctes(STORE_CTES_SQL, body="""
, s AS (SELECT *, lag(step_hours) OVER w AS prev_step, lag(value) OVER w AS prev_value FROM store
        WHERE variable = 'tp'
        WINDOW w AS (PARTITION BY run_time, bundle, level_type, level, step_type, grid_id, cell_id ORDER BY step_hours)),
i AS (SELECT *, CAST(step_hours - coalesce(prev_step, 0) AS INTEGER) AS hours,
             CASE WHEN prev_step IS NULL THEN CAST(value AS DOUBLE)
                  ELSE CAST(value AS DOUBLE) - CAST(prev_value AS DOUBLE) END AS increment FROM s)
SELECT run_time, bundle, grid_id, cell_id, step_hours, prev_step, hours, increment,
       CASE WHEN hours > 0 THEN increment / hours END AS rate, increment < 0 AS decreasing
FROM i
""")

SITE_DAILY_SUMMARY_SQL = with_ctes(STORE_CTES_SQL, SITE_CELLS_CTES_SQL, body="""
, sv AS (SELECT c.site_id, s.* FROM store s JOIN site_cells c USING (grid_id, cell_id)
         WHERE (s.variable = 't2m' AND s.level_type = 'heightAboveGround' AND s.level = 2)
            OR s.variable IN ('tp', 'u10', 'v10')),
st AS (SELECT site_id, run_time, step_hours,
              CAST(max(CASE WHEN variable = 't2m' THEN value END) AS DOUBLE) AS t2m,
              CAST(max(CASE WHEN variable = 'tp' THEN value END) AS DOUBLE) AS tp,
              bool_or(variable = 'tp') AS has_tp,
              CAST(max(CASE WHEN variable = 'u10' THEN value END) AS DOUBLE) AS u,
              CAST(max(CASE WHEN variable = 'v10' THEN value END) AS DOUBLE) AS v
       FROM sv GROUP BY ALL),
per AS (SELECT site_id, run_time, step_hours,
               CAST(run_time + to_hours(step_hours) AS DATE) AS day, t2m,
               CASE WHEN has_tp THEN coalesce(tp - lag(tp) OVER w,
                    CASE WHEN lag(step_hours) OVER w IS NULL THEN tp END) END AS precip,
               sqrt(u * u + v * v) AS wind
        FROM st WINDOW w AS (PARTITION BY site_id, run_time, has_tp ORDER BY step_hours))
SELECT site_id, run_time, day, min(t2m - 273.15) AS t2m_min_c, max(t2m - 273.15) AS t2m_max_c,
       sum(precip) AS precip_mm, max(wind) AS wind_max, count(*) AS steps
FROM per GROUP BY site_id, run_time, day
""")
