"""Jobs over all runs of the store: the seamless newest forecast, changes between runs, rain events and trajectories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import events as E
from ..operators import runs as R
from ..operators.ingest import named_series
from ..operators.trajectories import wind_trajectories as wind_paths
from ..sources.tables import read_table
from .common import STORE_CTES_SQL, series_store, store, store_candidates, with_ctes


def latest_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """For each valid time, the newest run's value, older runs filling its gaps."""
    rows, fields = series_store(spark, folder)
    return named_series(R.latest_forecast(rows), fields)


def run_to_run_change(spark: SparkSession, folder: str) -> DataFrame:
    """How far each run's forecast moved from the run before it, per field, grid and valid time."""
    return R.run_to_run_change(*series_store(spark, folder))


def rain_events(spark: SparkSession, folder: str) -> DataFrame:
    """Rain events of every run as connected areas over space and time."""
    return E.rain_events(store(spark, folder, cluster_by=R.CLUSTER), read_table(spark, folder, "grid_cells"))


def wind_trajectories(spark: SparkSession, folder: str) -> DataFrame:
    """The path of the air from each site with the 10 m wind, hour by hour through each run."""
    return wind_paths(read_table(spark, folder, "sites"), read_table(spark, folder, "grid_cells"), store(spark, folder), store_candidates(spark, folder))


# ---- DuckDB statements -------------------------------------------------------------------------

LATEST_FORECAST_SQL = with_ctes(STORE_CTES_SQL, body="""
SELECT bundle, variable, level_type, level, step_type, grid_id, cell_id,
       run_time + step_hours * INTERVAL 1 HOUR AS valid_time, run_time, step_hours, value
FROM store
QUALIFY row_number() OVER (PARTITION BY bundle, variable, level_type, level, step_type, grid_id, cell_id,
                                        run_time + step_hours * INTERVAL 1 HOUR
                           ORDER BY value IS NULL, run_time DESC) = 1
""")

_AMOUNTS_CTES = """
amounts AS (
  SELECT s.*, s.run_time + s.step_hours * INTERVAL 1 HOUR AS valid_time,
         CASE WHEN s.step_type IS DISTINCT FROM 'accum' THEN CAST(s.value AS DOUBLE)
              WHEN s.step_hours = 1 THEN CAST(s.value AS DOUBLE)
              WHEN s.step_hours > 1 THEN CAST(s.value AS DOUBLE) - CAST(b.value AS DOUBLE) END AS amount
  FROM store s LEFT JOIN store b ON s.step_type = 'accum' AND b.run_time = s.run_time
    AND b.step_hours = s.step_hours - 1 AND b.grid_id = s.grid_id AND b.cell_id = s.cell_id AND b.variable = s.variable
    AND b.bundle IS NOT DISTINCT FROM s.bundle AND b.level_type IS NOT DISTINCT FROM s.level_type
    AND b.level IS NOT DISTINCT FROM s.level AND b.step_type = s.step_type)
"""

RUN_TO_RUN_CHANGE_SQL = with_ctes(STORE_CTES_SQL, _AMOUNTS_CTES, body="""
, runs AS (SELECT run_time, lag(run_time) OVER (ORDER BY run_time) AS before FROM (SELECT DISTINCT run_time FROM store)),
pairs AS (
  SELECT n.*, n.amount - o.amount AS change
  FROM amounts n JOIN runs r ON r.run_time = n.run_time JOIN amounts o ON o.run_time = r.before
    AND o.valid_time = n.valid_time AND o.grid_id = n.grid_id AND o.cell_id = n.cell_id AND o.variable = n.variable
    AND o.bundle IS NOT DISTINCT FROM n.bundle AND o.level_type IS NOT DISTINCT FROM n.level_type
    AND o.level IS NOT DISTINCT FROM n.level AND o.step_type IS NOT DISTINCT FROM n.step_type
  WHERE n.amount IS NOT NULL AND o.amount IS NOT NULL)
SELECT run_time, bundle, variable, level_type, level, step_type, valid_time, grid_id, count(*) AS cells,
       avg(change) AS bias, sqrt(avg(change * change)) AS rmse, max(abs(change)) AS max_change
FROM pairs GROUP BY ALL
""")
