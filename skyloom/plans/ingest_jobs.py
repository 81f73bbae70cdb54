"""Ingest jobs: the field store, the files it rejects and how completely it covers each grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import audit as A
from ..operators.ingest import STORE_COLUMNS, quarantine
from ..session import scratch_dir
from ..sources.store import read_store
from ..sources.tables import read_table
from .common import STORE_CTES_SQL, save_store, store, with_ctes


def save_forecast_store(spark: SparkSession, folder: str, path: str) -> None:
    """Write the field store to ``path/store`` and the rejected files with their reasons to ``path/quarantine``."""
    save_store(spark, folder, f"{path}/store")
    ingest_quarantine(spark, folder).write.mode("overwrite").parquet(f"{path}/quarantine")


def ingest_forecast_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write the field store and the list of rejected files to a fresh folder, and return the store's rows.

    The store holds one row per field key, grid and cell.
    """
    path = scratch_dir(spark, "forecast-store")
    save_forecast_store(spark, folder, path)
    return read_store(spark, f"{path}/store").select(*STORE_COLUMNS)


def store_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, grid and field: steps held and cells missing against the full grid, and missing values."""
    return A.store_coverage(store(spark, folder), read_table(spark, folder, "grid_cells"))


def ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files that ingest rejects ('truncated' or 'no_messages')."""
    return quarantine(read_table(spark, folder, "forecast_files"), read_table(spark, folder, "grib_messages"))


INGEST_FORECAST_STORE_SQL = with_ctes(STORE_CTES_SQL, body="SELECT * FROM store")

INGEST_QUARANTINE_SQL = with_ctes(STORE_CTES_SQL, body="""
SELECT l.path,
       CASE WHEN e.max_end > l.length THEN 'truncated' ELSE 'no_messages' END AS reason
FROM landed l LEFT JOIN extent e ON e.path = l.path
WHERE e.path IS NULL OR e.max_end > l.length
""")

STORE_COVERAGE_SQL = with_ctes(STORE_CTES_SQL, body="""
, per_step AS (SELECT run_time, bundle, variable, level_type, level, step_type, grid_id, step_hours,
                      count(*) AS n, count(*) FILTER (WHERE value IS NULL) AS nulls
               FROM store GROUP BY ALL),
per_field AS (SELECT run_time, bundle, variable, level_type, level, step_type, grid_id,
                     count(*) AS steps, min(step_hours) AS first_step, max(step_hours) AS last_step,
                     CAST(sum(n) AS BIGINT) AS rows, CAST(sum(nulls) AS BIGINT) AS null_values
              FROM per_step GROUP BY ALL),
sizes AS (SELECT grid_id, count(*) AS grid_cells FROM grid_cells GROUP BY grid_id)
SELECT f.run_time, f.bundle, f.variable, f.level_type, f.level, f.step_type, f.grid_id, f.steps, f.first_step,
       f.last_step, f.rows, s.grid_cells, f.steps * s.grid_cells - f.rows AS missing_cells, f.null_values
FROM per_field f LEFT JOIN sizes s USING (grid_id)
""")
