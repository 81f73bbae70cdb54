"""Inputs shared by many jobs: the field store and each site's nearest cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.ingest import candidate_rows, ingest_forecast_store
from ..operators.ingest import series_store as build_series_store
from ..operators.ingest import whole_store as build_whole_store
from ..operators.nearest import nearest_cell
from ..operators.staging import broadcast_if_small, materialise
from ..sources.store import WRITE_KEY, write_store
from ..sources.tables import read_table


def store(spark: SparkSession, folder: str, keep_provenance: bool = False,
          cells: DataFrame | None = None, cluster_by: list[str] | None = None,
          in_order: bool = False) -> DataFrame:
    """The clean field store built from the landed tables of ``folder``, optionally only at ``cells``."""
    return ingest_forecast_store(read_table(spark, folder, "forecast_files"),
                                 read_table(spark, folder, "grib_messages"),
                                 read_table(spark, folder, "field_values"),
                                 keep_provenance=keep_provenance, cells=cells, cluster_by=cluster_by, in_order=in_order)


def whole_store(spark: SparkSession, folder: str, keep_provenance: bool = False,
                in_order_of: list[str] | None = None) -> DataFrame:
    """The store with the number of each row's ``field``, for jobs that take all of it and work field by field."""
    return build_whole_store(read_table(spark, folder, "forecast_files"), read_table(spark, folder, "grib_messages"),
                             read_table(spark, folder, "field_values"), keep_provenance, in_order_of)


def series_store(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The store with the number of each row's ``series``, for jobs that compare runs or steps cell by cell, and its fields."""
    return build_series_store(read_table(spark, folder, "forecast_files"), read_table(spark, folder, "grib_messages"),
                              read_table(spark, folder, "field_values"))


def save_store(spark: SparkSession, folder: str, path: str, keep_provenance: bool = False) -> None:
    """Build the store of ``folder`` and write it at ``path``, with one shuffle of the cells for both."""
    write_store(whole_store(spark, folder, keep_provenance, in_order_of=WRITE_KEY), path, dealt=True)


def store_candidates(spark: SparkSession, folder: str, with_path: bool = False) -> DataFrame:
    """The store's rows before superseded messages are dropped; enough to tell which keys it holds."""
    return candidate_rows(read_table(spark, folder, "forecast_files"), read_table(spark, folder, "grib_messages"),
                          read_table(spark, folder, "field_values"), with_path=with_path)


def site_store(spark: SparkSession, folder: str, cells: DataFrame) -> DataFrame:
    """The store at the sites' cells only (``cells`` is a small staged table from :func:`site_cells`)."""
    return store(spark, folder, cells=cells)


def site_cells(spark: SparkSession, folder: str) -> DataFrame:
    """site_id, grid_id, cell_id, d2: each located site's nearest grid cell.

    One row per site, written once to the scratch folder and broadcast when
    counted small, so joining it to the store streams the store without a shuffle.
    """
    cells = nearest_cell(read_table(spark, folder, "sites"), read_table(spark, folder, "grid_cells"))
    return broadcast_if_small(materialise(cells, "site-cells"))


# DuckDB statement of the field store, as CTEs to prefix other statements with.
STORE_CTES_SQL = """
landed AS (
  SELECT path, max(length) AS length, max(modification_time) AS modification_time
  FROM forecast_files WHERE path LIKE '%.grib2' GROUP BY path),
extent AS (
  SELECT path, count(*) AS n_messages, max("offset" + length) AS max_end
  FROM grib_messages GROUP BY path),
good_files AS (
  SELECT l.path, l.modification_time FROM landed l JOIN extent e ON e.path = l.path
  WHERE e.max_end <= l.length),
good_messages AS (
  SELECT m.message_id, m.path, m.step_type, m.discipline, m.category, m.number,
         g.modification_time AS source_modified,
         string_split(regexp_extract(m.path, '([^/]*)$', 1), '.')[5] AS bundle
  FROM grib_messages m JOIN good_files g ON g.path = m.path),
candidates AS (
  SELECT v.run_time, m.bundle,
         CASE WHEN m.discipline = 0 AND m.category = 1 AND m.number = 29 THEN 'total_snowfall'
              WHEN m.discipline = 0 AND m.category = 1 AND m.number = 233 THEN 'snow_liquid_ratio'
              WHEN v.short_name = 'gust' THEN 'windgust'
              ELSE v.short_name END AS variable,
         v.type_of_level AS level_type, v.level, m.step_type, v.step_hours, v.grid_id, v.cell_id,
         CASE WHEN isnan(v.value) THEN NULL ELSE v.value END AS value,
         m.source_modified, v.message_id, m.path
  FROM field_values v JOIN good_messages m ON m.message_id = v.message_id),
store AS (
  SELECT run_time, bundle, variable, level_type, level, step_type, step_hours, grid_id, cell_id, value
  FROM candidates
  QUALIFY row_number() OVER (
    PARTITION BY run_time, bundle, variable, level_type, level, step_type, step_hours, grid_id, cell_id
    ORDER BY source_modified DESC, message_id DESC) = 1)
"""

# DuckDB statement of each located site's nearest cell (brute force over all cells).
SITE_CELLS_CTES_SQL = """
site_cells AS (
  SELECT s.site_id, c.grid_id, c.cell_id,
         (c.lat - s.lat) * (c.lat - s.lat) + (c.lon - s.lon) * (c.lon - s.lon) AS d2
  FROM sites s, grid_cells c
  WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY s.site_id ORDER BY d2, c.grid_id, c.cell_id) = 1)
"""


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + body.strip()
