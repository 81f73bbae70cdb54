"""Physical plans: pushdown reaches the scan, dedup is a hash aggregate, no Python in the hot path."""

import os

from pyspark.sql import functions as F

from skyloom.operators.ingest import ingest_forecast_store
from skyloom.operators.points import save_series_store, stored_site_series
from skyloom.plans.common import site_cells
from skyloom.session import scratch_dir
from skyloom.sources.tables import read_table


def plan(df) -> str:
    """The formatted physical plan, with scan metadata (filters, schema) written out in full."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_store_dedup_is_a_hash_aggregate(spark, sf001):
    s = ingest_forecast_store(read_table(spark, sf001, "forecast_files"), read_table(spark, sf001, "grib_messages"),
                              read_table(spark, sf001, "field_values"))
    p = plan(s)
    assert "SortAggregate" not in p
    assert "Python" not in p


def test_point_series_pushes_cells_to_the_scan(spark, sf001):
    path = scratch_dir(spark, "test-plan-store")
    s = ingest_forecast_store(read_table(spark, sf001, "forecast_files"), read_table(spark, sf001, "grib_messages"),
                              read_table(spark, sf001, "field_values"))
    save_series_store(s, path)
    ps = stored_site_series(spark, path, site_cells(spark, sf001))
    p = plan(ps)
    assert "In(cell_id, [" in p
    assert "PartitionFilters: [isnotnull(variable" in p and "(variable" in p


def test_reader_prunes_columns(spark, sf001):
    df = read_table(spark, sf001, "field_values").filter(F.col("level") == 0).select("cell_id")
    p = plan(df)
    assert "ReadSchema: struct<level:double,cell_id:bigint>" in p or "ReadSchema: struct<cell_id:bigint,level:double>" in p
    assert "EqualTo(level,0.0)" in p


def test_upsert_reads_only_touched_partitions(spark):
    import datetime as dt

    from skyloom.operators.reissue import rows_of_partitions
    from skyloom.sources.store import write_store

    run = dt.datetime(2026, 3, 14, 0, 0)
    rows = [(run, "core-v2", v, "surface", 0.0, "accum", 1, "g", 0, 1.0, run, 1) for v in ("tp", "t2m", "gust")]
    schema = ("run_time timestamp_ntz, bundle string, variable string, level_type string, level double, "
              "step_type string, step_hours int, grid_id string, cell_id long, value float, "
              "source_modified timestamp_ntz, message_id long")
    path = scratch_dir(spark, "test-touched")
    write_store(spark.createDataFrame(rows, schema), path)
    touched = spark.createDataFrame([(run, "core-v2", "t2m")], "run_time timestamp_ntz, bundle string, variable string")
    df = rows_of_partitions(spark, path, touched)
    p = plan(df)
    assert "BroadcastHashJoin LeftSemi" in p
    filters = [line for line in p.splitlines() if line.startswith("PartitionFilters:")]
    assert any("(variable" in line and "t2m" in line for line in filters)
    assert [r["variable"] for r in df.collect()] == ["t2m"]
