"""Fixed schemas of the landed tables and lazy readers for them.

Reading with an explicit schema keeps timestamps without zone whatever the
session zone is, avoids a schema-inference pass over many files and lets
Parquet push filters and prune columns at the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "forecast_files": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", TS),
        T.StructField("length", T.LongType()),
    ]),
    "grib_messages": T.StructType([
        T.StructField("message_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("message_no", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("units", T.StringType()),
        T.StructField("discipline", T.IntegerType()),
        T.StructField("category", T.IntegerType()),
        T.StructField("number", T.IntegerType()),
        T.StructField("type_of_level", T.StringType()),
        T.StructField("level", T.DoubleType()),
        T.StructField("step_type", T.StringType()),
        T.StructField("step_range", T.StringType()),
        T.StructField("grid_id", T.StringType()),
        T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    ]),
    "field_values": T.StructType([
        T.StructField("message_id", T.LongType()),
        T.StructField("run_time", TS),
        T.StructField("step_hours", T.IntegerType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("type_of_level", T.StringType()),
        T.StructField("level", T.DoubleType()),
        T.StructField("grid_id", T.StringType()),
        T.StructField("cell_id", T.LongType()),
        T.StructField("value", T.FloatType()),
    ]),
    "grid_cells": T.StructType([
        T.StructField("grid_id", T.StringType()),
        T.StructField("cell_id", T.LongType()),
        T.StructField("y", T.IntegerType()),
        T.StructField("x", T.IntegerType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]),
    "sites": T.StructType([
        T.StructField("site_id", T.LongType()),
        T.StructField("site_name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("kind", T.StringType()),
        T.StructField("elevation_m", T.DoubleType()),
    ]),
    "map_probes": T.StructType([
        T.StructField("probe_id", T.LongType()),
        T.StructField("requested_at", TS),
        T.StructField("grid_id", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("zoom", T.IntegerType()),
    ]),
    "remote_listing": T.StructType([
        T.StructField("listing_id", T.LongType()),
        T.StructField("bundle", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("listed_at", TS),
    ]),
    "fetch_log": T.StructType([
        T.StructField("attempt_id", T.LongType()),
        T.StructField("filename", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("attempted_at", TS),
    ]),
    "stage_log": T.StructType([
        T.StructField("log_id", T.LongType()),
        T.StructField("job_id", T.LongType()),
        T.StructField("stage", T.StringType()),
        T.StructField("started_at", TS),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("worker", T.StringType()),
    ]),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the landed tables of one folder."""

    spark: SparkSession
    folder: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)


def tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)
