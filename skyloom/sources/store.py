"""The field store on disk: partitioned Parquet, its cell-major copy, and table exports.

The store is partitioned by (run_time, bundle, variable). A rewrite uses
dynamic partition overwrite, so only the (run, bundle, variable) folders that
the written rows touch are replaced and every other folder stays as it was.
Reading always passes the fixed schema: the partition column ``run_time``
stays a timestamp without zone whatever the session zone, and filters on
``bundle`` and ``variable`` prune whole folders before any file is opened.

Rows may carry their provenance (``source_modified``, ``message_id``) on disk,
so a later upsert can decide which message wins without rereading the inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ingest import PROVENANCE, STORE_COLUMNS

PARTITION_COLUMNS = ["run_time", "bundle", "variable"]

STORE_SCHEMA = T.StructType([
    T.StructField("run_time", T.TimestampNTZType()),
    T.StructField("bundle", T.StringType()),
    T.StructField("variable", T.StringType()),
    T.StructField("level_type", T.StringType()),
    T.StructField("level", T.DoubleType()),
    T.StructField("step_type", T.StringType()),
    T.StructField("step_hours", T.IntegerType()),
    T.StructField("grid_id", T.StringType()),
    T.StructField("cell_id", T.LongType()),
    T.StructField("value", T.FloatType()),
])

PROVENANCE_SCHEMA = T.StructType(STORE_SCHEMA.fields + [
    T.StructField("source_modified", T.TimestampNTZType()),
    T.StructField("message_id", T.LongType()),
])

# Timestamps without zone are written to and read from text as this pattern.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


# What a task that writes the store holds whole.
WRITE_KEY = [*PARTITION_COLUMNS, "step_hours", "grid_id"]


def write_store(rows: DataFrame, path: str, dealt: bool = False, append: bool = False) -> None:
    """Write store rows partitioned by run, bundle and variable, replacing only the partitions written.

    With ``append`` the rows are added to their partitions instead.

    Rows are spread over tasks by partition, step and grid, so a task holds at
    most whole field planes (one grid's cells per level) however many tiles a
    variable has, and a large variable is written by many tasks; inside a
    file rows run by grid and cell for good compression and row-group
    statistics. Rows already ``dealt`` to tasks by ranges of ``WRITE_KEY`` are not shuffled again.
    """
    cols = STORE_COLUMNS + [c for c in PROVENANCE if c in rows.columns]
    rows = rows.select(*cols)
    ((rows if dealt else rows.repartition(*WRITE_KEY))
     .sortWithinPartitions(*WRITE_KEY, "cell_id")
     .write.mode("append" if append else "overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_COLUMNS)
     .parquet(path))


def read_store(spark: SparkSession, path: str, bundles=(), variables=(),
               with_provenance: bool = False) -> DataFrame:
    """The store at ``path``; non-empty ``bundles`` / ``variables`` lists prune partitions."""
    schema = PROVENANCE_SCHEMA if with_provenance else STORE_SCHEMA
    df = spark.read.schema(schema).parquet(path)
    if bundles:
        df = df.filter(F.col("bundle").isin(*list(bundles)))
    if variables:
        df = df.filter(F.col("variable").isin(*list(variables)))
    return df.select(*[f.name for f in schema.fields])


# What a task that writes the cell-major copy takes ranges of.
CELL_ORDER = ["variable", "grid_id", "cell_id"]
CONSOLIDATED_ORDER = ["grid_id", "variable", "cell_id", "run_time", "step_hours"]


def consolidate(rows: DataFrame, path: str, partitions: int | None = None, dealt: bool = False) -> None:
    """Write a cell-major copy: one folder per variable, files ordered by grid, cell, run and step.

    Range partitioning gives each task a contiguous run of cells, so each file
    (and each row group) covers a narrow cell range and a point lookup by
    ``cell_id`` skips almost everything on min/max statistics. Rows already
    ``dealt`` to tasks by ranges of ``CELL_ORDER`` are not shuffled again.
    """
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.select(*STORE_COLUMNS)
    ((rows if dealt else rows.repartitionByRange(n, *CELL_ORDER))
     .sortWithinPartitions(*CELL_ORDER, "run_time", "step_hours")
     .write.mode("overwrite")
     .partitionBy("variable")
     .parquet(path))


def read_consolidated(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(path).select(*STORE_COLUMNS)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row and no index column; NULL as an empty field."""
    (df.write.mode("overwrite").option("header", True)
     .option("timestampNTZFormat", TEXT_TIMESTAMP_FORMAT)
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).option("header", True)
            .option("timestampNTZFormat", TEXT_TIMESTAMP_FORMAT)
            .csv(path))


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_split(df: DataFrame, path: str, by: list[str], dealt: bool = False) -> None:
    """One output folder per distinct value of ``by``.

    Rows are spread over tasks by the folder key plus run, step and grid, so a
    large folder is written by many tasks rather than one. Rows already ``dealt``
    to tasks in the order of the folders are not shuffled again.
    """
    spread = list(dict.fromkeys([*by, "run_time", "step_hours", "grid_id"]))
    ((df if dealt else df.repartition(*spread))
     .write.mode("overwrite").partitionBy(*by).parquet(path))


def read_split(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])
