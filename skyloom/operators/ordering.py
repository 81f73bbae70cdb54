"""Ordering helpers that stay distributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import materialise


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """1-based position of each row in a total order, without moving all rows to one task.

    Rows are range-partitioned on the order and written with their partition's
    number, since the borders come from a sample and could differ when computed again.
    Each partition's row count becomes an offset (one row per partition, tiny),
    and the rank is the offset plus the position inside the partition.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parted = materialise(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()), "ranges")
    local = parted.withColumn("_pos", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_cnt")).alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_pos")).cast("int"))
            .drop("_pid", "_pos", "_off"))
