"""Incremental ingest of a landing listing as a stream of arrivals.

The listing table is a snapshot of all files. It is dealt into arrivals by
modification time, one file of listing rows each, so that every batch holds what
landed together. Half of them are ingested, the stream stops, the rest arrive,
and it goes on from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_dir
from ..sources.tables import read_table
from ..streaming.ingest import IncrementalIngest, listing_stream
from .common import STORE_CTES_SQL, with_ctes

ARRIVALS = 4


def land_arrivals(spark: SparkSession, folder: str, feed: str, arrivals: range) -> None:
    """Write the listing rows of the given arrivals into ``feed``, one file per arrival."""
    files = read_table(spark, folder, "forecast_files")
    t = F.unix_micros(F.col("modification_time").cast("timestamp"))
    lo, hi = files.agg(F.min(t), F.max(t)).first()
    slot = F.least(F.floor((t - F.lit(lo)) * ARRIVALS / F.lit(hi - lo + 1)), F.lit(ARRIVALS - 1))
    tagged = files.withColumn("arrival", slot.cast("int"))
    for k in arrivals:
        (tagged.filter(F.col("arrival") == k).drop("arrival").coalesce(1)
         .write.mode("append").parquet(feed))


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The field store as a stream builds it, each landed file ingested once across a restart."""
    run = scratch_dir(spark, "incremental")
    feed, checkpoint = f"{run}/feed", f"{run}/checkpoint"
    ingest = IncrementalIngest(f"{run}/tables", lambda: read_table(spark, folder, "grib_messages"),
                               lambda: read_table(spark, folder, "field_values"))
    half = ARRIVALS // 2
    land_arrivals(spark, folder, feed, range(0, half))
    ingest.start(listing_stream(spark, feed), checkpoint).awaitTermination()
    land_arrivals(spark, folder, feed, range(half, ARRIVALS))
    ingest.start(listing_stream(spark, feed), checkpoint).awaitTermination()
    return ingest.store(spark)


INCREMENTAL_INGEST_SQL = with_ctes(STORE_CTES_SQL, body="SELECT * FROM store")
