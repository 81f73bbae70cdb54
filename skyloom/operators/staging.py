"""Small intermediates: write them once to the shared scratch folder, broadcast them only when counted small."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_dir

# A side with at most this many rows may be broadcast (a few MB for the narrow key tables joined here).
MAX_BROADCAST_ROWS = 200_000
# Decoded cells that one task holds after a shuffle: a few hundred MB when aggregated and sorted.
ROWS_PER_TASK = 500_000


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a table in the shared scratch folder and read it back.

    This cuts the lineage (a lost executor does not recompute what came
    before), computes the intermediate exactly once however often it is used,
    and gives the planner the table's real size.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tasks_for(rows: DataFrame) -> int:
    """How many tasks a shuffle of ``rows`` should have.

    Neighbouring cells shrink to a few bytes each when compressed, so the size of
    a shuffle tells little about the memory its rows take; their number does.
    Pass a table as it is read: its files know their row counts.
    """
    return max(math.ceil(rows.count() / ROWS_PER_TASK), 1)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` hinted for broadcast when it holds at most ``max_rows`` rows; otherwise left to a shuffle join.

    Counting reads ``df`` once, so pass a materialised table or a cheap one.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
