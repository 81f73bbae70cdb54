"""Several forecast runs side by side: the newest value of each hour, and what changed from run to run.

A valid time is covered by several runs, each at its own number of hours from
its start. Where they are compared, the rows of one cell and valid time meet in one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefn import plus_hours, valid_time
from .ingest import SERIES_KEY, named_series
from .staging import broadcast_if_small, materialise

#: One cell's series, whatever the run.
CELL_SERIES = [*SERIES_KEY, "cell_id"]
#: What the shuffles of this module have in common; a store clustered by it is not shuffled again.
CLUSTER = [c for c in CELL_SERIES if c != "level"]
ACCUMULATED = "accum"


def cell_series(store: DataFrame) -> list[str]:
    """``CELL_SERIES``, or the number of the ``series`` and the cell where the store has that number."""
    return ["series", "cell_id"] if "series" in store.columns else CELL_SERIES


def latest_forecast(store: DataFrame) -> DataFrame:
    """One row per cell series and valid time, from the newest run that has a value there.

    An older run so fills a gap in a newer one; without any value, the newest run's
    row is given. Accumulated fields count from the start of the run given.

    The newest run is the one with the fewest hours to the valid time. One number
    ranks a row by having a value and by those hours, which keeps this a hash aggregate.
    """
    series, has_value = cell_series(store), F.lit(2**40)
    order = F.when(F.col("value").isNotNull(), has_value).otherwise(F.lit(0)) - F.col("step_hours")
    best = (store.groupBy(*series, valid_time().alias("valid_time"))
            .agg(F.max_by("value", order).alias("value"), F.max(order).alias("order")))
    hours = (F.when(F.col("order") > has_value / 2, has_value).otherwise(F.lit(0)) - F.col("order")).cast("int")
    return (best.withColumn("step_hours", hours)
            .select(*series, "valid_time", plus_hours("valid_time", -F.col("step_hours")).alias("run_time"), "step_hours", "value"))


def hourly_amounts(store: DataFrame) -> DataFrame:
    """``store`` with ``amount``: the value, or for accumulated fields what the hour before the step added.

    The total at hour 0 counts as 0. Hour 0 has no amount, nor has an hour where
    its own total or that of the hour before is absent or NULL.
    """
    run = Window.partitionBy("run_time", *cell_series(store)).orderBy("step_hours")
    total, hour = F.col("value").cast("double"), F.col("step_hours")
    before = F.when(hour == 1, F.lit(0.0)).when((hour > 1) & (F.lag("step_hours").over(run) == hour - 1), F.lag(total).over(run))
    return store.withColumn("amount", F.when(F.col("step_type").eqNullSafe(ACCUMULATED), total - before).otherwise(total))


def run_to_run_change(store: DataFrame, runs: DataFrame) -> DataFrame:
    """How far each run moved from the one before it, per field, grid and valid time.

    ``runs`` holds the ``run_time`` values of the store, and the names of its series if it has only their numbers. Totals are compared as
    hourly amounts. Only cells with a value in both runs count; ``cells`` is their
    number, ``bias`` the mean change, ``rmse`` the root of the mean square and ``max_change`` the largest size.
    """
    series = cell_series(store)
    in_turn = Window.orderBy("run_time")  # a few runs a day
    before = broadcast_if_small(materialise(
        runs.select("run_time").distinct().select("run_time", F.lag("run_time").over(in_turn).alias("run_before")), "runs"))
    amounts = hourly_amounts(store).filter(F.col("amount").isNotNull()).withColumn("valid_time", valid_time())
    same_time = Window.partitionBy(*series, "valid_time").orderBy("run_time")
    pairs = amounts.select("run_time", *series, "valid_time", F.lag("run_time").over(same_time).alias("other_run"),
                           (F.col("amount") - F.lag("amount").over(same_time)).alias("change"))
    change = F.col("change")
    changes = (pairs.join(before, "run_time").filter(F.col("other_run") == F.col("run_before"))
               .groupBy("run_time", *[c for c in series if c != "cell_id"], "valid_time")
               .agg(F.count(F.lit(1)).alias("cells"), F.avg(change).alias("bias"),
                    F.sqrt(F.avg(change * change)).alias("rmse"), F.max(F.abs(change)).alias("max_change")))
    return named_series(changes, runs).select("run_time", *[c for c in SERIES_KEY if c != "grid_id"], "valid_time", "grid_id",
                                              "cells", "bias", "rmse", "max_change")
