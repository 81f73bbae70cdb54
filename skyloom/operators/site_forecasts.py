"""What the forecasts say, and said, at each site: wet periods to come, and what was known at any past moment."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefn import epoch_seconds, plus_hours, valid_time
from .events import WET_MM
from .runs import hourly_amounts


def site_rain_periods(site_rows: DataFrame, site_cells: DataFrame, above: float = WET_MM) -> DataFrame:
    """Start, end and amount of every wet period at each site in the newest forecast.

    ``site_rows`` is the store at the sites' cells. Each hour counts as the latest run with an amount for it
    says; wet hours in a row are one period, whatever runs they come from.
    """
    rows = site_rows.filter((F.col("variable") == "tp") & (F.col("bundle") == "core-v2") & (F.col("level_type") == "surface")
                            & (F.col("level") == 0) & (F.col("step_type") == "accum"))
    # The latest run is the one with the fewest hours to the valid time.
    newest = (hourly_amounts(rows).filter((F.col("step_hours") > 0) & F.col("amount").isNotNull())
              .groupBy("grid_id", "cell_id", valid_time().alias("valid_time")).agg(F.min_by("amount", "step_hours").alias("amount")))
    hours = Window.partitionBy("grid_id", "cell_id").orderBy("valid_time")
    period = epoch_seconds("valid_time") / 3600 - F.row_number().over(hours)  # the same for hours in a row
    periods = (newest.filter(F.col("amount") > above).withColumn("period", period).groupBy("grid_id", "cell_id", "period").agg(
        plus_hours(F.min("valid_time"), F.lit(-1)).alias("starts_at"), F.max("valid_time").alias("ends_at"),
        F.sum("amount").alias("total_mm"), F.max("amount").alias("peak_mm")))
    return (periods.join(site_cells.select("site_id", "grid_id", "cell_id"), ["grid_id", "cell_id"])
            .select("site_id", "starts_at", "ends_at", "total_mm", "peak_mm"))


_SPANS = "grid_id string, cell_id long, valid_time timestamp_ntz, known_from timestamp_ntz, known_until timestamp_ntz, run_time timestamp_ntz, step_hours int, value float"


def _known_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replay the messages of each cell and valid time in the order they landed."""
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            by_run, spans = {}, []
            for landed, messages in groupby(r["messages"], key=lambda m: m["source_modified"]):
                # In one run the message that landed last counts; those landing at once are in order of their ids.
                by_run |= {m["run_time"]: (m["step_hours"], m["value"]) for m in messages}
                run = max(by_run, key=lambda t: (by_run[t][1] is not None, t))
                known = (run, *by_run[run])
                if not spans or spans[-1][1] != known:
                    spans.append((landed, known))
            ends = [start for start, _ in spans[1:]] + [None]
            rows += [(r["grid_id"], r["cell_id"], r["valid_time"], start, end, *known) for (start, known), end in zip(spans, ends)]
        time = pa.timestamp("us")
        kinds = [pa.string(), pa.int64(), time, time, time, time, pa.int32(), pa.float32()]
        columns = zip(*rows) if rows else [()] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [f.split()[0] for f in _SPANS.split(", ")])


def site_forecast_history(candidates: DataFrame, site_cells: DataFrame, bundle: str = "core-v2", variable: str = "t2m",
                          level_type: str = "heightAboveGround", level: float = 2.0, step_type: str = "instant") -> DataFrame:
    """For each site and valid time, the spans of time in which one forecast was the known one.

    ``candidates`` are store rows with provenance, superseded ones included. What
    was known is the newest run with a value among the files landed by then. A
    cell has few messages for one valid time (one per run and reissue), which are replayed together.
    """
    rows = candidates.filter((F.col("bundle") == bundle) & (F.col("variable") == variable) & (F.col("level_type") == level_type)
                             & (F.col("level") == level) & (F.col("step_type") == step_type))
    cells = site_cells.select("site_id", "grid_id", "cell_id")
    at_sites = rows.join(cells.select("grid_id", "cell_id"), ["grid_id", "cell_id"], "left_semi")
    message = F.struct("source_modified", "message_id", "run_time", "step_hours", "value")
    replayed = (at_sites.groupBy("grid_id", "cell_id", valid_time().alias("valid_time"))
                .agg(F.sort_array(F.collect_set(message)).alias("messages")).mapInArrow(_known_spans, _SPANS))
    return replayed.join(cells, ["grid_id", "cell_id"]).select("site_id", "valid_time", "known_from", "known_until", "run_time", "step_hours", "value")
