"""Time arithmetic on timestamps without zone (UTC by convention)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plus_hours(ts, hours) -> Column:
    """``ts + hours`` hours, staying a timestamp without zone."""
    return _col(ts) + F.make_dt_interval(F.lit(0), _col(hours).cast("int"), F.lit(0), F.lit(0))


def valid_time(run_time="run_time", step_hours="step_hours") -> Column:
    """Valid time of a forecast step: run time plus the step in whole hours."""
    return plus_hours(run_time, step_hours)


def epoch_seconds(ts) -> Column:
    """Seconds since 1970-01-01 00:00, reading a zoneless timestamp as UTC.

    Computed as an interval from the zoneless epoch, so the session zone plays no part.
    """
    return seconds_between(F.lit(EPOCH).cast("timestamp_ntz"), ts)


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def micros_between(start, end) -> Column:
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))
