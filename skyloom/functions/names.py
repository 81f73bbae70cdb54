"""Parsing forecast file names and naming store folders.

File names follow ``<product>.<yyyymmdd>.t<HH>z.<res>.<bundle>.<region>.f<HHH>m<MM>.grib2``.
Only the base name (text after the last '/') is parsed, so a folder such as
``hrmf.fix`` cannot be mistaken for part of the name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNPARSABLE_HOUR = 999


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_col(path), "/", -1)


def folder_of(path) -> Column:
    """Text before the last '/', or '' when there is none."""
    p = _col(path)
    keep = F.length(p) - F.length(base_name(p)) - 1
    return F.when(F.instr(p, "/") > 0, F.left(p, keep)).otherwise(F.lit(""))


def name_part(path, index: int) -> Column:
    """The ``index``-th (1-based) '.'-separated part of the base name, NULL if absent."""
    return F.get(F.split(base_name(path), r"\."), index - 1)


def bundle_of_path(path) -> Column:
    """The bundle: fifth part of the base name."""
    return name_part(path, 5)


def region_of_path(path) -> Column:
    """The region (grid tile) part: sixth part of the base name."""
    return name_part(path, 6)


def run_time_of_path(path) -> Column:
    """Run time from the date part (yyyymmdd) and the cycle part (tHHz); NULL if unparsable."""
    day = name_part(path, 2)
    cycle = name_part(path, 3)
    ok = day.rlike(r"^[0-9]{8}$") & cycle.rlike(r"^t[0-9]{2}z$")
    return F.when(ok, F.try_make_timestamp_ntz(
        F.substring(day, 1, 4).cast("int"),
        F.substring(day, 5, 2).cast("int"),
        F.substring(day, 7, 2).cast("int"),
        F.substring(cycle, 2, 2).cast("int"),
        F.lit(0), F.lit(0)))


def forecast_hour(path) -> Column:
    """Integer of the three characters after the first '.f' of the base name, else 999.

    Minutes are ignored: 'a.f002m00.grib2' gives 2, 'a.grib2' and
    'a.final.f002m00.grib2' give 999.
    """
    name = base_name(path)
    pos = F.instr(name, ".f")
    digits = F.substring(name, pos + 2, 3)
    return F.when((pos > 0) & digits.rlike(r"^[0-9]{3}$"), digits.cast("int")).otherwise(
        F.lit(UNPARSABLE_HOUR))


def is_grib(path) -> Column:
    """A landed forecast file (case-sensitive suffix); sidecars and partial files are not."""
    return _col(path).endswith(".grib2")


def store_name(bundle, group_no, level_type, step_type) -> Column:
    """Folder name of a dataset: ``{bundle}_dataset_{i}_{level}_{step}.zarr``, 'unknown' for NULL parts."""
    unk = F.lit("unknown")
    return F.concat(
        F.coalesce(_col(bundle), unk), F.lit("_dataset_"),
        F.coalesce(_col(group_no).cast("string"), unk), F.lit("_"),
        F.coalesce(_col(level_type), unk), F.lit("_"),
        F.coalesce(_col(step_type), unk), F.lit(".zarr"))


def bundle_of_store(name) -> Column:
    """The bundle read back from a store folder name: text before the first '_', else 'unknown'."""
    n = _col(name)
    return F.when(F.instr(n, "_") > 0, F.substring_index(n, "_", 1)).otherwise(F.lit("unknown"))
