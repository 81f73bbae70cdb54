"""Catalogs of landed files and their messages: what arrived, how it is laid out, what changed.

All of these work on metadata (one row per file or per message), never on cell values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.names import (base_name, bundle_of_path, folder_of, forecast_hour, is_grib,
                               region_of_path, run_time_of_path, store_name)
from .ingest import UNNAMED_PARAMETERS, file_status, landed_files
from .ordering import global_row_number

# Aliases by which encoders name the same parameter (compared in lower case).
SHORT_NAME_ALIASES = {"2t": "t2m", "10u": "u10", "10v": "v10", "2d": "d2m", "2r": "r2"}
GUST_NAME = "windgust"

# Names under which the u and v wind components are found (compared trimmed, in lower case).
U_ALIASES = ["u10", "10u", "u", "u-component_of_wind", "ugrd"]
V_ALIASES = ["v10", "10v", "v", "v-component_of_wind", "vgrd"]

# Frame-export message filters, tried in order per file until one matches.
SCALAR_TIERS = "scalar"
WIND_TIERS = "wind"


def file_catalog(files: DataFrame) -> DataFrame:
    """Distinct landed forecast files with size, time, run, bundle and forecast hour."""
    return landed_files(files).select(
        "path", "length", "modification_time", run_time_of_path("path").alias("run_time"),
        bundle_of_path("path").alias("bundle"), forecast_hour("path").alias("hour"))


def message_catalog(files: DataFrame, messages: DataFrame) -> DataFrame:
    """Messages of listed forecast files with their position, keys and whether they fit in the file."""
    lf = landed_files(files).select("path", F.col("length").alias("file_length"))
    return (messages.join(lf, "path")
            .select("message_id", "path", "message_no", "offset", "length",
                    bundle_of_path("path").alias("bundle"), forecast_hour("path").alias("hour"),
                    "short_name", "type_of_level", "level", "step_type", "grid_id",
                    ((F.col("offset") + F.col("length")) <= F.col("file_length")).alias("complete")))


def filter_bundle(files: DataFrame, bundle: str) -> DataFrame:
    """Listing rows (repeats kept) whose path contains the bundle text."""
    return files.filter(F.col("path").contains(bundle))


def first_per_bundle(files: DataFrame) -> DataFrame:
    """The first '.grib2' path of each bundle (byte order) and the bundle's file count."""
    f = landed_files(files).withColumn("bundle", bundle_of_path("path")).filter(F.col("bundle").isNotNull())
    return f.groupBy("bundle").agg(F.min("path").alias("first_path"), F.count(F.lit(1)).alias("files"))


def order_files(files: DataFrame) -> DataFrame:
    """1-based rank of landed files by forecast hour (999 last), then path."""
    f = landed_files(files).select("path", forecast_hour("path").alias("hour"))
    return global_row_number(f, [F.col("hour"), F.col("path")]).select("path", "hour", "rank")


def storage_footprint(files: DataFrame) -> DataFrame:
    """Bytes and file counts per folder, and each folder's share of all bytes."""
    f = (files.groupBy("path").agg(F.max("length").alias("length"))
         .withColumn("store", folder_of("path")))
    per = f.groupBy("store").agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
    total = f.agg(F.sum("length")).scalar()
    return per.select("store", "files", "bytes", (F.col("bytes") / total).alias("share"))


def frame_index(files: DataFrame, messages: DataFrame, bundle: str = "core-v2") -> DataFrame:
    """Zero-based positions of a bundle's files per run and region by hour, with and without failures.

    gap_index counts every file, so failed files leave a gap; dense_index counts
    only files ingest accepts.
    """
    st = (file_status(files, messages)
          .withColumn("bundle", bundle_of_path("path")).filter(F.col("bundle") == bundle)
          .select("path", forecast_hour("path").alias("hour"), run_time_of_path("path").alias("run_time"),
                  region_of_path("path").alias("region"), F.col("reason").isNotNull().alias("failed")))
    part = Window.partitionBy("run_time", "region")
    w = part.orderBy("hour", "path")
    wd = Window.partitionBy("run_time", "region", "failed").orderBy("hour", "path")
    return st.select(
        "path", "hour", (F.row_number().over(w) - 1).cast("int").alias("gap_index"),
        F.when(~F.col("failed"), F.row_number().over(wd) - 1).cast("int").alias("dense_index"),
        "failed")


def _with_bundle(messages: DataFrame) -> DataFrame:
    return messages.withColumn("bundle", bundle_of_path("path"))


def field_groups(messages: DataFrame) -> DataFrame:
    """Datasets per bundle: level type and step type with their variables and levels, numbered from 0."""
    g = (_with_bundle(messages).groupBy("bundle", "type_of_level", "step_type")
         .agg(F.sort_array(F.collect_set("short_name")).alias("variables"),
              F.sort_array(F.collect_set("level")).alias("levels")))
    w = Window.partitionBy("bundle").orderBy(F.col("type_of_level").asc_nulls_first(),
                                             F.col("step_type").asc_nulls_first())
    return g.select("bundle", "type_of_level", "step_type",
                    (F.row_number().over(w) - 1).cast("int").alias("group_no"), "variables", "levels")


def store_names(groups: DataFrame) -> DataFrame:
    """Folder name of each dataset and the bundle read back from it."""
    from ..functions.names import bundle_of_store
    name = store_name("bundle", "group_no", "type_of_level", "step_type")
    return groups.select("bundle", "type_of_level", "step_type", name.alias("name"),
                         bundle_of_store(name).alias("bundle_of"))


def variable_catalog(messages: DataFrame) -> DataFrame:
    """Per bundle and short name: names, units, levels, distinct steps and message count."""
    return (_with_bundle(messages).withColumn("hour", forecast_hour("path"))
            .groupBy("bundle", "short_name")
            .agg(F.sort_array(F.collect_set("name")).alias("names"),
                 F.sort_array(F.collect_set("units")).alias("units"),
                 F.sort_array(F.collect_set("level")).alias("levels"),
                 F.countDistinct("hour").alias("steps"),
                 F.count(F.lit(1)).alias("messages")))


def level_inventory(messages: DataFrame) -> DataFrame:
    """Variables found at more than one level, with the sorted levels."""
    return (_with_bundle(messages).groupBy("bundle", "short_name", "type_of_level")
            .agg(F.sort_array(F.collect_set("level")).alias("levels"))
            .filter(F.size("levels") > 1))


def known_as(discipline="discipline", category="category", number="number") -> Column:
    expr = None
    for (d, c, n), name in UNNAMED_PARAMETERS.items():
        cond = (F.col(discipline) == d) & (F.col(category) == c) & (F.col(number) == n)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def unknown_parameters(messages: DataFrame) -> DataFrame:
    """Distinct unnamed parameters with their numeric keys, counts and agreed name if any."""
    def unk(c):
        return F.lower(F.trim(F.col(c))) == "unknown"
    return (messages.filter(unk("short_name") | unk("name"))
            .groupBy("discipline", "category", "number", "type_of_level", "step_type")
            .agg(F.count(F.lit(1)).alias("messages"), F.countDistinct("path").alias("files"))
            .withColumn("known_as", known_as()))


def renamed_variable(short_name="short_name") -> Column:
    """Agreed variable name of a message: numeric-key names, gust, encoder aliases, else lower case."""
    sn = F.lower(F.col(short_name))
    expr = known_as()
    expr = expr.when(sn == "gust", F.lit(GUST_NAME))
    for alias, name in SHORT_NAME_ALIASES.items():
        expr = expr.when(sn == alias, F.lit(name))
    return expr.otherwise(sn)


def rename_parameters(messages: DataFrame) -> DataFrame:
    return messages.select("message_id", "short_name", renamed_variable().alias("variable"))


def distinct_variables(store: DataFrame) -> DataFrame:
    """Sorted distinct variable names of the store, and their number."""
    v = store.select("variable").distinct()
    return v.agg(F.sort_array(F.collect_list("variable")).alias("variables"),
                 F.count(F.lit(1)).alias("n"))


def _test(col: str, value) -> Column:
    if isinstance(value, (list, tuple, set)):
        return F.col(col).isin(*list(value))
    return F.col(col) == value


def filter_keys(messages: DataFrame, type_of_level=None, level=None, step_type=None,
                short_name=None) -> DataFrame:
    """Messages passing every given equality or list test; a NULL column fails its test."""
    cond = F.lit(True)
    for col, val in (("type_of_level", type_of_level), ("level", level), ("step_type", step_type),
                     ("short_name", short_name)):
        if val is not None:
            cond = cond & F.coalesce(_test(col, val), F.lit(False))
    return messages.filter(cond).select("message_id", "path", "short_name", "type_of_level", "level",
                                        "step_type")


def _tiers(mode: str) -> list[Column]:
    if mode == SCALAR_TIERS:
        return [F.col("step_type") == "accum", F.col("step_type") == "instant", F.lit(True)]
    if mode == WIND_TIERS:
        return [(F.col("type_of_level") == "heightAboveGround") & (F.col("level") == 10.0),
                F.col("step_type") == "instant", F.lit(True)]
    raise ValueError(f"unknown mode {mode!r}")


def filter_fallback(messages: DataFrame, mode: str = SCALAR_TIERS) -> DataFrame:
    """Per file, the messages of the first tier that matches any of its messages."""
    tiers = _tiers(mode)
    tier = None
    for i, cond in enumerate(tiers, start=1):
        c = F.coalesce(cond, F.lit(False))
        tier = F.when(c, F.lit(i)) if tier is None else tier.when(c, F.lit(i))
    m = messages.withColumn("tier", tier)
    best = m.groupBy("path").agg(F.min("tier").alias("_best"))
    # a message may match several tiers; it is kept if it matches the file's tier
    matches = None
    for i, cond in enumerate(tiers, start=1):
        c = (F.col("_best") == i) & F.coalesce(cond, F.lit(False))
        matches = c if matches is None else matches | c
    return (messages.join(best, "path").filter(matches)
            .select("message_id", "path", "short_name", "type_of_level", "level", "step_type",
                    F.col("_best").cast("int").alias("tier")))


def pick_variable(messages: DataFrame, preferred: str = "tp") -> DataFrame:
    """The variable a frame export uses per file: preferred, else first named, else the last message."""
    named = F.lower(F.col("short_name")) != "unknown"
    prio = (F.when(F.col("short_name") == preferred, F.lit(0)).when(named, F.lit(1)).otherwise(F.lit(2)))
    order = F.when(prio < 2, F.col("message_no")).otherwise(-F.col("message_no"))
    best = F.min(F.struct(prio.alias("p"), order.alias("o"), F.col("short_name"), F.col("message_id")))
    return (messages.groupBy("path").agg(best.alias("b"))
            .select("path", F.col("b.short_name").alias("chosen"), F.col("b.message_id").alias("message_id")))


def _component(messages: DataFrame, aliases: list[str], initial: str) -> DataFrame:
    n = F.lower(F.trim(F.col("short_name")))
    alias_hit = n.isin(*aliases)
    fallback = n.startswith(initial) & (n != "unknown")
    # alias matches rank first (highest message_no wins), then fallbacks (lowest message_no wins)
    key = F.when(alias_hit, F.struct(F.lit(0).alias("p"), (-F.col("message_no")).alias("o"))) \
        .when(fallback, F.struct(F.lit(1).alias("p"), F.col("message_no").alias("o")))
    cand = messages.withColumn("_k", key).filter(F.col("_k").isNotNull())
    return cand.groupBy("path").agg(
        F.min(F.struct("_k", "message_id", "type_of_level", "level")).alias("b"))


def resolve_uv(messages: DataFrame) -> DataFrame:
    """Per file, the u and v messages found by alias; both must share level type and level."""
    u = _component(messages, U_ALIASES, "u").select("path", F.col("b.message_id").alias("u_message_id"),
                                                     F.col("b.type_of_level").alias("u_tl"),
                                                     F.col("b.level").alias("u_lv"))
    v = _component(messages, V_ALIASES, "v").select("path", F.col("b.message_id").alias("v_message_id"),
                                                     F.col("b.type_of_level").alias("v_tl"),
                                                     F.col("b.level").alias("v_lv"))
    return (u.join(v, "path")
            .filter(F.col("u_tl").eqNullSafe(F.col("v_tl")) & F.col("u_lv").eqNullSafe(F.col("v_lv")))
            .select("path", "u_message_id", "v_message_id", F.col("u_tl").alias("type_of_level"),
                    F.col("u_lv").alias("level")))


SIGNATURE = ["short_name", "type_of_level", "step_type"]


def schema_drift(files: DataFrame, messages: DataFrame) -> DataFrame:
    """Signatures new in a later file of a (grid, bundle), at the first file that has them.

    The first file by path is the baseline and reports nothing; signatures that
    disappear are not reported.
    """
    paths = landed_files(files).select("path")
    m = (messages.join(paths, "path").withColumn("bundle", bundle_of_path("path"))
         .select("grid_id", "bundle", "path", *SIGNATURE))
    baseline = m.groupBy("grid_id", "bundle").agg(F.min("path").alias("_base"))
    first = m.groupBy("grid_id", "bundle", *SIGNATURE).agg(F.min("path").alias("first_path"))
    return (first.join(baseline, first["grid_id"].eqNullSafe(baseline["grid_id"])
                       & first["bundle"].eqNullSafe(baseline["bundle"]))
            .filter(F.col("first_path") != F.col("_base"))
            .select(first["grid_id"], first["bundle"], *[first[c] for c in SIGNATURE], "first_path"))


def signature_except(messages: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct signatures of file ``a`` absent from file ``b`` (NULL equal to NULL)."""
    sa = messages.filter(F.col("path") == a).select(*SIGNATURE)
    sb = messages.filter(F.col("path") == b).select(*SIGNATURE)
    return sa.subtract(sb)
