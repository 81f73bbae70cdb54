"""Download planning, fetch outcomes, stage timings and data-quality audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.names import base_name
from .ingest import REASON_NO_MESSAGES, REASON_TRUNCATED, file_status
from .ordering import global_row_number

INDEX_SUFFIX = ".idx"


def union_listings(listing: DataFrame) -> DataFrame:
    """Distinct file names over all listing calls, with the bundles listing them."""
    return listing.groupBy("filename").agg(
        F.sort_array(F.collect_set("bundle")).alias("bundles"),
        F.count(F.lit(1)).alias("calls"),
        F.min("listed_at").alias("first_listed"))


def plan_downloads(listing: DataFrame, files: DataFrame) -> DataFrame:
    """Listed names to download (not landed) or to index (landed, no '.idx' sidecar).

    A name is landed when some path ends in '/' + name: an equi-join on the
    base name, so no listing name is compared with every path.
    """
    names = listing.groupBy("filename").agg(F.sort_array(F.collect_set("bundle")).alias("bundles"))
    b = files.filter(F.instr("path", "/") > 0).select(base_name("path").alias("base")).distinct()
    landed = b.select(F.col("base").alias("filename")).distinct().withColumn("_landed", F.lit(True))
    indexed = (b.filter(F.col("base").endswith(INDEX_SUFFIX))
               .select(F.expr(f"left(base, length(base) - {len(INDEX_SUFFIX)})").alias("filename"))
               .distinct().withColumn("_indexed", F.lit(True)))
    j = names.join(landed, "filename", "left").join(indexed, "filename", "left")
    action = (F.when(F.col("_landed").isNull(), F.lit("download"))
              .when(F.col("_indexed").isNull(), F.lit("index")))
    return j.select("filename", action.alias("action"), "bundles").filter(F.col("action").isNotNull())


def fetch_status_counts(log: DataFrame) -> DataFrame:
    """Attempts and files per outcome, and files whose latest attempt had that outcome."""
    per = log.groupBy("status").agg(F.count(F.lit(1)).alias("attempts"),
                                    F.countDistinct("filename").alias("files"))
    latest = (log.groupBy("filename")
              .agg(F.max(F.struct("attempted_at", "attempt_id", "status")).alias("l"))
              .groupBy(F.col("l.status").alias("status")).agg(F.count(F.lit(1)).alias("latest_files")))
    return (per.join(latest, "status", "left")
            .select("status", "attempts", "files", F.coalesce("latest_files", F.lit(0)).alias("latest_files")))


def delivery_audit(listing: DataFrame, log: DataFrame, files: DataFrame, messages: DataFrame) -> DataFrame:
    """What became of every forecast file that was listed, tried or landed, by its name.

    ``state`` is 'ready' if a landed copy can be ingested, 'truncated' or
    'no_messages' for what ingest finds wrong with the copies, 'not_tried' or
    'failed' for files that are not there, and 'lost' for those that the log has
    as fetched or skipped although they are not there.

    The four sources are stacked and meet in one group per name.
    """
    copy = base_name("path").alias("filename")
    parts = [listing.select("filename", F.lit(True).alias("listed")),
             log.select("filename", F.struct("attempted_at", "attempt_id", "status").alias("attempt")),
             file_status(files, messages).select(copy, F.coalesce("reason", F.lit("ready")).alias("copy"))]
    names = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("filename").agg(
        F.coalesce(F.bool_or("listed"), F.lit(False)).alias("listed"),
        F.max("attempt")["status"].alias("last_status"), F.collect_set("copy").alias("copies"))
    found = lambda state: F.array_contains("copies", state)
    state = (F.when(found("ready"), "ready").when(found(REASON_TRUNCATED), REASON_TRUNCATED)
             .when(F.size("copies") > 0, REASON_NO_MESSAGES)
             .when(F.col("last_status").isNull(), "not_tried").when(F.col("last_status") == "failed", "failed")
             .otherwise("lost"))
    return names.select("filename", "listed", "last_status", state.alias("state"))


def stage_summary(log: DataFrame) -> DataFrame:
    """Count, total and mean seconds per normalised stage name, ranked by total descending."""
    s = (log.withColumn("stage", F.lower(F.trim(F.col("stage"))))
         .groupBy("stage")
         .agg(F.count(F.lit(1)).alias("n"), F.sum("seconds").alias("total_s"), F.avg("seconds").alias("mean_s")))
    ranked = global_row_number(s, [F.col("total_s").desc_nulls_last(), F.col("stage").asc()])
    return ranked.select("stage", "n", "total_s", "mean_s", "rank")


def null_audit(df: DataFrame) -> DataFrame:
    """Per column: all rows, missing rows (NULL, or NaN for floating columns) and whether any."""
    checks = []
    for f in df.schema.fields:
        c = F.col(f.name)
        miss = c.isNull()
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            miss = miss | F.isnan(c)
        checks.append(F.count_if(miss).alias(f.name))
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *checks)
    stacked = counts.select(
        "_rows", F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                              F.col(f.name).alias("missing"))
                                     for f in df.schema.fields])).alias("c"))
    return stacked.select(F.col("c.column_name").alias("column_name"), F.col("_rows").alias("rows"),
                          F.col("c.missing").alias("missing"), (F.col("c.missing") > 0).alias("any_missing"))


COVERAGE_KEY = ["run_time", "bundle", "variable", "level_type", "level", "step_type", "grid_id"]


def store_coverage(store: DataFrame, grid: DataFrame) -> DataFrame:
    """Per run, grid and field (all steps): how much of the grid the store holds.

    steps = distinct forecast steps held, first_step and last_step their range,
    rows = store rows, grid_cells = the grid's cell count, missing_cells =
    steps x grid_cells - rows (cells absent from the steps that are there), and
    null_values = rows whose value is missing. Counted in two aggregates: per
    step first (map-side partial counts), then per field, so no step list is
    ever gathered.
    """
    per_step = store.groupBy(*COVERAGE_KEY, "step_hours").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("value").isNull()).alias("nulls"))
    per_field = per_step.groupBy(*COVERAGE_KEY).agg(
        F.count(F.lit(1)).alias("steps"), F.min("step_hours").alias("first_step"),
        F.max("step_hours").alias("last_step"), F.sum("n").alias("rows"), F.sum("nulls").alias("null_values"))
    sizes = grid.groupBy("grid_id").agg(F.count(F.lit(1)).alias("grid_cells"))
    return (per_field.join(sizes, "grid_id", "left")
            .select(*COVERAGE_KEY, "steps", "first_step", "last_step", "rows", "grid_cells",
                    (F.col("steps") * F.col("grid_cells") - F.col("rows")).alias("missing_cells"),
                    "null_values"))
