"""Reissued forecast files: compare them with the originals and upsert them into a store.

A provider reissues a file by landing a corrected copy, with a later
modification time, in a separate folder. The decoded rows of both copies are
candidates for the same store keys. Both the comparison and the upsert are one
grouped aggregate on the store key that keeps the best candidate of each side,
so each needs a single shuffle whatever the number of reissues.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import PARTITION_COLUMNS, WRITE_KEY, read_store, write_store
from .staging import MAX_BROADCAST_ROWS, broadcast_if_small, materialise, tasks_for
from .ingest import FIELD_KEY, PROVENANCE, STORE_COLUMNS, STORE_KEY, latest_rows, version, version_parts

REISSUE_FOLDER = "hrmf.fix"
FIELD = FIELD_KEY + ["grid_id"]
# numpy.allclose defaults: |a - b| <= atol + rtol * |b|
RTOL = 1e-5
ATOL = 1e-8


def in_folder(path, folder: str = REISSUE_FOLDER) -> Column:
    """True when one of the path's folders is named ``folder``."""
    p = F.col(path) if isinstance(path, str) else path
    return (F.instr(p, f"/{folder}/") > 0) | p.startswith(f"{folder}/")


def _side(cond: Column | None, name: str) -> list[Column]:
    """The winning value of the rows meeting ``cond`` and the winner's version (NULL when none)."""
    ver = version() if cond is None else F.when(cond, version())
    return [F.max_by("value", ver).alias(f"{name}_value"), F.max(ver).alias(f"{name}_ver")]


def semi_on(df: DataFrame, keys: DataFrame, cols: list[str], how: str = "left_semi") -> DataFrame:
    """``df`` rows whose ``cols`` match a row of ``keys`` (none with ``left_anti``), NULL matching NULL."""
    k = keys.select(*[F.col(c).alias(f"_k_{c}") for c in cols])
    cond = reduce(lambda a, b: a & b, [df[c].eqNullSafe(k[f"_k_{c}"]) for c in cols])
    return df.join(k, cond, how)


def compare_sides(candidates: DataFrame, rtol: float = RTOL, atol: float = ATOL) -> DataFrame:
    """Original (a) and reissued (b) value of every key of the fields that were reissued.

    ``candidates`` are candidate store rows with provenance and a boolean
    ``reissue``. Each side keeps its own latest message per key. ``close`` is
    true when both sides hold the key and both values are NULL, or both are numbers within the tolerance.
    """
    b_rows = materialise(candidates.filter(F.col("reissue")), "reissued")
    b_fields = broadcast_if_small(materialise(b_rows.select(*FIELD).distinct(), "reissued-fields"))
    scoped = semi_on(candidates.filter(~F.col("reissue")), b_fields, FIELD).unionByName(b_rows)
    sides = scoped.groupBy(*STORE_KEY).agg(*_side(~F.col("reissue"), "a"), *_side(F.col("reissue"), "b"))
    a = F.col("a_value")
    b = F.col("b_value")
    diff = b.cast("double") - a.cast("double")
    within = F.abs(diff) <= F.lit(atol) + F.lit(rtol) * F.abs(b.cast("double"))
    both = F.col("a_ver").isNotNull() & F.col("b_ver").isNotNull()
    close = (F.when(~both, F.lit(False)).when(a.isNull() & b.isNull(), F.lit(True))
             .when(a.isNull() | b.isNull(), F.lit(False))
             .otherwise(within))
    return sides.select(*STORE_KEY, a.alias("value_a"), b.alias("value_b"), diff.alias("difference"),
                        close.alias("close"))


def allclose(compared: DataFrame) -> DataFrame:
    """One verdict over compared rows: all close (true on none), largest difference, mismatches."""
    return compared.agg(
        F.coalesce(F.bool_and("close"), F.lit(True)).alias("all_close"),
        F.max(F.abs(F.col("difference"))).alias("max_abs_diff"),
        F.count_if(~F.col("close")).alias("mismatches"))


def rows_of_partitions(spark: SparkSession, store_path: str, touched: DataFrame) -> DataFrame:
    """Store rows (with provenance) of the (run, bundle, variable) partitions listed in ``touched``.

    When a row count shows the list small, its values prune the store's
    folders at the scan and the exact semi-join is a broadcast; otherwise the
    semi-join is left to the planner.
    """
    existing = read_store(spark, store_path, with_provenance=True)
    if touched.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS:
        parts = touched.collect()
        for c in PARTITION_COLUMNS:
            values = sorted({str(r[c]) for r in parts if r[c] is not None})
            existing = existing.filter(F.col(c).cast("string").isin(values) | F.col(c).isNull())
        touched = F.broadcast(touched)
    # A file without bundle has a partition too, so NULL matches NULL here.
    same = reduce(Column.__and__, (existing[c].eqNullSafe(touched[c]) for c in PARTITION_COLUMNS))
    return existing.join(touched, same, "left_semi")


def merge_into_store(spark: SparkSession, store_path: str, updates: DataFrame, work_path: str) -> DataFrame:
    """Upsert candidate rows into the store at ``store_path``; return the keys whose value changed.

    ``updates`` are candidate store rows with provenance. Only the (run, bundle,
    variable) partitions they touch are read and rewritten. Of these, only fields that
    ``updates`` hold are shuffled; the others are copied as they are read. Per
    key the latest-modified message wins, then the larger message_id, exactly
    as a full rebuild would choose. The merged fields are first written to
    ``work_path``; the touched folders are replaced once all of their rows are written.

    Returns store key, old_value, new_value for keys that are new or whose value
    changed (NULL and a number differ; two NULLs do not).
    """
    updates = materialise(updates.select(*STORE_COLUMNS, *PROVENANCE), "updates")
    fields = broadcast_if_small(materialise(updates.select(*FIELD).distinct(), "updated-fields"))
    existing = rows_of_partitions(spark, store_path, materialise(fields.select(*PARTITION_COLUMNS).distinct(), "touched"))
    cols = STORE_COLUMNS + PROVENANCE
    old = semi_on(existing, fields, FIELD)
    both = (old.select(*cols, F.lit(True).alias("_old"))
            .unionByName(updates.select(*cols, F.lit(False).alias("_old"))))
    # Of the fields that arrive again the store holds about as many cells.
    dealt = both.repartition(2 * tasks_for(updates), *WRITE_KEY)
    merged = dealt.groupBy(*STORE_KEY).agg(*_side(F.col("_old"), "old"), *_side(None, "new"))
    mod, msg = version_parts("new_ver")
    (merged.select(*STORE_KEY,
                   F.col("old_ver").isNotNull().alias("had_old"),
                   F.col("old_value"),
                   F.col("new_value").alias("value"),
                   mod.alias("source_modified"),
                   msg.alias("message_id"))
     .write.mode("overwrite").parquet(work_path))
    done = spark.read.parquet(work_path)
    others = semi_on(existing, fields, FIELD, "left_anti")
    write_store(others.select(*cols).unionByName(done.select(*cols)), store_path, dealt=True)
    changed = ~F.col("had_old") | ~F.col("old_value").eqNullSafe(F.col("value"))
    return done.filter(changed).select(*STORE_KEY, "old_value", F.col("value").alias("new_value"))


def add_to_store(spark: SparkSession, store_path: str, rows: DataFrame, work_path: str) -> None:
    """Upsert candidate rows that mostly belong to fields the store does not hold yet.

    New fields are added as further files of their partitions, so nothing that the store holds
    is read or rewritten for them. The rest is merged. ``rows`` is a written table, since it is read more than once.
    """
    fields = materialise(rows.select(*FIELD).distinct(), "added-fields")
    existing = rows_of_partitions(spark, store_path, materialise(fields.select(*PARTITION_COLUMNS).distinct(), "touched"))
    held = broadcast_if_small(materialise(semi_on(fields, existing.select(*FIELD).distinct(), FIELD), "held-fields"))
    if not held.isEmpty():
        merge_into_store(spark, store_path, semi_on(rows, held, FIELD), work_path)
        rows = semi_on(rows, held, FIELD, "left_anti")
    write_store(latest_rows(rows, WRITE_KEY), store_path, dealt=True, append=True)
