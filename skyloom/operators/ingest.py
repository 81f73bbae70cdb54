"""Ingest: landed files + message index + decoded cells -> one clean long-form field store.

The store has one row per (field key, grid_id, cell_id), where the field key is
(run_time, bundle, variable, level_type, level, step_type, step_hours). Files are
checked at the message level first (cheap, metadata only); only then are the
decoded cells joined to the surviving messages and deduplicated with a single
shuffle, in tasks whose number follows that of the cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.names import bundle_of_path, is_grib
from ..functions.physics import nan_to_null
from .staging import materialise, tasks_for

FIELD_KEY = ["run_time", "bundle", "variable", "level_type", "level", "step_type", "step_hours"]
STORE_KEY = FIELD_KEY + ["grid_id", "cell_id"]
STORE_COLUMNS = STORE_KEY + ["value"]
# What a field has in common with that of other runs and steps.
SERIES_KEY = ["bundle", "variable", "level_type", "level", "step_type", "grid_id"]
# What the decoded cells of a message have in common.
HEADER = ["message_id", "run_time", "step_hours", "short_name", "type_of_level", "level", "grid_id"]
PROVENANCE = ["source_modified", "message_id"]
# The message index is narrow and far shorter than the decoded cells: up to this many messages (about 100 MB) are broadcast to them.
MAX_BROADCAST_MESSAGES = 1_000_000

# Parameters that carry no short name, identified by (discipline, category, number).
UNNAMED_PARAMETERS = {
    (0, 1, 29): "total_snowfall",
    (0, 1, 233): "snow_liquid_ratio",
}
# Short names the store renames.
STORE_RENAMES = {"gust": "windgust"}

REASON_TRUNCATED = "truncated"
REASON_NO_MESSAGES = "no_messages"


def landed_files(files: DataFrame) -> DataFrame:
    """Distinct forecast files ('.grib2', case-sensitive); a path listed twice counts once."""
    return (files.filter(is_grib("path"))
            .groupBy("path")
            .agg(F.max("length").alias("length"), F.max("modification_time").alias("modification_time")))


def _message_extent(messages: DataFrame) -> DataFrame:
    return (messages.groupBy("path")
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.max(F.col("offset") + F.col("length")).alias("max_end")))


def file_status(files: DataFrame, messages: DataFrame) -> DataFrame:
    """Every landed file with its reject reason (NULL when good)."""
    extent = _message_extent(messages)
    return (landed_files(files).join(extent, "path", "left")
            .withColumn("reason",
                        F.when(F.col("max_end") > F.col("length"), F.lit(REASON_TRUNCATED))
                        .when(F.coalesce(F.col("n_messages"), F.lit(0)) == 0, F.lit(REASON_NO_MESSAGES))))


def quarantine(files: DataFrame, messages: DataFrame) -> DataFrame:
    """Files that ingest rejects, with the reason; the rest go on."""
    return file_status(files, messages).filter(F.col("reason").isNotNull()).select("path", "reason")


def good_files(files: DataFrame, messages: DataFrame) -> DataFrame:
    return (file_status(files, messages).filter(F.col("reason").isNull())
            .select("path", "length", "modification_time"))


def variable_name(short_name, discipline, category, number) -> Column:
    """Store variable name: unnamed parameters by their numeric keys, then renames, else as decoded."""
    sn = F.col(short_name) if isinstance(short_name, str) else short_name
    key = (F.col(discipline), F.col(category), F.col(number))
    expr = None
    for (d, c, n), name in UNNAMED_PARAMETERS.items():
        cond = (key[0] == d) & (key[1] == c) & (key[2] == n)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    for old, new in STORE_RENAMES.items():
        expr = expr.when(sn == old, F.lit(new))
    return expr.otherwise(sn)


def good_messages(files: DataFrame, messages: DataFrame) -> DataFrame:
    """Messages of good files with what the store needs from the message and its file."""
    good = good_files(files, messages).select("path", F.col("modification_time").alias("source_modified"))
    return (messages.select("message_id", "path", "step_type", "discipline", "category", "number")
            .join(good, "path")
            .withColumn("bundle", bundle_of_path("path")))


def candidate_rows(files: DataFrame, messages: DataFrame, values: DataFrame,
                   with_path: bool = False, with_place: bool = False) -> DataFrame:
    """Decoded cells of good files, named and cleaned, with their provenance; not yet deduplicated.

    With ``with_path`` the source file's path is kept too (to split originals from reissues).
    With ``with_place`` each row has its message's ``place`` among all, by file modification time and message_id.
    """
    msgs = good_messages(files, messages)
    extra = ["path"] if with_path else []
    if not with_path:
        msgs = msgs.drop("path")
    if with_place:
        msgs = msgs.orderBy(*PROVENANCE).withColumn("place", F.monotonically_increasing_id())
        extra.append("place")
    if messages.count() <= MAX_BROADCAST_MESSAGES:
        msgs = F.broadcast(msgs)
    return (values.join(msgs, "message_id")
            .select(
                "run_time", "bundle",
                variable_name("short_name", "discipline", "category", "number").alias("variable"),
                F.col("type_of_level").alias("level_type"), "level", "step_type", "step_hours",
                "grid_id", "cell_id",
                nan_to_null("value").alias("value"),
                "source_modified", "message_id", *extra))


_VERSION_TYPE = "decimal(38,0)"


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _two_to(n: int) -> Column:
    return F.lit(str(2 ** n)).cast(_VERSION_TYPE)


def version(modified="source_modified", message_id="message_id") -> Column:
    """One exact, totally ordered number per candidate: file modification time, then message_id.

    version = micros(modified) * 2^64 + (message_id + 2^63), so comparing
    versions compares (modified, message_id) lexicographically. A fixed-width
    decimal keeps ``max`` and ``max_by`` on it in a hash aggregate with a
    map-side partial step, where a struct would force a sort of every row.
    """
    mod = F.col(modified) if isinstance(modified, str) else modified
    msg = F.col(message_id) if isinstance(message_id, str) else message_id
    # Counted from the zoneless fields: a difference of timestamps would take the session's zone and its clock changes.
    seconds = F.unix_date(F.to_date(mod)) * F.lit(86400).cast("long") + F.hour(mod) * 3600 + F.minute(mod) * 60
    micros = (seconds.cast(_VERSION_TYPE) * 1000000 + (F.extract(F.lit("SECOND"), mod) * 1000000).cast("long")).cast(_VERSION_TYPE)
    return micros * _two_to(64) + msg.cast(_VERSION_TYPE) + _two_to(63)


def version_parts(v) -> tuple[Column, Column]:
    """(source_modified, message_id) back from a version."""
    c = F.col(v) if isinstance(v, str) else v
    high = F.floor(c / _two_to(64))
    msg = (c - high * _two_to(64) - _two_to(63)).cast("long")
    return F.timestamp_add("MICROSECOND", high.cast("long"), _epoch()), msg


def resolve_latest(candidates: DataFrame, keep_provenance: bool = False) -> DataFrame:
    """One row per store key: the row of the latest-modified file, then the larger message_id.

    A hash aggregate on the store key with ``max_by(value, version)``: exact
    repeats and superseded messages collapse map-side before the shuffle.
    Where the candidates have a ``place``, that whole number is compared instead.
    """
    if "place" in candidates.columns:
        kept = ["value", *(PROVENANCE if keep_provenance else [])]
        return candidates.groupBy(*STORE_KEY).agg(*[F.max_by(c, "place").alias(c) for c in kept])
    ver = version()
    out = candidates.groupBy(*STORE_KEY).agg(F.max_by("value", ver).alias("value"), F.max(ver).alias("_ver"))
    cols = [F.col(k) for k in STORE_KEY] + [F.col("value")]
    if keep_provenance:
        mod, msg = version_parts("_ver")
        cols += [mod.alias("source_modified"), msg.alias("message_id")]
    return out.select(*cols)


def ingest_forecast_store(files: DataFrame, messages: DataFrame, values: DataFrame,
                          keep_provenance: bool = False, cells: DataFrame | None = None,
                          cluster_by: list[str] | None = None, in_order: bool = False) -> DataFrame:
    """The clean field store built from good files; see the module docstring.

    ``cells`` (grid_id, cell_id), when given, restricts the store to those
    cells. The restriction is applied to the candidate rows before the
    deduplicating shuffle, which is exact because every store key includes
    (grid_id, cell_id): a site query then shuffles only its sites' cells.

    ``cluster_by`` (a subset of the store key), when given, is the hash
    partitioning of the dedup shuffle, so a following aggregate or window
    grouped by those columns (a whole field, say) needs no shuffle of its own.
    ``level`` is left out of it: Spark groups doubles on a normalised form
    (-0.0 as 0.0), which a hash of the raw column would not match, and a field
    across its few levels is still one grid's worth of cells per level. By default
    whole fields stay together. The number of tasks follows that of the decoded cells.

    With ``in_order`` each task takes a range of ``cluster_by`` instead of a hash of it,
    so that what is written by its first columns ends up in few files.
    """
    candidates = candidate_rows(files, messages, values, with_place=True)
    candidates = candidates.select(*STORE_COLUMNS, *(PROVENANCE if keep_provenance else []), "place")
    if cells is not None:
        candidates = candidates.join(cells.select("grid_id", "cell_id"), ["grid_id", "cell_id"], "left_semi")
    else:
        deal = candidates.repartitionByRange if in_order else candidates.repartition
        candidates = deal(tasks_for(values), *[c for c in cluster_by or [*FIELD_KEY, "grid_id"] if c != "level"])
    return resolve_latest(candidates, keep_provenance)


def field_number(store: DataFrame) -> list[str]:
    """``field`` where the store has it: rows grouped by it are in one task already."""
    return [c for c in store.columns if c == "field"]


def numbered_fields(headers: DataFrame, order: list[str]) -> DataFrame:
    """``headers`` (field key, grid_id and provenance of messages) with each message's ``place`` and the number of its ``field``.

    A message's place is that among all by file modification time and message_id. Fields
    are numbered by ``order``, then by the rest of their key.
    """
    key = [*FIELD_KEY, "grid_id"]
    turns = (headers.orderBy(*PROVENANCE).withColumn("place", F.monotonically_increasing_id())
             .orderBy(*dict.fromkeys([*order, *key])).withColumn("turn", F.monotonically_increasing_id()))
    return materialise(turns.withColumn("field", F.min("turn").over(Window.partitionBy(*key))).drop("turn"), "numbered-fields")


def one_field_each(fields: DataFrame) -> bool:
    """Whether the cells of every message belong to one field, so that the message tells their key."""
    return fields.groupBy("message_id").count().filter("count > 1").isEmpty()


def latest_by_number(cells: DataFrame, fields: DataFrame, tasks: int, in_order: bool = False) -> DataFrame:
    """Of ``cells`` (message_id, cell_id, value) the latest of each field and cell, with provenance and ``field``.

    Only numbers travel: a cell is shuffled and compared with the number of its field and
    the place of its message, and gets the field's key back afterwards. Each field is in one
    task, so what is grouped by ``field`` needs no shuffle of its own.
    """
    small = F.broadcast if fields.count() <= MAX_BROADCAST_MESSAGES else lambda df: df
    numbers = cells.join(small(fields.select("message_id", "field", "place")), "message_id").drop("message_id")
    dealt = (numbers.repartitionByRange if in_order else numbers.repartition)(tasks, "field")
    latest = dealt.groupBy("field", "cell_id").agg(F.max_by("value", "place").alias("value"), F.max("place").alias("place"))
    return latest.join(small(fields.drop("field")), "place").select("field", *STORE_COLUMNS, *PROVENANCE)


def message_fields(files: DataFrame, messages: DataFrame, values: DataFrame, order: list[str]) -> DataFrame:
    """:func:`numbered_fields` of all messages that have cells in the store."""
    headers = values.select(*HEADER).distinct().withColumns({"cell_id": F.lit(None).cast("long"), "value": F.lit(None).cast("float")})
    return numbered_fields(candidate_rows(files, messages, headers).drop("cell_id", "value"), order)


def whole_store(files: DataFrame, messages: DataFrame, values: DataFrame, keep_provenance: bool = False,
                in_order_of: list[str] | None = None) -> DataFrame:
    """The store of :func:`ingest_forecast_store` for jobs that take all of it, with the number of each row's ``field``.

    With ``in_order_of`` (columns of the field key and grid_id) each task takes a range of
    fields in that order. Where cells of one message belong to several fields, their keys travel with them
    and ``field`` is left out.
    """
    fields = message_fields(files, messages, values, in_order_of or [])
    if not one_field_each(fields):
        return ingest_forecast_store(files, messages, values, keep_provenance, cluster_by=in_order_of, in_order=bool(in_order_of))
    cells = values.select("message_id", "cell_id", nan_to_null("value").alias("value"))
    store = latest_by_number(cells, fields, tasks_for(values), bool(in_order_of))
    return store if keep_provenance else store.drop(*PROVENANCE)


def series_store(files: DataFrame, messages: DataFrame, values: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The store for jobs that follow each cell through runs and steps, and the fields it holds.

    Each row has the number of its ``series`` for ``SERIES_KEY``, of which only the step type is kept;
    :func:`named_series` gives the rest back. All rows of a series and cell are in one task. Where cells of
    one message belong to several fields, their keys travel with them and ``series`` is left out.
    """
    fields = message_fields(files, messages, values, SERIES_KEY)
    if not one_field_each(fields):
        cluster = [c for c in [*SERIES_KEY, "cell_id"] if c != "level"]
        return ingest_forecast_store(files, messages, values, cluster_by=cluster), fields
    fields = materialise(fields.withColumn("series", F.min("field").over(Window.partitionBy(*SERIES_KEY))), "numbered-series")
    small = F.broadcast if fields.count() <= MAX_BROADCAST_MESSAGES else lambda df: df
    cells = values.select("message_id", "cell_id", nan_to_null("value").alias("value"))
    numbers = cells.join(small(fields.select("message_id", "series", "place")), "message_id").drop("message_id")
    dealt = numbers.repartition(tasks_for(values), "series", "cell_id")
    latest = (dealt.join(small(fields.select("place", "run_time", "step_hours")), "place")
              .groupBy("series", "cell_id", "run_time", "step_hours").agg(F.max_by("value", "place").alias("value")))
    return latest.join(small(fields.select("series", "step_type").distinct()), "series"), fields


def named_series(rows: DataFrame, fields: DataFrame) -> DataFrame:
    """``rows`` with ``SERIES_KEY`` in place of the number of their ``series``, if they have it."""
    if "series" not in rows.columns:
        return rows
    names = fields.select("series", *SERIES_KEY).distinct()
    small = F.broadcast if fields.count() <= MAX_BROADCAST_MESSAGES else lambda df: df
    at = rows.columns.index("series")
    return rows.join(small(names), "series").select(*rows.columns[:at], *SERIES_KEY, *rows.columns[at + 1:])


def latest_rows(rows: DataFrame, in_order_of: list[str]) -> DataFrame:
    """Of written candidate ``rows`` with provenance the latest per store key, each task with a range of fields in the given order."""
    fields = numbered_fields(rows.select(*FIELD_KEY, "grid_id", *PROVENANCE).distinct(), in_order_of)
    if not one_field_each(fields):
        return resolve_latest(rows.repartitionByRange(tasks_for(rows), *in_order_of), keep_provenance=True)
    return latest_by_number(rows.select("message_id", "cell_id", "value"), fields, tasks_for(rows), in_order=True)
