"""Ingest forecast files as they land, each file once, surviving restarts.

The stream carries listing rows (path, modification_time, length): either a
``binaryFile`` stream over the landing folder (``landing_stream``) or a feed of
listing notifications. Each micro-batch:

1. keeps the '.grib2' paths that no earlier batch handled, those listed again
   with a larger length or a later time, and those that had no messages then
   but have some now,
2. checks them against the message index exactly as the batch ingest does and
   records every handled path with its reject reason (NULL when good),
3. appends the decoded, named and cleaned rows of the good files, with their
   provenance, to a landing table,
4. adds these rows to the partitioned store: new fields as further files, the others merged,
   where the latest-modified file wins, then the larger message id, as in the batch ingest.

Handled files and landing rows are written into a folder named by the batch id and
overwritten as a whole, so a batch replayed after a failure rewrites the same
rows instead of adding copies. A merge that stopped halfway is repeated from
the landing rows of all batches. The stream's checkpoint (the file source's log of
seen files and the batch commits) makes a restart pick up where it stopped.

Index and decoded cells are read anew for each batch, since they grow while the
stream runs. A file's index rows land together, and so do the cells of a message.
A good file some of whose messages have no cells yet is taken again once they have.

Only partitions with fields that arrive again are rewritten. A batch leaves a few files in
each partition it adds to.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.ingest import (PROVENANCE, REASON_NO_MESSAGES, STORE_COLUMNS, candidate_rows, file_status,
                                landed_files)
from ..operators.reissue import add_to_store, semi_on
from ..operators.staging import broadcast_if_small, materialise
from ..session import make_folder, scratch_dir
from ..sources.store import PARTITION_COLUMNS, PROVENANCE_SCHEMA, read_store
from ..sources.tables import SCHEMAS

HANDLED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampNTZType()),
    T.StructField("length", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("waiting", T.ArrayType(T.LongType())),
    T.StructField("batch_id", T.LongType()),
])


# The binaryFile source's columns; a stream must be given them up front.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def landing_stream(spark: SparkSession, folder: str, glob: str = "*.grib2", plain_local_paths: bool = True) -> DataFrame:
    """Listing rows of files landing under ``folder`` (recursively), without reading their contents.

    The source reports local files as ``file:`` URIs; with ``plain_local_paths``
    they are given as plain absolute paths, the form a message index written by
    local tools uses, so listing and index join on the path.
    """
    path = F.col("path")
    if plain_local_paths:
        path = F.regexp_replace(path, r"^file:(//)?", "")
    return (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
            .option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
            .load(folder)
            .select(path.alias("path"), F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
                    "length"))


def listing_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Listing rows arriving as Parquet files in ``folder``, ``files_per_batch`` files per micro-batch."""
    return (spark.readStream.schema(SCHEMAS["forecast_files"])
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


class IncrementalIngest:
    """The per-batch ingest step and the tables it maintains under ``root``.

    ``root`` holds ``handled`` (every decision on a path, with its reject reason and
    the messages ``waiting`` for their cells) and ``landing`` (candidate store rows
    with provenance), both partitioned by ``batch_id``, and the ``store``. ``messages`` and ``values`` are called in each batch and read
    the message index and the decoded cells as they are then.
    """

    def __init__(self, root: str, messages: Callable[[], DataFrame], values: Callable[[], DataFrame]):
        self.root = root.rstrip("/")
        self.messages = messages
        self.values = values

    @property
    def handled_path(self) -> str:
        return f"{self.root}/handled"

    @property
    def landing_path(self) -> str:
        return f"{self.root}/landing"

    @property
    def store_path(self) -> str:
        return f"{self.root}/store"

    def _cells_of(self, messages: DataFrame) -> DataFrame:
        """Decoded cells of ``messages``; the range of their ids lets the scan skip what other batches landed."""
        first, last = messages.agg(F.min("message_id"), F.max("message_id")).first()
        return self.values().filter(F.col("message_id").between(first, last) if first is not None else F.lit(False))

    def _to_check(self, listed: DataFrame, before: DataFrame, messages: DataFrame) -> DataFrame:
        """New files, files listed with more than before, and files whose index has landed since."""
        decided = before.groupBy("path").agg(
            F.max("length").alias("old_length"), F.max("modification_time").alias("old_time"),
            F.max_by("reason", "batch_id").alias("reason"), F.max_by("waiting", "batch_id").alias("waiting"), F.lit(True).alias("known"))
        more = (F.col("length") > F.col("old_length")) | (F.col("modification_time") > F.col("old_time"))
        changed = (listed.join(decided, "path", "left").filter(F.col("known").isNull() | more)
                   .select("path", F.greatest("modification_time", "old_time").alias("modification_time"),
                           F.greatest("length", "old_length").alias("length")))
        late = (decided.filter(F.col("reason") == REASON_NO_MESSAGES).join(messages.select("path"), "path", "left_semi")
                .select("path", F.col("old_time").alias("modification_time"), F.col("old_length").alias("length")))
        waiting = materialise(decided.select("path", "old_time", "old_length", F.explode("waiting").alias("message_id")), "waiting-messages")
        decoded = (waiting.join(self._cells_of(waiting).select("message_id"), "message_id", "left_semi")
                   .select("path", F.col("old_time").alias("modification_time"), F.col("old_length").alias("length")))
        return landed_files(changed.unionByName(late).unionByName(decoded))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        for path in (self.handled_path, self.landing_path, self.store_path):
            make_folder(spark, path)
        handled = spark.read.schema(HANDLED_SCHEMA).parquet(self.handled_path)
        replayed = not handled.filter(F.col("batch_id") == batch_id).isEmpty()
        messages = self.messages()
        files = materialise(self._to_check(landed_files(batch), handled.filter(F.col("batch_id") < batch_id), messages), "stream-files")
        messages = materialise(messages.join(files.select("path"), "path", "left_semi"), "stream-messages")

        landing = f"{self.landing_path}/batch_id={batch_id}"
        candidate_rows(files, messages, self._cells_of(messages)).select(*STORE_COLUMNS, *PROVENANCE).write.mode("overwrite").parquet(landing)
        rows = spark.read.schema(PROVENANCE_SCHEMA).parquet(landing)
        waiting = (messages.join(rows.select("message_id").distinct(), "message_id", "left_anti")
                   .groupBy("path").agg(F.collect_list("message_id").alias("waiting")))
        (file_status(files, messages).join(waiting, "path", "left")
         .select("path", "modification_time", "length", "reason", F.when(F.col("reason").isNull(), F.col("waiting")).alias("waiting"))
         .write.mode("overwrite").parquet(f"{self.handled_path}/batch_id={batch_id}"))
        if replayed:
            touched = broadcast_if_small(materialise(rows.select(*PARTITION_COLUMNS).distinct(), "touched"))
            rows = semi_on(self.landing(spark), touched, PARTITION_COLUMNS)
        if not rows.isEmpty():
            add_to_store(spark, self.store_path, rows, scratch_dir(spark, "merge"))

    def start(self, listings: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = listings.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def landing(self, spark: SparkSession) -> DataFrame:
        """Candidate rows appended so far (readable after each batch)."""
        return spark.read.schema(PROVENANCE_SCHEMA).parquet(self.landing_path)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Files whose last decision was to reject them, with the reason."""
        return (spark.read.schema(HANDLED_SCHEMA).parquet(self.handled_path)
                .groupBy("path").agg(F.max_by("reason", "batch_id").alias("reason"))
                .filter(F.col("reason").isNotNull()).select("path", "reason"))

    def store(self, spark: SparkSession) -> DataFrame:
        """The field store as of the batches handled so far."""
        return read_store(spark, self.store_path)
