"""Shards of near-equal size by fixed virtual slots.

Records are hashed once into thousands of virtual slots. What is rebalanced is
only the small table that maps slots to shards: the bytes of each slot are
summed, and a new version of the map moves as few slots as bring the shards
level. A record's slot never changes, so a new version moves whole slots.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.staging import materialise
from ..session import make_folder, scratch_dir

SLOTS = 8192
#: Bytes that a record takes besides its text.
RECORD_BYTES = 8


@dataclass(frozen=True)
class SlotMap:
    """The shard of each virtual slot, as of one version."""

    version: int
    shards: int
    shard_of: np.ndarray

    @classmethod
    def initial(cls, shards: int, slots: int = SLOTS) -> SlotMap:
        return cls(0, shards, np.arange(slots) % shards)

    def rebalanced(self, slot_bytes: np.ndarray, shards: int | None = None) -> SlotMap:
        """The next version: slots go from the fullest shard to the emptiest while that levels them.

        With more ``shards`` than before, the new ones start empty and fill up.
        """
        shards = shards or self.shards
        if shards < self.shards:
            raise ValueError("a map cannot lose shards")
        shard_of = self.shard_of.copy()
        load = np.bincount(shard_of, weights=slot_bytes, minlength=shards)
        while True:
            full, empty = int(load.argmax()), int(load.argmin())
            gap = load[full] - load[empty]
            own = np.flatnonzero((shard_of == full) & (slot_bytes > 0) & (slot_bytes < gap))
            if not len(own):
                return SlotMap(self.version + 1, shards, shard_of)
            slot = own[np.abs(slot_bytes[own] - gap / 2).argmin()]
            shard_of[slot] = empty
            load[full] -= slot_bytes[slot]
            load[empty] += slot_bytes[slot]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Add this version to the maps kept in ``folder``."""
        rows = [(self.shards, slot, int(shard)) for slot, shard in enumerate(self.shard_of)]
        spark.createDataFrame(rows, "shards int, virtual_slot int, shard int").coalesce(1).write.parquet(f"{folder}/version={self.version}")

    @classmethod
    def latest(cls, spark: SparkSession, folder: str, shards: int) -> SlotMap:
        """The newest map kept in ``folder``, or the initial one if there is none."""
        make_folder(spark, folder)
        versions = spark.read.schema("shards int, virtual_slot int, shard int, version int").parquet(folder)
        version = versions.agg(F.max("version")).first()[0]
        return cls.initial(shards) if version is None else cls.load(spark, folder, version)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, version: int) -> SlotMap:
        rows = spark.read.parquet(f"{folder}/version={version}").orderBy("virtual_slot").collect()
        return cls(version, rows[0].shards, np.array([r.shard for r in rows]))


def _size(text: Column) -> Column:
    return (F.octet_length(text) + RECORD_BYTES).cast("long")


def _slot(text: Column, slots: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.crc32(text), _size(text)), F.lit(slots)).cast("int")


def with_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32`` and ``virtual_slot`` of each record; a null text has no bytes."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", _size(text).alias("size"), F.crc32(text).alias("text_crc32"), _slot(text, slots).alias("virtual_slot"))


def assign(records: DataFrame, slot_map: SlotMap) -> tuple[DataFrame, SlotMap]:
    """Each record's ``shard`` and ``slot``, its place in the shard, under a rebalanced map.

    ``records`` come from :func:`with_slots`. Only one row per virtual slot
    reaches the driver. Places are numbered within virtual slots and shifted by
    what lies before them in the shard, so no task holds a whole shard.
    """
    slots = len(slot_map.shard_of)
    totals = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).collect()
    slot_bytes, counts = np.zeros(slots), np.zeros(slots, np.int64)
    for r in totals:
        slot_bytes[r.virtual_slot], counts[r.virtual_slot] = r.bytes, r.n
    new = slot_map.rebalanced(slot_bytes)
    order = np.argsort(new.shard_of, kind="stable")
    ends = np.cumsum(counts[order])
    before = np.concatenate([[0], ends])[np.searchsorted(new.shard_of[order], np.arange(new.shards))]
    first = np.zeros(slots, np.int64)
    first[order] = ends - counts[order] - before[new.shard_of[order]]
    places = records.sparkSession.createDataFrame([(i, int(s), int(f)) for i, (s, f) in enumerate(zip(new.shard_of, first))], "virtual_slot int, shard int, first long")
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")) - 1
    return records.withColumn("place", place).join(F.broadcast(places), "virtual_slot").withColumn("slot", F.col("first") + F.col("place")).drop("first", "place"), new


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write ``docs`` as one folder per shard; a shard's virtual slots are dealt to several tasks.

    The shard takes the place of a column ``shard`` that ``docs`` may have.
    """
    places = docs.sparkSession.createDataFrame(list(enumerate(slot_map.shard_of.tolist())), "virtual_slot int, shard int")
    slotted = docs.drop("shard").withColumn("virtual_slot", _slot(F.coalesce("text", F.lit("")), len(slot_map.shard_of)))
    slotted.join(F.broadcast(places), "virtual_slot").repartition("virtual_slot").drop("virtual_slot").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, folder: str, maps: str | None = None) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, with each one's place in its shard.

    The newest map kept in ``maps`` is rebalanced and saved as its next version,
    so that few slots move from run to run. Without ``maps`` a fresh folder is started.
    """
    maps = maps or scratch_dir(spark, "slot-maps")
    records = materialise(with_slots(spark.read.parquet(f"{folder}/documents.parquet")), "sized-records")
    placed, new = assign(records, SlotMap.latest(spark, maps, 24))
    new.save(spark, maps)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", F.lit(new.version).alias("map_version"))
