"""Shards hold every record once, level and gapless, and maps change by whole slots."""

import zlib
from collections import defaultdict

import numpy as np

from skyloom.llm.sharding import SlotMap, assign, sharded_documents, with_slots, write_shards


def frame(spark, n):
    rows = [(i, None if i % 50 == 0 else "é" * (i * 37 % 400), i) for i in range(n)] + [(3, "again", 0)] * 3
    return rows, spark.createDataFrame(rows, "doc_id long, text string, shard_before int")


def test_every_record_has_one_place_in_level_shards(spark):
    rows, docs = frame(spark, 3000)
    placed, new = assign(with_slots(docs, 512), SlotMap.initial(8, 512))
    found = placed.collect()
    size = lambda t: len((t or "").encode()) + 8
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in found) == sorted((i, size(t), zlib.crc32((t or "").encode())) for i, t, _ in rows)
    places, load = defaultdict(list), defaultdict(int)
    for r in found:
        places[r.shard].append(r.slot)
        load[r.shard] += r.size
    assert sorted(places) == list(range(8)) and all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(load.values()) - min(load.values()) < 0.01 * sum(load.values()) / 8
    assert new.version == 1


def test_new_shards_take_slots_and_old_ones_swap_none():
    rng = np.random.default_rng(1)
    slot_bytes = rng.integers(1, 1000, 4096).astype(float)
    old = SlotMap.initial(24).rebalanced(np.resize(slot_bytes, 8192))
    new = old.rebalanced(np.resize(slot_bytes, 8192), 25)
    moved = new.shard_of != old.shard_of
    assert moved.mean() < 0.06 and (new.shard_of[moved] == 24).mean() > 0.95


def test_maps_and_shards_are_written(spark, tmp_path):
    rows, docs = frame(spark, 200)
    new = SlotMap.initial(3, 64)
    new.save(spark, str(tmp_path / "maps"))
    np.testing.assert_array_equal(SlotMap.load(spark, str(tmp_path / "maps"), 0).shard_of, new.shard_of)
    write_shards(docs, new, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(rows)
    assert assign(with_slots(docs.limit(0), 64), new)[0].collect() == []


def test_a_later_run_edits_the_stored_map(spark, tmp_path):
    _, docs = frame(spark, 3000)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    maps = str(tmp_path / "maps")
    first = {(r.doc_id, r.text_crc32): r.shard for r in sharded_documents(spark, str(tmp_path), maps).collect()}
    docs.unionByName(docs.where("doc_id % 50 = 1").selectExpr("doc_id + 100000 as doc_id", "text", "shard_before")).write.mode("overwrite").parquet(str(tmp_path / "documents.parquet"))
    second = sharded_documents(spark, str(tmp_path), maps).collect()
    assert {r.map_version for r in second} == {2}
    moved = [r for r in second if first.get((r.doc_id, r.text_crc32), r.shard) != r.shard]
    assert len(moved) < 0.2 * len(second)
    write_shards(docs.withColumnRenamed("shard_before", "shard"), SlotMap.latest(spark, maps, 24), str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == docs.count()
