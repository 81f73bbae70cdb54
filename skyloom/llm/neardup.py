"""Near-duplicate documents by circulant MinHash, with every link confirmed on the full word shingles.

A signature needs two random permutations of a fixed universe: the first places
a document's shingles, the second, shifted circularly by one more place for each
coordinate, gives all coordinates as minima. Bands of coordinates put documents
that may be alike into shared buckets. In each bucket the member that shares
most buckets is compared with all others. Documents that those links join need
no more comparison; buckets that still hold separate groups are searched in
full, in blocks of bounded size, and report only links that join groups. So the
work on a group of copies grows with the group and not with its pairs, and no
link between separate groups of a bucket is lost.

With the default 32 bands of 5 coordinates, two documents of similarity 0.8
miss every common bucket with a chance of 3 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.staging import materialise
from .components import components
from .text import Joined, groups, mix, utf8, word_runs

UNIVERSE_BITS = 20
_ROWS = 4096


@dataclass(frozen=True)
class NearDup:
    """Documents link when their ``shingle``-word sets share at least ``percent`` of their union."""

    shingle: int = 5
    percent: int = 80
    bands: int = 32
    band_size: int = 5
    #: Members of a bucket that one task compares with one another.
    block: int = 512


@lru_cache(maxsize=2)
def _permutations(coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """The first permutation, and every circular run of the second as a row."""
    rng, size = np.random.default_rng(1973), 1 << UNIVERSE_BITS
    first, second = rng.permutation(size).astype(np.int32), rng.permutation(size).astype(np.uint32)
    return first, np.lib.stride_tricks.sliding_window_view(np.concatenate([second, second[:coordinates]]), coordinates)


def _distinct_runs(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in order, and their number per text."""
    runs, text_of = word_runs(Joined(texts, lower=True), size)
    order = np.lexsort((runs, text_of))
    runs, text_of = runs[order], text_of[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (text_of[1:] != text_of[:-1])
    return runs[new], np.bincount(text_of[new], minlength=len(texts))


def _minima(runs: np.ndarray, counts: np.ndarray, coordinates: int) -> np.ndarray:
    """The signature of each set; sets without shingles get the largest value everywhere."""
    first, shifted = _permutations(coordinates)
    out = np.full((len(counts), coordinates), np.iinfo(np.uint32).max, np.uint32)
    places, set_of = first[runs >> np.uint64(64 - UNIVERSE_BITS)], np.repeat(np.arange(len(counts)), counts)
    for at in range(0, len(places), _ROWS):
        some = set_of[at:at + _ROWS]
        starts = np.flatnonzero(np.diff(some, prepend=-1))
        least = np.minimum.reduceat(shifted[places[at:at + _ROWS]], starts, axis=0)
        out[some[starts]] = np.minimum(out[some[starts]], least)
    return out


def signatures(docs: DataFrame, params: NearDup) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit key of the shingle set and a hash of each band of the signature."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column(1))
            for part in groups(texts):
                runs, counts = _distinct_runs(texts[part], params.shingle)
                sums = [np.concatenate([[0], np.cumsum(mix(runs ^ np.uint64(seed)))]).astype(np.uint64) for seed in (1, 2)]
                ends = np.cumsum(counts)
                keys = [(s[ends] - s[ends - counts]).view(np.int64) for s in sums]
                bands = _minima(runs, counts, params.bands * params.band_size).reshape(len(counts), params.bands, params.band_size).astype(np.uint64)
                hashed = np.broadcast_to(np.arange(params.bands, dtype=np.uint64), bands.shape[:2])
                for k in range(params.band_size):
                    hashed = mix(hashed * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
                buckets = pa.ListArray.from_arrays(np.arange(len(counts) + 1, dtype=np.int32) * params.bands, hashed.reshape(-1).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0)[part.start:part.stop], pa.array(counts), *map(pa.array, keys), buckets], ["doc_id", "n_shingles", "key_1", "key_2", "buckets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, n_shingles long, key_1 long, key_2 long, buckets array<long>")


def shingle_sets(docs: DataFrame, params: NearDup) -> DataFrame:
    """``doc_id`` and its distinct shingles."""
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column(1))
            for part in groups(texts):
                runs, counts = _distinct_runs(texts[part], params.shingle)
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), runs.view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0)[part.start:part.stop], lists], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(shingle, "doc_id long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are alike."""
    of = lambda c: sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"{c}_set"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.join(of("b"), "b").join(of("a"), "a")
            .where(100 * shared >= percent * (F.size("a_set") + F.size("b_set") - shared)).select("a", "b"))


def _joining_links(percent: int):
    """For one block of a bucket: links between its groups, as few as join what belongs together."""
    def search(table: pa.Table) -> pa.Table:
        node, root = table["node"].to_numpy(), table["root"].to_numpy()
        lists = table["shingles"].combine_chunks()
        size, owner = np.diff(lists.offsets.to_numpy()), np.repeat(np.arange(len(node)), np.diff(lists.offsets.to_numpy()))
        _, column = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        shared = np.zeros((len(node), len(node)), np.float32)
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, _ROWS):
            some = slice(*np.searchsorted(column, [low, low + _ROWS]))
            held = np.zeros((len(node), _ROWS), np.float32)
            held[owner[some], column[some] - low] = 1
            shared += held @ held.T
        alike = 100 * shared >= percent * (size[:, None] + size[None, :] - shared)
        group = np.unique(root, return_inverse=True)[1]
        links = []
        for i, j in np.argwhere(np.triu(alike & (root[:, None] != root[None, :]), 1)):
            if group[i] != group[j]:
                links.append((node[i], node[j]))
                group[group == group[j]] = group[i]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return search


def _remaining_links(members: DataFrame, links: DataFrame, sets: DataFrame, params: NearDup) -> DataFrame:
    """Links within buckets whose members ``links`` leave in separate groups."""
    found = components(links)
    rooted = materialise(members.where("size > 2").join(found, "node", "left").select("bucket", "node", "size", F.coalesce("component", "node").alias("root")), "rooted")
    parted = rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("bucket")
    blocks = F.ceil(F.col("size") / params.block).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    spread = (rooted.join(parted, "bucket").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .select("node", "root", "bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    return (spread.join(sets.withColumnRenamed("doc_id", "node"), "node")
            .groupBy("bucket", "i", "j").applyInArrow(_joining_links(params.percent), "a long, b long"))


def near_duplicates(docs: DataFrame, params: NearDup = NearDup()) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept`` for every row of ``docs`` (``doc_id``, ``text``).

    A component is all that links reach, and its id the smallest ``doc_id`` in it;
    that document is kept. A text without words, or a null one, links with nothing.
    Rows that share a ``doc_id`` count as versions of one document. A row without
    ``doc_id`` lends no id to others and is kept.
    """
    signed = materialise(signatures(docs, params), "signatures")
    key = ["key_1", "key_2", "n_shingles"]
    # Equal sets meet here once, so that groups of exact copies go on as one document.
    nodes = materialise(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*key).agg(F.min("doc_id").alias("node"), F.first("buckets").alias("buckets")), "nodes")
    rows = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = materialise(rows.join(shared, "bucket"), "bucket-members")
    weight = members.groupBy("node").agg(F.sum("size").alias("weight"))
    centre = members.join(weight, "node").groupBy("bucket").agg(F.max(F.struct("weight", "node", "n_shingles")).alias("centre"))
    n, m = F.col("n_shingles"), F.col("centre.n_shingles")
    pairs = materialise(
        members.join(centre, "bucket").where(F.col("node") != F.col("centre.node")).where(100 * F.least(n, m) >= params.percent * F.greatest(n, m))
        .select(F.col("centre.node").alias("a"), F.col("node").alias("b")).distinct(), "pairs")
    sets = materialise(shingle_sets(docs.select(F.col("doc_id").cast("long"), "text").join(members.select(F.col("node").alias("doc_id")).distinct(), "doc_id"), params), "shingle-sets")
    links = materialise(_confirmed(pairs, sets, params.percent), "links")
    rest = materialise(_remaining_links(members, links, sets, params), "more-links")
    found = components(links.unionByName(rest))
    named = nodes.join(found, "node", "left").select(*key, F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return (signed.select("doc_id", *key).join(named, key, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def keep_first(docs: DataFrame, params: NearDup = NearDup()) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each component, the document with the smallest id."""
    gone = near_duplicates(docs, params).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of all documents whose four-word shingles are at least 80 % alike."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), NearDup(shingle=4))
