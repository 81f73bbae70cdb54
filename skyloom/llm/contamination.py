"""Benchmark items inside documents: MinHash containment search over size classes of items.

An item is short and a document may be long, so their sketches as sets never
meet. Instead each item is known by the shingles that a random order puts first,
and a document that holds any of them is a candidate. Items are partitioned by
size: a class takes so many shingles that a document with the asked share of the
item must hold one of them; large items need no more than ``most_probes``, with a
chance of under one in a million to miss. Candidates are confirmed on all
shingles of the item. Documents are not shuffled unless very many are candidates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.staging import broadcast_if_small, materialise


@dataclass(frozen=True)
class Containment:
    """A document is contaminated when it holds ``percent`` of an item's ``shingle``-word runs."""

    shingle: int = 5
    percent: int = 80
    most_probes: int = 12
    #: Shingles of the items that one pass over the documents looks for; this bounds what is broadcast.
    per_pass: int = 500_000


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _runs(words: str, size: int) -> Column:
    """Hashes of all runs of ``size`` words."""
    own = F.transform(F.sequence(F.lit(0), F.size(words) - size), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size))))
    return F.when(F.size(words) >= size, own).otherwise(F.array().cast("array<long>"))


def _items(benchmark: DataFrame, params: Containment) -> DataFrame:
    """``item_id``, the run length its shingles have, the distinct shingles and those that find it."""
    words = benchmark.select("item_id", _words("text").alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(params.shingle))
    runs = F.coalesce(*(F.when(length == k, _runs("words", k)) for k in range(1, params.shingle + 1)))
    items = words.select("item_id", length.alias("length"), F.array_distinct(runs).alias("item_runs"))
    upper = F.pow(2.0, F.ceil(F.log2(F.size("item_runs").cast("double"))))
    probes = F.least(F.floor(upper * (1 - params.percent / 100)) + 1, F.lit(params.most_probes)).cast("int")
    ranked = F.array_sort(F.transform("item_runs", lambda r: F.struct(F.xxhash64(F.lit(17), r).alias("rank"), r.alias("run"))))
    return items.select("*", F.slice(ranked, F.lit(1), probes).getField("run").alias("probes"))


def contaminated(docs: DataFrame, benchmark: DataFrame, params: Containment = Containment()) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_runs`` of the item and ``n_shared`` for each item that a document holds.

    Letter case does not count. An item with fewer words than a shingle must
    occur as a whole; one without words, or a null text, is never found. Repeated
    rows give one result, and a row without ``doc_id`` gives none. A benchmark too large for one pass is searched in parts.
    """
    items = materialise(_items(benchmark, params), "benchmark-items")
    sizes = items.groupBy("length").agg(F.sum(F.size("item_runs")).alias("total")).collect()
    found = docs.select("doc_id", F.lit(None).cast(benchmark.schema["item_id"].dataType).alias("item_id"), F.lit(0).alias("n_runs"), F.lit(0).alias("n_shared")).where("false")
    for length, total in sizes:
        passes = math.ceil(total / params.per_pass)
        for k in range(passes):
            part = items.where((F.col("length") == length) & (F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k))
            probes = part.select("item_id", F.explode("probes").alias("run"))
            # explode_outer: for explode, the optimizer adds a filter below that computes the runs anew for every word.
            runs = docs.select("doc_id", _words("text").alias("words")).select("doc_id", F.explode_outer(_runs("words", length)).alias("run"))
            candidates = materialise(runs.join(F.broadcast(probes), "run").groupBy("doc_id").agg(F.collect_set("item_id").alias("items")), "candidates")
            held = (docs.select("doc_id", "text").join(broadcast_if_small(candidates), "doc_id").select("doc_id", "items", _words("text").alias("words"))
                    .select("doc_id", "items", _runs("words", length).alias("doc_runs")).select("doc_id", "doc_runs", F.explode_outer("items").alias("item_id")))
            shared = F.size(F.array_intersect("doc_runs", "item_runs"))
            hits = held.join(F.broadcast(part.select("item_id", "item_runs")), "item_id").select("doc_id", "item_id", F.size("item_runs").alias("n_runs"), shared.alias("n_shared"))
            found = found.unionByName(hits.where(100 * F.col("n_shared") >= params.percent * F.col("n_runs")))
    return found.groupBy("doc_id", "item_id").agg(F.max("n_runs").alias("n_runs"), F.max("n_shared").alias("n_shared"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, params: Containment = Containment()) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    found = materialise(contaminated(docs, benchmark, params).select("doc_id").distinct(), "contaminated")
    return docs.join(broadcast_if_small(found), "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return contaminated(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark")))
