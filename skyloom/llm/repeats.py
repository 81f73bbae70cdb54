"""Repeated passages of whole texts, found byte by byte with suffix order and longest previous factors.

Every window of ``length`` bytes has a minimizer: the least hash among its short
grams. Equal windows have equal minimizers, so neighbouring windows that share
one travel together as a segment, and segments meet by minimizer. Most minimizers
occur once and go no further. Segments that are equal as a whole are repeats
without more work. Where different segments share a minimizer, their bytes are
put in suffix order: a window whose longest previous factor reaches ``length``
has an earlier copy, found at the previous smaller position in that order.

A minimizer with very many different segments, as at the edges of a passage that
countless documents share, is not worked on by one task: its windows are spread
by a hash of their bytes and counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.staging import materialise
from .text import Joined, groups, utf8

_GRAM = 32
_LONGEST_RUN = 1024


@dataclass(frozen=True)
class Repeats:
    """A byte goes when a string of ``length`` bytes that covers it also starts elsewhere.

    With ``keep_first``, only strings with a copy earlier in the order of ids count.
    """

    length: int = 200
    keep_first: bool = False
    #: Different segments of one minimizer that a task puts in suffix order.
    per_task: int = 1000


def _segments(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Text, first window, number of windows, minimizer and hash of each segment, and whether its minimizer recurs in it."""
    joined = Joined(texts)
    if not (joined.lengths >= length).any():
        return (*(np.zeros(0, np.int64),) * 5, np.zeros(0, bool))
    at = np.arange(len(joined.bytes) - _GRAM)
    own = joined.hashes(at, at + _GRAM)
    least, span, grams = own, 1, length - _GRAM + 1
    while 2 * span <= grams:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if span < grams:
        least = np.minimum(least[:span - grams], least[grams - span:])
    starts, counts = joined.starts, np.maximum(joined.lengths - length + 1, 0)
    first = np.zeros(len(least) + 1, bool)
    first[1:-1] = least[1:] != least[:-1]
    first[starts[counts > 0]] = True
    inside = np.zeros(len(least) + 2, np.int64)
    np.add.at(inside, starts[counts > 0], 1)
    np.add.at(inside, (starts + counts)[counts > 0], -1)
    inside = np.cumsum(inside)[:len(least)] > 0
    begin = np.flatnonzero(first[:-1] & inside)
    text_of = joined.text_of(begin)
    windows = np.minimum(np.append(begin[1:], len(joined.bytes)), (starts + counts)[text_of]) - begin
    pieces = -(-windows // _LONGEST_RUN)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin, windows, text_of = np.repeat(begin, pieces) + nth * _LONGEST_RUN, np.minimum(np.repeat(windows, pieces) - nth * _LONGEST_RUN, _LONGEST_RUN), np.repeat(text_of, pieces)
    width = windows + grams - 1
    ends = np.cumsum(width)
    inner = own[np.arange(ends[-1]) + np.repeat(begin - ends + width, width)] == np.repeat(least[begin], width)
    recurs = np.add.reduceat(inner.astype(np.int32), ends - width) > 1
    return text_of, begin - starts[text_of], windows, least[begin].view(np.int64), joined.hashes(begin, begin + windows + length - 1).view(np.int64), recurs


def _last_smaller(values: np.ndarray) -> np.ndarray:
    """For each value the index of the last smaller one before it, or -1.

    ``least[k]`` holds the minimum of the 2^k values up to each index, so that a search skips larger values by halves.
    """
    least = [values]
    while 2 ** len(least) <= len(values):
        last, span = least[-1], 2 ** (len(least) - 1)
        least.append(np.concatenate([last[:span], np.minimum(last[span:], last[:-span])]))
    at = np.arange(-1, len(values) - 1)
    for k in range(len(least) - 1, -1, -1):
        at = np.where((at >= 0) & (least[k][at] > values), np.maximum(at - 2**k, -1), at)
    return at


def longest_previous_factors(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """How far, up to ``length`` bytes, the string at each start matches one that starts earlier, and the index of that start.

    ``starts`` rise, and ``length`` bytes from each lie within ``data``. The strings are put
    in suffix order, equal ones by position, by ranks of 8 bytes that are doubled until they
    cover the length. The longest earlier match stands at the previous or next smaller
    position in that order. The same ranks, taken from long to short, measure a match.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    ranks = {n: np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, n)[:len(data)]).view(f">u{n}")[:, 0] for n in (1, 2, 4, 8)}
    ranks[8], span = np.unique(ranks[8].astype(np.uint64), return_inverse=True)[1], 8
    while 2 * span < length:
        after = np.zeros_like(ranks[span])
        after[:-span] = ranks[span][span:]
        ranks[2 * span], span = np.unique(ranks[span] * len(data) + after, return_inverse=True)[1], 2 * span
    order = np.argsort(ranks[span][starts] * len(data) + ranks[span][starts + length - span], kind="stable").astype(np.int32)
    longest, source = np.zeros(len(starts), np.int64), np.full(len(starts), -1)
    for towards in (order, order[::-1]):
        near = _last_smaller(towards)
        own, other = towards[near >= 0], towards[near[near >= 0]]
        match = np.zeros(len(own), np.int64)
        # One byte more, since the spans alone add up to one less than twice the longest.
        for n in (1, *sorted(ranks, reverse=True)):
            # Beyond the end of the data a match has its full length already.
            a, b = (np.minimum(starts[i] + match, len(data) - 1) for i in (own, other))
            match += n * (ranks[n][a] == ranks[n][b])
        match = np.minimum(match, length)
        longer = match > longest[own]
        longest[own[longer]], source[own[longer]] = match[longer], other[longer]
    return longest, source


def _with_copies(data: np.ndarray, starts: np.ndarray, length: int, keep_first: bool) -> np.ndarray:
    """Which strings have a previous factor of full length or, unless the first is kept, are one."""
    longest, source = longest_previous_factors(data, starts, length)
    out = longest == length
    if not keep_first:
        out[source[out]] = True
    return out


def _ranges(flags: np.ndarray, part_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of each run of flags within one part."""
    edge = np.flatnonzero(np.diff(part_of, prepend=-1, append=-1))
    before = np.concatenate([[False], flags[:-1]])
    after = np.concatenate([flags[1:], [False]])
    before[edge[:-1]], after[edge[1:] - 1] = False, False
    return np.flatnonzero(flags & ~before), np.flatnonzero(flags & ~after)


_FOUND = "minimizer long, segment long, low int, high int"


def _found(table: pa.Table, windows: np.ndarray, flags: np.ndarray) -> pa.RecordBatch:
    part_of = np.repeat(np.arange(len(windows)), windows)
    low, high = _ranges(flags, part_of)
    base = np.cumsum(windows) - windows
    of = part_of[low]
    return pa.RecordBatch.from_arrays(
        [pa.array(table["minimizer"].to_numpy()[of]), pa.array(table["segment"].to_numpy()[of]), pa.array((low - base[of]).astype(np.int32)), pa.array((high - base[of]).astype(np.int32))],
        ["minimizer", "segment", "low", "high"])


def _in_suffix_order(params: Repeats, limit: int = 1_000_000):
    """Searches a partition sorted by minimizer, some whole minimizers at a time."""
    def search(table: pa.Table) -> pa.RecordBatch:
        parts = table["bytes"].to_pylist()
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        windows = sizes - params.length + 1
        base = np.cumsum(sizes) - sizes
        starts = np.arange(windows.sum()) + np.repeat(base - np.cumsum(windows) + windows, windows)
        return _found(table, windows, _with_copies(np.frombuffer(b"".join(parts), np.uint8), starts, params.length, params.keep_first))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            for at in range(0, len(batch), 1000):
                piece = batch.slice(at, 1000)
                last = piece["minimizer"][0].as_py()
                if size > limit and held[-1]["minimizer"][-1].as_py() != last:
                    yield search(pa.Table.from_batches(held))
                    held, size = [], 0
                elif size > limit:
                    own = piece["minimizer"].to_numpy()
                    cut = int(np.argmax(own != last)) if (own != last).any() else 0
                    if cut:
                        yield search(pa.Table.from_batches([*held, piece.slice(0, cut)]))
                        piece, held, size = piece.slice(cut), [], 0
                held.append(piece)
                size += piece["bytes"].nbytes
        if held:
            yield search(pa.Table.from_batches(held))

    return run


def _window_hashes(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                piece = batch.slice(at, 500)
                joined = Joined(piece["bytes"].to_pylist())
                windows = joined.lengths - length + 1
                of = np.repeat(np.arange(len(windows)), windows)
                place = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
                begin = joined.starts[of] + place
                columns = [piece[c].take(pa.array(of)) for c in ("minimizer", "segment", "doc_id", "key", "start")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(place.astype(np.int32)), pa.array(joined.hashes(begin, begin + length).view(np.int64))], ["minimizer", "segment", "doc_id", "key", "start", "low", "window"])

    return run


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``key`` for each different row of id and text."""
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("key"), F.coalesce("text", F.lit("")).alias("text"))


def repeated_windows(docs: DataFrame, params: Repeats = Repeats()) -> DataFrame:
    """``key``, ``low``, ``high``: runs of starts of repeated strings in the text with that key (see :func:`remove_repeats`)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch["text"])
            for part in groups(texts):
                text_of, start, windows, minimizer, segment, recurs = _segments(texts[part], params.length)
                of = pa.array(text_of + part.start)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(of), batch["key"].take(of), pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32)), pa.array(minimizer), pa.array(segment), pa.array(recurs)], ["doc_id", "key", "start", "windows", "minimizer", "segment", "recurs"])

    long_texts = _keyed(docs).where(F.octet_length("text") >= params.length)
    segments = materialise(long_texts.mapInArrow(cut, "doc_id long, key long, start int, windows int, minimizer long, segment long, recurs boolean"), "segments")
    shared = segments.groupBy("minimizer").agg(F.count(F.lit(1)).alias("n"), F.max("recurs").alias("recurs")).where("n > 1 or recurs").select("minimizer")
    segments = materialise(segments.join(shared, "minimizer"), "shared-segments")
    place = F.struct("doc_id", "key", "start")
    distinct = materialise(segments.groupBy("minimizer", "segment", "windows").agg(F.count(F.lit(1)).alias("n"), F.max("recurs").alias("recurs"), F.min(place).alias("first")), "distinct-segments")
    varied = distinct.groupBy("minimizer").agg(F.count(F.lit(1)).alias("kinds"), F.max("recurs").alias("recurs")).where("kinds > 1 or recurs").drop("recurs")
    size = F.col("windows") + (params.length - 1)
    text = materialise(
        distinct.join(varied, "minimizer").select("minimizer", "segment", "kinds", "first.*", size.alias("size"))
        .join(_keyed(docs).where(F.octet_length("text") >= params.length).select("key", "text"), "key")
        .select("minimizer", "segment", "kinds", "doc_id", "key", "start", F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("size")).alias("bytes"))
        .dropDuplicates(["minimizer", "segment"]), "segment-bytes")
    ordered = (text.where(F.col("kinds") <= params.per_task).repartition("minimizer").sortWithinPartitions("minimizer", "doc_id", "key", "start")
               .select("minimizer", "segment", "bytes").mapInArrow(_in_suffix_order(params), _FOUND))
    windows = text.where(F.col("kinds") > params.per_task).drop("kinds").mapInArrow(_window_hashes(params.length), "minimizer long, segment long, doc_id long, key long, start int, low int, window long")
    own = F.struct("doc_id", "key", (F.col("start") + F.col("low")).alias("at"))
    copied = windows.groupBy("minimizer", "window").agg(F.count(F.lit(1)).alias("n"), F.min(own).alias("earliest")).where("n > 1")
    spread = windows.join(copied, ["minimizer", "window"]).where((own != F.col("earliest")) | F.lit(not params.keep_first)).select("minimizer", "segment", "low", F.col("low").alias("high"))
    whole = distinct.where("n > 1").select("minimizer", "segment", F.lit(0).alias("low"), (F.col("windows") - 1).alias("high"), F.lit(False).alias("first"))
    # With ``keep_first``, what suffix order tells of a segment holds for its first copy; later copies go as a whole.
    found = ordered.unionByName(spread).withColumn("first", F.lit(True)).unionByName(whole)
    firsts = distinct.select("minimizer", "segment", F.col("first.key").alias("first_key"), F.col("first.start").alias("first_start"))
    placed = segments.join(found, ["minimizer", "segment"])
    if params.keep_first:
        is_first = (F.col("key") == F.col("first_key")) & (F.col("start") == F.col("first_start"))
        placed = placed.join(firsts, ["minimizer", "segment"]).where(F.col("first") == is_first)
    return placed.select("key", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))


def remove_repeats(docs: DataFrame, params: Repeats = Repeats()) -> DataFrame:
    """A row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept``, joined.

    Matches never cross documents. A null text is empty. Repeated rows are
    copies of one another; with ``keep_first`` rows equal in id and text are one
    document and keep the same bytes. Cuts may fall inside a character.
    """
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(utf8(batch["text"]), batch["runs"].to_pylist()):
                ends, kept, at = [], [], 0
                for low, high in sorted((r["low"], r["high"] + params.length) for r in runs or ()):
                    if ends and low <= ends[-1][1]:
                        ends[-1][1] = max(ends[-1][1], high)
                    else:
                        ends.append([low, high])
                for low, high in ends:
                    kept.append(text[at:low])
                    at = high
                kept = b"".join([*kept, text[at:]])
                rows.append((len(text), len(text) - len(kept), len(ends), kept))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    runs = repeated_windows(docs, params).groupBy("key").agg(F.collect_set(F.struct("low", "high")).alias("runs"))
    return _keyed(docs).join(runs, "key", "left").select("doc_id", "text", "runs").mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
