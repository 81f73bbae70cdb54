"""Byte-level byte-pair encoding and decoding of whole tables, in numpy matrices.

A text is cut by the tokenizer's split pattern, and each distinct piece is
encoded once. Pieces of like length share a padded matrix of token ids. In each
round every row merges its leftmost pair of minimum rank, found in a hash table
of pairs, and the matrix closes up by one column; rows without a pair leave it.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from .text import groups, mix, utf8

#: The characters of Unicode's White_Space property. Libraries differ on what else \\s holds.
_SPACE = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
#: How the texts of .tiktoken rank files are cut into pieces.
SPLIT_PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
_NONE = np.int32(2**31 - 1)
#: Pieces longer than one of these and no longer than the next share a matrix. Those
#: beyond the last are merged one by one from a heap, in the same order.
_ROW_LENGTHS = (0, 3, 5, 8, 12, 18, 28, 48, 96, 256)
#: Distinct pieces whose ids a process remembers.
_REMEMBERED = 400_000


class Ragged:
    """Arrays of different lengths in one, to be joined in any order."""

    def __init__(self, parts: list[bytes]):
        self.flat = np.frombuffer(b"".join(parts), np.uint8)
        self.sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def join(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chosen parts one after another, and the end of each."""
        return _join(self.flat, self.starts[which], self.sizes[which])


def _join(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ends = np.cumsum(sizes)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)], ends


class _Pieces(dict):
    """Numbers pieces in the order in which they are first asked for."""

    def __missing__(self, piece: str) -> int:
        self[piece] = n = len(self)
        return n


class Tokenizer:
    """The merges of a rank table: one line per token, its bytes in base 64 and its rank."""

    def __init__(self, table: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, table.splitlines())}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.bytes_of = Ragged(tokens)
        self.digits_of = Ragged([b"%d " % i for i in range(len(tokens))])
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self._store_pairs(np.fromiter(pairs, np.uint64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs)))
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._forget()

    def _store_pairs(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        """Open addressing: a pair lies at its hash or at the next free place."""
        self._mask = np.uint64((1 << (4 * len(keys) + 16).bit_length()) - 1)
        self._keys, self._ranks = np.full(int(self._mask) + 1, 2**64 - 1, np.uint64), np.full(int(self._mask) + 1, _NONE, np.int32)
        place = mix(keys) & self._mask
        while len(keys):
            free = np.flatnonzero(self._keys[place] == 2**64 - 1)
            _, first = np.unique(place[free], return_index=True)
            put = free[first]
            self._keys[place[put]], self._ranks[place[put]] = keys[put], ranks[put]
            rest = np.ones(len(keys), bool)
            rest[put] = False
            keys, ranks, place = keys[rest], ranks[rest], (place[rest] + np.uint64(1)) & self._mask

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, or the largest number where no token joins them; negative ids join with nothing."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64) & np.uint64(0xFFFFFFFF)
        place = mix(keys) & self._mask
        out = np.full(keys.shape, _NONE, np.int32)
        open_ = np.nonzero((left >= 0) & (right >= 0))
        while len(open_[0]):
            at = place[open_]
            held = self._keys[at]
            hit = held == keys[open_]
            out[tuple(i[hit] for i in open_)] = self._ranks[at[hit]]
            on = ~hit & (held != 2**64 - 1)
            open_ = tuple(i[on] for i in open_)
            place[open_] = (place[open_] + np.uint64(1)) & self._mask
        return out

    def _merge_rows(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge the rows of a matrix padded with -1; yields row numbers and their final ids as rows leave it."""
        rows, ranks = np.arange(len(ids)), self.pair_ranks(ids[:, :-1], ids[:, 1:])
        while len(rows):
            if not ranks.shape[1]:
                yield rows, ids
                return
            at = ranks.argmin(axis=1)
            best = np.take_along_axis(ranks, at[:, None], 1)[:, 0]
            done = best == _NONE
            if done.any():
                yield rows[done], ids[done]
                rows, ids, ranks, at, best = rows[~done], ids[~done], ranks[~done], at[~done], best[~done]
                if not len(rows):
                    return
            line = np.arange(len(rows))
            columns = np.arange(ids.shape[1] - 1)[None, :]
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), 1)
            ids[line, at] = best
            ranks = np.take_along_axis(ranks, columns[:, :-1] + (columns[:, :-1] >= at[:, None]), 1)
            for left in (at - 1, at):
                some = (left >= 0) & (left + 1 < ids.shape[1])
                i, j = line[some], left[some]
                ranks[i, j] = self.pair_ranks(ids[i, j], ids[i, j + 1])

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one long piece: the leftmost pair of minimum rank comes first from a heap."""
        get, ranks, n = self.ranks.get, [], len(piece)
        start, end, before = list(range(n)), list(range(1, n + 1)), list(range(-1, n - 1))
        rank_at = lambda i: get(piece[i:end[end[i]]]) if end[i] < n else None
        for i in range(n):
            if (r := rank_at(i)) is not None:
                ranks.append((r, i))
        heapq.heapify(ranks)
        while ranks:
            rank, i = heapq.heappop(ranks)
            if start[i] is None or rank_at(i) != rank:
                continue
            gone = end[i]
            start[gone], end[i] = None, end[gone]
            if end[i] < n:
                before[end[i]] = i
            for k in (before[i], i):
                if k >= 0 and (r := rank_at(k)) is not None:
                    heapq.heappush(ranks, (r, k))
        return [self.ranks[piece[i:end[i]]] for i in start if i is not None]

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces one after another, and their number per piece."""
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        whole = np.fromiter((self.ranks.get(p, -1) for p in pieces), np.int64, len(pieces))
        at = np.flatnonzero(whole >= 0)
        found.append((at, np.ones(len(at), np.int64), whole[at].astype(np.int32)))
        for i in np.flatnonzero((whole < 0) & (sizes > _ROW_LENGTHS[-1])):
            ids = self._merge_long(pieces[i])
            found.append((np.array([i]), np.array([len(ids)]), np.array(ids, np.int32)))
        for least, most in zip(_ROW_LENGTHS, _ROW_LENGTHS[1:]):
            at = np.flatnonzero((whole < 0) & (sizes > least) & (sizes <= most))
            for low in range(0, len(at), 20_000):
                some = at[low:low + 20_000]
                own, width = sizes[some], int(sizes[some].max())
                ids = np.full((len(some), width), -1, np.int32)
                ids[np.arange(width) < own[:, None]] = self.byte_ids[np.frombuffer(b"".join([pieces[i] for i in some]), np.uint8)]
                for rows, final in self._merge_rows(ids):
                    used = final >= 0
                    found.append((some[rows], used.sum(axis=1), final[used]))
        where, counts, flat = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(where, kind="stable")
        starts = np.cumsum(counts) - counts
        return _join(flat, starts[order], counts[order])[0], counts[order]

    def _forget(self) -> None:
        self._known, self._ids, self._counts = _Pieces(), np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and their number per text."""
        if len(self._known) > _REMEMBERED:
            self._forget()
        known, before = self._known, len(self._known)
        split = [[known[p] for p in self._split(t)] for t in texts]
        if len(known) > before:
            fresh = [*islice(reversed(known), len(known) - before)][::-1]
            ids, counts = self.encode_pieces([p.encode() for p in fresh])
            self._ids, self._counts = np.concatenate([self._ids, ids]), np.concatenate([self._counts, counts])
        which = np.fromiter(chain.from_iterable(split), np.int64, sum(map(len, split)))
        starts = np.cumsum(self._counts) - self._counts
        ids, ends = _join(self._ids, starts[which], self._counts[which])
        ends = np.concatenate([[0], ends])
        pieces = np.concatenate([[0], np.cumsum(np.fromiter(map(len, split), np.int64, len(split)))])
        return ids, np.diff(ends[pieces])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The bytes of each text from its ids."""
        return _cut(self.bytes_of, ids, counts)

    def decimals(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """Each text's ids as decimal numbers with one space between them."""
        return [x[:-1] for x in _cut(self.digits_of, ids, counts)]


def _cut(table: Ragged, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
    joined, ends = table.join(ids)
    at = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
    joined = joined.tobytes()
    return [joined[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]


@lru_cache(maxsize=2)
def tokenizer(table: bytes) -> Tokenizer:
    """One tokenizer per process for each rank table."""
    return Tokenizer(table)


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A rank table from ``folder``, by default the one that TOKENIZER_DIR names. It travels to the executors with the job."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _encoded(table: bytes, column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    texts = utf8(column)
    for part in groups(texts):
        yield part, *tokenizer(table).encode([t.decode() for t in texts[part]])


def _per_text(docs: DataFrame, table: bytes, columns: str, make: Callable[[np.ndarray, np.ndarray], list[pa.Array]]) -> DataFrame:
    names = ["doc_id", *(c.split()[0] for c in columns.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, ids, counts in _encoded(table, batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0)[part.start:part.stop], *make(ids, counts)], names)

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {columns}")


def encode_and_decode(docs: DataFrame, table: bytes) -> DataFrame:
    """``doc_id``, ``n_tokens``, the token ``ids`` of its text and the ``text`` decoded from them; a null text is empty."""
    def make(ids: np.ndarray, counts: np.ndarray) -> list[pa.Array]:
        lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), ids)
        return [pa.array(counts), lists, pa.array(tokenizer(table).decode(ids, counts), pa.binary()).cast(pa.string())]

    return _per_text(docs, table, "n_tokens long, ids array<int>, text string", make)


def token_digests(docs: DataFrame, table: bytes) -> DataFrame:
    """``doc_id``, ``n_tokens`` and SHA-256 digests of the decimal ids and of the bytes decoded from them."""
    digest = lambda parts: pa.array([hashlib.sha256(x).hexdigest() for x in parts], pa.string())

    def make(ids: np.ndarray, counts: np.ndarray) -> list[pa.Array]:
        own = tokenizer(table)
        return [pa.array(counts), digest(own.decimals(ids, counts)), digest(own.decode(ids, counts))]

    return _per_text(docs, table, "n_tokens long, ids_sha256 string, decoded_sha256 string", make)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), read_ranks())
