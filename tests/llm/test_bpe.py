"""Token ids against an independent encoder, and exact round trips."""

import hashlib
import random

import pytest

from skyloom.llm.bpe import Tokenizer, encode_and_decode, read_ranks, token_digests

tiktoken = pytest.importorskip("tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


@pytest.fixture(scope="module")
def independent(ranks):
    return tiktoken.Encoding("independent", pat_str=PATTERN, mergeable_ranks=Tokenizer(ranks).ranks, special_tokens={})


def texts():
    """Made up for the test: white space of all kinds, long pieces, marks that look special."""
    rng = random.Random(3)
    return ["", "a", "  \n\n x", "don't we'll  ", "".join(map(chr, [0x1C, 32, 0x85, 0xA0, 0x3000, 97, 0x2028])), "ab" * 700 + "é" * 900,
            " " * 5000, "<|endoftext|>", "\x00\x01" * 500, "x" * 230, *("".join(rng.choices("abc é\n'st1234漢😀  ", k=rng.randint(1, 300))) for _ in range(500))]


def test_ids_equal_the_independent(ranks, independent):
    own = Tokenizer(ranks)
    for _ in range(2):  # pieces are remembered the second time
        ids, counts = own.encode(texts())
        at = 0
        for text, n in zip(texts(), counts):
            assert ids[at:at + n].tolist() == independent.encode_ordinary(text)
            at += n
        assert [x.decode() for x in own.decode(ids, counts)] == texts()


def test_tables_round_trip(spark, ranks, independent):
    rows = list(enumerate([None, *texts()]))
    docs = spark.createDataFrame([(i, t, "other") for i, t in rows], "doc_id long, text string, ids string")
    found = {r.doc_id: r for r in encode_and_decode(docs, ranks).collect()}
    digests = {r.doc_id: r for r in token_digests(docs, ranks).collect()}
    for i, text in rows:
        ids = independent.encode_ordinary(text or "")
        assert (found[i].ids, found[i].n_tokens, found[i].text) == (ids, len(ids), text or "")
        assert (digests[i].n_tokens, digests[i].ids_sha256, digests[i].decoded_sha256) == (
            len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
    assert token_digests(docs.limit(0), ranks).collect() == []
