"""Packages of made-up pages are read back, and also by the standard library."""

import base64
import gzip
import hashlib
import io
import random
import zipfile

import pytest

from skyloom.llm.warc import ARCHIVE, Packing, read_records, write_packages
from skyloom.llm.zip_members import STORED, members, start_of

SCHEMA = "page_id long, url string, html string, digest string"


def expected(pages, least_bytes=0):
    """Type, length, digest and reference of each page, by comparing payloads directly."""
    out = []
    for i, url, html, _ in pages:
        data = (html or "").encode()
        first = max((j for j, _, h, _ in pages if (h or "").encode() == data and j is not None), default=i)
        again = len(data) >= least_bytes and first != i
        out.append((f"<urn:page:{'' if i is None else i}>", "revisit" if again else "response", f"<urn:page:{first}>" if again else None,
                    base64.b32encode(hashlib.sha1(data).digest()).decode(), len(data), None if again else data))
    return sorted(out, key=repr)


@pytest.mark.parametrize("least_bytes", [0, 5])
def test_pages_are_read_back(spark, tmp_path, least_bytes):
    pages = [(i, f"http://a.example/{i}", f"<p>é {i % 40}</p>" * (i % 7), "x") for i in range(300)]
    pages += [(1000 + i, "http://b.example/", "the same", "") for i in range(200)]
    pages += [(2000, None, None, None), (2001, "bad\r\nWARC-Type: x", "", ""), (None, "u", "no id", ""), (None, "u", "the same", ""), (2002, "http://c.example/#é ü", "\r\n\r\n" + "long" * 100_000, ""), pages[3], pages[3]]
    packages = write_packages(spark.createDataFrame(pages, SCHEMA), str(tmp_path), least_bytes, Packing(package_records=50))
    assert sum(r.n_records for r in packages.collect()) == len(pages)
    found = read_records(packages).collect()
    assert sorted(((r.record_id, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes, None if r.record_type == "revisit" else bytes(r.payload)) for r in found), key=repr) == expected(pages, least_bytes)
    assert {r.url for r in found if r.record_id == "<urn:page:2001>"} == {"bad%0D%0AWARC-Type:%20x"}
    with zipfile.ZipFile(packages.first().package.removeprefix("file:")) as package:
        assert package.testzip() is None and gzip.decompress(package.read(ARCHIVE)).startswith(b"WARC/1.1\r\n")


def test_no_pages(spark, tmp_path):
    packages = write_packages(spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert read_records(packages).collect() == []


def test_a_broken_payload_is_noticed(spark, tmp_path):
    packages = write_packages(spark.createDataFrame([(1, "u", "right", "")], SCHEMA), str(tmp_path))
    path = next(r.package for r in packages.collect()).removeprefix("file:")
    with zipfile.ZipFile(path) as package:
        content = {n: package.read(n) for n in package.namelist()}
    content[ARCHIVE] = gzip.compress(gzip.decompress(content[ARCHIVE]).replace(b"right", b"wrong"))
    content["indexes/index.cdxj"] = b'u 2026 {"filename": "%s", "offset": "0", "length": "%d"}\n' % (ARCHIVE.encode(), len(content[ARCHIVE]))
    with zipfile.ZipFile(path, "w") as package:
        for name, data in content.items():
            package.writestr(name, data)
    with pytest.raises(Exception, match="does not match its digest"):
        read_records(packages).collect()


@pytest.mark.parametrize("before,comment,wide", [(b"", b"", False), (b"#!/bin/sh\n", b"a PK\x05\x06 comment", False), (b"", b"", True), (b"prefix", b"x", True)])
def test_directories_agree_with_the_standard_library(before, comment, wide, monkeypatch):
    if wide:  # small files then need the ZIP64 forms
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 2)
    rng, file = random.Random(3), io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        content = {f"dir/é{i}.bin": rng.randbytes(rng.randrange(100)) for i in range(9)}
        for i, (name, data) in enumerate(content.items()):
            package.writestr(name, data, zipfile.ZIP_DEFLATED if i == 4 else zipfile.ZIP_STORED)
        package.comment = comment
    file = io.BytesIO(before + file.getvalue())
    found = list(members(file))
    assert [m.name for m in found] == list(content) and [m.method == STORED for m in found] == [i != 4 for i in range(9)]
    for m in found:
        if m.method == STORED:
            assert file.getvalue()[start_of(file, m):][: m.size] == content[m.name]
    with pytest.raises(ValueError):
        list(members(io.BytesIO(b"not a package" * 9)))
