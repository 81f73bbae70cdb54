"""Web pages as WARC records in ZIP packages, and records read back by range.

A package is a ZIP file with two stored members: ``archive/data.warc.gz``, one
gzip member per record, and ``indexes/index.cdxj``, a line with each record's
place. Pages with equal payloads are kept once: the one with the largest id is a
response, and the others are revisits that refer to it.

Reading finds the members through the directory of the package and deals the
ranges named by its index to all tasks, so one large package is read by many.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.staging import broadcast_if_small, materialise
from ..session import qualified, scratch_dir
from ..sources.files import filesystem_of
from .joins import join_uneven
from .text import utf8
from .zip_members import STORED, members, start_of

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Ranges of neighbouring records are read together up to this many bytes.
READ_BYTES = 8_000_000
#: Rows of records go back to Spark in batches of about this many bytes.
BATCH_BYTES = 16_000_000


@dataclass(frozen=True)
class Packing:
    """How large a package grows before the next one starts."""

    package_bytes: int = 512_000_000
    package_records: int = 200_000


def base32(digest: str) -> str:
    return base64.b32encode(bytes.fromhex(digest)).decode()


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of the pages that revisit another: those whose payload a page with a larger id has too.

    ``pages`` has ``page_id``, ``digest`` and ``n_bytes``; payloads below ``least_bytes`` are never revisited.
    """
    own = materialise(pages.where(F.col("n_bytes") >= least_bytes).select("page_id", "digest"), "page-digests")
    copies = materialise(own.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1"), "page-copies")
    # Fewer than 10,000 payloads can each have over a 10,000th of all pages.
    found = join_uneven(own, copies.drop("n"), ["digest"], copies.where(F.col("n") > own.count() // 10_000).select("digest"))
    return found.where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).distinct()


def _named(fields: dict[str, str | None]) -> bytes:
    return b"".join(f"{k}: {v}\r\n".encode() for k, v in fields.items() if v is not None)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record with an HTTP response; that of a revisit has headers only."""
    http = b"HTTP/1.1 200 OK\r\n" + _named({"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))}) + b"\r\n"
    block = http if refers_to is not None else http + payload
    # A line end inside a URL would start a header of its own.
    url = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url) if url else None
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date, "WARC-Target-URI": url,
            "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>", "WARC-Profile": None if refers_to is None else PROFILE,
            "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + _named(head) + b"\r\n" + block + b"\r\n\r\n"


class _Package:
    """A package under a fresh name, open for writing."""

    def __init__(self, folder: str):
        files, root = filesystem_of(folder)
        self.path, self.size, self.lines = f"{folder}/pages-{uuid.uuid4().hex}.zip", 0, []
        self._out = files.open_output_stream(f"{root}/{self.path.rpartition('/')[2]}")
        self._zip = zipfile.ZipFile(self._out, "w", zipfile.ZIP_STORED)
        self._archive = self._zip.open(ARCHIVE, "w", force_zip64=True)

    def add(self, data: bytes, url: str | None, date: str) -> None:
        packer = zlib.compressobj(wbits=31)
        packed = packer.compress(data) + packer.flush()
        self._archive.write(packed)
        place = {"url": url or "", "filename": ARCHIVE, "offset": str(self.size), "length": str(len(packed))}
        self.lines.append(f"{_sort_key(url or '')} {re.sub('[^0-9]', '', date)[:14]} {json.dumps(place, ensure_ascii=False)}\n")
        self.size += len(packed)

    def close(self) -> None:
        self._archive.close()
        with self._zip.open(INDEX, "w", force_zip64=True) as index:
            for line in sorted(self.lines):
                index.write(line.encode())
        self._zip.close()
        self._out.close()


def _sort_key(url: str) -> str:
    """The URL as indexes sort it: domains from the top, then the path; without white space."""
    host, slash, path = re.sub(r"\s", "", url).partition("://")[2].partition("/")
    return f"{','.join(reversed(host.lower().split('.')))}){slash}{path}"


def _write(batches: Iterator[pa.RecordBatch], folder: str, packing: Packing, date: str) -> Iterator[pa.RecordBatch]:
    package, done = None, []
    for batch in batches:
        columns = (batch[c].to_pylist() for c in ("page_id", "url", "digest", "refers_to"))
        for payload, page_id, url, digest, refers_to in zip(utf8(batch["html"]), *columns):
            package = package or _Package(folder)
            package.add(record(page_id, url, payload, base32(digest), refers_to, date), url, date)
            if package.size >= packing.package_bytes or len(package.lines) >= packing.package_records:
                package.close()
                done.append(package)
                package = None
    if package:
        package.close()
        done.append(package)
    yield pa.record_batch([pa.array([p.path for p in done], pa.string()), pa.array([p.size for p in done], pa.int64()), pa.array([len(p.lines) for p in done], pa.int64())], ["package", "n_bytes", "n_records"])


def write_packages(pages: DataFrame, folder: str, least_bytes: int = 0, packing: Packing = Packing()) -> DataFrame:
    """Write all ``pages`` (``page_id``, ``url``, ``html``) as packages in ``folder``; return their paths and sizes.

    A null html is an empty payload. Rows that repeat the id of a response with
    the same payload are responses too. A task that runs twice leaves a
    package that the result does not name.
    """
    html = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    again = broadcast_if_small(materialise(revisits(known.select("page_id", "digest", F.octet_length("html").alias("n_bytes")), least_bytes), "revisits"))
    same = known.page_id.eqNullSafe(again.page_id) & (known.digest == again.digest)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    writer = partial(_write, folder=qualified(pages.sparkSession, folder), packing=packing, date=date)
    marked = known.join(again, same, "left").select(known.page_id, "url", "html", known.digest, "refers_to")
    return materialise(marked.mapInArrow(writer, "package string, n_bytes long, n_records long"), "packages")


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places and lengths of the records that the indexes of each package name, neighbours together."""
    for batch in batches:
        for package in batch["package"].to_pylist():
            files, path = filesystem_of(package)
            with files.open_input_file(path) as file:
                found = {m.name: m for m in members(file)}
                if packed := [m.name for m in found.values() if m.method != STORED]:
                    raise ValueError(f"{package} has compressed members: {packed}")
                starts = {name: start_of(file, m) for name, m in found.items() if name.startswith("archive/")}
                for name in (n for n in found if n.startswith("indexes/")):
                    file.seek(start_of(file, found[name]))
                    lines, places = io.BytesIO(file.read(found[name].size)), []
                    for line in lines:
                        entry = json.loads(line[line.index(b"{"):])
                        places.append((starts[entry["filename"]] + int(entry["offset"]), int(entry["length"])))
                    places.sort()
                    first = size = 0
                    for i, (_, length) in enumerate([*places, (0, READ_BYTES)]):
                        if size and size + length > READ_BYTES:
                            some = places[first:i]
                            yield pa.record_batch([pa.array([package]), pa.array([[p for p, _ in some]]), pa.array([[n for _, n in some]])], ["package", "places", "lengths"])
                            first, size = i, 0
                        size += length


def parse(data: bytes) -> tuple[dict[str, str], int, bytes]:
    """WARC headers (names in lower case), length of the full payload and the payload at hand of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    fields = {k.lower(): v for k, v in fields.items()}
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    return fields, int(re.search(rb"(?i)\ncontent-length: *(\d+)", http)[1]), payload


def _read(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0

    def out() -> pa.RecordBatch:
        names = ["record_id", "record_type", "url", "refers_to", "payload_digest", "payload_bytes", "payload"]
        kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 7, kinds)], names)

    for batch in batches:
        for package, places, lengths in zip(*(batch[c].to_pylist() for c in ("package", "places", "lengths"))):
            files, path = filesystem_of(package)
            with files.open_input_file(path) as file:
                # Neighbours are read at once; records that lie apart, each by itself.
                span = places[-1] + lengths[-1] - places[0]
                whole = memoryview(file.read_at(span, places[0])) if span <= 2 * sum(lengths) else None
                for place, length in zip(places, lengths):
                    packed = file.read_at(length, place) if whole is None else whole[place - places[0]:place - places[0] + length]
                    fields, n_bytes, payload = parse(zlib.decompress(packed, wbits=31))
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    if fields["warc-type"] == "response" and base32(hashlib.sha1(payload).hexdigest()) != digest:
                        raise ValueError(f"{fields['warc-record-id']} in {package} does not match its digest")
                    rows.append((fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"), fields.get("warc-refers-to"), digest, n_bytes, payload if payloads else None))
                    size += 500 + len(payload) * payloads
                    if size > BATCH_BYTES:
                        yield out()
                        rows, size = [], 0
    yield out()


def read_records(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of ``packages`` (``package``, ``n_bytes``), one a row.

    A revisit has the length and digest of its payload, but no ``payload``. A
    response whose payload does not match its digest raises an error.
    """
    spark = packages.sparkSession
    ranges = materialise(packages.select("package").mapInArrow(_ranges, "package string, places array<long>, lengths array<long>"), "record-ranges")
    total = packages.agg(F.sum("n_bytes")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, total // (4 * READ_BYTES))
    return ranges.repartition(tasks).mapInArrow(partial(_read, payloads=payloads), "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives of all pages hold of each: its payload's length and digest, and the page that a revisit refers to."""
    packages = write_packages(spark.read.parquet(f"{folder}/pages.parquet"), scratch_dir(spark, "warc"))
    page = lambda column: F.regexp_extract(column, "(-?[0-9]+)>$", 1).try_cast("long").alias
    return read_records(packages, payloads=False).select(page("record_id")("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to")("refers_to"))
