"""Writing named files (images, planes, manifests) from executors.

Spark's writers produce part files; frames and planes must be individual
files with names a viewer can ask for. Each task writes the rows it holds
directly to the shared folder, with a name derived from the row's key, so a
retried task rewrites the same files with the same bytes.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import qualified


def filesystem_of(uri: str) -> tuple[pafs.FileSystem, str]:
    """A pyarrow file system and the path inside it, for a URI with its scheme (see :func:`skyloom.session.qualified`)."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    # Hadoop names its S3 clients s3a and s3n.
    return pafs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _writer(folder: str, name_col: str, content_col: str):
    def write(batches):
        filesystem, root = filesystem_of(folder)
        filesystem.create_dir(root, recursive=True)
        written = 0
        for batch in batches:
            names = batch.column(name_col).to_pylist()
            contents = batch.column(content_col).to_pylist()
            for name, content in zip(names, contents):
                data = content.encode("utf-8") if isinstance(content, str) else content
                target = f"{root.rstrip('/')}/{name}"
                if "/" in name:
                    filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                with filesystem.open_output_stream(target) as out:
                    out.write(data)
                written += 1
        yield pa.RecordBatch.from_pydict({"written": [written]})

    return write


def write_named_files(df: DataFrame, folder: str, name_col: str, content_col: str) -> int:
    """Write each row's ``content_col`` (binary or text) to ``folder/<name_col>``; return the file count.

    A name may hold sub-folders (``a/b.pgm``); they are created as needed.
    """
    writer = _writer(qualified(df.sparkSession, folder), name_col, content_col)
    out = df.select(name_col, content_col).mapInArrow(writer, "written long")
    return int(out.agg(F.sum("written")).first()[0] or 0)


def list_landing(spark, folder: str, glob: str = "*", plain_local_paths: bool = True):
    """Files under ``folder`` (recursively) as listing rows: path, modification_time, length.

    The ``binaryFile`` source lists files in parallel; selecting no ``content``
    column means no file is opened. The rows have the layout of the
    ``forecast_files`` table, so catalog, footprint and ingest jobs take them as
    they are. Local files come back as ``file:`` URIs; with
    ``plain_local_paths`` they are given as plain absolute paths.
    """
    path = F.col("path")
    if plain_local_paths:
        path = F.regexp_replace(path, r"^file:(//)?", "")
    return (spark.read.format("binaryFile")
            .option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
            .load(folder)
            .select(path.alias("path"), F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
                    "length"))
