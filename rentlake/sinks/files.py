"""A Python data source that writes one named file per row.

Spark's built-in writers choose their own file names, but raw API pages must land at
``<raw_dir>/<date>_<page>.json``. This writer runs on the executors: each task writes
its rows' ``body`` to ``<base>/<path>`` through ``pyarrow.fs``, so the same code
reaches local disks, HDFS, S3 or GCS. Each file is written under a temporary name and
then moved into place, so a retried task simply rewrites the same file.

Usage::

    register(spark)
    df.select("path", "body").write.format(FORMAT).mode("append").option("base", base).save()
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

FORMAT = "rentlake_files"


@dataclass
class FilesWritten(WriterCommitMessage):
    count: int


def _filesystem(base: str):
    from pyarrow import fs

    if "://" in base:
        return fs.FileSystem.from_uri(base)
    return fs.LocalFileSystem(), base


class NamedFilesWriter(DataSourceWriter):
    def __init__(self, options: dict):
        self.base = options["base"].rstrip("/")

    def write(self, iterator):
        filesystem, root = _filesystem(self.base)
        count = 0
        made = set()
        for row in iterator:
            if ".." in row["path"].split("/"):
                raise ValueError(f"path leaves the base folder: {row['path']}")
            target = f"{root}/{row['path'].lstrip('/')}"
            parent = target.rsplit("/", 1)[0]
            if parent not in made:
                filesystem.create_dir(parent, recursive=True)
                made.add(parent)
            staging = f"{target}.{uuid.uuid4().hex}.tmp"
            with filesystem.open_output_stream(staging) as out:
                out.write((row["body"] or "").encode("utf-8"))
            filesystem.move(staging, target)
            count += 1
        return FilesWritten(count)


class NamedFilesDataSource(DataSource):
    """Write-only source: rows of (path string, body string)."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "path string, body string"

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        return NamedFilesWriter(self.options)


def register(spark: SparkSession) -> None:
    from rentlake.session import ship_library

    ship_library()
    spark.dataSource.register(NamedFilesDataSource)
