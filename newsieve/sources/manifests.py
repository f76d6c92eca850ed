"""Spark data sources that write files directly to their final paths and track them in a manifest.

Spark's built-in file sinks generate their own file names and have the driver move every file on
commit. Here, each task writes its files to their final paths, plus one Parquet manifest part
describing them. The commit is a single small file listing the parts from successful task attempts.
Readers load the manifest as a distributed table, so the driver does no per-file work.
"""

from __future__ import annotations

import json
import uuid
from abc import abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import ClassVar
from weakref import WeakKeyDictionary

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from newsieve.session import as_active
from newsieve.sources import files
from newsieve.sources.task_files import TaskFileSystem

MANIFEST_COMMIT_FILE = "_manifest/parts.json"

_ENTRIES_PER_BATCH = 2**14
_registered_sources: WeakKeyDictionary[SparkSession, set] = WeakKeyDictionary()


class ManifestDataSource(DataSource):
    """Base class for sinks that record their output files in a manifest.

    `ENTRY` is the manifest schema. It must include a ``path`` relative to the output folder.
    """

    ENTRY: ClassVar[pa.Schema]

    @abstractmethod
    def write_files(
        self, batches: Iterator[pa.RecordBatch], target: TaskFileSystem
    ) -> Iterator[dict]:
        """Write one partition under ``options["path"]`` and yield manifest entries. Runs in a task."""

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        """Return the writer for a job. Overwrite mode is not supported."""
        if overwrite:
            raise ValueError("write to a new folder instead of overwriting one")
        return _ManifestWriter(self)


def write_with_manifest(
    df: DataFrame, source: type[ManifestDataSource], folder: str, **options
) -> DataFrame:
    """Write `df` with `source` and return the manifest. `folder` must not already have one."""
    spark = df.sparkSession
    if has_manifest(spark, folder):
        raise FileExistsError(f"{folder} has been written already")
    if source not in _registered_sources.setdefault(spark, set()):
        spark.dataSource.register(source)
        _registered_sources[spark].add(source)
    with as_active(spark):
        df.write.save(
            files.qualify_path(spark, folder), source.name(), "append", **options
        )
    return read_manifest(spark, source, folder)


def has_manifest(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` has a committed manifest."""
    return files.exists(spark, f"{folder}/{MANIFEST_COMMIT_FILE}")


def read_manifest(
    spark: SparkSession, source: type[ManifestDataSource], folder: str
) -> DataFrame:
    """Read a folder's manifest with ``path`` fully qualified, even if it was moved or copied."""
    folder = files.qualify_path(spark, folder)
    parts = json.loads(files.read_bytes(spark, f"{folder}/{MANIFEST_COMMIT_FILE}"))
    reader = spark.read.schema(from_arrow_schema(source.ENTRY))
    manifest_df = reader.parquet(*(f"{folder}/{part}" for part in parts))
    return manifest_df.withColumn("path", F.concat(F.lit(f"{folder}/"), "path"))


@dataclass
class _PartCommitMessage(WriterCommitMessage):
    path: str


class _ManifestWriter(DataSourceArrowWriter):
    def __init__(self, source: ManifestDataSource):
        self._source = source
        self._folder = source.options["path"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _PartCommitMessage:
        target = TaskFileSystem()
        message = _PartCommitMessage(f"_manifest/{uuid.uuid4().hex}.parquet")
        entries = self._source.write_files(iterator, target)
        entry_schema = self._source.ENTRY
        with (
            target.create(f"{self._folder}/{message.path}") as stream,
            pq.ParquetWriter(stream, entry_schema) as parquet_writer,
        ):
            while entry_batch := list(islice(entries, _ENTRIES_PER_BATCH)):
                parquet_writer.write_table(
                    pa.Table.from_pylist(entry_batch, entry_schema)
                )
        return message

    def commit(self, messages: list[_PartCommitMessage]) -> None:
        with TaskFileSystem().create(
            f"{self._folder}/{MANIFEST_COMMIT_FILE}"
        ) as stream:
            stream.write(json.dumps([message.path for message in messages]).encode())
