"""Raw CSV file sources: write uploads to a landing folder, and list uploads and per-class exports.

Listings contain file metadata only; see `byte_ranges` for reading the contents.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from newsieve.constants import CLASS_LABELS
from newsieve.sources import files, manifests
from newsieve.sources.task_files import TaskFileSystem

UPLOAD_LISTING_SCHEMA = "file_id bigint, class_name string, path string, size bigint"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class UploadFilesDataSource(manifests.ManifestDataSource):
    """Writes rows of ``file_id``, ``class_name`` and ``csv_text`` as ``<class>/<file id>.csv``.

    Unknown class names are never used in paths. Those files are written under ``other``, and the
    class name is recorded only in the manifest. File IDs must be unique within a folder.
    """

    ENTRY = pa.schema(
        {
            "file_id": pa.int64(),
            "class_name": pa.string(),
            "path": pa.string(),
            "size": pa.int64(),
        }
    )

    @classmethod
    def name(cls) -> str:
        """Return the data source name to pass to ``format``."""
        return "newsieve_uploads"

    def write_files(
        self, batches: Iterator[pa.RecordBatch], target: TaskFileSystem
    ) -> Iterator[dict]:
        """Write each upload's bytes unchanged and yield its manifest entry."""
        for batch in batches:
            keys = batch.select(["file_id", "class_name"]).to_pylist()
            for key, text in zip(keys, batch["csv_text"].fill_null("")):
                folder = (
                    key["class_name"] if key["class_name"] in CLASS_LABELS else "other"
                )
                path = f"{folder}/{key['file_id']:d}.csv"
                content = text.as_buffer()
                with target.create(f"{self.options['path']}/{path}") as stream:
                    stream.write(content)
                yield {**key, "path": path, "size": content.size}


def write_uploads(uploads_df: DataFrame, folder: str) -> DataFrame:
    """Write uploads to a new folder with `UploadFilesDataSource` and return the file listing."""
    output_df = uploads_df.select("file_id", "class_name", "csv_text")
    return manifests.write_with_manifest(output_df, UploadFilesDataSource, folder)


def list_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """List the uploads in `folder` from its manifest, falling back to `discover_uploads`."""
    if manifests.has_manifest(spark, folder):
        return manifests.read_manifest(spark, UploadFilesDataSource, folder)
    return discover_uploads(spark.read, folder)


def discover_uploads(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Recursively list the files under `folder` using a batch or streaming reader.

    The class comes from a ``class_name=<class>`` partition folder if present, otherwise from the
    parent folder's name. `file_id` is the number in a file name like ``123.csv``, or a hash of
    `path` for any other name. Spark omits zero-byte files from the listing.
    """

    def extract_from_path(pattern: str) -> Column:
        return F.nullif(F.regexp_extract("path", pattern, 1), F.lit(""))

    parsed_id = extract_from_path(r"/(0|-?[1-9][0-9]*)\.csv$").try_cast("bigint")
    return _list_files(reader, folder).select(
        F.coalesce(parsed_id, F.xxhash64("path")).alias("file_id"),
        F.coalesce(
            extract_from_path(".*/class_name=([^/]+)/"),
            extract_from_path("([^/]+)/[^/]+$"),
        ).alias("class_name"),
        "path",
        "size",
    )


def list_exports(spark: SparkSession, folder: str) -> DataFrame:
    """List the export files in `folder` with their `class_name` and `file_name`.

    Each class's export is a file or a folder of files named ``<class>.csv`` or ``<class>``.
    `file_name` is the path relative to `folder`.
    """
    export_names = ",".join(f"{name},{name}.csv" for name in CLASS_LABELS)
    paths = files.glob_paths(spark, f"{folder}/{{{export_names}}}")
    if not paths:
        raise FileNotFoundError(f"{folder} holds none of {export_names}")
    file_name = F.substr("path", F.lit(len(files.qualify_path(spark, folder)) + 2))
    class_name = F.regexp_extract(file_name, "[^./]+", 0)
    return _list_files(spark.read, paths).select(
        class_name.alias("class_name"), file_name.alias("file_name"), "path", "size"
    )


def _list_files(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    files_df = reader.load(
        paths, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    return files_df.select("path", F.col("length").alias("size"))
