"""Utilities for folders and small files on Spark's configured Hadoop file system."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="newsieve-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_dir(spark)}/newsieve-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder in the shared folder and delete it on exit."""
    folder = new_shared_path(spark)
    file_system, hadoop_path = _locate(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if set, otherwise a new path in the shared folder."""
    return out_dir or new_shared_path(spark)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    spark = frame.sparkSession
    folder = get_shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return frame.checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder and read it back.

    Unlike `checkpoint`, this gives downstream queries size statistics and data skipping.
    """
    path = new_shared_path(frame.sparkSession)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme Spark resolves it to."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _locate(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def list_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size of each non-hidden file under `folder`, keyed by relative path.

    The listing runs on the driver, so use this only for folders with few files.
    """
    file_system, hadoop_path = _locate(spark, folder)
    sizes = {}
    for status in file_system.listStatus(hadoop_path):
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if status.isDirectory():
            child_sizes = list_file_sizes(spark, f"{folder}/{name}")
            sizes |= {f"{name}/{path}": size for path, size in child_sizes.items()}
        else:
            sizes[name] = status.getLen()
    return sizes


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the path, size and modification time of every data file at or under `paths`."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    (combined_hash,) = files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{(combined_hash or 0) % 2**64:016x}"


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def create_if_absent(spark: SparkSession, path: str, content: bytes) -> bool:
    """Atomically create a small file if it does not exist, and return whether it was created.

    Exactly one concurrent caller succeeds. This requires a rename that fails when the target
    exists, as in HDFS. A local rename would overwrite the target, so a hard link is used instead.
    """
    file_system, target_path = _locate(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    write_bytes(spark, temp_path.toString(), content)
    try:
        if file_system.getUri().getScheme() != "file":
            created = file_system.rename(temp_path, target_path)
            if not created and not file_system.exists(target_path):
                raise OSError(f"{path} can't be created")
            return created
        os.link(
            *(file_system.pathToFile(p).getPath() for p in (temp_path, target_path))
        )
        return True
    except FileExistsError:
        return False
    finally:
        file_system.delete(temp_path, False)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
