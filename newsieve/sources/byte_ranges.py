"""Read text files in byte ranges so that no file has to fit in a single task's memory.

A *listing* has one row per file, with its ``path`` and ``size``. It can be filtered, deduplicated
and shuffled like any other table; file contents are read lazily by the task that processes them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsieve.session import core_count
from newsieve.sources.task_files import TaskFileSystem

BYTES_PER_TASK = 2**26

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
OPEN_COST_BYTES = 2**14

_BATCH_BYTES = 2**23
_MAX_UTF8_CHAR_BYTES = 4


def get_task_count(spark: SparkSession, n_files: int, n_bytes: int | None) -> int:
    """Return the number of read tasks for the given file (or range) count and total size."""
    cost_bytes = (n_bytes or 0) + n_files * OPEN_COST_BYTES
    return max(math.ceil(cost_bytes / BYTES_PER_TASK), core_count(spark))


def with_range_text(
    df: DataFrame, output_col: str, file_info: Column, start: Column, end: Column
) -> DataFrame:
    """Add `output_col` with the characters of a listed file that start in bytes [`start`, `end`).

    Consecutive ranges concatenate to the full text, even if a boundary splits a multi-byte
    character. Invalid UTF-8 is replaced with U+FFFD. The job fails if a file's size has changed
    since it was listed.
    """

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = TaskFileSystem()
        for batch in batches:
            passthrough = batch.drop_columns("_range")
            texts = []
            buffered_chars = 0
            for n_read, byte_range in enumerate(batch["_range"].to_pylist(), 1):
                texts.append(_read_text_range(fs, **byte_range))
                buffered_chars += len(texts[-1])
                if buffered_chars >= _BATCH_BYTES or n_read == len(batch):
                    yield passthrough[n_read - len(texts) : n_read].append_column(
                        output_col, pa.array(texts)
                    )
                    texts, buffered_chars = [], 0

    range_spec = {
        "path": file_info["path"],
        "size": file_info["size"],
        "start": start,
        "end": end,
    }
    range_spec = F.struct(*(value.alias(field) for field, value in range_spec.items()))
    output_schema = StructType([*df.schema]).add(output_col, "string")
    return df.withColumn("_range", range_spec).mapInArrow(read_ranges, output_schema)


def _read_text_range(
    fs: TaskFileSystem, path: str, size: int, start: int, end: int
) -> str:
    data = fs.read(path, start, end + _MAX_UTF8_CHAR_BYTES - 1, size)

    def find_char_boundary(offset: int) -> int:
        lookahead = data[offset : offset + _MAX_UTF8_CHAR_BYTES - 1]
        return offset + len(lookahead) - len(lookahead.lstrip(bytes(range(0x80, 0xC0))))

    return data[
        find_char_boundary(0) if start else 0 : find_char_boundary(end - start)
    ].decode(errors="replace")
