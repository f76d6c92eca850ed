"""Parse uploaded files of any size from a file listing, splitting large files across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsieve.operators import csv_records
from newsieve.operators.csv_blocks import (
    CsvLimits,
    blocks_from_files,
    records_from_blocks,
)
from newsieve.sources.byte_ranges import get_task_count, with_range_text
from newsieve.sources.files import stored


def parse_listed_files(
    listing: DataFrame, limits: CsvLimits = CsvLimits()
) -> DataFrame:
    """Parse files listed by `path` and `size` into the same output as `csv_records.parse_files`.

    A single-block file needs no parser state from other blocks, so it is read and parsed in one
    step. Larger files go through `csv_blocks`, which uses the same grammar and produces the same
    records. A rejected large file yields one row per block, ordered by `part`.
    """
    spark = listing.sparkSession
    size = F.col("size")
    file = F.struct("path", "size")
    is_small = size <= min(limits.block_bytes, limits.max_record_bytes)
    size_stats = listing.groupBy(is_small).agg(F.count("*"), F.sum(size)).collect()
    task_counts = {
        small: get_task_count(spark, *totals) for small, *totals in size_stats
    }

    small_files = listing.where(is_small).repartition(task_counts.get(True, 1), "path")
    records = csv_records.parse_files(
        with_range_text(small_files, "csv_text", file, F.lit(0), size)
    )
    if False in task_counts:
        records = records.unionByName(
            _parse_large_files(listing.where(~is_small), limits, task_counts[False])
        )
    return records.drop("size")


def _parse_large_files(
    listing: DataFrame, limits: CsvLimits, n_tasks: int
) -> DataFrame:
    header_end = F.lit(len(f"{csv_records.HEADER_LINE}\r\n"))
    repartitioned_df = listing.repartition(n_tasks, "path")
    headers_df = with_range_text(
        repartitioned_df, "opening", F.struct("path", "size"), F.lit(0), header_end
    )
    has_header = csv_records.has_header("opening").alias("accepted")
    validated_df = stored(headers_df.select(*listing.columns, has_header))

    accepted_blocks = blocks_from_files(
        validated_df.where("accepted"), limits.block_bytes, n_tasks
    )
    rejected_blocks = blocks_from_files(
        validated_df.where("NOT accepted"), limits.block_bytes, n_tasks
    )
    unparsed_df = rejected_blocks.rows.select(
        "file", F.lit(0), "place", "content", F.lit(False)
    )
    records = records_from_blocks(accepted_blocks, limits.max_record_bytes).union(
        unparsed_df
    )
    return csv_records.validate_records(records.select("file.*", "*").drop("file"))
