"""Materialise intermediate tables in shared storage, so that they survive executor loss."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsieve.session import EAGER_SHUFFLE_CLEANUP_CONF, unless_configured
from newsieve.sources import files

Stage = Callable[[DataFrame], DataFrame]

# An entry is a pair of longs, so a broadcast hash table stays within about 100 MB.
MAX_BROADCAST_ENTRIES = 2**20


def staged(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet, clean up its shuffle files, and read it back."""
    spark = frame.sparkSession
    path = path or files.new_shared_path(spark)
    with unless_configured(spark, EAGER_SHUFFLE_CLEANUP_CONF):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def fits_broadcast(table: DataFrame, entries_per_row: Column) -> bool:
    """Return whether a materialised table has few enough entries to be broadcast."""
    (n_entries,) = table.select(F.sum(entries_per_row)).first()
    return (n_entries or 0) <= MAX_BROADCAST_ENTRIES


def broadcast_if_small(table: DataFrame, entries_per_row: Column) -> DataFrame:
    """Add a broadcast hint to a materialised table if it is small enough; otherwise joins shuffle."""
    return F.broadcast(table) if fits_broadcast(table, entries_per_row) else table


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like `staged` whose tables are deleted when the context exits."""
    table_ids = itertools.count()
    with files.scratch_folder(spark) as folder:
        yield lambda frame: staged(frame, f"{folder}/{next(table_ids)}")
