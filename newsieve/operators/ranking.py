"""Compute row numbers and running totals within groups too large for one task.

A plain window function sends each group to a single task. These functions first split each group
into *buckets*: contiguous ranges of its sort order. Windows run within a bucket, and each bucket is
offset by the totals of the preceding buckets. Each kind of sort key has its own bucketing strategy.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsieve.constants import SEED
from newsieve.session import get_shuffle_partitions
from newsieve.sources.files import checkpoint

BUCKET_COLUMN = "_slice"
MAX_BUCKETS = 65_536
SAMPLES_PER_BUCKET = 100


def hash_bucket(spark: SparkSession, hex_key: Column | str) -> Column:
    """Bucket the hex hash of a unique key by its leading digits, which are uniformly distributed."""
    n_buckets = min(16 * get_shuffle_partitions(spark), MAX_BUCKETS)
    return F.substring(hex_key, 1, math.ceil(math.log2(n_buckets) / 4))


def quantile_bounds(df: DataFrame, column: str) -> list[float]:
    """Return bounds that split a numeric column into buckets of roughly equal row count.

    Each bucket holds a small fraction of the table, and therefore few rows of any one group. As in
    Spark's range partitioner, the bounds are estimated from a fixed-size random sample. They only
    affect load balancing: every row is processed, and results don't depend on them.
    """
    n_buckets = min(2 * get_shuffle_partitions(df.sparkSession), MAX_BUCKETS)
    values_df = df.select(column)
    sample_df = values_df.sample(
        min(1.0, SAMPLES_PER_BUCKET * n_buckets / max(values_df.count(), 1)), SEED
    )
    probabilities = [i / n_buckets for i in range(1, n_buckets)]
    bounds = sample_df.approxQuantile(column, probabilities, 0.1 / n_buckets)
    return sorted({bound + 0.0 for bound in bounds if math.isfinite(bound)})


def with_range_bucket(df: DataFrame, column: str, bounds: Sequence[float]) -> DataFrame:
    """Add the range bucket of a numeric column, which must not contain null or NaN."""
    splits = [-math.inf, *(bounds or [0.0]), math.inf]
    return Bucketizer(
        splits=splits, inputCol=column, outputCol=BUCKET_COLUMN
    ).transform(df)


def with_running_totals(
    bucketed_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a column per `sum_exprs` entry with its running total per group, current row included.

    `bucketed_df` must have a bucket column that is non-decreasing in `order_cols`. Its rows are
    shuffled once.
    """
    bucket_key = [*group_cols, BUCKET_COLUMN]
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy(BUCKET_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_window = (
        Window.partitionBy(*bucket_key)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    totals_df = bucketed_df.groupBy(*bucket_key).agg(
        *(F.sum(expr).alias(name) for name, expr in sum_exprs.items())
    )
    offset_cols = [
        F.coalesce(F.sum(name).over(offset_window), F.lit(0)).alias(name)
        for name in sum_exprs
    ]
    offsets_df = totals_df.select(*bucket_key, F.struct(*offset_cols).alias("_before"))
    running_df = bucketed_df.withColumns(
        {name: F.sum(expr).over(bucket_window) for name, expr in sum_exprs.items()}
    )
    return (
        running_df.join(offsets_df, bucket_key)
        .withColumns({name: F.col(name) + F.col("_before")[name] for name in sum_exprs})
        .drop("_before")
    )


def with_shuffled_position(
    df: DataFrame,
    group_cols: Sequence[str],
    hex_key: Column,
    tiebreak_cols: Sequence[str],
) -> DataFrame:
    """Add a 1-based `position` per group, ordered by a hash that must have few duplicate values."""
    keyed_df = df.withColumn("_key", hex_key)
    bucketed_df = keyed_df.withColumn(
        BUCKET_COLUMN, hash_bucket(df.sparkSession, "_key")
    )
    numbered_df = with_running_totals(
        bucketed_df, group_cols, ["_key", *tiebreak_cols], {"position": F.lit(1)}
    )
    return numbered_df.drop("_key", BUCKET_COLUMN)


def with_sorted_position(
    df: DataFrame, group_col: str, order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based `position` per group for any sort order, however skewed. Assumes few groups.

    Spark's range partitioner defines the buckets, splitting a repeated key if necessary. Because it
    samples the data, the sorted rows are checkpointed before their partition ids are relied on.
    """
    sorted_df = df.sort(group_col, *order_cols).withColumns(
        {
            BUCKET_COLUMN: F.spark_partition_id(),
            "_serial": F.monotonically_increasing_id(),
        }
    )
    sorted_df = checkpoint(sorted_df)
    bucket_stats_df = sorted_df.groupBy(group_col, BUCKET_COLUMN).agg(
        F.count("*").alias("n"), F.max("_serial").alias("end")
    )
    running_count = F.sum("n").over(
        Window.partitionBy(group_col).orderBy(BUCKET_COLUMN)
    )
    # Small enough to broadcast: one row per partition, plus one per group starting mid-partition.
    offsets_df = bucket_stats_df.select(
        group_col, BUCKET_COLUMN, (running_count - F.col("end")).alias("_offset")
    )
    return (
        sorted_df.join(F.broadcast(offsets_df), [group_col, BUCKET_COLUMN])
        .withColumn("position", F.col("_serial") + F.col("_offset"))
        .drop(BUCKET_COLUMN, "_serial", "_offset")
    )
