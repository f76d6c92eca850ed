"""Tree aggregation of fixed-size arrays computed per partition.

Used for gradients, Hessians and optimiser states. Only aggregated sums are collected to the driver,
and their size depends on the model rather than on the data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsieve.session import (
    EAGER_SHUFFLE_CLEANUP_CONF,
    SMALL_ARROW_BATCH_CONF,
    core_count,
    unless_configured,
)

Sums = dict[str, np.ndarray]

# Target limit on the number of values sent to one process to sum: 16 MiB in double precision.
MAX_FAN_IN = 2**21

_BLOCK_SCHEMA = (
    "lane int, block int, name string, start int, dtype string, content binary"
)


def sum_over_partitions(
    df: DataFrame,
    partition_func: Callable[[Iterator[pa.RecordBatch]], Sums],
    shapes: Mapping[str, tuple[int, ...]],
    n_partitions: int | None = None,
) -> Sums:
    """Run `partition_func` on each partition and sum the arrays it returns.

    `shapes` maps array names to shapes; an array that a task omits is treated as zero. Arrays are
    split into blocks and tree-reduced until the result is small enough to collect. Each level merges
    a bounded number of shards (the `lane` column) per block. Iterative callers can pass
    `n_partitions` to avoid looking it up on every call.
    """
    spark = df.sparkSession
    n_shards = n_partitions or max(df.rdd.getNumPartitions(), 1)
    n_values = sum(math.prod(shape) for shape in shapes.values())
    branching_factor = min(n_shards, math.isqrt(MAX_FAN_IN))
    block_size = min(MAX_FAN_IN // branching_factor, 2**16)
    n_blocks = sum(
        math.ceil(math.prod(shape) / block_size) for shape in shapes.values()
    )

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = partition_func(batches)
        shard_id = TaskContext.get().partitionId()
        block_offsets = (
            (name, start)
            for name, shape in shapes.items()
            for start in range(0, math.prod(shape), block_size)
        )
        yield _to_record_batch(
            {
                (shard_id, block_id, name, start): np.ravel(sums[name])[
                    start : start + block_size
                ]
                for block_id, (name, start) in enumerate(block_offsets)
                if name in sums
            }
        )

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _to_record_batch(_add_blocks(batches))

    blocks_df = df.mapInArrow(emit_blocks, _BLOCK_SCHEMA)
    extra_conf = {}
    while n_shards > 1 and n_shards * n_values > MAX_FAN_IN:
        n_shards = math.ceil(n_shards / branching_factor)
        n_nodes = n_shards * n_blocks
        nodes_per_task = MAX_FAN_IN // (branching_factor * block_size)
        n_reducers = max(
            min(core_count(spark), n_nodes), math.ceil(n_nodes / nodes_per_task)
        )
        resharded_df = blocks_df.withColumn("lane", F.col("lane") % n_shards)
        partitioned_df = resharded_df.repartitionById(
            n_reducers, F.col("lane") * n_blocks + F.col("block")
        )
        blocks_df = partitioned_df.mapInArrow(merge_blocks, _BLOCK_SCHEMA)
        extra_conf = EAGER_SHUFFLE_CLEANUP_CONF
    with unless_configured(spark, SMALL_ARROW_BATCH_CONF | extra_conf):
        blocks_table = blocks_df.toArrow()

    totals = {name: np.zeros(shape) for name, shape in shapes.items()}
    for (_, _, name, start), values in _add_blocks(blocks_table.to_batches()).items():
        totals[name].reshape(-1)[start : start + len(values)] += values
    return totals


def _add_blocks(batches: Iterable[pa.RecordBatch]) -> dict[tuple, np.ndarray]:
    """Sum blocks by key in double precision, then cast each total back to its input dtype."""
    totals, dtypes = {}, {}
    for batch in batches:
        keys = zip(
            *(
                batch[column].to_pylist()
                for column in ("lane", "block", "name", "start")
            )
        )
        for key, dtype, content in zip(
            keys, batch["dtype"].to_pylist(), batch["content"]
        ):
            values = np.frombuffer(content.as_buffer(), dtype)
            if key in totals:
                totals[key] += values
            else:
                totals[key], dtypes[key] = values.astype(np.float64), dtype
    return {key: total.astype(dtypes[key], copy=False) for key, total in totals.items()}


def _to_record_batch(blocks: Mapping[tuple, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "lane": pa.array([key[0] for key in blocks], pa.int32()),
            "block": pa.array([key[1] for key in blocks], pa.int32()),
            "name": pa.array([key[2] for key in blocks], pa.string()),
            "start": pa.array([key[3] for key in blocks], pa.int32()),
            "dtype": pa.array(
                [values.dtype.str for values in blocks.values()], pa.string()
            ),
            "content": pa.array(
                [values.tobytes() for values in blocks.values()], pa.binary()
            ),
        }
    )
