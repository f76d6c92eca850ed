"""Distributed top-k vector search over a grid of tiles.

Vectors are hash-partitioned into shards and queries into blocks, on both id and embedding, so
neither a frequent vector nor a frequent id causes skew. Each (shard, block) pair is one tile of
bounded size. A tile returns at most `k` rows per query, and the per-tile results are then merged.
Nothing is broadcast or collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsieve.llm import copies
from newsieve.llm.arrays import RaggedArray
from newsieve.session import core_count

# With more tiles than this, tasks process multiple tiles.
MAX_TASKS = 2**17


@dataclass(frozen=True)
class GridConfig:
    """Approximate vector and query counts per task. Lower both for high-dimensional vectors."""

    shard_rows: int = 2**15
    block_rows: int = 2**15


@dataclass(frozen=True)
class VectorBatch:
    """A matrix with one vector per row, sorted by id."""

    ids: np.ndarray
    matrix: np.ndarray


# Takes (shard, block) and returns, for each query in order, the matching shard row indices and
# their scores.
TileSearch = Callable[
    [VectorBatch, VectorBatch], Iterable[tuple[np.ndarray, np.ndarray]]
]


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and all its components are finite."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < math.inf), F.lit(False))


def search_grid(
    vectors: DataFrame,
    queries: DataFrame,
    takes_part: Callable[[Column], Column],
    search_fn: TileSearch,
    score_type: str,
    k: int,
    grid: GridConfig,
) -> DataFrame:
    """Return the top `k` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    `search_fn` finds the matches within each tile. Both inputs need ``vec_id`` and ``embedding``;
    other columns are ignored. Rows with a null id or an embedding that fails the `takes_part`
    predicate are dropped. Shorter vectors are zero-padded. Duplicate vectors are separate
    candidates, but queries are deduplicated by id, keeping the smallest vector.
    """
    if k < 1:
        raise ValueError("k is at least 1")
    n_shards = max(math.ceil(vectors.count() / grid.shard_rows), 1)
    n_blocks = max(
        math.ceil(queries.count() / grid.block_rows),
        math.ceil(core_count(vectors.sparkSession) / n_shards),
    )
    n_tasks = min(n_shards * n_blocks, MAX_TASKS)

    def drop_null_ids(df: DataFrame) -> DataFrame:
        selected_df = df.select(
            F.col("vec_id").cast("long").alias("vec_id"), "embedding"
        )
        return selected_df.where(F.col("vec_id").isNotNull())

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        bucket = (
            F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n_buckets))
            .cast("int")
            .alias(bucket_col)
        )
        replicas = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(
            replica_col
        )
        replicated_df = df.select("*", bucket, replicas)
        tile = F.col("shard").cast("long") * n_blocks + F.col("block")
        task = (tile % n_tasks).cast("int")
        tiles_df = replicated_df.select(
            *df.columns, task.alias("task"), tile.alias("tile")
        )
        # Tiles are small but compute-heavy, so assign partitions explicitly: hash partitioning or
        # size-based coalescing would concentrate them in a few tasks.
        return tiles_df.repartitionById(n_tasks, "task").groupBy("task", "tile")

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_ids = vec_ids = scores = np.empty(0, np.int64)
        if len(shard) and len(block):
            candidates, query_batch = _to_vector_batches(shard, block)
            match_indices, match_scores = zip(*search_fn(candidates, query_batch))
            query_ids = np.repeat(
                query_batch.ids, [len(indices) for indices in match_indices]
            )
            vec_ids = candidates.ids[np.concatenate(match_indices)]
            scores = np.concatenate(match_scores)
        columns = [query_ids, vec_ids, scores.astype(score_type)]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    is_valid = takes_part(F.col("embedding"))
    min_embedding = F.min("embedding").alias("embedding")
    unique_queries_df = (
        drop_null_ids(queries).where(is_valid).groupBy("vec_id").agg(min_embedding)
    )
    # Rows with the same id and vector give identical matches, so at most k can reach the top k.
    candidates_df = copies.limit_duplicates(drop_null_ids(vectors), "vec_id", k).where(
        is_valid
    )
    shards = group_by_tile(candidates_df, "shard", n_shards, "block", n_blocks)
    blocks = group_by_tile(unique_queries_df, "block", n_blocks, "shard", n_shards)
    matches_df = shards.cogroup(blocks).applyInArrow(
        search_tile, f"query_id long, vec_id long, score {score_type}"
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    top_k_df = matches_df.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _to_vector_batches(*tables: pa.Table) -> list[VectorBatch]:
    tables = [table.sort_by("vec_id") for table in tables]
    embeddings = [RaggedArray.from_lists(table["embedding"]) for table in tables]
    max_dim = max(rows.lengths.max() for rows in embeddings)
    batches = []
    for table, rows in zip(tables, embeddings):
        matrix = np.zeros((len(rows), max_dim))
        matrix[np.arange(max_dim) < rows.lengths[:, None]] = rows.values
        batches.append(VectorBatch(table["vec_id"].to_numpy(), matrix))
    return batches
