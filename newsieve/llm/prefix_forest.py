"""Approximate maximum inner product search using a forest of hash prefix trees.

Based on Bawa, Condie and Ganesan, "LSH Forest" (2005). `build_index` partitions the vectors into
shards, builds each shard's part of every tree once (`forest_shard`), and persists it. A search
shuffles only queries. Each query descends to its longest prefix matches. All trees in all shards
then ascend synchronously, pass by pass, until any vector that scores as high as the global k-th
result would probably have been found. A shard with no near neighbours is therefore searched no
further than the shard that has them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from newsieve.llm import copies
from newsieve.llm.arrays import RaggedArray, run_start_mask, concat_ranges
from newsieve.llm.forest_shard import HASH_BITS, LshForest, QueryBatch, hash_strings
from newsieve.llm.staging import scratch_tables, staged
from newsieve.llm.vector_grid import MAX_TASKS, GridConfig, is_finite
from newsieve.session import core_count
from newsieve.sources import files
from newsieve.sources.task_files import TaskFileSystem

# Minimum fraction of the prefix retained per pass. Near the roots, each dropped bit doubles a large
# candidate set, so this keeps steps small enough for each pass to estimate the next one's depth.
RETAINED_FRACTION_PER_PASS = 2 / 3

_MATCH_SCHEMA = "query_id long, vec_id long, score double, depth long"


@dataclass(frozen=True)
class ForestConfig:
    """LSH forest settings.

    `recall` is the minimum probability of finding each true neighbour. Using more trees reduces the
    number of rows scored.
    """

    n_trees: int = 64
    recall: float = 0.9
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    shape: ForestConfig = ForestConfig(),
    grid: GridConfig = GridConfig(),
) -> DataFrame:
    """Run `build_index` in the shared directory, then query it with `search_index`."""
    index = build_index(
        vectors, files.new_shared_path(vectors.sparkSession), shape, grid
    )
    return search_index(index, queries, k)


def build_index(
    vectors: DataFrame,
    index_dir: str,
    shape: ForestConfig = ForestConfig(),
    grid: GridConfig = GridConfig(),
) -> DataFrame:
    """Write one forest file per shard to a new directory and return the index via `read_index`.

    Indexes every (``vec_id``, ``embedding``) row, except null, empty and zero vectors, vectors with
    null or non-finite components, and rows with a null id. Shorter vectors are zero-padded.
    Duplicate rows are separate candidates. Other columns are ignored.
    """
    valid_vectors = copies.number_duplicates(_drop_null_ids(vectors), "vec_id").where(
        _is_finite_nonzero()
    )
    n_rows, width, radius = valid_vectors.select(
        F.count("*"), F.max(F.size("embedding")), F.max(_l2_norm())
    ).first()
    spark, index_dir = vectors.sparkSession, files.qualify_path(
        vectors.sparkSession, index_dir
    )
    n_shards = max(math.ceil(n_rows / grid.shard_rows), core_count(spark))

    def build_shard(shard: pa.Table) -> pa.Table:
        ids = shard["vec_id"].to_numpy()
        matrix = _to_matrix(shard["embedding"], width)
        forest = LshForest.build(ids, matrix, radius, shape.n_trees, shape.seed)
        relative_path = f"forests/{shard['shard'][0]}.npz"
        with TaskFileSystem().create(f"{index_dir}/{relative_path}") as stream:
            size = stream.write(forest.to_bytes())
        return pa.table(
            {"shard": shard["shard"][:1], "path": [relative_path], "size": [size]}
        )

    layout = {
        "n_shards": n_shards,
        "width": width or 0,
        "radius": radius or 0.0,
    } | vars(shape)
    layout = F.struct(*(F.lit(value).alias(name) for name, value in layout.items()))
    shard_id = F.pmod(F.xxhash64("vec_id", "embedding", "copy"), F.lit(n_shards)).cast(
        "int"
    )
    shards = _partition_by_shard(
        valid_vectors.withColumn("shard", shard_id), n_shards
    ).groupBy("task", "shard")
    manifest = shards.applyInArrow(build_shard, "shard int, path string, size long")
    staged(manifest.withColumn("layout", layout), f"{index_dir}/shards")
    return read_index(spark, index_dir)


def read_index(spark: SparkSession, index_dir: str) -> DataFrame:
    """Return one row per shard, with its file's ``path`` and ``size`` and the index ``layout``."""
    path = F.concat(F.lit(f"{files.qualify_path(spark, index_dir)}/"), "path")
    return spark.read.parquet(f"{index_dir}/shards").withColumn("path", path)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float | None = None,
    n_scored: Accumulator | None = None,
) -> DataFrame:
    """Return the top `k` matches found for each query by inner product, or all if there are fewer.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. Scores are exact, in double precision;
    ties go to the smaller ``vec_id``, and a query never matches its own id. Queries are filtered
    and padded like the vectors in `build_index`, then deduplicated by id, keeping the smallest
    vector. The result is empty if there are no vectors or no queries. `recall` defaults to the
    value stored in the index. `n_scored` accumulates the number of distinct candidates per query
    and pass, which adds some overhead.
    """
    if k < 1:
        raise ValueError("k is at least 1")
    spark = queries.sparkSession
    results = [
        spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    ]
    (layout,) = index.select("layout").first() or (None,)
    if layout is None:
        return results[0]

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    kth_score = F.max(F.when(F.col("rank") == k, F.col("score")))
    target_depth = _required_depth(layout, layout.recall if recall is None else recall)
    with scratch_tables(spark) as stage:
        pending = stage(_hash_queries(queries, layout))
        while not pending.isEmpty():
            matches = _search_shards(index, pending, layout, k, n_scored)
            top_k = stage(matches.withColumn("rank", rank).where(F.col("rank") <= k))
            progress = top_k.groupBy("query_id").agg(
                kth_score.alias("floor"), F.median("depth").alias("reached")
            )
            remaining = pending.drop("floor").join(progress, "query_id", "left")
            remaining = remaining.fillna({"floor": -math.inf}).where(
                F.col("depth") > target_depth
            )
            next_depth = F.greatest(
                target_depth,
                F.floor(F.coalesce("reached", "depth") * RETAINED_FRACTION_PER_PASS),
            )
            pending = stage(remaining.withColumn("depth", next_depth).drop("reached"))
            results.append(
                top_k.join(pending, "query_id", "left_anti").select(results[0].columns)
            )
        return staged(reduce(DataFrame.union, results))


def _required_depth(layout: Row, recall: float) -> Column:
    """Return the longest prefix that finds a vector scoring ``floor`` with probability `recall`."""
    cosine = F.col("floor") / F.col("norm") / layout.radius
    bit_collision_prob = (
        1
        - F.acos(F.greatest(F.least(cosine, F.lit(1 - 1e-9)), F.lit(1e-9 - 1)))
        / math.pi
    )
    per_tree_recall = 1 - (1 - recall) ** (1 / layout.n_trees)
    return F.least(
        F.floor(math.log(per_tree_recall) / F.log(bit_collision_prob)), F.lit(HASH_BITS)
    )


def _hash_queries(queries: DataFrame, layout: Row) -> DataFrame:
    """Return one query per id with its hash ``strings``, at full depth with no score ``floor``."""

    @F.arrow_udf("binary")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        matrix = _to_matrix(vectors, layout.width)
        matrix /= np.abs(matrix).max(axis=1, keepdims=True).clip(np.finfo(float).tiny)
        hashes = hash_strings(
            np.pad(matrix, [(0, 0), (0, 1)]), layout.n_trees, layout.seed
        )
        return RaggedArray(
            hashes.T.ravel(), np.arange(len(matrix) + 1) * layout.n_trees
        ).to_bytes()

    by_id = (
        _drop_null_ids(queries)
        .where(_is_finite_nonzero())
        .groupBy(F.col("vec_id").alias("query_id"))
    )
    return by_id.agg(F.min("embedding").alias("embedding")).withColumns(
        {
            "norm": _l2_norm(),
            "strings": hash_vectors("embedding"),
            "depth": F.lit(HASH_BITS).cast("long"),
            "floor": F.lit(-math.inf),
        }
    )


def _search_shards(
    index: DataFrame,
    pending: DataFrame,
    layout: Row,
    k: int,
    n_scored: Accumulator | None,
) -> DataFrame:
    """Return each shard's top matches. A task loads each forest once and streams its queries."""

    def search_batch(forest: LshForest, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, depths, min_scores = (
            batch[name].to_numpy() for name in ("query_id", "depth", "floor")
        )
        hashes = (
            RaggedArray.from_bytes(batch["strings"], np.int64)
            .values.reshape(len(ids), -1)
            .T
        )
        query_batch = QueryBatch(
            ids,
            _to_matrix(batch["embedding"], layout.width),
            hashes,
            depths,
            min_scores,
        )
        matches = forest.search(query_batch, k)
        if n_scored is not None:
            n_scored.add(int(forest.count_candidates(hashes, matches.depths)))
        columns = [
            ids[matches.queries],
            matches.ids,
            matches.scores.copy(),
            matches.depths[matches.queries],
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "score", "depth"])

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = TaskFileSystem()
        loaded_shard = None
        forest = None
        for batch in batches:
            shards = batch["shard"].to_numpy()
            is_query = np.asarray(batch["path"].is_null())
            starts = np.flatnonzero(
                run_start_mask(shards) | run_start_mask(is_query)
            ).tolist()
            for start, end in pairwise([*starts, len(batch)]):
                if not is_query[start]:
                    path = batch["path"][start].as_py()
                    size = batch["size"][start].as_py()
                    loaded_shard = shards[start]
                    forest = LshForest.from_bytes(fs.read(path, 0, size))
                elif shards[start] == loaded_shard:
                    yield search_batch(forest, batch[start:end])

    shard_ids = F.explode(F.sequence(F.lit(0), F.lit(layout.n_shards - 1)))
    replicated_queries = pending.drop("norm").withColumn("shard", shard_ids)
    rows = index.drop("layout").unionByName(
        replicated_queries, allowMissingColumns=True
    )
    sorted_rows = _partition_by_shard(rows, layout.n_shards).sortWithinPartitions(
        "shard", "query_id"
    )
    return sorted_rows.mapInArrow(search_partition, _MATCH_SCHEMA)


def _partition_by_shard(df: DataFrame, n_shards: int) -> DataFrame:
    """Assign shards to partitions round-robin.

    Hash partitioning or coalescing by size would concentrate the shards in a few tasks.
    """
    n_tasks = min(n_shards, MAX_TASKS)
    return df.withColumn("task", F.col("shard") % n_tasks).repartitionById(
        n_tasks, "task"
    )


def _drop_null_ids(df: DataFrame) -> DataFrame:
    rows = df.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    return rows.where(F.col("vec_id").isNotNull())


def _is_finite_nonzero() -> Column:
    return is_finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)


def _l2_norm() -> Column:
    sum_of_squares = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    return F.sqrt(sum_of_squares)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding each row to `width`."""
    rows = RaggedArray.from_lists(vectors)
    matrix = np.zeros((len(rows), width))
    matrix[np.arange(width) < rows.lengths[:, None]] = rows.values[
        concat_ranges(0, rows.lengths) < width
    ]
    return matrix
