import math
from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext

from newsieve.llm import vector_grid
from newsieve.llm.forest_shard import HASH_BITS, LshForest, QueryBatch, hash_strings
from newsieve.llm.prefix_forest import (
    ForestConfig,
    build_index,
    nearest_neighbours,
    read_index,
    search_index,
)
from newsieve.llm.threshold_search import SortedLists, exact_top_k
from newsieve.llm.vector_grid import GridConfig, VectorBatch, is_finite, search_grid
from newsieve.session import core_count
from tests.llm import by_hand
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>"
EDGE_CASE_ROWS = [
    (1000, None),
    (1010, [1.0, None, 1.0]),
    (1020, [1.0, math.nan, 1.0]),
    (1030, [-math.inf, 0.0, 0.0]),
    (1040, [0.0, 0.0, 0.0]),
    (1050, []),
    (1060, [0.5]),
    (None, [9.0, 9.0, 9.0]),
    *[(1070, [0.25, 0.5, -1.0])] * 2,
]


def search(operator, spark, rows, **options):
    df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    return sorted(
        map(tuple, operator(df, df.where("vec_id % 10 = 0"), **options).collect())
    )


def to_embedding_rows(matrix):
    return list(enumerate(matrix.astype(np.float32).tolist()))


def quantised(x):
    return math.floor(64 * x)


@pytest.mark.parametrize(
    "grid", [GridConfig(), GridConfig(shard_rows=90, block_rows=20)]
)
def test_exact_search_matches_brute_force_with_many_ties(spark, grid):
    rows = (
        to_embedding_rows(np.random.default_rng(1).integers(-3, 4, (400, 3)) / 100)
        + EDGE_CASE_ROWS
    )
    actual = search(exact_top_k, spark, rows, k=7, grid=grid)
    assert actual == list(by_hand.top_k(rows, 7, quantised))


def test_skewed_ids_do_not_overflow_shards_or_change_results(spark):
    rows = to_embedding_rows(np.random.default_rng(4).normal(size=(400, 3)))
    rows = (
        rows[:200]
        + [(3, vector) for _, vector in rows[200:]]
        + [(5, [2.0, 2.0, 2.0])] * 200
    )
    grid = GridConfig(shard_rows=100)
    actual = search(exact_top_k, spark, rows, k=7, grid=grid)
    assert actual == list(by_hand.top_k(rows, 7, quantised))

    def report_shard_size(shard, block):
        return [(np.zeros(1, int), np.array([len(shard.ids)]))] * len(block.ids)

    df = spark.createDataFrame(rows, SCHEMA)
    shard_sizes = search_grid(
        df, df.where("vec_id = 0"), is_finite, report_shard_size, "long", 7, grid
    )
    assert max(row.score for row in shard_sizes.collect()) <= grid.shard_rows


@pytest.mark.parametrize("tiles_per_task", [1, 2])
def test_tiles_are_evenly_distributed_across_tasks(spark, monkeypatch, tiles_per_task):
    n_tiles = 2 * core_count(spark)
    monkeypatch.setattr(vector_grid, "MAX_TASKS", n_tiles // tiles_per_task)

    def report_partition_id(shard, block):
        return [(np.zeros(1, int), np.array([TaskContext.get().partitionId()]))]

    df = spark.createDataFrame(to_embedding_rows(np.ones((30 * n_tiles, 2))), SCHEMA)
    query = df.where("vec_id = 0")
    grid = GridConfig(shard_rows=30)
    tiles = search_grid(
        df, query, is_finite, report_partition_id, "long", n_tiles, grid
    ).collect()
    assert len(tiles) == n_tiles
    assert set(Counter(tile.score for tile in tiles).values()) == {tiles_per_task}


def test_exact_search_stays_exact_beyond_double_precision(spark):
    rows = list(
        enumerate(
            [[2.0**24, 1 / 64], [2.0**24, 1 / 64], [2.0**24, 3 / 64], [-(2.0**99)]]
        )
    )
    assert search(exact_top_k, spark, rows) == list(by_hand.top_k(rows, 20, quantised))


@pytest.mark.parametrize("seed", range(20))
def test_threshold_algorithm_terminates_early_with_exact_top_k(seed):
    rng = np.random.default_rng(seed)
    matrix = np.floor(rng.normal(0, 6, (5000, 3)))
    query = np.floor(rng.normal(0, 2, (1, 3)))
    sorted_lists = SortedLists(VectorBatch(np.arange(5000), matrix))
    ((rows, _),) = sorted_lists.top_k(VectorBatch(np.array([-1]), query), 10)
    assert set(rows) == set(np.argsort(-matrix @ query[0], kind="stable")[:10])
    assert sorted_lists.n_scored < 1500


@pytest.mark.parametrize("spread_of_norms", [0, 0.5])
def test_forest_reaches_90_percent_recall_with_exact_scores(spark, spread_of_norms):
    rng = np.random.default_rng(2)
    rows = to_embedding_rows(
        rng.normal(size=(1000, 24)) * rng.lognormal(0, spread_of_norms, (1000, 1))
    )
    actual = search(
        nearest_neighbours, spark, rows, k=10, grid=GridConfig(shard_rows=600)
    )
    ground_truth = {
        (query, vec_id): score for query, _, vec_id, score in by_hand.top_k(rows, 10)
    }
    hits = [
        (score, ground_truth[query, i])
        for query, _, i, score in actual
        if (query, i) in ground_truth
    ]
    assert len(actual) == len(ground_truth) and len(hits) >= 0.9 * len(ground_truth)
    assert np.allclose(*zip(*hits), rtol=1e-13)


def test_forest_scores_few_candidates_on_clustered_data(spark, out):
    rng = np.random.default_rng(3)
    matrix = np.repeat(rng.normal(size=(200, 32)), 25, axis=0) + rng.normal(
        0, 0.2, (5000, 32)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    df = spark.createDataFrame(to_embedding_rows(matrix), SCHEMA)
    n_scored = spark.sparkContext.accumulator(0)
    index = build_index(df, out)
    queries = df.where("vec_id % 100 = 0")
    actual = search_index(index, queries, 10, n_scored=n_scored).collect()
    assert len(actual) == 500 and all(
        row.vec_id // 25 == row.query_id // 25 for row in actual
    )
    assert n_scored.value < 0.02 * 5000 * 50


def test_persisted_index_is_searched_without_rebuilding(spark, out, monkeypatch):
    rows = to_embedding_rows(np.random.default_rng(5).normal(size=(300, 4)))
    df = spark.createDataFrame(rows, SCHEMA)
    build_index(df, out, grid=GridConfig(shard_rows=20))
    monkeypatch.delattr(LshForest, "build")
    index = read_index(spark, out)
    queries = df.where("vec_id % 10 = 0")
    actual = search_index(index, queries, 5, recall=1).collect()
    assert [row[:3] for row in sorted(actual)] == [
        row[:3] for row in by_hand.top_k(rows, 5)
    ]


def test_shard_returns_top_k_among_rows_sharing_a_hash_prefix():
    rng = np.random.default_rng(6)
    matrix = rng.normal(size=(3000, 8))
    query_vectors = rng.normal(size=(200, 8))
    forest = LshForest.build(np.arange(3000), matrix, radius=10, n_trees=5, seed=1)
    query_hashes = hash_strings(np.pad(query_vectors, [(0, 0), (0, 1)]), 5, 1)
    search_bounds = rng.integers(0, 12, 200), np.full(200, -math.inf)
    result = forest.search(
        QueryBatch(np.arange(200), query_vectors, query_hashes, *search_bounds), 7
    )
    for query, depth in enumerate(result.depths):
        shares_prefix = (forest.strings ^ query_hashes[:, [query]]) >> (
            HASH_BITS - depth
        ) == 0
        candidates = set(forest.ids[forest.rows[shares_prefix]]) - {query}
        expected = sorted(
            candidates, key=lambda row: -matrix[row] @ query_vectors[query]
        )[:7]
        assert result.ids[result.queries == query].tolist() == expected


def test_forest_handles_edge_case_rows_ties_and_fewer_than_k_candidates(spark):
    rows = [(vec_id, [1.0, 0.5, 0.25]) for vec_id in range(12)] + [
        (12, [-1.0, -0.5, -0.25])
    ]
    for k in (3, 50):
        actual = search(
            nearest_neighbours,
            spark,
            rows + EDGE_CASE_ROWS,
            k=k,
            shape=ForestConfig(recall=1),
        )
        assert actual == list(by_hand.top_k(rows + EDGE_CASE_ROWS, k, takes_part=any))


@pytest.mark.parametrize("operator", [exact_top_k, nearest_neighbours])
@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_empty_result_without_candidates_or_queries(spark, operator, rows):
    assert search(operator, spark, rows) == []
