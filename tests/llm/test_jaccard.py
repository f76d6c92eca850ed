import random
from fractions import Fraction

import numpy as np
import pytest

from newsieve.llm import exchange, jaccard_clusters
from newsieve.llm import jaccard_space as space
from newsieve.llm.arrays import RaggedArray
from newsieve.llm.components import connected_components
from newsieve.llm.jaccard import drop_near_duplicates, duplicate_groups, similarity_join
from newsieve.llm.jaccard_regions import RegionLimits
from newsieve.llm.staging import staged
from tests.llm import by_hand
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    sort_rows,
    random_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [random_text(rng, rng.randrange(1, 80)) for _ in range(40)]
    texts += [
        apply_random_edits(rng, text, rng.randrange(3))
        for text in texts
        if len(text) > 99
    ] * 2
    hot_text, chain_text, template = (
        random_text(rng, 90),
        random_text(rng, 100),
        random_text(rng, 30),
    )
    texts += [apply_random_edits(rng, hot_text, rng.randrange(5)) for _ in range(80)]
    texts += [chain_text := apply_random_edits(rng, chain_text, 2) for _ in range(50)]
    texts += [
        f"{template} {random_text(rng, rng.randrange(1, 10), 10**9)}" for _ in range(40)
    ]
    texts += [f"{template[::-1]} {random_text(rng, 7, 10**9)}" for _ in range(3)]
    texts += [
        None,
        None,
        "",
        " \t",
        "A b",
        "a\nB ",
        "a b c",
        "É",
        "é",
        "a " * 90,
        "a " * 5,
    ]
    edge_case_rows = [
        (None, hot_text),
        (None, "no id"),
        (None, "no id"),
        (-4, "twice"),
        (-4, "twice"),
    ]
    return [
        *zip(rng.sample(range(5000), len(texts)), texts),
        *edge_case_rows,
        (-4, chain_text),
    ]


def test_similarity_join_matches_brute_force(spark, rows):
    actual = similarity_join(with_conflicting_columns(documents(spark, rows))).collect()
    assert sort_rows(actual) == sort_rows(by_hand.similarity_join(rows))


def test_small_exchange_fan_out_does_not_change_result(spark, rows, monkeypatch):
    monkeypatch.setattr(exchange, "FAN_OUT", 2)
    actual = similarity_join(documents(spark, rows)).collect()
    assert sort_rows(actual) == sort_rows(by_hand.similarity_join(rows))


def test_splitting_regions_across_tasks_does_not_drop_or_duplicate_pairs(spark):
    """Unigrams from a small vocabulary leave no rare shingles, forcing pivot-based partitioning."""
    rng = random.Random(4)
    base_texts = [
        " ".join(f"w{i}" for i in rng.sample(range(40), 14)) for _ in range(12)
    ]
    rows = [
        (i, apply_random_edits(rng, rng.choice(base_texts), rng.randrange(6)))
        for i in range(300)
    ]
    limits = RegionLimits(task_load=24_000)
    actual = similarity_join(documents(spark, rows), 1, 0.7, limits).collect()
    assert sort_rows(actual) == sort_rows(
        by_hand.similarity_join(rows, width=1, percent=70)
    )


def test_oversized_cluster_avoids_tiling_all_pairs(spark, monkeypatch):
    rng, replication_factors = random.Random(6), []
    original = random_text(rng, 200)
    rows = [
        (i, apply_random_edits(rng, original, 2 if i % 10 else 7)) for i in range(150)
    ] * 2
    original_tiles = jaccard_clusters._tiles

    def spy_tiles(clusters, task_load):
        replication_factors.append(
            original_tiles(clusters, task_load).count() / clusters.count()
        )
        return original_tiles(clusters, task_load)

    monkeypatch.setattr(jaccard_clusters, "_tiles", spy_tiles)
    actual = similarity_join(
        documents(spark, rows), limits=RegionLimits(task_load=20_000)
    )
    assert sort_rows(actual.collect()) == sort_rows(by_hand.similarity_join(rows))
    # A slice holds eight sets, so tiling all pairs would replicate each set about twenty times.
    assert 0 < replication_factors[0] < 6


def generate_templated_docs(n_docs, n_words, n_blanks):
    rng = random.Random(7)
    template = random_text(rng, n_words, 10**9).split()
    for doc_id in range(n_docs):
        blanks = rng.sample(range(n_words), n_blanks)
        tokens = (
            f"{doc_id}-{pos}" if pos in blanks else word
            for pos, word in enumerate(template)
        )
        yield doc_id, " ".join(tokens)


def test_duplicate_groups_match_brute_force_when_clusters_have_multiple_components(
    spark, rows
):
    rows = rows + [
        (10_000 + doc_id, text) for doc_id, text in generate_templated_docs(150, 125, 3)
    ]
    actual = duplicate_groups(
        documents(spark, rows), limits=RegionLimits(task_load=24_000)
    )
    expected = [row[:3] for row in by_hand.similarity_join(rows)]
    assert 5 < len({row[2] for row in expected[-150:]}) < 140
    assert sort_rows(actual.collect()) == sort_rows(expected)


def test_shuffle_volume_scales_linearly_with_sparse_cluster_size(spark, monkeypatch):
    original_join_tiles = jaccard_clusters._join_tiles
    shuffle_sizes = []

    def spy_join_tiles(tiles, threshold):
        shuffle_sizes[-1] += tiles.selectExpr("sum(size(difference))").first()[0] or 0
        return original_join_tiles(tiles, threshold)

    monkeypatch.setattr(jaccard_clusters, "_join_tiles", spy_join_tiles)
    for n_docs in (3000, 6000):
        shuffle_sizes.append(0)
        doc_rows = list(generate_templated_docs(n_docs, 300, 6))
        groups = (
            duplicate_groups(documents(spark, doc_rows)).orderBy("doc_id").collect()
        )
        is_filled = np.array(
            [["-" in word for word in text.split()] for _, text in doc_rows]
        )
        is_template_shingle = ~np.lib.stride_tricks.sliding_window_view(
            is_filled, 5, axis=1
        ).any(axis=2)
        overlaps = is_template_shingle.astype(np.float32) @ is_template_shingle.T
        roots = space.component_roots(4 * overlaps >= 3 * (2 * 296 - overlaps))
        assert [row.component_id for row in groups] == roots.tolist()
    assert (
        0 < shuffle_sizes[1] < 2.3 * shuffle_sizes[0]
        and shuffle_sizes[1] < 6000 * 300 / 2
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    numbers = [str(n) for n in range(100_004)]
    rows = [(n, " ".join(numbers[: n + 4])) for n in (100_000, 75_000, 56_249)]
    assert sorted(map(tuple, similarity_join(documents(spark, rows)).collect())) == [
        (56_249, 56_249, 56_249, 0),
        (75_000, 75_000, 75_000, 1),
        (100_000, 100_000, 75_000, 1),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (2, "A B"),
        (2, "A B"),
        (None, "a b"),
        (5, None),
        (6, None),
        (None, "c"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sort_rows(deduplicated.select("doc_id", "text", "copy").collect()) == [
        (2, "A B", "mine"),
        (5, None, "mine"),
        (6, None, "mine"),
        (None, "c", "mine"),
    ]


def test_empty_table(spark):
    assert similarity_join(documents(spark, [])).collect() == []


@pytest.mark.parametrize("seed", range(5))
def test_similar_sets_share_a_cell_and_cells_prune_comparisons(seed):
    rng = np.random.default_rng(seed)
    ranges = [
        start + np.arange(rng.integers(30, 50)) for start in rng.integers(0, 400, 200)
    ]
    sets = space.ShingleSets.whole(RaggedArray.of(ranges))
    threshold = Fraction(3, 4)
    is_similar = space.link_matrix(sets, threshold)
    pivots = space.ShingleSets.whole(
        space.choose_pivots(sets.take(np.arange(24)), threshold)
    )
    cells = space.cells(space.jaccard_distances(sets, pivots), threshold)
    shares_cell = cells.astype(int) @ cells.T > 0
    assert is_similar.any() and shares_cell[is_similar].all()
    assert shares_cell.mean() < 0.5 and cells.sum(axis=1).max() > 1
    assert (space.join(sets, threshold, leaf_size=4) == is_similar).all()


def test_connected_components_of_long_chain(spark):
    nodes = random.Random(5).sample(range(1, 61), 60)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [
        (101, 100),
        (7, 7),
    ]
    roots = connected_components(
        spark.createDataFrame(edges, "node long, root long"), staged
    )
    assert dict(roots.collect()) == {**dict.fromkeys(range(2, 61), 1), 101: 100}
