from collections import Counter

import pytest
from pyspark.sql import functions as F

from newsieve.llm import screening, staging

KEY_COLUMNS = ["id", "part"]


def count_row_occurrences(df):
    return Counter(map(tuple, df.collect()))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000)
    splits = screening.split_by_bloom_filter(df, df.where("id % 10 = 0"), ["id"])
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()] for split_df in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(50_000))
    assert set(candidate_ids) >= set(range(0, 50_000, 10))
    assert len(candidate_ids) < 5_000 + 0.01 * 45_000


def test_bloom_filter_split_does_not_shuffle(spark, capsys):
    for split_df in screening.split_by_bloom_filter(
        spark.range(100), spark.range(10), ["id"]
    ):
        split_df.explain()
        assert "hashpartitioning" not in capsys.readouterr().out


@pytest.mark.parametrize("how", ["left", "left_anti"])
@pytest.mark.parametrize(
    "max_blocks", [2**20, 2, 1], ids=["roomy", "crowded", "overfull"]
)
def test_result_matches_regular_join(spark, monkeypatch, how, max_blocks):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ENTRIES", 0)
    monkeypatch.setattr(screening, "MAX_BLOCKS", max_blocks)
    # Cover duplicate rows, null join keys, and name collisions with the filter's internal columns.
    df = spark.range(900).selectExpr(
        "nullif(id % 600, 3) id",
        "id % 2 part",
        "id % 600 block",
        "'x' words",
        "null `row`",
    )
    decisions = spark.range(0, 450, 3).selectExpr(
        "nullif(id, 3) id", "id % 2 part", "-id verdict"
    )
    actual = screening.filter_by_decisions(df, decisions, KEY_COLUMNS, how, F.lit(1))
    expected = df.join(decisions, KEY_COLUMNS, how)
    assert actual.columns == expected.columns
    assert count_row_occurrences(actual) == count_row_occurrences(expected)


def test_empty_bloom_filter_matches_no_rows(spark):
    candidates_df, unmatched_df = screening.split_by_bloom_filter(
        spark.range(5), spark.range(0), ["id"]
    )
    assert (candidates_df.count(), unmatched_df.count()) == (0, 5)


def test_rejects_mismatched_key_types_and_unsupported_join_types(spark):
    df = spark.range(5)
    with pytest.raises(TypeError):
        screening.split_by_bloom_filter(df, df.selectExpr("int(id) id"), ["id"])
    with pytest.raises(ValueError):
        screening.filter_by_decisions(df, df, ["id"], "inner", F.lit(1))
