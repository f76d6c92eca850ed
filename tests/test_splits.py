"""Test train/dev/test splits and the underlying ranking operators."""

import math
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from newsieve.operators import ranking, splits
from newsieve.operators.splits import SplitSizes
from newsieve.plans.splits import approx_class_split, fixed_size_split
from newsieve.session import unless_configured
from newsieve.sources.store import read_table
from tests.support import assert_rows, read_rows, collect_rows


def keys(spark, n_genuine, n_fake):
    def make_class_keys(label, size):
        return spark.range(size).selectExpr(f"{label} as label", "id as article_id")

    return make_class_keys(1, n_genuine).union(make_class_keys(0, n_fake))


@pytest.mark.parametrize(
    "genuine, fake, sizes, expected",
    [
        (30_000, 21_000, splits.FIXED_SIZES, (15_000, 2_500, 2_500)),
        (5_003, 9_000, None, (3_752, 625, 625)),
        (7, 9, None, (5, 0, 0)),
        (1, 1, None, (0, 0, 0)),
        (12, 0, None, (0, 0, 0)),
        (12, 40, SplitSizes(10, 5, 5), (10, 2, 0)),
    ],
)
def test_cut_point_split_matches_full_ranking(spark, genuine, fake, sizes, expected):
    corpus_df = keys(spark, genuine, fake)
    ranked_rows = collect_rows(
        splits.with_position_and_split(corpus_df.repartition(3), sizes).drop("position")
    )
    assert_rows(splits.with_split(corpus_df, sizes), ranked_rows)
    counts = Counter(split for label, _, split in ranked_rows if label == 1)
    assert (counts["train"], counts["dev"], counts["test"]) == expected


def test_reports_undersized_splits(spark, awkward, out):
    fixed_size_split(spark, awkward, out, SplitSizes(40, 10, 2))
    assert_rows(
        read_table(spark, f"{out}/shortfalls"), [(1, "dev", 10, 8), (1, "test", 2, 0)]
    )


def test_approximate_split_is_near_target_sizes_in_each_half_of_ids(spark, medium):
    rows = collect_rows(approx_class_split(spark, medium))
    minority_class_size = len(read_rows(medium, "genuine_articles"))
    for label in (0, 1):
        assignments = [
            split for _, _, split in sorted(row for row in rows if row[0] == label)
        ]
        midpoint = len(assignments) // 2
        for subset, fraction in (
            (assignments, 1),
            (assignments[:midpoint], 0.5),
            (assignments[midpoint:], 0.5),
        ):
            for split, eighths in (("train", 6), ("dev", 1), ("test", 1)):
                target = fraction * minority_class_size * eighths / 8
                assert abs(subset.count(split) - target) <= 5 * math.sqrt(target) + 1


def test_approximate_split_is_independent_of_row_order(spark):
    corpus_df = keys(spark, 500, 800)
    reordered_df = splits.with_approximate_split(corpus_df.repartition(5))
    assert_rows(splits.with_approximate_split(corpus_df), collect_rows(reordered_df))


def test_running_totals_split_skewed_group_into_small_buckets(spark):
    df = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 50).alias("group"),
        (F.col("id") * F.col("id") * F.col("id")).alias("order"),
    )
    bucketed_df = ranking.with_range_bucket(
        df, "order", ranking.quantile_bounds(df, "order")
    )
    assert (
        bucketed_df.groupBy("group", ranking.BUCKET_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1_000
    )
    amount = F.col("order") % 7
    totals_df = ranking.with_running_totals(
        bucketed_df, ["group"], ["order"], {"total": amount}
    )
    expected_total = F.sum(amount).over(Window.partitionBy("group").orderBy("order"))
    assert_rows(
        totals_df.drop(ranking.BUCKET_COLUMN),
        collect_rows(df.withColumn("total", expected_total)),
    )


def test_sorted_positions_spread_hot_key_across_partitions(spark):
    df = spark.range(9_000).select(
        "id", (F.col("id") % 2).alias("label"), F.least("id", F.lit(6_000)).alias("key")
    )
    with unless_configured(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = ranking.with_sorted_position(df, "label", ["key", "id"])
    assert (
        ranked_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1_500
    )
    expected_position = F.row_number().over(
        Window.partitionBy("label").orderBy("key", "id")
    )
    assert_rows(
        ranked_df.select("id", "position"),
        collect_rows(df.select("id", expected_position)),
    )
