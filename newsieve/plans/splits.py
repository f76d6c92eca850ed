"""Jobs that split the corpus into train, dev and test sets and assign mini-batches."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsieve.constants import ARTICLE_KEY, UNUSED
from newsieve.operators import splits
from newsieve.operators.corpus import filter_with_text
from newsieve.plans.inputs import read_corpus, read_split
from newsieve.sources.files import checkpoint, resolve_output_dir
from newsieve.sources.store import replace_table
from newsieve.sources.tables import create_small_df

_log = logging.getLogger(__name__)


def class_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sizes: splits.SplitSizes | None = None,
) -> DataFrame:
    """Shuffle each class deterministically and create balanced 6:1:1 train/dev/test splits.

    Split sizes are based on the minority class, and excess articles are dropped. The result is
    written to `splits`, partitioned by split so that each can be read independently.
    """
    assigned_df = splits.with_position_and_split(
        read_corpus(spark, data_dir, sizes), sizes
    )
    articles_df = assigned_df.select(*ARTICLE_KEY, "position", "split", "combined")
    splits_df = articles_df.where(F.col("split") != UNUSED)
    return replace_table(
        splits_df,
        f"{resolve_output_dir(spark, out_dir)}/splits",
        partition_by=["split"],
    )


def fixed_size_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sizes: splits.SplitSizes = splits.FIXED_SIZES,
) -> DataFrame:
    """Sample 15,000 train, 2,500 dev and 2,500 test articles per class; mark the rest 'unused'.

    If a class has too few articles, the splits are filled in that order. Each undersized split is
    logged and written to the `shortfalls` table.
    """
    keys_df = read_corpus(spark, data_dir).drop("combined")
    shortfalls = splits.find_shortfalls(sizes, splits.count_by_class(keys_df))
    for shortfall in shortfalls:
        _log.warning("label %d: %s should have %d articles but has %d", *shortfall)
    schema = "label int, split string, n_wanted bigint, n_articles bigint"
    shortfalls_dir = f"{resolve_output_dir(spark, out_dir)}/shortfalls"
    replace_table(create_small_df(spark, schema, *zip(*shortfalls)), shortfalls_dir)
    return splits.with_position_and_split(keys_df, sizes).select(
        *ARTICLE_KEY, "position", "split"
    )


def split_counts(
    spark: SparkSession, data_dir: str, sizes: splits.SplitSizes | None = None
) -> DataFrame:
    """Report split sizes and unused articles per class, and the imbalance due to missing text."""
    return splits.count_splits(splits.with_split(read_corpus(spark, data_dir), sizes))


def approx_class_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign approximately balanced splits by hashing the article key, without a shuffle."""
    return splits.with_approximate_split(
        read_corpus(spark, data_dir).select(*ARTICLE_KEY)
    )


def epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign batches of 32, shuffling train for each of 30 epochs and dev and test only once."""
    keys_df = checkpoint(filter_with_text(read_split(spark, data_dir)).drop("combined"))
    return splits.assign_batches(keys_df)
