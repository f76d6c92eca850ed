"""Reproducible class-balanced train/dev/test splits and per-epoch mini-batch assignment."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsieve.constants import (
    ARTICLE_KEY,
    BATCH_SIZE,
    EPOCHS,
    FAKE,
    GENUINE,
    SPLITS,
    TRAIN,
    UNUSED,
)
from newsieve.functions.shuffling import shuffle_key, uniform_draw
from newsieve.operators.ranking import hash_bucket, with_shuffled_position

LABELS = (FAKE, GENUINE)


class SplitSizes(NamedTuple):
    """Number of articles per class in each split."""

    train: int
    dev: int
    test: int

    @classmethod
    def proportional(cls, class_counts: Mapping[int, int]) -> SplitSizes:
        """Size train, dev and test as 6/8, 1/8 and 1/8 of the minority class."""
        minority_count = min(class_counts.get(label, 0) for label in LABELS)
        return cls(3 * minority_count // 4, minority_count // 8, minority_count // 8)

    @property
    def ends(self) -> list[int]:
        """The inclusive end position of each split."""
        return list(accumulate(self))


FIXED_SIZES = SplitSizes(15_000, 2_500, 2_500)


def count_by_class(corpus: DataFrame) -> dict[int, int]:
    """Return the article count for each of the two labels."""
    counts = corpus.agg(
        *(F.count_if(F.col("label") == label) for label in LABELS)
    ).first()
    return dict(zip(LABELS, counts))


def get_key_columns(articles: DataFrame) -> list[str]:
    """Return the article key columns: `label`, `position` (if present) and `article_id`."""
    return [
        name for name in ("label", "position", "article_id") if name in articles.columns
    ]


def with_position(corpus: DataFrame) -> DataFrame:
    """Add each article's 1-based `position` in the seeded shuffle of its class, if missing."""
    if "position" in corpus.columns:
        return corpus
    return with_shuffled_position(
        corpus, ["label"], shuffle_key("article_id"), ["article_id"]
    )


def with_position_and_split(
    corpus: DataFrame, sizes: SplitSizes | None = None
) -> DataFrame:
    """Add each article's shuffled `position` within its class and the `split` derived from it.

    `sizes` defaults to proportional sizes. Articles beyond the last split are marked 'unused'.
    """
    sizes = sizes or SplitSizes.proportional(count_by_class(corpus))
    split = F.expr(_split_case_sql("position <=", sizes.ends))
    return with_position(corpus).withColumn("split", split)


def with_split(corpus: DataFrame, sizes: SplitSizes | None = None) -> DataFrame:
    """Add the same `split` as :func:`with_position_and_split` without shuffling the text column.

    Two passes over the ids find the shuffle key of the last article in each split and class.
    Each article is then assigned by comparing its key with these three boundary keys. If the
    corpus already has a `position` column, the stored positions are used instead.
    """
    if "position" in corpus.columns:
        return with_position_and_split(corpus, sizes)
    keyed_df = corpus.withColumn("_key", shuffle_key("article_id"))
    boundary_keys = _find_boundary_keys(keyed_df, sizes)
    fake_sql, genuine_sql = (
        _split_case_sql("_key <=", boundary_keys[label]) for label in LABELS
    )
    split = F.expr(f"if(label = {GENUINE}, {genuine_sql}, {fake_sql})")
    return keyed_df.withColumn("split", split).drop("_key")


def with_approximate_split(corpus: DataFrame) -> DataFrame:
    """Add a `split` whose sizes are proportional in expectation, using a single count pass."""
    class_counts = count_by_class(corpus)
    class_size = F.when(F.col("label") == GENUINE, class_counts[GENUINE]).otherwise(
        class_counts[FAKE]
    )
    positioned_df = corpus.withColumn(
        "_position", uniform_draw(*ARTICLE_KEY) * class_size
    )
    ends = [min(class_counts.values()) * eighths / 8 for eighths in (6, 7, 8)]
    return positioned_df.withColumn(
        "split", F.expr(_split_case_sql("_position <", ends))
    ).drop("_position")


def count_splits(articles: DataFrame) -> DataFrame:
    """Count all articles and those with text per label and split, zero-filling empty groups."""
    spark = articles.sparkSession
    all_groups = spark.range(0, len(LABELS), 1, 1).select(
        F.col("id").cast("int").alias("label"),
        F.explode(F.lit([*SPLITS, UNUSED])).alias("split"),
    )
    flagged_df = articles.select(
        "label", "split", F.col("combined").isNotNull().alias("usable")
    )
    counts = (
        flagged_df.unionByName(all_groups, allowMissingColumns=True)
        .groupBy("label", "split")
        .agg(
            F.count("usable").alias("n_articles"),
            F.count_if("usable").alias("n_usable"),
        )
    )
    split_total = F.sum("n_usable").over(Window.partitionBy("split"))
    return counts.withColumn("class_share", F.try_divide("n_usable", split_total))


def find_shortfalls(
    sizes: SplitSizes, class_counts: Mapping[int, int]
) -> list[tuple[int, str, int, int]]:
    """Return (label, split, requested size, actual size) for each split a class cannot fill."""
    return [
        (label, split, requested, max(0, requested - (end - class_counts[label])))
        for label in LABELS
        for split, requested, end in zip(SPLITS, sizes, sizes.ends)
        if requested and class_counts[label] < end
    ]


def assign_batches(
    articles: DataFrame, epochs: int = EPOCHS, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Assign each article a `batch` and `slot`: per epoch for train, once (epoch 0) otherwise."""
    train_epochs = F.when(F.col("split") == TRAIN, F.sequence(F.lit(1), F.lit(epochs)))
    exploded_df = articles.select(
        *ARTICLE_KEY,
        "split",
        F.explode(train_epochs.otherwise(F.array(F.lit(0)))).alias("epoch"),
    )
    ranked_df = with_shuffled_position(
        exploded_df, ["split", "epoch"], shuffle_key("epoch", *ARTICLE_KEY), ARTICLE_KEY
    )
    return ranked_df.select(
        "epoch",
        *ARTICLE_KEY,
        "split",
        F.expr(f"(position - 1) div {batch_size}").alias("batch"),
        ((F.col("position") - 1) % batch_size).cast("int").alias("slot"),
    )


def _split_case_sql(comparison: str, ends: Sequence[float | str]) -> str:
    """Build a CASE expression returning the first split whose end satisfies the comparison."""
    cases = [
        f"when {comparison} {end!r} then '{split}'" for split, end in zip(SPLITS, ends)
    ]
    return f"case {' '.join(cases)} else '{UNUSED}' end"


def _find_boundary_keys(
    keyed_df: DataFrame, sizes: SplitSizes | None
) -> dict[int, list[str]]:
    """Return the shuffle key at the end of each split, per label ('' for position zero).

    A histogram of hash buckets gives each boundary's bucket and its rank within that bucket, so
    at most six buckets need to be sorted.
    """
    keys = keyed_df.select(
        "label", "_key", hash_bucket(keyed_df.sparkSession, "_key").alias("slice")
    )

    # Safe to collect: at most `MAX_BUCKETS` rows per label, regardless of corpus size.
    histogram = sorted(keys.groupBy("label", "slice").count().collect())
    totals, offsets = Counter(), {}
    for label, bucket, count in histogram:
        offsets[label, bucket] = totals[label]
        totals[label] += count

    ends = (sizes or SplitSizes.proportional(totals)).ends
    end_positions = {
        label: [min(end, totals[label]) for end in ends] for label in LABELS
    }
    targets = [
        (f"label = {label} and slice = '{bucket}'", position - offsets[label, bucket])
        for label, bucket, count in histogram
        for position in end_positions[label]
        if 0 < position - offsets[label, bucket] <= count
    ]
    rows = (
        keys.where(" or ".join(predicate for predicate, _ in targets) or "false")
        .selectExpr(
            "*", "row_number() over (partition by label, slice order by _key) as rank"
        )
        .where(
            " or ".join(f"{predicate} and rank = {rank}" for predicate, rank in targets)
            or "false"
        )
        .collect()
    )
    key_by_position = {
        (label, offsets[label, bucket] + rank): key for label, key, bucket, rank in rows
    }
    return {
        label: [key_by_position[label, p] if p else "" for p in end_positions[label]]
        for label in LABELS
    }
