"""Compute loss, accuracy and confusion counts for scored rows.

A scored DataFrame has non-null `label` and `score` columns, plus `loss` where loss is reported.
`group_cols` names the grouping columns, so one pass covers all splits, models and runs. Every metric
is built from counts and sums that Spark partially aggregates in each task, so group size is not a
bottleneck.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsieve.constants import THRESHOLD
from newsieve.functions.decisions import (
    is_positive,
    loss_from_logit,
    is_predicted_positive,
)

CONFUSION_COLUMNS = ("tp", "fp", "tn", "fn")
CLASS_ACCURACIES = ("positive_accuracy", "negative_accuracy", "total_accuracy")


def cell_counts(threshold: float = THRESHOLD) -> list[Column]:
    """Return aggregates for the four confusion counts. Rows with a null score are not counted."""
    actual = is_positive()
    predicted = is_predicted_positive(threshold=threshold)
    conditions = (
        actual & predicted,
        ~actual & predicted,
        ~actual & ~predicted,
        actual & ~predicted,
    )
    return [
        F.count_if(cond).alias(name)
        for name, cond in zip(CONFUSION_COLUMNS, conditions)
    ]


def accuracy() -> Column:
    """Return the fraction of correct predictions, computed from the confusion counts."""
    tp, fp, tn, fn = map(F.col, CONFUSION_COLUMNS)
    return F.try_divide(tp + tn, tp + fp + tn + fn)


def class_accuracies() -> list[Column]:
    """Return positive-class, negative-class and overall accuracy; null for a class with no rows."""
    tp, fp, tn, fn = map(F.col, CONFUSION_COLUMNS)
    accuracies = (F.try_divide(tp, tp + fn), F.try_divide(tn, tn + fp), accuracy())
    return [column.alias(name) for name, column in zip(CLASS_ACCURACIES, accuracies)]


def confusion_counts(
    scored_df: DataFrame, group_cols: Sequence[str], threshold: float = THRESHOLD
) -> DataFrame:
    """Compute `tp`, `fp`, `tn`, `fn` and `accuracy` per group. Supports streaming DataFrames."""
    return (
        scored_df.groupBy(*group_cols)
        .agg(*cell_counts(threshold))
        .withColumn("accuracy", accuracy())
    )


def compute_metrics(
    scored_df: DataFrame, group_cols: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Compute the scored row count `n`, mean `loss`, `accuracy` and confusion counts per group.

    `n_invalid` counts the scored rows with a null loss. Rows with a null score are counted only in
    `n_unscored`. Each aggregate in `extra_aggs` is added as a column named after its keyword.
    """
    totals_df = scored_df.groupBy(*group_cols).agg(
        F.count("score").alias("n"),
        F.avg("loss").alias("loss"),
        *cell_counts(),
        (F.count("score") - F.count("loss")).alias("n_invalid"),
        F.count_if(F.col("score").isNull()).alias("n_unscored"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    metric_cols = ["n", "loss", accuracy().alias("accuracy"), *CONFUSION_COLUMNS]
    return totals_df.select(
        *group_cols, *metric_cols, "n_invalid", "n_unscored", *extra_aggs
    )


def report_columns(*count_cols: str) -> list[Column | str]:
    """Return the report columns: `n`, `n_genuine` and any `count_cols`, then the metrics."""
    n_genuine = (F.col("tp") + F.col("fn")).alias("n_genuine")
    return ["n", n_genuine, *count_cols, "loss", "accuracy", *CONFUSION_COLUMNS]


def evaluate_splits(scored_df: DataFrame) -> DataFrame:
    """Run :func:`compute_metrics` per split on rows scored by this package, using logit loss."""
    return compute_metrics(
        scored_df.withColumn("loss", loss_from_logit()), ["split"]
    ).drop("n_invalid")


def count_excluded(articles_df: DataFrame, is_usable: Column) -> DataFrame:
    """Count the articles in each split, and how many of them fail the `is_usable` condition."""
    counts = F.count("*").alias("n_articles"), F.count_if(~is_usable).alias(
        "n_left_out"
    )
    return articles_df.groupBy("split").agg(*counts)


def accuracy_by_class(
    scored_df: DataFrame, group_cols: Sequence[str], threshold: float = THRESHOLD
) -> DataFrame:
    """Compute class sizes, per-class accuracy and overall accuracy for each group."""
    return confusion_counts(scored_df, group_cols, threshold).select(
        *group_cols,
        (F.col("tp") + F.col("fn")).alias("n_positive"),
        (F.col("tn") + F.col("fp")).alias("n_negative"),
        *class_accuracies(),
    )


def to_confusion_matrix(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Reshape confusion counts to one row per actual class and one column per predicted class."""

    def build_row(
        actual: str, predicted_positive_col: str, predicted_negative_col: str
    ) -> Column:
        return F.struct(
            F.lit(actual).alias("actual"),
            F.col(predicted_positive_col).alias("predicted_positive"),
            F.col(predicted_negative_col).alias("predicted_negative"),
        )

    rows = F.array(build_row("positive", "tp", "fn"), build_row("negative", "fp", "tn"))
    return counts_df.select(*group_cols, F.inline(rows))
