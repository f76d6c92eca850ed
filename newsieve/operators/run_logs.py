"""Clean training run logs and aggregate them by batch, epoch and run."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsieve.constants import BATCH_SIZE, DEV, TRAIN
from newsieve.functions.decisions import is_finite, is_correct, loss_from_score
from newsieve.operators.ranking import (
    quantile_bounds,
    with_range_bucket,
    with_running_totals,
)
from newsieve.session import core_count

TRAINING_KEY = ("run_id", "model")
TRAINING_SPLIT_KEY = (*TRAINING_KEY, "split")

# Score logs are split into shards of about LANE_ENTRIES rows; each task holds one shard in memory.
SHARD_COLUMN = "_lane"
LANE_ENTRIES = 2**19

METRICS_SCHEMA = (
    "run_id bigint, model string, stage string, epoch int, split string, metric string, "
    "value double"
)


def filter_complete_entries(score_log: DataFrame) -> DataFrame:
    """Return the entries with a non-null label and score. NaN scores are kept."""
    return score_log.where(F.col("label").isNotNull() & F.col("score").isNotNull())


def get_shard_count(score_log: DataFrame) -> int:
    """Return the number of shards needed to use all cores and bound the rows per task."""
    return max(
        core_count(score_log.sparkSession), math.ceil(score_log.count() / LANE_ENTRIES)
    )


def deduplicate_scores(score_log: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate the entries that have a label and a score, keeping `extra_cols` and adding `loss`.

    Rows with the same id are exact duplicates, so `distinct` removes them within each shard. Only
    the selected columns are shuffled. `extra_cols` may include `SHARD_COLUMN`, by which the result
    is partitioned.
    """
    n_shards = get_shard_count(score_log)
    output_cols = ["score_id", *extra_cols, "label", "score"]
    entries_df = filter_complete_entries(score_log).withColumn(
        SHARD_COLUMN, F.pmod(F.hash("score_id"), n_shards)
    )
    sharded_df = entries_df.select(
        *dict.fromkeys([*output_cols, SHARD_COLUMN])
    ).repartitionById(n_shards, SHARD_COLUMN)
    return (
        sharded_df.distinct().select(output_cols).withColumn("loss", loss_from_score())
    )


def losses_by_batch(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    bounds: Sequence[float] | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Batch each group's rows in `score_id` order and compute metrics, skipping null losses.

    `running_loss` is the cumulative mean loss up to and including the batch. Rows are numbered within
    the id ranges defined by `bounds`, so a large run is spread across many tasks.
    """
    valid_df = scored_df.where(F.col("loss").isNotNull())
    bounds = quantile_bounds(valid_df, "score_id") if bounds is None else bounds
    numbered_df = with_running_totals(
        with_range_bucket(valid_df, "score_id", bounds),
        group_cols,
        ["score_id"],
        {"rows_so_far": F.lit(1), "loss_so_far": F.col("loss")},
    )
    batch_index = F.expr(f"(rows_so_far - 1) div {batch_size}").alias("batch")
    return numbered_df.groupBy(*group_cols, batch_index).agg(
        F.count("*").cast("int").alias("n_rows"),
        F.avg("loss").alias("mean_loss"),
        F.count_if(is_correct()).cast("int").alias("n_correct"),
        (F.max_by("loss_so_far", "rows_so_far") / F.max("rows_so_far")).alias(
            "running_loss"
        ),
    )


def batch_totals() -> list[Column]:
    """Return batch log aggregates: row count, weighted mean of finite losses, accuracy, divergence."""
    n_rows = F.col("n_rows")
    has_finite_loss = is_finite(F.col("mean_loss"))
    loss = F.sum(F.when(has_finite_loss, F.col("mean_loss") * n_rows)) / F.sum(
        F.when(has_finite_loss, n_rows)
    )
    return [
        F.sum(n_rows).alias("rows_seen"),
        loss.alias("loss"),
        (F.sum("n_correct") / F.sum(n_rows)).alias("accuracy"),
        (F.count_if(~has_finite_loss) > 0).alias("diverged"),
    ]


def curves_by_epoch(batch_log: DataFrame) -> DataFrame:
    """Compute row-weighted train and dev loss and accuracy per run, model and epoch.

    A split's loss is null if any of its batches has a NaN or infinite loss.
    """
    epoch_key = [*TRAINING_KEY, "epoch"]
    batches_df = (
        batch_log.where(F.col("split").isin(TRAIN, DEV) & (F.col("n_rows") > 0))
        .select("batch_id", *epoch_key, "split", "n_rows", "mean_loss", "n_correct")
        .distinct()
    )
    split_totals_df = batches_df.groupBy(*epoch_key, "split").agg(*batch_totals())
    metrics = {
        "loss": F.when(~F.col("diverged"), F.col("loss")),
        "accuracy": F.col("accuracy"),
    }
    return split_totals_df.groupBy(*epoch_key).agg(
        *(
            F.max(F.when(F.col("split") == split, value)).alias(f"{split}_{name}")
            for split in (TRAIN, DEV)
            for name, value in metrics.items()
        )
    )


def best_epochs(curves_df: DataFrame) -> DataFrame:
    """Return the earliest epoch with the lowest dev loss and the last evaluated, per run and model."""
    sort_key = F.struct(F.round("dev_loss", 9), "epoch")
    best = F.min_by(
        F.struct("epoch", "dev_loss", "dev_accuracy", "train_loss"), sort_key
    )
    return (
        curves_df.where(F.col("dev_loss").isNotNull())
        .groupBy(*TRAINING_KEY)
        .agg(
            best["epoch"].alias("best_epoch"),
            best["dev_loss"].alias("best_dev_loss"),
            best["dev_accuracy"].alias("best_dev_accuracy"),
            best["train_loss"].alias("best_train_loss"),
            F.max("epoch").alias("last_epoch"),
            F.max_by("dev_loss", "epoch").alias("last_dev_loss"),
        )
    )


def unpivot_metrics(curves_df: DataFrame, final_metrics_df: DataFrame) -> DataFrame:
    """Unpivot per-epoch curves and final metrics into long format, one row per non-null value."""

    def build_row(split: Column, metric: str, value_col: str) -> Column:
        return F.struct(
            split.alias("split"),
            F.lit(metric).alias("metric"),
            F.col(value_col).alias("value"),
        )

    metrics = ("loss", "accuracy")
    epoch_rows = [
        build_row(F.lit(s), m, f"{s}_{m}") for s in (TRAIN, DEV) for m in metrics
    ]
    final_rows = [build_row(F.col("split"), m, m) for m in metrics]
    epoch_df = curves_df.select(
        *TRAINING_KEY,
        F.lit("epoch").alias("stage"),
        "epoch",
        F.inline(F.array(*epoch_rows)),
    )
    final_df = final_metrics_df.select(
        *TRAINING_KEY, F.lit("final"), F.lit(0), F.inline(F.array(*final_rows))
    )
    return epoch_df.union(final_df).where(F.col("value").isNotNull())
