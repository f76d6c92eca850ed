"""Streaming jobs that monitor training and evaluation logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsieve.constants import TRAIN
from newsieve.operators.metrics import confusion_counts
from newsieve.operators.run_logs import (
    TRAINING_KEY,
    TRAINING_SPLIT_KEY,
    batch_totals,
    filter_complete_entries,
)
from newsieve.sources.files import resolve_output_dir
from newsieve.sources.store import UpsertTable
from newsieve.streaming.copies import deduplicate_by_id
from newsieve.streaming.runner import BATCH_LOG_SOURCE, SCORE_LOG_SOURCE, StreamJob

COUNTS_SCHEMA = (
    "run_id bigint, model string, split string, tp bigint, fp bigint, tn bigint, fn bigint, "
    "accuracy double"
)
PROGRESS_SCHEMA = (
    "run_id bigint, model string, epoch int, rows_seen bigint, loss double, accuracy double, "
    "diverged_epoch int"
)


def stream_confusion_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Upsert confusion counts and accuracy per run, model and split into `confusion_counts`."""
    out_dir = resolve_output_dir(spark, out_dir)
    counts_table = UpsertTable(
        spark, f"{out_dir}/confusion_counts", COUNTS_SCHEMA, TRAINING_SPLIT_KEY
    )

    def aggregate_counts(log_df: DataFrame) -> DataFrame:
        entries_df = filter_complete_entries(log_df).select(
            "score_id", *TRAINING_SPLIT_KEY, "label", "score"
        )
        return confusion_counts(
            deduplicate_by_id(entries_df, "score_id"), TRAINING_SPLIT_KEY
        )

    StreamJob(SCORE_LOG_SOURCE, aggregate_counts, counts_table.upsert).run(
        spark, data_dir, out_dir, inbox
    )
    return counts_table.read()


def stream_training_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Track the current epoch, running loss and accuracy, and divergence per run and model.

    The stream aggregates every epoch, since a late batch may belong to any of them. The `progress`
    table stores the latest epoch and the first epoch with a NaN or infinite loss.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    progress_table = UpsertTable(
        spark, f"{out_dir}/progress", PROGRESS_SCHEMA, TRAINING_KEY
    )

    def aggregate_epochs(log_df: DataFrame) -> DataFrame:
        batches_df = log_df.where((F.col("split") == TRAIN) & (F.col("n_rows") > 0))
        deduplicated_df = deduplicate_by_id(
            batches_df.drop("split", "logged_at"), "batch_id"
        )
        return deduplicated_df.groupBy(*TRAINING_KEY, "epoch").agg(*batch_totals())

    def upsert_progress(epochs: DataFrame, batch_number: int) -> None:
        progress_table.upsert(
            _compute_updated_progress(progress_table.read(), epochs), batch_number
        )

    StreamJob(BATCH_LOG_SOURCE, aggregate_epochs, upsert_progress).run(
        spark, data_dir, out_dir, inbox
    )
    return progress_table.read()


def _compute_updated_progress(stored_df: DataFrame, epochs: DataFrame) -> DataFrame:
    """Return progress for each run and model with updated epoch totals. Totals never decrease."""
    updates_df = epochs.withColumn(
        "diverged_epoch", F.when(F.col("diverged"), F.col("epoch"))
    )
    updates_df = updates_df.select(*stored_df.columns, F.lit(True).alias("updated"))
    grouped = updates_df.unionByName(stored_df, allowMissingColumns=True).groupBy(
        *TRAINING_KEY
    )
    return (
        grouped.agg(
            F.max(F.struct("epoch", "rows_seen", "loss", "accuracy")).alias("latest"),
            F.min("diverged_epoch").alias("diverged_epoch"),
            F.bool_or("updated").alias("updated"),
        )
        .where("updated")
        .select(*TRAINING_KEY, "latest.*", "diverged_epoch")
    )
