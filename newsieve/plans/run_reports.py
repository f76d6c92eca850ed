"""Reports over the score and batch logs of many training runs.

Log entries are deduplicated, and entries with a null label or score are ignored. Label 1 is the
positive class, and a score of at least 0.5 is a positive prediction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsieve.constants import DEV, TEST
from newsieve.functions.decisions import is_positive, is_correct, is_predicted_positive
from newsieve.operators import comparisons, metrics, run_logs, thresholds
from newsieve.operators.ranking import quantile_bounds
from newsieve.operators.run_logs import (
    SHARD_COLUMN,
    TRAINING_KEY,
    TRAINING_SPLIT_KEY,
    deduplicate_scores,
)
from newsieve.plans.inputs import read_articles
from newsieve.sources.files import resolve_output_dir
from newsieve.sources.store import UpsertTable, replace_table
from newsieve.sources.tables import read_input


def prediction_and_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prediction and clipped binary cross-entropy for each logged score."""
    return deduplicate_scores(read_input(spark, data_dir, "score_log")).select(
        "score_id",
        is_positive().cast("double").alias("target"),
        is_predicted_positive().cast("int").alias("predicted"),
        is_correct().alias("correct"),
        "loss",
    )


def split_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean loss, accuracy and the invalid score count per run, model and split."""
    summary = metrics.compute_metrics(_read_scores(spark, data_dir), TRAINING_SPLIT_KEY)
    return summary.select(*TRAINING_SPLIT_KEY, "n", "n_invalid", "loss", "accuracy")


def class_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class (genuine, fake) and overall accuracy per run, model and split."""
    return metrics.accuracy_by_class(_read_scores(spark, data_dir), TRAINING_SPLIT_KEY)


def batch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loss, running loss and correct prediction count per batch of 32 logged scores."""
    bounds = quantile_bounds(read_input(spark, data_dir, "score_log"), "score_id")
    return run_logs.losses_by_batch(
        _read_scores(spark, data_dir), TRAINING_SPLIT_KEY, bounds
    )


def threshold_curve(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute dev accuracy at 100 thresholds per run and model; write `threshold_curves`."""
    curves = thresholds.accuracy_curve(_read_scores(spark, data_dir, DEV), TRAINING_KEY)
    return replace_table(
        curves, f"{resolve_output_dir(spark, out_dir)}/threshold_curves"
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the 2x2 test confusion matrix per run and model; write `confusion_matrices`."""
    counts = metrics.confusion_counts(_read_scores(spark, data_dir, TEST), TRAINING_KEY)
    table_dir = f"{resolve_output_dir(spark, out_dir)}/confusion_matrices"
    return replace_table(metrics.to_confusion_matrix(counts, TRAINING_KEY), table_dir)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve per run, model and split."""
    log = read_input(spark, data_dir, "score_log")
    scores = _read_scores(spark, data_dir, extra=[SHARD_COLUMN])
    bounds = quantile_bounds(log, "score")
    n_tasks = run_logs.get_shard_count(log)
    return thresholds.area_under_roc(
        scores, TRAINING_SPLIT_KEY, bounds, n_tasks, [SHARD_COLUMN]
    )


def best_threshold_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report test confusion counts at the best dev threshold for each run and model."""
    return thresholds.best_threshold(_read_scores(spark, data_dir), TRAINING_KEY)


def approx_recall_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the thresholds that give 90%, 95% and 99% recall on genuine dev articles."""
    return thresholds.recall_thresholds(
        _read_scores(spark, data_dir, DEV), TRAINING_KEY
    )


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's best model by dev accuracy and report its test accuracy."""
    return comparisons.best_models(_read_scores(spark, data_dir))


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test articles that both, one or neither model gets right, per model pair in a run."""
    entries = read_input(spark, data_dir, "score_log").where(F.col("split") == TEST)
    return comparisons.disagreements(run_logs.filter_complete_entries(entries))


def accuracy_by_outlet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each model's test errors by publishing outlet, across all runs."""
    scores = _read_scores(spark, data_dir, TEST, ["article_id"])
    return comparisons.errors_by_outlet(scores, read_articles(spark, data_dir))


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most confident dev errors per run, model and error type, with article titles."""
    scores = _read_scores(spark, data_dir, DEV, ["article_id"])
    return comparisons.most_confident_errors(scores, read_articles(spark, data_dir))


def epoch_curves(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate logged mini-batches into per-epoch train and dev curves; write `epoch_curves`."""
    curves = run_logs.curves_by_epoch(read_input(spark, data_dir, "batch_log"))
    return replace_table(curves, f"{resolve_output_dir(spark, out_dir)}/epoch_curves")


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the epoch with the lowest dev loss per run and model, and compare it with the last."""
    return run_logs.best_epochs(
        run_logs.curves_by_epoch(read_input(spark, data_dir, "batch_log"))
    )


def publish_run_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all runs' metrics to `run_metrics`, then republish the latest run.

    The latest run is the most likely to have logged new entries during the first pass.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    latest_run_id = (
        publish_runs(spark, data_dir, out_dir).agg(F.max("run_id")).first()[0]
    )
    return publish_runs(
        spark, data_dir, out_dir, [] if latest_run_id is None else [latest_run_id]
    )


def publish_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    run_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Upsert the per-epoch and final metrics of `run_ids` (default: all); return `run_metrics`.

    Each published run's existing rows are replaced. Other runs are neither read nor rewritten.
    """
    run_filter = F.lit(True) if run_ids is None else F.col("run_id").isin(*run_ids)
    batches, scores = (
        read_input(spark, data_dir, log_name).where(run_filter)
        for log_name in ("batch_log", "score_log")
    )
    final_metrics = metrics.compute_metrics(
        deduplicate_scores(scores, *TRAINING_SPLIT_KEY), TRAINING_SPLIT_KEY
    )
    table = UpsertTable(
        spark, f"{out_dir}/run_metrics", run_logs.METRICS_SCHEMA, ["run_id"]
    )
    table.upsert(
        run_logs.unpivot_metrics(run_logs.curves_by_epoch(batches), final_metrics)
    )
    return table.read()


def _read_scores(
    spark: SparkSession,
    data_dir: str,
    split: str | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Read the deduplicated score log. If `split` is given, filter to it and omit that column."""
    log = read_input(spark, data_dir, "score_log")
    if split is None:
        return deduplicate_scores(log, *TRAINING_SPLIT_KEY, *extra)
    return deduplicate_scores(log.where(F.col("split") == split), *TRAINING_KEY, *extra)
