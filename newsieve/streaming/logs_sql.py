"""DuckDB reference queries for the log jobs' final output, over views of the input tables."""

from newsieve.plans.run_reports_sql import ACCURACY, CELL_COUNTS, LOGGED_SCORES

CONFUSION_COUNTS = f"""
SELECT run_id, model, split, {CELL_COUNTS}, {ACCURACY} AS accuracy
FROM ({LOGGED_SCORES})
GROUP BY run_id, model, split
"""

TRAINING_PROGRESS = """
WITH batches AS (
    SELECT *, max(epoch) OVER training AS latest,
           min(epoch) FILTER (NOT isfinite(mean_loss)) OVER training AS diverged_epoch
    FROM (SELECT DISTINCT * FROM batch_log WHERE split = 'train' AND n_rows > 0)
    WINDOW training AS (PARTITION BY run_id, model)
)
SELECT run_id, model, epoch, sum(n_rows)::BIGINT AS rows_seen,
       sum(mean_loss * n_rows) FILTER (isfinite(mean_loss))
           / sum(n_rows) FILTER (isfinite(mean_loss)) AS loss,
       sum(n_correct) / sum(n_rows) AS accuracy, diverged_epoch
FROM batches
WHERE epoch = latest
GROUP BY run_id, model, epoch, diverged_epoch
"""
