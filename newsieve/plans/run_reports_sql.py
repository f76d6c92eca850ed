"""DuckDB reference queries for the run reports, over input table views."""

from newsieve.plans.corpus_sql import ARTICLES

# Parquet statistics exclude NaN, so DuckDB would infer from them that no score is NaN. The
# lossless round-trip cast through VARCHAR stops the optimizer from using those statistics.
LOGGED_SCORES = """
SELECT *, label = 1 AS positive, score >= 0.5 AND NOT isnan(score) AS said,
       CASE WHEN score NOT BETWEEN 0 AND 1 THEN NULL
            WHEN score = (label <> 1)::INT THEN 100
            ELSE least(-ln(CASE WHEN label = 1 THEN score ELSE 1 - score END), 100) END AS cost
FROM (SELECT DISTINCT * REPLACE (score::VARCHAR::DOUBLE AS score) FROM score_log)
WHERE label IS NOT NULL AND score IS NOT NULL
"""

CELL_COUNTS = """
count(*) FILTER (said AND positive) AS tp,
count(*) FILTER (said AND NOT positive) AS fp,
count(*) FILTER (NOT said AND NOT positive) AS tn,
count(*) FILTER (NOT said AND positive) AS fn
"""

ACCURACY = "avg((said = positive)::INT)"

_CLASS_ACCURACIES = f"""
{ACCURACY} FILTER (positive) AS positive_accuracy,
{ACCURACY} FILTER (NOT positive) AS negative_accuracy,
{ACCURACY} AS total_accuracy
"""

PREDICTIONS_AND_LOSSES = f"""
SELECT score_id, positive::DOUBLE AS target, said::INT AS predicted, said = positive AS correct,
       cost AS loss
FROM ({LOGGED_SCORES})
"""

SPLIT_METRICS = f"""
SELECT run_id, model, split, count(*) AS n, count(*) - count(cost) AS n_invalid,
       avg(cost) AS loss, {ACCURACY} AS accuracy
FROM ({LOGGED_SCORES})
GROUP BY run_id, model, split
"""

CLASS_ACCURACY = f"""
SELECT run_id, model, split, count(*) FILTER (positive) AS n_positive,
       count(*) FILTER (NOT positive) AS n_negative, {_CLASS_ACCURACIES}
FROM ({LOGGED_SCORES})
GROUP BY run_id, model, split
"""

BATCH_LOSSES = f"""
WITH numbered AS (
    SELECT *, (row_number() OVER so_far - 1) // 32 AS batch, avg(cost) OVER so_far AS running
    FROM ({LOGGED_SCORES})
    WHERE cost IS NOT NULL
    WINDOW so_far AS (PARTITION BY run_id, model, split ORDER BY score_id)
)
SELECT run_id, model, split, batch, count(*)::INT AS n_rows, avg(cost) AS mean_loss,
       (count(*) FILTER (said = positive))::INT AS n_correct,
       arg_max(running, score_id) AS running_loss
FROM numbered
GROUP BY run_id, model, split, batch
"""

_AT_EVERY_THRESHOLD = f"""
SELECT run_id, model, split, positive, i, i / 99 AS threshold,
       score >= i / 99 AND NOT isnan(score) AS said
FROM (SELECT *, unnest(range(100))::INT AS i FROM ({LOGGED_SCORES}) WHERE split IN ('dev', 'test'))
"""

THRESHOLD_CURVES = f"""
SELECT run_id, model, i, threshold, {_CLASS_ACCURACIES}
FROM ({_AT_EVERY_THRESHOLD})
WHERE split = 'dev'
GROUP BY run_id, model, i, threshold
"""

BEST_THRESHOLD_CONFUSION = f"""
WITH best AS (
    SELECT run_id, model, i, threshold, total_accuracy AS dev_accuracy
    FROM ({THRESHOLD_CURVES})
    QUALIFY row_number() OVER (PARTITION BY run_id, model ORDER BY total_accuracy DESC, i) = 1
)
SELECT run_id, model, i, threshold, dev_accuracy, {CELL_COUNTS}
FROM best
LEFT JOIN (SELECT * FROM ({_AT_EVERY_THRESHOLD}) WHERE split = 'test')
    USING (run_id, model, i, threshold)
GROUP BY run_id, model, i, threshold, dev_accuracy
"""

CONFUSION_MATRICES = f"""
WITH counts AS (
    SELECT run_id, model, {CELL_COUNTS}
    FROM ({LOGGED_SCORES})
    WHERE split = 'test'
    GROUP BY run_id, model
)
SELECT run_id, model, 'positive' AS actual, tp AS predicted_positive, fn AS predicted_negative
FROM counts
UNION ALL
SELECT run_id, model, 'negative', fp, tn FROM counts
"""

ROC_AUC = f"""
WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM ({LOGGED_SCORES})
    WHERE NOT isnan(score)
    WINDOW rising AS (PARTITION BY run_id, model, split ORDER BY score)
)
SELECT run_id, model, split, count(*) FILTER (positive) AS n_positive,
       count(*) FILTER (NOT positive) AS n_negative,
       (sum(mid_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc
FROM ranked
GROUP BY run_id, model, split
"""

BEST_MODELS = f"""
WITH accuracies AS (
    SELECT run_id, model, {ACCURACY} FILTER (split = 'dev') AS dev_accuracy,
           {ACCURACY} FILTER (split = 'test') AS test_accuracy
    FROM ({LOGGED_SCORES})
    GROUP BY run_id, model
)
SELECT run_id, model, count(*) OVER (PARTITION BY run_id) AS n_candidates, dev_accuracy,
       test_accuracy
FROM accuracies
WHERE dev_accuracy IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY dev_accuracy DESC, model) = 1
"""

MODEL_DISAGREEMENT = f"""
WITH verdicts AS (
    SELECT run_id, model, article_id, said = positive AS hit
    FROM ({LOGGED_SCORES})
    WHERE split = 'test'
    QUALIFY row_number() OVER (PARTITION BY run_id, model, article_id ORDER BY score_id DESC) = 1
)
SELECT run_id, a.model AS model_a, b.model AS model_b, count(*) AS n,
       count(*) FILTER (a.hit AND b.hit) AS both_right,
       count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
       count(*) FILTER (NOT a.hit AND b.hit) AS only_b_right,
       count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong
FROM verdicts AS a JOIN verdicts AS b USING (run_id, article_id)
WHERE a.model < b.model
GROUP BY run_id, a.model, b.model
"""

_WITH_ARTICLES = f"""
SELECT s.*, coalesce(a.outlet, '(unknown)') AS outlet, a.title
FROM ({LOGGED_SCORES}) AS s
LEFT JOIN ({ARTICLES}) AS a ON a.article_id = s.article_id AND a.label = s.positive::INT
"""

ACCURACY_BY_OUTLET = f"""
SELECT model, outlet, count(*) AS n, count(DISTINCT article_id) AS n_articles,
       count(*) FILTER (said AND NOT positive) AS fp,
       count(*) FILTER (NOT said AND positive) AS fn, {ACCURACY} AS accuracy
FROM ({_WITH_ARTICLES})
WHERE split = 'test'
GROUP BY model, outlet
"""

WORST_ERRORS = f"""
SELECT run_id, model, CASE WHEN said THEN 'false_positive' ELSE 'false_negative' END AS kind,
       (row_number() OVER (
           PARTITION BY run_id, model, said
           ORDER BY CASE WHEN said THEN -score ELSE score END, score_id))::INT AS place,
       score_id, article_id, score, title
FROM ({_WITH_ARTICLES})
WHERE split = 'dev' AND cost IS NOT NULL AND said <> positive
QUALIFY place <= 10
"""

EPOCH_CURVES = """
WITH splits AS (
    SELECT run_id, model, epoch, split, sum(n_correct) / sum(n_rows) AS accuracy,
           CASE WHEN bool_and(isfinite(mean_loss))
                THEN sum(mean_loss * n_rows) / sum(n_rows) FILTER (mean_loss IS NOT NULL)
           END AS loss
    FROM (SELECT DISTINCT * FROM batch_log WHERE split IN ('train', 'dev') AND n_rows > 0)
    GROUP BY run_id, model, epoch, split
)
SELECT run_id, model, epoch,
       max(loss) FILTER (split = 'train') AS train_loss,
       max(accuracy) FILTER (split = 'train') AS train_accuracy,
       max(loss) FILTER (split = 'dev') AS dev_loss,
       max(accuracy) FILTER (split = 'dev') AS dev_accuracy
FROM splits
GROUP BY run_id, model, epoch
"""

BEST_EPOCHS = f"""
SELECT run_id, model, epoch AS best_epoch, dev_loss AS best_dev_loss,
       dev_accuracy AS best_dev_accuracy, train_loss AS best_train_loss,
       max(epoch) OVER (PARTITION BY run_id, model) AS last_epoch,
       arg_max(dev_loss, epoch) OVER (PARTITION BY run_id, model) AS last_dev_loss
FROM ({EPOCH_CURVES})
WHERE dev_loss IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, model ORDER BY round(dev_loss, 9), epoch) = 1
"""

RUN_METRICS = f"""
WITH cells AS (
    SELECT run_id, model, 'epoch' AS stage, epoch,
           unnest(['train', 'train', 'dev', 'dev']) AS split,
           unnest(['loss', 'accuracy', 'loss', 'accuracy']) AS metric,
           unnest([train_loss, train_accuracy, dev_loss, dev_accuracy]) AS value
    FROM ({EPOCH_CURVES})
    UNION ALL
    SELECT run_id, model, 'final', 0, split, unnest(['loss', 'accuracy']), unnest([loss, accuracy])
    FROM ({SPLIT_METRICS})
)
SELECT * FROM cells WHERE value IS NOT NULL
"""
