"""DuckDB reference queries for the feed jobs' final output, over views of the input tables."""

from newsieve.plans.corpus_sql import TOKENS
from newsieve.plans.scoring_sql import word_count_scores_sql

_DISTINCT_VERSIONS = (
    "SELECT DISTINCT *, title || ' ' || text AS combined FROM article_feed"
)

_SCORED_VERSIONS = word_count_scores_sql(_DISTINCT_VERSIONS, "event_id")

FEED_SCORES = f"SELECT event_id, article_id, score, predicted FROM ({_SCORED_VERSIONS})"

DAILY_FLAGS = f"""
SELECT make_timestamp(epoch_us(edited_at))::DATE AS day, coalesce(outlet, '(unknown)') AS outlet,
       count(*) AS n, count(*) FILTER (score < 0.5) AS n_flagged, avg(score) AS mean_score
FROM ({_SCORED_VERSIONS})
WHERE edited_at IS NOT NULL
GROUP BY 1, 2
"""

VERDICT_OUTCOMES = f"""
WITH verdicts AS (
    SELECT article_id, event_id AS scored_event_id, predicted
    FROM ({_SCORED_VERSIONS})
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY edited_at NULLS FIRST, event_id) = 1
), reviews AS (
    SELECT article_id, event_id AS label_event_id, (label = 1)::INT AS label
    FROM article_feed
    WHERE label IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY article_id ORDER BY edited_at DESC NULLS LAST, event_id DESC) = 1
)
SELECT article_id, scored_event_id, label_event_id, predicted, label,
       ['tn', 'fn', 'fp', 'tp'][2 * predicted + label + 1] AS outcome
FROM verdicts JOIN reviews USING (article_id)
"""

FEED_VOCABULARY = f"""
SELECT term, count(*) AS n, (row_number() OVER (ORDER BY count(*) DESC, term))::INT AS place,
       term IN (SELECT term FROM term_weights) AS in_saved_model
FROM (SELECT unnest({TOKENS}) AS term FROM ({_DISTINCT_VERSIONS}))
GROUP BY term
QUALIFY place <= 100
"""
