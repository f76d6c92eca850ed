"""DuckDB reference query for the word-count model's gradient step, over input table views."""

from newsieve.plans.scoring_sql import LINEAR_SCORES
from newsieve.plans.words_sql import SPLIT_TOKENS

GRADIENT_STEP = f"""
WITH train AS (
    SELECT score - label AS miss, tokens
    FROM ({SPLIT_TOKENS}) JOIN ({LINEAR_SCORES}) USING (label, article_id)
    WHERE split = 'train'
), means AS (
    SELECT term, sum(miss) / (SELECT count(*) FROM train) AS pull
    FROM (SELECT miss, unnest(list_append(tokens, '(bias)')) AS term FROM train)
    GROUP BY term
)
SELECT term, coalesce(pull, 0) + 0.005 * weight::DOUBLE AS gradient,
       weight::DOUBLE - 0.0001 * gradient / (abs(gradient) + 1e-8) AS next_weight
FROM term_weights LEFT JOIN means USING (term)
"""
