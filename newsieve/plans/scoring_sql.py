"""DuckDB reference queries for the linear scoring jobs, over input table views."""

from newsieve.plans.corpus_sql import LABELLED_CORPUS, TOKENS
from newsieve.plans.sequences_sql import VALIDATED_VECTORS
from newsieve.plans.splits_sql import CLASS_SPLIT

PREDICTION_COLUMNS = (
    "1 / (1 + exp(-z)) AS score, (1 / (1 + exp(-z)) >= 0.5)::INT AS predicted"
)


def word_count_scores_sql(texts_sql: str, key: str) -> str:
    """Build a query that scores the non-null texts in `texts_sql` with the word-count model."""
    return f"""
    WITH texts AS (
        SELECT * FROM ({texts_sql}) WHERE combined IS NOT NULL
    ), logits AS (
        SELECT {key}, sum(weight::DOUBLE) AS z
        FROM (SELECT {key}, unnest(list_append({TOKENS}, '(bias)')) AS term FROM texts)
        JOIN term_weights USING (term)
        GROUP BY {key}
    )
    SELECT *, {PREDICTION_COLUMNS} FROM texts JOIN logits USING ({key})
    """


LINEAR_SCORES = f"""
SELECT label, article_id, z, score, predicted
FROM ({word_count_scores_sql(LABELLED_CORPUS, "label, article_id")})
"""

_HEAD_LOGITS = f"""
WITH head AS (
    SELECT tensor, unnest(entries)::DOUBLE AS w, generate_subscripts(entries, 1) - 1 AS i
    FROM layer_weights
), outgoing AS (
    SELECT i AS unit, w AS v FROM head WHERE tensor = 'head.out.weight'
), slopes AS (
    SELECT i % 768 AS j, sum(w * v) AS slope
    FROM head JOIN outgoing ON unit = i // 768
    WHERE tensor = 'head.hidden.weight'
    GROUP BY j
), inputs AS (
    SELECT article_id, unnest(embedding) AS x, generate_subscripts(embedding, 1) - 1 AS j
    FROM ({VALIDATED_VECTORS})
    WHERE verdict = 'ok'
)
SELECT article_id,
       sum(x * slope)
       + (SELECT sum(w * v) FROM head JOIN outgoing ON unit = i WHERE tensor = 'head.hidden.bias')
       + (SELECT w FROM head WHERE tensor = 'head.out.bias') AS z
FROM inputs JOIN slopes USING (j)
GROUP BY article_id
"""

HEAD_SCORES = f"SELECT article_id, {PREDICTION_COLUMNS} FROM ({_HEAD_LOGITS})"

_EVALUATION_COLUMNS = """
split, count(*) AS n,
avg(least(ln(1 + exp(CASE WHEN label = 1 THEN -z ELSE z END)), 100)) AS loss,
avg((predicted = label)::INT) AS accuracy,
count(*) FILTER (predicted = 1 AND label = 1) AS tp,
count(*) FILTER (predicted = 1 AND label = 0) AS fp,
count(*) FILTER (predicted = 0 AND label = 0) AS tn,
count(*) FILTER (predicted = 0 AND label = 1) AS fn
"""

LOGISTIC_EVALUATION = f"""
SELECT {_EVALUATION_COLUMNS}
FROM ({CLASS_SPLIT}) JOIN ({LINEAR_SCORES}) USING (label, article_id)
GROUP BY split
"""

HEAD_EVALUATION = f"""
SELECT {_EVALUATION_COLUMNS}
FROM ({CLASS_SPLIT}) JOIN (SELECT *, {PREDICTION_COLUMNS} FROM ({_HEAD_LOGITS})) USING (article_id)
GROUP BY split
"""
