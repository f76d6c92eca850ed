"""DuckDB reference queries for the word jobs, run against views of the input tables."""

from newsieve.plans.corpus_sql import LABELLED_CORPUS, TOKENS
from newsieve.plans.splits_sql import CLASS_SPLIT

WORD_TOKENS = f"""
SELECT label, article_id, {TOKENS} AS tokens, len({TOKENS})::INT AS n_tokens
FROM ({LABELLED_CORPUS})
WHERE combined IS NOT NULL
"""

TERM_COUNTS = f"""
SELECT term, count(*) AS n,
       count(*) FILTER (label = 1) AS n_genuine,
       count(*) FILTER (label = 0) AS n_fake,
       count(DISTINCT (label, article_id)) AS n_articles
FROM (SELECT label, article_id, unnest(tokens) AS term FROM ({WORD_TOKENS}))
GROUP BY term
"""

SPLIT_TOKENS = f"""
SELECT label, article_id, split, {TOKENS} AS tokens FROM ({CLASS_SPLIT}) WHERE combined IS NOT NULL
"""

TRAIN_TERMS = f"""
SELECT term, count(*) AS n
FROM (SELECT unnest(tokens) AS term FROM ({SPLIT_TOKENS}) WHERE split = 'train')
GROUP BY term
"""

COUNT_VOCABULARY = f"""
SELECT term, n, (row_number() OVER (ORDER BY term) - 1)::INT AS idx
FROM ({TRAIN_TERMS} ORDER BY n DESC, term LIMIT 100)
"""

COUNT_FEATURES = f"""
SELECT label, article_id, idx, split, term, count(*) AS n
FROM (SELECT label, article_id, split, unnest(tokens) AS term FROM ({SPLIT_TOKENS}))
JOIN ({COUNT_VOCABULARY}) USING (term)
GROUP BY label, article_id, idx, split, term
"""

DENSE_FEATURES = f"""
WITH counts AS (
    SELECT label, article_id, map(list(idx), list(n)) AS by_index
    FROM ({COUNT_FEATURES})
    GROUP BY label, article_id
)
SELECT label, article_id, split,
       [coalesce(by_index[i::INT], 0)::FLOAT FOR i IN range(100)] AS features,
       label::DOUBLE AS target
FROM ({SPLIT_TOKENS}) LEFT JOIN counts USING (label, article_id)
"""

VOCABULARY_COVERAGE = f"""
WITH occurrences AS (
    SELECT label, article_id, unnest(tokens) AS term FROM ({SPLIT_TOKENS})
), per_article AS (
    SELECT label, article_id,
           count(*) FILTER (term IN (SELECT term FROM ({COUNT_VOCABULARY}))) AS known,
           count(*) FILTER (term NOT IN (SELECT term FROM ({TRAIN_TERMS}))) AS unseen
    FROM occurrences
    GROUP BY label, article_id
)
SELECT split, label, count(*) AS n_articles,
       sum(len(tokens))::BIGINT AS n_tokens,
       coalesce(sum(known), 0)::BIGINT AS n_known,
       coalesce(sum(unseen), 0)::BIGINT AS n_unseen,
       count(*) FILTER (coalesce(known, 0) = 0) AS n_blind,
       sum(known) / sum(len(tokens)) AS known_share
FROM ({SPLIT_TOKENS}) LEFT JOIN per_article USING (label, article_id)
GROUP BY split, label
"""

TRIGRAM_PRESENCE = f"""
WITH present AS (
    SELECT DISTINCT label, article_id, split,
           unnest([array_to_string(tokens[i:i + 2], ' ') FOR i IN range(1, len(tokens) - 1)])
               AS trigram
    FROM ({SPLIT_TOKENS})
)
SELECT label, article_id, trigram, split,
       count(*) FILTER (split = 'train') OVER (PARTITION BY trigram) AS n_train_articles
FROM present
QUALIFY n_train_articles > 0
"""
