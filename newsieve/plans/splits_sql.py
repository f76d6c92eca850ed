"""DuckDB reference queries for the split jobs, run against views of the input tables."""

from newsieve.plans.corpus_sql import LABELLED_CORPUS

_RANKED = f"""
SELECT *,
       row_number() OVER (
           PARTITION BY label ORDER BY md5('229:' || article_id), article_id) AS position,
       least((SELECT count(*) FROM genuine_articles), (SELECT count(*) FROM fake_articles)) AS m
FROM ({LABELLED_CORPUS})
"""

_ASSIGNED = f"""
SELECT label, article_id, position,
       CASE WHEN position <= (3 * m) // 4 THEN 'train'
            WHEN position <= (3 * m) // 4 + m // 8 THEN 'dev'
            WHEN position <= (3 * m) // 4 + 2 * (m // 8) THEN 'test'
            ELSE 'unused' END AS split,
       combined
FROM ({_RANKED})
"""

CLASS_SPLIT = f"SELECT * FROM ({_ASSIGNED}) WHERE split <> 'unused'"

FIXED_SIZE_SPLIT = f"""
SELECT label, article_id, position,
       CASE WHEN position <= 15000 THEN 'train'
            WHEN position <= 17500 THEN 'dev'
            WHEN position <= 20000 THEN 'test'
            ELSE 'unused' END AS split
FROM ({_RANKED})
"""

SPLIT_COUNTS = f"""
WITH cells AS (
    SELECT label, unnest(['train', 'dev', 'test', 'unused']) AS split
    FROM (VALUES (0), (1)) AS classes(label)
), counts AS (
    SELECT label, split, count(article_id) AS n_articles, count(combined) AS n_usable
    FROM cells LEFT JOIN ({_ASSIGNED}) USING (label, split)
    GROUP BY label, split
)
SELECT *, n_usable / nullif(sum(n_usable) OVER (PARTITION BY split), 0) AS class_share FROM counts
"""

EPOCH_BATCHES = f"""
WITH passes AS (
    SELECT label, article_id, split,
           unnest(CASE WHEN split = 'train' THEN range(1, 31) ELSE [0] END)::INT AS epoch
    FROM ({CLASS_SPLIT})
    WHERE combined IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY split, epoch
        ORDER BY md5(concat_ws(':', 229, epoch, label, article_id)), label, article_id) - 1 AS r
    FROM passes
)
SELECT epoch, label, article_id, split, r // 32 AS batch, (r % 32)::INT AS slot FROM ranked
"""
