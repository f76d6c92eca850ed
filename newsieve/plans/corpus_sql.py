"""DuckDB reference queries for the corpus jobs, run against views of the input tables."""

TOKENS = r"regexp_extract_all(lower(combined), '[\p{L}\p{N}_]{2,}')"

ARTICLES = """
SELECT 1 AS label, *, title || ' ' || text AS combined FROM genuine_articles
UNION ALL
SELECT 0 AS label, *, title || ' ' || text AS combined FROM fake_articles
"""

LABELLED_CORPUS = f"SELECT label, article_id, combined FROM ({ARTICLES})"

MISSING_TEXT_REPORT = f"""
SELECT label,
       count(*) AS n_articles,
       count(*) - count(title) AS n_null_title,
       count(*) - count(text) AS n_null_text,
       count(*) - count(combined) AS n_dropped,
       count(combined) AS n_kept,
       count(*) FILTER (len({TOKENS}) = 0) AS n_no_tokens
FROM ({ARTICLES})
GROUP BY label
"""

MERGED_CORPUS = f"""
WITH newest AS (
    SELECT (label = 1)::INT AS label, article_id, title || ' ' || text AS combined, event_id
    FROM article_feed
    WHERE label IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY article_id ORDER BY edited_at DESC NULLS LAST, event_id DESC) = 1
)
SELECT * FROM newest
UNION ALL
SELECT *, NULL FROM ({LABELLED_CORPUS}) WHERE article_id NOT IN (SELECT article_id FROM newest)
"""
