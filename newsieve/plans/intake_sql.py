"""DuckDB reference queries for the CSV ingestion jobs, over input table views."""

from newsieve.functions.csv_grammar import NULL_VALUES

_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in NULL_VALUES)

_FILES = r"""
SELECT *, regexp_matches(csv_text, '^article_id,title,text,subject(\r?\n|$)') AS accepted
FROM csv_uploads
"""

_RECORDS = rf"""
WITH lines AS (
    SELECT file_id, class_name,
           unnest(regexp_extract_all(
               replace(csv_text, chr(13) || chr(10), chr(10)), '(?:"[^"]*"|[^"\n])+')[2:]) AS line
    FROM ({_FILES})
    WHERE accepted
), unquoted AS (
    SELECT file_id, class_name,
           [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1)] AS raw
    FROM lines
), cleaned AS (
    SELECT *, [CASE WHEN f NOT IN ({_MISSING_MARKERS_SQL}) THEN f END FOR f IN raw] AS fields FROM unquoted
)
SELECT file_id, class_name, fields[1] AS id, fields[2] AS title, fields[3] AS text,
       fields[4] AS subject,
       CASE WHEN len(fields) > 4 THEN 'too_wide'
            WHEN NOT coalesce(regexp_full_match(fields[1], '[0-9]{{1,18}}'), false) THEN 'bad_id'
            WHEN fields[2] IS NULL OR fields[3] IS NULL THEN 'missing_text'
            ELSE 'usable' END AS status
FROM cleaned
"""

CSV_RECORDS = f"""
SELECT file_id, class_name, try_cast(id AS BIGINT) AS article_id, title, text, subject
FROM ({_RECORDS})
WHERE status IN ('missing_text', 'usable')
"""

CSV_INTAKE_REPORT = f"""
SELECT file_id, accepted,
       count(status) AS n_records,
       count(*) FILTER (status = 'too_wide') AS n_too_wide,
       count(*) FILTER (status = 'bad_id') AS n_bad_id,
       count(*) FILTER (status = 'missing_text') AS n_missing_text,
       count(*) FILTER (status = 'usable') AS n_usable
FROM ({_FILES}) LEFT JOIN ({_RECORDS}) USING (file_id)
GROUP BY file_id, accepted
"""

LABELLED_RECORDS = f"""
SELECT file_id, (class_name = 'genuine')::INT AS label, article_id,
       title || ' ' || text AS combined
FROM ({CSV_RECORDS})
WHERE class_name IN ('genuine', 'fake')
"""

PREPARED_CORPUS = f"""
SELECT label,
       row_number() OVER (
           PARTITION BY label ORDER BY md5('229:' || article_id), article_id, combined NULLS FIRST
       ) AS position,
       article_id, combined
FROM ({LABELLED_RECORDS})
"""

LANDED_UPLOADS = """
SELECT file_id, class_name,
       if(class_name IN ('genuine', 'fake'), class_name, 'other') || '/' || file_id || '.csv'
           AS path,
       strlen(csv_text) AS size
FROM csv_uploads
"""

FIXED_SPLIT_OF_UPLOADS = f"""
SELECT *,
       CASE WHEN position <= 15000 THEN 'train' WHEN position <= 17500 THEN 'dev' ELSE 'test' END
           AS split
FROM ({PREPARED_CORPUS})
WHERE position <= 20000
"""
