"""DuckDB reference queries for the sequence jobs, run against views of the input tables."""

from newsieve.plans.corpus_sql import LABELLED_CORPUS
from newsieve.plans.splits_sql import CLASS_SPLIT
from newsieve.plans.words_sql import SPLIT_TOKENS, TRAIN_TERMS

_WORDS = rf"""
SELECT label, article_id,
       regexp_extract_all(
           strip_accents(lower(regexp_replace(
               regexp_replace(combined, '[\t\n\r\p{{Z}}]', ' ', 'g'),
               '[\x{{FFFD}}\p{{Cc}}\p{{Cf}}]', '', 'g'))),
           '[^ \p{{P}}[:punct:]\p{{Han}}]+|[^ ]') AS words
FROM ({LABELLED_CORPUS})
WHERE combined IS NOT NULL
"""

SUBWORD_SEGMENTS = f"""
WITH RECURSIVE counted AS (
    SELECT word, count(*) AS n FROM (SELECT unnest(words) AS word FROM ({_WORDS})) GROUP BY word
), starts AS (
    SELECT word, unnest(range(length(word))) AS done FROM counted WHERE length(word) <= 100
), spans AS (
    SELECT word, done, unnest(range(done + 1, length(word) + 1)) AS reach FROM starts
), longest AS MATERIALIZED (
    SELECT word, done, max(reach) AS reach, arg_max(token_id, reach) AS token_id
    FROM spans
    JOIN word_pieces ON piece = CASE WHEN done = 0 THEN '' ELSE '##' END || word[done + 1:reach]
    GROUP BY word, done
), walk AS (
    SELECT word, 0::BIGINT AS done, []::BIGINT[] AS ids FROM counted
    UNION ALL
    SELECT word, reach, list_append(ids, token_id) FROM walk JOIN longest USING (word, done)
)
SELECT word, n, coalesce(ids, [100]) AS token_ids
FROM counted LEFT JOIN (SELECT * FROM walk WHERE done = length(word)) USING (word)
"""

_SUBWORD_IDS = f"""
WITH placed AS (
    SELECT label, article_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM ({_WORDS})
), cut AS (
    SELECT label, article_id, flatten(list(token_ids ORDER BY place)) AS found
    FROM placed JOIN ({SUBWORD_SEGMENTS}) USING (word)
    GROUP BY label, article_id
)
SELECT label, article_id, coalesce(found, []) AS ids
FROM ({_WORDS}) LEFT JOIN cut USING (label, article_id)
"""

_SEQUENCE_COLUMNS = """
list_resize([101] || ids[1:254] || [102], 256, 0)::BIGINT[] AS input_ids,
[(i < least(len(ids), 254) + 2)::INT FOR i IN range(256)] AS attention_mask
"""

SUBWORD_SEQUENCES = (
    f"SELECT label, article_id, {_SEQUENCE_COLUMNS} FROM ({_SUBWORD_IDS})"
)

TRUNCATION_REPORT = f"""
SELECT label, count(*) AS n_articles,
       count(*) FILTER (len(ids) > 254) AS n_truncated,
       sum(len(ids))::BIGINT AS n_pieces,
       sum(greatest(len(ids) - 254, 0))::BIGINT AS n_cut,
       sum(greatest(254 - len(ids), 0))::BIGINT AS n_padding,
       sum(len([i FOR i IN ids IF i = 100]))::BIGINT AS n_unknown,
       max(len(ids)) AS max_pieces
FROM ({_SUBWORD_IDS})
GROUP BY label
"""

SEQUENCE_VOCABULARY = f"""
SELECT term, 999 + row_number() OVER (ORDER BY n DESC, term) AS token_id, n
FROM ({TRAIN_TERMS})
QUALIFY token_id < 30522
UNION ALL
VALUES ('[PAD]', 0, 0), ('[UNK]', 100, 0), ('[CLS]', 101, 0), ('[SEP]', 102, 0)
"""

WORD_SEQUENCES = f"""
WITH placed AS (
    SELECT label, article_id, unnest(tokens) AS term, generate_subscripts(tokens, 1) AS place
    FROM ({SPLIT_TOKENS})
), named AS (
    SELECT label, article_id, list(coalesce(token_id, 100) ORDER BY place) AS found
    FROM placed LEFT JOIN ({SEQUENCE_VOCABULARY}) USING (term)
    GROUP BY label, article_id
), listed AS (
    SELECT label, article_id, split, coalesce(found, []) AS ids
    FROM ({SPLIT_TOKENS}) LEFT JOIN named USING (label, article_id)
)
SELECT label, article_id, split, {_SEQUENCE_COLUMNS},
       len([i FOR i IN ids[1:254] IF i = 100])::INT AS n_unknown
FROM listed
"""

POOLED_EMBEDDINGS = f"""
WITH used AS (
    SELECT DISTINCT label, article_id, unnest(input_ids) AS token_id FROM ({SUBWORD_SEQUENCES})
), entries AS (
    SELECT label, article_id, unnest(rnn_vector) AS entry, generate_subscripts(rnn_vector, 1) AS j
    FROM used JOIN token_vectors USING (token_id)
), peaks AS (
    SELECT label, article_id, j, max(entry) AS peak FROM entries GROUP BY label, article_id, j
)
SELECT label, article_id, list(peak ORDER BY j) AS pooled FROM peaks GROUP BY label, article_id
"""

VALIDATED_VECTORS = """
SELECT DISTINCT ON (article_id) article_id, embedding,
       CASE WHEN embedding IS NULL THEN 'null'
            WHEN len(embedding) <> 768 THEN 'wrong_length'
            WHEN len([x FOR x IN embedding IF isfinite(x)]) <> 768 THEN 'not_finite'
            ELSE 'ok' END AS verdict
FROM encoder_vectors
"""

STORED_VECTORS = f"""
SELECT article_id, verdict AS status, CASE WHEN verdict = 'ok' THEN embedding END AS features
FROM ({VALIDATED_VECTORS})
"""

ENCODER_FEATURES = f"""
SELECT label, article_id, split, coalesce(verdict, 'no_row') AS status,
       CASE WHEN verdict = 'ok' THEN embedding END AS features
FROM ({CLASS_SPLIT}) LEFT JOIN ({VALIDATED_VECTORS}) USING (article_id)
"""
