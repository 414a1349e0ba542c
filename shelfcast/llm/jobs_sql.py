"""DuckDB reference queries for testing the corpus job columns that have an exact definition."""

_WORDS_SQL = r"regexp_extract_all({text}, '[^\x20\x09-\x0D]+')"

TEXT_STATISTICS = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, coalesce(text, '') AS body,
           {_WORDS_SQL.format(text="body")} AS words
    FROM documents
),
placed AS (
    SELECT number, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT number, place, list(word) OVER (
               PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed
),
repeats AS (
    SELECT number, place FROM windows WHERE len(five) = 5
    QUALIFY count(*) OVER (PARTITION BY number, five) > 1
),
repeated_words AS (
    SELECT number, count(DISTINCT covered) AS found
    FROM (SELECT number, unnest(range(place, place + 5)) AS covered FROM repeats) GROUP BY number
),
repeated_lines AS (
    SELECT number, count(*) - count(DISTINCT line) AS found
    FROM (SELECT number, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE len({_WORDS_SQL.format(text="line")}) > 0 GROUP BY number
)
SELECT doc_id, len(words) AS n_words,
       coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       coalesce(repeated_lines.found, 0) AS n_dup_lines,
       coalesce(repeated_words.found, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeated_lines USING (number) LEFT JOIN repeated_words USING (number)
"""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# DuckDB has no CRC-32, so this query reads a ``marked_documents`` view with ``held_out`` precomputed.
UNIGRAM_SCORES = f"""
WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS number, * FROM marked_documents),
tokens AS (
    SELECT number, doc_id, held_out, unnest({_WORDS_SQL.format(text=_LOWERCASE_TEXT_SQL)} || ['']) AS token
    FROM texts
),
counts AS (SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (
    SELECT coalesce(sum(uses), 0)::BIGINT AS total, total + 0.5 * (count(*) + 1) AS smoothed
    FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known,
       (SELECT total FROM totals) AS train_tokens,
       sum(log10((coalesce(uses, 0) + 0.5)::DOUBLE / (SELECT smoothed FROM totals))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY number, doc_id, held_out
"""
