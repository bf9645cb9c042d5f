"""DuckDB reference SQL over a ``documents`` view, for the corpus queries that can be expressed in plain SQL.

Tests compare the Spark results against these queries.
"""

EXACT_COPIES = r"""
WITH contents AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER ranked = 1 AS kept, sha256(content) AS text_sha256
FROM contents
WINDOW ranked AS (PARTITION BY content ORDER BY code_points DESC, doc_id NULLS LAST)
"""

DOCUMENT_QUALITY = r"""
WITH pages AS MATERIALIZED (
    SELECT row_number() OVER () AS page, *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
    FROM (SELECT doc_id, source, coalesce(text, '') AS text, count(*) AS copies FROM documents GROUP BY ALL)
),
lines AS (
    SELECT page, source, line, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
        regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+') AS normal
    FROM (SELECT page, source, unnest(string_split(text, chr(10))) AS line FROM pages)
    WHERE line_words > 0
),
judged_lines AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, normal) > 5 AS removed
    FROM lines
),
line_totals AS (
    SELECT page, count(*) - count(DISTINCT line) AS duplicates, count(*) FILTER (removed) AS lost_lines,
        sum(line_words) FILTER (removed) AS lost_words
    FROM judged_lines GROUP BY page
),
placed AS (SELECT page, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM pages),
windows AS (
    SELECT page, place, list(word) OVER (PARTITION BY page ORDER BY place ROWS 4 PRECEDING) AS five
    FROM placed QUALIFY len(five) = 5
),
repeated AS (SELECT page, place FROM windows QUALIFY count(*) OVER (PARTITION BY page, five) > 1),
covered AS (SELECT page, count(DISTINCT place - back) AS repeats FROM repeated, range(5) r(back) GROUP BY page)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(duplicates, 0) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND coalesce(n_words - lost_words >= greatest(10, n_words / 4), true) AS kept,
    coalesce(lost_lines, 0) AS lines_removed, coalesce(lost_words, 0)::BIGINT AS words_removed
FROM pages LEFT JOIN line_totals USING (page) LEFT JOIN covered USING (page), range(copies)
"""
