"""Equivalent DuckDB queries for the reports in :mod:`tillstream.llm.plans` that can be expressed in SQL."""

_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"

_LINES = """
pages AS MATERIALIZED (
    SELECT row_number() OVER () AS page, *
    FROM (SELECT DISTINCT doc_id, source, coalesce(text, '') AS body FROM documents)
),
lines AS (
    SELECT page, source, unnest(parts) AS content, generate_subscripts(parts, 1) AS position
    FROM (SELECT *, string_split(body, chr(10)) AS parts FROM pages)
)"""

_WITH_PAGES = """
FROM documents d JOIN pages p ON coalesce(d.text, '') = p.body
    AND d.doc_id IS NOT DISTINCT FROM p.doc_id AND d.source IS NOT DISTINCT FROM p.source
"""

PAGES_WITHOUT_BOILERPLATE = rf"""
WITH {_LINES},
trimmed AS (
    SELECT *, regexp_replace(content, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS line FROM lines
),
judged AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, line) AS found,
        line != '' AND found >= 3 AND found / count(DISTINCT page) OVER (PARTITION BY source) > 0.02 AS goes
    FROM trimmed
),
cleaned AS (
    SELECT page, string_agg(content, chr(10) ORDER BY position) FILTER (NOT goes) AS rest,
        count(*) FILTER (goes) AS n_removed_lines
    FROM judged GROUP BY page
)
SELECT d.doc_id, d.source, CASE WHEN d.text IS NOT NULL THEN coalesce(rest, '') END AS text, n_removed_lines
{_WITH_PAGES} JOIN cleaned USING (page)
"""

RULE_VERDICTS = rf"""
WITH {_LINES},
worded AS (
    SELECT *, len({_WORDS.format("content")}) AS words,
        regexp_replace(regexp_replace(lower(content), '[^\p{{L}}0-9]+', '', 'g'), '[0-9]+', '0', 'g') AS line
    FROM lines
),
judged AS (
    SELECT *, line != '' AND count(DISTINCT page) OVER alike > if(max(words) OVER alike <= 3, 50, 10) AS goes
    FROM worded WINDOW alike AS (PARTITION BY source, line)
),
by_lines AS (
    SELECT page, count(*) FILTER (goes) AS n_removed_lines, sum(if(goes, words, 0))::BIGINT AS n_removed_words,
        count(*) FILTER (words > 0) - count(DISTINCT content) FILTER (words > 0) AS n_dup_lines,
        sum(words)::BIGINT AS n_words
    FROM judged GROUP BY page
),
words AS (
    SELECT page, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT page, {_WORDS.format("body")} AS found FROM pages)
),
phrases AS (
    SELECT page, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM words WINDOW onward AS (PARTITION BY page ORDER BY place)
),
repeated AS (FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY page, phrase) > 1),
covered AS (SELECT page, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY page)
SELECT d.doc_id, n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols, n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 2 * n_removed_words <= n_words AS kept, n_removed_lines, n_removed_words
{_WITH_PAGES} JOIN by_lines USING (page) LEFT JOIN covered USING (page)
"""
