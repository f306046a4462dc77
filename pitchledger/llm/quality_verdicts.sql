-- The result of the job quality_verdicts, stated for DuckDB with one row per word and per line.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT row_id, unnest(range(1, len(words) - 3)) AS start,
        unnest([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS phrase
    FROM texts
), repeated_windows AS (
    SELECT row_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY row_id, phrase) > 1
), repeats AS (
    SELECT row_id, count(DISTINCT word_no) AS n_repeat_words
    FROM (SELECT row_id, unnest(range(start, start + 5)) AS word_no FROM repeated_windows)
    GROUP BY row_id
), lines AS (
    SELECT row_id, line, regexp_matches(line, '[^\x20\x09-\x0D]') AS has_word,
        len(regexp_extract_all(line, '[[:space:]][|>»›·•/][[:space:]]')) + 1 AS entries,
        len(regexp_extract_all(line, '[!?#*$%&|<>=~^_]{2,}')) AS mark_runs,
        CASE
            WHEN NOT has_word THEN NULL
            WHEN entries >= 3 AND length(line) <= 30 * entries THEN 'navigation'
            WHEN regexp_replace(lower(line), '^[^\pL\pN_]+|[^\pL\pN_]+$', '', 'g') IN (
                'back to top', 'home', 'log in', 'menu', 'next page', 'previous page', 'read more',
                'sign in', 'skip to content'
            ) THEN 'navigation'
            WHEN length(line) <= 200 AND regexp_matches(
                lower(line),
                'all rights reserved|cookie policy|enable javascript|lorem ipsum|privacy policy'
                || '|subscribe to our newsletter|terms of service|terms of use|uses? cookies'
            ) THEN 'boilerplate'
            WHEN NOT regexp_matches(line, '[.!?…।؟]["''”’»)\]]*([[:space:]]|$)|[。！？]')
                OR mark_runs > 1 AND length(line) < 40 * mark_runs THEN 'punctuation'
        END AS failed_rule
    FROM (SELECT row_id, unnest(string_split(body, chr(10))) AS line FROM texts)
), line_counts AS (
    SELECT row_id,
        count(*) FILTER (has_word) - count(DISTINCT line) FILTER (has_word) AS n_dup_lines,
        count(*) FILTER (failed_rule = 'navigation') AS n_navigation_lines,
        count(*) FILTER (failed_rule = 'boilerplate') AS n_boilerplate_lines,
        count(*) FILTER (failed_rule = 'punctuation') AS n_punctuation_lines,
        coalesce(sum(length(line)) FILTER (failed_rule IS NOT NULL), 0)
            / greatest(sum(length(line)), 1) AS lost_share
    FROM lines
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    n_dup_lines,
    coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
    n_words < 10 OR 100 * coalesce(repeats.n_repeat_words, 0) > 20 * n_words AS base_failed,
    NOT base_failed AND lost_share <= 0.5 AS kept,
    n_navigation_lines, n_boilerplate_lines, n_punctuation_lines, lost_share
FROM texts JOIN line_counts USING (row_id) LEFT JOIN repeats USING (row_id)
