"""DuckDB SQL reference implementations of :mod:`sheetmill.llm.queries`, used as test oracles."""

KEPT_WORDS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, if(count(*) OVER ahead = 13, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged
)
SELECT
    doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

RULE_LEDGER_SQL = r"""
WITH split AS (
    SELECT
        doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [x FOR x IN split(body, chr(10)) IF regexp_matches(x, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT words_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT DISTINCT md5(body) AS words_id, words FROM split)
), windows AS (
    SELECT words_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY words_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8
), repeated AS (
    SELECT words_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY words_id, passage) > 1
), covered AS (
    SELECT words_id, count(DISTINCT inside) AS n_covered
    FROM (SELECT words_id, unnest(range(place, place + 8)) AS inside FROM repeated)
    GROUP BY words_id
), measured AS (
    SELECT
        doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words,
        len(regexp_extract_all(body, '[\pL\pM]')) AS n_letters,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        len(lines) AS n_lines
    FROM split LEFT JOIN covered ON words_id = md5(body)
), judged AS (
    SELECT *, (
        if(n_words < 20, 1, 0)
        + if(100 * n_repeat_words > 30 * n_words, 2, 0)
        + if(10 * n_symbols > n_words, 4, 0)
        + if(word_chars NOT BETWEEN 2 * n_words AND 15 * n_words, 8, 0)
        + if(n_dup_lines > 2 AND 2 * n_dup_lines > n_lines, 16, 0)
        + if(2 * n_capitals > n_letters, 32, 0)
        + if(2 * n_letters < word_chars, 64, 0)
    )::BIGINT AS failed_rules
    FROM measured
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    (failed_rules & 3) != 0 AS base_failed, failed_rules = 0 AS kept,
    failed_rules, n_letters, n_capitals, n_lines, 2 AS policy_version
FROM judged
"""
