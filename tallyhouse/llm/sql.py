"""DuckDB reference implementations of the queries that SQL can express. Tests compare results against these."""

EXACT_DUPLICATE_REPORT = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY bare ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size, doc_id = keep_id AS kept, sha256(bare) AS text_sha256
FROM normalised
"""

QUALITY_REPORT = r"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           count(*) OVER (PARTITION BY source) AS host_docs
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS three
    FROM words WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
          FROM (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1))
    GROUP BY doc_id
), lines AS (
    SELECT *, regexp_replace(regexp_replace(lower(line), '[^\pL\pM\pN]', '', 'g'), '\pN+', '0', 'g') AS bare
    FROM (SELECT doc_id, source, host_docs, unnest(string_split(body, chr(10))) AS line FROM docs)
), judged AS (
    SELECT *, regexp_matches(line, '[^\x20\x09-\x0D]') AS has_word,
           bare <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY source, bare)
                          > greatest(10, least(host_docs * 0.001e0, 1000)) AS is_frequent
    FROM lines
), by_lines AS (
    SELECT doc_id, count(line) FILTER (has_word) - count(DISTINCT line) FILTER (has_word) AS n_dup_lines,
           count(*) FILTER (is_frequent) AS n_removed_lines, sum(length(line)) AS all_chars,
           coalesce(sum(length(line)) FILTER (is_frequent), 0)::BIGINT AS removed_chars
    FROM judged GROUP BY doc_id
), counted AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols, n_dup_lines,
           coalesce(repeats.n_repeat_words, 0) AS n_repeat_words, n_removed_lines, removed_chars,
           n_removed_lines > 0 AND all_chars - removed_chars < greatest(all_chars * 0.3e0, 100) AS depleted
    FROM docs JOIN by_lines USING (doc_id) LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, NOT base_failed AND NOT depleted AS kept,
       n_removed_lines, removed_chars, depleted
FROM counted
"""
