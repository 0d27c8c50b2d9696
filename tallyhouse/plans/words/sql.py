"""Reference DuckDB SQL for the word queries. Tests use it for expected results; it is not tuned for scale."""

_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_CASE_IGNORABLE = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·‘’"


def tokenize_sql(text: str) -> str:
    """Build a SQL expression that splits `text` into lowercase tokens.

    DuckDB lowercases each character independently, so final sigma and dotted capital I are handled first.
    """
    final_sigma = f"([{_CASED}][{_CASE_IGNORABLE}]*)Σ([{_CASE_IGNORABLE}]*(?:[^{_CASED}{_CASE_IGNORABLE}]|$))"
    lowered = rf"lower(replace(regexp_replace({text}, '{final_sigma}', '\1ς\2', 'g'), 'İ', 'i' || chr(775)))"
    return rf"regexp_extract_all({lowered}, '[\p{{L}}\p{{N}}_]+')"


BOOK_WORDS_CTE = f"words AS (SELECT book_id, loaded_at, unnest({tokenize_sql('line_text')}) AS word FROM book_lines)"

_WORD_COUNT_CTES = rf"""{BOOK_WORDS_CTE},
counts AS (
  SELECT word, regexp_replace(word, '[^\x00-\x7F]', '', 'g') AS ascii_word, count(*) AS n FROM words GROUP BY word
)"""

WORD_FREQUENCY_LISTING = f"""
WITH {_WORD_COUNT_CTES}
SELECT word, ascii_word, n, row_number() OVER (ORDER BY n, word) AS position,
       ascii_word || ':' || chr(9) || chr(9) || n AS line
FROM counts WHERE ascii_word <> ''
"""

WORD_COUNTS_MONTHLY_MERGE = f"""
WITH {BOOK_WORDS_CTE}
SELECT word, count(*) AS n, count(DISTINCT load)::INT AS n_months, min(load) AS first_month, max(load) AS last_month
FROM (SELECT word, date_trunc('month', loaded_at)::DATE AS load FROM words) GROUP BY word
"""

WORD_COUNTS_BY_LANGUAGE = f"""
SELECT lang, word, count(*) AS n, count(DISTINCT doc_id) AS n_docs,
       count(*) / sum(count(*)) OVER (PARTITION BY lang) AS share
FROM (SELECT doc_id, lang, unnest({tokenize_sql("text")}) AS word FROM documents) GROUP BY lang, word
"""

BOOK_TOP_WORDS = f"""
WITH {BOOK_WORDS_CTE}
SELECT book_id, word, (row_number() OVER (PARTITION BY book_id ORDER BY n DESC, word))::INT AS position, n,
       (n / sum(n) OVER (PARTITION BY book_id)) / (sum(n) OVER (PARTITION BY word) / sum(n) OVER ()) AS lift
FROM (SELECT book_id, word, count(*) AS n FROM words GROUP BY ALL) QUALIFY position <= 100
"""

BOOK_VOCABULARY_PROFILE = f"""
WITH {BOOK_WORDS_CTE},
counts AS (
  SELECT book_id, count(*) AS n, count(*) OVER (PARTITION BY word) AS n_books FROM words GROUP BY book_id, word
),
books AS (
  SELECT book_id, count(*) AS n_lines, count(*) FILTER (coalesce(len({tokenize_sql("line_text")}), 0) = 0) AS n_blank
  FROM book_lines GROUP BY book_id
)
SELECT book_id, n_lines, n_blank, coalesce(sum(n), 0)::BIGINT AS n_words, count(n) AS n_distinct,
       count(*) FILTER (n = 1) AS n_once, count(*) FILTER (n_books = 1) AS n_exclusive
FROM books LEFT JOIN counts USING (book_id) GROUP BY ALL
"""

WORD_FREQUENCY_SPECTRUM = f"""
WITH {_WORD_COUNT_CTES}
SELECT *, sum(n_words) OVER (ORDER BY n) / sum(n_words) OVER () AS vocabulary_share,
       sum(n * n_words) OVER (ORDER BY n) / sum(n * n_words) OVER () AS text_share
FROM (SELECT n, count(*) AS n_words, min(word) AS first_word FROM counts GROUP BY n)
"""

ASCII_WORD_COLLISIONS = f"""
WITH {_WORD_COUNT_CTES}
SELECT ascii_word, count(*) AS n_variants, sum(n)::BIGINT AS n, first(word ORDER BY counts.n DESC, word) AS top_word,
       max(n) AS top_n
FROM counts GROUP BY ascii_word HAVING count(*) > 1 OR ascii_word = ''
"""
